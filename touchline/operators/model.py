"""Modelling: the star schema's dimensions and facts, and their building blocks.

Three dimensions (players, matches, podium) and three facts (team-match,
player-match, goal).  Team names are the cleaned ones; player data is
reached through the name key, stored as ``player_key``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import sqltext
from touchline.functions.bands import upper_inclusive_band
from touchline.functions.text import name_key, title_case
from touchline.operators.clean import distinct_by_player

# Round order as published with the match dimension: the knockout rounds in
# playing order, every other round (groups, third place, final) first.
PUBLISHED_ROUND_ORDER = {"RO32": 2, "RO16": 3, "QF": 4, "SF": 5}
# The corrected order, which puts the third-place match and the final last.
CORRECTED_ROUND_ORDER = {"RO32": 2, "RO16": 3, "QF": 4, "SF": 5, "3rd Place": 6, "Final": 7}

# Metrics carried from each side of the player-match merge.
ATTACK_METRICS = ("goals", "assists", "xg", "dribbles", "chances_created")
DEFENCE_METRICS = ("tackles", "recoveries", "gk_saves")

MATCH_STAT_COLUMNS = ("possession", "xg", "shots", "on_target", "bcm", "yellow_c", "red_c", "fouls")


def unpivot_sides(
    df: DataFrame,
    carry: Sequence[str] = (),
    home: str = "home_team",
    away: str = "away_team",
    home_goals: str = "htg",
    away_goals: str = "atg",
) -> DataFrame:
    """Two team-perspective rows per home-away row, scores swapped for the away side.

    Output: ``carry`` columns, then team, opponent, goals_for, goals_against,
    is_home.  Built with ``inline`` over a two-element array, so the input
    is scanned once (a union would scan it twice).
    """

    def side(team: str, opp: str, gf: str, ga: str, is_home: bool) -> Column:
        return F.struct(
            *[F.col(c).alias(c) for c in carry],
            F.col(team).alias("team"),
            F.col(opp).alias("opponent"),
            F.col(gf).alias("goals_for"),
            F.col(ga).alias("goals_against"),
            F.lit(is_home).alias("is_home"),
        )

    return df.select(
        F.inline(
            F.array(
                side(home, away, home_goals, away_goals, True),
                side(away, home, away_goals, home_goals, False),
            )
        )
    )


def score_results(
    df: DataFrame,
    own: str = "goals_for",
    other: str = "goals_against",
    winner: str = "winner",
    team: str = "team",
) -> DataFrame:
    """Add goal_diff, outcome (Win/Draw/Loss), points (3/1/0) and advanced.

    ``outcome`` follows the goals; a missing score is a Loss with 0 points.
    ``advanced`` is whether the recorded winner is this side, so a level
    knockout settled on penalties gives two Draws but one advanced side.
    """
    outcome = (
        F.when(F.col(own) > F.col(other), "Win")
        .when(F.col(own) == F.col(other), "Draw")
        .otherwise("Loss")
    )
    return (
        df.withColumn("goal_diff", (F.col(own) - F.col(other)).cast("int"))
        .withColumn("outcome", outcome)
        .withColumn(
            "points",
            F.when(F.col("outcome") == "Win", 3).when(F.col("outcome") == "Draw", 1).otherwise(0),
        )
        .withColumn("advanced", F.coalesce(F.col(winner) == F.col(team), F.lit(False)))
    )


SIDE_COLUMNS = (
    "match_no", "edition_id", "match_type", "group_name", "team", "opponent",
    "goals_for", "goals_against", "goal_diff", "outcome", "points", "advanced", "is_home",
    "stadium", "city", "referee", "result_in",
)


def team_match_sides(fixtures: DataFrame) -> DataFrame:
    """Scored sides of distinct, cleaned matches (no match statistics yet)."""
    carry = (
        "match_no", "edition_id", "match_type", "group_name", "winner",
        "stadium", "city", "referee", "result_in",
    )
    return score_results(unpivot_sides(fixtures, carry))


def fact_team_match(fixtures_clean: DataFrame, match_stats: DataFrame) -> DataFrame:
    """Team-match fact: each side of each match with result, context and statistics.

    ``fixtures_clean`` holds distinct matches with canonical names;
    ``match_stats`` distinct rows.  Statistics attach on match number and the
    exact team text, NULL when there is no such row; one row per side
    whatever the statistics hold.  The statistics grow with the matches and
    take far more room in memory than on disk, so they are never broadcast.
    """
    sides = team_match_sides(fixtures_clean)
    stats = match_stats.select("match_no", F.col("team").alias("__stat_team"), *MATCH_STAT_COLUMNS)
    joined = sides.join(
        stats.hint("merge"),
        (sides["match_no"] == stats["match_no"]) & (sides["team"] == stats["__stat_team"]),
        "left",
    ).drop(stats["match_no"])
    return joined.select(*SIDE_COLUMNS, *MATCH_STAT_COLUMNS)


def fact_team_match_repaired(fixtures_clean: DataFrame, match_stats: DataFrame) -> DataFrame:
    """The team-match fact, with statistics also found under another spelling of the team.

    Names are compared by name key.  Of several spellings in one match the
    side's own wins, else the first in code point order; values of different
    rows are never mixed.  ``repaired`` marks sides whose statistics stand
    under another spelling.
    """
    fact = team_match_sides(fixtures_clean).select(*SIDE_COLUMNS)
    stats = match_stats.select(
        F.col("match_no").alias("__match"), name_key("team").alias("__key"), F.col("team").alias("__spelling"), *MATCH_STAT_COLUMNS)
    sides = fact.select("match_no", F.col("team").alias("__side")).withColumn("__side_key", name_key("__side"))
    found = sides.join(stats, (F.col("match_no") == F.col("__match")) & (F.col("__side_key") == F.col("__key")))
    differs = F.coalesce(F.col("__spelling") != F.col("__side"), F.lit(True)).alias("repaired")
    best = found.groupBy("__match", "__side").agg(F.min(F.struct(differs, "__spelling", *MATCH_STAT_COLUMNS)).alias("__best"))
    joined = fact.join(best, (fact["match_no"] == best["__match"]) & fact["team"].eqNullSafe(best["__side"]), "left")
    return joined.select(
        *[fact[c] for c in fact.columns], *[F.col(f"__best.{c}").alias(c) for c in MATCH_STAT_COLUMNS],
        F.coalesce("__best.repaired", F.lit(False)).alias("repaired"),
    )


def repair_coverage(repaired: DataFrame) -> DataFrame:
    """Per edition, sides without statistics before and after the repair of team names."""
    empty = F.size(F.array_compact(F.array(*[F.col(c).cast("double") for c in MATCH_STAT_COLUMNS]))) == 0
    return repaired.groupBy("edition_id").agg(
        F.count("*").alias("sides"), F.count_if(empty | F.col("repaired")).alias("empty_before"), F.count_if(empty).alias("empty_after"))


def dim_players(players: DataFrame) -> DataFrame:
    """Player dimension with ``player_key``; namesakes keep separate rows."""
    return players.select(
        "player_id", "player_name", name_key("player_name").alias("player_key"),
        "player_age", "playing_role", "team_name", "edition_id",
    )


def fact_player_match(attack: DataFrame, defence: DataFrame, distinct: bool = True, parts: int | None = None) -> DataFrame:
    """Merge attacking and defensive player-match rows on (name key, match).

    Team is not compared.  Every pairing is kept and rows found on one side
    only are kept with the other side's metrics at 0.  ``player_key`` is the
    attack key unless empty, else the defence key unless empty, else NULL;
    team and match come from the attack row when there is one.

    With ``distinct`` exact repeats count once.  Each side is shuffled once, by
    (key, match), for this and for the join: the match number spreads a name
    shared by many players (a mononym) over many partitions, ``parts`` if given.
    """

    def side(df: DataFrame, k: str, m: str, cols) -> DataFrame:
        rows = df.select(*cols)
        return distinct_by_player(rows, k, m, "player_name", parts) if distinct else rows.withColumn(k, name_key("player_name"))

    a = side(
        attack.withColumnRenamed("team_name", "__ta").withColumnRenamed("match_no", "__ma"),
        "__ka", "__ma", ["player_name", "__ta", "__ma", *ATTACK_METRICS, "bcm"],
    ).drop("player_name", "bcm")
    d = side(
        defence.withColumnRenamed("team_name", "__td").withColumnRenamed("match_no", "__md"),
        "__kd", "__md", ["player_name", "__td", "__md", *DEFENCE_METRICS],
    ).drop("player_name")
    j = a.join(d, (F.col("__ka") == F.col("__kd")) & (F.col("__ma") == F.col("__md")), "full_outer")
    zero_xg = F.lit(0).cast("decimal(5,2)")
    return j.select(
        F.coalesce(F.nullif("__ka", F.lit("")), F.nullif("__kd", F.lit(""))).alias("player_key"),
        F.when(F.col("__ma").isNotNull(), F.col("__ta")).otherwise(F.col("__td")).alias("team_name"),
        F.coalesce("__ma", "__md").alias("match_no"),
        *[
            F.coalesce(F.col(m), zero_xg if m == "xg" else F.lit(0)).alias(m)
            for m in ATTACK_METRICS
        ],
        *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in DEFENCE_METRICS],
    )


def round_label(match_type: str = "match_type", group_name: str = "group_name") -> Column:
    return F.when(
        F.col(match_type) == "Group Stage", F.concat(F.lit("Group "), F.col(group_name))
    ).otherwise(F.col(group_name))


def round_order(order: Mapping[str, int] = PUBLISHED_ROUND_ORDER, group_name: str = "group_name") -> Column:
    """Sort position of a round from a map; rounds not in the map sort first (1)."""
    m = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, F.col(group_name)), F.lit(1)).cast("int")


def dim_matches(fixtures_clean: DataFrame, order: Mapping[str, int] = PUBLISHED_ROUND_ORDER) -> DataFrame:
    """Match dimension: labels, round order, extra-time flag, total goals.

    Team columns are left out on purpose: they live in the team-match fact,
    so the dimension offers one filter path to teams.
    """
    return fixtures_clean.select(
        "match_no", "edition_id", "match_type", "group_name",
        round_label().alias("round_label"),
        round_order(order).alias("round_order"),
        "stadium", "referee", "result_in",
        (F.col("result_in") != "FT").alias("went_to_extra_time"),
        (F.col("htg") + F.col("atg")).cast("int").alias("total_goals"),
        F.col("potm").alias("player_of_the_match"),
    )


def bucketize(df: DataFrame, col: str = "minute", out: str = "minute_bucket", **bands) -> DataFrame:
    """Label ``col`` with upper-inclusive bands (fifteen-minute goal bands by default)."""
    return df.withColumn(out, upper_inclusive_band(col, **bands))


def fact_goals(goals_patched: DataFrame) -> DataFrame:
    """Goal fact: keys, flags and band for each distinct, patched goal.

    ``scorer_key`` is '' for a missing scorer; ``assist_key`` is NULL when
    there is no assist.  The goal type is title-cased before the own-goal
    test, so both spellings of own goals count.
    """
    gt = title_case("goal_type")
    return goals_patched.select(
        "goal_no", "match_no",
        F.col("scored_for").alias("team"),
        F.col("scored_ag").alias("opponent"),
        name_key("scored_by").alias("scorer_key"),
        F.col("scored_by").alias("scorer_name"),
        name_key("assist_by", blank_as_null=True).alias("assist_key"),
        F.col("assist_by").alias("assist_name"),
        "minute", "half",
        F.col("half").startswith("ET").alias("is_extra_time"),
        gt.alias("goal_type"),
        (gt == "Own Goal").alias("is_own_goal"),
        upper_inclusive_band("minute").alias("minute_bucket"),
    )


PODIUM_PLACES = (
    ("Final", "Champion", 1, "Runner-up", 2),
    ("3rd Place", "Third", 3, "Fourth", 4),
)


def dim_podium(fixtures_clean: DataFrame, by: Sequence[str] = ("edition_id",)) -> DataFrame:
    """Places one to four from each final and third-place match.

    The loser is the away side when the winner is the home side, otherwise
    the home side.  One scan: each deciding match yields its two places.
    """
    rounds = [r[0] for r in PODIUM_PLACES]
    deciding = fixtures_clean.where(F.col("group_name").isin(rounds))
    loser = F.when(F.col("winner") == F.col("home_team"), F.col("away_team")).otherwise(F.col("home_team"))

    def places(first: int) -> Column:
        expr = None
        for rnd, w_label, w_pos, l_label, l_pos in PODIUM_PLACES:
            vals = (w_label, w_pos, l_label, l_pos)[first * 2 : first * 2 + 2]
            team = F.col("winner") if first == 0 else loser
            s = F.struct(F.lit(vals[0]).alias("position"), team.alias("team"), F.lit(vals[1]).alias("pos_order"))
            expr = F.when(F.col("group_name") == rnd, s) if expr is None else expr.when(F.col("group_name") == rnd, s)
        return expr

    return deciding.select(*by, F.inline(F.array(places(0), places(1)))).select(
        *by, "position", "team", F.col("pos_order").cast("int").alias("pos_order")
    )


# --- SQL restatements (DuckDB, over views named as the raw tables) ----------

UNPIVOT_SIDES_SQL = """
WITH fx AS (SELECT DISTINCT * FROM fixtures)
SELECT match_no, home_team AS team, away_team AS opponent, htg AS goals_for, atg AS goals_against, true AS is_home FROM fx
UNION ALL
SELECT match_no, away_team, home_team, atg, htg, false FROM fx"""

SCORE_RESULTS_SQL = f"""
WITH {sqltext.FX}, {sqltext.sides_sql('fx')}
SELECT match_no, is_home, team, goal_diff, outcome, points, advanced FROM sides"""

FACT_TEAM_MATCH_SQL = f"""
WITH {sqltext.FTM}
SELECT * FROM ftm"""

DIM_PLAYERS_SQL = f"""
SELECT player_id, player_name, {sqltext.key_sql('player_name')} AS player_key, player_age, playing_role,
  team_name, edition_id
FROM (SELECT DISTINCT * FROM players)"""

FACT_PLAYER_MATCH_SQL = f"""
WITH {sqltext.FPM}
SELECT * FROM fpm"""

DIM_MATCHES_SQL = f"""
WITH {sqltext.FX}, {sqltext.VENUE_MAP}
SELECT f.match_no, f.edition_id, f.match_type, f.group_name,
  CASE WHEN f.match_type = 'Group Stage' THEN 'Group ' || f.group_name ELSE f.group_name END AS round_label,
  CAST(CASE f.group_name WHEN 'RO32' THEN 2 WHEN 'RO16' THEN 3 WHEN 'QF' THEN 4 WHEN 'SF' THEN 5 ELSE 1 END AS INT)
    AS round_order,
  coalesce(v.canonical, f.stadium) AS stadium, f.referee, f.result_in, f.result_in <> 'FT' AS went_to_extra_time,
  CAST(f.htg + f.atg AS INT) AS total_goals, f.potm AS player_of_the_match
FROM fx f LEFT JOIN venue_map v ON v.k = lower(f.stadium)"""

FACT_GOALS_SQL = f"""
WITH {sqltext.FACT_GOALS}
SELECT goal_no, match_no, team, opponent, scorer_key, scorer_name, assist_key, assist_name, minute, half,
  is_extra_time, goal_type, is_own_goal, minute_bucket FROM fg"""

BUCKETIZE_SQL = f"""
SELECT goal_no, minute, {sqltext.band_sql('minute')} AS minute_bucket FROM (SELECT DISTINCT * FROM goals)"""

DIM_PODIUM_SQL = f"""
WITH {sqltext.CLEAN_FIXTURES},
last AS (SELECT * FROM fxc WHERE group_name IN ('Final', '3rd Place'))
SELECT edition_id, CASE WHEN group_name = 'Final' THEN 'Champion' ELSE 'Third' END AS position,
  winner AS team, CASE WHEN group_name = 'Final' THEN 1 ELSE 3 END AS pos_order FROM last
UNION ALL
SELECT edition_id, CASE WHEN group_name = 'Final' THEN 'Runner-up' ELSE 'Fourth' END,
  CASE WHEN winner = home_team THEN away_team ELSE home_team END,
  CASE WHEN group_name = 'Final' THEN 2 ELSE 4 END FROM last"""

ROUND_ORDER_CORRECTED_SQL = """
SELECT match_no, group_name,
  CASE WHEN match_type = 'Group Stage' THEN 'Group ' || group_name ELSE group_name END AS round_label,
  CAST(CASE group_name WHEN 'RO32' THEN 2 WHEN 'RO16' THEN 3 WHEN 'QF' THEN 4 WHEN 'SF' THEN 5
       WHEN '3rd Place' THEN 6 WHEN 'Final' THEN 7 ELSE 1 END AS INT) AS round_order
FROM (SELECT DISTINCT * FROM fixtures)"""
