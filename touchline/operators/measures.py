"""Dashboard measures as Spark aggregations over the star's facts.

Each measure is grouped per edition (the data holds many tournament
editions) and uses partial aggregation, so only one row per group and
partition crosses the shuffle.  Rankings use a window partitioned by
edition, never an unpartitioned window over a fact; a zero denominator
gives NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import sqltext
from touchline.functions.bands import POSSESSION_BANDS, band_order, range_band
from touchline.functions.text import name_key
from touchline.operators.model import CORRECTED_ROUND_ORDER, round_order


def _sum0(col: str, cast: str = "bigint"):
    """Sum that ignores NULLs and gives 0 when there is nothing to add."""
    return F.coalesce(F.sum(F.col(col).cast(cast)), F.lit(0).cast(cast))


def labels(totals: DataFrame) -> list[str]:
    """The columns that say whose totals these are: the edition, and the stage and position if kept apart."""
    return [c for c in ("stage", "position", "edition_id") if c in totals.columns]


def _ratio(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


# --- team measures over the team-match fact -------------------------------

def possession_totals(ftm: DataFrame, bands=POSSESSION_BANDS, by=()) -> DataFrame:
    """Decided and won team-matches per possession band."""
    rows = ftm.where(F.col("possession").isNotNull()).select(*by, range_band("possession", bands).alias("band"), "outcome")
    return rows.where(F.col("band").isNotNull()).groupBy(*by, "band").agg(
        F.count_if(F.col("outcome") != "Draw").alias("decided"),
        F.count_if(F.col("outcome") == "Win").alias("wins"),
    )


def win_rate(totals: DataFrame) -> DataFrame:
    """``possession_totals`` with the share of decided matches won."""
    return totals.withColumn("win_rate", _ratio(F.col("wins"), F.col("decided")))


def win_rate_by_possession(ftm: DataFrame, bands=POSSESSION_BANDS) -> DataFrame:
    """Share of decided team-matches won, per possession band.

    A decided row is any outcome but Draw (a shoot-out is a Draw; a missing
    score is a decided Loss).  Rows without possession are left out.
    """
    return win_rate(possession_totals(ftm, bands))


def possession_slice(ftm: DataFrame, match_type: str = "Knockouts", bands=POSSESSION_BANDS) -> DataFrame:
    """Possession win rates of one match type, with the leading band marked.

    ``is_top`` marks the band with the highest win rate (ties to the band
    listed first); the ranking runs over at most five rows.
    """
    rates = win_rate_by_possession(ftm.where(F.col("match_type") == match_type), bands)
    order = F.create_map(*[x for k, v in band_order(bands).items() for x in (F.lit(k), F.lit(v))])
    w = Window.orderBy(F.col("win_rate").desc_nulls_last(), order[F.col("band")])
    ranked = rates.withColumn("__r", F.row_number().over(w))
    return ranked.select(
        "band", "decided", "wins", "win_rate",
        ((F.col("__r") == 1) & F.col("win_rate").isNotNull()).alias("is_top"),
    )


def team_totals(ftm: DataFrame, by=("edition_id",)) -> DataFrame:
    """Per team of an edition: matches, goals, conceded, shots, fouls and xg, and goals in matches with xg."""
    return ftm.groupBy(*by, "team").agg(
        F.count("*").alias("matches"),
        _sum0("goals_for").alias("goals"),
        _sum0("goals_against").alias("conceded"),
        _sum0("shots").alias("shots"),
        _sum0("fouls").alias("fouls"),
        F.sum("xg").cast("decimal(18,2)").alias("xg"),
        F.sum(F.when(F.col("xg").isNotNull(), F.col("goals_for"))).alias("xg_goals"),
    )


def conversion(totals: DataFrame) -> DataFrame:
    """Goals over shots from ``team_totals``; NULL without shots."""
    ratio = F.when(F.col("shots") != 0, _ratio(F.col("goals"), F.col("shots")))
    return totals.select(*labels(totals), "team", "goals", "shots", ratio.alias("conversion"))


def shot_conversion(ftm: DataFrame) -> DataFrame:
    """Goals over shots per team and edition (NULL for no shots)."""
    return conversion(team_totals(ftm))


def finishing(totals: DataFrame, who: str = "team") -> DataFrame:
    """Goals minus expected goals from team or player totals, in exact decimals."""
    delta = (F.col("goals").cast("decimal(18,0)") - F.col("xg")).cast("decimal(18,2)")
    return totals.select(*labels(totals), who, "goals", "xg", delta.alias("delta"))


def team_finishing(ftm: DataFrame) -> DataFrame:
    """Goals minus expected goals per team and edition, in exact decimals."""
    return finishing(team_totals(ftm))


def foul_rate(totals: DataFrame) -> DataFrame:
    """Fouls per match from ``team_totals``."""
    rate = _ratio(F.col("fouls"), F.col("matches"))
    return totals.select(*labels(totals), "team", "matches", "fouls", rate.alias("fouls_per_match"))


def fouls_per_match(ftm: DataFrame) -> DataFrame:
    """Fouls per match per team and edition; rows without statistics still count."""
    return foul_rate(team_totals(ftm))


def quadrants(totals: DataFrame) -> DataFrame:
    """Scored and conceded goals from ``team_totals`` against the means of the edition's teams.

    Equal to the mean counts as high.  The means come from a window over
    the edition's teams (a few dozen rows per edition partition).
    """
    w = Window.partitionBy(*labels(totals))
    return totals.select(
        *labels(totals), "team",
        F.col("goals").alias("scored"),
        "conceded",
        F.when(F.col("goals") >= F.avg("goals").over(w), "high").otherwise("low").alias("attack"),
        F.when(F.col("conceded") >= F.avg("conceded").over(w), "high").otherwise("low").alias("defence_load"),
    )


def attack_defence_quadrants(ftm: DataFrame) -> DataFrame:
    """Each team's scored and conceded goals against its edition's team means."""
    return quadrants(team_totals(ftm))


def leader(df: DataFrame, label: str, value: str, by=("edition_id",), title=None) -> DataFrame:
    """The row with the largest ``value`` in each ``by`` group, ties to the smallest ``label``.

    ``title`` (a Column over the row) adds a headline naming the leader.
    The window keeps one row per group before its final sort, so a group's
    whole ranking is never materialised.
    """
    w = Window.partitionBy(*by).orderBy(F.col(value).desc(), F.col(label).asc())
    best = df.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).drop("__r")
    return best if title is None else best.withColumn("title", title)


def best_finisher(totals: DataFrame) -> DataFrame:
    """From ``team_totals``, the team furthest above its expected goals, with a title.

    Only matches with expected goals count; ties go to the team first in binary
    order.  The title is ``<team> scored <delta> goals above expected``, the
    delta written exactly with two decimals (the text of a decimal(18,2)).
    """
    delta = (F.col("xg_goals").cast("decimal(18,0)") - F.col("xg")).cast("decimal(18,2)")
    per_team = totals.where(F.col("xg").isNotNull()).withColumn("delta", delta)
    title = F.concat(
        F.col("team"), F.lit(" scored "), F.col("delta").cast("string"), F.lit(" goals above expected"),
    )
    return leader(per_team, "team", "delta", by=labels(totals), title=title).select(*labels(totals), "team", "delta", "title")


def top_finding(ftm: DataFrame) -> DataFrame:
    """Per edition, the team furthest above its expected goals, with a title."""
    return best_finisher(team_totals(ftm))


def knockout_path(ftm: DataFrame) -> DataFrame:
    """Per team and edition: matches played, furthest round and how it ended.

    Rounds follow their true playing order (third place and final last);
    the last match is the one of the highest round, the later match number
    on ties.  ``won_last`` is whether the team went through (or won the
    final); ``decided_in`` is that match's FT, AET or Pen.  ``max_by`` picks
    the last match inside the aggregation, so no window is needed.
    """
    rows = ftm.withColumn("__order", round_order(CORRECTED_ROUND_ORDER))
    last = rows.groupBy("edition_id", "team").agg(
        F.count("*").alias("matches"),
        F.max_by(
            F.struct("__order", "match_type", "group_name", "advanced", "result_in"),
            F.struct("__order", "match_no"),
        ).alias("__last"),
    )
    return last.select(
        "edition_id", "team", "matches",
        F.when(F.col("__last.match_type") == "Group Stage", F.lit("Group Stage"))
        .otherwise(F.col("__last.group_name")).alias("last_round"),
        F.col("__last.__order").alias("round_order"),
        F.col("__last.advanced").alias("won_last"),
        F.col("__last.result_in").alias("decided_in"),
    )


def podium_profile(podium: DataFrame, ftm: DataFrame) -> DataFrame:
    """How each edition's top four rank among all its teams in attack and in defence.

    Ranks are by goals scored (most first) and conceded (fewest first) per match;
    equal rates share a rank.  Sides without a score are left out.
    """
    teams = ftm.dropna(subset=["goals_for", "goals_against"]).groupBy("edition_id", "team").agg(
        F.count("*").alias("matches"), F.sum("goals_for").alias("goals_for"), F.sum("goals_against").alias("goals_against"))
    edition = Window.partitionBy("edition_id")
    ranked = teams.withColumns({
        "attack_rank": F.rank().over(edition.orderBy(_ratio(F.col("goals_for"), F.col("matches")).desc())).cast("bigint"),
        "defence_rank": F.rank().over(edition.orderBy(_ratio(F.col("goals_against"), F.col("matches")))).cast("bigint"),
    })
    return podium.join(ranked, ["edition_id", "team"], "left").select(
        "edition_id", "pos_order", "position", "team", F.coalesce("matches", F.lit(0)).alias("matches"), "goals_for", "goals_against", "attack_rank", "defence_rank")


def team_form(sides: DataFrame) -> DataFrame:
    """Each team's matches of an edition in kickoff order, with running totals.

    ``sides`` are scored team-perspective rows carrying ``kickoff``.  The
    window is partitioned by edition and team, so each partition holds one
    team's few matches of one edition.  Points count in the group stage only,
    so ``running_points`` is NULL after it.
    """
    w = Window.partitionBy("edition_id", "team").orderBy("kickoff", "match_no")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sides.select(
        "edition_id", "team", "match_no", "kickoff",
        F.row_number().over(w).cast("int").alias("game"),
        "outcome", "points",
        F.when(F.col("match_type") == "Group Stage", F.sum("points").over(running).cast("bigint")).alias("running_points"),
        F.coalesce(F.sum("goal_diff").over(running), F.lit(0)).cast("bigint").alias("running_goal_diff"),
    )


# --- match measures over distinct fixtures --------------------------------

def scored_matches(fixtures: DataFrame) -> DataFrame:
    """Distinct matches with both scores known."""
    return fixtures.where(F.col("htg").isNotNull() & F.col("atg").isNotNull())


def match_totals(fixtures: DataFrame, by=("edition_id",)) -> DataFrame:
    """Scored matches and their goals per round (groups pooled); rounds without a score have 0."""
    scored = F.col("htg").isNotNull() & F.col("atg").isNotNull()
    rounds = F.when(F.col("match_type") == "Group Stage", F.lit("Group Stage")).otherwise(F.col("group_name"))
    return fixtures.groupBy(*by, rounds.alias("round")).agg(
        F.count_if(scored).alias("matches"),
        F.coalesce(F.sum(F.when(scored, F.col("htg") + F.col("atg")).cast("bigint")), F.lit(0).cast("bigint")).alias("goals"),
    )


def kpis(totals: DataFrame) -> DataFrame:
    """Matches, goals and goals per match (2 places) from ``match_totals``."""
    agg = totals.groupBy(*labels(totals)).agg(F.sum("matches").alias("matches"), F.sum("goals").alias("goals"))
    return agg.select(
        *labels(totals), "matches", "goals",
        F.round(F.try_divide(F.col("goals").cast("decimal(20,0)"), F.col("matches").cast("decimal(20,0)")), 2)
        .cast("decimal(10,2)").alias("goals_per_match"),
    )


def headline_kpis(fixtures: DataFrame) -> DataFrame:
    """Matches, goals and goals per match (2 places) per edition.

    Editions whose matches all lack a score still appear, with 0 matches and
    a NULL rate.
    """
    return kpis(match_totals(fixtures))


def round_averages(totals: DataFrame, min_matches: int = 2) -> DataFrame:
    """Mean goals per match of each round with enough matches, from ``match_totals``."""
    enough = totals.where(F.col("matches") >= min_matches)
    return enough.select(*labels(totals), "round", "matches", _ratio(F.col("goals"), F.col("matches")).alias("avg_goals"))


def goals_by_stage(fixtures: DataFrame, min_matches: int = 2) -> DataFrame:
    """Mean goals per match by stage (groups pooled), stages with enough matches."""
    return round_averages(match_totals(fixtures), min_matches).withColumnRenamed("round", "stage")


# --- goal measures over the goal fact -------------------------------------

def goal_totals(goals_ed: DataFrame, by=("edition_id",)) -> DataFrame:
    """Goals per fifteen-minute band."""
    return goals_ed.groupBy(*by, "minute_bucket").agg(F.count("*").alias("goals"))


def timing(totals: DataFrame, n_bands: int = 7) -> DataFrame:
    """``goal_totals`` with each band against the mean over all ``n_bands`` bands, empty ones included."""
    mean = F.sum("goals").over(Window.partitionBy(*labels(totals))) / F.lit(float(n_bands))
    return totals.select(*labels(totals), "minute_bucket", "goals", (F.col("goals") / mean - F.lit(1.0)).alias("vs_average"))


def goal_timing(goals_ed: DataFrame, n_bands: int = 7) -> DataFrame:
    """Goals per band and edition, each against the edition's mean band."""
    return timing(goal_totals(goals_ed), n_bands)


def corrected_band():
    """Goal band that separates stoppage time and extra time by the half."""
    m, h = F.col("minute"), F.col("half")
    return (
        F.when(m.isNull(), "unknown")
        .when(h.isin("ET-1", "ET-2"), "ET")
        .when((h == "1") & (m > 45), "45+")
        .when((h == "2") & (m > 90), "90+")
        .when(m <= 15, "1-15")
        .when(m <= 30, "16-30")
        .when(m <= 45, "31-45")
        .when(m <= 60, "46-60")
        .when(m <= 75, "61-75")
        .when(m <= 90, "76-90")
        .otherwise("90+")
    )


def corrected_goal_timing(goals_ed: DataFrame) -> DataFrame:
    """Goals per band and edition with stoppage and extra time in their own bands."""
    return goals_ed.groupBy("edition_id", corrected_band().alias("band")).agg(F.count("*").alias("goals"))


HALVES = ("1", "2", "ET-1", "ET-2")


def goal_impact(goals: DataFrame) -> DataFrame:
    """The score after every goal, what the goal changed, and whether it decided the match.

    A game is all goals of one match number between the same two teams, by name
    key.  An own goal counts for the team credited.  The last goal that put a
    team ahead decides a game that does not end level.  Windows hold one game's
    few goals each.
    """
    team, opponent = name_key("team"), name_key("opponent")
    half = F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, HALVES)), F.coalesce("half", F.lit(""))), F.lit(0)), F.lit(len(HALVES) + 1))
    rows = goals.withColumns({"__team": team, "__a": F.least(team, opponent), "__b": F.greatest(team, opponent), "__half": half})
    game = Window.partitionBy("match_no", "__a", "__b")
    order = ["__half", F.col("minute").asc_nulls_last(), "goal_no"]
    own = Window.partitionBy("match_no", "__a", "__b", "__team")
    scored = rows.withColumns({"goal_order": F.row_number().over(game.orderBy(*order)), "team_goals": F.row_number().over(own.orderBy(*order))})
    scored = scored.withColumn("opponent_goals", F.col("goal_order") - F.col("team_goals"))
    lead = F.col("team_goals") - F.col("opponent_goals")
    scored = scored.withColumn("effect", F.when(lead == 1, "ahead").when(lead > 1, "further ahead").when(lead == 0, "level").otherwise("closer"))
    last_lead = F.max(F.when(F.col("effect") == "ahead", F.col("goal_order"))).over(game)
    decided = F.max_by("effect", "goal_order").over(game) != "level"
    return scored.select(
        "goal_no", "match_no", "scorer_key", "is_own_goal", "goal_order", "team_goals", "opponent_goals", "effect",
        (decided & F.coalesce(F.col("goal_order") == last_lead, F.lit(False))).alias("decisive"))


# --- player measures over the player-match fact ---------------------------

def player_totals(fpm_ed: DataFrame) -> DataFrame:
    """Per (edition_id, player_key): appearances and metric sums."""
    return fpm_ed.groupBy("edition_id", "player_key").agg(
        F.count("*").alias("appearances"),
        _sum0("goals").alias("goals"),
        _sum0("assists").alias("assists"),
        _sum0("tackles").alias("tackles"),
        _sum0("recoveries").alias("recoveries"),
        _sum0("gk_saves").alias("saves"),
        F.coalesce(F.sum("xg"), F.lit(0)).cast("decimal(18,2)").alias("xg"),
    )


def _top_k(df: DataFrame, k: int, order) -> DataFrame:
    """Rows ranked 1..k within each edition (and filter choice) by ``order``.

    ``row_number`` under a rank filter lets Spark keep only the top k per
    edition before the window's shuffle (a group limit), so no edition's
    whole ranking is materialised.
    """
    w = Window.partitionBy(*labels(df)).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_contributors(totals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` players with the most goals plus assists, from ``player_totals``."""
    t = totals.withColumn("contributions", F.col("goals") + F.col("assists"))
    top = _top_k(t, k, [F.col("contributions").desc(), F.col("goals").desc(), F.col("player_key").asc()])
    return top.select(*labels(totals), F.col("rank").cast("int"), "player_key", "goals", "assists", "contributions")


def goal_contributions(fpm_ed: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` players of each edition by goals plus assists."""
    return top_contributors(player_totals(fpm_ed), k)


def goals_above_expected(fpm_ed: DataFrame) -> DataFrame:
    """Goals minus expected goals per player and edition, exact decimals."""
    return finishing(player_totals(fpm_ed), "player_key")


def group_vs_knockout(fpm_ed: DataFrame) -> DataFrame:
    """Goal contributions per player and edition, group stage against knockouts."""
    contrib = (F.col("goals") + F.col("assists")).cast("bigint")
    return fpm_ed.groupBy("edition_id", "player_key").agg(
        F.coalesce(F.sum(F.when(F.col("match_type") == "Group Stage", contrib)), F.lit(0).cast("bigint")).alias("group_stage"),
        F.coalesce(F.sum(F.when(F.col("match_type") == "Knockouts", contrib)), F.lit(0).cast("bigint")).alias("knockouts"),
    )


def role_keys(players: DataFrame, role: str) -> DataFrame:
    """Distinct (edition_id, player_key) of players registered in ``role``."""
    return (
        players.where(F.col("playing_role") == role)
        .select("edition_id", name_key("player_name").alias("player_key"))
        .distinct()
    )


def top_savers(totals: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` players with the most saves, from ``player_totals`` of goalkeepers."""
    top = _top_k(totals, k, [F.col("saves").desc(), F.col("player_key").asc()])
    return top.select(*labels(totals), F.col("rank").cast("int"), "player_key", "saves")


def goalkeeper_saves(fpm_ed: DataFrame, players: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` goalkeepers of each edition by saves."""
    keepers = fpm_ed.join(role_keys(players, "Goalkeeper"), ["edition_id", "player_key"], "left_semi")
    return top_savers(player_totals(keepers), k)


def per_match_rates(fpm_ed: DataFrame) -> DataFrame:
    """Per-appearance rates of goals, assists, tackles and recoveries."""
    t = player_totals(fpm_ed)
    n = F.col("appearances")
    return t.select(
        "edition_id", "player_key", "appearances",
        *[_ratio(F.col(m), n).alias(f"{m}_pm") for m in ("goals", "assists", "tackles", "recoveries")],
    )


def slice_star(fpm_ed: DataFrame, players: DataFrame, role: str = "Forward", match_type: str = "Knockouts") -> DataFrame:
    """Player-match rows filtered through the dimensions (role and stage).

    Filters flow from dimension to fact only: a semi join keeps each fact
    row once however many dimension rows qualify, and adds no columns.
    """
    kept = fpm_ed.where(F.col("match_type") == match_type).join(
        role_keys(players, role), ["edition_id", "player_key"], "left_semi"
    )
    return kept.select("edition_id", "player_key", "team_name", "match_no", "goals", "assists")


# --- SQL restatements (DuckDB, over views named as the raw tables) ----------

_POSSESSION_BAND_SQL = (
    "CASE WHEN possession < 40 THEN '<40' WHEN possession <= 45 THEN '40-45' WHEN possession <= 54 THEN '46-54' "
    "WHEN possession <= 60 THEN '55-60' ELSE '>60' END"
)

WIN_RATE_BY_POSSESSION_SQL = f"""
WITH {sqltext.FTM}
SELECT band, decided, wins, CASE WHEN decided = 0 THEN NULL ELSE wins::DOUBLE / decided END AS win_rate
FROM (SELECT {_POSSESSION_BAND_SQL} AS band, count(*) FILTER (WHERE outcome <> 'Draw') AS decided,
        count(*) FILTER (WHERE outcome = 'Win') AS wins
      FROM ftm WHERE possession IS NOT NULL GROUP BY 1)"""

POSSESSION_SLICE_SQL = f"""
WITH {sqltext.FTM},
r AS (SELECT band, decided, wins, CASE WHEN decided = 0 THEN NULL ELSE wins::DOUBLE / decided END AS win_rate
      FROM (SELECT {_POSSESSION_BAND_SQL} AS band, count(*) FILTER (WHERE outcome <> 'Draw') AS decided,
              count(*) FILTER (WHERE outcome = 'Win') AS wins
            FROM ftm WHERE possession IS NOT NULL AND match_type = 'Knockouts' GROUP BY 1)),
o AS (SELECT *, row_number() OVER (ORDER BY win_rate DESC NULLS LAST,
        CASE band WHEN '<40' THEN 0 WHEN '40-45' THEN 1 WHEN '46-54' THEN 2 WHEN '55-60' THEN 3 ELSE 4 END) AS rn
      FROM r)
SELECT band, decided, wins, win_rate, (rn = 1 AND win_rate IS NOT NULL) AS is_top FROM o"""

_TEAM_TOTALS_SQL = f"""
WITH {sqltext.FTM},
t AS (SELECT edition_id, team, count(*) AS matches, coalesce(sum(goals_for), 0)::BIGINT AS goals,
        coalesce(sum(goals_against), 0)::BIGINT AS conceded, coalesce(sum(shots), 0)::BIGINT AS shots,
        coalesce(sum(fouls), 0)::BIGINT AS fouls, sum(xg) AS xg
      FROM ftm GROUP BY 1, 2)"""

SHOT_CONVERSION_SQL = f"""{_TEAM_TOTALS_SQL}
SELECT edition_id, team, goals, shots, CASE WHEN shots = 0 THEN NULL ELSE goals::DOUBLE / shots END AS conversion FROM t"""

TEAM_FINISHING_SQL = f"""{_TEAM_TOTALS_SQL}
SELECT edition_id, team, goals, CAST(xg AS DECIMAL(18,2)) AS xg, CAST(goals - xg AS DECIMAL(18,2)) AS delta FROM t"""

FOULS_PER_MATCH_SQL = f"""{_TEAM_TOTALS_SQL}
SELECT edition_id, team, matches, fouls, fouls::DOUBLE / matches AS fouls_per_match FROM t"""

ATTACK_DEFENCE_QUADRANTS_SQL = f"""{_TEAM_TOTALS_SQL}
SELECT edition_id, team, goals AS scored, conceded,
  CASE WHEN goals >= avg(goals) OVER (PARTITION BY edition_id) THEN 'high' ELSE 'low' END AS attack,
  CASE WHEN conceded >= avg(conceded) OVER (PARTITION BY edition_id) THEN 'high' ELSE 'low' END AS defence_load
FROM t"""

TOP_FINDING_SQL = f"""
WITH {sqltext.FTM},
d AS (SELECT edition_id, team, CAST(sum(goals_for) - sum(xg) AS DECIMAL(18,2)) AS delta
      FROM ftm WHERE xg IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY edition_id ORDER BY delta DESC, team COLLATE "binary" ASC) AS rn FROM d)
SELECT edition_id, team, delta, team || ' scored ' || CAST(delta AS VARCHAR) || ' goals above expected' AS title
FROM r WHERE rn = 1"""

HEADLINE_KPIS_SQL = """
WITH fx AS (SELECT DISTINCT * FROM fixtures)
SELECT edition_id, matches, goals,
  CAST(CASE WHEN matches = 0 THEN NULL ELSE round(goals::DECIMAL(20,0) / matches, 2) END AS DECIMAL(10,2)) AS goals_per_match
FROM (SELECT edition_id, count(*) FILTER (WHERE htg IS NOT NULL AND atg IS NOT NULL) AS matches,
        coalesce(sum(htg + atg), 0)::BIGINT AS goals FROM fx GROUP BY 1)"""

GOALS_BY_STAGE_SQL = """
WITH fx AS (SELECT DISTINCT * FROM fixtures WHERE htg IS NOT NULL AND atg IS NOT NULL)
SELECT edition_id, CASE WHEN match_type = 'Group Stage' THEN 'Group Stage' ELSE group_name END AS stage,
  count(*) AS matches, avg(htg + atg)::DOUBLE AS avg_goals
FROM fx GROUP BY 1, 2 HAVING count(*) >= 2"""

GOAL_TIMING_SQL = f"""
WITH {sqltext.FACT_GOALS},
b AS (SELECT edition_id, minute_bucket, count(*) AS goals FROM fg_ed GROUP BY 1, 2)
SELECT edition_id, minute_bucket, goals,
  goals / (sum(goals) OVER (PARTITION BY edition_id) / 7.0) - 1 AS vs_average FROM b"""

CORRECTED_GOAL_TIMING_SQL = f"""
WITH {sqltext.FACT_GOALS}
SELECT edition_id, band, count(*) AS goals FROM (
  SELECT edition_id, CASE WHEN minute IS NULL THEN 'unknown' WHEN half IN ('ET-1', 'ET-2') THEN 'ET'
    WHEN half = '1' AND minute > 45 THEN '45+' WHEN half = '2' AND minute > 90 THEN '90+'
    ELSE {sqltext.band_sql('minute')} END AS band FROM fg_ed) GROUP BY 1, 2"""

GOAL_IMPACT_SQL = f"""
WITH {sqltext.FACT_GOALS},
g2 AS (SELECT *, {sqltext.key_sql('team')} AS t, {sqltext.key_sql('opponent')} AS o,
  CASE half WHEN '1' THEN 1 WHEN '2' THEN 2 WHEN 'ET-1' THEN 3 WHEN 'ET-2' THEN 4 ELSE 5 END AS h FROM fg),
ranked AS (SELECT *, row_number() OVER (PARTITION BY match_no, least(t, o), greatest(t, o) ORDER BY h, minute NULLS LAST, goal_no) AS n FROM g2),
scored AS (
  SELECT a.*, (SELECT count(*) FROM ranked b WHERE b.match_no = a.match_no AND least(b.t, b.o) = least(a.t, a.o) AND greatest(b.t, b.o) = greatest(a.t, a.o)
    AND b.n <= a.n AND b.t = a.t) AS own FROM ranked a),
effects AS (SELECT *, CASE WHEN 2 * own - n = 1 THEN 'ahead' WHEN 2 * own > n THEN 'further ahead' WHEN 2 * own = n THEN 'level' ELSE 'closer' END AS effect FROM scored)
SELECT goal_no, match_no, scorer_key, is_own_goal, n AS goal_order, own AS team_goals, n - own AS opponent_goals, effect,
  effect = 'ahead' AND n = max(n) FILTER (WHERE effect = 'ahead') OVER game AND arg_max(effect, n) OVER game <> 'level' AS decisive
FROM effects WINDOW game AS (PARTITION BY match_no, least(t, o), greatest(t, o))"""

_PLAYER_TOTALS_SQL = f"""
WITH {sqltext.FPM_ED},
t AS (SELECT edition_id, player_key, count(*) AS appearances, sum(goals)::BIGINT AS goals,
        sum(assists)::BIGINT AS assists, sum(tackles)::BIGINT AS tackles, sum(recoveries)::BIGINT AS recoveries,
        sum(xg) AS xg FROM fpm_ed GROUP BY 1, 2)"""

GOAL_CONTRIBUTIONS_SQL = f"""{_PLAYER_TOTALS_SQL},
r AS (SELECT *, goals + assists AS contributions, row_number() OVER (PARTITION BY edition_id
        ORDER BY goals + assists DESC, goals DESC, player_key ASC) AS rank FROM t)
SELECT edition_id, CAST(rank AS INT) AS rank, player_key, goals, assists, contributions FROM r WHERE rank <= 10"""

GOALS_ABOVE_EXPECTED_SQL = f"""{_PLAYER_TOTALS_SQL}
SELECT edition_id, player_key, goals, CAST(xg AS DECIMAL(18,2)) AS xg, CAST(goals - xg AS DECIMAL(18,2)) AS delta FROM t"""

PER_MATCH_RATES_SQL = f"""{_PLAYER_TOTALS_SQL}
SELECT edition_id, player_key, appearances, goals::DOUBLE / appearances AS goals_pm,
  assists::DOUBLE / appearances AS assists_pm, tackles::DOUBLE / appearances AS tackles_pm,
  recoveries::DOUBLE / appearances AS recoveries_pm FROM t"""

GROUP_VS_KNOCKOUT_SQL = f"""
WITH {sqltext.FPM_ED}
SELECT edition_id, player_key,
  coalesce(sum(goals + assists) FILTER (WHERE match_type = 'Group Stage'), 0)::BIGINT AS group_stage,
  coalesce(sum(goals + assists) FILTER (WHERE match_type = 'Knockouts'), 0)::BIGINT AS knockouts
FROM fpm_ed GROUP BY 1, 2"""

GOALKEEPER_SAVES_SQL = f"""
WITH {sqltext.FPM_ED},
gk AS (SELECT DISTINCT edition_id, {sqltext.key_sql('player_name')} AS player_key FROM players
       WHERE playing_role = 'Goalkeeper'),
s AS (SELECT f.edition_id, f.player_key, sum(f.gk_saves)::BIGINT AS saves FROM fpm_ed f
      JOIN gk ON gk.edition_id = f.edition_id AND gk.player_key = f.player_key GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY edition_id ORDER BY saves DESC, player_key ASC) AS rank FROM s)
SELECT edition_id, CAST(rank AS INT) AS rank, player_key, saves FROM r WHERE rank <= 5"""

SLICE_STAR_SQL = f"""
WITH {sqltext.FPM_ED}
SELECT edition_id, player_key, team_name, match_no, goals, assists FROM fpm_ed f
WHERE match_type = 'Knockouts' AND EXISTS (
  SELECT 1 FROM players p WHERE p.edition_id = f.edition_id AND p.playing_role = 'Forward'
    AND {sqltext.key_sql('p.player_name')} = f.player_key)"""

PODIUM_PROFILE_SQL = f"""
WITH {sqltext.FTM},
last AS (SELECT * FROM fxc WHERE group_name IN ('Final', '3rd Place')),
podium AS (
  SELECT edition_id, CASE group_name WHEN 'Final' THEN 1 ELSE 3 END AS pos_order, CASE group_name WHEN 'Final' THEN 'Champion' ELSE 'Third' END AS position,
    winner AS team FROM last
  UNION ALL SELECT edition_id, CASE group_name WHEN 'Final' THEN 2 ELSE 4 END, CASE group_name WHEN 'Final' THEN 'Runner-up' ELSE 'Fourth' END,
    CASE WHEN winner = home_team THEN away_team ELSE home_team END FROM last),
t AS (
  SELECT edition_id, team, count(*) AS matches, sum(goals_for)::BIGINT AS goals_for, sum(goals_against)::BIGINT AS goals_against
  FROM ftm WHERE goals_for IS NOT NULL AND goals_against IS NOT NULL GROUP BY ALL)
SELECT p.*, coalesce(matches, 0) AS matches, goals_for, goals_against,
  CASE WHEN t.team IS NOT NULL THEN (SELECT 1 + count(*) FROM t o WHERE o.edition_id = t.edition_id AND o.goals_for * t.matches > t.goals_for * o.matches) END AS attack_rank,
  CASE WHEN t.team IS NOT NULL THEN (SELECT 1 + count(*) FROM t o WHERE o.edition_id = t.edition_id AND o.goals_against * t.matches < t.goals_against * o.matches) END AS defence_rank
FROM podium p LEFT JOIN t USING (edition_id, team)"""

KNOCKOUT_PATH_SQL = f"""
WITH {sqltext.FTM},
o AS (SELECT *, CASE group_name WHEN 'RO32' THEN 2 WHEN 'RO16' THEN 3 WHEN 'QF' THEN 4 WHEN 'SF' THEN 5
        WHEN '3rd Place' THEN 6 WHEN 'Final' THEN 7 ELSE 1 END AS ord FROM ftm),
r AS (SELECT *, row_number() OVER (PARTITION BY edition_id, team ORDER BY ord DESC, match_no DESC) AS rn,
        count(*) OVER (PARTITION BY edition_id, team) AS matches FROM o)
SELECT edition_id, team, matches,
  CASE WHEN match_type = 'Group Stage' THEN 'Group Stage' ELSE group_name END AS last_round,
  CAST(ord AS INT) AS round_order, advanced AS won_last, result_in AS decided_in
FROM r WHERE rn = 1"""

TEAM_FORM_SQL = f"""
WITH {sqltext.CLEAN_FIXTURES},
s AS (SELECT edition_id, home_team AS team, match_no, match_type, kickoff, htg AS gf, atg AS ga FROM fxc
      UNION ALL SELECT edition_id, away_team, match_no, match_type, kickoff, atg, htg FROM fxc),
p AS (SELECT *, CASE WHEN gf > ga THEN 'Win' WHEN gf = ga THEN 'Draw' ELSE 'Loss' END AS outcome,
        CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS points, gf - ga AS goal_diff FROM s)
SELECT edition_id, team, match_no, kickoff,
  CAST(row_number() OVER w AS INT) AS game, outcome, points,
  CASE WHEN match_type = 'Group Stage' THEN CAST(sum(points) OVER w AS BIGINT) END AS running_points,
  CAST(coalesce(sum(goal_diff) OVER w, 0) AS BIGINT) AS running_goal_diff
FROM p WINDOW w AS (PARTITION BY edition_id, team ORDER BY kickoff, match_no
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
