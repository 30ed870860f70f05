"""Refreshing every dashboard measure, for every choice of filters.

The dashboard has three pages: tournament overview, team performance and
player performance.  All can be filtered by team and stage, the last one by
playing position too.  The facts are read once, into totals for each filter
choice; every measure and every headline is then worked out from these
small tables.  A headline thus never contradicts the figures below it, and
changing a filter reads no fact again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import name_key
from touchline.operators import clean, history, measures
from touchline.operators.cube import ALL, choices
from touchline.plans.publish import write_table
from touchline.plans.star import Star

LONG_COLUMNS = ("page", "measure", "stage", "position", "edition_id", "item", "metric", "value", "text")


def dashboard_totals(star: Star) -> dict[str, DataFrame]:
    """The small tables behind the dashboard, by name, not yet stored.

    Each but ``standings`` and ``history`` has a row for every ``stage``, and
    for every ``team`` that can be chosen, ``All`` included.
    """
    stage = choices(F.array("match_type"))
    sides = star.fact_team_match.withColumn("stage", stage)
    matches = star.fixtures.withColumn("stage", stage).withColumn("team", choices(F.array("home_team", "away_team")))
    goals = clean.clean_team_names(star.fact_goals, star.teams, ("team",), mapping=star.team_map).join(star.match_editions, "match_no")
    by = ("stage", "team", "edition_id")
    return {
        "matches": measures.match_totals(matches, by),
        "teams": measures.team_totals(sides, ("stage", "edition_id")),
        "possession": measures.possession_totals(sides.withColumn("team", choices(F.array("team"))), by=("stage", "team")),
        "goals": measures.goal_totals(goals.withColumn("stage", stage).withColumn("team", choices(F.array("team"))), by),
        "players": star.player_views,
        "standings": star.dim_podium,
        "history": star.edition_history,
    }


def store_totals(star: Star) -> dict[str, DataFrame]:
    """``dashboard_totals`` written under the shared folder and read back."""
    return {name: write_table(star.src.spark, df, f"dashboard-{name}") for name, df in dashboard_totals(star).items()}


def _page(df: DataFrame, page: str, measure: str, item: Column, values: Column, text: Column) -> DataFrame:
    """The columns of the long form; ``values`` is an array of (metric, value)."""
    def own(column: str, otherwise: Column) -> Column:
        return (F.col(column) if column in df.columns else otherwise).alias(column)

    return df.select(
        F.lit(page).alias("page"), F.lit(measure).alias("measure"), own("stage", F.lit(ALL)), own("position", F.lit(ALL)),
        own("edition_id", F.lit(None).cast("bigint")), item.cast("string").alias("item"), F.inline(values), text.alias("text"),
    ).select(*LONG_COLUMNS)


def _figures(df: DataFrame, page: str, measure: str, item: str | None, metrics: list[str], text: Column | None = None) -> DataFrame:
    """One row for each of ``metrics``."""
    values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    none = F.lit(None).cast("string")
    return _page(df, page, measure, F.col(item) if item else none, values, none if text is None else text)


def _headline(df: DataFrame, page: str, text: Column) -> DataFrame:
    nothing = F.array(F.struct(F.lit(None).cast("string").alias("metric"), F.lit(None).cast("double").alias("value")))
    return _page(df, page, "headline", F.lit(None), nothing, text)


def _stage_split(players: DataFrame) -> DataFrame:
    """Goal contributions of each player in the group stage and in the knockouts, under each choice of stage."""
    own = players.where(F.col("stage") != ALL).withColumn("__own", F.col("stage")).withColumn("stage", choices(F.array("stage")))
    contributions = F.col("goals") + F.col("assists")
    return own.groupBy(*measures.labels(own), "player_key").agg(*[
        F.coalesce(F.sum(F.when(F.col("__own") == stage, contributions)), F.lit(0)).alias(name)
        for name, stage in (("group_stage", "Group Stage"), ("knockouts", "Knockouts"))])


def refresh(totals: Mapping[str, DataFrame], team: str = ALL) -> DataFrame:
    """All measures and headlines of the three pages, for every stage and position.

    ``totals`` are those of ``dashboard_totals``; ``team`` chooses a team in any
    spelling.  The result is one long table; its columns ``stage`` and
    ``position`` say which choice a row belongs to.  A team's quadrant always
    compares it with all teams of the edition.
    """
    def chosen(df: DataFrame) -> DataFrame:
        return df.where(F.col("team") == ALL if team == ALL else name_key("team") == name_key(F.lit(team)))

    matches, goals, players, possession = (chosen(totals[n]).drop("team") for n in ("matches", "goals", "players", "possession"))
    teams, quadrants, standings = totals["teams"], measures.quadrants(totals["teams"]), totals["standings"]
    if team != ALL:
        teams, quadrants, standings = chosen(teams), chosen(quadrants), chosen(standings)
    kpis = measures.kpis(matches)
    rates = kpis.where(F.col("stage") == ALL).select("edition_id", F.col("goals_per_match").alias("rate"))
    leaders = measures.top_contributors(players)
    keepers = players.join(players.where("position = 'Goalkeeper'").select("edition_id", "player_key").distinct(), ["edition_id", "player_key"], "left_semi")
    parts = [
        _headline(kpis, "overview", F.format_string(
            "Edition %d: %d goals in %d matches, %s per match", "edition_id", "goals", "matches", F.col("goals_per_match").cast("string"))),
        _figures(kpis, "overview", "headline_kpis", None, ["matches", "goals", "goals_per_match"]),
        _figures(measures.round_averages(matches), "overview", "goals_by_stage", "round", ["matches", "avg_goals"]),
        _figures(measures.conversion(teams), "overview", "shot_conversion", "team", ["goals", "shots", "conversion"]),
        _figures(measures.timing(goals), "overview", "goal_timing", "minute_bucket", ["goals", "vs_average"]),
        _figures(standings, "overview", "final_standings", "team", ["pos_order"], F.col("position")).withColumn("position", F.lit(ALL)),
        _figures(totals["history"], "overview", "past_editions", "year", ["matches", "goals", "goals_per_match"], F.col("champion")),
        _figures(history.history_comparison(rates, totals["history"]), "overview", "history_comparison", None,
                 ["goals_per_match", "highest_since", "era_rate", "all_time_rate"]),
        _headline(measures.best_finisher(teams), "teams", F.col("title")),
        _figures(measures.finishing(teams), "teams", "team_finishing", "team", ["goals", "xg", "delta"]),
        _figures(measures.win_rate(possession), "teams", "win_rate_by_possession", "band", ["decided", "wins", "win_rate"]),
        _figures(quadrants, "teams", "attack_defence_quadrants", "team", ["scored", "conceded"], F.concat_ws("/", "attack", "defence_load")),
        _figures(measures.foul_rate(teams), "teams", "fouls_per_match", "team", ["matches", "fouls", "fouls_per_match"]),
        _headline(leaders.where("rank = 1"), "players", F.format_string("%s led with %d goal contributions", "player_key", "contributions")),
        _figures(leaders, "players", "goal_contributions", "player_key", ["rank", "goals", "assists", "contributions"]),
        _figures(measures.finishing(players, "player_key"), "players", "goals_above_expected", "player_key", ["goals", "xg", "delta"]),
        _figures(_stage_split(players), "players", "group_vs_knockout", "player_key", ["group_stage", "knockouts"]),
        _figures(measures.top_savers(keepers), "players", "goalkeeper_saves", "player_key", ["rank", "saves"]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
