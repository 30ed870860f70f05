"""Totals behind every choice of dashboard filters.

A dashboard filters player figures by team, position and stage.  Sums can be
added up from a detail table at every click, but distinct players and the
leading player cannot.  So each combination of filter values, ``All``
included, has its totals stored, headline included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import sqltext
from touchline.functions.text import name_key

ALL = "All"
FILTERS = ("team", "position", "stage")
SUMS = {"goals": "bigint", "assists": "bigint", "xg": "decimal(18,2)", "saves": "bigint"}


def player_positions(players: DataFrame) -> DataFrame:
    """(edition_id, player_key, positions): every role registered under a name key in an edition."""
    roles = players.where("playing_role IS NOT NULL").select("edition_id", name_key("player_name").alias("player_key"), "playing_role")
    return roles.groupBy("edition_id", "player_key").agg(F.collect_set("playing_role").alias("positions"))


def choices(values: Column) -> Column:
    """The filter values that select a row: its own ones and ``All``."""
    return F.explode(F.array_distinct(F.array_append(F.coalesce(values, F.array().cast("array<string>")), F.lit(ALL))))


def player_views(player_match: DataFrame, players: DataFrame) -> DataFrame:
    """Totals of each player under each filter choice that selects one of the player's rows.

    ``player_match`` has edition_id, stage, team, player_key and the metrics.
    Rows are summed by player before they are dealt out to the filter
    choices, so the dealing works on a few rows for each player.  A player with
    several positions counts under each of them, but once under ``All``.

    The rows are shuffled by player for the sums and the positions, and the
    sums, some thousand for an edition, by edition.  What follows is grouped
    within editions, so the many dealt rows are never shuffled.
    """
    sums = [F.sum(c).cast(t).alias(c) for c, t in SUMS.items()]
    totals = player_match.repartition("edition_id", "player_key").groupBy("edition_id", "team", "stage", "player_key").agg(F.count("*").alias("appearances"), *sums)
    placed = totals.join(player_positions(players).hint("merge"), ["edition_id", "player_key"], "left")
    dealt = placed.repartition("edition_id").withColumn("xg", (F.col("xg") * 100).cast("bigint"))  # whole numbers add up much faster
    dealt = dealt.withColumn("position", choices(F.col("positions")))
    for c in ("team", "stage"):
        dealt = dealt.withColumn(c, choices(F.array(c)))
    views = dealt.groupBy("edition_id", *FILTERS, "player_key").agg(*[F.sum(c).alias(c) for c in ("appearances", *SUMS)])
    return views.withColumn("xg", (F.col("xg").cast("decimal(20,0)") / 100).cast(SUMS["xg"]))


def dashboard_cube(views: DataFrame) -> DataFrame:
    """Totals, number of players and leading player of each filter choice, from ``player_views``.

    The leader has the most goals and assists, then the most goals, then the
    first name key.
    """
    contributions = (F.col("goals") + F.col("assists")).alias("contributions")
    leader = F.min(F.struct((-(F.col("goals") + F.col("assists"))).alias("order"), (-F.col("goals")).alias("goals"), "player_key", contributions))
    cube = views.groupBy("edition_id", *FILTERS).agg(
        F.sum("appearances").alias("appearances"), F.count("*").alias("players"),
        *[F.sum(c).cast(t).alias(c) for c, t in SUMS.items()], leader.alias("leader"),
    )
    return cube.select(
        "edition_id", *FILTERS, "appearances", "players", *SUMS,
        F.col("leader.player_key").alias("leader"), F.col("leader.contributions").alias("leader_contributions"))


# --- SQL restatement (DuckDB, over views named as the raw tables) -----------

DASHBOARD_CUBE_SQL = f"""
WITH {sqltext.FPM_ED}, {sqltext.TEAM_MAP},
roles AS (SELECT DISTINCT edition_id, {sqltext.key_sql('player_name')} AS player_key, playing_role FROM players WHERE playing_role IS NOT NULL),
rows AS (
  SELECT p.*, coalesce(m.canonical, p.team_name) AS team FROM fpm_ed p LEFT JOIN team_map m ON m.k = {sqltext.key_sql('p.team_name')}),
placed AS (
  SELECT rows.*, playing_role AS position FROM rows JOIN roles USING (edition_id, player_key)
  UNION ALL SELECT *, 'All' FROM rows),
cubed AS (
  SELECT edition_id, CASE WHEN grouping(team) = 1 THEN 'All' ELSE team END AS team, position,
    CASE WHEN grouping(match_type) = 1 THEN 'All' ELSE match_type END AS stage, player_key,
    count(*) AS n, sum(goals) AS goals, sum(assists) AS assists, sum(xg) AS xg, sum(gk_saves) AS saves
  FROM placed GROUP BY edition_id, position, player_key, CUBE (team, match_type)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY edition_id, team, position, stage ORDER BY goals + assists DESC, goals DESC, player_key) AS r FROM cubed)
SELECT edition_id, team, position, stage, sum(n)::BIGINT AS appearances, count(*) AS players, sum(goals)::BIGINT AS goals,
  sum(assists)::BIGINT AS assists, sum(xg)::DECIMAL(18,2) AS xg, sum(saves)::BIGINT AS saves, max(player_key) FILTER (WHERE r = 1) AS leader,
  max(goals + assists) FILTER (WHERE r = 1)::BIGINT AS leader_contributions
FROM ranked GROUP BY ALL"""
