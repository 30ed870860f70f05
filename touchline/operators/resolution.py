"""Scorers and assisters that match no registered player, and who they may be.

Names are the only link from goals to players.  A name that matches nobody is
listed in its raw spelling for whoever corrects the source, with the nearest
registered names as evidence.  No key is ever changed here: two people with
similar names must not become one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import sqltext
from touchline.functions.text import name_key


def unresolved_names(fact_goals: DataFrame, goal_reports: DataFrame, fixtures: DataFrame, players: DataFrame) -> DataFrame:
    """(source, match_no, edition_id, role, name): one row for each goal whose scorer or assister is nobody known.

    A name is known if any squad of the same edition has a player with its
    name key.  A goal without a scorer counts as unresolved, one without an
    assister does not.
    """
    def roles(df: DataFrame, source: str, scorer: str, assist: str) -> DataFrame:
        named = F.array(F.struct(F.lit("scorer").alias("role"), F.col(scorer).alias("name")), F.struct(F.lit("assist").alias("role"), F.col(assist).alias("name")))
        return df.select(F.lit(source).alias("source"), "match_no", F.inline(named))

    names = roles(fact_goals, "goals", "scorer_name", "assist_name").unionByName(roles(goal_reports, "goal_reports", "scored_by", "assist_by"))
    keyed = names.withColumn("__key", name_key("name")).where("role = 'scorer' OR __key != ''")
    editions = fixtures.select("match_no", "edition_id").dropDuplicates(["match_no"])
    known = players.select("edition_id", name_key("player_name").alias("__key")).where("__key != ''").distinct()
    placed = keyed.join(editions, "match_no", "left")
    return placed.join(known, ["edition_id", "__key"], "left_anti").select("source", "match_no", "edition_id", "role", "name")


def resolution_report(unresolved: DataFrame) -> DataFrame:
    """Unresolved names in their raw spelling, with the number of goals, from ``unresolved_names``."""
    return unresolved.groupBy("source", "edition_id", "role", "name").agg(F.count("*").alias("goals"))


def _sorted_words(words: Column) -> Column:
    return F.array_join(F.array_sort(words), " ")


def nearest_players(unresolved: DataFrame, fixtures: DataFrame, players: DataFrame) -> DataFrame:
    """(match_no, name, player_id, player_name, distance): the registered players nearest to each unresolved name.

    Candidates are the players of the match's two teams, so each name meets two
    squads, not a whole edition.  The distance is the number of characters to
    insert, delete or replace between the name keys, whatever the order of
    their words.  A first name given as an initial is compared with initials.
    All equally near candidates are listed.
    """
    names = unresolved.select("match_no", "name").where(name_key("name") != "").distinct()
    teams = fixtures.dropDuplicates(["match_no"]).select("match_no", "edition_id", F.explode(F.array_distinct(F.array(name_key("home_team"), name_key("away_team")))).alias("team"))
    squads = players.dropDuplicates(["player_id"]).select("edition_id", name_key("team_name").alias("team"), "player_id", "player_name")
    pairs = names.join(teams, "match_no").join(squads, ["edition_id", "team"])
    own, other = F.split(name_key("name"), " "), F.split(name_key("player_name"), " ")
    initial = F.concat(F.substring(F.get(other, F.lit(0)), 1, 1), F.lit("."))
    shortened = F.when(F.get(own, F.lit(0)).rlike(r"^\p{L}\.$"), F.concat(F.array(initial), F.slice(other, 2, F.size(other)))).otherwise(other)
    near = pairs.withColumn("distance", F.levenshtein(_sorted_words(own), _sorted_words(shortened)))
    candidates = F.collect_list(F.struct("distance", "player_id", "player_name"))
    listed = near.groupBy("match_no", "name").agg(F.min("distance").alias("__least"), candidates.alias("__all"))
    nearest = listed.select("match_no", "name", F.inline(F.filter("__all", lambda c: c["distance"] == F.col("__least"))))
    return nearest.select("match_no", "name", "player_id", "player_name", "distance")


# --- SQL restatements (DuckDB, over views named as the raw tables) ----------

_UNRESOLVED_SQL = f"""{sqltext.FACT_GOALS},
named AS (
  SELECT 'goals' AS source, match_no, 'scorer' AS role, scorer_name AS name FROM fg
  UNION ALL SELECT 'goals', match_no, 'assist', assist_name FROM fg
  UNION ALL SELECT 'goal_reports', match_no, 'scorer', scored_by FROM (SELECT DISTINCT * FROM goal_reports)
  UNION ALL SELECT 'goal_reports', match_no, 'assist', assist_by FROM (SELECT DISTINCT * FROM goal_reports)),
known AS (SELECT DISTINCT edition_id, {sqltext.key_sql('player_name')} AS k FROM players),
unresolved AS (
  SELECT n.*, fx.edition_id FROM named n LEFT JOIN fx ON fx.match_no = n.match_no
  WHERE (role = 'scorer' OR {sqltext.key_sql('name')} <> '') AND NOT EXISTS (
    SELECT 1 FROM known WHERE known.edition_id = fx.edition_id AND k = {sqltext.key_sql('n.name')} AND k <> ''))"""

SCORER_RESOLUTION_BY_EDITION_SQL = f"""
WITH {_UNRESOLVED_SQL}
SELECT source, edition_id, role, name, count(*) AS goals FROM unresolved GROUP BY ALL"""

SUGGEST_REGISTERED_PLAYERS_SQL = f"""
WITH {_UNRESOLVED_SQL},
names AS (SELECT DISTINCT match_no, edition_id, name, string_split({sqltext.key_sql('name')}, ' ') AS own FROM unresolved WHERE {sqltext.key_sql('name')} <> ''),
squads AS (SELECT DISTINCT player_id, player_name, edition_id, {sqltext.key_sql('team_name')} AS team, string_split({sqltext.key_sql('player_name')}, ' ') AS other FROM players),
pairs AS (
  SELECT n.match_no, name, player_id, player_name, own,
    CASE WHEN regexp_matches(own[1], '^\\pL\\.$') THEN list_prepend(other[1][1] || '.', other[2:]) ELSE other END AS other
  FROM names n JOIN fx ON fx.match_no = n.match_no
  JOIN squads s ON s.edition_id = n.edition_id AND s.team IN ({sqltext.key_sql('home_team')}, {sqltext.key_sql('away_team')})),
near AS (SELECT *, levenshtein(list_aggregate(list_sort(own), 'string_agg', ' '), list_aggregate(list_sort(other), 'string_agg', ' ')) AS distance FROM pairs)
SELECT match_no, name, player_id, player_name, distance::INT AS distance FROM near
QUALIFY distance = min(distance) OVER (PARTITION BY match_no, name)"""
