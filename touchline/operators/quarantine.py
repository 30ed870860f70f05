"""Routing raw rows: the good ones go on, each bad one is set aside with its reason.

A load that rejects a whole file for one bad row, or that lets the row in,
is no use.  Here every row gets the first rule it breaks as its status.
Look-ups see all rows of the raw tables, so a row set aside in one table
never drags the rows that refer to it along.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import sqltext
from touchline.functions.text import name_key
from touchline.operators import clean

ACCEPTED = "accepted"
REPEAT = "repeat"


@dataclass(frozen=True)
class References:
    """The columns of a raw table that name something which must be known."""

    teams: tuple[str, ...]
    match: str | None = None
    stadium: str | None = None
    player: str | None = None


RAW_REFERENCES: dict[str, References] = {
    "fixtures": References(("home_team", "away_team"), stadium="stadium"),
    "match_stats": References(("team",), "match_no"),
    "goals": References(("scored_for", "scored_ag"), "match_no", player="scored_by"),
    "players": References(("team_name",)),
    "attack_stats": References(("team_name",), "match_no", player="player_name"),
    "defencestats": References(("team_name",), "match_no", player="player_name"),
}


def with_match(df: DataFrame, out: str, parents: DataFrame, keys: Mapping[str, Column], carry: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with ``out``: whether ``parents`` has a row whose columns equal ``keys``.

    ``carry`` columns of that row are added; they must be the same for all
    parents with the same key.  A NULL key matches nothing.
    """
    found = parents.select(*keys, *carry).dropDuplicates(list(keys)).withColumn("__found", F.lit(True))
    found = found.withColumnsRenamed({k: f"__key_{k}" for k in keys})
    same = reduce(Column.__and__, [value == F.col(f"__key_{k}") for k, value in keys.items()])
    joined = df.join(found, same, "left").withColumn(out, F.col("__found").isNotNull())
    return joined.drop("__found", *[f"__key_{k}" for k in keys])


def counted_by_match(df: DataFrame, match: str) -> DataFrame:
    """The distinct rows of ``df`` with ``__copies``, placed by ``match`` so that a look-up of the match moves none of them again.

    Rows go straight to their place and are counted there.  Only in a match with
    very many rows are they counted before the shuffle as well, so that a row
    sent millions of times never lands whole in one task.
    """
    crowded = df.groupBy(F.col(match).alias("__crowded")).agg(F.count("*").alias("n")).where(F.col("n") > clean.CROWDED_MATCH)
    here, crowded = F.col(match).eqNullSafe(F.col("__crowded")), F.broadcast(crowded.select("__crowded"))
    thinned = df.join(crowded, here, "left_semi").groupBy(*df.columns).agg(F.count("*").alias("__rows"))
    placed = df.join(crowded, here, "left_anti").withColumn("__rows", F.lit(1).cast("long")).unionByName(thinned).repartition(match)
    return placed.groupBy(*df.columns).agg(F.sum("__rows").alias("__copies"))


def route_rows(df: DataFrame, refs: References, fixtures: DataFrame, teams: DataFrame, venues: DataFrame, players: DataFrame) -> DataFrame:
    """The distinct rows of ``df`` with their ``status`` and ``rows``, how many rows that stands for.

    Of exact copies one is judged by the other rules and the rest are
    ``repeat``; they stay one row with a number, so a row sent a million
    times never crosses a shuffle so often.  Then, in this order:
    ``unknown_match``, ``unknown_team`` (by name key), ``unknown_stadium``
    (ignoring case), ``unknown_player`` (no player of the match's edition has
    the name key, or it is blank), else ``accepted``.
    """
    columns = df.columns
    out = counted_by_match(df, refs.match) if refs.match else df.groupBy(*columns).agg(F.count("*").alias("__copies"))
    status = F
    if refs.match:
        editions = fixtures.select(F.col("match_no").alias("match"), F.col("edition_id").alias("__edition"))
        out = with_match(out, "__match_known", editions, {"match": F.col(refs.match)}, carry=("__edition",))
        status = status.when(~F.col("__match_known"), "unknown_match")
    team_keys = teams.select(name_key("team_name").alias("team"))
    for c in refs.teams:
        out = with_match(out, f"__{c}_known", team_keys, {"team": name_key(c)})
    status = status.when(~reduce(Column.__and__, [F.col(f"__{c}_known") for c in refs.teams]), "unknown_team")
    if refs.stadium:
        out = with_match(out, "__stadium_known", venues.select(F.lower("stadium_name").alias("stadium")), {"stadium": F.lower(refs.stadium)})
        status = status.when(~F.col("__stadium_known"), "unknown_stadium")
    if refs.player:
        player_keys = players.select(F.col("edition_id").alias("edition"), name_key("player_name").alias("player")).where("player != ''")
        out = with_match(out, "__player_known", player_keys, {"edition": F.col("__edition"), "player": name_key(refs.player)})
        status = status.when(~F.col("__player_known"), "unknown_player")
    judged = F.struct(status.otherwise(ACCEPTED).alias("status"), F.lit(1).cast("long").alias("rows"))
    repeats = F.struct(F.lit(REPEAT).alias("status"), (F.col("__copies") - 1).alias("rows"))
    return out.select(*columns, F.inline(F.filter(F.array(judged, repeats), lambda r: r["rows"] > 0)))


# --- SQL restatement (DuckDB, over views named as the raw tables) -----------

def _routed_sql(table: str, refs: References) -> str:
    rules = [f"WHEN NOT ({' AND '.join(f'{sqltext.key_sql(c)} IN (SELECT k FROM tk)' for c in refs.teams)}) THEN 'unknown_team'"]
    if refs.match:
        rules.insert(0, f"WHEN {refs.match} NOT IN (SELECT match_no FROM fixtures) THEN 'unknown_match'")
    if refs.stadium:
        rules.append(f"WHEN lower({refs.stadium}) NOT IN (SELECT lower(stadium_name) FROM venues) THEN 'unknown_stadium'")
    if refs.player:
        rules.append(
            f"WHEN {sqltext.key_sql(refs.player)} = '' OR NOT EXISTS (SELECT 1 FROM pk JOIN ed USING (edition_id) "
            f"WHERE ed.match_no = t.{refs.match} AND pk.k = {sqltext.key_sql(f't.{refs.player}')}) THEN 'unknown_player'")
    return f"""
SELECT '{table}' AS table_name, status, sum(n)::BIGINT AS rows FROM (
  SELECT CASE {' '.join(rules)} ELSE 'accepted' END AS status, 1 AS n FROM (SELECT DISTINCT * FROM {table}) t
  UNION ALL SELECT 'repeat', (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})))
GROUP BY ALL HAVING sum(n) > 0"""


QUARANTINE_BAD_ROWS_SQL = f"""
WITH tk AS (SELECT DISTINCT {sqltext.key_sql('team_name')} AS k FROM teams),
ed AS (SELECT DISTINCT match_no, edition_id FROM fixtures),
pk AS (SELECT DISTINCT edition_id, {sqltext.key_sql('player_name')} AS k FROM players)
{' UNION ALL '.join(_routed_sql(t, r) for t, r in RAW_REFERENCES.items())}"""
