"""Cleaning: name keys, canonical spellings, category case and key-based patches.

Each operator is a ``DataFrame -> DataFrame`` function.  Lookups against the
small lookup tables (teams, venues) are joins with a key -> canonical map, which
Spark broadcasts if it is small enough; every repair is idempotent.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import sqltext
from touchline.functions.text import name_key, title_case


def add_name_key(df: DataFrame, col: str, out: str = "name_key", blank_as_null: bool = False) -> DataFrame:
    """Attach the accent-, case- and padding-free key of ``col`` as ``out``."""
    return df.withColumn(out, name_key(col, blank_as_null))


CROWDED_MATCH = 100_000  # rows; a match has about a hundred unless rows were sent again and again
ROWS_PER_TASK = 1_000_000  # player rows that take about half a GB while their copies collapse and they are joined


def player_parts(spark: SparkSession, rows: int) -> int | None:
    """Into how many parts to deal ``rows`` player rows, so that a part takes no more memory however many there are.

    None leaves it to Spark, where there are few rows for each core anyway.
    """
    parts = math.ceil(rows / ROWS_PER_TASK)
    return parts if parts > spark.sparkContext.defaultParallelism else None


def distinct_by_player(rows: DataFrame, key: str, match: str, name: str | None = None, parts: int | None = None) -> DataFrame:
    """The distinct ``rows``, placed by ``(key, match)`` so that a join on these needs no second shuffle.

    With ``name``, a column of player names, ``key`` is added as their name key.
    It places the rows but is worked out again where they arrive, so that no
    row carries its player's name through the network twice.

    Rows go straight to their place and copies collapse there.  Only in a match
    with very many rows do copies collapse before the shuffle as well, so that
    a row sent millions of times never lands whole in one task.  Both sides of
    a join need the same number of ``parts``; None leaves it to Spark.
    """
    crowded = rows.groupBy(F.col(match).alias("__crowded")).agg(F.count("*").alias("n")).where(F.col("n") > CROWDED_MATCH)
    here, crowded = F.col(match) == F.col("__crowded"), F.broadcast(crowded.select("__crowded"))
    thinned = rows.join(crowded, here, "left_semi").distinct()
    value = F.col(key) if name is None else name_key(name)
    placed = rows.join(crowded, here, "left_anti").unionByName(thinned).repartition(*([parts] if parts else []), value, match)
    return placed.withColumn(key, value).distinct()


def canonical_by_key(reference: DataFrame, name_col: str) -> DataFrame:
    """Map ``(map_key, canonical)`` from each name key to the one name holding it.

    Keys shared by several distinct reference names are left out, so an
    ambiguous spelling is never rewritten.
    """
    return (
        reference.select(F.col(name_col).alias("canonical"))
        .where(F.col("canonical").isNotNull())
        .distinct()
        .withColumn("map_key", name_key("canonical"))
        .groupBy("map_key")
        .agg(F.min("canonical").alias("canonical"), F.count("*").alias("n"))
        .where(F.col("n") == 1)
        .drop("n")
    )


def canonical_ignoring_case(reference: DataFrame, name_col: str) -> DataFrame:
    """Map ``(map_key, canonical)`` from lower-cased name to the one name holding it."""
    return (
        reference.select(F.col(name_col).alias("canonical"))
        .where(F.col("canonical").isNotNull())
        .distinct()
        .withColumn("map_key", F.lower("canonical"))
        .groupBy("map_key")
        .agg(F.min("canonical").alias("canonical"), F.count("*").alias("n"))
        .where(F.col("n") == 1)
        .drop("n")
    )


def remap_columns(df: DataFrame, cols: Sequence[str], mapping: DataFrame, key_fn) -> DataFrame:
    """Replace each value of ``cols`` whose ``key_fn`` matches a map key.

    ``mapping`` holds ``(map_key, canonical)`` with unique keys; it is joined
    once per column, and values without a match are kept as read.
    """
    out = df
    for c in cols:
        m = mapping.select(F.col("map_key").alias(f"__k_{c}"), F.col("canonical").alias(f"__v_{c}"))
        out = (
            out.join(m, key_fn(F.col(c)) == F.col(f"__k_{c}"), "left")
            .withColumn(c, F.coalesce(F.col(f"__v_{c}"), F.col(c)))
            .drop(f"__k_{c}", f"__v_{c}")
        )
    return out.select(*df.columns)


TEAM_COLUMNS = ("home_team", "away_team", "winner")


def team_map(teams: DataFrame) -> DataFrame:
    """Name key -> team spelling."""
    return canonical_by_key(teams, "team_name")


def venue_map(venues: DataFrame) -> DataFrame:
    """Lower-cased name -> venue spelling."""
    return canonical_ignoring_case(venues, "stadium_name")


def clean_team_names(df: DataFrame, teams: DataFrame, cols: Sequence[str] = TEAM_COLUMNS,
                     mapping: DataFrame | None = None) -> DataFrame:
    """Spell team names as the team table does, matching on the name key.

    ``mapping`` may be a prepared ``team_map(teams)`` shared by several calls.
    """
    return remap_columns(df, cols, team_map(teams) if mapping is None else mapping, name_key)


def clean_stadiums(df: DataFrame, venues: DataFrame, cols: Sequence[str] = ("stadium",),
                   mapping: DataFrame | None = None) -> DataFrame:
    """Spell stadiums as the venue table does, matching while ignoring case."""
    return remap_columns(df, cols, venue_map(venues) if mapping is None else mapping, F.lower)


def remap_values(fixtures: DataFrame, teams: DataFrame, venues: DataFrame, with_changes: bool = False,
                 teams_map: DataFrame | None = None, venues_map: DataFrame | None = None) -> DataFrame:
    """Canonical team and stadium names in the match table.

    Team names (home, away, winner) take the team table's spelling with the
    same name key; a stadium equal to one venue name ignoring case takes that
    venue's spelling.  Other values, ``Draw`` included, stay as read.  With
    ``with_changes`` a ``changed`` column counts the rewritten cells.
    """
    cols = (*TEAM_COLUMNS, "stadium")
    raw = fixtures
    if with_changes:
        raw = fixtures.select("*", *[F.col(c).alias(f"__raw_{c}") for c in cols])
    out = clean_stadiums(clean_team_names(raw, teams, mapping=teams_map), venues, mapping=venues_map)
    if not with_changes:
        return out
    changed = sum(
        (~F.col(c).eqNullSafe(F.col(f"__raw_{c}"))).cast("int") for c in cols
    )
    return out.withColumn("changed", changed.cast("int")).drop(*[f"__raw_{c}" for c in cols])


def normalize_case(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Title-case categories so that case variants merge (``Own goal`` -> ``Own Goal``)."""
    out = df
    for c in cols:
        out = out.withColumn(c, title_case(c))
    return out


def patch_by_key(df: DataFrame, key: str, column: str, patches: DataFrame) -> DataFrame:
    """Overwrite ``column`` on the rows whose ``key`` a patch table names.

    ``patches`` holds (key, value) rows with unique keys, e.g. one goal
    moved to another match.  It is joined once; rows it does not name keep their value, and applying the same
    patches twice changes nothing.
    """
    p = patches.select(F.col(key).alias("__pk"), F.col(column).alias("__pv"), F.lit(True).alias("__hit"))
    out = df.join(p, df[key] == p["__pk"], "left")
    return out.withColumn(column, F.when(F.col("__hit"), F.col("__pv")).otherwise(F.col(column))).select(*df.columns)


def patch_misfiled_goals(goals: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Move each goal filed under the wrong match to the neighbour it belongs to.

    A goal fits a match when its two team keys (credited side and opponent)
    equal the match's two team keys as a set.  A goal that fits its own
    match, or whose match is unknown, stays; otherwise it moves to the
    previous or next match number that it fits, the lower when both do.
    Adds ``match_no_before`` and ``patched``.

    Each fixture is offered to the goals of its own and its two neighbouring
    match numbers, so one equi-join on the goal's match number finds every
    candidate (adaptive execution may split a match number holding very many
    goals); the per-goal decision then groups on the goal number.  The
    candidates, three for each match, are too many to broadcast.
    """
    fx = fixtures.select(
        "match_no",
        F.least(name_key("home_team"), name_key("away_team")).alias("__lo"),
        F.greatest(name_key("home_team"), name_key("away_team")).alias("__hi"),
    )
    # offset d: the fixture is the goal's match number + d
    candidates = fx.select(
        F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("__d"), "*"
    ).select((F.col("match_no") - F.col("__d")).alias("__goal_match"), "__d", "__lo", "__hi")

    g_lo = F.least(name_key("scored_for"), name_key("scored_ag"))
    g_hi = F.greatest(name_key("scored_for"), name_key("scored_ag"))
    g = goals.withColumn("__glo", g_lo).withColumn("__ghi", g_hi)
    joined = g.join(candidates.hint("merge"), g["match_no"] == candidates["__goal_match"], "left")
    fits = (F.col("__lo") == F.col("__glo")) & (F.col("__hi") == F.col("__ghi"))

    def any_at(d: int, cond=None):
        c = F.col("__d") == d
        if cond is not None:
            c = c & cond
        return F.max(F.coalesce(c, F.lit(False)))

    rest = [c for c in goals.columns if c != "goal_no"]
    decided = joined.groupBy("goal_no").agg(
        *[F.any_value(c).alias(c) for c in rest],
        any_at(0).alias("__own_exists"),
        any_at(0, fits).alias("__fit_own"),
        any_at(-1, fits).alias("__fit_prev"),
        any_at(1, fits).alias("__fit_next"),
    )
    new_match = (
        F.when(~F.col("__own_exists") | F.col("__fit_own"), F.col("match_no"))
        .when(F.col("__fit_prev"), F.col("match_no") - 1)
        .when(F.col("__fit_next"), F.col("match_no") + 1)
        .otherwise(F.col("match_no"))
    )
    return decided.select(
        *[
            (new_match.alias("match_no") if c == "match_no" else F.col(c))
            for c in goals.columns
        ],
        F.col("match_no").alias("match_no_before"),
        (new_match != F.col("match_no")).alias("patched"),
    )


# --- SQL restatements (DuckDB, over views named as the raw tables) ----------

ADD_NAME_KEY_SQL = f"""
SELECT player_name, team_name, match_no, {sqltext.key_sql('player_name')} AS name_key FROM attack_stats"""

REMAP_VALUES_SQL = f"""
WITH {sqltext.CLEAN_FIXTURES}
SELECT c.match_no, c.home_team, c.away_team, c.winner, c.stadium,
  CAST((c.home_team IS DISTINCT FROM f.home_team)::INT + (c.away_team IS DISTINCT FROM f.away_team)::INT
     + (c.winner IS DISTINCT FROM f.winner)::INT + (c.stadium IS DISTINCT FROM f.stadium)::INT AS INT) AS changed
FROM fxc c JOIN fx f ON f.match_no = c.match_no"""

NORMALIZE_CASE_SQL = f"""
SELECT goal_no, goal_type AS goal_type_raw, {sqltext.title_sql('goal_type')} AS goal_type
FROM (SELECT DISTINCT * FROM goals)"""

PATCH_MISFILED_GOALS_SQL = f"""
WITH {sqltext.FX}, {sqltext.PATCHED}
SELECT goal_no, match_no_before, new_match_no AS match_no, new_match_no <> match_no_before AS patched FROM patched"""
