"""Loading sources, building and publishing the star, reloading and merging.

All jobs write through ``VersionedStore``: a new version is written in
full, checked, and committed last, so readers never see a partial set of
tables and a failed or stopped job leaves the previous version in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import sqltext
from touchline.functions.text import has_non_ascii
from touchline.operators.quality import anti_count
from touchline.plans.star import PUBLISHED, Star
from touchline.plans.storage import GROUP, NO_ROWS, VersionedStore, fresh_dir, new_version, shared_dir
from touchline.sources.readers import Sources, read_source
from touchline.sources.schemas import SOURCES


def write_table(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a new table under the shared folder and read it back.

    Reading the written table back cuts the lineage, so later actions start
    from the stored rows instead of recomputing the plan.
    """
    path = fresh_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# --- loading ----------------------------------------------------------------

def source_report(name: str, df: DataFrame) -> DataFrame:
    """One row: rows read, rows on a repeated key, rows with NULL key or required column."""
    spec = SOURCES[name]
    key = list(spec.key or ())
    key_null = F.lit(False)
    for k in key:
        key_null = key_null | F.col(k).isNull()
    req_null = F.lit(False)
    for r in spec.required:
        req_null = req_null | F.col(r).isNull()
    if key:
        per_key = df.groupBy(*key).agg(
            F.count("*").alias("n"),
            F.max(key_null.cast("int")).alias("kn"),
            F.count_if(req_null).alias("rn"),
        )
        out = per_key.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when((F.col("n") > 1) & (F.col("kn") == 0), F.col("n"))), F.lit(0)).alias("duplicate_keys"),
            F.coalesce(F.sum(F.when(F.col("kn") == 1, F.col("n"))), F.lit(0)).alias("null_keys"),
            F.coalesce(F.sum("rn"), F.lit(0)).alias("null_required"),
        )
    else:
        out = df.agg(
            F.count("*").alias("rows"), F.lit(0).alias("duplicate_keys"), F.lit(0).alias("null_keys"),
            F.count_if(req_null).alias("null_required"),
        )
    return out.select(
        F.lit(name).alias("table_name"),
        *[F.col(c).cast("bigint").alias(c) for c in ("rows", "duplicate_keys", "null_keys", "null_required")],
    ).withColumn(
        "accepted", (F.col("duplicate_keys") == 0) & (F.col("null_keys") == 0) & (F.col("null_required") == 0)
    )


def load_sources(spark: SparkSession, root: str, store: VersionedStore, version: str | None = None,
                 names: Sequence[str] = tuple(SOURCES), fmt: str = "parquet") -> tuple[str, DataFrame]:
    """Read each source against its declared schema and write it as a typed table.

    A missing or wrongly typed column fails the job before anything is
    written (for CSV, a value that does not parse fails the write).  Every
    row read is written unchanged; the report counts each table's rows and
    key and NOT NULL violations from the written copy.  Returns the version
    written to and the report.
    """
    version = version or new_version()
    frames = {n: read_source(spark, root, n, verify=True, fmt=fmt) for n in names}
    for n, df in frames.items():
        store.write(version, f"sources/{n}", df)
    report = None
    for n in names:
        part = source_report(n, store.read(f"sources/{n}", version))
        report = part if report is None else report.unionByName(part)
    return version, report


class StoredSources(Sources):
    """``Sources`` read from the typed copies of one stored version."""

    def __init__(self, spark: SparkSession, store: VersionedStore, version: str):
        super().__init__(spark, store.root)
        self.store = store
        self.version = version

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = self.store.read(f"sources/{name}", self.version)
        return self._raw[name]


# --- building the star ------------------------------------------------------

# How each published object finds its edition: directly by edition_id, or
# through its match number.
EDITION_SCOPED = {
    "dim_players": "edition_id",
    "dim_matches": "edition_id",
    "fact_team_match": "edition_id",
    "dim_podium": "edition_id",
    "fact_goals": "match_no",
    "fact_player_match": "match_no",
}
EDITIONS_PER_GROUP = 16
NO_EDITION = -1  # group of the rows that belong to no known edition


def edition_group(edition_id: str = "edition_id") -> Column:
    """The group of neighbouring editions that an edition is stored in."""
    return F.coalesce(F.floor(F.col(edition_id) / EDITIONS_PER_GROUP).cast("int"), F.lit(NO_EDITION))


def with_group(name: str, df: DataFrame, matches: DataFrame) -> DataFrame:
    """``df`` with the group that each row of the published object ``name`` is stored in.

    ``matches`` has the edition of every match; as these grow with the facts,
    they are never broadcast.  Objects that belong to no edition come back as
    they are.
    """
    how = EDITION_SCOPED.get(name)
    if how is None:
        return df
    if how == "edition_id":
        return df.withColumn(GROUP, edition_group())
    groups = matches.select("match_no", edition_group().alias("__group"))
    joined = df.join(groups.hint("merge"), "match_no", "left")
    return joined.select(*df.columns, F.coalesce("__group", F.lit(NO_EDITION)).alias(GROUP))


def write_star(star: Star, store: VersionedStore, version: str) -> dict[str, DataFrame]:
    """Write the nine published objects into ``version`` and return them as stored.

    Dimensions and facts are stored by groups of editions.
    """
    out = {}
    for name, df in star.objects().items():
        store.write(version, name, with_group(name, df, out.get("dim_matches")))
        out[name] = store.read(name, version)
    return out


def object_counts(objects: dict[str, DataFrame]) -> DataFrame:
    """One row per object: its row count."""
    out = None
    for name in PUBLISHED:
        part = objects[name].agg(F.count("*").alias("rows")).select(F.lit(name).alias("object"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def build_star_schema(spark: SparkSession, sources: Sources, store: VersionedStore) -> tuple[str, DataFrame]:
    """Repair the sources, model the star, publish all nine objects together.

    Raw and control tables are not published.  The new version becomes
    visible only after every object is written.
    """
    version = new_version()
    objects = write_star(Star(sources), store, version)
    store.commit(version, objects)
    return version, object_counts(objects)


# --- checks and full reload -------------------------------------------------

def star_checks(objects: dict[str, DataFrame]) -> DataFrame:
    """The integrity checks of a built star, one row per check with its offending count."""
    dm, dp, ftm = objects["dim_matches"], objects["dim_players"], objects["fact_team_match"]
    fpm, fg, venues, teams = objects["fact_player_match"], objects["fact_goals"], objects["venues"], objects["teams"]

    def dup(df: DataFrame, col: str) -> DataFrame:
        return df.agg((F.count("*") - F.count_distinct(col)).alias("n"))

    parts = {
        "duplicate_match_no": dup(dm, "match_no"),
        "duplicate_player_key": dup(dp, "player_key"),
        "team_rows_without_stats": ftm.agg(F.count_if(F.col("possession").isNull()).alias("n")),
        "orphan_scorers": anti_count(fg, "scorer_key", dp, "player_key"),
        "team_fact_bad_match": anti_count(ftm, "match_no", dm, "match_no"),
        "player_fact_bad_match": anti_count(fpm, "match_no", dm, "match_no"),
        "player_fact_bad_player": anti_count(fpm, "player_key", dp, "player_key"),
        "bad_venue": anti_count(dm, "stadium", venues, "stadium_name"),
        "encoding": teams.agg(F.when(F.count_if(has_non_ascii("team_name")) == 0, 1).otherwise(0).alias("n")),
    }
    out = None
    for name, df in parts.items():
        part = df.select(F.lit(name).alias("check_name"), F.col("n").cast("bigint").alias("offending"))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("passed", F.col("offending") == 0)


def full_reload(spark: SparkSession, root: str, store: VersionedStore, fmt: str = "parquet") -> tuple[str, bool, DataFrame]:
    """Replace all sources from ``root``, rebuild and check the star, switch if all pass.

    The typed sources and the star are written as a new version; the checks
    run on the written objects.  Only when every check passes is the version
    committed, so a failure or a stop leaves readers on the previous one.
    Returns (version, switched, report).
    """
    version, _ = load_sources(spark, root, store, fmt=fmt)
    star = Star(StoredSources(spark, store, version))
    objects = write_star(star, store, version)
    report = star_checks(objects)
    rows = report.collect()
    store.write(version, "reports/checks", spark.createDataFrame(rows, report.schema))
    passed = all(r["passed"] for r in rows)
    if passed:
        store.commit(version, objects)
    return version, passed, store.read("reports/checks", version)


# --- merging editions -------------------------------------------------------

def merge_editions(spark: SparkSession, store: VersionedStore, batch: Star) -> str:
    """Replace whole editions of the published star with the batch's rows.

    Editions are those of the batch's matches and players.  Only the groups of
    editions that hold one of them are read and written anew; the new version
    takes over the files of all others.  Within a group the rows of the batch's
    editions are removed (an anti join on edition_id, or on match_no through
    the old match dimension) and the batch's rows added; all other rows, those
    of no known edition included, are kept.  Repeating a merge gives the same
    rows, and a stopped merge leaves the old version.
    """
    old_version = store.current()
    if old_version is None:
        raise FileNotFoundError("merge needs a published star")
    new = batch.objects()
    # the batch's editions are read by every object's merge: compute them once
    shared_dir(spark)
    editions = (
        new["dim_matches"].select("edition_id")
        .unionByName(new["dim_players"].select("edition_id"))
        .where(F.col("edition_id").isNotNull()).distinct()
    ).checkpoint(eager=True)
    touched = {r[0] for r in editions.select(edition_group()).distinct().collect()}
    old = {n: store.read(n, old_version, touched) for n in EDITION_SCOPED}
    old_matches = old["dim_matches"].join(editions, "edition_id", "left_semi").select("match_no")
    new_matches = new["dim_matches"].join(editions, "edition_id", "left_semi").select("match_no")
    version, matches = new_version(), None
    for name in PUBLISHED:
        key, gone, come = EDITION_SCOPED.get(name), editions, editions
        df = new[name]
        if key == "match_no":
            gone, come = old_matches, new_matches
        if key:
            kept = old[name].join(gone, key, "left_anti").select(*df.columns)
            df = kept.unionByName(df.join(come, key, "left_semi").select(*df.columns))
        store.write(version, name, with_group(name, df, matches))
        if name == "dim_matches":
            matches = store.read(name, version)
    kept = [p for p in store.parts(old_version) if p.table in EDITION_SCOPED and p.group not in (*touched, NO_ROWS)]
    store.commit(version, PUBLISHED, kept)
    return version


# Sources whose rows belong to an edition through their match number.
MATCH_SCOPED_SOURCES = ("goals", "match_stats", "attack_stats", "defencestats")


def edition_batch(sources: Sources, keep=None) -> Sources:
    """The source rows of the editions ``keep`` selects, as a merge batch.

    ``keep`` is a Column condition on ``edition_id`` (all editions when
    None).  Matches and players belong to their own edition; goals,
    statistics and appearances to their match's edition; rows of no
    edition are left out.  Lookup tables pass unchanged.
    """
    keep = F.lit(True) if keep is None else keep
    fixtures = sources.raw("fixtures")
    matches = (
        fixtures.select("match_no", "edition_id").where(F.col("edition_id").isNotNull() & keep)
        .select("match_no").distinct()
    )
    out = Sources(sources.spark, sources.root)
    out.part_of = sources
    out.override("fixtures", fixtures.join(matches, "match_no", "left_semi"))
    out.override("players", sources.raw("players").where(F.col("edition_id").isNotNull() & keep))
    for name in MATCH_SCOPED_SOURCES:
        out.override(name, sources.raw(name).join(matches, "match_no", "left_semi"))
    return out


def edition_counts(store: VersionedStore) -> DataFrame:
    """Per edition of the published match dimension: matches and fact rows."""
    dm = store.read("dim_matches").select("match_no", "edition_id")
    matches = dm.groupBy("edition_id").agg(F.count("*").alias("matches"))
    team_rows = store.read("fact_team_match").groupBy("edition_id").agg(F.count("*").alias("team_rows"))
    goal_rows = store.read("fact_goals").join(dm, "match_no").groupBy("edition_id").agg(F.count("*").alias("goal_rows"))
    player_rows = store.read("fact_player_match").join(dm, "match_no").groupBy("edition_id").agg(
        F.count("*").alias("player_rows")
    )
    out = matches.join(team_rows, "edition_id", "left").join(goal_rows, "edition_id", "left").join(
        player_rows, "edition_id", "left"
    )
    return out.select(
        "edition_id", "matches",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("team_rows", "goal_rows", "player_rows")],
    )


# --- SQL restatements (DuckDB, over views named as the raw tables) ----------

def _load_report_sql(table: str) -> str:
    spec = SOURCES[table]
    key = list(spec.key or ())
    req = " OR ".join(f"{r} IS NULL" for r in spec.required) or "false"
    if not key:
        return (f"SELECT '{table}' AS table_name, count(*) AS rows, 0 AS duplicate_keys, 0 AS null_keys, "
                f"count(*) FILTER (WHERE {req}) AS null_required FROM {table}")
    key_null = " OR ".join(f"{k} IS NULL" for k in key)
    keys = ", ".join(key)
    return (
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows, "
        f"(SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} WHERE NOT ({key_null}) "
        f"GROUP BY {keys} HAVING count(*) > 1)) AS duplicate_keys, "
        f"(SELECT count(*) FROM {table} WHERE {key_null}) AS null_keys, "
        f"(SELECT count(*) FROM {table} WHERE {req}) AS null_required"
    )


LOAD_SOURCES_SQL = (
    "SELECT table_name, rows::BIGINT AS rows, duplicate_keys::BIGINT AS duplicate_keys, null_keys::BIGINT AS null_keys,"
    " null_required::BIGINT AS null_required,"
    " (duplicate_keys = 0 AND null_keys = 0 AND null_required = 0) AS accepted FROM (\n"
    + "\nUNION ALL ".join(_load_report_sql(t) for t in SOURCES)
    + ")"
)

_STAR_SQL = f"""{sqltext.FTM}, {sqltext.FPM}, {sqltext.PATCHED},
fg AS (SELECT new_match_no AS match_no, {sqltext.key_sql('scored_by')} AS scorer_key FROM patched),
dm AS (SELECT f.match_no, coalesce(v.canonical, f.stadium) AS stadium FROM fx f LEFT JOIN venue_map v ON v.k = lower(f.stadium)),
dp AS (SELECT *, {sqltext.key_sql('player_name')} AS player_key FROM (SELECT DISTINCT * FROM players)),
pod AS (SELECT edition_id FROM fxc WHERE group_name IN ('Final', '3rd Place'))"""

BUILD_STAR_SCHEMA_SQL = f"""
WITH {_STAR_SQL}
SELECT 'dim_players' AS object, (SELECT count(*) FROM dp) AS rows
UNION ALL SELECT 'dim_matches', (SELECT count(*) FROM dm)
UNION ALL SELECT 'fact_team_match', (SELECT count(*) FROM ftm)
UNION ALL SELECT 'fact_player_match', (SELECT count(*) FROM fpm)
UNION ALL SELECT 'fact_goals', (SELECT count(*) FROM fg)
UNION ALL SELECT 'dim_podium', (SELECT 2 * count(*) FROM pod)
UNION ALL SELECT 'teams', (SELECT count(*) FROM teams)
UNION ALL SELECT 'venues', (SELECT count(*) FROM venues)
UNION ALL SELECT 'edition_history', (SELECT count(*) FROM edition_history)"""

FULL_RELOAD_SQL = f"""
WITH {_STAR_SQL},
c AS (
  SELECT 'duplicate_match_no' AS check_name, (SELECT count(*) - count(DISTINCT match_no) FROM dm) AS offending
  UNION ALL SELECT 'duplicate_player_key', (SELECT count(*) - count(DISTINCT player_key) FROM dp)
  UNION ALL SELECT 'team_rows_without_stats', (SELECT count(*) FROM ftm WHERE possession IS NULL)
  UNION ALL SELECT 'orphan_scorers', (SELECT count(*) FROM fg WHERE scorer_key NOT IN (SELECT player_key FROM dp))
  UNION ALL SELECT 'team_fact_bad_match', (SELECT count(*) FROM ftm WHERE match_no NOT IN (SELECT match_no FROM dm))
  UNION ALL SELECT 'player_fact_bad_match', (SELECT count(*) FROM fpm WHERE match_no NOT IN (SELECT match_no FROM dm))
  UNION ALL SELECT 'player_fact_bad_player',
    (SELECT count(*) FROM fpm WHERE player_key IS NOT NULL AND player_key NOT IN (SELECT player_key FROM dp))
  UNION ALL SELECT 'bad_venue',
    (SELECT count(*) FROM dm WHERE stadium IS NOT NULL AND stadium NOT IN (SELECT stadium_name FROM venues))
  UNION ALL SELECT 'encoding',
    CASE WHEN (SELECT count(*) FROM teams WHERE regexp_matches(team_name, '[^\\x00-\\x7F]')) = 0 THEN 1 ELSE 0 END)
SELECT check_name, offending::BIGINT AS offending, offending = 0 AS passed FROM c"""
