"""Live repair of misfiled goals, and which matches still miss goals.

Matches and goals arrive in any order.  One stream keeps a log of what is
known so far: matches, goals as they were sent, goals whose own match names
other teams (``misfiled``), and goals whose teams play in a neighbouring match
(``fits``).  A goal moves once both of the last two are known.  They come from
one stream-to-stream join without a watermark, so nothing is ever too late.

Rows of the log only say what stays true, and readers take each match and
goal once.  The order of arrival therefore never changes the result, and a
stream started again goes on from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.text import name_key
from touchline.sources.schemas import SOURCES
from touchline.streaming.goal_feed import use_rocksdb_state

LOG_COLUMNS = {"match_no": "long", "edition_id": "long", "declared": "int", "goal_no": "long", "sent_match_no": "long"}


def _teams(one: str, other: str) -> list:
    """The keys of two teams, whichever comes first."""
    keys = name_key(one), name_key(other)
    return [F.least(*keys).alias("first_team"), F.greatest(*keys).alias("second_team")]


def goal_evidence(goals: DataFrame, fixtures: DataFrame) -> DataFrame:
    """What matches say about the goals filed under them or beside them, for batches or streams.

    Each match is offered to the goals of its own number and of both neighbours.
    """
    sent = goals.select("goal_no", F.col("match_no").alias("sent_match_no"), F.struct(*_teams("scored_for", "scored_ag")).alias("goal_teams"))
    near = F.explode(F.array(*[F.col("match_no") + d for d in (-1, 0, 1)]))
    offered = fixtures.select("match_no", near.alias("offered_to"), F.struct(*_teams("home_team", "away_team")).alias("match_teams"))
    own, fits = F.col("match_no") == F.col("sent_match_no"), F.col("goal_teams") == F.col("match_teams")
    met = sent.join(offered, F.col("sent_match_no") == F.col("offered_to")).where(own != fits)
    return met.select(F.when(own, "misfiled").otherwise("fits").alias("kind"), "goal_no", "sent_match_no", "match_no")


def match_log(goals: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Matches, goals as sent and the evidence on them, told apart by ``kind``; only evidence is free of copies."""
    parts = [
        fixtures.select(F.lit("match").alias("kind"), "match_no", "edition_id", (F.col("htg") + F.col("atg")).alias("declared")),
        goals.select(F.lit("sent").alias("kind"), "goal_no", F.col("match_no").alias("sent_match_no")),
        goal_evidence(goals.dropDuplicates(["goal_no"]), fixtures.dropDuplicates(["match_no"])),
    ]
    rows = [p.select("kind", *[(F.col(c) if c in p.columns else F.lit(None)).cast(t).alias(c) for c, t in LOG_COLUMNS.items()]) for p in parts]
    return rows[0].union(rows[1]).union(rows[2])


def start_match_check(spark: SparkSession, goal_feed: str, match_feed: str, target: str, checkpoint: str,
                      available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Start logging both feeds under ``target``; a restart with the same ``checkpoint`` resumes."""
    use_rocksdb_state(spark)

    def feed(name: str, path: str) -> DataFrame:
        return spark.readStream.schema(SOURCES[name].schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)

    log = match_log(feed("goals", goal_feed), feed("fixtures", match_feed))
    writer = log.writeStream.format("parquet").partitionBy("kind").option("path", target).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _read_log(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(", ".join(f"{c} {t}" for c, t in {**LOG_COLUMNS, "kind": "string"}.items())).parquet(target)


def read_corrected_goals(spark: SparkSession, target: str) -> DataFrame:
    """(goal_no, sent_match_no, match_no): every goal that has arrived, and the match it belongs to as far as known.

    A goal that fits the matches on both sides goes to the lower number.
    """
    goals = _read_log(spark, target).where("kind != 'match'").groupBy("goal_no").agg(
        F.any_value("sent_match_no").alias("sent_match_no"), F.bool_or(F.col("kind") == "misfiled").alias("misfiled"),
        F.min(F.when(F.col("kind") == "fits", F.col("match_no"))).alias("fits"))
    moved = F.when(F.col("misfiled"), F.col("fits"))
    return goals.select("goal_no", "sent_match_no", F.coalesce(moved, "sent_match_no").alias("match_no"))


def read_match_check(spark: SparkSession, target: str, goals: DataFrame | None = None) -> DataFrame:
    """Each match with the goals sent under it, those that belong to it, and whether these make up its score.

    ``goals`` are the corrected goals if they are already stored.  ``agrees`` is NULL for a match without a score.
    """
    goals = read_corrected_goals(spark, target) if goals is None else goals
    filed = goals.select(F.inline(F.array(
        F.struct(F.col("sent_match_no").alias("goal_match"), F.lit(1).alias("sent"), F.lit(0).alias("corrected")),
        F.struct(F.col("match_no").alias("goal_match"), F.lit(0).alias("sent"), F.lit(1).alias("corrected")))))
    counts = filed.groupBy("goal_match").agg(F.sum("sent").alias("sent"), F.sum("corrected").alias("corrected"))
    matches = _read_log(spark, target).where("kind = 'match'").dropDuplicates(["match_no"])
    corrected = F.coalesce("corrected", F.lit(0).cast("long"))
    return matches.join(counts, F.col("match_no") == F.col("goal_match"), "left").select(
        "match_no", "edition_id", F.coalesce("sent", F.lit(0).cast("long")).alias("goals_sent"),
        corrected.alias("goals_corrected"), "declared", (corrected == F.col("declared")).alias("agrees"))
