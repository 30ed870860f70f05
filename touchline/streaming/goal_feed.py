"""Streaming the goal feed into the goal fact, each goal kept once.

Goals arrive as Parquet files in a feed folder, late and sometimes more
than once.  The stream keeps the first copy of each ``goal_no`` with
``dropDuplicates`` and no watermark, so no goal is ever dropped for
lateness; the set of seen keys lives in the state store, which the
checkpoint makes durable.  The Parquet file sink commits each micro-batch
exactly once through its own log, so a stopped query resumes from its
checkpoint with neither loss nor duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.bands import upper_inclusive_band
from touchline.functions.text import name_key, title_case
from touchline.sources.schemas import SOURCES

# Keyed state of the streams lives in RocksDB on executor disk (and in the
# checkpoint), so the set of seen keys is not bounded by executor memory.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session names another store.

    Set before a query first starts; its checkpoint then keeps that store.
    """
    current = spark.conf.get(STATE_STORE_CONF, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)


GOAL_FACT_COLUMNS = (
    "goal_no", "match_no", "team", "opponent", "scorer_key", "assist_key", "minute", "half",
    "is_extra_time", "goal_type", "is_own_goal", "minute_bucket", "logged_at",
)


def goal_fact_rows(goals: DataFrame) -> DataFrame:
    """Goal-fact columns of raw goal rows (no patching; text kept as sent)."""
    gt = title_case("goal_type")
    return goals.select(
        "goal_no", "match_no",
        F.col("scored_for").alias("team"),
        F.col("scored_ag").alias("opponent"),
        name_key("scored_by").alias("scorer_key"),
        name_key("assist_by", blank_as_null=True).alias("assist_key"),
        "minute", "half",
        F.col("half").startswith("ET").alias("is_extra_time"),
        gt.alias("goal_type"),
        (gt == "Own Goal").alias("is_own_goal"),
        upper_inclusive_band("minute").alias("minute_bucket"),
        "logged_at",
    )


def goal_feed_stream(spark: SparkSession, feed_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The feed as a deduplicated stream of goal-fact rows."""
    raw = (
        spark.readStream.schema(SOURCES["goals"].schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(feed_dir)
    )
    return goal_fact_rows(raw.dropDuplicates(["goal_no"]))


def start_goal_feed(spark: SparkSession, feed_dir: str, target: str, checkpoint: str,
                    available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Start ingesting ``feed_dir`` into the goal-fact folder ``target``.

    With ``available_now`` the query processes what has arrived, in
    micro-batches of ``files_per_batch`` files, and stops; otherwise it
    keeps running.  Restarting with the same ``checkpoint`` resumes.
    """
    use_rocksdb_state(spark)
    writer = (
        goal_feed_stream(spark, feed_dir, files_per_batch).writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_goal_fact(spark: SparkSession, target: str) -> DataFrame:
    """The ingested goal fact; only batches the sink committed are read."""
    return spark.read.parquet(target).select(*GOAL_FACT_COLUMNS)
