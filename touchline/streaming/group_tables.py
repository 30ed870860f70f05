"""Live group-stage tables maintained from the match feed.

Matches arrive as Parquet files.  The stream keeps each ``match_no`` once
(state without watermark, so late matches still count), spells team names
as the team table does (a stream-static join against a small map), turns
each match into its two sides and keeps running totals per (edition,
group, team) in update mode.

Each micro-batch's updated rows are written by ``foreachBatch`` into a
folder of their own, named by batch id and a fresh attempt id, and never
overwritten.  Readers take, per team, the row of the highest batch id, so
a batch replayed after a stop (a second attempt with identical rows)
changes nothing, and an attempt that never finished leaves no data file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.clean import clean_team_names
from touchline.operators.model import unpivot_sides
from touchline.sources.schemas import SOURCES
from touchline.streaming.goal_feed import use_rocksdb_state

TABLE_KEY = ("edition_id", "group_name", "team")
TABLE_COLUMNS = (
    *TABLE_KEY, "played", "won", "drawn", "lost", "goals_for", "goals_against", "goal_diff", "points",
)


def group_table_totals(matches: DataFrame) -> DataFrame:
    """Group-stage standings from distinct, cleaned matches (batch or stream).

    A match without a score counts as played and lost for both sides and
    adds no goals.
    """
    group = matches.where(F.col("match_type") == "Group Stage")
    sides = unpivot_sides(group, ["edition_id", "group_name"])
    gf, ga = F.col("goals_for"), F.col("goals_against")
    scored = gf.isNotNull() & ga.isNotNull()
    agg = sides.groupBy(*TABLE_KEY).agg(
        F.count("*").alias("played"),
        F.count_if(scored & (gf > ga)).alias("won"),
        F.count_if(scored & (gf == ga)).alias("drawn"),
        F.count_if(~scored | (gf < ga)).alias("lost"),
        F.coalesce(F.sum(gf.cast("bigint")), F.lit(0).cast("bigint")).alias("goals_for"),
        F.coalesce(F.sum(ga.cast("bigint")), F.lit(0).cast("bigint")).alias("goals_against"),
    )
    return agg.select(
        *TABLE_KEY, "played", "won", "drawn", "lost", "goals_for", "goals_against",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_diff"),
        (F.col("won") * 3 + F.col("drawn")).alias("points"),
    )


def group_tables_stream(spark: SparkSession, feed_dir: str, teams: DataFrame, files_per_batch: int = 1) -> DataFrame:
    raw = (
        spark.readStream.schema(SOURCES["fixtures"].schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(feed_dir)
    )
    matches = clean_team_names(raw.dropDuplicates(["match_no"]), teams)
    return group_table_totals(matches)


def _batch_writer(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        path = f"{target}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(path)

    return write


def start_group_tables(spark: SparkSession, feed_dir: str, teams: DataFrame, target: str, checkpoint: str,
                       available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Start maintaining the group tables of ``feed_dir`` under ``target``."""
    use_rocksdb_state(spark)
    writer = (
        group_tables_stream(spark, feed_dir, teams, files_per_batch).writeStream
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(target))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_group_tables(spark: SparkSession, target: str) -> DataFrame:
    """Current standings: each team's row from the latest batch that updated it."""
    rows = spark.read.parquet(target)
    w = Window.partitionBy(*TABLE_KEY).orderBy(F.col("batch_id").desc(), F.col("attempt").asc())
    latest = rows.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1)
    return latest.select(*TABLE_COLUMNS)
