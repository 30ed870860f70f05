"""A Spark session configured for these jobs.

Adaptive execution stays on so Spark sizes shuffle partitions, converts a
join to broadcast from real sizes and splits skewed join partitions at run
time.  The web UI is off: batch jobs need no server.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int = 8, app: str = "touchline",
                  driver_memory: str | None = None) -> SparkSession:
    """A session with these settings; ``master`` None keeps the launcher's choice.

    ``driver_memory`` sizes the one JVM of local mode; on a cluster the
    memory settings and the master come from the submit command instead.
    """
    builder = SparkSession.builder
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return (
        builder
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
