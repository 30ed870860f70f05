"""Where jobs write: the shared folder and versioned, all-or-nothing publishing.

Published tables live under a root folder as versions.  A version is
written in full first; only then is its commit marker written, and readers
always resolve the newest committed version.  A failed check or a stopped
job therefore leaves readers on the previous version, and a rerun writes a
fresh version instead of overwriting one that may be in use.  Everything is
plain Spark reads and writes, so it works on any file system Spark can use.
"""

from __future__ import annotations

import json
import tempfile
import time
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a
    laptop), a fresh folder is created and registered; on a cluster an
    absent setting is an error, since a machine-local folder would not be
    visible to the executors.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="touchline-")
    spark.sparkContext.setCheckpointDir(d)
    spark.conf.set("spark.checkpoint.dir", d)
    return d


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def new_version() -> str:
    """A version id that sorts in creation order."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


# Column by which a table is stored in groups; it is not part of the table that readers see.
GROUP = "stored_group"
NO_ROWS = -2  # stands for the groups of a table that has none
PART_FIELDS = "table string, stored string, group int, schema string"


@dataclass(frozen=True)
class Part:
    """A piece of a table: a group of rows, or the whole table (``group`` None), and the version that wrote it."""

    table: str
    stored: str
    group: int | None
    schema: str


class VersionedStore:
    """Named tables published together as committed versions under ``root``.

    A commit lists the parts that make up each table.  A new version can thus
    take over groups of rows from earlier ones: their files are neither read
    nor written again, and earlier versions stay readable.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._open: dict[tuple[str, str], StructType] = {}  # tables written but not committed
        self._committed: dict[str, list[Part]] = {}

    def path(self, version: str, name: str) -> str:
        return f"{self.root}/v/{version}/{name}"

    def write(self, version: str, name: str, df: DataFrame) -> None:
        """Write a table of a version that is not committed yet, by groups if it has the column ``GROUP``.

        The rows of a group are brought together first, large groups into several
        files, so that many groups do not mean many small files.
        """
        self._open[version, name] = df.schema
        if GROUP in df.columns:
            df.hint("rebalance", GROUP).write.mode("errorifexists").partitionBy(GROUP).parquet(self.path(version, name))
        else:
            df.write.mode("errorifexists").parquet(self.path(version, name))

    def _written(self, version: str, name: str) -> list[Part]:
        schema = self._open[version, name]
        groups = [None]
        if GROUP in schema.names:
            rows = self.spark.read.schema(schema).parquet(self.path(version, name)).select(GROUP).distinct()
            groups = sorted(r[0] for r in rows.collect())
        own = StructType([f for f in schema.fields if f.name != GROUP]).json()
        return [Part(name, version, g, own) for g in groups or [NO_ROWS]]

    def commit(self, version: str, names: Iterable[str], kept: Iterable[Part] = ()) -> None:
        """Make ``version`` visible; called after every table is complete.

        ``kept`` are parts of earlier versions that belong to this one too.
        """
        parts = [*kept, *(part for name in sorted(names) for part in self._written(version, name))]
        rows = F.from_json(F.lit(json.dumps([asdict(p) for p in parts])), f"array<struct<{PART_FIELDS}>>")
        marker = self.spark.range(1).select(F.lit(version).alias("version"), F.inline(rows))
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.root}/commits/{version}")
        self._open = {key: schema for key, schema in self._open.items() if key[0] != version}

    def _commits(self) -> DataFrame | None:
        try:
            return (
                self.spark.read.schema(f"version string, {PART_FIELDS}")
                .option("recursiveFileLookup", True)
                .json(f"{self.root}/commits")
            )
        except Exception as e:  # no commit folder yet
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return None
            raise

    def current(self) -> str | None:
        """Newest committed version, or None before the first commit."""
        commits = self._commits()
        if commits is None:
            return None
        row = commits.agg(F.max("version").alias("v")).first()
        return row["v"] if row else None

    def parts(self, version: str) -> list[Part]:
        """What a committed version consists of; empty for any other."""
        if version not in self._committed:
            commits = self._commits()
            rows = commits.where(F.col("version") == version).drop("version").collect() if commits is not None else []
            if not rows:
                return []
            self._committed[version] = [Part(*r) for r in rows]
        return self._committed[version]

    def tables(self, version: str | None = None) -> list[str]:
        version = version or self.current()
        return sorted({p.table for p in self.parts(version)}) if version else []

    def read(self, name: str, version: str | None = None, groups: Iterable[int] | None = None) -> DataFrame:
        """A table of the newest committed version, or of ``version``; only some ``groups`` of it if given."""
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        if (version, name) in self._open:
            return self.spark.read.schema(self._open[version, name]).parquet(self.path(version, name)).drop(GROUP)
        parts = [p for p in self.parts(version) if p.table == name]
        if not parts:
            return self.spark.read.parquet(self.path(version, name))
        wanted = None if groups is None else set(groups)
        chosen = [p for p in parts if p.group != NO_ROWS and (wanted is None or p.group in wanted)]
        schema = StructType.fromJson(json.loads(parts[0].schema))
        if not chosen:
            return self.spark.createDataFrame([], schema)
        paths = [self.path(p.stored, name) + ("" if p.group is None else f"/{GROUP}={p.group}") for p in chosen]
        return self.spark.read.schema(schema).parquet(*paths)
