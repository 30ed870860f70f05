"""What a refreshed delivery changes, before it replaces the data.

Comparing row by row would move both deliveries through the network whole.
So the deliveries are compared in two steps: first by a checksum for each
match (for players: each edition), which the scan adds up on the spot, then by
row in those only whose checksums differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.plans.publish import write_table
from touchline.sources.readers import Sources
from touchline.sources.schemas import SOURCES

COMPARED = ("fixtures", "match_stats", "goals", "players", "attack_stats", "defencestats")
CHANGES = ("added", "removed", "changed")


def _with_edition(df: DataFrame, editions: DataFrame) -> DataFrame:
    """``df`` with ``__edition``: its own edition_id, else that of its match."""
    if "edition_id" in df.columns:
        return df.withColumn("__edition", F.col("edition_id"))
    return df.join(editions, "match_no", "left").select(*df.columns, "__edition")


def _row_hash(columns: list[str]) -> Column:
    # a hash skips NULLs, so where they stand is hashed as well
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def differing(both: DataFrame, by: str, columns: list[str]) -> DataFrame:
    """``__suspect``: every value of ``by`` whose rows may differ between the deliveries in ``both``.

    Rows of the new delivery add their hash to the sum and those of the old one
    take it away, so equal deliveries leave 0.  A value that only repeats a row
    more often is named too; the comparison by row clears it.
    """
    h, sign = _row_hash(columns), F.when(F.col("__new"), 1).otherwise(-1)
    halves = {"low": h.bitwiseAND(F.lit(0xFFFFFFFF)), "high": F.shiftrightunsigned(h, 32)}
    sums = both.groupBy(by).agg(F.sum(sign).alias("rows"), *[F.sum(half * sign).alias(name) for name, half in halves.items()])
    return sums.where("rows != 0 OR low != 0 OR high != 0").select(F.col(by).alias("__suspect"))


def changed_rows(name: str, old: DataFrame, new: DataFrame, editions: DataFrame) -> DataFrame:
    """(edition_id, change, old, new): every row of table ``name`` that differs, old values beside new.

    Rows pair by the columns that identify a row; tables without any pair only
    equal rows, so there a changed row is one removed and one added.  Exact
    repeats count once.  NULL equals NULL.
    """
    columns = SOURCES[name].columns
    key = list(SOURCES[name].copies_by or columns)
    both = old.select(*columns).withColumn("__new", F.lit(False)).unionByName(new.select(*columns).withColumn("__new", F.lit(True)))
    by = "match_no" if "match_no" in columns else "edition_id"
    # once written, the few that differ are known to be few, and the rows are picked where they are read
    suspects = write_table(both.sparkSession, differing(both, by, columns), f"differing-{name}")
    rows = _with_edition(both.join(suspects, F.col(by).eqNullSafe(F.col("__suspect")), "left_semi"), editions)
    row = F.struct(*columns)
    pairs = rows.groupBy(*[F.col(c).alias(f"__{c}") for c in key]).agg(
        F.any_value("__edition", True).alias("edition_id"),
        F.any_value(F.when(~F.col("__new"), row), True).alias("old"), F.any_value(F.when(F.col("__new"), row), True).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return pairs.where(~F.col("old").eqNullSafe(F.col("new"))).select("edition_id", change.alias("change"), "old", "new")


def reload_changes(old: Sources, new: Sources, matches: DataFrame) -> DataFrame:
    """Rows that ``new`` adds, removes and changes against ``old``, by table and edition.

    ``matches`` holds the edition_id of every match_no of either delivery.  The
    rows themselves are written under the shared folder, one table for each
    source.  Editions without a difference have no row.
    """
    editions = matches.select("match_no", F.col("edition_id").alias("__edition")).dropDuplicates(["match_no"])
    out = None
    for name in COMPARED:
        changes = write_table(old.spark, changed_rows(name, old.raw(name), new.raw(name), editions), f"changes-{name}")
        counts = changes.groupBy("edition_id").agg(*[F.count_if(F.col("change") == c).alias(c) for c in CHANGES])
        part = counts.select(F.lit(name).alias("table_name"), "edition_id", *CHANGES)
        out = part if out is None else out.unionByName(part)
    return out
