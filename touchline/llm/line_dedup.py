"""Removal of lines repeated across documents, kept reversible.

An index holds the exact references of every long line: which documents it
stands in.  Lines that enough documents share are *repeated*; their hashes
also stand in cuckoo filters, one for each shard of the hash space.  A line
is looked up in the exact counts only if its shard's filter knows it, which
few lines of a corpus pass.

Inserting documents adds references and puts newly repeated lines into the
filters.  Deleting documents takes references away and deletes lines that are
no longer repeated from the filters, so the index is the same as if those
documents had never been there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.cuckoo import CuckooFilter, FilterFull
from touchline.plans.publish import write_table

SPACES = " \t\n\x0b\x0c\r"
SHARD_LINES = 200_000  # repeated lines that one filter holds
PROBE_LINES = 500_000  # references that one probing task gathers


def line_key(line: str, min_chars: int) -> tuple[int, int] | None:
    """128 bits naming a line without outer white space or ASCII case; None if it is short."""
    line = line.strip(SPACES)
    if len(line) < min_chars:
        return None
    digest = xxhash.xxh3_128_digest(line.encode("utf-8", "surrogatepass").lower())
    return int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True)


@dataclass(frozen=True)
class LineIndex:
    """Exact references (key, check, id), repeated lines (key, check, last_id), filters (shard, filter)."""

    references: DataFrame
    repeated: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int
    min_chars: int


def line_references(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """(key, check, id): one row for each document and distinct long line in it."""

    def refer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, checks = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = {line_key(line, min_chars) for line in (text.as_py() or "").split("\n")} - {None}
                ids += [doc] * len(found)
                keys += [k for k, _ in found]
                checks += [c for _, c in found]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (keys, checks, ids)], names=["key", "check", "id"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    return rows.mapInArrow(refer, "key long, check long, id long")


def _repeated(references: DataFrame, min_docs: int) -> DataFrame:
    counts = references.groupBy("key", "check").agg(F.count("*").alias("docs"), F.max("id").alias("last_id"))
    return counts.where(F.col("docs") >= min_docs).select("key", "check", "last_id")


def _with_shard(lines: DataFrame, shards: int) -> DataFrame:
    return lines.withColumn("shard", F.pmod(F.shiftright("key", 20), F.lit(shards)))


def _indexed(references: DataFrame, before: LineIndex | None, min_docs: int, min_chars: int) -> LineIndex:
    """The index over ``references``; filters are changed where they exist, else filled anew."""
    spark = references.sparkSession
    references = write_table(spark, references, "line-references")
    repeated = write_table(spark, _repeated(references, min_docs), "repeated-lines")
    shards = max(16, -(-repeated.count() // SHARD_LINES))
    if before is None or shards > 2 * before.shards:
        filters = _filled(_with_shard(repeated, shards))
    else:
        shards = before.shards
        filters = _changed(before, repeated, _with_shard(repeated, shards))
    return LineIndex(references, repeated, write_table(spark, filters, "line-filters"), shards, min_docs, min_chars)


def _filter_of(keys: np.ndarray) -> CuckooFilter:
    room = len(keys)
    while True:
        made = CuckooFilter.sized(room)
        try:
            made.insert(keys)
            return made
        except FilterFull:
            room *= 2


def _filter_row(shard: int, made: CuckooFilter) -> pa.Table:
    return pa.table({"shard": pa.array([shard], pa.int64()), "filter": pa.array([made.to_bytes()], pa.binary())})


def _filled(repeated: DataFrame) -> DataFrame:
    def fill(key: tuple, lines: pa.Table) -> pa.Table:
        return _filter_row(key[0].as_py(), _filter_of(lines.column("key").to_numpy()))

    return repeated.select("shard", "key").groupBy("shard").applyInArrow(fill, "shard long, filter binary")


def _changed(before: LineIndex, repeated: DataFrame, sharded: DataFrame) -> DataFrame:
    """The filters after the lines that became repeated, or ceased to be, are put in or deleted."""
    gained = repeated.join(before.repeated, ["key", "check"], "left_anti").withColumn("gained", F.lit(True))
    lost = before.repeated.join(repeated, ["key", "check"], "left_anti").withColumn("gained", F.lit(False))
    changes = _with_shard(gained.union(lost).select("key", "gained"), before.shards)

    def change(key: tuple, held: pa.Table, new: pa.Table) -> pa.Table:
        keys, gained = new.column("key").to_numpy(), new.column("gained").to_numpy()
        if not held.num_rows:
            return _filter_row(key[0].as_py(), _filter_of(keys[gained]))
        now = CuckooFilter.from_bytes(held.column("filter")[0].as_py())
        now.delete(keys[~gained])
        try:
            now.insert(keys[gained])
            return _filter_row(key[0].as_py(), now)
        except FilterFull:
            return pa.table({"shard": pa.array([key[0].as_py()], pa.int64()), "filter": pa.array([None], pa.binary())})

    changed = before.filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(change, "shard long, filter binary")
    changed = write_table(repeated.sparkSession, changed, "changed-filters")
    outgrown = sharded.join(changed.where("filter IS NULL").select("shard"), "shard", "left_semi")
    return changed.where("filter IS NOT NULL").union(_filled(outgrown))


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 5, min_chars: int = 40) -> LineIndex:
    """The index of all long lines of ``docs``.  Rows without an id are not indexed."""
    return _indexed(line_references(docs, id_col, text_col, min_chars).distinct(), None, min_docs, min_chars)


def insert_documents(index: LineIndex, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    """The index with the lines of further documents."""
    new = line_references(docs, id_col, text_col, index.min_chars)
    return _indexed(index.references.union(new).distinct(), index, index.min_docs, index.min_chars)


def delete_documents(index: LineIndex, ids: DataFrame, id_col: str = "doc_id") -> LineIndex:
    """The index without the documents whose ids are given."""
    gone = ids.select(F.col(id_col).cast("long").alias("id"))
    return _indexed(index.references.join(gone, "id", "left_anti"), index, index.min_docs, index.min_chars)


def _possible(references: DataFrame, index: LineIndex) -> DataFrame:
    """References whose line the filter of its shard knows.

    The references of a shard are dealt into parts by document, each met by a
    copy of the filter, so a line that many documents share is spread out.
    """
    parts = max(4, -(-references.count() // (PROBE_LINES * index.shards)))
    filters = index.filters.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    dealt = _with_shard(references, index.shards).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts).cast("long")))

    def probe(held: pa.Table, lines: pa.Table) -> pa.Table:
        lines = lines.select(["key", "check", "id"])
        if not held.num_rows or not lines.num_rows:
            return lines.slice(0, 0)
        known = CuckooFilter.from_bytes(held.column("filter")[0].as_py()).contains(lines.column("key").to_numpy())
        return lines.filter(pa.array(known))

    met = filters.groupBy("shard", "part").cogroup(dealt.groupBy("shard", "part"))
    return met.applyInArrow(probe, "key long, check long, id long")


def remove_repeated_lines(docs: DataFrame, index: LineIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines removed from all but the largest id that holds them.

    The text column is replaced; ``n_lines`` (before) and ``n_dropped`` are
    added.  A NULL or empty text is one empty line, and stays as it is.  Rows
    without an id keep their lines.  All documents must be in the index.
    """
    min_chars = index.min_chars
    found = _possible(index.references, index).join(index.repeated, ["key", "check"]).where("id < last_id")
    dropped = found.groupBy("id").agg(F.collect_set("key").alias("_dropped")).withColumnRenamed("id", "_id")

    @F.arrow_udf("struct<text: string, n_lines: long, n_dropped: long>")
    def without(texts: pa.Array, keys: pa.Array) -> pa.Array:
        kept, lines, gone = [], [], []
        for text, drop in zip(texts.to_pylist(), keys, strict=True):
            own = (text or "").split("\n")
            lines.append(len(own))
            if drop.is_valid:
                drop = set(drop.as_py())
                left = [x for x in own if (key := line_key(x, min_chars)) is None or key[0] not in drop]
                gone.append(len(own) - len(left))
                kept.append("\n".join(left))
            else:
                gone.append(0)
                kept.append(text)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(lines, pa.int64()), pa.array(gone, pa.int64())], names=["text", "n_lines", "n_dropped"]
        )

    joined = docs.drop("n_lines", "n_dropped").join(dropped, F.col(id_col).cast("long") == F.col("_id"), "left")
    made = joined.withColumn("_made", without(F.col(text_col), F.col("_dropped")))
    return made.withColumns({text_col: F.col("_made.text"), "n_lines": F.col("_made.n_lines"), "n_dropped": F.col("_made.n_dropped")}).drop("_made", "_dropped", "_id")
