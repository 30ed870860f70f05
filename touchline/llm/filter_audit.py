"""How filters on documents overlap, for every order in which they could be applied.

With five filters there are 32 subsets of them.  Each document becomes a 32-bit word:
bit S is set if the document survives the filters of subset S.  Counting the set bits
at every position over all words gives the survivors of every subset, and differences
between them answer for every order what a filter removes and what it costs.

Bits are counted with carry-save adders: three words are added bit by bit into a word
of sums and a word of carries, so a pass over n words leaves n / 2 words of twice the
weight, and no document is ever unpacked into single bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_FILTERS = 5
SUBSETS = np.arange(1 << MOST_FILTERS)
#: For each set of failed filters, the word of subsets that a document survives.
SURVIVAL = np.array([sum(1 << int(s) for s in SUBSETS if not s & failed) for failed in SUBSETS], dtype=np.uint32)


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set, lowest bit first."""
    counts, weight = np.zeros(32, dtype=np.int64), 1
    while words.size:
        carries = []
        while words.size > 2:
            third = -(-words.size // 3)
            a, b, c = np.concatenate([words, np.zeros(3 * third - words.size, dtype=np.uint32)]).reshape(3, third)
            carries.append((a & b) | (c & (a ^ b)))
            words = a ^ b ^ c
        counts += weight * ((words[:, None] >> np.arange(32, dtype=np.uint32)) & 1).sum(axis=0, dtype=np.int64)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def repeats(docs: DataFrame, id_col: str, digest_col: str, out: str) -> DataFrame:
    """``docs`` with ``out``: whether a row with a smaller id has the same digest.

    Rows without an id come after all others.  The join is on the id as well, so that
    many copies of one text are spread over all tasks.
    """
    firsts = docs.groupBy(F.col(digest_col).alias("_digest")).agg(F.min(id_col).alias("_first"))
    same = F.col(id_col).eqNullSafe(F.col("_first")) & F.col(digest_col).eqNullSafe(F.col("_digest"))
    joined = docs.drop(out).join(firsts.withColumn("_found", F.lit(True)), same, "left")
    return joined.withColumn(out, F.col("_found").isNull()).drop("_digest", "_first", "_found")


def subset_survivors(docs: DataFrame, filters: dict[str, str], part_col: str, marks: list[str]) -> DataFrame:
    """(part, mark, subset, survivors): documents of each part that survive each subset of the filters.

    ``mark`` 0 counts all documents; mark i only those where column ``marks[i - 1]`` is true.
    Bit j of ``subset`` stands for the j-th filter.
    """
    failed = sum((F.coalesce(F.col(c), F.lit(False)).cast("int") * (1 << i) for i, c in enumerate(filters.values())), F.lit(0))
    flags = [F.coalesce(F.col(m), F.lit(False)).alias(f"mark{i}") for i, m in enumerate(marks, 1)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(0).dictionary_encode()
            code = parts.indices.to_numpy()
            order = np.argsort(code, kind="stable")
            words = SURVIVAL[batch.column(1).to_numpy()][order]
            chosen = [np.ones(len(words), dtype=bool), *(c.to_numpy(zero_copy_only=False)[order] for c in batch.columns[2:])]
            ends = np.cumsum(np.bincount(code, minlength=len(parts.dictionary)))
            counts = [positional_popcount(w[m]) for w, *ms in _cut(ends, words, *chosen) for m in ms]
            per_part = len(chosen) * len(SUBSETS)
            yield pa.RecordBatch.from_arrays([
                parts.dictionary.take(pa.array(np.repeat(np.arange(len(ends)), per_part))),
                pa.array(np.tile(np.repeat(np.arange(len(chosen), dtype=np.int32), len(SUBSETS)), len(ends))),
                pa.array(np.tile(SUBSETS.astype(np.int32), len(chosen) * len(ends))),
                pa.array(np.concatenate(counts) if counts else np.zeros(0, dtype=np.int64)),
            ], names=["part", "mark", "subset", "n"])

    rows = docs.select(F.coalesce(F.col(part_col), F.lit("")).alias("part"), failed.alias("failed"), *flags)
    counted = rows.mapInArrow(count, "part string, mark int, subset int, n long")
    return counted.groupBy("part", "mark", "subset").agg(F.sum("n").alias("survivors"))


def _cut(ends: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The columns' slices up to each of ``ends``."""
    start = 0
    for end in ends:
        yield tuple(c[start:end] for c in columns)
        start = end


def _orders(names: str, survivors: np.ndarray) -> Iterator[tuple]:
    """The report's rows for one part, from ``survivors[mark, subset]``."""
    everything = (1 << len(names)) - 1
    removed = {name: 0 for name in names}
    rows = []
    for order in permutations(names):
        applied = 0
        for step, name in enumerate(order, 1):
            bit = 1 << names.index(name)
            here, *marked = (survivors[:, applied] - survivors[:, applied | bit]).tolist()
            failing = int(survivors[0, 0] - survivors[0, bit])
            alone = int(survivors[0, everything ^ bit] - survivors[0, everything])
            applied |= bit
            removed[name] += here
            rows.append((name, "".join(order), step, int(survivors[0, applied]), here, failing - here, alone, *marked))
    for name, *row in rows:
        yield *row, removed[name]


def filter_interactions(docs: DataFrame, filters: dict[str, str], part_col: str, marks: dict[str, str]) -> DataFrame:
    """What each filter removes at each step of every order, for each part of the documents.

    ``filters`` maps up to five one-letter names to boolean columns that are true where a
    document fails; ``marks`` maps names of output columns to boolean columns, true for
    documents whose loss is to be counted.  NULL counts as false, a NULL part as ``''``.

    One row for each part, order and step: ``part``, ``filter_order`` (the letters in their
    order), ``step`` (from 1), and numbers of the part's documents: ``kept`` after the step,
    ``removed`` at it, ``redundant`` (failing this filter but removed earlier),
    ``unique_fails`` (failing no other filter), one column for each mark (removed here), and
    ``shapley`` (what the filter removes, added up over all orders).  No documents, no rows.
    """
    names = "".join(filters)
    if not 1 <= len(filters) <= MOST_FILTERS or len(names) != len(filters):
        raise ValueError(f"one to {MOST_FILTERS} filters with names of one letter are needed")
    columns = ["kept", "removed", "redundant", "unique_fails", *marks, "shapley"]

    fields = ["part", "filter_order", "step", *columns]
    types = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * len(columns)]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                survivors = np.array([c["survivors"] for c in counts], dtype=np.int64).reshape(-1, len(SUBSETS))
                rows = zip(*((part, *row) for row in _orders(names, survivors)), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types, strict=True)], names=fields)

    survivors = subset_survivors(docs, filters, part_col, list(marks.values()))
    counts = F.sort_array(F.collect_list(F.struct("mark", "subset", "survivors"))).alias("counts")
    schema = "part string, filter_order string, step int, " + ", ".join(f"`{c}` long" for c in columns)
    return survivors.groupBy("part").agg(counts).mapInArrow(report, schema)
