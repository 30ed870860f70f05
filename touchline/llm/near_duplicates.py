"""Near-duplicate documents: MinHash bands, Bayesian pruning, exact verification.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold.  The search goes in four steps.

1. Every text becomes a set of shingle hashes and a MinHash signature.
   Documents with equal sets are folded into one representative.
2. Signatures are cut into bands; documents sharing a band are candidates.
3. Within a band, signatures are compared batch by batch.  After each batch a
   pair is dropped once the posterior probability that its similarity reaches
   the threshold is below the chosen miss probability.
4. Documents connected by surviving pairs meet again with their full texts,
   and only links confirmed on the whole shingle sets count.

Groups of any size are worked on in blocks (see ``groups``), and a group
gives links enough to connect it, never all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.groups import meet_in_blocks, spanning_links, whole_groups
from touchline.llm.token_hash import shingle_hashes, token_hashes, word_classes
from touchline.plans.publish import write_table

BAND_ROWS = 5
BAND_BLOCK = 2_000  # documents of a band that one block holds
SET_BLOCK = 1_000_000  # shingles of a candidate group that one block holds


def band_count(threshold: float, miss: float) -> int:
    """Bands needed for a pair at the threshold to share none with probability ``miss``."""
    return math.ceil(math.log(miss) / math.log1p(-(threshold**BAND_ROWS)))


def least_matches(compared: int, threshold: float, miss: float) -> int:
    """Fewest equal positions of ``compared`` that keep a pair in the running.

    With a uniform prior the similarity after ``m`` matches is Beta(m + 1,
    n - m + 1), and the chance that it reaches the threshold equals that of at
    most ``m`` successes in ``n + 1`` trials.
    """
    chance = 0.0
    for m in range(compared + 1):
        chance += math.comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if chance >= miss:
            return m
    return compared


class SignatureTest:
    """Which signatures may belong to documents as similar as the threshold."""

    def __init__(self, threshold: float, miss: float, size: int, batch: int = 20):
        ends = [*range(batch, size, batch), size]
        starts = [0, *ends[:-1]]
        self.steps = [(start, end, least_matches(end, threshold, miss)) for start, end in zip(starts, ends, strict=True)]

    def __call__(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        alive = np.arange(len(others))
        matches = np.zeros(len(others), dtype=np.int64)
        for start, end, least in self.steps:
            matches = matches + (others[alive, start:end] == signature[start:end]).sum(axis=1)
            fits = matches >= least
            alive, matches = alive[fits], matches[fits]
            if not len(alive):
                break
        mask = np.zeros(len(others), dtype=bool)
        mask[alive] = True
        return mask


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for tokens, rows in token_hashes(texts, word_classes()):
        shingles, bounds = shingle_hashes(tokens, rows, width)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            yield np.unique(shingles[start:end])


def _signature(shingles: np.ndarray, factors: np.ndarray) -> bytes:
    """16 bits of the smallest hash under each of the hash functions."""
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 2048):
        least = np.minimum(least, np.multiply.outer(shingles[start:start + 2048], factors).min(axis=0))
    return ((least * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.uint16).tobytes()


def sketches(docs: DataFrame, id_col: str, text_col: str, width: int, size: int) -> DataFrame:
    """(id, n_shingles, set_a, set_b, signature); ``set_a`` and ``set_b`` name the shingle set."""
    factors = np.random.default_rng(20240).integers(1, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, first, second, signatures = [], [], [], []
            for s in _shingle_sets(batch.column(1), width):
                count.append(len(s))
                first.append(int(s.sum().view(np.int64)) if len(s) else 0)
                second.append(int(np.bitwise_xor.reduce(s * (s >> np.uint64(7) | np.uint64(1))).view(np.int64)) if len(s) else 0)
                signatures.append(_signature(s, factors))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(count, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()), pa.array(signatures, pa.binary())],
                names=["id", "n_shingles", "set_a", "set_b", "signature"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(sketch, "id long, n_shingles long, set_a long, set_b long, signature binary")


def _signature_rows(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, size)


def _candidate_links(distinct: DataFrame, bands: int, test: SignatureTest) -> DataFrame:
    """Links that connect all documents whose signatures pass in a common band."""
    size, width = bands * BAND_ROWS, 2 * BAND_ROWS
    keys = F.array(*[F.xxhash64(F.lit(b), F.substring("signature", 1 + b * width, width)) for b in range(bands)])
    banded = distinct.select("id", F.explode(keys).alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = banded.join(shared, "band").join(distinct.select("id", "signature"), "id")
    blocks = F.ceil(F.col("n") / BAND_BLOCK)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches):
            ids, rows = table.column("id").to_numpy(), _signature_rows(table.column("signature"), size)
            found = []
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                own = rows[start:end]
                found += [(start + i, start + j) for i, j in spanning_links(end - start, lambda i, left, own=own: test(own[i], own[left]))]
            pairs = np.array(sorted({(int(ids[i]), int(ids[j])) for i, j in found}), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    met = meet_in_blocks(members.select("band", "id", "signature", "n"), "band", "id", blocks)
    return met.select("_group", "id", "signature").mapInArrow(link, "a long, b long")


def _confirmed_links(docs: DataFrame, groups: DataFrame, width: int, threshold: float, size: int, test: SignatureTest) -> DataFrame:
    """Links confirmed on whole shingle sets, enough to connect each candidate group."""
    parts = round(threshold * 10_000)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches):
            ids, signatures = table.column("id").to_numpy(), _signature_rows(table.column("signature"), size)
            pairs: list[tuple[int, int]] = []
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                texts = table.column("text").slice(start, end - start).combine_chunks()
                sets = list(_shingle_sets(texts, width))
                counts = np.array([len(s) for s in sets])
                own = signatures[start:end]

                def linked(i: int, left: np.ndarray, sets=sets, counts=counts, own=own) -> np.ndarray:
                    hit = np.flatnonzero(test(own[i], own[left]))
                    mask = np.zeros(len(left), dtype=bool)
                    for at in hit.tolist():
                        j = left[at]
                        shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                        mask[at] = 10_000 * shared >= parts * (counts[i] + counts[j] - shared)
                    return mask

                pairs += [(int(ids[start + i]), int(ids[start + j])) for i, j in spanning_links(end - start, linked)]
            out = np.array(pairs, dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(out[:, 0]), pa.array(out[:, 1])], names=["a", "b"])

    totals = groups.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    members = groups.join(totals, "component").join(docs, "id")
    met = meet_in_blocks(members, "component", "id", F.ceil(F.col("total") / SET_BLOCK))
    return met.select("_group", "id", "signature", "text").mapInArrow(link, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = 5, threshold: float = 0.8, miss: float = 1e-5,
) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at least
    ``threshold``.  A text of fewer words than a shingle has its whole sequence
    as one shingle.  Texts that are NULL, empty or blank have no shingles and
    no links.  Rows that share an id count as one document; a row without an id
    is linked with nothing.  ``miss`` bounds the chance that a pair exactly at
    the threshold is overlooked by the bands, and by each step of the signature test.
    """
    spark = docs.sparkSession
    bands = band_count(threshold, miss)
    size = bands * BAND_ROWS
    test = SignatureTest(threshold, miss, size)
    rows = write_table(spark, sketches(docs, id_col, text_col, shingle_words, size), "sketches")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    sets = rows.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set_a", "set_b", "n_shingles").agg(F.min("id").alias("first"))
    sets = write_table(spark, sets, "sets")
    signed = rows.join(sets.select(F.col("first").alias("id"), "set_a", "set_b"), ["id", "set_a", "set_b"])
    distinct = write_table(spark, signed.select("id", "n_shingles", "signature").distinct(), "distinct")

    candidates = connected_components(_candidate_links(distinct, bands, test))
    groups = distinct.join(candidates.withColumnRenamed("node", "id"), "id")
    components = connected_components(_confirmed_links(texts, groups, shingle_words, threshold, size, test))

    named = sets.join(components.withColumnRenamed("node", "first"), "first", "left")
    named = named.select("set_a", "set_b", F.coalesce("component", "first").alias("component"))
    joined = rows.join(named, ["set_a", "set_b"], "left")
    own = F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id"))
    return joined.select("id", "n_shingles", own.alias("component_id"))
