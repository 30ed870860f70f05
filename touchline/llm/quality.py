"""Text quality by logistic regression on hashed word n-grams.

Words and punctuation runs, single and in pairs, are hashed into a fixed
number of features.  Weights are learned document by document with
follow-the-regularised-leader updates, which keep most weights at exactly
zero, on a bounded, evenly drawn sample of labelled documents.  A score is
one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.token_hash import shingle_hashes, token_hashes, word_and_mark_classes

FEATURE_BITS = 18
SAMPLE_DOCS = 12_000
EPOCHS = 4
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.001, 0.01
REPEATED = np.uint64(0x5555555555555555)  # stands for any word said twice in a row


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of each text; feature 0 is always on."""
    for tokens, rows in token_hashes(texts, word_and_mark_classes()):
        pairs, bounds = shingle_hashes(tokens, rows, 2)
        twice = tokens[1:][tokens[1:] == tokens[:-1]]
        pairs[np.isin(pairs, shingle_hashes(np.repeat(twice, 2), np.arange(0, 2 * len(twice) + 1, 2), 2)[0])] = REPEATED
        shift = np.uint64(64 - FEATURE_BITS)
        ones, twos = (tokens >> shift).astype(np.int64), (pairs >> shift).astype(np.int64)
        for i in range(len(rows) - 1):
            yield np.unique(np.concatenate([[0], ones[rows[i]:rows[i + 1]], twos[bounds[i]:bounds[i + 1]]]))


def value(active: np.ndarray) -> float:
    """The value each active feature has, so that long and short texts weigh alike."""
    return 1 / np.sqrt(len(active))


def probability(weights: np.ndarray, active: np.ndarray) -> float:
    return float(1 / (1 + np.exp(-np.clip(weights[active].sum() * value(active), -35, 35))))


def fit(rows: list[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights after ``epochs`` passes over (active features, label); both labels weigh alike in total."""
    shares = np.bincount([label for _, label in rows], minlength=2)
    importance = len(rows) / (2 * np.maximum(shares, 1))
    sums, squares, weights = (np.zeros(1 << FEATURE_BITS) for _ in range(3))
    for _ in range(epochs):
        for active, label in rows:
            z, n = sums[active], squares[active]
            w = np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))
            x = value(active)
            slope = (1 / (1 + np.exp(-np.clip(w.sum() * x, -35, 35))) - label) * x * importance[label]
            sums[active] = z + slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / ALPHA * w
            squares[active] = n + slope * slope
    np.divide(np.sign(sums) * L1 - sums, (BETA + np.sqrt(squares)) / ALPHA + L2, out=weights, where=np.abs(sums) > L1)
    return weights


def train_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_docs: int = SAMPLE_DOCS,
) -> np.ndarray:
    """Weights learned from about ``sample_docs`` labelled documents, drawn by a hash of the id.

    Rows without a label or a text are ignored.  Without any row all weights
    are zero, and every score is one half.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id IS NOT NULL AND label IS NOT NULL")
    total = known.count()
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) * total < sample_docs * 1_000_000)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    sample = texts.join(drawn, "id").select(F.lit(0).alias("all"), "id", "text", "label")

    def learn(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id").combine_chunks()
        found = list(zip(features(rows.column("text").combine_chunks()), rows.column("label").to_pylist(), strict=True))
        found = [found[i] for i in np.random.default_rng(7).permutation(len(found))]
        return pa.table({"weights": pa.array([fit(found)], pa.list_(pa.float64()))})

    learned = sample.groupBy("all").applyInArrow(learn, "weights array<double>").first()
    return np.array(learned.weights if learned else np.zeros(1 << FEATURE_BITS), dtype=np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the chance that each whole text is good; NULL texts score as empty ones."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([probability(weights, active) for active in features(texts)], pa.float64())

    return docs.withColumn(score_col, score(text_col))
