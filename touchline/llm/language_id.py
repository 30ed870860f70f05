"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of one fixed public
vocabulary.  A word can usually be cut into pieces in many ways; its
probability under a language is the sum over all of them, which the forward
algorithm gives without listing them.  A text takes the language under which
its words are likeliest.

Piece probabilities are learned by expectation-maximisation on a bounded,
evenly drawn sample of labelled documents of each language.  Words are runs
of letters in lower case; runs beyond ``WORD_BYTES`` bytes are scored in parts.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.token_hash import letter_classes, row_slices, text_bytes, tokens

WORD_BYTES = 32
PIECE_BYTES = 12
START = 1  # the byte that stands for the vocabulary's word-start mark
UNSEEN = 1e-6  # probability of a byte that no piece covers
SLICE_BYTES = 1 << 20
WORDS_AT_ONCE = 10_000
SAMPLE_DOCS = 1_000
BASE = 0x5851F42D4C957F2D | 1
SLOT_BITS = 20


def vocabulary(name: str = "piece_bpe_32k.model", folder: str | None = None) -> list[bytes]:
    """The distinct lower-case letter pieces of a sentencepiece model, as bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    found = set()
    for i in range(model.get_piece_size()):
        text = model.id_to_piece(i)
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) and text.replace("▁", "").isalpha():
            found.add(text.lower().replace("▁", chr(START)).encode())
    return sorted(x for x in found if len(x) <= PIECE_BYTES and START not in x[1:])


class Pieces:
    """Looks substrings of many words up in the vocabulary at once.

    Piece 0 stands for a byte that is no piece of its own.
    """

    def __init__(self, pieces: list[bytes]):
        self.size = len(pieces) + 1
        self.powers = np.cumprod(np.full(PIECE_BYTES, BASE, dtype=np.uint64))
        keys = np.array([self._hash(p) for p in pieces], dtype=np.uint64)
        self.ids = np.full(1 << SLOT_BITS, 0, dtype=np.int32)
        self.keys = np.zeros(1 << SLOT_BITS, dtype=np.uint64)
        for i, key in enumerate(keys.tolist(), 1):
            slot = int(self._slot(np.array([key], dtype=np.uint64))[0])
            while self.ids[slot]:
                slot = (slot + 1) % (1 << SLOT_BITS)
            self.ids[slot], self.keys[slot] = i, key
        used = np.flatnonzero(self.ids)
        self.moved = int(max(0, *((used - self._slot(self.keys[used])) % (1 << SLOT_BITS)), 0))

    @staticmethod
    def _hash(piece: bytes) -> int:
        h = 0
        for b in piece:
            h = (h * BASE + b + 1) % 2**64
        return h

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        slot = self._slot(keys)
        found = np.where(self.keys[slot] == keys, self.ids[slot], 0)
        for step in range(1, self.moved + 1):
            at = (slot + step) % (1 << SLOT_BITS)
            found = np.where((found == 0) & (self.keys[at] == keys), self.ids[at], found)
        return found


class Words:
    """Distinct words as rows of bytes, longest first, with every piece that occurs in them."""

    def __init__(self, rows: np.ndarray, lengths: np.ndarray, pieces: Pieces):
        self.order = np.argsort(-lengths, kind="stable")
        rows, self.lengths = rows[self.order], lengths[self.order]
        self.count, self.longest = len(rows), int(self.lengths[0]) if len(rows) else 0
        reach = [int(np.searchsorted(-self.lengths, -j, side="right")) for j in range(self.longest + 1)]
        prefix = np.zeros((self.longest + 1, self.count), dtype=np.uint64)
        self.edges: list[tuple[int, int, np.ndarray, np.ndarray]] = []
        for j in range(1, self.longest + 1):
            n = reach[j]
            prefix[j, :n] = prefix[j - 1, :n] * np.uint64(BASE) + rows[:n, j - 1] + np.uint64(1)
            for size in range(1, min(j, PIECE_BYTES) + 1):
                ids = pieces.find(prefix[j, :n] - prefix[j - size, :n] * pieces.powers[size - 1])
                at = np.arange(n) if size == 1 else np.flatnonzero(ids)
                if len(at):
                    self.edges.append((j - size, j, at, ids[at]))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Probability of every prefix, for each column of ``chances``."""
        sums = np.zeros((self.longest + 1, self.count, chances.shape[1]))
        sums[0] = 1.0
        for i, j, at, ids in self.edges:
            sums[j, at] += sums[i, at] * chances[ids]
        return sums

    def totals(self, chances: np.ndarray) -> np.ndarray:
        """Log probability of each word, in the order the words were given."""
        logs = np.empty((self.count, chances.shape[1]))
        if self.count:
            logs[self.order] = np.log(self.forward(chances)[self.lengths, np.arange(self.count)])
        return logs

    def expected(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece over all segmentations of all words."""
        ahead = self.forward(chances[:, None])[:, :, 0]
        total = ahead[self.lengths, np.arange(self.count)]
        behind = np.zeros((self.longest + 1, self.count))
        behind[self.lengths, np.arange(self.count)] = counts[self.order] / total
        uses = np.zeros(len(chances))
        for i, j, at, ids in reversed(self.edges):
            flow = behind[j, at] * chances[ids]
            uses += np.bincount(ids, ahead[i, at] * flow, minlength=len(chances))
            behind[i, at] += flow
        return uses


@lru_cache(maxsize=2)
def _lookup(pieces: tuple[bytes, ...]) -> Pieces:
    """One lookup table for each vocabulary and Python process."""
    return Pieces(list(pieces))


def _in_parts(count: int) -> list[slice]:
    return [slice(i, i + WORDS_AT_ONCE) for i in range(0, count, WORDS_AT_ONCE)]


def _distinct_words(texts: pa.Array):
    """Per slice of rows: distinct words as byte rows, their lengths, each word's place, rows' bounds."""
    _, sizes = text_bytes(texts)
    slices = (pc.utf8_lower(texts.slice(first, last - first)) for first, last in row_slices(sizes, SLICE_BYTES))
    for found in (found for rows in slices for found in tokens(rows, letter_classes(), 2 * SLICE_BYTES)):
        parts = -(-found.lengths // (WORD_BYTES - 1))
        first = np.cumsum(parts) - parts
        step = np.arange(parts.sum()) - np.repeat(first, parts)
        starts = np.repeat(found.starts, parts) + step * (WORD_BYTES - 1)
        lengths = np.minimum(np.repeat(found.lengths, parts) - step * (WORD_BYTES - 1), WORD_BYTES - 1)
        names = np.repeat(found.hashes, parts) + step.astype(np.uint64)
        _, at, place = np.unique(names, return_index=True, return_inverse=True)
        lengths, starts = lengths[at], starts[at]
        width = int(lengths.max()) if len(at) else 0
        spread = np.minimum(starts[:, None] + np.arange(width), max(0, len(found.data) - 1))
        rows = np.full((len(at), width + 1), START, dtype=np.uint8)
        rows[:, 1:] = found.data[spread] if width else 0
        yield rows, lengths + 1, place, np.append(first, parts.sum())[found.rows]


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a fifth of all ids, and rows without one."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(True))


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities, one column for each language."""

    languages: list[str]
    pieces: list[bytes]
    chances: np.ndarray


def train_language_model(
    docs: DataFrame, pieces: list[bytes], lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
    sample_docs: int = SAMPLE_DOCS, rounds: int = 4,
) -> LanguageModel:
    """Learn piece probabilities from about ``sample_docs`` documents of each language.

    Rows without a language or text are ignored.  The sample is drawn by a hash
    of the id, so it is the same in every run.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("id")).where("lang IS NOT NULL AND text IS NOT NULL")
    # One row for each language, so that the texts left out are never shuffled.
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    # Of n documents those are drawn whose hash falls into sample_docs of n slots: all of a small language, some of any.
    slots = F.create_map(*[F.lit(x) for item in sizes.items() for x in item])
    drawn = F.pmod(F.xxhash64("id"), slots[F.col("lang")]) < sample_docs if sizes else F.lit(False)
    sample = labelled.where(drawn).select("lang", "text")

    def fit(key: tuple, rows: pa.Table) -> pa.Table:
        lookup, parts = _lookup(tuple(pieces)), []
        for found, lengths, place, _ in _distinct_words(rows.column("text").combine_chunks()):
            counts = np.bincount(place, minlength=len(found)).astype(float)
            parts += [(Words(found[part], lengths[part], lookup), counts[part]) for part in _in_parts(len(found))]
        chances = np.full(lookup.size, 1 / lookup.size)
        for _ in range(rounds):
            uses = sum((words.expected(chances, counts) for words, counts in parts if words.count), np.zeros(lookup.size)) + 0.01
            chances = np.maximum(uses / uses.sum(), UNSEEN * 0.1)
            chances[0] = UNSEEN
        return pa.table({"lang": pa.array([key[0].as_py()]), "chances": pa.array([chances.tolist()], pa.list_(pa.float64()))})

    fitted = sorted(sample.groupBy("lang").applyInArrow(fit, "lang string, chances array<double>").collect())
    chances = np.array([r.chances for r in fitted]).T if fitted else np.zeros((len(pieces) + 1, 0))
    return LanguageModel([r.lang for r in fitted], pieces, chances)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """``docs`` with the likeliest language of each whole text and its posterior probability.

    A text that is NULL or has no letter is ``und`` with score 0, as is every
    text if the model knows no language.  Ties go to the first language in
    alphabetical order.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        lookup, scores = _lookup(tuple(model.pieces)), []
        for rows, lengths, place, bounds in _distinct_words(texts):
            logs = [Words(rows[part], lengths[part], lookup).totals(model.chances) for part in _in_parts(len(rows))]
            logs = np.concatenate([*logs, np.zeros((0, len(model.languages)))])[place]
            sums = np.vstack([np.zeros(logs.shape[1]), np.cumsum(logs, axis=0)])
            scores.append(sums[bounds[1:]] - sums[bounds[:-1]])
        logs = np.vstack(scores) if scores else np.zeros((0, len(model.languages)))
        known = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        if not model.languages:
            return pa.array([{"lang": "und", "score": 0.0}] * len(texts), pa.struct([("lang", pa.string()), ("score", pa.float64())]))
        best = logs.argmax(axis=1)
        chance = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        names = np.where(known, np.array(model.languages, dtype=object)[best], "und")
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(known, chance, 0.0))], names=["lang", "score"])

    made = docs.withColumn("_language", identify(text_col))
    return made.withColumns({lang_col: F.col("_language.lang"), score_col: F.col("_language.score")}).drop("_language")
