"""Byte-pair encoding of whole texts, with long texts encoded in parallel pieces.

The tokenizer is any file of the ``tokenizers`` library whose white space
separates words and leaves no tokens.  Ids equal the library's own.

Most texts are encoded word by word, each distinct word once.  A long text is
cut into pieces without regard to words, the pieces are encoded on different
executors, and neighbouring results are then joined pairwise, as in a tree.
White space settles a join at once.  Where a run without white space was cut,
a window of tokens around the join is encoded again and widened until its
outer tokens agree with both sides: every neighbouring pair of tokens is then
one that the encoder itself would leave unmerged, so the whole run is encoded
as if it had never been cut.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from touchline.llm.token_hash import row_slices, text_bytes
from touchline.plans.publish import write_table

CACHED_WORDS = 200_000
WORDS_AT_ONCE = 10_000
SLICE_BYTES = 2 << 20
PIECE_CHARS = 50_000
GAP = re.compile("[ \n]")


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, which TOKENIZER_DIR names by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes many texts through their distinct words, and remembers common words."""

    def __init__(self, definition: str):
        rules = json.loads(definition) | {"truncation": None, "padding": None}
        self.tokenizer = Tokenizer.from_str(json.dumps(rules))
        together, apart = self._ids("aa bb\ncc"), [self._ids(x) for x in ("aa", "bb", "cc")]
        if together != sum(apart, []):
            raise ValueError("white space must separate the words of this tokenizer and leave no tokens")
        size = self.tokenizer.get_vocab_size()
        self.names = np.array([self.tokenizer.id_to_token(i) or "" for i in range(size)], dtype=object)
        suffix = rules["model"].get("end_of_word_suffix") or None
        self.closes = np.array([bool(suffix) and x.endswith(suffix) for x in self.names])
        self.known: dict[str, bytes] = {"": b""}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word.  Words of letters only are one unit each, so they go in one call."""
        plain = [w for w in words if w.isalpha() and w.lower().isalpha()]
        ids = np.array(self._ids("\n".join(plain)), dtype=np.int32)
        ends = np.flatnonzero(self.closes[ids]) + 1
        found = {}
        if len(ends) == len(plain):
            found = dict(zip(plain, (x.tobytes() for x in np.split(ids, ends)), strict=False))
        rest = [w for w in words if w not in found]
        encoded = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        found |= {w: np.array(e.ids, dtype=np.int32).tobytes() for w, e in zip(rest, encoded, strict=True)}
        return [found[w] for w in words]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text's ids begin and end."""
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        distinct = list(set().union(*split))
        new = [w for w in distinct if w not in self.known]
        own: dict[str, bytes] = {}
        for start in range(0, len(new), WORDS_AT_ONCE):
            part = new[start:start + WORDS_AT_ONCE]
            own.update(zip(part, self._encode_words(part), strict=True))
        stored = [self.known[w] if w in self.known else own[w] for w in distinct]
        for word in new[:max(0, CACHED_WORDS - len(self.known))]:
            self.known[word] = own[word]
        flat = np.frombuffer(b"".join(stored), dtype=np.int32)
        sizes = np.array([len(x) // 4 for x in stored])
        starts = np.cumsum(sizes) - sizes
        place = {w: i for i, w in enumerate(distinct)}
        used = np.fromiter((place[w] for words in split for w in words), dtype=np.int64)
        lengths = sizes[used]
        before = np.cumsum(lengths) - lengths
        ids = flat[np.repeat(starts[used] - before, lengths) + np.arange(lengths.sum())]
        counts = np.cumsum([0, *map(len, split)])
        return ids, np.append(before, lengths.sum())[counts]

    def decode(self, ids: np.ndarray) -> str:
        """The library's ``decode`` with special tokens kept."""
        if self.tokenizer.decoder is None:
            return " ".join(self.names[ids].tolist())
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    """One encoder for each tokenizer and Python process."""
    return WordEncoder(definition)


@dataclass
class Run:
    """Text without a gap, its token ids, and the characters each token covers."""

    text: str
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, tokenizer: Tokenizer, text: str) -> Run:
        made = tokenizer.encode(text, add_special_tokens=False)
        spans = np.array(made.offsets, dtype=np.int64).reshape(-1, 2)
        return cls(text, np.array(made.ids, dtype=np.int32), spans[:, 0], spans[:, 1])

    def tokens(self, shift: int = 0) -> list[tuple[int, int, int]]:
        return list(zip(self.ids.tolist(), (self.starts + shift).tolist(), (self.ends + shift).tolist(), strict=True))

    def separate(self, i: int) -> bool:
        """Whether a character boundary stands before token ``i``."""
        return i in (0, len(self.ids)) or bool(self.starts[i] >= self.ends[i - 1])


def join_runs(tokenizer: Tokenizer, left: Run, right: Run, width: int = 8) -> Run:
    """The encoding of ``left.text + right.text``, encoding again only around the join."""
    text, shift = left.text + right.text, len(left.text)
    while True:
        i, j = max(0, len(left.ids) - width), min(len(right.ids), width)
        start = int(left.starts[i]) if i else 0
        end = shift + int(right.ends[j - 1]) if j < len(right.ids) else len(text)
        window = Run.of(tokenizer, text[start:end])
        inner, before, after = window.tokens(start), left.tokens(), right.tokens(shift)
        agrees = not i or bool(inner) and left.separate(i) and inner[0] == before[i] and window.separate(1)
        if agrees and end == len(text):
            tokens = before[:i] + inner
            break
        if agrees:
            places = {token: q for q, token in enumerate(after[:j]) if right.separate(q) and right.separate(q + 1)}
            common = [p for p in range(len(inner) - 1) if inner[p] in places and window.separate(p) and window.separate(p + 1)]
            if common:
                tokens = before[:i] + inner[:common[-1] + 1] + after[places[inner[common[-1]]] + 1:]
                break
        width *= 2
    joined = np.array(tokens, dtype=np.int64).reshape(-1, 3)
    return Run(text, joined[:, 0].astype(np.int32), joined[:, 1], joined[:, 2])


@dataclass
class Piece:
    """An encoded piece of a text: an open run, then, if there is a gap, closed ids and an open run."""

    head: Run
    body: np.ndarray | None
    tail: Run | None


def encode_piece(words: WordEncoder, text: str) -> Piece:
    first = GAP.search(text)
    if first is None:
        return Piece(Run.of(words.tokenizer, text), None, None)
    last = max(text.rfind(" "), text.rfind("\n"))
    body, _ = words.encode([text[first.start():last + 1]])
    return Piece(Run.of(words.tokenizer, text[:first.start()]), body, Run.of(words.tokenizer, text[last + 1:]))


def join_pieces(tokenizer: Tokenizer, pieces: list[Piece]) -> Piece:
    """Neighbouring pieces joined pairwise until one is left."""
    if len(pieces) == 1:
        return pieces[0]
    half = len(pieces) // 2
    a, b = join_pieces(tokenizer, pieces[:half]), join_pieces(tokenizer, pieces[half:])
    if a.body is None:
        return Piece(join_runs(tokenizer, a.head, b.head), b.body, b.tail)
    if b.body is None:
        return Piece(a.head, a.body, join_runs(tokenizer, a.tail, b.head))
    return Piece(a.head, np.concatenate([a.body, join_runs(tokenizer, a.tail, b.head).ids, b.body]), b.tail)


def _piece_ids(piece: Piece) -> np.ndarray:
    return piece.head.ids if piece.body is None else np.concatenate([piece.head.ids, piece.body, piece.tail.ids])


RUN = "struct<text: string, ids: array<int>, starts: array<long>, ends: array<long>>"


def _run_row(run: Run | None) -> dict | None:
    return run and {"text": run.text, "ids": run.ids, "starts": run.starts, "ends": run.ends}


def _run_from(row: dict | None) -> Run | None:
    return row and Run(row["text"], np.array(row["ids"], dtype=np.int32), *(np.array(row[k], dtype=np.int64) for k in ("starts", "ends")))


def _encode_long(docs: DataFrame, text_col: str, ids_col: str, definition: str, piece_chars: int) -> DataFrame:
    """Texts of several pieces: encoded piece by piece on all executors, then joined."""
    docs = write_table(docs.sparkSession, docs.withColumn("_row", F.monotonically_increasing_id()), "long-texts")
    starts = F.sequence(F.lit(1), F.length(text_col), F.lit(piece_chars))
    pieces = docs.select("_row", text_col, F.explode(starts).alias("_at"))
    pieces = pieces.select("_row", "_at", F.substring(text_col, F.col("_at"), F.lit(piece_chars)).alias("_piece")).repartition("_row", "_at")

    @F.arrow_udf(f"struct<head: {RUN}, body: array<int>, tail: {RUN}>")
    def encode(texts: pa.Array) -> pa.Array:
        made = [encode_piece(encoder(definition), t) for t in texts.to_pylist()]
        run = pa.struct([("text", pa.string()), ("ids", pa.list_(pa.int32())), ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64()))])
        kind = pa.struct([("head", run), ("body", pa.list_(pa.int32())), ("tail", run)])
        return pa.array([{"head": _run_row(p.head), "body": p.body, "tail": _run_row(p.tail)} for p in made], kind)

    def join(key: tuple, rows: pa.Table) -> pa.Table:
        found = rows.sort_by("_at").column("_made").to_pylist()
        parts = [Piece(_run_from(x["head"]), None if x["body"] is None else np.array(x["body"], dtype=np.int32), _run_from(x["tail"])) for x in found]
        ids = _piece_ids(join_pieces(encoder(definition).tokenizer, parts))
        return pa.table({"_row": pa.array([key[0].as_py()], pa.int64()), ids_col: pa.array([ids], pa.list_(pa.int32()))})

    encoded = pieces.select("_row", "_at", encode("_piece").alias("_made"))
    joined = encoded.groupBy("_row").applyInArrow(join, f"_row long, `{ids_col}` array<int>")
    return docs.join(joined, "_row").drop("_row")


def encode_texts(
    docs: DataFrame, definition: str, text_col: str = "text", ids_col: str = "ids", decoded_col: str | None = None, piece_chars: int = PIECE_CHARS,
) -> DataFrame:
    """``docs`` with the token ids of every whole text; a NULL or empty text has none.

    ``definition`` is the text of a tokenizer file.  With ``decoded_col`` the
    text that the ids decode to is added in the same pass.  Columns that
    already have these names are replaced.
    """
    docs = docs.drop(ids_col, *filter(None, [decoded_col]))
    long = F.coalesce(F.length(text_col) > piece_chars, F.lit(False))
    place = docs.columns.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition)
        for batch in batches:
            _, sizes = text_bytes(batch.column(place))
            for first, last in row_slices(sizes, SLICE_BYTES):
                rows = batch.slice(first, last - first)
                ids, bounds = words.encode(rows.column(place).to_pylist())
                yield _with_tokens(rows, words, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)), ids_col, decoded_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _with_tokens(batch.drop_columns([ids_col]), encoder(definition), batch.column(ids_col), ids_col, decoded_col)

    schema = docs.schema.add(ids_col, T.ArrayType(T.IntegerType()))
    in_pieces = _encode_long(docs.where(long), text_col, ids_col, definition, piece_chars).select(schema.names)
    if decoded_col:
        schema = schema.add(decoded_col, "string")
        in_pieces = in_pieces.mapInArrow(decode, schema)
    return docs.where(~long).mapInArrow(encode, schema).unionByName(in_pieces)


def _with_tokens(rows: pa.RecordBatch, words: WordEncoder, ids: pa.ListArray, ids_col: str, decoded_col: str | None) -> pa.RecordBatch:
    columns, names = [*rows.columns, ids], [*rows.schema.names, ids_col]
    if decoded_col:
        columns.append(_decoded(words, ids))
        names.append(decoded_col)
    return pa.RecordBatch.from_arrays(columns, names=names)


def _decoded(words: WordEncoder, ids: pa.ListArray) -> pa.Array:
    return pa.array((words.decode(row.values.to_numpy()) if row.is_valid else "" for row in ids), pa.string())


def decode_ids(docs: DataFrame, definition: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text of their token ids; NULL ids give an empty text."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return _decoded(encoder(definition), ids)

    return docs.withColumn(text_col, decode(ids_col))
