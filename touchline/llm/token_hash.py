"""Tokens of Arrow text columns as 64-bit hashes, computed a batch at a time.

Word sets, shingles and hashed n-grams all start from the same step: cut
every text into tokens and give each token a number.  Doing it on the bytes
of a whole Arrow batch keeps the cost near a few nanoseconds per byte.

A text is a run of UTF-8 bytes.  ``classes`` maps every byte value to a
class; a token is a maximal run of one class, and class 0 separates tokens
and is dropped.  A-Z and a-z hash alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
SLICE_BYTES = 1 << 18


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x9E3779B97F4A7C15)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _byte_values() -> np.ndarray:
    """A fixed random number for each byte value, the same for both cases of a letter."""
    values = _mix(np.arange(1, 257, dtype=np.uint64))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


BYTE_VALUES = _byte_values()
BASE = np.uint64(0x5851F42D4C957F2D)


def word_classes() -> np.ndarray:
    """Words are whatever stands between ASCII white space."""
    classes = np.ones(256, dtype=np.uint8)
    classes[list(SPACES)] = 0
    return classes


def word_and_mark_classes() -> np.ndarray:
    """Runs of letters and digits, and runs of ASCII punctuation, are tokens of their own."""
    classes = word_classes()
    for b in range(33, 127):
        if not chr(b).isalnum():
            classes[b] = 2
    return classes


def letter_classes() -> np.ndarray:
    """Words are runs of ASCII letters and of bytes beyond ASCII."""
    classes = np.zeros(256, dtype=np.uint8)
    classes[128:] = 1
    classes[[b for b in range(128) if chr(b).isalpha()]] = 1
    return classes


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; NULL rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive rows of about ``size`` bytes together; one row at least."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(rows, max(first + 1, last))
        yield first, last
        first = last


@dataclass
class Tokens:
    """The tokens of a few rows: where each stands in ``data``, its hash, and each row's bounds."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def tokens(column: pa.Array, classes: np.ndarray, size: int = SLICE_BYTES) -> Iterator[Tokens]:
    """The tokens of all rows in order, for slices of about ``size`` bytes."""
    data, offsets = text_bytes(column)
    for first, last in row_slices(offsets, size):
        yield _tokens_of(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], classes)


def token_hashes(column: pa.Array, classes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice of rows: token hashes in text order, and where each row's tokens begin and end."""
    for found in tokens(column, classes):
        yield found.hashes, found.rows


def _tokens_of(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> Tokens:
    n = len(data)
    if not n:
        none = np.zeros(0, dtype=np.int64)
        return Tokens(data, none, none, none.astype(np.uint64), np.zeros(len(offsets), dtype=np.int64))
    kind = classes[data]
    begins = np.empty(n + 1, dtype=bool)
    begins[0] = True
    np.not_equal(kind[1:], kind[:-1], out=begins[1:n])
    begins[offsets] = True
    bounds = np.flatnonzero(begins[:n])
    lengths = np.diff(bounds, append=n)
    powers = np.cumprod(np.full(int(lengths.max()), BASE))
    place = np.arange(n) - np.repeat(bounds, lengths)
    sums = np.add.reduceat(BYTE_VALUES[data] * powers[place], bounds)
    keep = kind[bounds] != 0
    bounds = bounds[keep]
    return Tokens(data, bounds, lengths[keep], _mix(sums[keep]), np.searchsorted(bounds, offsets))


def shingle_hashes(tokens: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` neighbouring tokens, row by row.

    A row with fewer tokens has its whole sequence as its one shingle; a row
    without tokens has none.
    """
    counts = np.diff(rows)
    ends = np.repeat(rows[1:], counts)
    at = np.arange(len(tokens))
    keep = (at + width <= ends) | (at == np.repeat(rows[:-1], counts))
    at, ends = at[keep], ends[keep]
    total = np.minimum(width, ends - at).astype(np.uint64)
    factor = np.uint64(0xA0761D6478BD642F)
    for step in range(width):
        inside = at + step < ends
        word = tokens[np.minimum(at + step, len(tokens) - 1)] if len(tokens) else tokens
        total = total * factor + np.where(inside, word, np.uint64(0))
    shingles = _mix(total)
    return shingles, np.searchsorted(at, rows)
