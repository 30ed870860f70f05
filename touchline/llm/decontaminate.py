"""Benchmark passages in documents, found in spite of small edits.

A window of a benchmark item begins at each word and is 13 words long, or as
many as fit into 64 bytes, so that every quote of 13 words holds a whole one.
Items with less text are one window.  A window occurs in a text with at most ``e`` edits only if the two share at least
``length + 1 - q (e + 1)`` substrings of ``q`` characters lying close to one
diagonal (the q-gram lemma).  So shared q-grams are counted in overlapping
bands of diagonals, bands with too few are dropped, and the others are
verified by an alignment confined to the band.  As windows overlap a lot, hits
are first counted for whole items and looked up by window only where they crowd.

A window too short for any edit counts only between word ends: "New York" is
not in "New Yorkshire".  Letters are compared without ASCII case and white space as blanks.  The
benchmark is the query set: it goes over all documents in blocks of items.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.token_hash import SPACES, row_slices, text_bytes

Q = 8
WINDOW = 64
WINDOW_WORDS = 13
STEP = 8  # between windows that begin inside a long word, as in scripts without blanks
EDIT_SHARE = 0.1
TABLE_BITS = 22
BLOCK_ITEMS = 2_000
MATCHES = "id long, item_id long, start long, end long, edits long"


def _folding() -> np.ndarray:
    fold = np.arange(256, dtype=np.uint8)
    fold[ord("A"):ord("Z") + 1] += 32
    fold[list(SPACES)] = ord(" ")
    return fold


FOLD = _folding()


def edit_budget(length: int) -> int:
    """A tenth of the length, or fewer edits if less than one q-gram in six positions would be sure to stay."""
    return max(0, min(int(length * EDIT_SHARE), int(length * 5 / 6 + 1) // Q - 1))


def q_grams(data: np.ndarray) -> np.ndarray:
    """The ``Q`` bytes from each position on, as one number."""
    if len(data) < Q:
        return np.zeros(0, dtype=np.uint64)
    two = data[:-1].astype(np.uint16) | data[1:].astype(np.uint16) << 8
    four = two[:-2].astype(np.uint32) | two[2:].astype(np.uint32) << 16
    return four[:-4].astype(np.uint64) | four[4:].astype(np.uint64) << np.uint64(32)


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)


def cut_windows(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the windows of an item begin and end, both in rising order."""
    inside = np.concatenate([[False], data != ord(" "), [False]])
    begins, ends = np.flatnonzero(inside[1:-1] & ~inside[:-2]), np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
    if not len(begins) or ends[-1] - begins[0] < Q:
        return begins[:0], ends[:0]
    word = np.cumsum(inside[1:-1] & ~inside[:-2]) - 1
    at = np.flatnonzero(inside[1:-1])
    at = at[(at - begins[word[at]]) % STEP == 0]
    last = word[at] + WINDOW_WORDS - 1
    by_words = np.where(last < len(ends), ends[np.minimum(last, len(ends) - 1)], len(data) + 1)
    upto = np.minimum(at + WINDOW, by_words)
    whole = (upto <= ends[-1]) & (upto - at >= Q)
    return (at[whole], upto[whole]) if whole.any() else (begins[:1], ends[-1:])


def _spread(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value beside every number from its ``first`` up to its ``end``."""
    counts = end - first
    return np.repeat(values, counts), np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)


@dataclass
class PassageIndex:
    """Benchmark items one after the other, their windows, and where each q-gram stands in them."""

    ids: np.ndarray
    text: np.ndarray
    item: np.ndarray  # the item's number for each window
    begin: np.ndarray  # of each window in the text
    end: np.ndarray
    budgets: np.ndarray
    needed: np.ndarray  # shared q-grams that a window must have
    grams: np.ndarray  # distinct q-grams, sorted
    first: np.ndarray  # where the places of each q-gram begin
    place: np.ndarray
    demands: list[tuple[int, int]]  # numbers of q-grams needed, and the longest window that needs so few

    @classmethod
    def of(cls, items: list[tuple[int, str]]) -> PassageIndex:
        texts = [FOLD[np.frombuffer(text.encode(), dtype=np.uint8)] for _, text in items]
        bounds = np.cumsum([0, *map(len, texts)])
        cuts = [cut_windows(t) for t in texts]
        none = np.zeros(0, dtype=np.int64)
        begin = np.concatenate([none, *(b + at for (b, _), at in zip(cuts, bounds, strict=False))])
        end = np.concatenate([none, *(e + at for (_, e), at in zip(cuts, bounds, strict=False))])
        item = np.repeat(np.arange(len(items)), [len(b) for b, _ in cuts])
        lengths = end - begin
        budgets = np.array([edit_budget(n) for n in lengths.tolist()], dtype=np.int64)
        needed = lengths + 1 - Q * (budgets + 1)
        demands = sorted({n: int(lengths[needed == n].max()) for n in np.unique(needed).tolist()}.items())
        text = np.concatenate([np.zeros(0, dtype=np.uint8), *texts])
        grams = q_grams(text)
        place = np.arange(len(grams))
        place = place[np.searchsorted(end, place + Q) < np.searchsorted(begin, place, side="right")]  # inside some window
        place = place[np.argsort(grams[place], kind="stable")]
        distinct, first = np.unique(grams[place], return_index=True)
        ids = np.array([i for i, _ in items], dtype=np.int64)
        return cls(ids, text, item, begin, end, budgets, needed, distinct, np.append(first, len(place)), place, demands)

    def table(self) -> np.ndarray:
        """A small table that rules most other q-grams out."""
        table = np.zeros(1 << TABLE_BITS, dtype=bool)
        table[_slots(self.grams)] = True
        return table

    def candidates(self, data: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Windows and the first diagonals of the bands that hold enough of their q-grams."""
        width = int(self.budgets.max(initial=0)) + 1
        grams = q_grams(data)
        at = np.flatnonzero(table[_slots(grams)])
        at = at[self._crowded(at)]
        place = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        exact = self.grams[place] == grams[at]
        at, place = at[exact], place[exact]
        at, places = _spread(at, self.first[place], self.first[place + 1])
        places = self.place[places]

        # An item's places are numbers of their own, so a diagonal of the joined text belongs to one item nearly always.
        band = (at - places + len(self.text)) // width
        band, at, places = np.concatenate([band, np.maximum(band - 1, 0)]), np.tile(at, 2), np.tile(places, 2)
        apart = len(data) + 2 * WINDOW + 4 * width
        order = np.argsort(band * apart + at, kind="stable")
        band, at, places = band[order], at[order], places[order]
        dense = self._crowded(band * apart + at)
        band, places = band[dense], places[dense]

        hit, window = _spread(np.arange(len(places)), np.searchsorted(self.end, places + Q), np.searchsorted(self.begin, places, side="right"))
        span = (len(data) + len(self.text)) // width + 2
        keys, shared = np.unique(window * span + band[hit], return_counts=True)
        window, band = keys // span, keys % span
        enough = shared >= self.needed[window]
        return window[enough], band[enough] * width - len(self.text) + self.begin[window[enough]], width

    def _crowded(self, at: np.ndarray) -> np.ndarray:
        """Hits with enough others near them for some window."""
        edge = np.zeros(len(at) + 1, dtype=np.int64)
        slack = 2 * (int(self.budgets.max(initial=0)) + 1)
        for least, length in self.demands:
            if len(at) >= least:
                begins = np.flatnonzero(at[least - 1:] - at[:len(at) - least + 1] <= length + slack - Q)
                edge[begins] += 1
                edge[begins + least] -= 1
        return np.cumsum(edge[:-1]) > 0


def banded_edits(window: np.ndarray, region: np.ndarray, band: int, budget: int) -> int:
    """Fewest edits between ``window`` and any part of ``region`` that starts within its first ``band`` bytes.

    Stops once the edits exceed ``budget``.  Row ``i`` of the alignment covers the region's positions ``i`` to ``i + band``.
    """
    steps = np.arange(band + 1)
    padded = np.concatenate([region, np.zeros(max(0, len(window) + band + 1 - len(region)), dtype=np.uint8)])
    row = np.zeros(band + 1, dtype=np.int64)
    for i, byte in enumerate(window.tolist()):
        if i % 8 == 0 and row.min() > budget:
            break
        change = row + (padded[i:i + band + 1] != byte)
        change[:-1] = np.minimum(change[:-1], row[1:] + 1)
        row = np.minimum.accumulate(change - steps) + steps
    return int(row.min())


def _inside_word(data: np.ndarray, at: int) -> bool:
    """Whether a cut at ``at`` would part two letters or digits, in scripts that put blanks between words."""
    sides = data[max(at - 4, 0):at].tobytes().decode(errors="ignore")[-1:], data[at:at + 4].tobytes().decode(errors="ignore")[:1]
    return all(c.isalnum() and c < "\u0e00" for c in sides)


def find_exact(wanted: np.ndarray, text: np.ndarray, first: int, last: int, whole_words: bool) -> int:
    """Where ``wanted`` first stands in ``text`` between ``first`` and ``last``, or -1."""
    region, sought = text[first:last].tobytes(), wanted.tobytes()
    at = region.find(sought)
    while whole_words and at >= 0 and (_inside_word(text, first + at) or _inside_word(text, first + at + len(wanted))):
        at = region.find(sought, at + 1)
    return first + at if at >= 0 else -1


def find_passages(texts: pa.Array, index: PassageIndex, table: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """(row, item id, start, end, edits) of each item in each text; positions are code points."""
    data, offsets = text_bytes(texts)
    for first, last in row_slices(offsets):
        part = FOLD[data[offsets[first]:offsets[last]]]
        rows = offsets[first:last + 1] - offsets[first]
        window, diagonal, width = index.candidates(part, table)
        best: dict[tuple[int, int], list[int]] = {}
        for w, d in zip(window.tolist(), diagonal.tolist(), strict=True):
            wanted, slack = index.text[index.begin[w]:index.end[w]], int(index.budgets[w])
            middle = min(max(d + width + len(wanted) // 2, 0), len(part) - 1)
            row = int(np.searchsorted(rows, middle, side="right")) - 1
            own = part[rows[row]:rows[row + 1]]
            start, stop = max(d - slack - int(rows[row]), 0), max(d + 2 * width + slack + len(wanted) - int(rows[row]), 0)
            at = find_exact(wanted, own, start, stop, whole_words=slack == 0)
            if at < 0 and slack == 0:
                continue
            edits = 0 if at >= 0 else banded_edits(wanted, own[start:stop], 2 * (width + slack), slack)
            if edits <= slack:
                begin = int(rows[row]) + (at if at >= 0 else start)
                found = best.setdefault((row, int(index.ids[index.item[w]])), [begin, begin, edits])
                found[:] = min(found[0], begin), max(found[1], min(begin + len(wanted), int(rows[row + 1]))), max(found[2], edits)
        for (row, item), (start, end, edits) in best.items():
            own = part[rows[row]:end]
            letters = (own & 0xC0) != 0x80
            yield first + row, item, int(letters[:start - rows[row]].sum()), int(letters.sum()), edits


def passage_indexes(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text", block_items: int = BLOCK_ITEMS) -> Iterator[PassageIndex]:
    """Indexes over blocks of benchmark items.  Items without an id are left out, and those of under ``Q`` bytes, a word at most."""
    block: list[tuple[int, str]] = []
    items = benchmark.select(F.col(item_col).cast("long"), F.col(text_col)).where(F.col(item_col).isNotNull() & (F.octet_length(text_col) >= Q))
    for item, text in items.toLocalIterator():
        block.append((item, text))
        if len(block) == block_items:
            yield PassageIndex.of(block)
            block = []
    if block:
        yield PassageIndex.of(block)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, item_id, start, end, edits): each benchmark item of which a document holds a passage.

    ``start`` and ``end`` bound the matching part in code points; ``edits`` is
    the largest edit distance among its windows.  NULL and empty texts match
    nothing.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def matches(index: PassageIndex) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = index.table()
            for batch in batches:
                found = np.array(list(find_passages(batch.column(1), index, table)), dtype=np.int64).reshape(-1, 5)
                columns = [batch.column(0).take(pa.array(found[:, 0])), *(pa.array(found[:, i]) for i in range(1, 5))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "item_id", "start", "end", "edits"])

        return rows.mapInArrow(search, MATCHES)

    found = [matches(index) for index in passage_indexes(benchmark)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], MATCHES)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage."""

    def clean(index: PassageIndex):
        @F.arrow_udf("boolean")
        def is_clean(texts: pa.Array) -> pa.Array:
            keep = np.ones(len(texts), dtype=bool)
            keep[[row for row, *_ in find_passages(texts, index, index.table())]] = False
            return pa.array(keep)

        return is_clean(text_col)

    for index in passage_indexes(benchmark):
        docs = docs.where(clean(index))
    return docs
