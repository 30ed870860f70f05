"""Order MinHash fingerprints: document sketches that feel edits and reordering.

A text is a sequence of word pairs, each numbered by its occurrence, so that
the second "of the" differs from the first.  The hash of a numbered pair
assigns it to one of ``BINS`` bins.  Each bin selects its smallest hashes,
puts them back into text order and hashes them as a tuple.  Two texts agree
in a bin only if they share its pairs, as often and in the same order.

Everything is built from Spark's own functions.  A text position takes
``PLACE_BITS`` bits beside its hash, so sorting one array of numbers sorts
hashes and keeps their places.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS_BITS = 6
BINS = 1 << BINS_BITS
CODE_BITS = 31 - BINS_BITS
PLACE_BITS = 24
PLACES = (1 << PLACE_BITS) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _with_place(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~PLACES)).bitwiseOR(place.cast("long").bitwiseAND(F.lit(PLACES)))


def _indexes(items: Column) -> Column:
    """0 to size - 1; empty for an empty array."""
    return F.when(F.size(items) > 0, F.sequence(F.lit(0), F.size(items) - 1)).otherwise(F.array().cast("array<int>"))


def _pairs(words: Column) -> Column:
    """Each word pair's hash and place, sorted; a single word is a pair by itself."""
    last = F.greatest(F.size(words) - 2, F.lit(0))
    codes = F.transform(F.sequence(F.lit(0), last), lambda i: _with_place(F.xxhash64(F.get(words, i), F.get(words, i + 1)), i))
    return F.sort_array(codes)


def _same_pair(a: Column, b: Column) -> Column:
    return F.shiftright(a, PLACE_BITS) == F.shiftright(b, PLACE_BITS)


def _numbered(codes: Column) -> Column:
    """Hashes of the pairs with their occurrence numbers, sorted."""

    def number(starts: Column) -> Column:
        def occurrences(start: Column, run: Column) -> Column:
            end = F.coalesce(F.get(starts, run + 1), F.size(codes))
            return F.transform(F.slice(codes, start + 1, end - start), lambda c, o: _with_place(F.xxhash64(F.shiftright(c, PLACE_BITS), o), c))

        return F.flatten(F.transform(starts, occurrences))

    starts = F.filter(_indexes(codes), lambda i: (i == 0) | ~_same_pair(F.get(codes, i), F.get(codes, i - 1)))
    return F.sort_array(_let(starts, number))


def _bin(code: Column) -> Column:
    return F.shiftrightunsigned(code, 64 - BINS_BITS)


def _tuples(codes: Column) -> Column:
    """For each bin in use: its number and the hash of its two smallest pairs in text order."""
    firsts = F.filter(_indexes(codes), lambda i: (i == 0) | (_bin(F.get(codes, i)) != _bin(F.get(codes, i - 1))))

    def code(i: Column) -> Column:
        a, b = F.get(codes, i), F.get(codes, i + 1)
        pair, other = F.shiftright(a, PLACE_BITS), F.shiftright(b, PLACE_BITS)
        ordered = F.when(a.bitwiseAND(F.lit(PLACES)) < b.bitwiseAND(F.lit(PLACES)), F.xxhash64(pair, other)).otherwise(F.xxhash64(other, pair))
        both = F.when(_bin(a) == _bin(b), ordered).otherwise(F.xxhash64(pair))
        return F.shiftleft(_bin(a), CODE_BITS).bitwiseOR(both.bitwiseAND(F.lit((1 << CODE_BITS) - 1))).cast("int")

    return F.transform(firsts, code)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text: one code for each bin in use.

    NULL, empty and blank texts have an empty fingerprint.  White space only
    separates words.
    """
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\r\f\x0b"))
    made = _let(F.split(trimmed, r"[ \t\n\r\f\x0B]+"), lambda words: _let(_pairs(words), lambda pairs: _let(_numbered(pairs), _tuples)))
    return F.when(trimmed == "", F.array().cast("array<int>")).otherwise(made)


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins in use by either fingerprint in which both agree; 1 for two empty ones."""
    used = F.size(F.array_union(F.transform(a, lambda x: F.shiftright(x, CODE_BITS)), F.transform(b, lambda x: F.shiftright(x, CODE_BITS))))
    return F.when(used == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / used)


def as_text(codes: Column) -> Column:
    """A fingerprint as hexadecimal digits, eight for each bin in use."""
    return F.array_join(F.transform(codes, lambda x: F.lpad(F.hex(x), 8, "0")), "")
