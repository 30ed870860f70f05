"""A reproducible shuffle of a whole corpus into shards, in which every place can be computed.

Rows are numbered from 0 in the order of a key.  A Feistel network permutes these
numbers: it cuts a number into two halves and, round by round, adds a hash of one
half to the other.  The permuted number deals the row out: its remainder names the
shard, its quotient the slot there.  So shards differ by one row at most, slots have
no gaps, and ``place`` and ``row_at`` find any row's place, and any place's row,
without looking at the data.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.plans.publish import write_table

ROUNDS = 6
ROW_BITS = 33  # monotonically_increasing_id() keeps the partition above these bits, the row in it below


def _quotient(a: Column, b: int) -> Column:
    return F.call_function("div", a, F.lit(b))


@dataclass(frozen=True)
class Shuffle:
    """A permutation of the numbers 0 to ``rows`` - 1, fixed by ``seed``."""

    rows: int
    seed: int = 0

    @cached_property
    def sides(self) -> tuple[int, int]:
        """Ranges of the two halves: of nearly square grids, the one with the fewest cells to spare."""
        low = max(1, isqrt(self.rows))
        height = min(range(low, 2 * low + 1)[:100_000], key=lambda side: -self.rows % side)
        return height, -(-self.rows // height)

    def _rounds(self, number: Column, backwards: bool) -> Column:
        """One pass through the network, over all cells of the grid."""
        sides = F.array(*[F.lit(s).cast("long") for s in self.sides])

        def turn(halves: Column, i: Column) -> Column:
            # After an even number of rounds ``a`` lies in the first range, else in the second.
            i = F.lit(ROUNDS - 1) - i if backwards else i
            kept, moved, sign = (halves["a"], halves["b"], -1) if backwards else (halves["b"], halves["a"], 1)
            side = F.get(sides, i % 2)
            moved = F.pmod(moved + F.lit(sign) * F.pmod(F.xxhash64(F.lit(self.seed), i, kept), side), side)
            return F.struct(moved.alias("a"), kept.alias("b")) if backwards else F.struct(kept.alias("a"), moved.alias("b"))

        # An even number of rounds leaves each half in its own range.
        start = F.struct(_quotient(number, self.sides[1]).alias("a"), (number % self.sides[1]).alias("b"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda h: h["a"] * self.sides[1] + h["b"])

    def _walk(self, number: Column, backwards: bool) -> Column:
        """Pass on until the number is below ``rows``; the cells to spare bound the steps."""
        spare = self.sides[0] * self.sides[1] - self.rows
        steps = F.sequence(F.lit(0), F.lit(spare))
        go_on = lambda at, step: F.when((step == 0) | (at >= self.rows), self._rounds(at, backwards)).otherwise(at)
        return F.aggregate(steps, number.cast("long"), go_on)

    def place(self, row: Column) -> Column:
        """Where the row of this number stands after the shuffle."""
        return self._walk(row, backwards=False)

    def row_at(self, place: Column) -> Column:
        """The number of the row that stands at this place: the inverse of ``place``."""
        return self._walk(place, backwards=True)


def number_rows(df: DataFrame, order: list[str], out: str) -> DataFrame:
    """``df``, stored, with ``out``: each row's number from 0 by ``order``, counted over the whole table.

    Ranges of rows are sorted and numbered side by side; only their sizes are added up
    in one place.  Rows that are equal in ``order`` take neighbouring numbers in any order.
    """
    spark = df.sparkSession
    ranged = df.drop(out).repartitionByRange(*order).sortWithinPartitions(*order)
    stored = write_table(spark, ranged.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    stored = stored.withColumn("_range", F.shiftright("_at", ROW_BITS))
    sizes = stored.groupBy("_range").agg(F.count("*").alias("_rows"))
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = stored.join(sizes.select("_range", before.alias("_before")), "_range")
    inside = F.col("_at").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return numbered.withColumn(out, F.col("_before") + inside).drop("_at", "_range", "_before")


def assign_shards(docs: DataFrame, shards: int, order: list[str], seed: int = 0) -> DataFrame:
    """``docs`` with ``row_number``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps).

    The order of the input's rows and files has no influence: the same rows, seed and
    number of shards give the same places.  ``order`` should name rows uniquely; NULLs in
    it come first, and rows equal in all of it may swap places.  An empty table stays
    empty.  Columns of ``docs`` with these three names are replaced.

    All columns given are sorted and stored once, so give keys and sizes rather than texts.
    """
    numbered = number_rows(docs.drop("shard", "slot"), order, "row_number")
    shuffle = Shuffle(numbered.count(), seed)
    placed = numbered.withColumn("_place", shuffle.place(F.col("row_number")))
    return placed.withColumns({
        "shard": (F.col("_place") % shards).cast("int"), "slot": _quotient(F.col("_place"), shards),
    }).drop("_place")
