"""Banding of numbers into labelled ranges, and the band definitions in use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fifteen-minute goal bands: upper bounds (inclusive) and their labels; any
# later minute, and a missing one, falls in the overflow band.
MINUTE_BOUNDS = (15, 30, 45, 60, 75, 90)
MINUTE_LABELS = ("1-15", "16-30", "31-45", "46-60", "61-75", "76-90")
MINUTE_OVERFLOW = "90+"

# Possession bands in percent: below 40, 40-45, 46-54, 55-60, above 60, the
# inner edges inclusive as written.  Listed as (label, low, high): a missing
# low means "below high", a missing high means "above low" (both strict).
POSSESSION_BANDS = (
    ("<40", None, 40),
    ("40-45", 40, 45),
    ("46-54", 46, 54),
    ("55-60", 55, 60),
    (">60", 60, None),
)


def upper_inclusive_band(
    col: Column | str,
    upper_bounds: Sequence[float] = MINUTE_BOUNDS,
    labels: Sequence[str] = MINUTE_LABELS,
    overflow: str = MINUTE_OVERFLOW,
) -> Column:
    """Label of the first upper bound the value does not exceed.

    Values above the last bound, and NULL, get ``overflow``; every row gets
    exactly one label.
    """
    if len(upper_bounds) != len(labels):
        raise ValueError("one label per upper bound")
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for bound, label in zip(upper_bounds, labels):
        expr = F.when(c <= bound, label) if expr is None else expr.when(c <= bound, label)
    return F.lit(overflow) if expr is None else expr.otherwise(overflow)


def range_band(col: Column | str, bands=POSSESSION_BANDS) -> Column:
    """Label of the band holding the value; NULL when none does.

    A band with both edges is closed; an open-ended band compares strictly
    against its one edge.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for label, lo, hi in bands:
        if lo is None:
            cond = c < hi
        elif hi is None:
            cond = c > lo
        else:
            cond = (c >= lo) & (c <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def band_order(bands=POSSESSION_BANDS) -> dict[str, int]:
    """Position of each band label in its listing, for ordering and ties."""
    return {label: i for i, (label, _, _) in enumerate(bands)}
