"""Join helpers: SQL ``NOT IN`` semantics over equi-joins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def not_in_flag(member: Column, parent_rows: Column, parent_nulls: Column, value: Column) -> Column:
    """SQL ``value NOT IN (parent)`` from a membership flag and parent summary.

    ``member`` is the equi-join membership of ``value``; ``parent_rows`` and
    ``parent_nulls`` count the parent's rows and NULL values.  An empty
    parent makes every value (NULL included) qualify; otherwise a NULL value
    or any NULL in the parent makes the predicate unknown (not counted).
    """
    return (
        F.when(parent_rows == 0, F.lit(True))
        .when(value.isNull() | (parent_nulls > 0), F.lit(None))
        .otherwise(~member)
    )
