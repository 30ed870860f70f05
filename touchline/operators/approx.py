"""Approximate profiles and the possession model.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Spark's ``percentile_approx`` sketch, both merged partially before the
shuffle, so their cost and memory do not grow with the number of distinct
values.  Exact row counts ride along in the same pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.quality import unpivot_columns

# Relative standard deviation asked of the distinct-count sketch; about
# 1%, well inside a 5% tolerance.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: relative rank error about 1/accuracy.
QUANTILE_ACCURACY = 10_000
GOAL_MINUTE_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_category_profile(columns: Mapping[str, tuple[DataFrame, Sequence[str]]], rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per column: exact rows and non-NULL rows, approximate distinct values."""
    out = None
    for label, (df, cols) in columns.items():
        part = unpivot_columns(df, cols, label=label)
        out = part if out is None else out.unionByName(part)
    return out.groupBy("column_name").agg(
        F.count("*").alias("rows"),
        F.count("value").alias("non_null"),
        F.approx_count_distinct("value", rsd).cast("double").alias("distinct_values"),
    )


def approx_quantiles(df: DataFrame, col: str, qs: Sequence[float] = GOAL_MINUTE_QUANTILES,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per quantile ``q`` with an observed value of ``col`` near that rank."""
    values = df.where(F.col(col).isNotNull()).agg(
        F.percentile_approx(col, list(qs), accuracy).alias("__v")
    )
    return values.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("__v").alias(col)))
    )


def approx_distinct_by(df: DataFrame, by: str, col: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per group: exact rows and approximate distinct values of ``col``."""
    return df.groupBy(by).agg(
        F.count("*").alias("rows"),
        F.approx_count_distinct(col, rsd).cast("double").alias("distinct_keys"),
    )
