"""Fitting how possession relates to winning a decided match.

The only feature is possession, so the training rows are first counted per
(possession, won) pair; the logistic model is then fitted by Spark ML on
those weighted counts, which is the same maximum-likelihood problem as
fitting every row but touches each row once.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def decided_possession_counts(ftm: DataFrame) -> DataFrame:
    """(possession, label, weight): decided team-match rows counted per pair."""
    rows = ftm.where((F.col("outcome") != "Draw") & F.col("possession").isNotNull())
    return rows.groupBy(
        F.col("possession").cast("double").alias("possession"),
        (F.col("outcome") == "Win").cast("double").alias("label"),
    ).agg(F.count("*").cast("double").alias("weight"))


def possession_win_model(ftm: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Unpenalised logistic fit of P(win | decided) on possession.

    Returns rows ('intercept', value) and ('slope', value).  Fitted with
    L-BFGS to a tight tolerance; at the optimum the mean fitted probability
    equals the share of wins.
    """
    spark = spark or ftm.sparkSession
    # at most two rows per possession value (a whole percentage), so one
    # partition holds them and each optimiser step is a single small task
    counts = decided_possession_counts(ftm).coalesce(1)
    data = VectorAssembler(inputCols=["possession"], outputCol="features").transform(counts)
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight",
        regParam=0.0, elasticNetParam=0.0, fitIntercept=True, standardization=True,
        maxIter=500, tol=1e-12, family="binomial",
    )
    m = lr.fit(data)
    return spark.createDataFrame(
        [("intercept", float(m.intercept)), ("slope", float(m.coefficients[0]))],
        "term string, value double",
    )
