"""Connected components of a graph held as a table of links.

Each pass links every node to the smallest node it can see (large-star),
then the nodes of one neighbourhood to their smallest member (small-star),
until the links form stars whose centres are the smallest nodes.  The number
of passes grows with the logarithm of the longest chain.  Every pass is
written to the shared folder, which cuts the lineage and survives a lost
executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.plans.publish import write_table


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; the component is its smallest node."""
    spark = links.sparkSession
    ordered = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, before = write_table(spark, ordered, "links"), None
    while (now := _fingerprint(stars)) != before:
        stars, before = write_table(spark, _small_star(_large_star(stars)), "links"), now
    centres = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    others = links.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return others.union(smallest).distinct()
