"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ltvcurves.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for all nodes of the links (a, b).

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest neighbour, until every component is a star. Rounds grow with the
    logarithm of the largest component, and no task gathers a node's neighbours.
    """
    stars = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while True:
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        hung = materialize(larger.where("a <> b").distinct())
        least = hung.groupBy("a").agg(F.min("b").alias("root"))
        smaller = hung.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        after = materialize(smaller.unionAll(least.select("a", F.col("root").alias("b"))).where("a <> b").distinct())
        if after.count() == stars.count() and after.join(stars, ["a", "b"], "left_anti").isEmpty():
            break
        stars = after
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
