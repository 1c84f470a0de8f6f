"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattcast.llm.tables import store


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node under the smallest node it knows."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and all its smaller neighbours under the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    below = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return below.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; a root is its component's smallest node.

    `links` has columns a and b. Rounds of neighbourhood minima reach the roots in
    a number of steps that grows with the logarithm of a component's size. Only one
    flag per round comes to the driver. Links of a node to itself, repeated links
    and links with a null end change nothing; an empty table gives an empty result.
    """
    edges = store(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        forked = edges.groupBy("a").count().where("count > 1").select("a")
        nested = edges.select(F.col("b").alias("a")).join(edges, "a", "left_semi")
        if forked.union(nested).isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = store(_small_star(_large_star(edges)), "links")
