"""Connected components of a graph that only Spark can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for each node of the links (a, b): ``component`` is
    the smallest node that can be reached. Links to itself are ignored.

    Each round hangs every node's neighbours on the smallest of them, first
    the larger ones, then the smaller ones. The links turn into stars in a
    number of rounds that grows with the logarithm of the graph. A node's
    smallest neighbour is found by a partial aggregate, so a node with very
    many links is no burden on one task.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = materialize(edges, "links")
    sums = F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))
    state = edges.agg(*sums).first()
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = materialize(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(small.union(least).distinct(), "links")
        now = edges.agg(*sums).first()
        if now == state:
            roots = edges.select(F.col("v").alias("u"), "v").distinct()
            return edges.union(roots).toDF("node", "component")
        state = now
