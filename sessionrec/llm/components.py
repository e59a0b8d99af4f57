"""Connected components of a graph held in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionrec.sources.storage import materialize


def _link_larger(edges: DataFrame) -> DataFrame:
    """Connect every neighbour larger than a node to the smallest node around it."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them. Every edge here has ``a > b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    around = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return around.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node of an edge, the component named by its smallest node.

    Edges are rewired in alternate steps until each component is a star around its smallest node, which takes a
    number of steps that grows with the logarithm of the longest path. Each step is written to the shared folder, so
    a lost executor costs one step. Edges with a null end are ignored; a node linked only to itself gets no row.
    """
    spark = edges.sparkSession
    now = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    now = materialize(now.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("a") > F.col("b"))),
                      spark, "components")
    state = None
    while True:
        after = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if after[0] == 0 or after == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        state = after
        now = materialize(_link_smaller(_link_larger(now)), spark, "components")
