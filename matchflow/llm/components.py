"""Connected components of a table of links, by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.session import work_root


def keep(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, where it
    survives lost executors; Spark deletes it when nothing refers to it."""
    work_root(df.sparkSession)
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a`` and ``b``),
    where ``component`` is the smallest node that links reach.

    Each round ties every node's larger neighbours to its smallest neighbour,
    then its smaller neighbours too, so chains halve in length until each
    component is a star around its smallest node.
    """
    edges = keep(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        # Larger neighbours go to the root.
        outward = (edges.select(F.col("b").alias("a"), F.col("a").alias("larger")).join(least, "a")
                   .select(F.col("larger").alias("a"), F.col("root").alias("b")).filter("a != b").distinct())
        # The node and its smaller neighbours go to the smallest of them.
        root = outward.groupBy("a").agg(F.min("b").alias("root"))
        inward = outward.join(root, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).filter("a != b")
        edges = keep(inward.unionByName(root.select("a", F.col("root").alias("b"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
