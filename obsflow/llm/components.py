"""Connected components of a table of links, by distributed union-find.

Each round hangs every node's larger neighbours, and then the node itself,
under its smallest neighbour.  Links turn into stars around the smallest node of each
component in a number of rounds that grows with the logarithm of its size.
A node with very many links is aggregated and joined, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.tables import written


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """For each node, hang its larger neighbours under its smallest one."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    root = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("root"))
    return both.where("other > node").join(root, "node").select(F.col("other").alias("high"), F.col("root").alias("low"))


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """For each node, hang it and its smaller neighbours under the smallest."""
    root = links.groupBy("high").agg(F.min("low").alias("root"))
    moved = links.join(root, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
    return moved.union(root.select("high", F.col("root").alias("low"))).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node hangs under one root only, and no root under another."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("up")).union(links.select("low", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("links"))
    return not nodes.where("up > 0 and links > 1").agg(F.count("*")).first()[0]


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as ``(node, component)``.

    ``links`` has two columns of one type that can be ordered.  Direction,
    repeats and self-links don't matter; links to null are dropped.  Nodes
    without links to others are absent from the result.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = written(
        links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
        "links",
    )
    while not _settled(stars):
        stars = written(_smaller_to_smallest(_larger_to_smallest(stars)), "links")
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        stars.select("low", "low").distinct()
    )
