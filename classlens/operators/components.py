"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classlens.sources.workspace import shared_dir


def _by_hash(node: str) -> Column:
    """Nodes compare by hash first, so that long chains of rising ids are no worst case."""
    return F.struct(F.xxhash64(node).alias("hash"), F.col(node).alias("id"))


def merging_steps(links: DataFrame) -> list[DataFrame]:
    """``node, into`` of each pass: every node joins the least of its neighbours, or that one's own choice.

    The nodes of a pass are what the nodes of the one before joined into. Each pass drops links that
    lie inside a joined node, so the graph shrinks by a constant factor and the number of passes
    grows with the logarithm of its size, whatever its shape.
    """
    shared_dir(links.sparkSession)  # sets the folder for checkpoint()
    edges = links.select(_by_hash("a").alias("a"), _by_hash("b").alias("b")).checkpoint()
    steps = []
    while not steps or not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("into"))
        ahead = least.select(F.col("node").alias("into"), F.col("into").alias("next"))
        steps.append(least.join(ahead, "into").select("node", F.col("next").alias("into")).checkpoint())
        for end in "ab":
            moved = steps[-1].select(F.col("node").alias(end), F.col("into").alias("to"))
            edges = edges.join(moved, end).drop(end).withColumnRenamed("to", end)
        edges = edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    return steps


def components(links: DataFrame) -> DataFrame:
    """``node, comp``: the least node reachable by ``a, b`` links, for all nodes with links."""
    steps = merging_steps(links)
    labels = steps.pop()
    while steps:
        later = labels.select(F.col("node").alias("into"), F.col("into").alias("last"))
        labels = steps.pop().join(later, "into", "left").select("node", F.coalesce("last", "into").alias("into"))
    names = labels.groupBy("into").agg(F.min("node.id").alias("comp"))
    return labels.join(names, "into").select(F.col("node.id").alias("node"), "comp").checkpoint()
