"""Connected components of large graphs: union-find spread over a cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest member of each node's component, for links a[i] - b[i] among n nodes."""
    parent = np.arange(n)
    while True:
        left, right = parent[a], parent[b]
        apart = left != right
        if not apart.any():
            return parent
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(left, right)[apart], np.minimum(left, right)[apart])
        while (parent != parent[parent]).any():
            parent = parent[parent]


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of ``links`` (a, b), named by its smallest member.

    Each round links every node's larger neighbours to its smallest one, then does the same
    among smaller neighbours, until only stars around the smallest members are left.  Chains
    shrink to a fraction in each round.  A node's neighbours are never gathered: their
    minimum is a partial aggregate, and joins against it can be split where a node has many
    links.  Links of a node to itself keep it in the result.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    alone = edges.where("a = b").select(F.col("a").alias("id"))
    edges = edges.where("a > b")

    def star(near: DataFrame) -> DataFrame:
        """Every neighbour in (node, other) linked to the node's smallest neighbour or itself."""
        least = near.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        return near.join(least, "node")

    state = None
    while True:
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
        large = star(both).where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()
        down = star(large.select(F.col("a").alias("node"), F.col("b").alias("other")))
        edges = (
            down.select(F.col("other").alias("a"), F.col("least").alias("b"))
            .union(down.select(F.col("node").alias("a"), F.col("least").alias("b")))
            .where("a != b")
            .distinct()
            .checkpoint()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    found = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = found.select(F.col("component").alias("id")).union(alone.join(found, "id", "left_anti")).distinct()
    return found.union(roots.select("id", F.col("id").alias("component")))
