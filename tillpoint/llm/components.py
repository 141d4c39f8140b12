"""Connected components of a graph given as an edge table, by alternating large and small stars.

Large-star links every neighbour above a node to the least node around it; small-star does the same
below it.  Repeated, every component becomes a star around its least node.  Each round is a few joins
and minimum aggregations, so a node with very many neighbours is split like any other skewed join key.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (columns ``a`` and ``b``) that is not its own root.

    ``root`` is the least node of the component.  Edges with a null end or equal ends say nothing.
    """
    stars = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a <> b").distinct()
    stars, before = cut_lineage(stars), None
    while (now := tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())) != before:
        before = now
        both = stars.union(stars.select("v", "u"))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        small = _with_least(large)
        stars = cut_lineage(small.select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u <> v").distinct())
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _with_least(edges: DataFrame) -> DataFrame:
    """``edges`` with ``m``, the least ``v`` of each ``u``."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    # dealt out by one column more, so that the join shuffles both sides and can split a node with many edges
    return edges.join(least.repartition("u", "m"), "u")


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The least node of each node's component, for a graph of nodes 0 to ``n - 1`` held in memory."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
