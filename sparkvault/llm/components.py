"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkvault.session import materialize


def local_roots(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """Smallest member of each node's component; nodes are 0 to n - 1."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every node of ``edges``; root is its component's smallest node.

    Alternates two steps until nothing changes: every node's larger
    neighbours move to its smallest neighbour, then every node and its smaller
    neighbours do.  The number of edges never grows, and a
    path of n nodes needs about log(n) rounds.  Each round's edges are written
    to the shared checkpoint folder, so a lost executor never repeats earlier
    rounds.  Self-loops, repeated edges and NULL ends are allowed; nodes that
    only have those do not appear.  An empty table gives no rows.
    """
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b")
    pairs = ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = materialize(pairs.distinct(), "edges")
    state = None
    while True:
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        moved = (both.join(lowest, "a").where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = moved.groupBy("a").agg(F.min("b").alias("low"))
        # Each (a, low) stays; every other smaller neighbour b of a moves to low.
        pairs = materialize(
            moved.join(lowest, "a").where(F.col("b") != F.col("low"))
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "edges")
