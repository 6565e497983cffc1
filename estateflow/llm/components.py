"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estateflow.session import materialize


def _smallest(pairs: DataFrame) -> DataFrame:
    """For each node ``u`` the smaller of itself and its smallest neighbour ``v``."""
    return pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` has two columns, ``u`` and ``v``, of one orderable type; links
    of a node with itself and repeated links change nothing. Returns ``node``
    and ``component`` for every node that has a link to another.

    Every pass points the larger neighbours of each node at its smallest one,
    then the smaller neighbours as well, until each component is a star
    around its smallest node. Passes are written to the shared checkpoint
    folder, so plans stay short and lost executors lose nothing.
    """
    # Every pass reads the links several times.
    links = materialize(links.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_smallest(both), "u").filter("v > u and v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = large.distinct()
        small = large.join(_smallest(large), "u").select(F.explode(F.array(
            F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("_l"))
        links = materialize(small.select("_l.*").filter("u != v").distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now


def local_components(n: int, a: np.ndarray, b: np.ndarray, label: np.ndarray | None = None) -> np.ndarray:
    """For nodes 0 to n-1 in memory, the smallest node each reaches by the links a-b and those in ``label``."""
    label = np.arange(n) if label is None else label.copy()
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (label != (onward := label[label])).any():
            label = onward
    return label
