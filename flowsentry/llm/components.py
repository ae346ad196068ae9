"""Connected components of large graphs, without gathering a component anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for all nodes of edges (a, b); a component is named for its smallest node.

    Every round each node joins its smallest neighbour and the graph shrinks
    to the groups so formed, until no edge is left.
    """
    shared_root(edges.sparkSession)
    edges = edges.select("a", "b").filter("a <> b").distinct().checkpoint()
    names = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    names = names.withColumn("component", F.col("node"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        joined = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        second = joined.select(F.col("a").alias("to"), F.col("to").alias("next"))
        joined = joined.join(second, "to").select(F.col("a").alias("old"), F.col("next").alias("new")).checkpoint()
        names = (names.join(joined, F.col("component") == F.col("old"), "left")
                 .select("node", F.coalesce("new", "component").alias("component")).checkpoint())
        end = lambda side: joined.select(F.col("old").alias(side), F.col("new").alias(f"new_{side}"))
        edges = (edges.join(end("a"), "a").join(end("b"), "b")
                 .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                 .filter("a <> b").distinct().checkpoint())
    return names


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each position's component, for edges between positions 0..size-1."""
    label = np.arange(size)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            break
    return label
