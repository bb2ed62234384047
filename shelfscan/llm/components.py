"""Connected components of links between documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscan.session import materialise


def local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For items 0..n-1 linked by ``left[k]``-``right[k]``: each item's smallest reachable item."""
    root = np.arange(n)
    while left.size:
        a, b = root[left], root[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        if not left.size:
            break
        root[np.maximum(a, b)] = np.minimum(a, b)
        while not np.array_equal(up := root[root], root):
            root = up
    return root


def _signature(links: DataFrame) -> tuple:
    """Count and hash sum of the links: equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a long, b long) to one row (node, component) per linked node.

    ``component`` is the smallest node reachable. Alternates two star steps:
    every node links its larger neighbours, then its smaller ones, to its
    smallest neighbour. That halves distances each time and adds no links, so a
    hub with very many neighbours is a join of rows and never one large group.
    Links with a null end are ignored.
    """
    links = (links.where("a != b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links = materialise(links)
    after = _signature(links)
    before = None
    while after != before:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(low, "a").where("b != low")
                   .select(F.col("b").alias("a"), F.col("low").alias("b")))
        links = materialise(smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        before, after = after, _signature(links)
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
