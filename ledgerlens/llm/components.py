"""Connected components of a link table, found by repeated star contraction.

Each round rewires every link towards the smallest id of its neighbourhood, first
from the larger side and then from the smaller one. The number of links never
grows, hubs are pre-aggregated before the shuffle, and a few rounds (logarithmic
in the longest chain) turn every component into a star around its smallest id.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import work_root


def local_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by fewer with the same components: each id linked to the smallest one it reaches.

    Python tasks send this in place of their raw links, so a dense group of n rows
    leaves its task as n - 1 links instead of n squared.
    """
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a):]
    root = np.arange(len(ids))
    while True:
        least = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = np.minimum(new, new[new])
        if np.array_equal(new, root):
            break
        root = new
    moved = root != np.arange(len(ids))
    return ids[moved], ids[root[moved]]


def _towards_least(links: DataFrame) -> DataFrame:
    """For links (u, v), the pairs (u, v, least) with the smallest v of each u, or u itself if smaller."""
    least = links.groupBy("u").agg(F.min("v").alias("least")).select(
        F.col("u").alias("hub"), F.least("u", "least").alias("least")
    )
    return links.join(least, links.u == least.hub).select("u", "v", "least")


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(id, component): the smallest id reachable, for every id in ``links`` (columns a and b).

    Null ends and self-links are ignored. An empty table gives an empty result.
    Links are checkpointed every round in the session's shared checkpoint folder.
    """
    work_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links = links.distinct().checkpoint()
    before = None
    for _ in range(max_rounds):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _towards_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _towards_least(large).select(
            F.explode(F.array(
                F.struct(F.col("u").alias("u"), F.col("least").alias("v")),
                F.struct(F.greatest("v", "least").alias("u"), F.col("least").alias("v")),
            )).alias("link")
        ).select("link.*").where("u <> v")
        links = small.distinct().checkpoint()
        state = tuple(links.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before:
            ends = links.select(F.col("u").alias("id"), F.col("v").alias("component"))
            return ends.unionByName(links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
        before = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
