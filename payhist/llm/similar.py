"""Exact components of near-equal sets, from the buckets in which they collide."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payhist.llm.components import connected_components
from payhist.llm.tables import narrow, written, written_alone

#: Sets, and numbers in them, that one side of a comparison holds at most.
BLOCK_SETS, BLOCK_ITEMS = 1_000, 2_000_000
#: Columns of the incidence matrices that are multiplied at once.
COLUMNS = 4_096


def colliding(buckets: DataFrame) -> DataFrame:
    """``key, node, lead``: rows of ``buckets`` (``key, node``) whose key another node has too, with its smallest node."""
    shared = buckets.groupBy("key").agg(F.min("node").alias("lead"), F.max("node").alias("final")).where("lead < final")
    return buckets.join(shared.drop("final"), "key")


def common_items(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set of ``a`` with every set of ``b``."""
    rows = np.repeat(np.arange(len(a) + len(b)), [len(s) for s in [*a, *b]])
    values, columns = np.unique(np.concatenate([*a, *b]), return_inverse=True)
    left = rows < len(a)
    # Only what both sides have can be common.
    both = np.zeros(len(values), dtype=np.int8)
    both[columns[left]] |= 1
    both[columns[~left]] |= 2
    kept = both[columns] == 3
    rows, columns = rows[kept], (np.cumsum(both == 3) - 1)[columns[kept]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    out = np.zeros((len(a), len(b)), dtype=np.float32)
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, COLUMNS):
        part = slice(*np.searchsorted(columns, [start, start + COLUMNS]))
        table = np.zeros((len(a) + len(b), COLUMNS), dtype=np.float32)
        table[rows[part], columns[part] - start] = 1
        out += table[:len(a)] @ table[len(a):].T
    return out


def _linked(frame: pd.DataFrame, percent: int) -> pd.DataFrame:
    """For the clusters of one group, each linked node with the smallest node that it reaches there."""
    nodes, lows = [], []
    for _, rows in frame.groupby("cluster").indices.items():
        node, side = frame["node"].to_numpy()[rows], frame["side"].to_numpy()[rows]
        sets = [np.asarray(s) for s in frame["items"].iloc[rows]]
        # Within one block every set is on both sides.
        first = np.flatnonzero(side <= 1)
        second = np.flatnonzero(side != 1)
        if not len(first) or not len(second):
            continue
        size = np.array([len(s) for s in sets])
        common = common_items([sets[i] for i in first], [sets[i] for i in second])
        a, b = np.nonzero((100 * common >= percent * (size[first][:, None] + size[second] - common))
                          & (node[first][:, None] != node[second]))
        a, b, low = first[a], second[b], np.arange(len(node))
        order = np.argsort(node, kind="stable")
        rank = np.empty(len(node), dtype=np.int64)
        rank[order] = low
        low = rank.copy()
        while True:
            before = low.copy()
            np.minimum.at(low, a, low[b])
            np.minimum.at(low, b, low[a])
            if (low == before).all():
                break
        moved = low != rank
        nodes.append(node[moved])
        lows.append(node[order[low[moved]]])
    return pd.DataFrame({"a": np.concatenate(nodes) if nodes else [], "b": np.concatenate(lows) if lows else []})


def similar_components(members: DataFrame, load_sets: Callable[[DataFrame], DataFrame], percent: int = 75) -> DataFrame:
    """``node, component`` of all nodes that a chain of similar sets links; nodes without links have no row.

    ``members`` holds the ``colliding`` rows of all buckets.
    ``load_sets`` takes a table of ``node`` and returns ``node, items`` with each
    node's whole set as distinct numbers.  Two nodes are linked if
    ``100 * intersection >= percent * union``.

    Nodes that chains of buckets join form a cluster.  Every two sets of a cluster
    are compared, large clusters in blocks that go to different tasks, so no link is
    missed because a pair met in no bucket, and no table of pairs is built: a
    block returns at most one row for each of its nodes.
    """
    return written_alone(lambda: _components(members, load_sets, percent), "components")


def _components(members: DataFrame, load_sets: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    chains = members.where("node != lead").select(F.col("node").alias("a"), F.col("lead").alias("b"))
    clusters = written(connected_components(chains).withColumnRenamed("component", "cluster"), "clusters")
    sets = written(load_sets(clusters.select("node")).join(clusters, "node"), "sets")
    sizes = written(sets.groupBy("cluster").agg(F.count("*").alias("n"), F.sum(F.size("items")).alias("items")).select(
        "cluster", "items",
        F.greatest(F.ceil(F.col("n") / BLOCK_SETS), F.ceil(F.col("items") / BLOCK_ITEMS)).cast("int").alias("blocks")),
        "cluster-sizes")
    groups = 1 + (sizes.agg(F.sum("items")).first()[0] or 0) // BLOCK_ITEMS
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # A set meets its own block once and every other block once.
    dealt = (sets.join(narrow(sizes.drop("items")), "cluster").withColumn("own", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("side", F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2))
             .withColumn("group", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(groups))).otherwise(
                 F.xxhash64("cluster", F.least("own", "other"), F.greatest("own", "other")))))
    node = sets.schema["node"].dataType.simpleString()
    links = dealt.select("group", "cluster", "node", "side", "items").groupBy("group").applyInPandas(
        lambda frame: _linked(frame, percent), f"a {node}, b {node}")
    return connected_components(links)
