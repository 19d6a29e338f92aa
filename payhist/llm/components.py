"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payhist.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); the component is its smallest node.

    Every step links each node's neighbours to the smallest of them: first
    those larger than the node, then those smaller.  Both keep the components,
    and the links end as one star around each smallest node.  No step holds a
    component or a node's neighbours in one task: minima are combined before
    the shuffle, and the joins are ones whose large keys Spark can split.
    Self-links and repeated links are allowed; an empty table gives no rows.
    """
    links = written(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(links)
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(low, "a").where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"),
            F.when(F.col("b") != F.col("low"), F.col("a")).alias("other"))
        # A node with several smaller neighbours links each of them, and itself, to the smallest.
        links = written(small.select("a", "b").union(small.where("other IS NOT NULL").select("other", "b")).distinct(),
                        "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _state(links: DataFrame) -> tuple:
    """Count and order-free hash of the links: equal for equal sets of links."""
    h = F.xxhash64("a", "b")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(h.cast("decimal(20,0)")), F.bit_xor(h)).first())
