"""Near-equal embeddings by iterative quantisation and multi-index Hamming tables.

A rotation is learned that makes the signs of the rotated components a balanced
binary code with little loss.  Codes are cut into substrings, each with a table
of its own; vectors that are close agree, but for one bit, in some substring.
What the tables return is ranked by the cosine of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payhist.llm.components import connected_components
from payhist.llm.tables import narrow, written
from payhist.session import ship_package

COSINE = 0.95
#: Vectors that the rotations are learned from, and bits of each code at most.
SAMPLE, CODE_BITS = 20_000, 64
#: Bits of a substring and numbers of rotations to choose from, the most selective first.  Two substrings of one bit
#: always meet, so the last choice compares all vectors.
WIDTHS, ROTATIONS = (16, 12, 10, 8, 6, 4, 1), (2, 4, 8)
#: Share of pairs just at the threshold that must meet in a table, and pairs that are made up to measure it.
RECALL, TRIALS = 0.99, 4_000
#: Bits of a key that hold a substring; the rest holds the number of its table.
KEY_BITS = 16
#: Queries and members that are compared in one block, and rows that small keys share a group for.
BLOCK, GROUP_ROWS = 2_000, 8_000


@dataclass(frozen=True)
class Index:
    """How vectors are coded, and which substrings of their codes are keys of tables."""

    mean: np.ndarray
    #: A projection for each code.
    rotations: np.ndarray
    width: int
    #: Differing bits in all codes up to which two vectors count as candidates.
    radius: int

    def encode(self, unit: np.ndarray) -> np.ndarray:
        """One column of codes for each rotation."""
        places = np.uint64(1) << np.arange(self.rotations.shape[2], dtype=np.uint64)
        return np.stack([((unit - self.mean) @ r >= 0) @ places for r in self.rotations], axis=1).astype(np.uint64)

    def substrings(self, codes: np.ndarray) -> np.ndarray:
        """The value of each table's substring, one column for each table."""
        if self.width == 1:
            return codes[:, :1] & np.uint64(1)
        bits = self.rotations.shape[2]
        shifts = np.arange(0, bits - self.width + 1, self.width, dtype=np.uint64)
        return ((codes[:, :, None] >> shifts) & np.uint64(2**self.width - 1)).reshape(len(codes), -1)

    def finds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each row of ``a`` and the same row of ``b`` meet in a table: one bit of a substring may differ."""
        a, b = self.encode(a), self.encode(b)
        meet = np.bitwise_count(self.substrings(a) ^ self.substrings(b)).min(axis=1) <= 1
        return meet & (np.bitwise_count(a ^ b).sum(axis=1) <= self.radius)


def learn_rotation(reduced: np.ndarray, seed: int, rounds: int = 40) -> np.ndarray:
    """A rotation after which the signs of ``reduced`` lose little, from a random start."""
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(reduced.shape[1],) * 2))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(reduced @ rotation >= 0, 1.0, -1.0).T @ reduced)
        rotation = (left @ right).T
    return rotation


def threshold_pairs(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of the sample, each with one made up at the threshold: half of them moved as others differ, half anyhow."""
    rng = np.random.default_rng(3)
    start, one, two = sample[rng.integers(0, len(sample), (3, TRIALS))]
    move = rng.normal(size=start.shape)
    move[::2] = np.where((one != two).any(axis=1, keepdims=True), one - two, move)[::2]
    move -= (move * start).sum(axis=1, keepdims=True) * start
    length = np.linalg.norm(move, axis=1, keepdims=True)
    return start, COSINE * start + np.sqrt(1 - COSINE**2) * move / np.maximum(length, 1e-12)


def fit_index(sample: np.ndarray) -> Index:
    """The most selective tables in which pairs at the threshold meet, for unit vectors like those of ``sample``.

    The more alike all vectors are, the less tells near ones from others, and
    the more and shorter substrings it takes.
    """
    mean = sample.mean(axis=0)
    bits = min(CODE_BITS, sample.shape[1])
    _, axes = np.linalg.eigh((sample - mean).T @ (sample - mean))
    axes = axes[:, ::-1][:, :bits]
    a, b = threshold_pairs(sample)
    rotations: list[np.ndarray] = []
    for width in WIDTHS:
        for n in ROTATIONS if 1 < width <= bits else ROTATIONS[:1] if width == 1 else ():
            while len(rotations) < n:
                rotations.append(axes @ learn_rotation((sample - mean) @ axes, len(rotations)))
            index = Index(mean, np.stack(rotations[:n]), width, n * bits)
            if width == 1:
                return index
            apart = np.bitwise_count(index.encode(a) ^ index.encode(b)).sum(axis=1)
            index = replace(index, radius=int(np.quantile(apart, 0.999)))
            found = index.finds(a, b)
            if min(found[::2].mean(), found[1::2].mean()) >= RECALL:
                return index
    raise AssertionError("the last width always fits")


def unit_rows(values: list) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    rows = np.array([np.asarray(v, dtype=np.float64) for v in values])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(frame: pd.DataFrame, index: Index) -> pd.DataFrame:
    """For a group of keys: how many members each query links, and the smallest node of its component there."""
    out = []
    unit, codes = unit_rows(frame["vector"].tolist()), np.array(frame["codes"].tolist()).reshape(len(frame), -1).view(np.uint64)
    sub, node, copies = index.substrings(codes), frame["node"].to_numpy(), frame["copies"].to_numpy()
    asks = frame["asks"].to_numpy()
    for key, rows in frame.groupby("key").indices.items():
        q, m = rows[asks[rows]], rows[~asks[rows]]
        if not len(q) or not len(m):
            continue
        near = (unit[q] @ unit[m].T >= COSINE) & (node[q][:, None] != node[m])
        if not near.any():
            continue
        # A pair counts in the first table in which it meets.
        a, b = np.nonzero(near)
        meets = np.bitwise_count(sub[q[a]] ^ sub[m[b]]) <= 1
        counted = meets.argmax(axis=1) == key >> KEY_BITS
        links = np.bincount(a, copies[m[b]] * counted, len(q)).astype(np.int64)
        low_q, low_m = node[q].copy(), node[m].copy()
        while True:
            before = low_q.sum(dtype=object), low_m.sum(dtype=object)
            np.minimum.at(low_q, a, low_m[b])
            np.minimum.at(low_m, b, low_q[a])
            if before == (low_q.sum(dtype=object), low_m.sum(dtype=object)):
                break
        met = np.unique(b)
        out.append(pd.DataFrame({"node": np.append(node[q], node[m[met]]), "low": np.append(low_q, low_m[met]),
                                 "links": np.append(links, np.zeros(len(met), np.int64))}))
    return pd.concat(out) if out else pd.DataFrame({"node": [], "low": [], "links": []}).astype("int64")


def _links(vectors: DataFrame) -> DataFrame:
    """``node, low, links`` from every block of every table; ``vectors`` has distinct ``vector``s with ``node, copies``."""
    spark = vectors.sparkSession
    rows = vectors.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector").toPandas()
    fitted = fit_index(unit_rows(rows["vector"].tolist()))
    shared = spark.sparkContext.broadcast(fitted)

    def add_codes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if frame.empty:
                continue
            codes = shared.value.encode(unit_rows(frame["vector"].tolist()))
            sub = shared.value.substrings(codes).astype(np.int64)
            frame["codes"] = list(codes.view(np.int64))
            frame["keys"] = list(sub + (np.arange(sub.shape[1]) << KEY_BITS))
            yield frame

    coded = written(vectors.mapInPandas(
        add_codes, f"node long, copies long, vector {vectors.schema['vector'].dataType.simpleString()}, "
                   "codes array<long>, keys array<long>"), "codes")
    index = coded.select(F.explode("keys").alias("key"), "node", "codes")
    flips = F.array(*[F.lit(0), *[F.lit(1 << i) for i in range(fitted.width)]])
    probes = index.select(F.explode(F.transform(flips, lambda f: F.col("key").bitwiseXOR(f))).alias("key"), "node", "codes")
    a, b = probes.alias("a"), index.alias("b")
    apart = sum((F.bit_count(F.expr(f"a.codes[{i}] ^ b.codes[{i}]")) for i in range(len(fitted.rotations))), F.lit(0))
    # Most probes meet nobody near; only those that do are given their vectors.
    asked = written(a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.node") != F.col("b.node"))
                           & (apart <= fitted.radius), "left_semi").select("key", "node"), "probes")
    sizes = asked.groupBy("key").agg(F.count("*").alias("queries")).join(
        index.groupBy("key").agg(F.count("*").alias("members")), "key")
    groups = 1 + asked.count() // GROUP_ROWS
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    sizes = written(sizes.select("key", blocks("queries").alias("q"), blocks("members").alias("m")), "key-sizes")
    part = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    keyed = narrow(sizes)
    asks = asked.join(keyed, "key").withColumn("i", part("q")).withColumn("j", each("m")).withColumn("asks", F.lit(True))
    told = index.select("key", "node").join(keyed, "key").withColumn("j", part("m")).withColumn("i", each("q")).withColumn(
        "asks", F.lit(False))
    group = F.when((F.col("q") == 1) & (F.col("m") == 1), F.pmod(F.xxhash64("key"), F.lit(groups))).otherwise(
        F.xxhash64("key", "i", "j"))
    both = asks.select("key", "node", "i", "j", "q", "m", "asks").unionByName(told).withColumn("group", group)
    return both.select("group", "key", "node", "asks").join(coded.drop("keys"), "node").groupBy("group").applyInPandas(
        lambda frame: _compare(frame, shared.value), "node long, low long, links long")


def near_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row for each vector: its id, ``n_links, component_id, kept``.

    Two vectors are linked if the cosine of the originals, in double precision,
    is 0.95 or more; the index finds nearly all such pairs and no others.
    ``component_id`` is the smallest id that links reach, and ``kept`` marks the one
    vector of each component that has it.  Equal vectors are compared once and
    counted as often as they occur.  Vectors that are null, empty or zero, or
    hold a null or non-finite component, are linked with nothing; others only with
    vectors of their own length.  Ids are unique, non-null whole numbers.
    """
    ship_package(table.sparkSession)
    rows = table.select(F.col(id_col).cast("long").alias("node"), F.col(vector_col).alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0), F.lit(False))
    classes = written(rows.where(usable).groupBy("vector").agg(F.min("node").alias("node"), F.count("*").alias("copies")),
                      "vector-classes")
    lengths = [r["n"] for r in classes.select(F.size("vector").alias("n")).distinct().orderBy("n").collect()]
    if not lengths:
        return rows.select(F.col("node").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                           F.col("node").alias("component_id"), F.lit(True).alias("kept"))
    found = written(reduce(DataFrame.unionByName, [
        _links(classes.where(F.size("vector") == n).select("node", "copies", "vector")) for n in lengths]), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("low").alias("b")))
    labels = (classes.join(links, "node", "left").join(components, "node", "left")
              .select("vector", F.coalesce("component", "node").alias("component"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    component = F.coalesce("component", "node")
    return rows.join(labels, "vector", "left").select(
        F.col("node").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("node")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-equal vectors of the whole ``embeddings`` table."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
