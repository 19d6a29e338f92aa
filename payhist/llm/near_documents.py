"""Near-duplicate documents by MinHash with tensored banding.

A table of a banded MinHash index is keyed by several minima, and many tables
need many minima.  Here two small collections of half keys serve: every pair of
a half key from the first and one from the second is a table, so ``n`` half
keys on each side give ``n * n`` tables and minima are computed for ``2 * n``
half keys only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payhist.llm.similar import colliding, similar_components
from payhist.llm.tables import map_texts, narrow, written
from payhist.llm.words import hash_words, mix, shingle_sets, shingles
from payhist.session import ship_package

SHINGLE_WORDS = 5
PERCENT = 75
#: Half keys on each side, and minima in each.  Sets with a similarity of 0.75 share a table with probability
#: (1 - (1 - 0.75^4)^16)^2 = 0.995, those with 0.8 with 0.9996, and those with 0.3 with 0.015 only.
HALF_KEYS, MINIMA = 16, 4


def half_keys(values: np.ndarray, bounds: np.ndarray, n: int, width: int) -> np.ndarray:
    """``n`` keys for each non-empty range of ``values``, each from ``width`` minima over the range."""
    rng = np.random.default_rng(11)
    starts = bounds[:-1]
    keys = np.zeros((len(starts), n), dtype=np.uint64)
    for i in range(n):
        for _ in range(width):
            factor, shift = rng.integers(1, 2**63, 2, dtype=np.uint64)
            least = np.minimum.reduceat((values ^ shift) * (factor | np.uint64(1)), starts)
            keys[:, i] = mix(keys[:, i] + least)
    return keys


def sketch_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``node, n_shingles, set_hash, half_keys`` of each document.

    ``set_hash`` is equal for equal shingle sets.  Texts without words, and null
    texts, have no shingles, a null ``set_hash`` and no half keys.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema[id_col].dataType

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = frame["node"].to_numpy()
            for w in hash_words(frame["text"].tolist()):
                values, out = shingles(w.hashes, w.bounds(), SHINGLE_WORDS)
                sets = [np.unique(values[a:b]) for a, b in zip(out[:-1], out[1:])]
                sizes = np.array([len(s) for s in sets])
                some = np.flatnonzero(sizes)
                keys: list = [[]] * len(sets)
                hashes: list = [None] * len(sets)
                if len(some):
                    found = half_keys(values, np.append(out[some], out[-1]), 2 * HALF_KEYS, MINIMA).view(np.int64)
                    for i, row in zip(some, found):
                        keys[i] = row
                        hashes[i] = int(mix(np.uint64([mix(sets[i]).sum(dtype=np.uint64) + np.uint64(sizes[i])]))
                                        .view(np.int64)[0])
                yield pd.DataFrame({"node": ids[w.first:w.first + len(sets)], "n_shingles": sizes,
                                    "set_hash": pd.array(hashes, dtype="Int64"), "half_keys": keys})

    return map_texts(docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text")), run, T.StructType([
        T.StructField("node", id_type), T.StructField("n_shingles", T.LongType()), T.StructField("set_hash", T.LongType()),
        T.StructField("half_keys", T.ArrayType(T.LongType()))]))


def tensored_tables(sketches: DataFrame) -> DataFrame:
    """``key, node`` of every table row that another node may share.

    Two nodes share a table only if they share a half key on both sides, so
    half keys that no other node has are dropped before they are paired.
    """
    halves = sketches.select("node", F.posexplode("half_keys").alias("place", "half")).select(
        "node", "place", F.xxhash64("place", "half").alias("key"))
    kept = colliding(halves).groupBy("node").agg(
        F.collect_set(F.when(F.col("place") < HALF_KEYS, F.col("key"))).alias("first"),
        F.collect_set(F.when(F.col("place") >= HALF_KEYS, F.col("key"))).alias("second"))
    return kept.select("node", "second", F.explode("first").alias("one")).select(
        "node", "one", F.explode("second").alias("two")).select(F.xxhash64("one", "two").alias("key"), "node")


def shingle_items(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, items``: the whole shingle sets of the documents (``node, text``) that ``nodes`` names."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for i in range(0, len(frame), 256):
                part = frame.iloc[i:i + 256]
                yield pd.DataFrame({"node": part["node"].to_numpy(),
                                    "items": [s.view(np.int64) for s in shingle_sets(part["text"].tolist(), SHINGLE_WORDS)]})

    wanted = narrow(written(nodes, "candidates"))
    return map_texts(docs.join(wanted, "node", "left_semi"), run, T.StructType([
        T.StructField("node", docs.schema["node"].dataType), T.StructField("items", T.ArrayType(T.LongType()))]))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: its id, ``n_shingles, component_id, kept``.

    Two documents are linked if at least 75% of the union of their distinct
    5-word shingles is common to both, checked on the whole sets.  A document
    with fewer words has its whole word sequence as its one shingle; without
    words or text it has none and is linked with nothing.  ``component_id`` is
    the smallest id that links reach, the document's own included, and
    ``kept`` marks the one document of each component that has it.

    Ids must be unique and not null.  Equal sets are one node from the start,
    however many documents have them.  Only the two named columns are read.
    """
    sketches = written(sketch_documents(docs, id_col, text_col), "sketches")
    classes = written(sketches.where("set_hash IS NOT NULL").groupBy("set_hash").agg(F.min("node").alias("node")),
                      "set-classes")
    leaders = sketches.join(classes.select("node"), "node", "left_semi").select("node", "half_keys")
    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text"))
    found = similar_components(colliding(tensored_tables(leaders)), lambda nodes: shingle_items(texts, nodes), PERCENT)
    labels = classes.join(found, "node", "left").select("set_hash", F.coalesce("component", "node").alias("component"))
    return sketches.join(labels, "set_hash", "left").select(
        F.col("node").alias(id_col), "n_shingles", F.coalesce("component", "node").alias("component_id"),
        F.coalesce(F.col("component") == F.col("node"), F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
