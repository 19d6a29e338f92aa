"""Text quality from document statistics, scored by histogram gradient-boosted trees."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payhist.llm.boosted_trees import TreeArrays, fit_trees
from payhist.llm.sampling import fold, labelled_sample
from payhist.llm.tables import narrow, written
from payhist.llm.words import Words, hash_words, run_hashes
from payhist.session import ship_package

#: Labelled documents of each class that the trees are fitted to, at most.
SAMPLE = 10_000
_LINE = 0x8CB92BA72F3D8DD7


def _classes() -> np.ndarray:
    """A class for each byte: 1 lower case, 2 upper case, 3 digit, 4 sentence mark, 5 other symbol, 6 space, 0 beyond ASCII."""
    table = np.full(256, 5)
    table[128:] = 0
    table[97:123], table[65:91], table[48:58] = 1, 2, 3
    table[np.frombuffer(b".,;:?'\"-()", dtype=np.uint8)] = 4
    table[[*range(9, 14), 32]] = 6
    return table


_CLASS = _classes()


def _distinct_share(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """For each owner the share of its values that are not repeats."""
    order = np.lexsort((values, owner))
    v, o = values[order], owner[order]
    new = np.ones(len(v), dtype=bool)
    new[1:] = (v[1:] != v[:-1]) | (o[1:] != o[:-1])
    return np.bincount(o, new, n) / np.maximum(np.bincount(o, minlength=n), 1)


def document_statistics(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """A row of statistics for each whole text, for groups of texts in order; all finite, also for empty and null texts."""
    yield _statistics(next(hash_words([""])))[:0]
    for w in hash_words(texts):
        yield _statistics(w)


def _statistics(w: Words) -> np.ndarray:
    n = len(w.offsets)
    owner = np.repeat(np.arange(n), np.diff(np.append(w.offsets, len(w.data))))
    kinds = np.bincount(owner * 7 + _CLASS[w.data], minlength=7 * n).reshape(n, 7).astype(float)
    size = np.maximum(kinds.sum(axis=1), 1)
    words = np.bincount(w.text_of, minlength=n).astype(float)
    some = np.maximum(words, 1)
    length = (w.ends - w.starts).astype(float)
    mean = np.bincount(w.text_of, length, n) / some
    spread = np.sqrt(np.maximum(np.bincount(w.text_of, length**2, n) / some - mean**2, 0))
    head, tail = _CLASS[w.data[w.starts]], _CLASS[w.data[w.ends - 1]]
    share = lambda which: np.bincount(w.text_of, which, n) / some
    again = np.zeros(len(w.hashes))
    again[1:] = (w.hashes[1:] == w.hashes[:-1]) & (w.text_of[1:] == w.text_of[:-1])
    line = np.cumsum(w.data == 10)[w.starts]
    first = np.flatnonzero(np.append(True, line[1:] != line[:-1])) if len(line) else np.zeros(0, int)
    stop = np.append(first[1:], len(line)) if len(line) else first
    line_owner = w.text_of[first]
    lines = np.maximum(np.bincount(line_owner, minlength=n), 1)
    ended = np.isin(w.data[w.ends[stop - 1] - 1], np.frombuffer(b".!?", dtype=np.uint8)) if len(line) else np.zeros(0)
    return np.column_stack([
        np.log1p(size), np.log1p(words), kinds / size[:, None], mean, spread, share(head == 2), share(head == 5),
        share(tail == 4), share(tail == 5), share(length == 1), share(again), _distinct_share(w.hashes, w.text_of, n),
        np.log1p(lines), words / lines, np.bincount(line_owner, ended, n) / lines,
        _distinct_share(run_hashes(w.hashes, first, stop, _LINE), line_owner, n)])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> TreeArrays:
    """Trees fitted to at most ``SAMPLE`` documents of each class; null labels and labels without a document are left out.

    Executors read the whole texts; the driver gets a few numbers for each sampled document.
    """
    ship_package(docs.sparkSession)
    chosen = labelled_sample(labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"),
                                                                              F.col(label_col).alias("_label")),
                             "_id", "_label", SAMPLE)
    sample = docs.join(narrow(written(chosen, "quality-sample")), F.col(id_col) == F.col("_id")).select(
        F.col("_id").alias("id"), F.col("_label").cast("int").alias("label"), F.col(text_col).alias("text"))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = np.concatenate([*document_statistics(frame["text"].tolist())])
            yield pd.DataFrame({"id": frame["id"].tolist(), "label": frame["label"].tolist(), "row": list(rows)})

    id_type = docs.schema[id_col].dataType.simpleString()
    found = sample.mapInPandas(measure, f"id {id_type}, label int, row array<double>").toPandas().sort_values("id")
    width = next(document_statistics([])).shape[1]
    return fit_trees(np.array(found["row"].tolist()).reshape(len(found), width), found["label"].to_numpy(dtype=float))


def score_quality(docs: DataFrame, model: TreeArrays, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the chance from 0 to 1 that a document is of class 1, from its whole text; null reads as empty."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([shared.value.predict(rows) for rows in document_statistics(texts.tolist())]))

    return docs.withColumn("score", score(text_col))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; the third of them whose id has the CRC-32 remainder 1 is held out from the fit."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_quality(docs, labels.where(fold("doc_id", 3) != 1))
    return score_quality(docs, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
