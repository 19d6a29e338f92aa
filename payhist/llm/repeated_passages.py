"""Removal of passages that repeat across documents, by MinHash banding of paragraphs.

A paragraph is a line of text.  Paragraphs that collide in a band are compared
by the exact Jaccard similarity of their word shingles, and what is similar is
clustered by connected components.  A passage copied into the middle of a
longer paragraph is not similar to that paragraph as a whole, so the sentences
of all paragraphs are matched too, by equality of their words.  A passage that
begins and ends within sentences may hold few whole ones, so runs of a fixed
number of words are matched as well.  Which runs is decided by their hashes
alone, so copies give the same runs wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payhist.llm.near_documents import half_keys
from payhist.llm.similar import colliding, similar_components
from payhist.llm.tables import map_texts, narrow, others, written, written_alone
from payhist.llm.words import Words, hash_words, run_hashes, shingles
from payhist.session import ship_package

SHINGLE_WORDS = 5
PERCENT = 75
#: Words in a row that must repeat before they are removed.
MIN_WORDS = 25
#: Of so many runs of ``MIN_WORDS`` words that follow each other, at least one is matched.  So a copy of
#: ``MIN_WORDS + WINDOW - 1`` words is never missed, and the matched runs of a longer one leave no gap.
WINDOW = 25
#: Share of pairs just at the threshold that must collide in a band.
RECALL = 0.99
_SENTENCE, _RUN = 0xA0761D6478BD642F, 0xE7037ED1A0B428DB


def tune_bands(threshold: float, recall: float, width: int = 2) -> int:
    """The fewest bands of ``width`` minima that pairs at ``threshold`` meet in with a probability of ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - threshold**width)))


def sentences(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sentences of a chunk: first word, end, whether a new line starts there, and the words before it in its text.

    A sentence ends with a word that ends in ``.``, ``!`` or ``?``, or with its line.
    """
    n = len(w.hashes)
    if not n:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(4))
    lines = np.cumsum(w.data == 10)[w.starts]
    new_line = np.concatenate([[True], (lines[1:] != lines[:-1]) | (w.text_of[1:] != w.text_of[:-1])])
    stop = np.isin(w.data[w.ends - 1], np.frombuffer(b".!?", dtype=np.uint8))
    starts = np.flatnonzero(new_line | np.concatenate([[True], stop[:-1]]))
    return starts, np.append(starts[1:], n), new_line[starts], starts - w.bounds()[w.text_of[starts]]


def _slide(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of every ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def chosen_runs(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the runs of ``MIN_WORDS`` words whose hash is the least of any ``WINDOW`` runs in a row."""
    span = MIN_WORDS + WINDOW - 1
    if len(w.hashes) < span:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    starts = np.arange(len(w.hashes) - MIN_WORDS + 1)
    hashes = run_hashes(w.hashes, starts, starts + MIN_WORDS, _RUN)
    least = _slide(hashes, WINDOW, np.minimum)
    # Windows that reach into the next text choose nothing.
    least[w.text_of[:len(least)] != w.text_of[span - 1:]] = 0
    around = np.concatenate([np.zeros(WINDOW - 1, np.uint64), least, np.zeros(WINDOW - 1, np.uint64)])
    picked = np.flatnonzero(_slide(around, WINDOW, np.maximum) == hashes)
    return picked, hashes[picked]


def passage_units(docs: DataFrame, bands: int) -> DataFrame:
    """What is matched of ``docs`` (``node, text``): document, word range, hash, and a long paragraph's bands.

    Sentences, chosen runs and long paragraphs each have a row.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = frame["node"].to_numpy()
            for w in hash_words(frame["text"].tolist()):
                starts, ends, new_line, place = sentences(w)
                if not len(starts):
                    continue
                first, hashes = chosen_runs(w)
                text = w.text_of[first]
                first = first - w.bounds()[text]
                yield pd.DataFrame({"node": ids[w.first + text], "place": first, "end": first + MIN_WORDS, "bands": None,
                                    "hash": hashes.view(np.int64)})
                doc = ids[w.first + w.text_of[starts]]
                yield pd.DataFrame({"node": doc, "place": place, "end": place + ends - starts, "bands": None,
                                    "hash": run_hashes(w.hashes, starts, ends, _SENTENCE).view(np.int64)})
                heads = np.flatnonzero(new_line)
                tails = np.append(heads[1:], len(starts)) - 1
                long = ends[tails] - starts[heads] >= MIN_WORDS
                heads, tails = heads[long], tails[long]
                if len(heads):
                    values, out = _line_shingles(w, starts[heads], ends[tails])
                    yield pd.DataFrame({
                        "node": doc[heads], "place": place[heads],
                        "end": place[heads] + ends[tails] - starts[heads],
                        "bands": list(half_keys(values, out, bands, 2).view(np.int64)),
                        "hash": run_hashes(w.hashes, starts[heads], ends[tails], _SENTENCE).view(np.int64)})

    return map_texts(docs, run, T.StructType([
        T.StructField("node", docs.schema["node"].dataType), T.StructField("place", T.IntegerType()),
        T.StructField("end", T.IntegerType()), T.StructField("bands", T.ArrayType(T.LongType())),
        T.StructField("hash", T.LongType())]))


def _line_shingles(w: Words, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of the given word ranges, one after the other."""
    lengths = ends - starts
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    picked = np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)
    return shingles(w.hashes[picked], bounds, SHINGLE_WORDS)


def _paragraph_items(docs: DataFrame, units: DataFrame, hashes: DataFrame) -> DataFrame:
    """``node, items``: shingle sets of the paragraphs with the given hashes, each read from its first document."""
    chosen = (units.where("bands IS NOT NULL").join(hashes.withColumnRenamed("node", "hash"), "hash", "left_semi")
              .groupBy("hash").agg(F.min(F.struct("node", "place")).alias("at"))
              .groupBy(F.col("at.node").alias("node"))
              .agg(F.collect_list(F.struct(F.col("at.place").alias("place"), "hash")).alias("wanted")))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            wanted = frame["wanted"].tolist()
            for w in hash_words(frame["text"].tolist()):
                starts, ends, new_line, place = sentences(w)
                text = w.text_of[starts]
                at = {(t, p): i for i, (t, p) in enumerate(zip(text.tolist(), place.tolist()))}
                hashes, items = [], []
                for t in range(len(w.offsets)):
                    for one in wanted[w.first + t]:
                        head = at[t, one["place"]]
                        later = np.flatnonzero(new_line[head + 1:])
                        tail = head + later[0] if len(later) else len(starts) - 1
                        values, _ = _line_shingles(w, starts[[head]], ends[[tail]])
                        hashes.append(one["hash"])
                        items.append(np.unique(values).view(np.int64))
                yield pd.DataFrame({"node": pd.Series(hashes, dtype="int64"), "items": items})

    return docs.join(narrow(written(chosen, "paragraphs")), "node").mapInPandas(run, "node long, items array<long>")


def repeated_units(docs: DataFrame) -> DataFrame:
    """``node, repeats``: for each document with any, the word ranges that a document with a smaller id has too."""
    bands = tune_bands(PERCENT / 100, RECALL)
    units = written(passage_units(docs, bands), "passages")
    keys = (units.where("bands IS NOT NULL").select("hash", F.posexplode("bands").alias("band", "value"))
            .select(F.xxhash64("band", "value").alias("key"), F.col("hash").alias("node")))
    near = similar_components(colliding(keys), lambda nodes: _paragraph_items(docs, units, nodes), PERCENT)
    near = near.select(F.col("node").alias("hash"), "component")
    # First and last document of each hash that repeats or has near copies.
    classes = written_alone(lambda: units.groupBy("hash").agg(F.min("node").alias("first"), F.max("node").alias("final")).join(
        near, "hash", "left").where("first < final OR component IS NOT NULL"), "classes")
    alike = classes.where("component IS NOT NULL")
    spans = alike.groupBy("component").agg(F.min("first").alias("first"), F.max("final").alias("final")).where("first < final")
    known = classes.where("component IS NULL").select("hash", "first").union(
        alike.select("hash", "component").join(spans, "component").select("hash", "first"))
    # These grow with the corpus, so they are never broadcast.
    found = units.select("node", "place", "end", "hash").join(known.hint("merge"), "hash").where("node > first")
    return found.groupBy("node").agg(F.collect_list(F.struct("place", "end")).alias("repeats"))


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut from the text, and the number of words cut as ``removed_words``.

    Cut are runs of at least ``MIN_WORDS`` words whose sentences, paragraphs or
    runs of words a document with a smaller id has as well; so each passage stays
    in the first document that has it.  Paragraphs count as the same from a
    similarity of 0.75 of their 5-word shingles, sentences and runs if their words
    are equal.  Of a copy that begins or ends within a sentence, fewer than
    ``WINDOW`` words may stay at that end.  Short
    repeated lines, and repeats within one document, stay.  Null and empty
    texts stay as they are, with 0 words cut.  Ids must be unique and not null;
    all other columns pass through, but for one named ``removed_words``.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text"))
    found = written_alone(lambda: repeated_units(texts), "repeats").toDF("_node", "_repeats")

    @F.pandas_udf("text string, removed_words int")
    def cut(text: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(_cut(text.tolist(), repeats.tolist()), columns=["text", "removed_words"])

    joined = docs.join(found, F.col(id_col) == F.col("_node"), "left")
    done = joined.withColumn("_cut", F.when(F.col("_repeats").isNotNull(), cut(F.col(text_col), F.col("_repeats"))))
    return done.select(*[
        F.when(F.col("_cut").isNull(), F.col(c)).otherwise(F.col("_cut.text")).alias(c) if c == text_col else F.col(c)
        for c in others(docs, "removed_words")], F.coalesce("_cut.removed_words", F.lit(0)).alias("removed_words"))


def _cut(texts: list, repeats: list) -> list[tuple]:
    out = []
    for w in hash_words(texts):
        bounds = w.bounds()
        for t in range(len(w.offsets)):
            text, ranges = texts[w.first + t], repeats[w.first + t]
            if text is None or ranges is None:
                out.append((text, 0))
                continue
            lo, hi = bounds[t], bounds[t + 1]
            marks = np.zeros(hi - lo + 2, dtype=np.int64)
            np.add.at(marks, [one["place"] + 1 for one in ranges], 1)
            np.add.at(marks, [one["end"] + 1 for one in ranges], -1)
            edges = np.flatnonzero(np.diff(np.cumsum(marks) > 0))
            begin, stop = w.offsets[t], w.offsets[t + 1] - 1 if t + 1 < len(w.offsets) else len(w.data) - 1
            parts, words, at = [], 0, begin
            for a, b in zip(edges[::2], edges[1::2]):
                first, end = lo + a, lo + b
                if end - first >= MIN_WORDS:
                    parts.append(w.data[at:w.starts[first]].tobytes())
                    words += int(end - first)
                    at = w.starts[end] if end < len(w.starts) and w.text_of[end] == t else stop
            parts.append(w.data[at:stop].tobytes())
            out.append((b"".join(parts).decode("utf-8", "surrogatepass") if words else text, words))
    return out


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's id, its text without repeated passages, and the words cut."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs)
