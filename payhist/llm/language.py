"""Language identification by the nearest centroid of character n-grams.

A text is a normalised TF-IDF vector of its hashed 1- to 3-grams of letters.
Each language has several centroids, found by clustering, since one language is
written in several manners.  The nearest centroid by cosine gives the language;
a text that is too far from it for its length is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payhist.llm.sampling import fold, labelled_sample
from payhist.llm.tables import narrow, others, text_parts, written
from payhist.llm.words import chunks
from payhist.session import ship_package

#: Hash buckets of n-grams, and the longest n-gram.
BUCKETS, LONGEST = 4096, 3
#: Texts that are counted together at most, since each takes a row of all buckets however short it is.
TEXTS = 256
#: Labelled documents used for each language, and centroids fitted to them.
SAMPLE, CENTROIDS = 600, 4
#: A text is rejected below this share of the lowest similarity that its language's own sample has, short texts aside.
REJECT_SHARE = 0.5
#: Letters below which a text is short: its vector is sparse, so it is held against pieces of the sample.
SHORT_TEXT = 100
#: Characters of these pieces, and the share of them that may lie below the similarity that a short text needs.
PIECES, PIECE_SHARE = (2, 4, 8, 16, 32, 64), 0.01
#: Share of a language's letters from which a range of code points counts as part of its script.
SCRIPT_SHARE = 0.001
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            table[i] = ord(c.lower()[0])
    return table


def count_ngrams(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket counts of the n-grams of each text, and its number of letters, for groups of texts in order."""
    for _, group in (c for low in range(0, len(texts), TEXTS) for c in chunks(texts[low:low + TEXTS])):
        decoded = [g.decode("utf-8", "surrogatepass") for g in group]
        code = np.frombuffer("\n".join(decoded).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        lengths = np.array([len(d) + 1 for d in decoded])
        text_of = np.repeat(np.arange(len(group)), lengths)[:len(code)]
        letter = _letters()[code].astype(np.uint64)
        # Runs of other characters count as one gap.
        kept = (letter > 0) | np.append(True, letter[:-1] > 0)
        letter, text_of = letter[kept], text_of[kept]
        counts = np.zeros(len(group) * BUCKETS, dtype=np.float32)
        gram = np.zeros(len(letter), dtype=np.uint64)
        for n in range(LONGEST):
            gram = gram[:len(letter) - n] * np.uint64(0x100000001B3) + letter[n:] + np.uint64(1)
            bucket = ((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 12)).astype(np.int64)
            whole = text_of[:len(gram)] == text_of[n:]
            if n == 0:
                whole &= letter > 0
            counts += np.bincount(text_of[:len(gram)][whole] * BUCKETS + bucket[whole], minlength=len(counts))
        yield counts.reshape(len(group), BUCKETS), np.bincount(text_of[letter > 0], minlength=len(group))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Normalised TF-IDF vectors."""
    return _unit(np.log1p(counts) * weights)


def letter_ranges(text: str) -> np.ndarray:
    """For each letter its range of 128 code points; scripts have ranges of their own."""
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return code[_letters()[code] > 0] >> 7


def script_of(texts: Sequence[str]) -> list[int]:
    """The ranges that the letters of a language's texts come from, strays aside."""
    seen = np.zeros(0x110000 >> 7, dtype=np.int64)
    for text in texts:
        seen += np.bincount(letter_ranges(text), minlength=len(seen))
    return np.flatnonzero(seen > SCRIPT_SHARE * seen.sum()).tolist()


def short_floors(texts: Sequence[str], centres: np.ndarray, weights: np.ndarray) -> list[float]:
    """Similarity that a short text needs, by length: none for one letter, then one for each size of pieces."""
    floors = [0.0]
    for size in PIECES:
        pieces = [t[i:i + size] for t in texts for i in range(0, len(t) - size + 1, max(size, len(t) // 3))]
        near = [(vectors(counts[letters > 0], weights) @ centres.T).max(axis=1) for counts, letters in count_ngrams(pieces)]
        near = np.concatenate(near) if near else np.zeros(0)
        floors.append(float(np.quantile(near, PIECE_SHARE)) if len(near) else floors[-1])
    return floors


def cluster(rows: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """``k`` centroids, at most, of unit vectors by spherical k-means; starts from rows that lie far apart."""
    picked = [0]
    while len(picked) < min(k, len(rows)):
        near = (rows @ rows[picked].T).max(axis=1)
        picked.append(int(near.argmin()))
    centres = rows[picked]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([rows[nearest == i].mean(axis=0) if (nearest == i).any() else c
                                  for i, c in enumerate(centres)]))
    return centres


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    centroids: np.ndarray
    #: Similarity below which a text is rejected: a row for each centroid, a column for each range of lengths.
    floors: np.ndarray
    #: Ranges of code points that the languages are written in.
    script: list[int]

    def predict(self, texts: Sequence[str | None]) -> pd.DataFrame:
        """``lang_pred, score, accepted`` for each text."""
        found = []
        for counts, letters in count_ngrams(texts):
            if not self.languages:
                found += [(UNKNOWN, 0.0, False)] * len(counts)
                continue
            near = vectors(counts, self.weights) @ self.centroids.T
            best = near.argmax(axis=1)
            floors = self.floors[best, np.searchsorted([*PIECES, SHORT_TEXT], letters, side="right")]
            for i, (b, n) in enumerate(zip(best, letters)):
                score = float(np.clip(near[i, b], 0, 1))
                # A few letters of another script can share buckets with known n-grams.
                accepted = n and score >= floors[i] and (
                    n >= SHORT_TEXT or np.isin(letter_ranges(texts[len(found)]), self.script).mean() >= 0.5)
                found.append((self.languages[b], score, bool(accepted)) if n else (UNKNOWN, 0.0, False))
        return pd.DataFrame(found, columns=["lang_pred", "score", "accepted"])


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit a model to at most ``SAMPLE`` documents of each language; rows with a null language or text are left out.

    Clustering runs in one task for each language, on its sample alone.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    chosen = labelled_sample(rows.where("lang IS NOT NULL AND text IS NOT NULL").select("id", "lang"), "id", "lang", SAMPLE)
    sample = written(rows.join(narrow(written(chosen, "sample")).select("id"), "id", "left_semi").select("lang", "text"),
                     "sample-texts")

    def presence(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, texts = np.zeros(BUCKETS), 0
        for frame in frames:
            for counts, _ in count_ngrams(frame["text"].tolist()):
                total += (counts > 0).sum(axis=0)
                texts += len(counts)
        yield pd.DataFrame({"total": [total], "texts": [texts]})

    parts = sample.select("text").mapInPandas(presence, "total array<double>, texts long").collect()
    texts = sum(p["texts"] for p in parts)
    present = np.sum([p["total"] for p in parts], axis=0) if texts else np.zeros(BUCKETS)
    weights = (np.log((1 + texts) / (1 + present)) + 0.05).astype(np.float32)

    def fit(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        counts, letters = map(np.concatenate, zip(*count_ngrams(frame["text"].tolist())))
        own = vectors(counts[letters > 0], weights)
        if not len(own):
            return pd.DataFrame({"lang": [], "centre": [], "floors": [], "script": []})
        centres = cluster(own, CENTROIDS)
        near = (own @ centres.T).max(axis=1)[letters[letters > 0] >= SHORT_TEXT]
        floors = short_floors(frame["text"].tolist(), centres, weights)
        floors.append(REJECT_SHARE * float(near.min()) if len(near) else floors[-1])
        k = len(centres)
        return pd.DataFrame({"lang": key[0], "centre": list(centres.astype(np.float64)), "floors": [floors] * k,
                             "script": [script_of(frame["text"])] * k})

    found = sample.groupBy("lang").applyInPandas(
        fit, "lang string, centre array<double>, floors array<double>, script array<int>").orderBy("lang").collect()
    return LanguageModel([r["lang"] for r in found], weights,
                         np.array([r["centre"] for r in found], dtype=np.float32).reshape(len(found), BUCKETS),
                         np.array([r["floors"] for r in found]).reshape(len(found), len(PIECES) + 2),
                         sorted({s for r in found for s in r["script"]}))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred, score, accepted`` from the whole text.

    ``score`` is the cosine to the nearest centroid.  Texts that are null or have
    no letter get ``und``, score 0, and are not accepted; nor are texts whose
    score is far below what texts of that length have in the predicted language,
    nor short ones in another script.  A few letters in a known script are too
    few to tell.  Columns that have one of the three names are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pa.Array) -> pa.Array:
        parts = text_parts([pa.record_batch([texts], ["text"])])
        found = pd.concat([shared.value.predict(part.column("text").to_pylist()) for part in parts])
        return pa.StructArray.from_arrays(
            [pa.array(found[name], kind, from_pandas=True) for name, kind in
             (("lang_pred", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_()))], ["lang_pred", "score", "accepted"])

    return docs.withColumn("_found", predict(text_col)).select(
        *others(docs, "lang_pred", "score", "accepted"), "_found.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; every fifth, by the CRC-32 of its id, is held out from the fit."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_languages(docs.where(fold("doc_id", 5) != 0))
    return identify_languages(docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "text"), model).drop("text")
