"""Collocations: word sequences that occur far more often than their parts would by chance.

Phrases are mined level by level.  A phrase of ``k`` words can only be frequent
if its first and its last ``k - 1`` words are, so the frequent phrases found so
far are packed into a double-array trie, all text positions walk it at once in
NumPy, and only where both shorter phrases are accepted is the longer one
counted.  The counts of all parts of the text are summed by Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payhist.llm.tables import written
from payhist.llm.words import chunks, mix, run_hashes
from payhist.operators.ordering import row_numbers
from payhist.session import ship_package

#: Occurrences that a phrase needs, its longest length in words, and the phrases that are reported for each language.
LEAST, LONGEST, REPORTED = 100, 5, 2000
#: Words of the vocabulary, and phrases of a trie, that are broadcast at once; more are dealt with in further passes.
VOCABULARY_PART, TRIE_PART = 8_000_000, 2_000_000
#: Text positions that are counted together.
POSITIONS = 4_000_000
#: Places up to which phrases are counted without a pass over buckets, and the most buckets, as a power of 2: 32 MB of bits.
FEW, MOST_BITS = 1_000_000, 28
UNKNOWN = "und"
_BREAKS, _BLANKS = b".,;:!?\n\v\f\r", b" \t"
_DIGIT_BITS = 6
_SLICE_BITS = 16
_BASE = 0x9E3779B97F4A7C15
_IS_BREAK = np.isin(np.arange(256), np.frombuffer(_BREAKS, dtype=np.uint8))
_IS_GAP = _IS_BREAK | np.isin(np.arange(256), np.frombuffer(_BLANKS, dtype=np.uint8))


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(13).integers(1, 2**63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()


@lru_cache(maxsize=10_000)
def _lang_key(name: str) -> int:
    return int.from_bytes(blake2b(name.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")


def _keys(langs: Sequence[str], texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """For groups of texts: a key for each word and language, with 0 between pieces, the text of each entry, and the group's
    first text and size."""
    for first, group in chunks(texts):
        data = np.frombuffer(b"\n".join(group) + b"\n", dtype=np.uint8)
        offsets = np.cumsum([0, *(len(d) + 1 for d in group[:-1])])
        gap = _IS_GAP[data]
        before = np.concatenate([[True], gap[:-1]])
        starts, ends = np.flatnonzero(~gap & before), np.flatnonzero(gap & ~before)
        text_of = np.searchsorted(offsets, starts, side="right") - 1
        lang = np.array([_lang_key(name) for name in langs[first:first + len(group)]], dtype=np.uint64)
        keys = mix(run_hashes(_VALUES[data], starts, ends, _BASE) + lang[text_of]).view(np.int64)
        keys[keys == 0] = 1
        piece = np.cumsum(_IS_BREAK[data])[starts]
        new = np.flatnonzero(piece[1:] != piece[:-1]) + 1
        yield np.insert(keys, new, 0), np.insert(text_of, new, text_of[new]), first, len(group)


@dataclass
class PhraseTrie:
    """A double array over the digits of word numbers: state ``s`` reaches ``base[s] + digit`` if ``check`` there says ``s``."""

    base: np.ndarray
    check: np.ndarray
    digits: int

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The states after one more word; 0 where no phrase goes on so."""
        for d in range(self.digits - 1, -1, -1):
            to = self.base[states] + ((words >> (d * _DIGIT_BITS)) & (2**_DIGIT_BITS - 1))
            states = np.where(self.check[to] == states, to, 0)
        return states


ROOT = 1


def build_trie(phrases: np.ndarray, largest: int) -> PhraseTrie:
    """The trie of ``phrases``, one in a row and equally long; words are numbered from 1 to ``largest``."""
    digits, width = max(1, -(-int(largest).bit_length() // _DIGIT_BITS)), 2**_DIGIT_BITS
    # Nodes in breadth-first order: a node is its parent and the digit that leads to it.
    node, edges, count = np.zeros(len(phrases), dtype=np.int64), [], 1
    for word in phrases.T:
        for d in range(digits - 1, -1, -1):
            found, place = np.unique(node * width + ((word >> (d * _DIGIT_BITS)) & (width - 1)), return_inverse=True)
            edges.append(found)
            node = count + place
            count += len(found)
    edge = np.concatenate(edges)
    parent, digit = edge // width, edge % width
    order = np.argsort(parent, kind="stable")
    starts = np.searchsorted(parent[order], np.arange(count + 1))
    children = np.diff(starts)
    used = np.zeros(4 * width + 2 * count, dtype=bool)
    used[:width] = True
    base = np.zeros(count, dtype=np.int64)
    # Nodes with many children first; those with one fill the gaps at the end.
    low, search = width, np.arange(1024)
    for n in np.argsort(-children, kind="stable")[:np.count_nonzero(children > 1)]:
        own = digit[order[starts[n]:starts[n + 1]]]
        at = low
        while True:
            while at + len(search) + width > len(used):
                used = np.append(used, np.zeros(len(used), dtype=bool))
            fits = np.flatnonzero(~used[at + search[:, None] + own].any(axis=1))
            if len(fits):
                break
            at += len(search)
        base[n] = at + fits[0]
        used[base[n] + own] = True
        low = max(low, base[n] - 2 * width)
    single = np.flatnonzero(children == 1)
    if np.count_nonzero(~used) < len(single):
        used = np.append(used, np.zeros(len(single), dtype=bool))
    own = digit[order[starts[single]]]
    slots = np.flatnonzero(~used)[:len(single)]
    base[single] = slots - own
    size = max(len(used), int(slots.max(initial=0)) + 1) + width
    # A node's state is its slot; the root has one that no node can take.
    state = np.full(count, ROOT, dtype=np.int64)
    state[1:] = base[parent] + digit
    table = np.zeros(size, dtype=np.int32), np.full(size, -1, dtype=np.int32)
    table[0][state] = base
    table[1][state[1:]] = state[parent]
    return PhraseTrie(*table, digits)


def longer_phrases(codes: np.ndarray, trie: PhraseTrie, k: int, part: int = 0, parts: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Where in ``codes`` phrases of ``k`` words begin whose first and last ``k - 1`` words are in the trie, and a number for each phrase.

    With several parts a trie holds the phrases whose first word falls into its
    part; where the rest of a phrase falls into another, its last word must do.
    """
    codes = np.append(codes, np.zeros(k, dtype=codes.dtype))
    at = np.flatnonzero(codes)
    states = np.full(len(at), ROOT, dtype=np.int32)
    for j in range(k - 1):
        states = trie.step(states, codes[at + j])
        at, states = at[states > 0], states[states > 0]
    accepted = np.zeros(len(codes), dtype=bool)
    accepted[at] = True
    rest = accepted[at + 1] | (codes[at + 1] % parts != part)
    kept = rest & (codes[at + k - 1] > 0)
    at, states = at[kept], states[kept]
    return at, states.astype(np.int64) << 32 | codes[at + k - 1]


def _bucket(phrases: np.ndarray, bits: int) -> np.ndarray:
    return (mix(phrases.view(np.uint64)) >> np.uint64(64 - bits)).astype(np.int64)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The codes of many documents at once, with 0 between them."""
    held, size = [], 0
    for batch in batches:
        for codes in batch.column(0).to_pylist():
            held.append(codes)
            size += len(codes) // 4 + 1
            if size >= POSITIONS:
                yield np.frombuffer(b"\0\0\0\0".join(held), dtype=np.int32)
                held, size = [], 0
    if held:
        yield np.frombuffer(b"\0\0\0\0".join(held), dtype=np.int32)


def _full_buckets(coded: DataFrame, find: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], bits: int, least: int) -> np.ndarray:
    """A bit for each of ``2 ** bits`` buckets of phrases: whether its phrases occur ``least`` times in all.

    A phrase in any other bucket is too rare, whatever the rest of the text holds.
    """
    width, kind = 2**_SLICE_BITS, np.min_scalar_type(least)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in _joined(batches):
            buckets, n = np.unique(_bucket(find(codes)[1], bits), return_counts=True)
            places, n = (buckets % width).astype(np.uint16), np.minimum(n, least).astype(kind)
            bounds = np.searchsorted(buckets, np.arange(0, 2**bits + 1, width))
            some = np.flatnonzero(np.diff(bounds))
            cuts = [slice(bounds[i], bounds[i + 1]) for i in some]
            yield pa.record_batch([pa.array(some, pa.int32()), pa.array([places[c].tobytes() for c in cuts], pa.binary()),
                                   pa.array([n[c].tobytes() for c in cuts], pa.binary())], ["slice", "places", "n"])

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(width, dtype=np.int64)
        for places, n in zip(frame["places"], frame["n"]):
            total[np.frombuffer(places, dtype=np.uint16)] += np.frombuffer(n, dtype=kind)
        return pd.DataFrame({"slice": frame["slice"].iloc[:1], "full": [np.packbits(total >= least).tobytes()]})

    tallies = coded.mapInArrow(tally, "slice int, places binary, n binary")
    full = np.zeros((2**bits // width, width // 8), dtype=np.uint8)
    for row in tallies.groupBy("slice").applyInPandas(add, "slice int, full binary").toLocalIterator():
        full[row["slice"]] = np.frombuffer(row["full"], dtype=np.uint8)
    return full.ravel()


def _word_columns(k: int) -> list[str]:
    return [f"w{i}" for i in range(k)]


def _coded(docs: DataFrame, vocabulary: DataFrame, size: int) -> DataFrame:
    """``codes`` of each document: its frequent words' numbers as 32-bit integers, 0 for other words and between pieces."""
    spark = docs.sparkSession
    schema = "lang string, text string, codes binary"
    rows = docs.withColumn("codes", F.lit(None).cast("binary"))
    for low in range(0, size, VOCABULARY_PART):
        part = vocabulary.where((F.col("w0") > low) & (F.col("w0") <= low + VOCABULARY_PART)).select("key").orderBy("key")
        shared = spark.sparkContext.broadcast(part.toPandas()["key"].to_numpy())
        last = low + VOCABULARY_PART >= size

        def look_up(batches: Iterator[pa.RecordBatch], shared=shared, low=low, last=last) -> Iterator[pa.RecordBatch]:
            known = shared.value
            for batch in batches:
                langs, texts, earlier = (c.to_pylist() for c in batch.columns)
                for keys, text_of, first, n in _keys(langs, texts):
                    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                    codes = np.where(known[place] == keys, place + low + 1, 0).astype(np.int32)
                    bounds = np.searchsorted(text_of, np.arange(n + 1))
                    out = [codes[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                    before = earlier[first:first + n]
                    out = [c if e is None else np.maximum(c, np.frombuffer(e, dtype=np.int32)) for c, e in zip(out, before)]
                    kept = [None] * n
                    yield pa.record_batch([pa.array(kept if last else langs[first:first + n], pa.string()),
                                           pa.array(kept if last else texts[first:first + n], pa.string()),
                                           pa.array([c.tobytes() for c in out], pa.binary())], ["lang", "text", "codes"])

        rows = written(rows.mapInArrow(look_up, schema), "phrase-codes")
    return rows.select("codes")


def _extended(coded: DataFrame, phrases: DataFrame, k: int, largest: int, least: int) -> DataFrame:
    """The frequent phrases of ``k`` words as ``w0..., a``, from those with one word less.

    Most sequences of three or more words with frequent parts are rare themselves.
    So a first pass counts them by bucket, and only those in a bucket that is full
    are then counted one by one.
    """
    spark = coded.sparkSession
    size, places = phrases.agg(F.count(F.lit(1)), F.sum("a")).first()
    parts = 1 + size // TRIE_PART
    columns = _word_columns(k)
    # Eight times the buckets that could be full.
    bits = min(max(int(8 * places // (parts * least)).bit_length(), _SLICE_BITS), MOST_BITS)
    found = None
    for part in range(parts):
        known = phrases.where(F.col("w0") % parts == part).select(*_word_columns(k - 1)).toPandas().to_numpy(dtype=np.int64)
        trie = spark.sparkContext.broadcast(build_trie(known, largest))

        def find(codes: np.ndarray, trie=trie, part=part) -> tuple[np.ndarray, np.ndarray]:
            return longer_phrases(codes, trie.value, k, part, parts)

        full = spark.sparkContext.broadcast(_full_buckets(coded, find, bits, least) if k > 2 and places > FEW else None)

        def count(batches: Iterator[pa.RecordBatch], find=find, full=full) -> Iterator[pa.RecordBatch]:
            for codes in _joined(batches):
                at, phrase = find(codes)
                if full.value is not None:
                    bucket = _bucket(phrase, bits)
                    kept = (full.value[bucket >> 3] >> (7 - (bucket & 7)) & 1).astype(bool)
                    at, phrase = at[kept], phrase[kept]
                _, first, n = np.unique(phrase, return_index=True, return_counts=True)
                words = codes[at[first][:, None] + np.arange(k)]
                yield pa.record_batch([*(pa.array(w) for w in words.T), pa.array(n.astype(np.int64))], [*columns, "a"])

        rows = coded.mapInArrow(count, ", ".join(f"{c} int" for c in columns) + ", a long")
        found = rows if found is None else found.unionByName(rows)
    return found.groupBy(*columns).agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST,
                 reported: int | None = REPORTED) -> DataFrame:
    """Each language's best collocations: ``lang, rank, phrase, a, l, r, n, score``.

    A-Z are lowered, texts are cut into pieces at sentence marks and line ends, and
    these into words at blanks and tabs.  ``a`` counts a phrase of 2 to 5 words
    within pieces, overlaps included; ``n`` counts all words of the language.  The
    phrase is cut in two where that makes it look least surprising, into parts
    that occur ``l`` and ``r`` times: ``score`` is ``1000 * a * n / (l * r)``, rounded
    down.  Phrases that occur only within one longer phrase are left out.  Equal
    scores are ordered by ``a``, then by phrase.  With ``reported`` None all phrases
    are returned.

    Null texts count as empty and a null language as ``und``; without frequent
    phrases there are no rows.  Counts are exact, up to 10^17 words.
    """
    spark = docs.sparkSession
    ship_package(spark)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rows = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = rows.select("lang", F.explode(F.split(F.translate("text", upper, upper.lower()), r"[ \t.,;:!?\x0A-\x0D]+")).alias("word"))
    counts = written(words.where("word != ''").groupBy("lang", "word").agg(F.count("*").alias("a")), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("a").alias("n"))

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [k[k != 0] for k, *_ in _keys(batch.column("lang").to_pylist(), batch.column("word").to_pylist())]
            yield batch.append_column("key", pa.array(np.concatenate(found) if found else [], pa.int64()))

    keyed = counts.where(F.col("a") >= least).mapInArrow(add_keys, "lang string, word string, a long, key long")
    vocabulary = written(row_numbers(keyed, [], ["key"], "w0", start=1).withColumn("w0", F.col("w0").cast("int")), "vocabulary")
    largest = vocabulary.count()
    pad = lambda df, k: df.select(*_word_columns(k), *[F.lit(0).alias(c) for c in _word_columns(LONGEST)[k:]], "a", F.lit(k).alias("k"))
    phrases = latest = pad(vocabulary, 1)
    coded = _coded(rows, vocabulary, largest) if largest else None
    for k in range(2, LONGEST + 1):
        if latest.isEmpty():
            break
        latest = written(pad(_extended(coded, latest, k, largest, least), k), "phrases")
        phrases = phrases.unionByName(latest)
    return _ranked(phrases, vocabulary, totals, reported)


def _ranked(phrases: DataFrame, vocabulary: DataFrame, totals: DataFrame, reported: int | None) -> DataFrame:
    """Scores, the phrases that a longer one replaces left out, and ranks."""
    columns = _word_columns(LONGEST)
    # Phrases as arrays without their padding, which parts of longer ones equal.
    table = phrases.select(F.slice(F.array(*columns), F.lit(1), F.col("k")).alias("words"), "a", "k")
    candidates = table.where("k > 1")
    parts = table.select(F.col("words").alias("part"), F.col("a").alias("part_a"))
    # A phrase within a longer one that is as frequent lies at an end of one that is longer by one word.
    longer = candidates.where("k > 2").select(
        F.explode(F.array(F.slice("words", F.lit(1), F.col("k") - 1), F.slice("words", F.lit(2), F.col("k") - 1))).alias("words"), "a")
    own = candidates.join(longer, ["words", "a"], "left_anti")
    named = (own.select("words", F.posexplode("words").alias("at", "w0")).join(vocabulary.select("w0", "word", "lang"), "w0")
             .groupBy("words").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("named"))
             .select("words", "lang", F.array_join(F.transform("named", lambda w: w["word"]), " ").alias("phrase")))
    cuts = own.select("words", "a", F.explode(F.sequence(F.lit(1), F.col("k") - 1)).alias("cut"))
    cuts = cuts.select("words", "a", "cut", F.slice("words", F.lit(1), F.col("cut")).alias("first"),
                       F.slice("words", F.col("cut") + 1, F.size("words") - F.col("cut")).alias("rest"))
    cuts = (cuts.join(parts.withColumnRenamed("part_a", "l"), F.col("first") == F.col("part")).drop("part")
            .join(parts.withColumnRenamed("part_a", "r"), F.col("rest") == F.col("part")).drop("part"))
    scored = cuts.join(named, "words").join(F.broadcast(totals) if totals.count() <= 10_000 else totals, "lang")
    # Products of counts can exceed 64 bits.
    score = F.expr("(CAST(1000 AS DECIMAL(4,0)) * CAST(a AS DECIMAL(17,0)) * CAST(n AS DECIMAL(17,0)))"
                   " DIV (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))")
    best = (scored.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("lang", "phrase", "a", "n", "best.*"))
    ranked = row_numbers(best, ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], "rank", start=1)
    if reported is not None:
        ranked = ranked.where(F.col("rank") <= reported)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of the whole ``documents`` table."""
    return mine_phrases(spark.read.parquet(f"{data_dir}/documents.parquet"))
