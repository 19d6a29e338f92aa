"""Byte-pair encoding and decoding with a pair occurrence index.

The distinct words of many texts are laid end to end in one array.  An index
maps each mergeable pair to all its positions; active ranks are applied in
ascending order, each to all its positions at once, and the lists of the pairs
that this makes are updated.  A word then costs a share of a few array
operations instead of a merge loop of its own.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from payhist.llm.tables import others, text_parts
from payhist.session import ship_package

#: Characters of text whose new words are merged together, and words that a task remembers.
CHUNK_CHARS = 1 << 22
#: Positions whose pairs are ranked at once when an index is begun.
BLOCK = 1 << 18
REMEMBERED_WORDS = 200_000
#: Control characters that Python's str.split takes for white space and Unicode does not.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
_GAPS = regex.compile(r"\p{White_Space}+")


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class PairIndexEncoder:
    """Encodes and decodes as the tokenizers library does with the same file, without a post-processor.

    Supported are files with a lower-casing normaliser (NFC, white space,
    lower case), a split pattern whose matches are kept, byte-level characters and
    an end-of-word suffix; the constructor refuses others.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, steps = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if (model["type"] != "BPE" or not model["end_of_word_suffix"] or kinds != ["NFC", "Replace", "Lowercase"]
                or [s["type"] for s in steps] != ["Split", "ByteLevel"] or spec["decoder"] or spec["post_processor"]):
            raise ValueError("the tokenizer file is not of the supported kind")
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.pieces = regex.compile(steps[0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.tokens = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        characters = _byte_characters()
        self.inner = np.array([vocab[c] for c in characters], dtype=np.int32)
        self.final = np.array([vocab[c + end] for c in characters], dtype=np.int32)
        self.size = len(self.tokens)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        codes = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(codes, kind="stable")
        self.codes, self.ranks = codes[order], order.astype(np.int32)
        self.pair_of = codes
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        self.known: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; -1 where it has none or a word ends."""
        code = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where((self.codes[at] == code) & (left >= 0) & (right >= 0), self.ranks[at], -1)

    def merge_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, given as their bytes, and the range of each word's ids."""
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        data = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
        ends = np.cumsum(lengths + 1) - 1
        # One extra place, so that the last word has a right neighbour; -1 parts the words.
        symbol = np.append(self.inner[data], np.int32(-1))
        symbol[ends - 1] = self.final[data[ends - 1]]
        symbol[ends] = -1
        after = np.arange(1, len(symbol) + 1, dtype=np.int32)
        before = np.arange(-1, len(symbol) - 1, dtype=np.int32)
        after[-1] = len(symbol) - 1
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(places: np.ndarray) -> None:
            ranks = self._rank(symbol[places], symbol[after[places]])
            places, ranks = places[ranks >= 0], ranks[ranks >= 0]
            if not len(places):
                return
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, part in zip(ranks[np.append(0, cuts)].tolist(), np.split(places, cuts)):
                if rank in index:
                    index[rank].append(part)
                else:
                    index[rank] = [part]
                    heapq.heappush(active, rank)

        for i in range(0, len(symbol), BLOCK):
            note((np.flatnonzero(symbol[i:i + BLOCK] >= 0) + i).astype(np.int32))
        while active:
            rank = heapq.heappop(active)
            found = index.pop(rank)
            at = np.unique(np.concatenate(found))
            left, right = divmod(int(self.pair_of[rank]), self.size)
            at = at[(symbol[at] == left) & (symbol[after[at]] == right)]
            if left == right and len(at) > 1:
                # In a run of one symbol the pairs overlap: every second one counts.
                joined = np.append(False, at[1:] == after[at[:-1]])
                run = np.maximum.accumulate(np.where(joined, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone] = self.merged[rank], -2
            after[at] = after[gone]
            before[after[at]] = at
            back = before[at]
            note(np.concatenate([at, back[(back >= 0) & (symbol[back] >= 0)]]))
        alive = np.flatnonzero(symbol >= 0)
        return symbol[alive].astype("<u4"), np.append(0, np.searchsorted(alive, ends))

    def _parts(self, text: str) -> list[str]:
        """Plain text and special tokens by turns; plain text comes first."""
        return self.special_pattern.split(text) if self.special and "<" in text else [text]

    def _words(self, text: str) -> list[str]:
        if not unicodedata.is_normalized("NFC", text):
            text = unicodedata.normalize("NFC", text)
        # Lower case goes by single characters: a final sigma has no form of its own.
        text = text.replace("Σ", "σ").lower()
        return [w for w in _GAPS.split(text) if w] if _SEPARATORS.search(text) else text.split()

    def _learn(self, words: set[str]) -> None:
        """Encode words that are not known yet and remember them."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = list(words)
        if not new:
            return
        pieces, counts = [], []
        for word in new:
            parts = [word] if word.isalpha() else self.pieces.findall(word)
            pieces.extend(p.encode("utf-8", "replace") for p in parts)
            counts.append(len(parts))
        ids, bounds = self.merge_words(pieces)
        data = ids.tobytes()
        cuts = (4 * bounds[np.append(0, np.cumsum(counts))]).tolist()
        self.known.update((word, data[a:b]) for word, a, b in zip(new, cuts, cuts[1:]))

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """Token ids of each text; none for null."""
        group: list[str] = []
        held = 0
        for text in texts:
            text = text if isinstance(text, str) else ""
            if group and held + len(text) > CHUNK_CHARS:
                yield from self._encode(group)
                group, held = [], 0
            group.append(text)
            held += len(text)
        yield from self._encode(group)

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        # Texts are split twice: that is cheap, and the words of all of them at once would take much memory.
        self._learn({w for text in texts for part in self._parts(text)[::2] for w in self._words(part)})
        for text in texts:
            data = b"".join(self.special[part].to_bytes(4, "little") if i % 2 else
                            b"".join(map(self.known.__getitem__, self._words(part)))
                            for i, part in enumerate(self._parts(text)))
            yield np.frombuffer(data, dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids: their tokens, special ones included, parted by blanks."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def encoder(definition: str) -> PairIndexEncoder:
    """One encoder for each Python worker and tokenizer definition."""
    return PairIndexEncoder(definition)


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.

    It is read once on the driver and travels with the job, so executors need no copy.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, text_col: str = "text", path: str | None = None, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``token_ids``, the token ids of the whole text; none for empty and null texts.

    A column of that name is replaced.  Without ``keep_text`` the text is left out of the result.
    """
    ship_package(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(path))
    docs = docs.select(*others(docs, "token_ids"))
    kept = [f for f in docs.schema.fields if keep_text or f.name != text_col]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, text_col):
            texts = part.column(text_col).to_pylist()
            ids = list(encoder(definition.value).encode(texts))
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            values = np.concatenate([np.empty(0, "<u4"), *ids]).view(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(f.name) for f in kept), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                names=[*(f.name for f in kept), "token_ids"])

    return docs.mapInArrow(encode, StructType([*kept, StructField("token_ids", ArrayType(IntegerType()))]))


def round_trip_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       path: str | None = None) -> DataFrame:
    """For each document: its id, ``n_tokens``, and the SHA-256 of its ids and of the text decoded from them.

    The ids are hashed as little-endian unsigned 32-bit numbers, the decoded
    text in UTF-8, both in lower-case hexadecimal.  Null texts count as empty.
    Two systems that encode and decode alike give equal digests, so tables of
    any size can be compared without moving ids.
    """
    ship_package(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(path))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, text_col):
            texts = part.column(text_col).to_pylist()
            bpe = encoder(definition.value)
            found = [(len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
                     for ids in bpe.encode(texts)]
            counts, of_ids, of_texts = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [part.column(id_col), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())],
                names=[id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(id_col, text_col).mapInArrow(digest, StructType([
        docs.schema[id_col], StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
        StructField("decoded_sha256", StringType())]))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and round-trip digests of the whole ``documents`` table."""
    return round_trip_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
