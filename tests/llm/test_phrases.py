"""Collocations, against counts of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from payhist.llm import phrases

LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts() -> list[tuple]:
    rng = random.Random(1)
    words, gaps = ["a", "b", "c", "dé", "The", "the", "x" * 50, "w1", "É"], [" ", " ", " ", "\t", "  ", ". ", ", ", "\n"]
    rows = [(i, rng.choice(["en", "de", None, "two\nlines"]), "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 200))))
            for i in range(60)]
    return [(*r, "clash") for r in rows + [(60, "en", None), (61, None, ""), (62, "en", "..."), (63, "zz", "q " * 3000)]]


def brute_force(least: int, reported: int) -> list[tuple]:
    total, count = Counter(), Counter()
    for _, lang, text, _ in made_up_texts():
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOW)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            count.update((lang, tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in count.items() if len(p[1]) > 1 and a >= least}
    within = {(lang, p[i:j]) for (lang, p), a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) and a >= count[lang, p[i:j]]}
    rows = []
    for (lang, p), a in frequent.items():
        if (lang, p) not in within:
            score, k = min((1000 * a * total[lang] // (count[lang, p[:k]] * count[lang, p[k:]]), k) for k in range(1, len(p)))
            rows.append((lang, -score, -a, " ".join(p).encode(), count[lang, p[:k]], count[lang, p[k:]]))
    rank, out = Counter(), []
    for lang, score, a, phrase, left, right in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= reported:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(made_up_texts(), "doc_id long, lang string, text string, word string")


@pytest.mark.parametrize("least, reported", [(3, 50), (8, 2000)])
def test_phrases_equal_brute_force(texts, least, reported):
    assert sorted(map(tuple, phrases.mine_phrases(texts, least=least, reported=reported).collect())) == brute_force(least, reported)


def test_several_passes_give_the_same(texts, monkeypatch):
    monkeypatch.setattr(phrases, "TRIE_PART", 40)
    monkeypatch.setattr(phrases, "VOCABULARY_PART", 20)
    monkeypatch.setattr(phrases, "POSITIONS", 100)
    monkeypatch.setattr(phrases, "FEW", 2000)
    assert sorted(map(tuple, phrases.mine_phrases(texts, least=20).collect())) == brute_force(20, 2000)


def test_rare_phrases_are_left_out_before_they_are_counted(spark, monkeypatch):
    monkeypatch.setattr(phrases, "FEW", 0)
    # Made-up codes: 12 frequent words in random order, and one phrase that is frequent.
    rng = np.random.default_rng(2)
    codes = [np.append(rng.integers(1, 13, 200), [7, 8, 9]).astype(np.int32) for _ in range(50)]
    coded = spark.createDataFrame([(bytearray(c.tobytes()),) for c in codes], "codes binary").repartition(5)
    triples = Counter(p for c in codes for p in zip(c.tolist(), c[1:].tolist(), c[2:].tolist()))
    pairs = Counter(p for c in codes for p in zip(c.tolist(), c[1:].tolist()))
    known = spark.createDataFrame([(*p, a) for p, a in pairs.items()], "w0 int, w1 int, a long")
    found = phrases._extended(coded, known, 3, 12, 30)
    assert {(r["w0"], r["w1"], r["w2"]): r["a"] for r in found.collect()} == {p: a for p, a in triples.items() if a >= 30}
    trie = phrases.build_trie(np.array(list(pairs)), 12)
    full = phrases._full_buckets(coded, lambda c: phrases.longer_phrases(c, trie, 3), 16, 30)
    assert np.unpackbits(full).sum() < len(triples) / 100


def test_no_texts(texts):
    assert phrases.mine_phrases(texts.limit(0)).count() == 0
    assert phrases.mine_phrases(texts, least=10**6).count() == 0


def test_trie_accepts_its_phrases_only():
    rng = np.random.default_rng(4)
    known = np.unique(rng.integers(1, 300, size=(4000, 3)), axis=0)
    trie = phrases.build_trie(known, 300)
    asked = np.concatenate([known, rng.integers(1, 300, size=(4000, 3))]).astype(np.int32)
    states = np.full(len(asked), phrases.ROOT)
    for word in asked.T:
        states = trie.step(states, word)
    wanted = set(map(tuple, known.tolist()))
    assert (states > 0).tolist() == [tuple(a) in wanted for a in asked.tolist()]
