"""Operators on documents, against brute force on small rows that the tests make up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from payhist.llm import (language, near_documents, ordered_fingerprints, pair_index_bpe, repeated_passages, source_mixture, tables,
                         text_quality)
from payhist.llm.boosted_trees import fit_trees
from payhist.llm.tables import written, written_alone

SCHEMA = "doc_id long, text string, lang string, source string, node string, key string"


def made_up_words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeinorst") for _ in range(rng.randint(2, 8))) for _ in range(n))


def made_up_documents() -> list[tuple]:
    """Exact and near copies, a shared passage, and odd texts."""
    base = made_up_words(1, 200)
    near = base.split()
    near[50] = "other"
    far = base.split()
    for i in range(0, 200, 8):
        far[i] = "other"
    passage = made_up_words(2, 60) + "."
    texts = [base, base.upper(), " ".join(near), " ".join(far), None, "", " \n\t ", "one", "ONE", "two words", "a b c d",
             "a b c d e", made_up_words(3, 80) + ". " + passage, made_up_words(4, 80) + ". " + passage,
             "la " * 3000, "x" * 50_000, "é́ ß \U0001F600 漢字 don't", made_up_words(5, 120)]
    return [(10 * i, t, ("en", "fr", None)[i % 3], (None, "a", "b", "c")[i % 4], "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA)


def rows(df) -> dict:
    found = df.collect()
    out = {r["doc_id"]: r for r in found}
    assert len(out) == len(found)
    return out


def shingle_set(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(docs):
    sets = {d[0]: shingle_set(d[1]) for d in made_up_documents()}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * both >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = rows(near_documents.near_duplicates(docs))
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r["component_id"] for i, r in found.items()} == component
    assert all(r["kept"] == (i == component[i]) for i, r in found.items())


def test_near_duplicates_of_a_large_group(spark, monkeypatch):
    """A group that spans several blocks gives the same components as one block."""
    base = made_up_words(9, 100).split()
    texts = []
    for i in range(40):
        words = list(base)
        words[2 * i] = f"edit{i}"
        texts.append((i, " ".join(words)))
    monkeypatch.setattr("payhist.llm.similar.BLOCK_SETS", 7)
    found = near_documents.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r["component_id"] for r in found.collect()} == {0}


def test_repeated_passages_stay_in_one_document(docs):
    before = {d[0]: d[1] for d in made_up_documents()}
    found = rows(repeated_passages.remove_repeated_passages(docs))
    passage = made_up_words(2, 60) + "."
    assert found[120]["text"] == before[120] and found[120]["removed_words"] == 0
    assert passage not in found[130]["text"] and found[130]["removed_words"] == 60
    assert found[130]["text"].startswith(made_up_words(4, 80))
    assert found[10]["text"] == "" and found[10]["removed_words"] == 200
    untouched = [0, 40, 50, 60, 70, 80, 90, 140, 150, 160, 170]
    assert all(found[i]["text"] == before[i] and found[i]["removed_words"] == 0 for i in untouched)
    assert found[0]["node"] == "clash"


def test_passages_within_sentences_are_found(spark):
    """Copies of 50 words and more that hold no whole sentence, or only short ones, are never missed."""
    texts = []
    for i in range(0, 60, 2):
        words = made_up_words(100 + i, 50 + i).split()
        if i % 4:
            words[20] += "."
            words[30] += "."
        passage = " ".join(words)
        texts += [(i, f"{made_up_words(300 + i, 40)} {passage} {made_up_words(400 + i, 40)}"),
                  (i + 1, f"{made_up_words(500 + i, 33)} {passage} {made_up_words(600 + i, 21)}")]
    found = rows(repeated_passages.remove_repeated_passages(spark.createDataFrame(texts, "doc_id long, text string")))
    for i in range(0, 60, 2):
        assert found[i]["removed_words"] == 0 and found[i]["text"] == texts[i][1]
        assert max(25, i + 2) <= found[i + 1]["removed_words"] <= 50 + i
        assert found[i + 1]["text"].startswith(made_up_words(500 + i, 33))
        assert found[i + 1]["text"].endswith(made_up_words(600 + i, 21))


def test_fingerprints(docs):
    texts = [(d[0], d[1] or "") for d in made_up_documents()]
    found = rows(ordered_fingerprints.compare_with_edited(docs))
    for i, (doc, text) in enumerate(texts):
        half = len(text) // 2
        edited = text[:len(text) - half] + texts[(i + 1) % len(texts)][1][:half]
        assert found[doc]["n_chars"] == len(text)
        assert found[doc]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert found[40]["fingerprint"] == found[50]["fingerprint"] and found[40]["near_next"] == 1
    assert 0.6 < found[10]["near_edited"] <= 1 or found[10]["near_edited"] > found[10]["near_next"]
    assert found[170]["near_edited"] > found[170]["near_next"]


def test_large_batches_are_unpacked_in_parts(spark):
    texts = ["x" * 100_000] * 150 + [None]
    batch = pa.record_batch([pa.array(range(151)), pa.array(texts)], ["id", "text"])
    parts = list(tables.text_parts([batch]))
    assert pa.Table.from_batches(parts).to_pylist() == batch.to_pylist()
    assert max(p.num_rows for p in parts) <= tables.PART_BYTES // 100_000 + 1
    # The table arrives as one batch, but no frame holds all of it.
    rows = spark.range(150).select(F.repeat(F.lit("x"), 100_000).alias("text")).coalesce(1)
    sizes = tables.map_texts(rows, lambda frames: (pd.DataFrame({"n": [len(f)]}) for f in frames),
                             StructType([StructField("n", LongType())])).collect()
    assert sum(r["n"] for r in sizes) == 150 and len(sizes) >= 3


def test_intermediate_tables_are_deleted(spark):
    """What a step wrote on its way goes, other tables and the results of steps within stay until their reader is done."""
    kept = written(spark.range(3), "kept")
    inner = []

    def build():
        inner.append(written_alone(lambda: written(kept, "first").where("id > 0"), "second"))
        return inner[0].where("id > 1")

    found = written_alone(build, "third")
    assert kept.count() == 3 and [r["id"] for r in found.collect()] == [2]
    assert not os.path.exists(inner[0].inputFiles()[0].removeprefix("file:"))


def fingerprint_by_definition(text: str) -> str:
    """The fingerprint of a text from sorted lists of its numbered word pairs."""
    def hashed(*values, mask: int = 2**64 - 1) -> int:
        seed = 42
        for v in values:
            data = v.encode() if isinstance(v, str) else struct.pack("<q" if v[1] == 8 else "<i", v[0])
            seed = xxhash.xxh64_intdigest(data, seed)
        return seed & mask

    bits = ordered_fingerprints.PLACE_BITS
    short, slot_shift = 2**(64 - bits) - 1, 64 - bits - ordered_fingerprints.SLOT_BITS
    words = re.split("[ \\t\\n\\x0B\\f\\r]+", text)
    seen, slots = Counter(), {}
    for place in range(len(words)):
        pair = hashed(*words[place:place + 2], mask=short)
        numbered = hashed((pair, 8), (seen[pair], 4), mask=short)
        seen[pair] += 1
        slots.setdefault(numbered >> slot_shift, []).append((numbered, place))
    out = []
    for slot in sorted(slots, key=lambda s: (s < 2**(ordered_fingerprints.SLOT_BITS - 1), s)):
        # Numbers of 64 bits have a sign, so the upper half sorts first.
        chosen = sorted(sorted(slots[slot])[:2], key=lambda x: x[1])
        out.append(slot << 64 - ordered_fingerprints.SLOT_BITS
                   | hashed(*[(n, 8) for n, _ in chosen]) >> ordered_fingerprints.SLOT_BITS)
    return "".join(f"{v:016X}" for v in out)


def test_fingerprints_equal_their_definition(docs):
    found = rows(ordered_fingerprints.compare_with_edited(docs))
    for doc, text, *_ in made_up_documents():
        assert found[doc]["fingerprint"] == fingerprint_by_definition(text or "")


def test_repeats_change_fingerprints(spark):
    sentence = made_up_words(9, 12) + " "
    df = spark.createDataFrame([(0, sentence * 2), (1, sentence * 1000), (2, sentence * 990)], "doc_id long, text string")
    found = rows(ordered_fingerprints.compare_with_edited(df))
    assert found[0]["near_next"] < 0.2 and found[1]["near_next"] > 0.8


def test_fingerprints_follow_order(spark):
    """Moved halves keep every k-mer but one, and still change an ordered fingerprint."""
    words = made_up_words(6, 400).split()
    df = spark.createDataFrame([(0, " ".join(words)), (1, " ".join(words[200:] + words[:200]))], "doc_id long, text string")
    near = rows(ordered_fingerprints.compare_with_edited(df))[0]["near_next"]
    assert 0.3 < near < 0.8


def test_encoding_equals_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = rows(pair_index_bpe.round_trip_digests(docs))
    ids = rows(pair_index_bpe.encode_documents(docs))
    for doc, text, *_ in made_up_documents():
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids[doc]["token_ids"] == expected and found[doc]["n_tokens"] == len(expected)
        assert found[doc]["ids_sha256"] == hashlib.sha256(np.array(expected, "<u4").tobytes()).hexdigest()
        decoded = library.decode(expected, skip_special_tokens=False)
        assert found[doc]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


@pytest.mark.parametrize("text", ["<|startoftext|>Hi<|endoftext|> <|other|>", "aaaaaaa aaa aa a", "ΑΣ İ ½² x²y's", "a\x1cb\x85c　d"])
def test_encoding_of_odd_text(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), pair_index_bpe.encoder(pair_index_bpe.tokenizer_definition())
    assert next(own.encode([text])).tolist() == library.encode(text, add_special_tokens=False).ids


def test_mixture_meets_its_targets(spark):
    texts = [(i, made_up_words(i, 1 + i % 7), (None, "a", "b", "c")[i % 4] if i % 3 else "a") for i in range(600)]
    found = rows(source_mixture.mix_sources(spark.createDataFrame(texts, "doc_id long, text string, source string")))
    sizes = {i: len(t.split()) for i, t, _ in texts}
    source = {i: s for i, _, s in texts}
    total = {s: sum(n for i, n in sizes.items() if source[i] == s) for s in (None, "a", "b", "c")}
    # Shares by weight, with what exceeds twice a source's size dealt again.
    weight, target, full = {"a": 5, "b": 2, "c": 1, None: 5}, {}, set()
    while True:
        rest = 1.5 * sum(total.values()) - sum(2 * total[s] for s in full)
        target = {s: 2 * total[s] if s in full else rest * w / sum(w for s, w in weight.items() if s not in full)
                  for s, w in weight.items()}
        over = {s for s in weight if target[s] > 2 * total[s]}
        if not over:
            break
        full |= over
    for i, r in found.items():
        assert (r["size"], r["source_size"]) == (sizes[i], total[source[i]]) and 0 <= r["taken"] <= 2 * r["size"]
        assert r["target"] == pytest.approx(target[source[i]])
    for s in total:
        assert sum(r["taken"] for i, r in found.items() if source[i] == s) == pytest.approx(target[s], abs=7)


def test_mixture_draws_documents_by_the_given_weights(spark):
    """One source is taken once and a half: what has weight comes again first, missing and zero weights last."""
    texts = [(i, "four words of text", "a", (1.0, None, 0.5, 0.0, 2.0, float("nan"))[i % 6]) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string, score double")
    found = rows(source_mixture.mix_sources(docs, weight_col="score"))
    assert {i for i, r in found.items() if r["taken"] == 8} == {i for i in range(600) if i % 2 == 0}
    assert all(r["taken"] in (4, 8) for r in found.values())


def test_language_by_centroids(spark):
    """Two made-up languages with letters of their own; digits alone have no language."""
    rng = random.Random(3)
    write = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(60))
    texts = [(i, write("abcdefg" if i % 2 else "mnopqrs"), "xx" if i % 2 else "yy") for i in range(60)]
    known = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language.fit_languages(known)
    asked = spark.createDataFrame([(0, write("abcdefg")), (1, write("mnopqrs")), (2, "123 ..."), (3, None), (4, ""),
                                   (5, write("жшщъыэ"))], "doc_id long, text string")
    found = rows(language.identify_languages(asked, model))
    assert [found[i]["lang_pred"] for i in range(5)] == ["xx", "yy", "und", "und", "und"]
    assert [found[i]["accepted"] for i in range(6)] == [True, True, False, False, False, False]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    empty = language.fit_languages(known.where("false"))
    assert rows(language.identify_languages(asked, empty))[0]["lang_pred"] == "und"


def test_short_texts_in_unknown_languages(spark):
    """Short texts are accepted in the made-up languages that were learned, and in no other."""
    rng = random.Random(4)
    write = lambda letters, n: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    known = [(i, write("abcdefg" if i % 2 else "mnopqrs", 60), "xx" if i % 2 else "yy") for i in range(60)]
    model = language.fit_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    learned = model.predict([write(letters, n) for letters in ("abcdefg", "mnopqrs") for n in (1, 3, 6, 15) for _ in range(20)])
    assert learned["accepted"].mean() > 0.95
    assert not model.predict([write("tuvwxyz", n) for n in (4, 8, 15)] + ["жш", "你好", "жшщъ ыэ"])["accepted"].any()


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(4000, 3))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit_trees(x[:3000], y[:3000])
    assert ((model.predict(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.95
    assert fit_trees(x[:0], y[:0]).predict(x[:2]) == pytest.approx(0.5)


def test_quality_on_held_out_documents(spark, sf_mid):
    found = text_quality.document_quality(spark, sf_mid).join(spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id")
    held = found.where("held_out").toPandas()
    good = held[held.quality == 1].score.to_numpy()[:, None]
    assert (good > held[held.quality == 0].score.to_numpy()).mean() > 0.95


def test_statistics_of_odd_texts_are_finite():
    for found in text_quality.document_statistics([None, "", "  ", "\n\n", "a", "漢字", "x" * 10_000]):
        assert np.isfinite(found).all()


def test_empty_tables(docs):
    none = docs.where("false")
    assert near_documents.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeated_passages(none).count() == 0
    assert ordered_fingerprints.compare_with_edited(none).count() == 0
    assert pair_index_bpe.round_trip_digests(none).count() == 0
    assert source_mixture.mix_sources(none).count() == 0
