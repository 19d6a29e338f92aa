"""Hand-computed cases on small tables built in the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from payhist import columns as C
from payhist.operators import features as Fe
from payhist.operators import metrics as M
from payhist.operators import prepare as P
from payhist.operators import sequences as S
from payhist.plans.preparation import link_scattered_clients

# Eight invented payments of three clients; times put the cutoffs at 63 - epsilon and 76.5.
ROWS = [
    (1, 0, "A", 10.0, None, 0), (2, 30, "A", None, 2.0, 0), (3, 30, "A", 30.0, 4.0, 1), (4, 62, "B", 20.0, 6.0, 0),
    (5, 63, "A", 40.0, 1.0, 0), (6, 76, "B", 50.0, 1.0, 1), (7, 77, "B", 60.0, 1.0, 0), (8, 90, "C", None, None, 1),
]


@pytest.fixture(scope="module")
def hand(spark):
    base = spark.createDataFrame(ROWS, "TransactionID long, TransactionDT long, ClientID string, "
                                       "TransactionAmt double, C1 double, isFraud int")
    return P.assign_split(base, P.time_cutoffs(base))


def test_cutoffs_are_binary_doubles(spark, hand):
    cut = P.time_cutoffs(hand).first()
    assert cut["val_cutoff"] == 0 + 90 * 0.7 and cut["test_cutoff"] == 76.5
    splits = {r["TransactionID"]: r["split"] for r in hand.collect()}
    assert splits == {1: "train", 2: "train", 3: "train", 4: "train", 5: "val", 6: "val", 7: "test", 8: "test"}


def test_zero_span_puts_everything_in_train(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, None)], "TransactionID long, TransactionDT long")
    out = P.assign_split(df, P.time_cutoffs(df)).collect()
    assert sorted(r["split"] for r in out) == ["train", "train"]


def test_stats_and_fallbacks(hand):
    st = {(r["split"], r["column_name"]): r for r in
          Fe.feature_stats(hand, ["TransactionAmt", "C1"], by=[C.SPLIT]).collect()}
    assert st[("train", "TransactionAmt")]["mean"] == 20 and st[("train", "TransactionAmt")]["std"] == 10
    assert st[("train", "C1")]["mean"] == 4 and st[("train", "C1")]["std"] == 2
    assert st[("val", "C1")]["std"] == 1.0          # constant column
    assert st[("test", "TransactionAmt")]["std"] == 1.0  # one value


def test_samples_of_hand_clients(spark, hand):
    train = hand.where(F.col(C.SPLIT) == "train")
    ev = Fe.feature_stats(train, ["TransactionAmt"])
    pr = Fe.feature_stats(train, ["C1"])
    prof = train.select("*", F.lit("x").alias("card4"))
    s = S.client_samples(prof, ev, pr, max_seq_len=2, event_cols=["TransactionAmt"], num_cols=["C1"],
                         cat_cols=["card4"])
    got = {r["ClientID"]: r for r in s.collect()}
    a, b = got["A"], got["B"]
    assert a["x_num"] == [-2.0] and a["seq_len"] == 2 and a["label"] == 1
    assert [e[0] for e in a["events"]] == [-1.0, -2.0]
    assert b["x_num"] == [1.0] and b["seq_len"] == 1 and b["label"] == 0
    assert [e[0] for e in b["events"]] == [0.0, 0.0]


def test_keep_last_renumbers(hand):
    out = S.truncate_history(hand.where(F.col(C.SPLIT) == "train"), 2, keep="last").collect()
    a = sorted((r["pos"], r["TransactionID"]) for r in out if r["ClientID"] == "A")
    assert a == [(0, 2), (1, 3)]


def test_hash_buckets(spark):
    df = spark.createDataFrame([("visa",), ("debit",), ("unknown",), ("gmail.com",)], "card4 string")
    got = {r["value"]: r["bucket"] for r in Fe.hash_buckets(df, ["card4"]).collect()}
    assert got == {"visa": 52, "debit": 18, "unknown": 44, "gmail.com": 66}


@pytest.fixture(scope="module")
def scored(spark):
    rows = [("m", "val", 0.1, 0), ("m", "val", 0.4, 0), ("m", "val", 0.4, 1), ("m", "val", 0.8, 1),
            ("m", "test", 0.3, 1)]
    df = spark.createDataFrame(rows, "model string, split string, score double, isFraud int")
    return df.withColumn("logit0", F.log(1 - F.col("score"))).withColumn("logit1", F.log("score"))


def test_auc_ties_count_half(scored):
    got = {r["split"]: r for r in M.roc_auc(scored).collect()}
    assert got["val"]["auc"] == pytest.approx(0.875)
    assert got["test"]["auc"] is None  # one class only


def test_threshold_metrics_and_cross_entropy(scored):
    t = {r["split"]: r for r in M.threshold_metrics(scored).collect()}["val"]
    assert t["accuracy"] == 0.75 and t["f1"] == pytest.approx(2 / 3)
    ce = {r["split"]: r for r in M.cross_entropy(scored).collect()}["val"]
    assert ce["loss"] == pytest.approx(0.438905, abs=1e-6)


def test_class_probability_is_shift_invariant(spark):
    df = spark.createDataFrame([(1000.0, 1001.0), (-1000.0, -999.0), (0.0, 1.0)], "logit0 double, logit1 double")
    p = [r["score"] for r in M.with_probability(df).collect()]
    assert all(math.isclose(x, 1 / (1 + math.exp(-1))) for x in p)


def test_masked_mse_and_pool(spark):
    df = spark.createDataFrame([([[0.0, 0.0], [9.0, 9.0]], [[1.0, 2.0], [3.0, 4.0]], [True, False])],
                               "pred array<array<double>>, target array<array<double>>, mask array<boolean>")
    r = M.masked_mse(df, "pred", "target", "mask", 2).first()
    assert r["masked_events"] == 1 and r["loss"] == 2.5
    none = df.withColumn("mask", F.array(F.lit(False), F.lit(False)))
    assert M.masked_mse(none, "pred", "target", "mask", 2).first()["loss"] is None
    v = spark.createDataFrame([([[1.0, 2.0], [3.0, 4.0], [9.0, 9.0]],)], "v array<array<double>>")
    pooled = v.select(S.masked_mean_pool(F.col("v"), F.lit(2), 2).alias("a"),
                      S.masked_mean_pool(F.col("v"), F.lit(0), 2).alias("b")).first()
    assert pooled["a"] == [2.0, 3.0] and pooled["b"] == [0.0, 0.0]


def test_epoch_loss_skips_missing(spark):
    df = spark.createDataFrame([("r", 0, 0, 32, 1.0), ("r", 0, 1, 32, None), ("r", 0, 2, 5, 3.0)],
                               "run string, epoch int, batch int, items int, loss double")
    r = M.epoch_loss(df).first()
    assert r["batches"] == 2 and r["loss"] == 2.0


def test_repeated_rows_equal_brute_force(spark):
    nan = float("nan")
    # Invented rows: exact copies, NaN beside NULL (counted as equal), a NULL id, and two
    # different rows of one id whose 64-bit hashes are equal because the hash skips NULLs.
    rows = [
        (1, None, 5.0), (1, 5.0, None),
        (2, 1.0, 2.0), (2, 1.0, 2.0), (2, 1.0, 2.0),
        (3, nan, 4.0), (3, None, 4.0),
        (4, 1.0, 1.0), (4, 1.0, 2.0),
        (None, 7.0, 7.0), (None, 7.0, 7.0),
        (5, None, None),
    ]
    df = spark.createDataFrame(rows, "TransactionID long, a double, b double")
    a = df.where(F.col("TransactionID") == 1).select(F.xxhash64("TransactionID", "a", "b").alias("h")).distinct()
    assert a.count() == 1
    seen, want = set(), 0
    for r in rows:
        key = tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r)
        want += key in seen
        seen.add(key)
    assert P.repeated_rows(df).first()["repeated_rows"] == want == 4


def test_key_collisions_find_a_separator_inside_a_part(spark):
    schema = ("TransactionID long, card1 long, card2 double, card3 double, card4 string, card5 double, "
              "card6 string, addr1 double, addr2 double, P_emaildomain string")
    # Invented payments: kind "credit" with a missing region (filled -1) renders like kind "credit-" in region 1.
    rows = [
        (1, 10, 1.0, 2.0, "visa", 3.0, "credit", None, 87.0, "a.example"),
        (2, 10, 1.0, 2.0, "visa", 3.0, "credit-", 1.0, 87.0, "a.example"),
        (3, 10, 1.0, 2.0, "visa", 3.0, "credit-", 1.0, 87.0, "a.example"),
        (4, 11, 1.0, 2.0, "visa", 3.0, "debit", 5.0, 87.0, None),
        (5, 11, 1.0, 2.0, "visa", 3.0, "debit", 5.0, 87.0, None),
    ]
    keyed = P.add_client_key(P.fill_key_parts(spark.createDataFrame(rows, schema)))
    got = [tuple(r) for r in P.key_collisions(keyed).collect()]
    assert got == [("10-1.0-2.0-visa-3.0-credit--1.0-87.0-a.example", 2, 3)]


def test_scattered_clients_meet_their_only_full_key(spark):
    schema = ("TransactionID long, card1 long, card2 double, card3 double, card4 string, card5 double, "
              "card6 string, addr1 double, addr2 double, P_emaildomain string")
    # Invented payments: one client spelled in two ways and with gaps, and a card that two clients may own.
    rows = [
        (1, 10, 1.0, 2.0, "visa", 3.0, "credit", 5.0, 87.0, "a.example"),
        (2, 10, 1.0, 2.0, " VISA ", 3.0, "Credit", 5.0, 87.0, "A.example"),
        (3, 10, None, 2.0, "visa", 3.0, "", 5.0, 87.0, "a.example"),
        (4, 10, float("nan"), -1.0, "Unknown", None, None, None, None, None),
        (5, 11, 1.0, 2.0, "visa", 3.0, "debit", 5.0, 87.0, "b.example"),
        (6, 11, 1.0, 2.0, "visa", 3.0, "debit", 5.0, 87.0, "c.example"),
        (7, 11, 1.0, 2.0, "visa", 3.0, "debit", 5.0, 87.0, None),
        (8, None, None, None, None, None, None, None, None, None),
        (8, None, None, None, None, None, None, None, None, None),
    ]
    got = {r[0]: r[1] for r in P.link_scattered_clients(spark.createDataFrame(rows, schema)).collect()}
    full = "10-1.0-2.0-visa-3.0-credit-5.0-87.0-a.example"
    assert [got[i] for i in (1, 2, 3, 4)] == [full] * 4
    assert got[7] == "11-1.0-2.0-visa-3.0-debit-5.0-87.0-unknown"
    assert got[8] == "-1--1.0--1.0-unknown--1.0-unknown--1.0--1.0-unknown" and len(got) == 8
    assert P.link_scattered_clients(spark.createDataFrame([], schema)).count() == 0


def test_linking_scattered_clients_broadcasts_no_keys(spark, sf_small):
    plan = link_scattered_clients(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_tuned_thresholds(spark):
    rows = [("m", "val", 0.3, 1), ("m", "val", 0.3, 0), ("m", "val", 0.2, 1), ("m", "val", 0.1, 0), ("m", "test", 0.2, 1),
            ("m", "test", 0.9, 0), ("m", "test", 0.1, 1), ("m", "test", 0.1, 0), ("only val", "val", 0.4, 1), ("no fraud", "val", 0.4, 0),
            ("no fraud", "test", 0.4, 1)]
    scored = spark.createDataFrame(rows, "model string, split string, score double, isFraud int")
    got = {r["model"]: tuple(r)[1:] for r in M.tuned_threshold_metrics(scored, scored.select("model").distinct()).collect()}
    assert got == {"m": (0.2, 0.8, 1, 1, 1, 1, 0.5, 0.5, 0.5), "only val": (0.4, 1.0, 0, 0, 0, 0, None, None, None),
                   "no fraud": (None,) * 9}
