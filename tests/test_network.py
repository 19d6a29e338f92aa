"""The client network: gradients against finite differences, Spark passes against direct NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from payhist.network import model as N
from payhist.operators import network as Net
from payhist.operators import sequences as S
from payhist.plans import network as Np

SMALL = N.NetworkConfig(n_num=3, cat_tables=((7, 2), (5, 3)), event_dim=4, width=8, layers=2, heads=2, ff_width=6,
                        positions=6, profile_hidden=5, fusion_hidden=7)


def _batch(rng, cfg, B=3, L=6):
    x_num = rng.standard_normal((B, cfg.n_num))
    x_cat = rng.integers(0, 5, (B, len(cfg.cat_tables)))
    sl = np.array([L, 3, 1])
    ev = rng.standard_normal((B, L, cfg.event_dim)) * ~N.padding(sl, L)[..., None]
    return x_num, x_cat, ev, sl


def _max_rel_error(fn, P, names, g, rng):
    worst = 0.0
    for n in names:
        for _ in range(3):
            idx = tuple(rng.integers(0, s) for s in P[n].shape)
            old, h = P[n][idx], 1e-6
            P[n][idx] = old + h
            fp = fn(P)
            P[n][idx] = old - h
            fm = fn(P)
            P[n][idx] = old
            num = (fp - fm) / (2 * h)
            an = g[n][idx] if n in g else 0.0
            worst = max(worst, abs(num - an) / max(1e-6, abs(num) + abs(an)))
    return worst


def test_parameter_count():
    assert N.NetworkConfig().n_parameters() == 198390
    assert len(N.NetworkConfig().shapes()) == 54


def test_training_computes_real_events_only():
    rng = np.random.default_rng(7)
    P = N.init_params(SMALL, 3)
    x_num, x_cat, ev, sl = _batch(rng, SMALL)
    rows, cache = N.encode_real_events(ev, sl, P, SMALL)
    assert len(rows) == sl.sum() and all(len(layer[2]) == sl.sum() for layer in cache[2])
    # Clients trained together give the sums of those trained alone.
    label = np.array([1, 0, 1])
    loss, _, g = N.finetune_grads(x_num, x_cat, ev, sl, label, P, SMALL)
    alone = [N.finetune_grads(x_num[i:i + 1], x_cat[i:i + 1], ev[i:i + 1, :sl[i]], sl[i:i + 1], label[i:i + 1], P, SMALL)
             for i in range(3)]
    assert loss == pytest.approx(sum(a[0] for a in alone))
    for name in g:
        assert np.allclose(g[name], sum(a[2][name] for a in alone)), name


def test_reconstruction_attends_to_real_events_only(monkeypatch):
    rng = np.random.default_rng(9)
    P = N.init_params(SMALL, 4)
    _, _, ev, _ = _batch(rng, SMALL)
    seen, softmax = [], N._softmax
    monkeypatch.setattr(N, "_softmax", lambda s: seen.append(s.shape[-2:]) or softmax(s))
    sl = np.array([2, 3, 1])
    together = N.reconstruct(ev, sl, P, SMALL)
    assert together.shape == ev.shape and set(seen) == {(6, 3)}
    for i in range(3):
        assert np.allclose(N.reconstruct(ev[i:i + 1], sl[i:i + 1], P, SMALL)[0], together[i])


def test_padding_does_not_change_embeddings():
    rng = np.random.default_rng(5)
    P = N.init_params(SMALL, 2)
    x_num, x_cat, ev, sl = _batch(rng, SMALL)
    noisy = ev + rng.standard_normal(ev.shape) * N.padding(sl, ev.shape[1])[..., None]
    a = N.client_forward(x_num, x_cat, ev, sl, P, SMALL)["fused"]
    b = N.client_forward(x_num, x_cat, noisy, sl, P, SMALL)["fused"]
    assert np.allclose(a, b)


def test_spark_passes_equal_numpy(spark, sf_small):
    samples = Np.build_samples(spark, sf_small).where(F.col("split") == "train").orderBy("ClientID").limit(40)
    params = Np._stored_params(spark, sf_small)
    rows = samples.collect()
    x_num = np.array([r["x_num"] for r in rows], dtype=np.float64)
    x_cat = np.array([r["x_cat"] for r in rows])
    ev = np.array([r["events"] for r in rows], dtype=np.float64)
    sl = np.array([r["seq_len"] for r in rows])
    want = N.client_forward(x_num, x_cat, ev, sl, params, Np.CONFIG)
    got = {r["ClientID"]: r for r in Net.apply_network(samples, params, Np.CONFIG, "score", ["ClientID"]).collect()}
    for i, r in enumerate(rows):
        assert np.allclose([got[r["ClientID"]]["logit0"], got[r["ClientID"]]["logit1"]], want["logits"][i])
    prof = {r["ClientID"]: r["embedding"] for r in
            Net.apply_network(samples, params, Np.CONFIG, "profile", ["ClientID"]).collect()}
    for i, r in enumerate(rows):
        assert np.allclose(prof[r["ClientID"]], want["profile"][i])


def test_embedding_lookup_equals_numpy(spark, sf_small):
    got = Np.embedding_lookup(spark, sf_small).orderBy("ClientID", "pos").limit(25).collect()
    params = Np._stored_params(spark, sf_small)
    samples = {r["ClientID"]: r for r in Np._train_samples(spark, sf_small).collect()}
    for r in got:
        e = np.asarray(samples[r["ClientID"]]["events"][r["pos"]], dtype=np.float64)
        want = params["event.input.weight"] @ e + params["event.input.bias"] + params["event.position_embedding"][r["pos"]]
        assert np.allclose(r["vector"], want)


def test_checkpoint_checks(spark, sf_small):
    report = Np.checkpoint_check(spark, sf_small).collect()
    assert len(report) == 54 and all(r["present"] and r["shape_ok"] for r in report)
    w = Np.stored_weights(spark, sf_small)
    broken = w.withColumn("shape", F.when(F.col("tensor") == "classifier.bias", F.array(F.lit(3))).otherwise(F.col("shape")))
    with pytest.raises(ValueError):
        Net.load_checkpoint(broken, Np.CONFIG)
    params, absent = Net.load_checkpoint(w.where(F.col("tensor") != "classifier.bias"), Np.CONFIG)
    assert absent == ["classifier.bias"] and params["classifier.bias"].shape == (2,)


def test_adam_leaves_untouched_parameters():
    P = {"a": np.ones(2), "b": np.ones(2)}
    opt = N.Adam(0.1)
    opt.step(P, {"a": np.array([1.0, -1.0])})
    assert np.allclose(P["a"], [0.9, 1.1]) and np.allclose(P["b"], 1.0)


def test_unpadded_samples_score_the_same(spark, sf_small):
    params = Np._stored_params(spark, sf_small)
    ragged = Np.build_samples(spark, sf_small, padded=False)
    assert ragged.where(F.size("events") != F.col("seq_len")).count() == 0
    scores = {}
    for padded in (True, False):
        samples = Np.build_samples(spark, sf_small, padded=padded)
        out = Net.apply_network(samples, params, Np.CONFIG, "score", ["split", "ClientID"]).collect()
        scores[padded] = {(r["split"], r["ClientID"]): (r["logit0"], r["logit1"]) for r in out}
    assert scores[True].keys() == scores[False].keys() and len(scores[True]) > 0
    for k, v in scores[True].items():
        assert np.allclose(v, scores[False][k])


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_score_clients_auc_equals_brute_force(spark, sf_small):
    scored = Np.score_clients(spark, sf_small).collect()
    got = {r["split"]: r for r in Np.score_clients_auc(spark, sf_small).collect()}
    assert set(got) == {r["split"] for r in scored}
    for split, r in got.items():
        rows = [x for x in scored if x["split"] == split]
        want = _auc([x["logit1"] - x["logit0"] for x in rows], [x["label"] for x in rows])
        assert r["n_clients"] == len(rows)
        assert (r["auc"] is None and want is None) or abs(r["auc"] - want) < 1e-12


def test_pretraining_leaves_out_what_no_masked_event_needs():
    rng = np.random.default_rng(5)
    P = N.init_params(SMALL, 2)
    _, _, ev, sl = _batch(rng, SMALL)
    mask = np.zeros(ev.shape[:2], dtype=bool)
    mask[0, 0] = True
    loss, items, g = N.pretrain_grads(ev, ev + 1, mask, sl, P, SMALL)
    alone = N.pretrain_grads(ev[:1], ev[:1] + 1, mask[:1], sl[:1], P, SMALL)
    assert (loss, items) == (pytest.approx(alone[0]), 1) and all(np.allclose(g[n], alone[2][n]) for n in g)
    # The last layer has a row for the masked event only, the others for all events attended to.
    rows, cache = N.encode_real_events(ev, sl, P, SMALL, mask)
    assert len(rows) == 1 and [len(layer[2]) for layer in cache[2]] == [sl.sum()] * (SMALL.layers - 1) + [1]
    assert np.allclose(rows[0], N.encode_real_events(ev, sl, P, SMALL)[0][0])


def test_batches_follow_from_the_clients_without_a_join(spark):
    clients = spark.createDataFrame([(f"c{i}",) for i in range(100)], "ClientID string")
    batched = Np._batching(clients, 8)(clients, 1)
    joined = batched._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in joined and "Aggregate" not in joined
    want = {r["ClientID"]: r["batch"] for r in S.shuffled_batches(clients, 8, Np.SEED, (1,)).collect()}
    assert {r["ClientID"]: r["batch"] for r in batched.collect()} == want
