"""Saved checkpoints, churn, comparisons on the same clients, and training that no cluster size changes."""

from __future__ import annotations

import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from payhist.network import model as N
from payhist.operators import network as Net
from payhist.plans import network as Np
from payhist.plans.sequences import build_samples, read_samples, write_samples


@pytest.fixture(scope="module")
def samples_base(spark, sf_small, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("samples") / "samples")
    write_samples(build_samples(spark, sf_small, padded=False), base)
    return base


def test_checkpoints_come_back_with_their_configuration(spark, tmp_path):
    cfg = N.NetworkConfig(layers=1, width=16, cat_tables=((10, 4),))
    params = N.init_params(cfg, 3)
    path = Net.save_checkpoint(spark, params, cfg, str(tmp_path / "ok"))
    found, read = Net.open_checkpoint(spark, path)
    assert read == cfg and all(np.allclose(found[n], params[n], atol=1e-6) for n in params)

    said, weights = [], Net.checkpoint_frame(spark, params, cfg)
    gone = [n for n in cfg.shapes() if n.startswith("profile")]
    partial = Net.write_checkpoint(weights.where(~F.col("tensor").isin(gone)), cfg, str(tmp_path / "partial"))
    found, _ = Net.open_checkpoint(spark, partial, said.append)
    assert set(found) == set(params) and all(n in said[0] for n in gone)

    wrong = Net.write_checkpoint(weights, N.NetworkConfig(layers=1, width=32, cat_tables=((10, 4),)), str(tmp_path / "wrong"))
    with pytest.raises(ValueError, match="wrong shape"):
        Net.open_checkpoint(spark, wrong)
    with pytest.raises(FileNotFoundError):
        Net.open_checkpoint(spark, str(tmp_path / "none"))


def test_saved_checkpoint_is_tuned_and_scores_every_holdout_client(spark, sf_small, samples_base, tmp_path, monkeypatch):
    monkeypatch.setattr(Np.finetune, "__defaults__", (1, *Np.finetune.__defaults__[1:]))
    path = Net.write_checkpoint(Np.stored_weights(spark, sf_small), Np.CONFIG, str(tmp_path / "saved"))
    found = Np.finetune_saved_checkpoint(spark, sf_small, path)
    assert found.columns == ["split", "ClientID", "label", "score"]
    held = read_samples(spark, samples_base, padded=False).where("split != 'train'").select("split", "ClientID", "label")
    rows = found.toPandas()
    assert sorted(map(tuple, rows[["split", "ClientID", "label"]].values)) == sorted(map(tuple, held.collect()))
    assert rows["score"].between(0, 1).all() and rows["score"].nunique() > 1


def test_churn_labels(spark):
    rows = [("train", "a", 1), ("train", "b", 1), ("val", "a", 0), ("val", "c", 0), ("test", "c", 1), ("test", "b", 1)]
    found = Np.churn_labels(spark.createDataFrame(rows, "split string, ClientID string, label int"))
    assert sorted(map(tuple, found.collect())) == [("train", "a", 0), ("train", "b", 1), ("val", "a", 1), ("val", "c", 0)]


def test_comparison_counts_clients_that_every_model_scored(spark):
    clients = spark.createDataFrame([("val", c, y) for c, y in zip("abcde", (1, 0, 0, 1, 1))], "split string, ClientID string, label int")
    scores = [(m, "val", c, s) for m, values in (("one", (.9, .2, .6, .4)), ("two", (.1, .2, .3, .4, .5))) for c, s in zip("abcde", values)]
    found = Np.compare_on_same_clients(clients, spark.createDataFrame(scores, "model string, split string, ClientID string, score double"))
    rows = {(r["model"], r["split"]): tuple(r)[2:] for r in found.collect()}
    assert rows == {("one", "val"): (4, 2, 0.75, 0.5), ("two", "val"): (4, 2, 0.5, 0.0),
                    ("one", "test"): (0, 0, None, None), ("two", "test"): (0, 0, None, None)}


def test_training_does_not_depend_on_the_cluster(spark, sf_small, samples_base, tmp_path, monkeypatch):
    monkeypatch.setattr(Net, "GROUP_STEPS", 2)
    start, found = Np._stored_params(spark, sf_small), []
    for cores in (4, 100):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", property(lambda self, n=cores: n))
        params, history = Np.pretrain(spark, samples_base, start, str(tmp_path / str(cores)), batch_size=16)
        found.append(params)
    assert all(np.allclose(found[0][n], found[1][n], rtol=1e-6, atol=1e-9) for n in start)
    mean = [np.mean([loss for e, _, loss in history if e == epoch and loss is not None]) for epoch in (0, 1)]
    assert mean[1] < mean[0]


def test_profile_embeddings_read_no_histories(spark, sf_small, samples_base):
    found = Np.embed_profiles(spark, sf_small)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "V19" not in plan
    samples = read_samples(spark, samples_base, "train", padded=False).toPandas()
    want, _ = N.encode_profile(np.array(samples["x_num"].tolist(), dtype=float), np.array(samples["x_cat"].tolist()),
                               Np._stored_params(spark, sf_small), Np.CONFIG)
    got = {r["ClientID"]: r["embedding"] for r in found.collect()}
    assert len(got) == len(samples) and all(np.allclose(got[c], w, atol=1e-5) for c, w in zip(samples["ClientID"], want))


def test_network_passes_equal_direct_computation(spark, sf_small, samples_base):
    """Sequence, client and reconstruction outputs of a few clients, computed one by one."""
    params = Np._stored_params(spark, sf_small)
    rows = read_samples(spark, samples_base, "train", padded=False).orderBy(F.desc("seq_len"), "ClientID").limit(7)
    passes = {kind: {r["ClientID"]: r for r in Net.apply_network(rows, params, Np.CONFIG, kind, ["ClientID"]).collect()}
              for kind in ("sequence", "client", "reconstruct")}
    for r in rows.collect():
        n = r["seq_len"]
        events, length = np.array(r["events"], dtype=float)[None], np.array([n])
        vectors, pooled, _ = N.encode_events(events, length, params, Np.CONFIG)
        one = N.client_forward(np.array([r["x_num"]], dtype=float), np.array([r["x_cat"]]), events, length, params, Np.CONFIG)
        assert np.allclose(passes["sequence"][r["ClientID"]]["event_vectors"], vectors[0, :n])
        assert np.allclose(passes["sequence"][r["ClientID"]]["pooled"], pooled[0])
        assert np.allclose(passes["client"][r["ClientID"]]["embedding"], one["fused"][0])
        assert np.allclose(passes["reconstruct"][r["ClientID"]]["reconstruction"][:n], N.reconstruct(events, length, params, Np.CONFIG)[0, :n])


def test_ablation_variants_are_tuned_at_the_same_time(spark, sf_small, monkeypatch):
    together = threading.Barrier(4, timeout=60)

    def finetune(spark, samples_base, start, work, variant):
        together.wait()
        return start, []

    monkeypatch.setattr(Np, "finetune", finetune)
    monkeypatch.setattr(Np, "pretrain", lambda spark, samples_base, start, work: (start, []))
    rows = Np.ablation_study(spark, sf_small).collect()
    assert [r["variant"] for r in rows] == ["full", "profile_only", "events_only", "no_pretraining"]
    # Without any tuning the first and the last variant are the same model.
    assert rows[0]["val_auc"] == rows[3]["val_auc"] and all(0 <= r["val_auc"] <= 1 for r in rows)
