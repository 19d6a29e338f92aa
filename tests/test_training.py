"""Training jobs on the smallest tables: the laws of pretraining and data-parallel gradients."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from payhist.network import model as N
from payhist.operators import network as Net
from payhist.operators import sequences as S
from payhist.plans import network as Np
from payhist.plans.sequences import build_samples, read_samples, write_samples


@pytest.fixture(scope="module")
def samples_base(spark, sf_small):
    base = os.path.join(tempfile.mkdtemp(prefix="payhist-samples-"), "samples")
    write_samples(build_samples(spark, sf_small), base)
    return base


def test_pretraining_moves_only_event_weights(spark, sf_small, samples_base):
    start = Np._stored_params(spark, sf_small)
    work = tempfile.mkdtemp(prefix="payhist-pretrain-")
    params, history = Np.pretrain(spark, samples_base, start, work)
    for name in start:
        if name.startswith(("profile.", "fusion.", "classifier.")):
            assert np.array_equal(params[name], start[name]), name
        assert np.all(np.isfinite(params[name]))
    assert any(not np.array_equal(params[n], start[n]) for n in N.pretrain_params(Np.CONFIG))
    assert {e for e, _, _ in history} == {0, 1}
    assert all(loss is None or np.isfinite(loss) for _, _, loss in history)


def test_missing_samples_are_an_error(spark):
    with pytest.raises(FileNotFoundError):
        read_samples(spark, os.path.join(tempfile.mkdtemp(), "none"), "train")


def test_batch_gradient_equals_direct_computation(spark, sf_small, samples_base):
    params = Np._stored_params(spark, sf_small)
    train = read_samples(spark, samples_base, "train").orderBy("ClientID").limit(20).repartition(3)
    rows = train.collect()
    bc = spark.sparkContext.broadcast(params)
    parts = train.mapInArrow(Net._grad_task(bc, Net.client_objective(Np.CONFIG, "finetune")), Net.GRAD_SCHEMA).collect()
    total = {}
    for p in parts:
        for n, v in Net._unpack(p["grads"]).items():
            total[n] = total[n] + v if n in total else v
    x_num = np.array([r["x_num"] for r in rows], dtype=np.float64)
    x_cat = np.array([r["x_cat"] for r in rows])
    ev = np.array([r["events"] for r in rows], dtype=np.float64)
    sl = np.array([r["seq_len"] for r in rows])
    lab = np.array([r["label"] for r in rows])
    loss, n, want = N.finetune_grads(x_num, x_cat, ev, sl, lab, params, Np.CONFIG)
    assert sum(p["items"] for p in parts) == n == 20
    assert sum(p["loss"] for p in parts) == pytest.approx(loss)
    for name, g in want.items():
        assert np.allclose(total[name], g, atol=1e-9), name


def test_batches_cover_every_client_once(spark, samples_base):
    train = read_samples(spark, samples_base, "train")
    b = S.shuffled_batches(train, 32, 42, (0, 1))
    assert b.count() == 2 * train.count()
    assert b.groupBy("ClientID", "epoch").count().where(F.col("count") > 1).count() == 0


def test_stored_samples_hold_real_events_only(spark, sf_small, samples_base):
    from payhist.sources import prepared as store
    stored = spark.read.parquet(store.current_version(spark, samples_base))
    assert stored.count() > 0 and stored.where(F.size("events") != F.col("seq_len")).count() == 0
    back = read_samples(spark, samples_base)
    built = build_samples(spark, sf_small).select(*back.columns)
    assert back.exceptAll(built).count() == 0 and built.exceptAll(back).count() == 0


def test_batch_size_sets_the_steps(spark, sf_small, samples_base):
    start = Np._stored_params(spark, sf_small)
    _, history = Np.finetune(spark, samples_base, start, tempfile.mkdtemp(prefix="payhist-finetune-"), epochs=1,
                             batch_size=10**6)
    assert [(e, b) for e, b, _ in history] == [(0, 0)]


def test_epoch_averaging_with_one_task_is_synchronous_adam(spark, sf_small, samples_base):
    start = Np._stored_params(spark, sf_small)
    step, step_hist = Np.finetune(spark, samples_base, start, tempfile.mkdtemp(prefix="payhist-finetune-"), epochs=1,
                                  sync="step")
    avg, avg_hist = Np.finetune(spark, samples_base, start, tempfile.mkdtemp(prefix="payhist-finetune-"), epochs=1,
                                sync="epoch", tasks=1)
    want = {b: loss for _, b, loss in step_hist if loss is not None}
    got = {b: loss for _, b, loss in avg_hist if loss is not None}
    assert len(want) > 1 and sorted(got) == sorted(want)
    assert np.allclose([got[b] for b in sorted(got)], [want[b] for b in sorted(want)], rtol=1e-9, atol=1e-12)
    for name in start:
        assert np.allclose(avg[name], step[name], rtol=1e-6, atol=1e-9), name


def test_epoch_averaging_over_tasks_trains_each_batch_once(spark, sf_small, samples_base):
    start = Np._stored_params(spark, sf_small)
    params, history = Np.finetune(spark, samples_base, start, tempfile.mkdtemp(prefix="payhist-finetune-"), epochs=1,
                                  sync="epoch", tasks=3)
    trainable = set(N.finetune_params(Np.CONFIG))
    for name in start:
        assert np.all(np.isfinite(params[name])), name
        if name not in trainable:
            assert np.array_equal(params[name], start[name]), name
    assert any(not np.array_equal(params[n], start[n]) for n in trainable)
    batches = [b for _, b, _ in history]
    assert len(batches) == len(set(batches)) > 1
    assert all(loss is not None and np.isfinite(loss) for _, _, loss in history)
    with pytest.raises(ValueError):
        Np.finetune(spark, samples_base, start, tempfile.mkdtemp(prefix="payhist-finetune-"), epochs=1, sync="never")


def test_epoch_averaged_pretraining_with_one_task_is_synchronous_adam(spark, sf_small, samples_base):
    start = Np._stored_params(spark, sf_small)
    step, step_hist = Np.pretrain(spark, samples_base, start, tempfile.mkdtemp(prefix="payhist-pretrain-"), epochs=1, sync="step")
    avg, avg_hist = Np.pretrain(spark, samples_base, start, tempfile.mkdtemp(prefix="payhist-pretrain-"), epochs=1,
                                sync="epoch", tasks=1)
    want = {b: loss for _, b, loss in step_hist if loss is not None}
    got = {b: loss for _, b, loss in avg_hist if loss is not None}
    assert len(want) > 1 and sorted(got) == sorted(want)
    assert np.allclose([got[b] for b in sorted(got)], [want[b] for b in sorted(want)], rtol=1e-9, atol=1e-12)
    for name in start:
        assert np.allclose(avg[name], step[name], rtol=1e-6, atol=1e-9), name
        if name.startswith(("profile.", "fusion.", "classifier.")):
            assert np.array_equal(avg[name], start[name]), name


def test_synchronous_steps_share_jobs(spark, sf_small, samples_base, monkeypatch):
    start = Np._stored_params(spark, sf_small)
    sc = spark.sparkContext

    def run(group):
        sc.setJobGroup(group, group)
        try:
            params, history = Np.finetune(spark, samples_base, start, tempfile.mkdtemp(prefix="payhist-finetune-"), epochs=2,
                                          batch_size=2, sync="step")
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return params, history, len(sc.statusTracker().getJobIdsForGroup(group))

    params, history, jobs = run("many-steps-a-job")
    assert jobs < len(history)
    # Weights and optimizer are handed on from job to job.
    monkeypatch.setattr(Net, "SERIAL_STEPS", 20)
    handed, same, _ = run("few-steps-a-job")
    assert [h[:2] for h in same] == [h[:2] for h in history]
    for name in start:
        assert np.allclose(handed[name], params[name], rtol=1e-6, atol=1e-9), name


def test_weights_are_averaged_by_items(spark):
    rows = [("a", [1.0, 2.0], 1), ("a", [4.0, 8.0], 2), ("b", [5.0], 3)]
    trained = spark.createDataFrame(rows, "tensor string, values array<double>, weight long").repartition(3)
    got = {r["tensor"]: (r["values"], r["weight"]) for r in Net.average_weights(trained).collect()}
    assert got == {"a": ([3.0, 6.0], 3), "b": ([5.0], 3)}
