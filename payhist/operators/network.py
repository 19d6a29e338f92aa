"""Spark jobs around the client network: checkpoints, bulk embedding and scoring, training.

Weights are at most a few hundred thousand numbers (checked against the
configuration before use), so they are broadcast to executors.  Samples are
processed inside ``mapInArrow`` in chunks of clients, which bounds the
attention scores held in memory (heads x L x L per client).

Training takes one optimizer step per batch.  Synchronous steps follow one
another: a job takes many steps on small batches, while the tasks of a job on
one large batch return gradient *sums* and counts, which the driver adds and
divides once before the Adam update.  For client tables with too many batches
for that, per-epoch weight averaging trains groups of batches at the same time,
in one job per epoch (``sync="epoch"``).
"""

from __future__ import annotations

import io
import json
import pickle
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from payhist import columns as C
from payhist.network import model as N
from payhist.session import ship_package
from payhist.sources import prepared as store
from payhist.sources.literals import literal_frame

CHUNK = 64
#: Clients at once where every position is computed, few enough for the arrays to stay in a core's cache.
PADDED_CHUNK = 8
#: Optimizer steps that a group of batches takes in an epoch before weights are averaged.
GROUP_STEPS = 64
#: Synchronous steps that one job takes, and the largest batch for which a single task computes the gradient.
SERIAL_STEPS, SERIAL_ROWS = 256, 2048


# ---- checkpoints ----------------------------------------------------------------------------------

def expected_frame(spark: SparkSession, cfg: N.NetworkConfig) -> DataFrame:
    rows = [(name, list(shape)) for name, shape in cfg.shapes().items()]
    return literal_frame(spark, rows, "tensor string, expected_shape array<int>")


def checkpoint_report(weights: DataFrame, cfg: N.NetworkConfig) -> DataFrame:
    """One row per expected tensor plus one per unexpected stored tensor: ``present`` and ``shape_ok``."""
    stored = weights.select(
        F.col("tensor").alias("s_tensor"), F.col("shape").alias("s_shape"),
        F.size("values").alias("s_n"),
        F.aggregate("shape", F.lit(1).cast("bigint"), lambda a, x: a * x.cast("bigint")).alias("s_prod"))
    exp = expected_frame(weights.sparkSession, cfg)
    j = exp.join(stored, exp["tensor"] == stored["s_tensor"], "full_outer")
    shape_ok = (F.col("s_tensor").isNotNull() & F.col("expected_shape").isNotNull()
                & (F.col("s_shape") == F.col("expected_shape")) & (F.col("s_n") == F.col("s_prod")))
    return j.select(F.coalesce("tensor", "s_tensor").alias("tensor"), "expected_shape",
                    F.col("s_tensor").isNotNull().alias("present"), F.coalesce(shape_ok, F.lit(False)).alias("shape_ok"))


def load_checkpoint(weights: DataFrame, cfg: N.NetworkConfig, base: dict[str, np.ndarray] | None = None,
                    ) -> tuple[dict[str, np.ndarray], list[str]]:
    """Weights as arrays, checked against the configuration.

    A stored tensor whose shape differs from the configuration is an error.
    Tensors that are absent keep the value from ``base`` (fresh weights when
    not given) and are returned as the list of absent names.  The table is
    collected only after its names and sizes are known to match the
    configuration, so what reaches the driver is bounded by it.
    """
    report = checkpoint_report(weights, cfg).collect()
    bad = [r["tensor"] for r in report if r["present"] and r["expected_shape"] is not None and not r["shape_ok"]]
    if bad:
        raise ValueError(f"checkpoint tensors with wrong shape: {bad}")
    absent = [r["tensor"] for r in report if not r["present"]]
    params = dict(base) if base is not None else N.init_params(cfg)
    for r in weights.where(F.col("tensor").isin(list(cfg.shapes()))).collect():
        params[r["tensor"]] = np.asarray(r["values"], dtype=np.float64).reshape(cfg.shapes()[r["tensor"]])
    return params, absent


def checkpoint_frame(spark: SparkSession, params: dict[str, np.ndarray], cfg: N.NetworkConfig) -> DataFrame:
    rows = [(n, [int(x) for x in s], params[n].astype(np.float32).ravel().tolist()) for n, s in cfg.shapes().items()]
    return spark.createDataFrame(rows, "tensor string, shape array<int>, values array<float>")


def save_checkpoint(spark: SparkSession, params: dict[str, np.ndarray], cfg: N.NetworkConfig, base: str) -> str:
    """Write the weights (tensor, shape, values) and, beside them, the configuration as JSON."""
    return write_checkpoint(checkpoint_frame(spark, params, cfg), cfg, base)


def write_checkpoint(weights: DataFrame, cfg: N.NetworkConfig, base: str) -> str:
    """Write a weight table and its configuration as a new version under ``base``; returns the version's path."""
    spark = weights.sparkSession
    path = store.write_version(weights, base)
    conf = {k: (list(map(list, v)) if k == "cat_tables" else v) for k, v in cfg.__dict__.items() if k != "extra"}
    literal_frame(spark, [(json.dumps(conf),)], "config string").coalesce(1).write.mode(
        "errorifexists").json(path + "-config")
    return path


def open_checkpoint(spark: SparkSession, path: str, log: Callable[[str], None] = print,
                    ) -> tuple[dict[str, np.ndarray], N.NetworkConfig]:
    """The weights saved at ``path``, checked against the configuration stored beside them, and that configuration.

    A missing checkpoint or configuration, an unknown setting, or a tensor of
    the wrong shape is an error.  Absent tensors are reported and start fresh.
    """
    for part in (path, path + "-config"):
        if not store.path_exists(spark, part):
            raise FileNotFoundError(f"checkpoint not found: {part}")
    stored = json.loads(spark.read.schema("config string").json(path + "-config").first()["config"])
    unknown = sorted(set(stored) - set(N.NetworkConfig.__dataclass_fields__))
    if unknown:
        raise ValueError(f"checkpoint configuration with unknown settings: {unknown}")
    cfg = N.NetworkConfig(**stored | {"cat_tables": tuple(map(tuple, stored["cat_tables"]))})
    params, absent = load_checkpoint(spark.read.parquet(path), cfg)
    if absent:
        log(f"tensors absent from the checkpoint start fresh: {absent}")
    return params, cfg


# ---- Arrow helpers ----------------------------------------------------------------------------------

def _flat(col: pa.Array) -> np.ndarray:
    arr = col
    while pa.types.is_list(arr.type) or pa.types.is_large_list(arr.type) or pa.types.is_fixed_size_list(arr.type):
        arr = arr.flatten()
    return arr.to_numpy(zero_copy_only=False).astype(np.float64)


def _list_of(mat: np.ndarray) -> pa.Array:
    """(n, k) -> list<double>, or (n, L, k) -> list<list<double>>."""
    if mat.ndim == 2:
        n, k = mat.shape
        return pa.ListArray.from_arrays(pa.array(np.arange(0, n * k + 1, k, dtype=np.int32)), pa.array(mat.ravel()))
    n, L, k = mat.shape
    inner = _list_of(mat.reshape(n * L, k))
    return pa.ListArray.from_arrays(pa.array(np.arange(0, n * L + 1, L, dtype=np.int32)), inner)


def _ragged(mat: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """(n, L, k) keeping only the first ``lengths[i]`` rows of each: list<list<double>>."""
    n, L, k = mat.shape
    keep = np.arange(L)[None, :] < lengths[:, None]
    rows = mat[keep]
    inner = _list_of(rows) if len(rows) else pa.array([], type=pa.list_(pa.float64()))
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), inner)


def event_matrix(col: pa.Array, width: int, pad_to: int | None = None) -> np.ndarray:
    """list<list<float>> of event vectors -> ``(n, L, width)`` doubles, zero after each row's own events.

    Rows may hold different numbers of events (unpadded sequences) or the
    same number (padded ones).  ``L`` is ``pad_to`` when given, else the
    longest row (at least 1).
    """
    n = len(col)
    lengths = pc.list_value_length(col).to_numpy(zero_copy_only=False).astype(np.int64) if n else np.zeros(0, np.int64)
    L = pad_to if pad_to is not None else int(max(1, lengths.max())) if n else 1
    out = np.zeros((n, L, width), dtype=np.float64)
    if n and lengths.sum():
        values = _flat(col.flatten()).reshape(-1, width)
        out[np.arange(L)[None, :] < lengths[:, None]] = values
    return out


def profile_arrays(batch: pa.RecordBatch, cfg: N.NetworkConfig) -> tuple[np.ndarray, np.ndarray]:
    n, names = batch.num_rows, batch.schema.names
    return (_flat(batch.column(names.index("x_num"))).reshape(n, cfg.n_num),
            _flat(batch.column(names.index("x_cat"))).astype(np.int64).reshape(n, len(cfg.cat_tables)))


def sample_arrays(batch: pa.RecordBatch, cfg: N.NetworkConfig, events_col: str = "events", pad_to: int | None = None):
    n = batch.num_rows
    names = batch.schema.names
    x_num, x_cat = profile_arrays(batch, cfg) if "x_num" in names else (None, None)
    events = event_matrix(batch.column(names.index(events_col)), cfg.event_dim, pad_to)
    seq_len = batch.column(names.index("seq_len")).to_numpy(zero_copy_only=False).astype(np.int64)
    return x_num, x_cat, events, seq_len


def by_length(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Rows ordered by sequence length, so that chunks hold sequences of similar length."""
    lengths = batch.column(batch.schema.names.index("seq_len")).to_numpy(zero_copy_only=False)
    return batch.take(pa.array(np.argsort(lengths, kind="stable")))


def real_length(seq_len: np.ndarray) -> int:
    """Positions a chunk needs: its longest real sequence (at least 1).

    Padded keys are masked in attention and padded outputs are never pooled
    or scored, so positions past every real event cannot change any real
    output; dropping them is exact.
    """
    return int(max(1, seq_len.max())) if len(seq_len) else 1


# ---- bulk passes --------------------------------------------------------------------------------------

OUTPUTS = {
    "profile": "embedding array<double>",
    "sequence": "event_vectors array<array<double>>, pooled array<double>",
    "client": "embedding array<double>",
    "score": "logit0 double, logit1 double, score double",
    "reconstruct": "reconstruction array<array<double>>",
}


def pass_partitions(spark: SparkSession) -> int:
    """Tasks for a network pass: at least one per core of the cluster, and no fewer than the shuffle partitions."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def apply_network(samples: DataFrame, params: dict[str, np.ndarray], cfg: N.NetworkConfig, kind: str,
                  keep: Sequence[str], events_col: str = "events", chunk: int = CHUNK,
                  partitions: int | None = None) -> DataFrame:
    """Run one network pass over every sample row; keeps ``keep`` columns and adds the pass's outputs.

    Kinds: ``profile`` (profile embedding), ``sequence`` (per real event
    vectors and their masked mean), ``client`` (fused embedding), ``score``
    (two logits and the class-1 probability) and ``reconstruct`` (predicted
    features at every position).

    A pass costs far more per row than moving the row, while adaptive
    execution sizes partitions by bytes and would merge the samples into a
    few long tasks.  The rows are therefore hash-partitioned by client into
    ``partitions`` tasks (default :func:`pass_partitions`); one row per
    client means no partition can be skewed.
    """
    if kind not in OUTPUTS:
        raise ValueError(f"unknown pass {kind!r}")
    spark = samples.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(params)
    inputs = ("x_num", "x_cat") if kind == "profile" else ("x_num", "x_cat", events_col, "seq_len")
    needed = list(keep) + [c for c in inputs if c in samples.columns]
    needed = list(dict.fromkeys(needed))
    n_tasks = partitions or pass_partitions(spark)
    src = samples.select(*needed)
    src = src.repartition(n_tasks, C.CLIENT) if C.CLIENT in needed else src.repartition(n_tasks)
    keep_schema = StructType([src.schema[c] for c in keep])
    out_schema = StructType(keep_schema.fields + StructType.fromDDL(OUTPUTS[kind]).fields)
    keep_idx = [needed.index(c) for c in keep]

    if kind == "reconstruct":
        chunk = min(chunk, PADDED_CHUNK)

    def run(batches):
        P = bc.value
        for batch in batches:
            batch = batch if kind == "profile" else by_length(batch)
            for start in range(0, batch.num_rows, chunk):
                b = batch.slice(start, chunk)
                if kind == "profile":
                    prof, _ = N.encode_profile(*profile_arrays(b, cfg), P, cfg)
                    yield pa.RecordBatch.from_arrays([*(b.column(i) for i in keep_idx), _list_of(prof)],
                                                     schema=_arrow_schema(out_schema))
                    continue
                x_num, x_cat, events, seq_len = sample_arrays(
                    b, cfg, events_col, cfg.positions if kind == "reconstruct" else None)
                if kind != "reconstruct":
                    events = events[:, : real_length(seq_len)]
                cols = [b.column(i) for i in keep_idx]
                if kind == "sequence":
                    seq, pooled, _ = N.encode_events(events, seq_len, P, cfg)
                    cols += [_ragged(seq, seq_len), _list_of(pooled)]
                elif kind == "reconstruct":
                    cols.append(_list_of(N.reconstruct(events, seq_len, P, cfg)))
                else:
                    out = N.client_forward(x_num, x_cat, events, seq_len, P, cfg)
                    if kind == "client":
                        cols.append(_list_of(out["fused"]))
                    else:
                        lg = out["logits"]
                        cols += [pa.array(lg[:, 0]), pa.array(lg[:, 1]), pa.array(N.class_probability(lg))]
                yield pa.RecordBatch.from_arrays(cols, schema=_arrow_schema(out_schema))

    return src.mapInArrow(run, out_schema)


def project_events(rows: DataFrame, params: dict[str, np.ndarray], col: str, name: str) -> DataFrame:
    """Adds ``name``: the event input projection ``W e + b`` of each row's event vector ``col``."""
    W, b = params["event.input.weight"], params["event.input.bias"]
    ship_package(rows.sparkSession)
    bc = rows.sparkSession.sparkContext.broadcast((W, b))
    out_schema = StructType(rows.schema.fields + StructType.fromDDL(f"{name} array<double>").fields)

    def run(batches):
        Wb, bb = bc.value
        for batch in batches:
            e = _flat(batch.column(batch.schema.names.index(col))).reshape(batch.num_rows, Wb.shape[1])
            cols = [batch.column(i) for i in range(batch.num_columns)] + [_list_of(e @ Wb.T + bb)]
            yield pa.RecordBatch.from_arrays(cols, schema=_arrow_schema(out_schema))

    return rows.mapInArrow(run, out_schema)


def _arrow_schema(schema: StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(schema)


# ---- training -------------------------------------------------------------------------------------------

def _pack(d: dict[str, np.ndarray]) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, **d)
    return buf.getvalue()


def _unpack(b: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(b)) as z:
        return {k: z[k] for k in z.files}


GRAD_SCHEMA = "loss double, items long, grads binary"


def client_objective(cfg: N.NetworkConfig, objective: str):
    """Per-batch gradient function of the client network: ``pretrain`` or ``finetune``."""

    # Both losses read real positions only (masked real events, or the pooled
    # real events), so each chunk is cut to its longest real sequence.
    def grads(b: pa.RecordBatch, P):
        if objective == "pretrain":
            _, _, masked, seq_len = sample_arrays(b, cfg, "masked")
            _, _, target, _ = sample_arrays(b, cfg, "target")
            mask = _flat(b.column(b.schema.names.index("mask"))).astype(bool).reshape(b.num_rows, -1)
            L = real_length(seq_len)
            return N.pretrain_grads(masked[:, :L], target[:, :L], mask[:, :L], seq_len, P, cfg)
        x_num, x_cat, events, seq_len = sample_arrays(b, cfg)
        label = b.column(b.schema.names.index("label")).to_numpy(zero_copy_only=False)
        return N.finetune_grads(x_num, x_cat, events[:, : real_length(seq_len)], seq_len, label, P, cfg)

    return grads


def _add_gradient_sums(batch: pa.RecordBatch, grad_fn, P, acc: dict[str, np.ndarray]) -> tuple[float, int]:
    """Add one Arrow batch's gradient sums to ``acc`` (chunks of ``CHUNK`` clients); returns its loss sum and items."""
    if "seq_len" in batch.schema.names:
        batch = by_length(batch)
    loss, items = 0.0, 0
    for start in range(0, batch.num_rows, CHUNK):
        l, k, g = grad_fn(batch.slice(start, CHUNK), P)
        loss += l
        items += k
        for n, v in g.items():
            acc[n] = acc[n] + v if n in acc else v
    return loss, items


def _grad_task(bc, grad_fn):
    def run(batches):
        P = bc.value
        loss, items, acc = 0.0, 0, {}
        for batch in batches:
            l, k = _add_gradient_sums(batch, grad_fn, P, acc)
            loss += l
            items += k
        if items or acc:
            yield pa.RecordBatch.from_pydict({"loss": [loss], "items": [items], "grads": [_pack(acc)]})

    return run


def _adam_steps(batches, P: dict[str, np.ndarray], opt: N.Adam, grad_fn, trainable: set[str], per_item: int) -> list[tuple]:
    """Take one step of ``opt`` on ``P`` per batch of rows sorted by ``batch``; returns ``(batch, loss, items)`` of each.

    Rows of one batch may span Arrow batches and are gathered before the step.
    A batch without items has no loss and takes no step.
    """
    done: list[tuple] = []

    def step(parts: list[pa.RecordBatch], batch_id: int) -> None:
        acc: dict[str, np.ndarray] = {}
        loss, items = 0.0, 0
        for part in parts:
            l, k = _add_gradient_sums(part, grad_fn, P, acc)
            loss += l
            items += k
        if items == 0:
            done.append((batch_id, None, 0))
            return
        scale = 1.0 / (items * per_item)
        opt.step(P, {n: g * scale for n, g in acc.items() if n in trainable})
        done.append((batch_id, loss * scale, items))

    pending: list[pa.RecordBatch] = []
    current = None
    for rb in batches:
        if rb.num_rows == 0:
            continue
        b = rb.column(rb.schema.names.index("batch")).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(b[1:] != b[:-1]) + 1
        for s, e in zip(np.r_[0, cuts], np.r_[cuts, len(b)]):
            if current is not None and b[s] != current:
                step(pending, int(current))
                pending = []
            current = b[s]
            pending.append(rb.slice(int(s), int(e - s)))
    if pending:
        step(pending, int(current))
    return done


def _serial_adam_task(bc, grad_fn, trainable: set[str], per_item: int):
    """The next steps of synchronous Adam: continues from the broadcast weights and optimizer and returns both."""
    def run(batches):
        P, opt = bc.value
        P = dict(P)
        done = _adam_steps(batches, P, opt, grad_fn, trainable, per_item)
        yield pa.RecordBatch.from_pydict({"state": [pickle.dumps(({n: P[n] for n in trainable}, opt, done))]})

    return run


LOCAL_SCHEMA = "kind string, idx long, tensor string, values array<double>, weight long"
_LOCAL_ARROW = pa.schema([("kind", pa.string()), ("idx", pa.int64()), ("tensor", pa.string()),
                          ("values", pa.list_(pa.float64())), ("weight", pa.int64())])


def _local_adam_task(bc, grad_fn, trainable: set[str], per_item: int, lr: float):
    """Adam over the batches of one task, in batch order, from the broadcast weights.

    Emits one ``loss`` row per batch (``idx`` = batch, ``weight`` = items) and,
    when a step was taken, one ``param`` row per trainable tensor (``weight`` =
    items trained on).
    """
    def run(batches):
        P = {n: np.asarray(v, dtype=np.float64) for n, v in bc.value.items()}
        done = _adam_steps(batches, P, N.Adam(lr), grad_fn, trainable, per_item)
        rows = [("loss", b, None, None if loss is None else [loss], items) for b, loss, items in done]
        trained = sum(items for _, _, items in done)
        if trained:
            rows += [("param", None, n, P[n].ravel(), trained) for n in sorted(trainable)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _LOCAL_ARROW)],
                                             schema=_LOCAL_ARROW)

    return run


def _weighted_means(batches):
    """One row per tensor of the input: the mean of its ``values`` by ``weight``, and the sum of the weights."""
    total: dict[str, np.ndarray] = {}
    weights: dict[str, int] = {}
    for b in batches:
        for tensor, values, weight in zip(b.column(0).to_pylist(), b.column(1), b.column(2).to_pylist()):
            total[tensor] = total.get(tensor, 0.0) + values.values.to_numpy() * weight
            weights[tensor] = weights.get(tensor, 0) + weight
    if total:
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total)), pa.array([v / weights[n] for n, v in total.items()], pa.list_(pa.float64())),
             pa.array([weights[n] for n in total], pa.int64())], names=["tensor", "values", "weight"])


def average_weights(trained: DataFrame) -> DataFrame:
    """``tensor, values, weight``: the weighted mean of each tensor over all rows.

    Rows are averaged where they are read, so that each task sends one row per
    tensor on, however many copies of the network there are.
    """
    schema = "tensor string, values array<double>, weight long"
    parts = trained.select("tensor", "values", "weight").mapInArrow(_weighted_means, schema)
    return parts.repartition("tensor").mapInArrow(_weighted_means, schema)


def train(spark: SparkSession, epoch_table: Callable[[int], DataFrame], params: dict[str, np.ndarray],
          cfg: N.NetworkConfig, objective: str, epochs: int, lr: float, work_base: str,
          log: Callable[[str], None] = print, sync: str = "step", tasks: int | None = None,
          ) -> tuple[dict[str, np.ndarray], list[tuple[int, int, float | None]]]:
    """Minimize a client-network objective with Adam.

    ``objective`` is ``pretrain`` (masked squared error over masked
    positions x features; only event-encoder and reconstruction weights
    move) or ``finetune`` (mean cross-entropy of client labels; every weight
    but the reconstruction head moves).  ``sync`` chooses synchronous steps
    (one Spark job per batch) or per-epoch weight averaging; see
    :func:`train_adam`.
    """
    trainable = N.pretrain_params(cfg) if objective == "pretrain" else N.finetune_params(cfg)
    per_item = cfg.event_dim if objective == "pretrain" else 1
    return train_adam(spark, epoch_table, params, client_objective(cfg, objective), trainable, per_item,
                      epochs, lr, work_base, log, objective, sync=sync, tasks=tasks)


def train_adam(spark: SparkSession, epoch_table: Callable[[int], DataFrame], params: dict[str, np.ndarray],
               grad_fn, trainable: Sequence[str], per_item: int, epochs: int, lr: float, work_base: str,
               log: Callable[[str], None] = print, name: str = "train", sync: str = "step",
               tasks: int | None = None,
               ) -> tuple[dict[str, np.ndarray], list[tuple[int, int, float | None]]]:
    """Data-parallel Adam over the batches of each epoch.

    ``epoch_table(e)`` returns the rows of epoch ``e`` with a ``batch`` column;
    ``grad_fn(arrow_batch, params)`` returns (loss sum, item count, gradient
    sums).  The loss and gradients are divided by ``items x per_item``.  A
    batch with no items (e.g. nothing masked) is skipped.  Returns the
    weights and ``(epoch, batch, loss)`` per batch.

    ``sync="step"`` (the default) is synchronous Adam, exactly as
    single-process training would take its steps.  Each step needs the weights
    of the one before, so small batches gain nothing from more tasks: one job
    takes ``SERIAL_STEPS`` steps in a row and hands weights and optimizer on.
    Batches of more than ``SERIAL_ROWS`` rows take one job each, whose tasks
    sum the gradients.  Wall time grows with the number of batches.  ``sync="epoch"`` is for client tables too large
    for that: see :func:`train_adam_averaged`.
    """
    if sync == "epoch":
        return train_adam_averaged(spark, epoch_table, params, grad_fn, trainable, per_item, epochs, lr, work_base,
                                   log, name, tasks)
    if sync != "step":
        raise ValueError(f"sync must be 'step' or 'epoch', not {sync!r}")
    ship_package(spark)
    opt = N.Adam(lr)
    trainable = set(trainable)
    largest = epoch_table(0).groupBy("batch").count().agg(F.max("count")).first()[0]
    serial = (largest or 0) <= SERIAL_ROWS
    history: list[tuple[int, int, float | None]] = []
    for epoch in range(epochs):
        # One folder per job: it reads the rows of its own batches and nothing else.
        table = epoch_table(epoch).withColumn("job", F.floor(F.col("batch") / (SERIAL_STEPS if serial else 1)))
        path = store.write_version(table.repartition("job"), f"{work_base}/epoch-{epoch}", partition_by=["job"])
        written = spark.read.parquet(path)
        rows_schema = written.drop("job").schema
        found: dict[int, float | None] = {}
        for job in sorted(r["job"] for r in written.select("job").distinct().collect()):
            rows = spark.read.schema(rows_schema).parquet(f"{path}/job={job}")
            if serial:
                bc = spark.sparkContext.broadcast((params, opt))
                run = _serial_adam_task(bc, grad_fn, trainable, per_item)
                state = rows.coalesce(1).sortWithinPartitions("batch").mapInArrow(run, "state binary").first()["state"]
                tuned, opt, done = pickle.loads(state)
                params = params | tuned
                found |= {b: loss for b, loss, _ in done}
            else:
                bc = spark.sparkContext.broadcast(params)
                parts = rows.mapInArrow(_grad_task(bc, grad_fn), GRAD_SCHEMA).collect()
                found[job] = _step_on_sums(params, opt, parts, trainable, per_item)
            bc.destroy()
        history += [(epoch, b, found.get(b)) for b in range(max(found, default=-1) + 1)]
        losses = [loss for loss in found.values() if loss is not None]
        mean = float(np.mean(losses)) if losses else None
        log(f"{name} epoch {epoch}: mean batch loss {mean} over {len(losses)} batches")
    return params, history


def _step_on_sums(params: dict[str, np.ndarray], opt: N.Adam, parts: Sequence, trainable: set[str], per_item: int) -> float | None:
    """One Adam step on the gradient sums of a batch's tasks; returns its loss, or None for a batch without items."""
    items = sum(p["items"] for p in parts)
    if items == 0:
        return None
    grads: dict[str, np.ndarray] = {}
    for p in parts:
        for n, v in _unpack(p["grads"]).items():
            grads[n] = grads[n] + v if n in grads else v
    scale = 1.0 / (items * per_item)
    opt.step(params, {n: g * scale for n, g in grads.items() if n in trainable})
    return sum(p["loss"] for p in parts) * scale


def averaging_groups(epoch_rows: DataFrame, least: int = 1) -> int:
    """Groups that the batches of an epoch are trained in: from the number of batches alone, so that any cluster gives the same."""
    last = epoch_rows.agg(F.max("batch")).first()[0]
    return max(least, -(-(0 if last is None else int(last) + 1) // GROUP_STEPS))


def train_adam_averaged(spark: SparkSession, epoch_table: Callable[[int], DataFrame], params: dict[str, np.ndarray],
                        grad_fn, trainable: Sequence[str], per_item: int, epochs: int, lr: float, work_base: str,
                        log: Callable[[str], None] = print, name: str = "train", tasks: int | None = None,
                        ) -> tuple[dict[str, np.ndarray], list[tuple[int, int, float | None]]]:
    """Adam with per-epoch weight averaging: one Spark job per epoch, whatever the number of batches.

    Each epoch's rows are hash-partitioned by batch into ``tasks`` tasks
    (default: :func:`averaging_groups`, so that each takes enough steps and the
    result does not depend on the cluster) and sorted by batch within each.
    Every task starts from the broadcast weights with fresh optimizer state
    and takes one Adam step per batch it holds, in batch order.  The task
    outputs (trainable weights and per-batch losses) are written under
    ``work_base``, so a lost executor costs a retried task rather than the
    epoch, and the new weights are the average of the tasks' weights,
    weighted by the items each trained on (:func:`average_weights`).  With one task this is
    the synchronous loop; with many it trades exact synchronous steps for
    ``tasks`` times fewer sequential steps.
    """
    ship_package(spark)
    trainable = set(trainable)
    tasks = int(tasks or averaging_groups(epoch_table(0)))
    history: list[tuple[int, int, float | None]] = []
    for epoch in range(epochs):
        bc = spark.sparkContext.broadcast(params)
        rows = epoch_table(epoch).repartition(tasks, "batch").sortWithinPartitions("batch")
        local = rows.mapInArrow(_local_adam_task(bc, grad_fn, trainable, per_item, lr), LOCAL_SCHEMA)
        path = store.write_version(local, f"{work_base}/epoch-{epoch}-local")
        bc.destroy()
        out = spark.read.parquet(path)
        params = dict(params)
        for r in average_weights(out.where(F.col("kind") == "param")).collect():
            params[r["tensor"]] = np.array(r["values"], dtype=np.float64).reshape(np.shape(params[r["tensor"]]))
        # One loss row per batch, as many as the synchronous loop's history.
        steps = out.where(F.col("kind") == "loss").select("idx", F.col("values")[0].alias("loss")).orderBy("idx").collect()
        losses = []
        for r in steps:
            loss = r["loss"]
            history.append((epoch, int(r["idx"]), loss))
            if loss is not None:
                losses.append(loss)
        mean = float(np.mean(losses)) if losses else None
        log(f"{name} epoch {epoch}: mean batch loss {mean} over {len(losses)} batches, averaged over {tasks} tasks")
    return params, history
