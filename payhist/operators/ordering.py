"""Ordered numbering and running sums within groups, without one task per group.

``row_number().over(Window.partitionBy(g).orderBy(o))`` sends every row of a
group to one task, and a window with no partition sends the whole table to
one task.  A client that holds a large share of all payments, or a global
ordinal, would then be processed serially.  Here instead:

1. rows are range-partitioned on ``(group, order)`` - Spark samples the keys,
   so a large group is cut across several tasks - and sorted within each task;
2. each task computes running sums within the group runs it holds (Arrow
   batches, NumPy), and separately reports the totals of the first and last
   run it holds (at most two rows per task);
3. the totals of earlier tasks become offsets through a window over that
   small report (at most ``2 x partitions`` rows, a proven bound, so it is
   broadcast), added to the rows of each task's first run.

The single pass of steps 1-2 is checkpointed, so rows and reports share one
layout even when the input's order is not deterministic.

The result equals the window function's, for every group size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from payhist.session import checkpoint_dir, ship_package
from pyspark.sql.types import BooleanType, ByteType, IntegerType, LongType, StructField, StructType

PID = "_pid"
KIND = "_kind"
FIRST = "_is_first"


def _order_exprs(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def _column_keys(batch: pa.RecordBatch, group_cols: Sequence[str]) -> list[np.ndarray]:
    return [batch.column(c).to_numpy(zero_copy_only=False).astype(object) for c in group_cols]


def _run_starts(keys: list[np.ndarray], n: int, carry_key) -> np.ndarray:
    """Boolean array: row i starts a new group run (compared with row i-1, or the carried key for row 0)."""
    new = np.zeros(n, dtype=bool)
    for k in keys:
        if n > 1:
            new[1:] |= k[1:] != k[:-1]
    new[0] = carry_key is None or tuple(k[0] for k in keys) != carry_key
    return new


def _prefix_task(group_cols: Sequence[str], value_cols: Sequence[str], out_names: Sequence[str],
                 schema: StructType, peer_cols: Sequence[str] = ()):
    """One pass over a sorted task.

    Rows of a group that are equal in ``peer_cols``, if there are any, get the sums of the first of them.

    Emits every row with the exclusive running sum of each value within its
    group run (``_kind`` 0), then at most two report rows (``_kind`` 1) with
    the group key and value totals of the first and the last run of the task.
    """
    arrow_schema = pa.schema([pa.field(f.name, to_arrow_type(f.dataType)) for f in schema.fields])
    n_in = len(schema.fields) - len(out_names) - 3

    def run(batches):
        pid = TaskContext.get().partitionId()
        carry_key = None
        carry = np.zeros(len(value_cols), dtype=np.int64)
        first = None  # (key, totals) of the task's first run, once a second run begins
        peer_key, peer_sums = None, np.zeros(len(value_cols), dtype=np.int64)
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            keys = _column_keys(batch, group_cols)
            new = _run_starts(keys, n, carry_key)
            # Index of the run start for each row; -1 continues the carried run.
            start_of = np.maximum.accumulate(np.where(new, np.arange(n), -1))
            cont = start_of < 0
            arrays = [batch.column(i) for i in range(n_in)]
            starts = np.flatnonzero(new)
            # The carried run is the task's first run and ends in this batch.
            closes_first = first is None and carry_key is not None and len(starts) > 0
            carried = carry.copy()
            totals_first_new = None
            if peer_cols:
                peers = [*keys, *_column_keys(batch, peer_cols)]
                head = np.maximum.accumulate(np.where(_run_starts(peers, n, peer_key), np.arange(n), -1))
                peer_key = tuple(k[-1] for k in peers)
            for j, v in enumerate(value_cols):
                vals = batch.column(v).to_numpy(zero_copy_only=False).astype(np.int64)
                incl = np.cumsum(vals)
                excl = incl - vals
                local = np.where(cont, excl + carry[j], excl - excl[np.maximum(start_of, 0)])
                if closes_first:
                    carried[j] += incl[starts[0] - 1] if starts[0] > 0 else 0
                elif first is None and len(starts) > 1:
                    # The task's first run begins at starts[0] and ends inside this batch.
                    if totals_first_new is None:
                        totals_first_new = np.zeros(len(value_cols), dtype=np.int64)
                    totals_first_new[j] = incl[starts[1] - 1] - excl[starts[0]]
                last_start = start_of[-1]
                carry[j] = carry[j] + incl[-1] if last_start < 0 else incl[-1] - excl[last_start]
                if peer_cols:
                    local = np.where(head < 0, peer_sums[j], local[np.maximum(head, 0)])
                    peer_sums[j] = local[-1]
                arrays.append(pa.array(local, type=pa.int64()))
            if closes_first:
                first = (carry_key, carried)
            elif totals_first_new is not None:
                first = (tuple(k[starts[0]] for k in keys), totals_first_new)
            arrays.append(pa.array(np.full(n, pid, dtype=np.int32), type=pa.int32()))
            arrays.append(pa.array(np.zeros(n, dtype=np.int8), type=pa.int8()))
            arrays.append(pa.array(np.zeros(n, dtype=bool), type=pa.bool_()))
            carry_key = tuple(k[-1] for k in keys)
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        if carry_key is None:
            return
        report = [(carry_key, carry, first is None)] if first is None else [(first[0], first[1], True),
                                                                            (carry_key, carry, False)]
        cols = {f.name: [None] * len(report) for f in schema.fields}
        for r, (key, tot, is_first) in enumerate(report):
            for i, g in enumerate(group_cols):
                cols[g][r] = key[i]
            for j, o in enumerate(out_names):
                cols[o][r] = int(tot[j])
            cols[PID][r] = pid
            cols[KIND][r] = 1
            cols[FIRST][r] = is_first
        yield pa.RecordBatch.from_pydict(cols, schema=arrow_schema)

    return run


def grouped_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    values: dict[str, Column | int],
    num_partitions: int | None = None,
    peers: bool = False,
) -> DataFrame:
    """Exclusive running sums within ordered groups, as extra bigint columns.

    ``values`` maps each output name to an integer column (or a constant, e.g.
    1 for a 0-based row number).  For each row the output is the sum of that
    value over the earlier rows of its group in ``order``; rows equal in the
    whole order take consecutive places in an arbitrary order.  With ``peers`` they
    do not count one another: all get the sum before the first of them.  They are
    one task's work then, and ``order`` must name columns.
    """
    spark = df.sparkSession
    ship_package(spark)
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    value_names = [f"_v_{i}" for i in range(len(values))]
    out_names = list(values)
    base_cols = list(df.columns)
    with_vals = df.withColumns({
        vn: (F.lit(v) if isinstance(v, int) else v).cast("bigint") for vn, v in zip(value_names, values.values())
    })
    keys = [F.col(g) for g in group_cols] + _order_exprs(order)
    # An explicit partition count: adaptive execution keeps a user-sized
    # repartition as it is, so task ids are range positions.
    ordered = with_vals.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)

    in_fields = [StructField(f.name, f.dataType, True) for f in ordered.schema.fields]
    out_schema = StructType(
        in_fields
        + [StructField(o, LongType(), True) for o in out_names]
        + [StructField(PID, IntegerType(), False), StructField(KIND, ByteType(), False),
           StructField(FIRST, BooleanType(), False)]
    )
    passed = ordered.mapInArrow(_prefix_task(group_cols, value_names, out_names, out_schema, order if peers else ()), out_schema)
    # The rows and the task reports must come from one and the same range
    # layout.  Range bounds are sampled from the input, whose order after a
    # shuffle is not fixed, so the pass is materialized once in the shared
    # checkpoint folder (this also cuts the lineage: a lost executor re-reads
    # the written pass instead of recomputing it with other bounds).
    checkpoint_dir(spark)
    passed = passed.checkpoint(eager=True)
    local = passed.where(F.col(KIND) == 0)
    report = passed.where(F.col(KIND) == 1).select(*group_cols, PID, FIRST, *out_names)
    w = Window.partitionBy(*group_cols).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = report.select(
        *[F.col(g).alias(f"_og_{g}") for g in group_cols], F.col(PID).alias("_opid"), FIRST,
        *[F.coalesce(F.sum(o).over(w), F.lit(0)).alias(f"_off_{j}") for j, o in enumerate(out_names)],
    ).where(F.col(FIRST)).drop(FIRST)
    # At most one offset row per task: the broadcast is bounded by the partition count.
    cond = [local[PID] == offsets["_opid"]] + [local[g].eqNullSafe(offsets[f"_og_{g}"]) for g in group_cols]
    joined = local.join(F.broadcast(offsets), cond, "left")
    result = [F.col(c) for c in base_cols] + [
        (F.col(o) + F.coalesce(F.col(f"_off_{j}"), F.lit(0))).alias(o) for j, o in enumerate(out_names)
    ]
    return joined.select(*result)


def row_numbers(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], name: str,
                start: int = 0, num_partitions: int | None = None) -> DataFrame:
    """Row number within ordered groups (``start``-based), distributed as in :func:`grouped_prefix_sums`."""
    out = grouped_prefix_sums(df, group_cols, order, {name: 1}, num_partitions)
    if start:
        out = out.withColumn(name, F.col(name) + F.lit(start))
    return out
