"""Preparation: join payments to identity records, key them by pseudo client, cut by time.

The raw data has no user id, so a client is approximated by nine card, address
and mail-domain attributes joined into one text key.  The time span is cut
into train, val and test at fixed fractions of the span (not of the row
count), so every train payment precedes every val payment, which precedes
every test payment.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType, StringType

from payhist import columns as C
from payhist.functions.expressions import nan_to_null, render_key_part
from payhist.session import checkpoint_dir
from payhist.sources.literals import literal_frame


def join_identity(transactions: DataFrame, identity: DataFrame, on: str = C.TRANSACTION_ID) -> DataFrame:
    """Left equi-join of payments to identity records.

    Every payment survives; a payment with k identity rows appears k times.
    NULL keys never match.  Identity columns whose names clash with payment
    columns get the suffixes ``_x`` (payment) and ``_y`` (identity).

    Both sides are hash-partitioned on the id by the join itself; the identity
    table grows with the payments, so no broadcast is forced and adaptive
    execution decides at run time (splitting skewed id partitions as needed).
    """
    clash = (set(transactions.columns) & set(identity.columns)) - {on}
    left, right = transactions, identity
    for c in sorted(clash):
        left = left.withColumnRenamed(c, f"{c}_x")
        right = right.withColumnRenamed(c, f"{c}_y")
    return left.join(right, on=on, how="left")


def fill_key_parts(df: DataFrame, key_cols: Sequence[str] = C.KEY_PARTS, unknown: str = C.UNKNOWN) -> DataFrame:
    """Fill missing key parts in place: text gets ``unknown``, numbers get -1.

    The filled values stay in the output; the column types are unchanged.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    fills = {}
    for c in key_cols:
        t = types[c]
        if isinstance(t, StringType):
            fills[c] = F.coalesce(F.col(c), F.lit(unknown))
        elif isinstance(t, (IntegralType, DoubleType, FloatType)):
            fills[c] = F.coalesce(F.col(c), F.lit(-1).cast(t))
        else:
            fills[c] = F.coalesce(F.col(c).cast("string"), F.lit(unknown))
    return df.withColumns(fills)


def add_client_key(
    df: DataFrame,
    key_cols: Sequence[str] = C.KEY_PARTS,
    sep: str = C.KEY_SEPARATOR,
    name: str = C.CLIENT,
) -> DataFrame:
    """Add the pseudo client key: the key parts' text joined by ``sep``, in order.

    Run after :func:`fill_key_parts`; ``concat_ws`` would silently skip NULLs.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [render_key_part(F.col(c), types[c]) for c in key_cols]
    return df.withColumn(name, F.concat_ws(sep, *parts))


def time_cutoffs(
    transactions: DataFrame,
    time_col: str = C.TIME,
    fractions: Sequence[float] = C.SPLIT_FRACTIONS,
) -> DataFrame:
    """One row: ``min_dt, max_dt, val_cutoff, test_cutoff``.

    ``cutoff = min + (max - min) * fraction`` in binary double arithmetic, so
    fractions are of the time span.  Computed from the payments alone: a left
    join can neither add nor remove a time.  A zero span makes both cutoffs
    equal the minimum, which puts every row in train.
    """
    t = F.col(time_col)
    span = F.col("max_dt").cast("double") - F.col("min_dt").cast("double")
    base = transactions.where(t.isNotNull()).agg(F.min(t).alias("min_dt"), F.max(t).alias("max_dt"))
    f_val, f_test = (float(x) for x in fractions)
    return base.select(
        F.col("min_dt").cast("bigint").alias("min_dt"),
        F.col("max_dt").cast("bigint").alias("max_dt"),
        (F.col("min_dt").cast("double") + span * F.lit(f_val)).alias("val_cutoff"),
        (F.col("min_dt").cast("double") + span * F.lit(f_test)).alias("test_cutoff"),
    )


def assign_split(df: DataFrame, cutoffs: DataFrame, time_col: str = C.TIME, name: str = C.SPLIT) -> DataFrame:
    """Keep rows that have a time and label them train, val or test.

    The cutoffs enter as scalar subqueries: Spark runs the one-row aggregate
    once and uses its values as constants, with no join and no shuffle of the
    labelled table.
    """
    cut = cutoffs.select(F.struct("val_cutoff", "test_cutoff")).scalar()
    t = F.col(time_col).cast("double")
    split = (F.when(t <= F.col("_cut.val_cutoff"), F.lit("train"))
             .when(t <= F.col("_cut.test_cutoff"), F.lit("val")).otherwise(F.lit("test")))
    timed = df.where(F.col(time_col).isNotNull()).withColumn("_cut", cut)
    return timed.withColumn(name, split).drop("_cut")


def prepare(transactions: DataFrame, identity: DataFrame, tasks: int | None = None) -> DataFrame:
    """Joined, key-filled, keyed and split rows: the table the preparation job writes.

    With ``tasks`` the join leaves the rows in that many parts; otherwise Spark chooses.
    """
    joined = join_identity(transactions.repartition(tasks, C.TRANSACTION_ID) if tasks else transactions, identity)
    keyed = add_client_key(fill_key_parts(joined))
    return assign_split(keyed, time_cutoffs(transactions))


def split_frame(spark: SparkSession, splits: Sequence[str] = C.SPLITS, name: str = C.SPLIT) -> DataFrame:
    """The fixed list of split names, used to report empty splits as zeros."""
    return literal_frame(spark, [(s,) for s in splits], f"{name} string")


def split_sizes(prepared: DataFrame) -> DataFrame:
    """Rows per split, with 0 for a split that holds none."""
    counts = prepared.groupBy(C.SPLIT).agg(F.count(F.lit(1)).alias("rows"))
    names = split_frame(prepared.sparkSession)
    return names.join(F.broadcast(counts), C.SPLIT, "left").select(
        C.SPLIT, F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def latest_label(label: str = C.LABEL, time_col: str = C.TIME, id_col: str = C.TRANSACTION_ID):
    """Aggregate: the label of the latest row (greatest time, then greatest id).

    ``max_by`` is a declarative aggregate, so it is combined map-side before
    the shuffle: a client that holds a large share of the rows sends one
    partial value per task, not its whole history.
    """
    return F.max_by(F.col(label), F.struct(F.col(time_col), F.col(id_col)))


def split_client_fraud_summary(prepared: DataFrame) -> DataFrame:
    """Per split: payments, fraud payments, distinct clients and clients whose latest payment is fraud."""
    per_client = prepared.groupBy(C.SPLIT, C.CLIENT).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(C.LABEL) == 1).alias("n_fraud"),
        latest_label().alias("last_label"),
    )
    per_split = per_client.groupBy(C.SPLIT).agg(
        F.sum("n").alias("transactions"),
        F.sum("n_fraud").alias("fraud_transactions"),
        F.count(F.lit(1)).alias("clients"),
        F.count_if(F.col("last_label") == 1).alias("fraud_clients"),
    )
    names = split_frame(prepared.sparkSession)
    out = names.join(F.broadcast(per_split), C.SPLIT, "left")
    return out.select(
        C.SPLIT,
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ["transactions", "fraud_transactions", "clients", "fraud_clients"]
        ],
    )


def key_collisions(keyed: DataFrame, key_cols: Sequence[str] = C.KEY_PARTS, name: str = C.CLIENT) -> DataFrame:
    """Client keys that more than one distinct tuple of filled key parts renders to.

    The key joins its parts with a separator, so a part that holds the
    separator can make two different tuples render alike and merge two
    clients.  Returns ``name, key_tuples, rows`` for every such key.  Both
    steps are aggregates combined map-side, so a dominant client costs one
    partial row per task.
    """
    per_tuple = keyed.groupBy(name, *key_cols).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_tuple.groupBy(name).agg(
        F.count(F.lit(1)).alias("key_tuples"), F.sum("_n").cast("bigint").alias("rows"))
    return per_key.where(F.col("key_tuples") >= 2).select(name, F.col("key_tuples").cast("bigint"), "rows")


def link_scattered_clients(payments: DataFrame, key_cols: Sequence[str] = C.KEY_PARTS, id_col: str = C.TRANSACTION_ID,
                           sep: str = C.KEY_SEPARATOR, unknown: str = C.UNKNOWN, name: str = "linked_id") -> DataFrame:
    """``id_col, name``: each payment's client key after gaps and spelling no longer split clients.

    Text parts are compared without A-Z case and outer spaces; empty, ``unknown``
    and -1 count as missing.  A key with missing parts becomes the fullest key
    that has all its parts, if there is exactly one; where several disagree it
    stays, since any of them may be the client.  Copies of a payment give one row.

    No two keys are compared: each distinct key is cut down to the sets of parts
    that other keys have (at most ``2 ** len(key_cols)``, in practice a few
    patterns of gaps), and equal cuts meet in an aggregate.  So a key that
    thousands of others extend costs one partial row per task.
    """
    spark = payments.sparkSession
    types = {f.name: f.dataType for f in payments.schema.fields}
    known, parts, fills = [], [], []
    for c in key_cols:
        if isinstance(types[c], StringType):
            text = F.trim(F.translate(F.col(c), ascii_uppercase, ascii_lowercase))
            known.append(~text.isin("", unknown))
            parts.append(text)
            fills.append(unknown)
        else:
            value = nan_to_null(F.col(c)) if isinstance(types[c], (DoubleType, FloatType)) else F.col(c)
            known.append(value != -1)
            parts.append(render_key_part(F.col(c), types[c]))
            fills.append("-1" if isinstance(types[c], IntegralType) else "-1.0")
    key = F.array(*[F.when(k, p).otherwise(f) for k, p, f in zip(known, parts, fills)])
    has = sum((F.when(k, 1 << i).otherwise(0) for i, k in enumerate(known)), F.lit(0))
    rows = payments.dropDuplicates([id_col]).select(id_col, key.alias("_key"), has.alias("_has"))
    checkpoint_dir(spark)
    keys = rows.select("_key", "_has").distinct().checkpoint()
    patterns = keys.agg(F.collect_set("_has").alias("_sets"))

    def cuts(of: DataFrame) -> DataFrame:
        """``_cut, _key``: every key under each smaller set of its parts that some key has."""
        smaller = of.withColumn("_sets", patterns.scalar()).withColumn("_set", F.explode(F.filter(
            "_sets", lambda s: (s.bitwiseAND(F.col("_has")) == s) & (s != F.col("_has")))))
        return smaller.select(F.array(*[
            F.when(F.col("_set").bitwiseAND(F.lit(1 << i)) != 0, F.col("_key")[i]).otherwise(F.lit(f))
            for i, f in enumerate(fills)]).alias("_cut"), "_key")

    # Keys grow with the clients and their estimated size is far too small, so they are never broadcast.
    fullest = keys.join(cuts(keys).select(F.col("_cut").alias("_key")).distinct().hint("merge"), "_key", "left_anti")
    only = cuts(fullest).groupBy("_cut").agg(F.min("_key").alias("_full"), F.max("_key").alias("_other")).where(
        "_full = _other").select(F.col("_cut").alias("_key"), "_full")
    return rows.join(only.hint("merge"), "_key", "left").select(id_col, F.concat_ws(sep, F.coalesce("_full", "_key")).alias(name))


def client_split_overlap(prepared: DataFrame) -> DataFrame:
    """How many clients occur in each combination of splits."""
    flags = prepared.groupBy(C.CLIENT).agg(
        *[F.max(F.col(C.SPLIT) == F.lit(s)).alias(f"in_{s}") for s in C.SPLITS]
    )
    return flags.groupBy("in_train", "in_val", "in_test").agg(F.count(F.lit(1)).alias("clients"))


def repeated_rows(df: DataFrame, id_col: str = C.TRANSACTION_ID) -> DataFrame:
    """One row, ``repeated_rows``: rows equal in every column to an earlier row (NaN counted as NULL).

    Exact, without shuffling whole rows: only ``(id, 64-bit hash of the row)``
    is grouped.  Rows whose pair is unique cannot equal another row; the few
    rows whose pair repeats (true copies, or a hash collision) are compared
    in full.  Every copy of a row shares its id, so a heavily repeated row
    costs one partial count per task.
    """
    cols = [F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name)
            if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name) for f in df.schema.fields]
    rows = df.select(*cols)
    keyed = rows.select(F.col(id_col).alias("_rid"), F.xxhash64(*rows.columns).alias("_rh"))
    pairs = keyed.groupBy("_rid", "_rh").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") >= 2)
    hashed = rows.withColumn("_rid", F.col(id_col)).withColumn("_rh", F.xxhash64(*rows.columns))
    p = pairs.select(F.col("_rid").alias("_pid"), F.col("_rh").alias("_ph"))
    same = hashed["_rid"].eqNullSafe(p["_pid"]) & (hashed["_rh"] == p["_ph"])
    candidates = hashed.join(p, same, "left_semi").drop("_rid", "_rh")
    in_pairs = pairs.agg(F.coalesce(F.sum("_k"), F.lit(0)).alias("n"))
    distinct_candidates = candidates.distinct().agg(F.count(F.lit(1)).alias("d"))
    return in_pairs.select((F.col("n") - distinct_candidates.scalar()).cast("bigint").alias("repeated_rows"))


def source_check(raw_transactions: DataFrame, raw_identity: DataFrame, id_col: str = C.TRANSACTION_ID,
                 time_col: str = C.TIME) -> DataFrame:
    """Input report before preparation, one ``(check_name, value)`` row per check.

    Takes the tables as stored (NaN not yet replaced) so that NaN cells can be
    counted; every other check treats NaN like the later steps do.
    """
    def nan_cells(df: DataFrame):
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
        if not cols:
            return F.lit(0).cast("bigint")
        return sum((F.count_if(F.isnan(F.col(c))) for c in cols), F.lit(0).cast("bigint"))

    tx_stats = raw_transactions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(time_col).isNull()).alias("missing_time"),
        nan_cells(raw_transactions).alias("tx_nan"),
    )
    id_nan = raw_identity.agg(nan_cells(raw_identity).alias("id_nan"))
    repeats = repeated_rows(raw_transactions, id_col)
    multi = (
        raw_identity.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.count(F.lit(1)).alias("k"))
        .agg(F.count_if(F.col("k") >= 2).alias("multi_identity_ids"))
    )
    # An anti join keeps each identity row at most once, so the ids need no distinct first.
    tx_ids = raw_transactions.select(id_col).where(F.col(id_col).isNotNull())
    orphans = raw_identity.join(tx_ids, id_col, "left_anti").agg(F.count(F.lit(1)).alias("orphan_identity_rows"))

    def check(name: str, df: DataFrame, value) -> DataFrame:
        return df.select(F.lit(name).alias("check_name"), value.cast("bigint").alias("value"))

    # One-row aggregates stacked as rows; the union shares each aggregate's
    # single exchange instead of joining the rows together.
    checks = [
        check("rows", tx_stats, F.col("rows")),
        check("repeated_rows", tx_stats, F.lit(repeats.scalar())),
        check("missing_time", tx_stats, F.col("missing_time")),
        check("nan_values", tx_stats, F.col("tx_nan") + id_nan.scalar()),
        check("multi_identity_ids", multi, F.col("multi_identity_ids")),
        check("orphan_identity_rows", orphans, F.col("orphan_identity_rows")),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out
