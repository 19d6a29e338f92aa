"""Client histories as model samples.

A client's sample is built from two reductions of its rows in a split, both
keyed by ``(split, ClientID)`` and joined on that key:

* declarative aggregates over the whole history - row count, the label of
  the latest row (``max_by``) and the profile of the earliest row
  (``min_by``) - combined map-side, so a client holding a large share of all
  rows sends one partial value per task;
* the earliest ``L`` rows, chosen with ``row_number() <= L``, which Spark
  plans as a per-task group limit before the shuffle, so at most ``L`` rows
  per client per task cross the network and each collected list holds at
  most ``L`` entries.

Neither step keeps a whole history in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payhist import columns as C
from payhist.functions.expressions import md5_bucket, md5_u32, md5_uniform
from payhist.operators.features import standardized, with_stats
from payhist.operators.ordering import row_numbers
from payhist.operators.prepare import latest_label
from payhist.session import checkpoint_dir

KEY = [C.SPLIT, C.CLIENT]


def time_order(desc: bool = False) -> list[Column]:
    """Event order: time, then id (the id breaks ties in time)."""
    if desc:
        return [F.col(C.TIME).desc(), F.col(C.TRANSACTION_ID).desc()]
    return [F.col(C.TIME).asc(), F.col(C.TRANSACTION_ID).asc()]


def client_window(desc: bool = False):
    return Window.partitionBy(*KEY).orderBy(*time_order(desc))


def client_groups(rows: DataFrame, max_seq_len: int = C.MAX_SEQ_LEN) -> DataFrame:
    """One row per client and split: history length ``n`` and ``seq_len = min(n, L)``."""
    g = rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
    return g.select(*KEY, "n", F.least(F.col("n"), F.lit(max_seq_len)).cast("int").alias("seq_len"))


def first_row_profile(cols: Sequence[str]) -> Column:
    """Aggregate: the listed columns of the earliest row, gaps kept (never ignore-nulls)."""
    return F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(F.col(C.TIME), F.col(C.TRANSACTION_ID)))


def first_event_profile(rows: DataFrame, num_cols: Sequence[str] = C.PROFILE_NUMERIC,
                        cat_cols: Sequence[str] = C.PROFILE_CATEGORICAL) -> DataFrame:
    """Profile columns from each client's earliest row in the split."""
    cols = list(num_cols) + list(cat_cols)
    g = rows.groupBy(*KEY).agg(first_row_profile(cols).alias("p"))
    return g.select(*KEY, *[F.col("p")[c].alias(c) for c in cols])


def last_event_label(rows: DataFrame, label: str = C.LABEL) -> DataFrame:
    """Label of each client's latest row in the split (0 when the table has no label)."""
    if label not in rows.columns:
        return rows.select(*KEY).distinct().withColumn("label", F.lit(0))
    g = rows.groupBy(*KEY).agg(latest_label(label).alias("label"))
    return g.select(*KEY, F.col("label").cast("int"))


def event_positions(rows: DataFrame) -> DataFrame:
    """0-based position of every row within its client's history, without one task per client."""
    base = rows.select(*KEY, C.TRANSACTION_ID, C.TIME)
    ranked = row_numbers(base, KEY, time_order(), "pos")
    return ranked.select(*KEY, C.TRANSACTION_ID, F.col("pos").cast("int"))


def truncate_history(rows: DataFrame, max_seq_len: int = C.MAX_SEQ_LEN, keep: str = "first") -> DataFrame:
    """Each client's earliest (or latest) ``L`` rows with positions ``0..min(n, L)-1`` in time order.

    ``row_number() <= L`` is planned with a per-task group limit ahead of the
    shuffle; the renumbering for ``keep='last'`` runs on at most ``L`` rows
    per client.
    """
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
    rn = F.row_number().over(client_window(desc=(keep == "last")))
    kept = rows.withColumn("_rn", rn).where(F.col("_rn") <= max_seq_len)
    if keep == "first":
        return kept.withColumn("pos", (F.col("_rn") - 1).cast("int")).drop("_rn")
    kept_n = F.count(F.lit(1)).over(Window.partitionBy(*KEY))
    return kept.withColumn("pos", (kept_n - F.col("_rn")).cast("int")).drop("_rn")


def event_sequences(truncated: DataFrame, event_cols: Sequence[str], means: Column, stds: Column) -> DataFrame:
    """Per client: its kept events as standardized float vectors in time order, unpadded, and ``seq_len``.

    Only real events are carried; :func:`pad_events` appends the zero rows
    where a fixed ``L x d`` matrix is wanted.  Most histories are far shorter
    than ``L``, so stored and transferred sequences stay proportional to the
    real events.
    """
    vec = standardized(event_cols, means, stds).cast("array<float>")
    per_row = truncated.select(*KEY, F.struct(F.col("pos"), vec.alias("v")).alias("e"))
    g = per_row.groupBy(*KEY).agg(F.array_sort(F.collect_list("e")).alias("es"))
    return g.select(*KEY, F.transform("es", lambda e: e["v"]).alias("events"), F.size("es").cast("int").alias("seq_len"))


def pad_events(events: Column, seq_len: Column, n_features: int, max_seq_len: int = C.MAX_SEQ_LEN) -> Column:
    """The first ``seq_len`` event vectors followed by zero rows up to ``max_seq_len`` (zeros added after scaling)."""
    zeros = F.array_repeat(F.lit(0.0).cast("float"), n_features)
    real = F.slice(events, 1, seq_len)
    return F.concat(real, F.array_repeat(zeros, F.lit(max_seq_len) - seq_len))


def padding_mask(seq_len: Column, max_seq_len: int = C.MAX_SEQ_LEN) -> Column:
    """``L`` booleans, true at padding positions (``i >= seq_len``)."""
    return F.transform(F.sequence(F.lit(0), F.lit(max_seq_len - 1)), lambda i: i >= seq_len)


def client_profiles(rows: DataFrame, stats: DataFrame, num_cols: Sequence[str] = C.PROFILE_NUMERIC,
                    cat_cols: Sequence[str] = C.PROFILE_CATEGORICAL, buckets: int = C.HASH_BUCKETS,
                    other_stats: Sequence[str] = ()) -> DataFrame:
    """The profile part of every client's sample, from aggregates alone: ``split, ClientID, x_num, x_cat, label``.

    ``other_stats`` are columns that share the statistics table; naming them lets
    Spark run its subquery once where it is also read for them.
    """
    aggs = [first_row_profile(list(num_cols) + list(cat_cols)).alias("p")]
    has_label = C.LABEL in rows.columns
    if has_label:
        aggs.append(latest_label().alias("label"))
    summary, mean, std = with_stats(rows.groupBy(*KEY).agg(*aggs), stats, list(other_stats) + list(num_cols), "_pst")
    off = len(other_stats)
    x_num = F.array(*[
        ((F.coalesce(F.col("p")[c].cast("double"), F.lit(0.0)) - mean[off + i]) / std[off + i]) for i, c in enumerate(num_cols)
    ]).cast("array<float>")
    x_cat = F.array(*[md5_bucket(F.col("p")[c], buckets).cast("bigint") for c in cat_cols])
    label = F.col("label").cast("int") if has_label else F.lit(0)
    return summary.select(*KEY, x_num.alias("x_num"), x_cat.alias("x_cat"), label.alias("label"))


def client_samples(rows: DataFrame, event_stats: DataFrame, profile_stats: DataFrame,
                   max_seq_len: int = C.MAX_SEQ_LEN, event_cols: Sequence[str] = C.EVENT_FEATURES,
                   num_cols: Sequence[str] = C.PROFILE_NUMERIC, cat_cols: Sequence[str] = C.PROFILE_CATEGORICAL,
                   buckets: int = C.HASH_BUCKETS, keep: str = "first", padded: bool = True) -> DataFrame:
    """The model sample of every client and split.

    ``x_num``: standardized profile numerics of the earliest row (gaps filled
    with 0 first); ``x_cat``: stable buckets of its profile categories;
    ``events``/``seq_len``: padded standardized history; ``label``: latest row's
    label over the whole history, even when the sequence is truncated.
    ``*_stats`` are one-group statistics tables (fitted on train by default).
    With ``padded=False`` the events hold only the ``seq_len`` real vectors,
    the form in which samples are stored and fed to the network.
    """
    profile = client_profiles(rows, profile_stats, num_cols, cat_cols, buckets, list(event_cols) if profile_stats is event_stats else [])
    if profile_stats is event_stats:
        # Same statistics plan as the profile's, so Spark runs the subquery once.
        kept, e_mean, e_std = with_stats(truncate_history(rows, max_seq_len, keep), event_stats,
                                         list(event_cols) + list(num_cols), "_est")
        e_mean = F.slice(e_mean, 1, len(event_cols))
        e_std = F.slice(e_std, 1, len(event_cols))
    else:
        kept, e_mean, e_std = with_stats(truncate_history(rows, max_seq_len, keep), event_stats, event_cols, "_est")
    seqs = event_sequences(kept, event_cols, e_mean, e_std)
    events = pad_events(F.col("events"), F.col("seq_len"), len(event_cols), max_seq_len) if padded else F.col("events")
    return profile.join(seqs, KEY).select(*KEY, "x_num", "x_cat", events.alias("events"), "seq_len", "label")


def mask_positions(client: Column, seq_len: Column, max_seq_len: int, mask_prob: float, seed: int,
                   epoch: int | Column) -> Column:
    """``L`` booleans: position p < seq_len is picked when its MD5 draw of ``seed|epoch|client|p`` is below ``mask_prob``."""
    ep = epoch if isinstance(epoch, Column) else F.lit(epoch)
    return F.transform(
        F.sequence(F.lit(0), F.lit(max_seq_len - 1)),
        lambda i: (i < seq_len) & (md5_uniform(F.lit(seed), ep, client, i) < F.lit(float(mask_prob))),
    )


def mask_events(samples: DataFrame, mask_prob: float = 0.15, seed: int = 42, epoch: int = 0,
                max_seq_len: int = C.MAX_SEQ_LEN, n_features: int = len(C.EVENT_FEATURES)) -> DataFrame:
    """Hide picked real events (all features set to 0), keeping the originals as the target."""
    mask = mask_positions(F.col(C.CLIENT), F.col("seq_len"), max_seq_len, mask_prob, seed, epoch)
    zeros = F.array_repeat(F.lit(0.0).cast("float"), n_features)
    with_mask = samples.withColumn("mask", mask)
    masked = F.transform("events", lambda e, i: F.when(F.col("mask")[i], zeros).otherwise(e))
    return with_mask.select(C.CLIENT, masked.alias("masked"), "mask", F.col("events").alias("target"), "seq_len")


def batch_count(clients: DataFrame, batch_size: int) -> DataFrame:
    """One row, ``n_batches``: what the distinct clients fill with about ``batch_size`` in each, at least 1."""
    n = clients.select(C.CLIENT).distinct().agg(F.count(F.lit(1)).alias("n"))
    return n.select(F.greatest(F.ceil(F.col("n") / F.lit(float(batch_size))), F.lit(1)).cast("bigint").alias("n_batches"))


def batch_of(client: Column, epoch: Column, n_batches: Column, seed: int) -> Column:
    """A client's batch in an epoch: it follows from the client alone, so that no table of batches need be joined."""
    return md5_u32(F.concat_ws("|", F.lit(str(seed)), epoch.cast("string"), client)) % n_batches


def shuffled_batches(clients: DataFrame, batch_size: int = 32, seed: int = 42,
                     epochs: Sequence[int] = (0, 1)) -> DataFrame:
    """Batch of each client per epoch: MD5 of ``seed|epoch|client`` modulo ``ceil(n / batch_size)``.

    Reproducible under retries and repartitioning, with no global sort; batch
    sizes are only about ``batch_size``.
    """
    per_epoch = clients.select(C.CLIENT).distinct().withColumn(
        "epoch", F.explode(F.array(*[F.lit(int(e)) for e in epochs])))
    batch = batch_of(F.col(C.CLIENT), F.col("epoch"), batch_count(clients, batch_size).scalar(), seed)
    return per_epoch.select(C.CLIENT, F.col("epoch").cast("int"), batch.alias("batch"))


def masked_mean_pool(vectors: Column, seq_len: Column, dim: int) -> Column:
    """Element-wise mean of the first ``seq_len`` vectors; the divisor is ``max(seq_len, 1)``."""
    zeros = F.array_repeat(F.lit(0.0), dim)
    real = F.slice(vectors, 1, F.greatest(seq_len, F.lit(0)))
    total = F.aggregate(real, zeros, lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b.cast("double")))
    return F.transform(total, lambda t: t / F.greatest(seq_len, F.lit(1)).cast("double"))


def history_skew(rows: DataFrame, top: int = 10) -> DataFrame:
    """Per split: clients, rows, the largest history and the share of rows held by the largest ``top`` clients.

    Sizes the skew the client jobs must absorb.  The top clients come from
    ``row_number() <= top`` over per-client counts, planned as a per-task
    limit before the shuffle.
    """
    groups = client_groups(rows)
    totals = groups.groupBy(C.SPLIT).agg(
        F.count(F.lit(1)).alias("clients"), F.sum("n").alias("rows"), F.max("n").alias("largest_client_rows"))
    w = Window.partitionBy(C.SPLIT).orderBy(F.col("n").desc())
    top_rows = groups.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top).groupBy(C.SPLIT).agg(
        F.sum("n").alias("_top"))
    out = totals.join(top_rows, C.SPLIT)
    return out.select(
        C.SPLIT, F.col("clients").cast("bigint"), F.col("rows").cast("bigint"),
        F.col("largest_client_rows").cast("bigint"),
        (F.col("largest_client_rows") / F.col("rows")).alias("largest_share"),
        (F.col("_top") / F.col("rows")).alias(f"top{top}_share"))


def client_velocity(payments: DataFrame, hour: int = 3600, day: int = 86_400) -> DataFrame:
    """Per payment: its client's payments and spending in the last ``hour`` and ``day`` seconds, and the time since the last one.

    ``payments`` has one row for each payment: id, client, time and amount, a
    missing amount counting as 0.  Only strictly earlier seconds count.

    Payments are cut into slices by client and day, so a client's history may reach over
    several.  Only the first client of a slice has payments elsewhere that count: those of
    the day before are copied to the slice, and of earlier ones it needs the last time.
    Payments of one second are summed first, so a day has at most ``day`` rows to look back on.
    """
    spark = payments.sparkSession
    checkpoint_dir(spark)
    t = F.col(C.TIME)
    rows = payments.where(F.col(C.CLIENT).isNotNull() & t.isNotNull()).select(
        C.TRANSACTION_ID, C.CLIENT, C.TIME, F.coalesce(F.col("TransactionAmt"), F.lit(0.0)).alias("_amount"), F.floor(t / day).alias("_day"))
    # Written once: range bounds are sampled, and the slices' first and last payments must be those of these very slices.
    # Slices are smaller than later tasks, so that those of one large client spread over all tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(8 * tasks, C.CLIENT, "_day").withColumn("_slice", F.spark_partition_id()).checkpoint()
    # One row for each slice.
    slices = rows.groupBy("_slice").agg(F.min(F.struct(C.CLIENT, "_day")).alias("_first"), F.max(F.struct(C.CLIENT, C.TIME)).alias("_last"))
    slices = slices.select("_slice", "_first", F.lag("_last").over(Window.orderBy("_slice")).alias("_before")).checkpoint()
    starts = slices.select("_slice", F.col(f"_first.{C.CLIENT}").alias(C.CLIENT), (F.col("_first._day") - 1).alias("_day"))
    day_before = rows.drop("_slice").join(F.broadcast(starts), [C.CLIENT, "_day"])
    both = rows.withColumn("_own", F.lit(True)).unionByName(day_before.withColumn("_own", F.lit(False))).repartition(tasks, "_slice", C.CLIENT)
    seconds = both.groupBy("_slice", C.CLIENT, C.TIME, "_own").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_amount").alias("_amount"), F.collect_list(F.struct(C.TRANSACTION_ID)).alias("_payments"))
    history = Window.partitionBy("_slice", C.CLIENT).orderBy(C.TIME)
    sums = {}
    for name, length in (("hour", hour), ("day", day)):
        window = history.rangeBetween(-length, -1)
        sums |= {f"n_{name}": F.coalesce(F.sum("_n").over(window), F.lit(0)),
                 f"amount_{name}": F.coalesce(F.sum("_amount").over(window), F.lit(0.0))}
    latest = F.max(t).over(history.rangeBetween(Window.unboundedPreceding, -1))
    found = seconds.withColumns(sums | {"_latest": latest}).where("_own").join(F.broadcast(slices.select("_slice", "_before")), "_slice")
    elsewhere = F.when(F.col(f"_before.{C.CLIENT}") == F.col(C.CLIENT), F.col(f"_before.{C.TIME}"))
    return found.select(F.explode("_payments").alias("_payment"), *sums, (t - F.coalesce("_latest", elsewhere)).alias("since_last")).select(
        f"_payment.{C.TRANSACTION_ID}", *sums, "since_last")
