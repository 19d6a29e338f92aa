"""Feature building for the baselines and the client samples.

Column choices follow the prepared table's schema (payment columns in stored
order, then identity columns).  Statistics are fitted on the train split by
default and broadcast to every row as a one-row scalar subquery, so
standardizing never shuffles the rows it scales.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, NumericType, StructField, StructType

from payhist import columns as C
from payhist.functions.expressions import md5_bucket
from payhist.operators.ordering import grouped_prefix_sums, row_numbers
from payhist.session import checkpoint_dir, ship_package
from payhist.sources.literals import literal_frame


def numeric_columns(schema: StructType, exclude: Sequence[str] = C.NON_FEATURES,
                    also_exclude: Sequence[str] = (C.SPLIT,)) -> list[str]:
    """Numeric columns in schema order, without the id, time, label, key and split."""
    skip = set(exclude) | set(also_exclude)
    return [f.name for f in schema.fields if isinstance(f.dataType, NumericType) and f.name not in skip]


def other_columns(schema: StructType, exclude: Sequence[str] = C.NON_FEATURES,
                  also_exclude: Sequence[str] = (C.SPLIT,)) -> list[str]:
    """Non-numeric columns in schema order, with the same exclusions."""
    skip = set(exclude) | set(also_exclude)
    return [f.name for f in schema.fields if not isinstance(f.dataType, NumericType) and f.name not in skip]


def capped_columns(schema: StructType, n_num: int = 20, n_cat: int = 5) -> tuple[list[str], list[str]]:
    """The first ``n_num`` numeric and first ``n_cat`` other columns (schema order, not importance)."""
    return numeric_columns(schema)[:n_num], other_columns(schema)[:n_cat]


def column_list_frame(spark, rows: list[tuple], ddl: str) -> DataFrame:
    """A column listing (one row per chosen column) as a DataFrame."""
    return literal_frame(spark, rows, ddl)


def feature_matrix(df: DataFrame, cols: Sequence[str], label: str = C.LABEL, fill: float = -1.0,
                   keep: Sequence[str] = (C.TRANSACTION_ID, C.SPLIT)) -> DataFrame:
    """Per row: ``features`` (the columns as doubles, gaps filled with ``fill``, unscaled) and ``label``."""
    feats = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float(fill))) for c in cols])
    return df.select(*keep, feats.alias("features"), F.col(label).cast("double").alias("label"))


def unpivot_text(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Long form ``(column_name, value)`` of text renderings of ``cols``; NULL stays NULL."""
    return df.select(*keep, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        list(keep), list(cols), "column_name", "value")


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value, count)`` over all rows, NULL counted as its own value.

    One scan; each column's values are combined map-side before the shuffle,
    so a dominant value costs one partial count per task.
    """
    return unpivot_text(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def category_vocabulary(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Integer codes by frequency: ``code`` is the rank by count descending, then value (NULL first)."""
    counts = value_counts(train, cols)
    ranked = row_numbers(counts, ["column_name"], [F.col("count").desc(), F.col("value").asc_nulls_first()],
                         "code")
    return ranked.select("column_name", "value", "count", F.col("code").cast("int"))


def encode_categories(rows: DataFrame, vocabulary: DataFrame, cols: Sequence[str],
                      keep: Sequence[str]) -> DataFrame:
    """Codes of ``cols`` per row from a fitted vocabulary, in column order, as ``codes array<int>``.

    A value not in the vocabulary (including NULL when NULL was never seen)
    gets the column's vocabulary size.
    """
    sizes = vocabulary.groupBy("column_name").agg(F.count(F.lit(1)).cast("int").alias("n_values"))
    order = {c: i for i, c in enumerate(cols)}
    idx = F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))])
    long = unpivot_text(rows, cols, keep)
    vocab = vocabulary.select(F.col("column_name").alias("v_col"), F.col("value").alias("v_val"), "code")
    coded = (
        long.join(vocab, (long["column_name"] == vocab["v_col"]) & long["value"].eqNullSafe(vocab["v_val"]), "left")
        .join(sizes, "column_name", "left")
        .select(*keep, idx[F.col("column_name")].alias("i"),
                F.coalesce(F.col("code"), F.col("n_values"), F.lit(0)).cast("int").alias("code"))
    )
    # At most len(cols) entries per row: a bounded collect.
    grouped = coded.groupBy(*keep).agg(F.array_sort(F.collect_list(F.struct("i", "code"))).alias("pairs"))
    return grouped.select(*keep, F.transform("pairs", lambda p: p["code"]).alias("codes"))


def hash_buckets(df: DataFrame, cols: Sequence[str], buckets: int = C.HASH_BUCKETS) -> DataFrame:
    """Distinct ``(column_name, value)`` with the value's stable MD5 bucket."""
    pairs = unpivot_text(df, cols).where(F.col("value").isNotNull()).distinct()
    return pairs.select("column_name", "value", md5_bucket(F.col("value"), buckets).alias("bucket"))


def _stats_aggs(cols: Sequence[str]) -> list[Column]:
    out = []
    for c in cols:
        x = F.col(c).cast("double")
        out += [F.count(x).alias(f"n__{c}"), F.avg(x).alias(f"m__{c}"), F.stddev_samp(x).alias(f"s__{c}")]
    return out


def feature_stats(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Mean and sample deviation per column, with safe fallbacks.

    ``n`` counts non-missing values; ``mean`` is 0 when there are none; ``std``
    is 1 when undefined (fewer than two values) or 0.  One aggregate over all
    columns (per group of ``by``), then one row per column.
    """
    wide = df.groupBy(*by).agg(*_stats_aggs(cols)) if by else df.agg(*_stats_aggs(cols))
    stacked = wide.select(*by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("n"), F.col(f"m__{c}").alias("m"),
                 F.col(f"s__{c}").alias("s")) for c in cols
    ])).alias("st"))
    s = F.col("st.s")
    return stacked.select(
        *by, F.col("st.column_name").alias("column_name"), F.col("st.n").cast("bigint").alias("n"),
        F.coalesce(F.col("st.m"), F.lit(0.0)).alias("mean"),
        F.when((F.col("st.n") < 2) | s.isNull() | (s == 0), F.lit(1.0)).otherwise(s).alias("std"),
    )


def stats_scalar(stats: DataFrame, cols: Sequence[str]) -> Column:
    """Means and deviations of ``cols`` (in order) from a one-group stats table, as one scalar.

    The value is ``struct<mean: array<double>, std: array<double>>`` from a single
    scalar subquery: bind it once with ``withColumn`` and read ``.mean[i]`` /
    ``.std[i]``, so the statistics are computed once and never joined.
    """
    pos = {c: i for i, c in enumerate(cols)}
    idx = F.create_map(*[x for c, i in pos.items() for x in (F.lit(c), F.lit(i))])
    packed = stats.where(F.col("column_name").isin(list(cols))).agg(
        F.array_sort(F.collect_list(F.struct(idx[F.col("column_name")].alias("i"), "mean", "std"))).alias("a"))
    return packed.select(F.struct(
        F.transform("a", lambda e: e["mean"]).alias("mean"),
        F.transform("a", lambda e: e["std"]).alias("std"))).scalar()


def with_stats(df: DataFrame, stats: DataFrame, cols: Sequence[str], name: str) -> tuple[DataFrame, Column, Column]:
    """``df`` with the statistics bound as column ``name``; returns it and the mean and deviation arrays."""
    return df.withColumn(name, stats_scalar(stats, cols)), F.col(name)["mean"], F.col(name)["std"]


def standardized(cols: Sequence[str], means: Column, stds: Column) -> Column:
    """``(coalesce(x, 0) - mean) / std`` per column, as ``array<double>``; a gap becomes ``-mean / std``."""
    return F.array(*[
        (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - means[i]) / stds[i] for i, c in enumerate(cols)
    ])


def column_stats(train: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Mean, population deviation and approximate quartiles per numeric column.

    ``percentile_approx`` merges sketches map-side; with accuracy 10000 the
    rank error is at most 0.01% of n, and the values returned are column values.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n__{c}"), F.avg(x).alias(f"m__{c}"), F.stddev_pop(x).alias(f"s__{c}"),
                 F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q__{c}")]
    wide = train.agg(*aggs)
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("n"), F.col(f"m__{c}").alias("mean"),
                 F.col(f"s__{c}").alias("std"), F.col(f"q__{c}").alias("q")) for c in cols
    ])).alias("st"))
    return stacked.select(
        F.col("st.column_name").alias("column_name"), F.col("st.n").cast("bigint").alias("n"),
        F.col("st.mean").alias("mean"), F.col("st.std").alias("std"),
        F.col("st.q")[0].alias("q25"), F.col("st.q")[1].alias("q50"), F.col("st.q")[2].alias("q75"),
    )


def feature_drift(rows: DataFrame, cols: Sequence[str], base: str = "train", others: Sequence[str] = ("val", "test"),
                  split_col: str = C.SPLIT) -> DataFrame:
    """How far each column's values in ``others`` lie from those in ``base``: shares of missing values, and ``distance``.

    ``distance`` is the greatest difference between the two cumulative
    distributions (Kolmogorov-Smirnov), exact over all values; NULL if a side has
    none.  One pass counts each distinct value by split, combined map-side, and
    the running counts are cut over tasks however many values a column has.
    """
    splits = [base, *others]
    long = rows.select(split_col, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [split_col], list(cols), "column_name", "value")
    counts = long.groupBy("column_name", "value").agg(
        *[F.count_if(F.col(split_col) == s).alias(f"n_{s}") for s in splits])
    counts = counts.withColumn("_known", F.col("value").isNotNull())
    running = grouped_prefix_sums(counts, ["column_name", "_known"], ["value"], {f"c_{s}": F.col(f"n_{s}") for s in splits})
    totals = running.groupBy("column_name").agg(
        *[F.sum(F.when(F.col("_known") == k, F.col(f"n_{s}"))).alias(f"{name}_{s}")
          for s in splits for k, name in ((True, "known"), (False, "missing"))])
    share = lambda s: (F.col(f"c_{s}") + F.col(f"n_{s}")) / F.col(f"known_{s}")
    # One row for each column: its totals are broadcast, and missing values keep a row for columns without any other.
    greatest = running.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(*[
        F.max(F.when(F.col("_known") & (F.col(f"known_{s}") > 0) & (F.col(f"known_{base}") > 0),
                     F.abs(share(s) - share(base)))).alias(f"distance_{s}") for s in others])
    names = literal_frame(rows.sparkSession, [(s, c) for s in others for c in cols], f"{split_col} string, column_name string")
    found = names.join(F.broadcast(totals), "column_name", "left").join(F.broadcast(greatest), "column_name", "left")
    of = lambda name: F.coalesce(*[F.when(F.col(split_col) == s, F.col(f"{name}_{s}")) for s in others])
    missing = lambda m, k: F.coalesce(m, F.lit(0)) / F.nullif(F.coalesce(m, F.lit(0)) + F.coalesce(k, F.lit(0)), F.lit(0))
    return found.select(split_col, "column_name", missing(F.col(f"missing_{base}"), F.col(f"known_{base}")).alias(f"missing_{base}"),
                        missing(of("missing"), of("known")).alias("missing_split"), of("distance").alias("distance"))


def _earlier_rates(texts: Sequence[str], keep: Sequence[str]):
    """Function over the rows of one slice: adds ``encoded``, for each of ``texts`` the share of hits at smaller times.

    A row with ``_only`` set stands for earlier slices: it counts for that text alone and is dropped.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("_at")
        at, only, counted, hit = (table[c].to_numpy() for c in ("_at", "_only", "_n", "_f"))
        place, shares = np.arange(len(at)), np.full((len(at), len(texts)), np.nan)
        for i, text in enumerate(texts):
            value = table[text].combine_chunks().dictionary_encode("encode").indices.to_numpy()
            order = np.argsort(value, kind="stable")
            first = np.append(True, np.diff(value[order]) != 0)
            begin = np.maximum.accumulate(np.where(first, place, 0))
            now = np.maximum.accumulate(np.where(first | np.append(True, np.diff(at[order]) != 0), place, 0))
            n, f = (np.append(0, np.cumsum(np.where((only < 0) | (only == i), x, 0)[order])) for x in (counted, hit))
            seen = n[now] - n[begin]
            shares[order, i] = np.where(seen > 0, (f[now] - f[begin]) / np.maximum(seen, 1), np.nan)
        rows = np.flatnonzero(only < 0)
        flat = shares[rows].ravel()
        ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(texts))
        encoded = pa.ListArray.from_arrays(ends, pa.array(flat, mask=np.isnan(flat)))
        return table.select(list(keep)).take(rows).append_column("encoded", encoded)

    return run


def target_encoding(rows: DataFrame, cols: Sequence[str], label: str = C.LABEL, time_col: str = C.TIME,
                    split_col: str = C.SPLIT, fit_on: str = "train", keep: Sequence[str] = (C.TRANSACTION_ID, C.SPLIT),
                    slice_rows: int = 50_000) -> DataFrame:
    """``keep..., encoded``: for each text column the share of positives among earlier ``fit_on`` rows with the same value.

    Earlier means a strictly smaller time, so no row sees its own label or one of
    the same time; NULL is a value of its own, and a value not seen before gets
    NULL.  Rows outside ``fit_on`` should all be later than it: they use its totals.
    No time may be NULL.

    Rows are cut by time into slices of about ``slice_rows``, however many share a
    value or a time.  What earlier slices hold comes from running sums over one total
    for each value and slice, and joins the slice as one more row for each value.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    fitted = F.col(split_col) == fit_on
    texts = [f"_v{i}" for i in range(len(cols))]
    # Rows outside come after all others, whatever their time.
    flat = rows.select(
        *keep, F.when(fitted, F.col(time_col)).otherwise(F.lit(2 ** 63 - 1)).alias("_at"), F.when(fitted, 1).otherwise(0).alias("_n"),
        F.when(fitted & (F.col(label).cast("int") == 1), 1).otherwise(0).alias("_f"), F.lit(-1).alias("_only"),
        *[F.col(c).cast("string").alias(v) for c, v in zip(cols, texts)]).checkpoint()
    slices = max(int(spark.conf.get("spark.sql.shuffle.partitions")), flat.count() // slice_rows)
    # Written again: range bounds are sampled, and the totals must be those of these very slices.
    flat = flat.repartitionByRange(slices, "_at", F.rand(0)).withColumn("_slice", F.spark_partition_id()).checkpoint()
    # A time at which a slice begins may reach over several slices, whose rows must not count one another: it is a step of its own.
    begins = flat.groupBy("_slice").agg(F.min("_at").alias("_begin"))
    begins = begins.withColumn("_next", F.lead("_begin").over(Window.orderBy("_slice")))
    flat = flat.join(F.broadcast(begins), "_slice").withColumns({
        "_from": F.when(F.col("_at") == F.col("_next"), F.col("_next")).otherwise(F.col("_begin"))}).withColumn(
        "_after", F.col("_at") > F.col("_from")).drop("_begin", "_next")
    step = ["_slice", "_from", "_after"]
    totals = unpivot_text(flat, texts, [*step, "_n", "_f"]).groupBy(*step, "column_name", "value").agg(
        F.sum("_n").alias("_n"), F.sum("_f").alias("_f"))
    earlier = grouped_prefix_sums(totals, ["column_name", "value"], ["_from", "_after"],
                                  {"_n0": F.col("_n"), "_f0": F.col("_f")}, peers=True).where("_n0 > 0")
    carried = earlier.select(
        *step, F.lit(-2 ** 63).alias("_at"), F.col("_n0").alias("_n"), F.col("_f0").alias("_f"),
        F.substring("column_name", 3, 9).cast("int").alias("_only"),
        *[F.when(F.col("column_name") == v, F.col("value")).alias(v) for v in texts])
    both = flat.unionByName(carried, allowMissingColumns=True).repartition(slices, "_slice")
    encoded = StructType([*flat.select(*keep).schema.fields, StructField("encoded", ArrayType(DoubleType()))])
    return both.groupBy(*step).applyInArrow(_earlier_rates(texts, keep), encoded)


def head_subset(rows: DataFrame, caps: dict[str, int], order: Sequence[str] = (C.CLIENT, C.TIME, C.TRANSACTION_ID),
                split_col: str = C.SPLIT) -> DataFrame:
    """The first ``cap`` rows of each split in ``order``, with a 1-based ``ordinal``.

    Counting rows by the first column of ``order`` tells which of its values the
    first rows come from, at most ``cap`` for each split.  Only their rows are put in
    order, across tasks, so neither the table is sorted nor do rows meet in one task.
    """
    lead = order[0]
    counts = rows.where(F.col(split_col).isin(list(caps))).groupBy(split_col, lead).agg(F.count(F.lit(1)).alias("_n"))
    cap = F.create_map(*[x for s, n in caps.items() for x in (F.lit(s), F.lit(int(n)))])[F.col(split_col)]
    earlier = grouped_prefix_sums(counts, [split_col], [lead], {"_earlier": F.col("_n")})
    leading = earlier.where(F.col("_earlier") < cap).select(split_col, lead)
    kept = rows.join(F.broadcast(leading), [split_col, lead], "left_semi")
    ranked = row_numbers(kept, [split_col], list(order), "ordinal", start=1)
    return ranked.where(F.col("ordinal") <= cap).withColumn("ordinal", F.col("ordinal").cast("int"))
