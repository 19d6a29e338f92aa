"""Client sequence jobs: groups, positions, truncation, padded samples, masks and batches.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame; the
``*_SQL`` constants restate exact results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payhist import columns as C
from payhist.operators import features as Fe
from payhist.operators import prepare as P
from payhist.operators import sequences as S
from payhist.plans.features import SCALED_COLUMNS
from payhist.plans.preparation import prepared_rows
from payhist.plans.sqltext import CLIENT_KEY, FILLED_PARTS, PREPARED_CTES, TX_CLEAN
from payhist.session import work_path
from payhist.sources import prepared as store
from payhist.sources import tables

MASK_PROB = 0.15
SEED = 42


def fitted_stats(rows: DataFrame, by_split: bool = False) -> tuple[DataFrame, DataFrame]:
    """Event and profile scaling statistics: fitted on train, or (``by_split``) on the rows given.

    Both come from one aggregate over the 25 columns (one pass over the rows).
    """
    fit_on = rows if by_split else rows.where(F.col(C.SPLIT) == "train")
    stats = Fe.feature_stats(fit_on, SCALED_COLUMNS)
    return stats, stats


def samples_from_rows(rows: DataFrame, max_seq_len: int = C.MAX_SEQ_LEN, by_split: bool = False,
                      padded: bool = True) -> DataFrame:
    """Client samples of prepared rows; statistics from train, or per split with ``by_split``.

    ``padded=False`` keeps only the real events of each sequence.
    """
    if not by_split:
        ev, pr = fitted_stats(rows)
        return S.client_samples(rows, ev, pr, max_seq_len, padded=padded)
    parts = []
    for s in C.SPLITS:
        part = rows.where(F.col(C.SPLIT) == s)
        ev, pr = fitted_stats(part, by_split=True)
        parts.append(S.client_samples(part, ev, pr, max_seq_len, padded=padded))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_samples(spark: SparkSession, data_dir: str, max_seq_len: int = C.MAX_SEQ_LEN,
                  by_split: bool = False, padded: bool = True) -> DataFrame:
    """Client samples straight from the raw tables (not written)."""
    return samples_from_rows(prepared_rows(spark, data_dir), max_seq_len, by_split, padded)


SAMPLE_COLUMNS = [C.SPLIT, C.CLIENT, "x_num", "x_cat", "events", "seq_len", "label"]


def write_samples(samples: DataFrame, base: str) -> str:
    """Write the sample table partitioned by split (a new current version under ``base``).

    Sequences are stored without their padding (only the ``seq_len`` real
    event vectors), so the table grows with the events, not with
    clients x ``L``; :func:`read_samples` restores the padding.
    """
    real = samples.withColumn("events", F.slice(F.col("events"), 1, F.col("seq_len")))
    return store.write_version(real, base, partition_by=[C.SPLIT])


def read_samples(spark: SparkSession, base: str, split: str | None = None, padded: bool = True,
                 max_seq_len: int = C.MAX_SEQ_LEN) -> DataFrame:
    """Read the current sample table (one split, or all); refuses input without the client key.

    With ``padded`` (the default) each sequence comes back as the full
    ``L x d`` matrix; without, only its real events are returned, which is
    what the network passes read.
    """
    df = store.read_split(spark, base, split).select(*SAMPLE_COLUMNS)
    if padded:
        events = S.pad_events(F.col("events"), F.col("seq_len"), len(C.EVENT_FEATURES), max_seq_len)
        df = df.withColumn("events", events)
    return df


def client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """History length and capped sequence length of every client and split."""
    return S.client_groups(prepared_rows(spark, data_dir))


def first_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile attributes from each client's earliest row, gaps kept."""
    return S.first_event_profile(prepared_rows(spark, data_dir))


def last_event_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud flag of each client's latest row in the split."""
    return S.last_event_label(prepared_rows(spark, data_dir))


def event_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based position of every payment in its client's history."""
    return S.event_positions(prepared_rows(spark, data_dir))


def truncate_history(spark: SparkSession, data_dir: str, max_seq_len: int = C.MAX_SEQ_LEN,
                     keep: str = "first") -> DataFrame:
    """Each client's earliest (or latest) L payments with positions."""
    kept = S.truncate_history(prepared_rows(spark, data_dir), max_seq_len, keep)
    return kept.select(*S.KEY, C.TRANSACTION_ID, "pos")


def padded_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, the padded L x 20 matrix of standardized events and its real length."""
    return build_samples(spark, data_dir).select(*S.KEY, "events", "seq_len")


def padding_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, true at every padding position of its sequence."""
    groups = S.client_groups(prepared_rows(spark, data_dir))
    return groups.select(*S.KEY, S.padding_mask(F.col("seq_len")).alias("mask"))


def client_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sample table with train statistics, write it per split and read it back."""
    base = work_path(spark, "samples")
    write_samples(build_samples(spark, data_dir, padded=False), base)
    return read_samples(spark, base)


def mask_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked train samples for epoch 0: picked real events zeroed, originals kept as targets."""
    train = build_samples(spark, data_dir).where(F.col(C.SPLIT) == "train")
    return S.mask_events(train, MASK_PROB, SEED, 0)


def shuffled_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches of about 32 train clients for epochs 0 and 1."""
    groups = S.client_groups(prepared_rows(spark, data_dir)).where(F.col(C.SPLIT) == "train")
    return S.shuffled_batches(groups, 32, SEED, (0, 1))


def masked_mean_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client and split, the mean of its real standardized event vectors."""
    samples = build_samples(spark, data_dir, padded=False)
    pooled = S.masked_mean_pool(F.col("events"), F.col("seq_len"), len(C.EVENT_FEATURES))
    return samples.select(*S.KEY, pooled.alias("pooled"))


def client_history_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: clients, rows, largest history, and the row shares of the largest and the ten largest clients."""
    return S.history_skew(prepared_rows(spark, data_dir), 10)


# ---- reference SQL -------------------------------------------------------------------------------

L = C.MAX_SEQ_LEN
_PROFILE_CAT_PREPARED = ["f_card4", "f_card6", "f_P_emaildomain"]


def _stats_cols(cols: list[str]) -> str:
    parts = []
    for c in cols:
        x = f"CAST({c} AS DOUBLE)"
        parts.append(f"coalesce(avg({x}), 0.0) AS m_{c}")
        parts.append(f"CASE WHEN count({x}) < 2 OR stddev_samp({x}) IS NULL OR stddev_samp({x}) = 0 "
                     f"THEN 1.0 ELSE stddev_samp({x}) END AS s_{c}")
    return ", ".join(parts)


def _scaled(cols: list[str], src: str = "") -> list[str]:
    return [f"(coalesce(CAST({src}{c} AS DOUBLE), 0.0) - st.m_{c}) / st.s_{c}" for c in cols]


_ZEROS = "[" + ", ".join(["0.0"] * len(C.EVENT_FEATURES)) + "]::FLOAT[]"

SAMPLE_CTES = f"""{PREPARED_CTES},
st AS (SELECT {_stats_cols(SCALED_COLUMNS)} FROM prepared WHERE split = 'train'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY split, ClientID ORDER BY TransactionDT, TransactionID) - 1 AS pos
  FROM prepared),
seqs AS (
  SELECT split, ClientID, count(*) AS n,
         list(CAST([{", ".join(_scaled(C.EVENT_FEATURES))}] AS FLOAT[]) ORDER BY pos) FILTER (WHERE pos < {L}) AS es,
         [{", ".join(f"sum(CAST(CAST({e} AS FLOAT) AS DOUBLE)) FILTER (WHERE pos < {L})" for e in _scaled(C.EVENT_FEATURES))}] AS sums,
         arg_max(isFraud, struct_pack(t := TransactionDT, i := TransactionID)) AS label,
         arg_min(struct_pack({", ".join(f"{c} := {c}" for c in C.PROFILE_NUMERIC + _PROFILE_CAT_PREPARED)}),
                 struct_pack(t := TransactionDT, i := TransactionID)) AS p
  FROM ranked, st GROUP BY split, ClientID),
samples AS (
  SELECT split, ClientID,
         CAST([{", ".join(_scaled(C.PROFILE_NUMERIC, "p."))}] AS FLOAT[]) AS x_num,
         [{", ".join(f"CAST(CAST('0x' || substr(md5(p.{c}), 1, 8) AS BIGINT) % 100 AS BIGINT)" for c in _PROFILE_CAT_PREPARED)}] AS x_cat,
         list_resize(es, {L}, {_ZEROS}) AS events,
         CAST(least(n, {L}) AS INTEGER) AS seq_len,
         CAST(label AS INTEGER) AS label, n, sums
  FROM seqs, st)
"""

CLIENT_GROUPS_SQL = f"""
WITH {PREPARED_CTES}
SELECT split, ClientID, CAST(count(*) AS BIGINT) AS n, CAST(least(count(*), {L}) AS INTEGER) AS seq_len
FROM prepared GROUP BY split, ClientID
"""

FIRST_EVENT_PROFILE_SQL = f"""
WITH {PREPARED_CTES},
f AS (SELECT split, ClientID,
             arg_min(struct_pack({", ".join(f"{c} := {c}" for c in C.PROFILE_NUMERIC + _PROFILE_CAT_PREPARED)}),
                     struct_pack(t := TransactionDT, i := TransactionID)) AS p
      FROM prepared GROUP BY split, ClientID)
SELECT split, ClientID, {", ".join(f"p.{c} AS {c}" for c in C.PROFILE_NUMERIC)},
       p.f_card4 AS card4, p.f_card6 AS card6, p.f_P_emaildomain AS P_emaildomain
FROM f
"""

LAST_EVENT_LABEL_SQL = f"""
WITH {PREPARED_CTES}
SELECT split, ClientID, CAST(arg_max(isFraud, struct_pack(t := TransactionDT, i := TransactionID)) AS INTEGER) AS label
FROM prepared GROUP BY split, ClientID
"""

EVENT_POSITIONS_SQL = f"""
WITH {PREPARED_CTES}
SELECT split, ClientID, TransactionID,
       CAST(row_number() OVER (PARTITION BY split, ClientID ORDER BY TransactionDT, TransactionID) - 1 AS INTEGER) AS pos
FROM prepared
"""

TRUNCATE_HISTORY_SQL = f"""
SELECT * FROM ({EVENT_POSITIONS_SQL}) AS x WHERE pos < {L}
"""

PADDED_SEQUENCES_SQL = f"""
WITH {SAMPLE_CTES}
SELECT split, ClientID, events, seq_len FROM samples
"""

PADDING_MASK_SQL = f"""
WITH {SAMPLE_CTES}
SELECT split, ClientID, list_transform(range({L}), lambda i: i >= seq_len) AS mask FROM samples
"""

CLIENT_SAMPLES_SQL = f"""
WITH {SAMPLE_CTES}
SELECT split, ClientID, x_num, x_cat, events, seq_len, label FROM samples
"""

MASK_EVENTS_SQL = f"""
WITH {SAMPLE_CTES},
m AS (
  SELECT ClientID, events, seq_len,
         list_transform(range({L}), lambda i: i < seq_len AND
           CAST(CAST('0x' || substr(md5('{SEED}|0|' || ClientID || '|' || CAST(i AS VARCHAR)), 1, 8) AS BIGINT) AS DOUBLE)
           / 4294967296.0 < {MASK_PROB}) AS mask
  FROM samples WHERE split = 'train')
SELECT ClientID, list_transform(events, lambda e, i: CASE WHEN mask[i] THEN {_ZEROS} ELSE e END) AS masked,
       mask, events AS target, seq_len
FROM m
"""

SHUFFLED_BATCHES_SQL = f"""
WITH {PREPARED_CTES},
c AS (SELECT DISTINCT ClientID FROM prepared WHERE split = 'train'),
k AS (SELECT greatest(CAST(ceil(count(*) / 32.0) AS BIGINT), 1) AS nb FROM c),
e AS (SELECT * FROM (VALUES (0), (1)) AS v(epoch))
SELECT ClientID, CAST(epoch AS INTEGER) AS epoch,
       CAST('0x' || substr(md5('{SEED}|' || CAST(epoch AS VARCHAR) || '|' || ClientID), 1, 8) AS BIGINT) % nb AS batch
FROM c, k, e
"""

MASKED_MEAN_POOL_SQL = f"""
WITH {SAMPLE_CTES}
SELECT split, ClientID, list_transform(sums, lambda s: s / greatest(seq_len, 1)) AS pooled FROM samples
"""

CLIENT_HISTORY_SKEW_SQL = f"""
WITH {PREPARED_CTES},
g AS (SELECT split, ClientID, count(*) AS n FROM prepared GROUP BY split, ClientID),
r AS (SELECT *, row_number() OVER (PARTITION BY split ORDER BY n DESC) AS k FROM g)
SELECT split, CAST(count(*) AS BIGINT) AS clients, CAST(sum(n) AS BIGINT) AS rows,
       CAST(max(n) AS BIGINT) AS largest_client_rows, max(n) / sum(n) AS largest_share,
       sum(n) FILTER (WHERE k <= 10) / sum(n) AS top10_share
FROM r GROUP BY split
"""


def client_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment: how often and how much its client paid in the hour and the day before, over the whole time span."""
    timed = tables.transactions(spark, data_dir).where(F.col(C.TIME).isNotNull()).dropDuplicates([C.TRANSACTION_ID])
    return S.client_velocity(P.add_client_key(P.fill_key_parts(timed)).select(C.TRANSACTION_ID, C.CLIENT, C.TIME, "TransactionAmt"))


CLIENT_VELOCITY_SQL = f"""
WITH tx AS ({TX_CLEAN}), f AS (SELECT *, {FILLED_PARTS} FROM tx),
p AS (SELECT DISTINCT TransactionID, {CLIENT_KEY} AS ClientID, TransactionDT, coalesce(TransactionAmt, 0) AS amount
      FROM f WHERE TransactionDT IS NOT NULL)
SELECT TransactionID, CAST(count(*) OVER hour AS BIGINT) AS n_hour, coalesce(sum(amount) OVER hour, 0) AS amount_hour,
       CAST(count(*) OVER day AS BIGINT) AS n_day, coalesce(sum(amount) OVER day, 0) AS amount_day,
       TransactionDT - max(TransactionDT) OVER earlier AS since_last
FROM p
WINDOW hour AS (PARTITION BY ClientID ORDER BY TransactionDT RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING),
       day AS (PARTITION BY ClientID ORDER BY TransactionDT RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING),
       earlier AS (PARTITION BY ClientID ORDER BY TransactionDT RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
