"""Feature jobs: column choices, feature matrices, vocabularies, statistics and scaling.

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
from payhist.plans.preparation import prepared_rows
from payhist.plans.sqltext import FILLED_PARTS, PREPARED_CTES, TX_CLEAN
from payhist.sources import tables

# Caps of the neural baselines' row subsets, per split.
HEAD_CAPS = {"train": 10000, "val": 2000, "test": 2000}
# Profile and event columns that get scaling statistics.
SCALED_COLUMNS = C.EVENT_FEATURES + C.PROFILE_NUMERIC


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_rows(spark, data_dir).where(F.col(C.SPLIT) == "train")


def numeric_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric columns the per-payment baselines use, in schema order."""
    cols = Fe.numeric_columns(prepared_rows(spark, data_dir).schema)
    return Fe.column_list_frame(spark, [(i + 1, c) for i, c in enumerate(cols)], "position int, column_name string")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per joined, timed payment: the numeric features (gaps -1, unscaled) and the label."""
    rows = prepared_rows(spark, data_dir)
    return Fe.feature_matrix(rows, Fe.numeric_columns(rows.schema)).select(
        C.TRANSACTION_ID, C.SPLIT, "features", "label")


def capped_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 numeric and first 5 other columns, then the label."""
    num, cat = Fe.capped_columns(prepared_rows(spark, data_dir).schema)
    rows = [(i + 1, c, "numerical") for i, c in enumerate(num)]
    rows += [(len(num) + i + 1, c, "categorical") for i, c in enumerate(cat)]
    rows.append((len(rows) + 1, C.LABEL, "label"))
    return Fe.column_list_frame(spark, rows, "position int, column_name string, kind string")


def _cat_columns(spark: SparkSession, data_dir: str) -> list[str]:
    return Fe.capped_columns(prepared_rows(spark, data_dir).schema)[1]


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ranked integer codes of the categorical baseline columns, fitted on train."""
    return Fe.category_vocabulary(train_rows(spark, data_dir), _cat_columns(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts of the categorical baseline columns and the label on train."""
    cols = _cat_columns(spark, data_dir) + [C.LABEL]
    return Fe.value_counts(train_rows(spark, data_dir), cols).select("column_name", "value", "count")


def head_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """First rows of each split in client-then-time order (10,000 train, 2,000 val, 2,000 test)."""
    rows = prepared_rows(spark, data_dir)
    return Fe.head_subset(rows, HEAD_CAPS).select(C.SPLIT, "ordinal", C.TRANSACTION_ID, C.CLIENT, C.TIME)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the categorical columns for every head-subset row, with the train vocabulary."""
    rows = prepared_rows(spark, data_dir)
    cats = Fe.capped_columns(rows.schema)[1]
    vocab = Fe.category_vocabulary(rows.where(F.col(C.SPLIT) == "train"), cats)
    head = Fe.head_subset(rows, HEAD_CAPS)
    keep = [C.SPLIT, "ordinal", C.TRANSACTION_ID, C.LABEL]
    coded = Fe.encode_categories(head, vocab, cats, keep)
    return coded.select(C.SPLIT, "ordinal", C.TRANSACTION_ID, "codes", F.col(C.LABEL).cast("int").alias("label"))


def hash_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable bucket (0..99) of every filled profile category value."""
    filled = P.fill_key_parts(tables.transactions(spark, data_dir))
    return Fe.hash_buckets(filled, C.PROFILE_CATEGORICAL)


def feature_stats(spark: SparkSession, data_dir: str, by_split: bool = False) -> DataFrame:
    """Scaling statistics of the 20 event and 5 profile numerics, fitted on train (or per split)."""
    rows = prepared_rows(spark, data_dir)
    if by_split:
        return Fe.feature_stats(rows, SCALED_COLUMNS, by=[C.SPLIT])
    stats = Fe.feature_stats(rows.where(F.col(C.SPLIT) == "train"), SCALED_COLUMNS)
    return stats.select(F.lit("train").alias(C.SPLIT), "column_name", "n", "mean", "std")


def feature_stats_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaling statistics fitted on each split separately."""
    return feature_stats(spark, data_dir, by_split=True)


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population deviation and approximate quartiles of the 20 numeric baseline columns on train."""
    rows = prepared_rows(spark, data_dir)
    num = Fe.capped_columns(rows.schema)[0]
    return Fe.column_stats(rows.where(F.col(C.SPLIT) == "train"), num)


def standardize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per joined, timed payment: the 20 event features standardized with train statistics."""
    rows = prepared_rows(spark, data_dir)
    stats = Fe.feature_stats(rows.where(F.col(C.SPLIT) == "train"), C.EVENT_FEATURES)
    bound, mean, std = Fe.with_stats(rows, stats, C.EVENT_FEATURES, "_st")
    return bound.select(C.TRANSACTION_ID, C.SPLIT, Fe.standardized(C.EVENT_FEATURES, mean, std).alias("values"))


def standardize_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client and split: the earliest row's five profile numerics, standardized with train statistics."""
    rows = prepared_rows(spark, data_dir)
    stats = Fe.feature_stats(rows.where(F.col(C.SPLIT) == "train"), C.PROFILE_NUMERIC)
    prof, mean, std = Fe.with_stats(S.first_event_profile(rows, C.PROFILE_NUMERIC, []), stats, C.PROFILE_NUMERIC, "_st")
    return prof.select(*S.KEY, Fe.standardized(C.PROFILE_NUMERIC, mean, std).alias("x_num"))


# ---- reference SQL -------------------------------------------------------------------------------

NUMERIC_FEATURES = (["TransactionAmt", "card1", "card2", "card3", "card5", "addr1", "addr2", "dist1"]
                    + [f"C{i}" for i in range(1, 15)] + [f"D{i}" for i in range(1, 5)]
                    + [f"V{i}" for i in range(1, 25)] + ["id_01", "id_02", "id_05"])
CATEGORICAL_FEATURES = ["ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain"]
# In the prepared table the key parts are the filled values.
_PREP_COL = {c: f"f_{c}" for c in ["card1", "card2", "card3", "card4", "card5", "card6", "addr1", "addr2",
                                    "P_emaildomain"]}


def _pc(c: str) -> str:
    return _PREP_COL.get(c, c)


FEATURE_MATRIX_SQL = f"""
WITH {PREPARED_CTES}
SELECT TransactionID, split,
       [{", ".join(f"coalesce(CAST({_pc(c)} AS DOUBLE), -1.0)" for c in NUMERIC_FEATURES)}] AS features,
       CAST(isFraud AS DOUBLE) AS label
FROM prepared
"""


def _unpivot(cols: list[str], where: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({_pc(c)} AS VARCHAR) AS value FROM prepared WHERE {where}" for c in cols)


CATEGORY_COUNTS_SQL = f"""
WITH {PREPARED_CTES},
long AS ({_unpivot(CATEGORICAL_FEATURES + ["isFraud"], "split = 'train'")})
SELECT column_name, value, CAST(count(*) AS BIGINT) AS count FROM long GROUP BY column_name, value
"""

CATEGORY_VOCABULARY_SQL = f"""
WITH {PREPARED_CTES},
long AS ({_unpivot(CATEGORICAL_FEATURES, "split = 'train'")}),
counts AS (SELECT column_name, value, count(*) AS n FROM long GROUP BY column_name, value)
SELECT column_name, value, CAST(n AS BIGINT) AS count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS FIRST) - 1 AS INTEGER) AS code
FROM counts
"""

HEAD_SUBSET_SQL = f"""
WITH {PREPARED_CTES},
ranked AS (
  SELECT split, CAST(row_number() OVER (PARTITION BY split ORDER BY ClientID, TransactionDT, TransactionID) AS INTEGER) AS ordinal,
         TransactionID, ClientID, TransactionDT
  FROM prepared)
SELECT * FROM ranked
WHERE (split = 'train' AND ordinal <= {HEAD_CAPS["train"]}) OR (split = 'val' AND ordinal <= {HEAD_CAPS["val"]})
   OR (split = 'test' AND ordinal <= {HEAD_CAPS["test"]})
"""

ENCODE_CATEGORIES_SQL = f"""
WITH {PREPARED_CTES},
long AS ({_unpivot(CATEGORICAL_FEATURES, "split = 'train'")}),
counts AS (SELECT column_name, value, count(*) AS n FROM long GROUP BY column_name, value),
vocab AS (SELECT column_name, value,
                 row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS FIRST) - 1 AS code
          FROM counts),
sizes AS (SELECT column_name, count(*) AS k FROM vocab GROUP BY column_name),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY split ORDER BY ClientID, TransactionDT, TransactionID) AS ordinal
  FROM prepared),
head AS (SELECT * FROM ranked
         WHERE (split = 'train' AND ordinal <= {HEAD_CAPS["train"]}) OR (split = 'val' AND ordinal <= {HEAD_CAPS["val"]})
            OR (split = 'test' AND ordinal <= {HEAD_CAPS["test"]})),
hl AS ({" UNION ALL ".join(
    f"SELECT split, ordinal, TransactionID, isFraud, {i} AS i, '{c}' AS column_name, CAST({_pc(c)} AS VARCHAR) AS value FROM head"
    for i, c in enumerate(CATEGORICAL_FEATURES))}),
coded AS (
  SELECT hl.split, hl.ordinal, hl.TransactionID, hl.isFraud, hl.i, coalesce(vocab.code, sizes.k) AS code
  FROM hl LEFT JOIN vocab ON hl.column_name = vocab.column_name AND hl.value IS NOT DISTINCT FROM vocab.value
          LEFT JOIN sizes ON hl.column_name = sizes.column_name)
SELECT split, CAST(ordinal AS INTEGER) AS ordinal, TransactionID, list(CAST(code AS INTEGER) ORDER BY i) AS codes,
       CAST(isFraud AS INTEGER) AS label
FROM coded GROUP BY split, ordinal, TransactionID, isFraud
"""

HASH_BUCKET_SQL = f"""
WITH tx AS ({TX_CLEAN}), f AS (SELECT {FILLED_PARTS} FROM tx),
long AS (SELECT 'card4' AS column_name, f_card4 AS value FROM f UNION SELECT 'card6', f_card6 FROM f
         UNION SELECT 'P_emaildomain', f_P_emaildomain FROM f)
SELECT column_name, value, CAST(CAST('0x' || substr(md5(value), 1, 8) AS BIGINT) % 100 AS INTEGER) AS bucket FROM long
"""


def _stats_select(c: str, split_expr: str, where: str, group: str = "") -> str:
    x = f"CAST({c} AS DOUBLE)"
    return (f"SELECT {split_expr} AS split, '{c}' AS column_name, CAST(count({x}) AS BIGINT) AS n, "
            f"coalesce(avg({x}), 0.0) AS mean, CASE WHEN count({x}) < 2 OR stddev_samp({x}) IS NULL "
            f"OR stddev_samp({x}) = 0 THEN 1.0 ELSE stddev_samp({x}) END AS std FROM prepared WHERE {where} {group}")


FEATURE_STATS_SQL = f"""
WITH {PREPARED_CTES}
{" UNION ALL ".join(_stats_select(c, "'train'", "split = 'train'") for c in SCALED_COLUMNS)}
"""

FEATURE_STATS_BY_SPLIT_SQL = f"""
WITH {PREPARED_CTES}
{" UNION ALL ".join(_stats_select(c, "split", "TRUE", "GROUP BY split") for c in SCALED_COLUMNS)}
"""


def _scaled_list(cols: list[str], src: str) -> str:
    return "[" + ", ".join(
        f"(coalesce(CAST({src}{c} AS DOUBLE), 0.0) - st.m_{c}) / st.s_{c}" for c in cols) + "]"


def _train_stats_cte(cols: list[str]) -> str:
    parts = []
    for c in cols:
        x = f"CAST({c} AS DOUBLE)"
        parts.append(f"coalesce(avg({x}), 0.0) AS m_{c}")
        parts.append(f"CASE WHEN count({x}) < 2 OR stddev_samp({x}) IS NULL OR stddev_samp({x}) = 0 "
                     f"THEN 1.0 ELSE stddev_samp({x}) END AS s_{c}")
    return f"st AS (SELECT {', '.join(parts)} FROM prepared WHERE split = 'train')"


STANDARDIZE_EVENTS_SQL = f"""
WITH {PREPARED_CTES}, {_train_stats_cte(C.EVENT_FEATURES)}
SELECT TransactionID, split, {_scaled_list(C.EVENT_FEATURES, "")} AS values FROM prepared, st
"""

STANDARDIZE_PROFILE_SQL = f"""
WITH {PREPARED_CTES}, {_train_stats_cte(C.PROFILE_NUMERIC)},
firsts AS (
  SELECT split, ClientID, arg_min(struct_pack({", ".join(f"{c} := {c}" for c in C.PROFILE_NUMERIC)}),
                                  struct_pack(t := TransactionDT, i := TransactionID)) AS p
  FROM prepared GROUP BY split, ClientID)
SELECT split, ClientID, {_scaled_list(C.PROFILE_NUMERIC, "p.")} AS x_num FROM firsts, st
"""

# Columns of the joined table in order: payment columns, then identity columns other than the id.
_SCHEMA_CTE = """
cols AS (
  SELECT column_name, column_type, 1 AS src, row_number() OVER () AS k FROM (DESCRIBE SELECT * FROM transactions)
  UNION ALL
  SELECT column_name, column_type, 2 AS src, k FROM (
    SELECT column_name, column_type, row_number() OVER () AS k FROM (DESCRIBE SELECT * FROM identity_info))
  WHERE column_name <> 'TransactionID'),
kept AS (
  SELECT *, column_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE') AS numeric
  FROM cols WHERE column_name NOT IN ('isFraud', 'TransactionID', 'TransactionDT', 'ClientID'))
"""

NUMERIC_FEATURE_COLUMNS_SQL = f"""
WITH {_SCHEMA_CTE}
SELECT CAST(row_number() OVER (ORDER BY src, k) AS INTEGER) AS position, column_name FROM kept WHERE numeric
"""

CAPPED_FEATURES_SQL = f"""
WITH {_SCHEMA_CTE},
num AS (SELECT column_name, row_number() OVER (ORDER BY src, k) AS r FROM kept WHERE numeric),
cat AS (SELECT column_name, row_number() OVER (ORDER BY src, k) AS r FROM kept WHERE NOT numeric),
picked AS (
  SELECT r AS position, column_name, 'numerical' AS kind FROM num WHERE r <= 20
  UNION ALL SELECT (SELECT count(*) FROM num WHERE r <= 20) + r, column_name, 'categorical' FROM cat WHERE r <= 5)
SELECT CAST(position AS INTEGER) AS position, column_name, kind FROM picked
UNION ALL SELECT CAST((SELECT count(*) FROM picked) + 1 AS INTEGER), 'isFraud', 'label'
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each numeric baseline column has moved from train to val and test."""
    rows = prepared_rows(spark, data_dir)
    return Fe.feature_drift(rows, Fe.numeric_columns(rows.schema))


_DRIFT_COLUMNS = (["TransactionAmt", "card1", "card2", "card3", "card5", "addr1", "addr2", "dist1"]
                  + [f"C{i}" for i in range(1, 15)] + [f"D{i}" for i in range(1, 5)] + [f"V{i}" for i in range(1, 25)]
                  + ["id_01", "id_02", "id_05"])
_DRIFT_VALUES = ", ".join(f"CAST({'f_' if c in C.KEY_PARTS else ''}{c} AS DOUBLE) AS x_{c}" for c in _DRIFT_COLUMNS)

FEATURE_DRIFT_SQL = f"""
WITH {PREPARED_CTES},
wide AS (SELECT split, {_DRIFT_VALUES} FROM prepared),
long AS (SELECT split, substr(name, 3) AS column_name, v FROM wide UNPIVOT INCLUDE NULLS (v FOR name IN (COLUMNS('x_.*')))),
names AS (SELECT s.split, c.column_name FROM (VALUES ('val'), ('test')) s(split),
                 (SELECT unnest([{", ".join(f"'{c}'" for c in _DRIFT_COLUMNS)}]) AS column_name) c),
miss AS (SELECT split, column_name, count(*) FILTER (WHERE v IS NULL) / count(*) AS m FROM long GROUP BY ALL),
per AS (SELECT column_name, v, count(*) FILTER (WHERE split = 'train') AS t, count(*) FILTER (WHERE split = 'val') AS a,
               count(*) FILTER (WHERE split = 'test') AS b FROM long WHERE v IS NOT NULL GROUP BY ALL),
cum AS (SELECT column_name, sum(t) OVER o / nullif(sum(t) OVER w, 0) AS ft, sum(a) OVER o / nullif(sum(a) OVER w, 0) AS fa,
               sum(b) OVER o / nullif(sum(b) OVER w, 0) AS fb
        FROM per WINDOW o AS (PARTITION BY column_name ORDER BY v), w AS (PARTITION BY column_name)),
far AS (SELECT column_name, max(abs(fa - ft)) AS val, max(abs(fb - ft)) AS test FROM cum GROUP BY column_name)
SELECT n.split, n.column_name, t.m AS missing_train, s.m AS missing_split, CASE n.split WHEN 'val' THEN far.val ELSE far.test END AS distance
FROM names n LEFT JOIN miss t ON t.split = 'train' AND t.column_name = n.column_name
     LEFT JOIN miss s ON s.split = n.split AND s.column_name = n.column_name LEFT JOIN far ON far.column_name = n.column_name
"""


def target_encoded_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment, each text column as the fraud rate that its value had in earlier train payments."""
    rows = prepared_rows(spark, data_dir)
    return Fe.target_encoding(rows, Fe.other_columns(rows.schema))


_ENCODED = (["ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain"] + [f"M{i}" for i in range(1, 7)]
            + ["id_12", "id_15", "id_30", "id_31", "id_33", "DeviceType", "DeviceInfo"])


def _earlier_rate(c: str) -> str:
    """Share of fraud among train rows with the same value and a smaller time."""
    part = f"PARTITION BY {'f_' if c in C.KEY_PARTS else ''}{c} ORDER BY TransactionDT RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (f"count(*) FILTER (WHERE split = 'train' AND isFraud = 1) OVER ({part})"
            f" / nullif(count(*) FILTER (WHERE split = 'train') OVER ({part}), 0)")


TARGET_ENCODED_CATEGORIES_SQL = f"""
WITH {PREPARED_CTES}
SELECT TransactionID, split, [{", ".join(_earlier_rate(c) for c in _ENCODED)}] AS encoded FROM prepared
"""
