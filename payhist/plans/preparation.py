"""Preparation jobs: from raw payments and identity records to keyed, time-split rows.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds the
``transactions`` and ``identity_info`` Parquet tables, and returns a DataFrame.
The ``*_SQL`` constants restate each result in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payhist import columns as C
from payhist.operators import prepare as P
from payhist.operators.ordering import row_numbers
from payhist.plans.sqltext import CLIENT_KEY, FILLED_PARTS, ID_DOUBLES, PREPARED_CTES, TX_CLEAN, TX_DOUBLES
from payhist.session import work_path
from payhist.sources import prepared as store
from payhist.sources import tables
from payhist.sources.csv_exports import read_csv_export


def prepared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined, key-filled, keyed, timed rows with their split (not written)."""
    return P.prepare(tables.transactions(spark, data_dir), tables.identity(spark, data_dir))


def run_preparation(spark: SparkSession, data_dir: str, out_base: str) -> str:
    """The preparation job: read, join, fill, key, split and write; returns the written version's path.

    Prints the row count of each split, as the job's report.
    """
    return write_prepared(prepared_rows(spark, data_dir), out_base)


def write_prepared(rows: DataFrame, out_base: str) -> str:
    """Write prepared rows by split as the current version under ``out_base``, and print the split sizes."""
    # Client-then-time order inside each file keeps row-group statistics on the key tight.
    path = store.write_splits(rows.sortWithinPartitions(C.SPLIT, C.CLIENT, C.TIME, C.TRANSACTION_ID), out_base)
    written = rows.sparkSession.read.parquet(path)
    for r in P.split_sizes(written).collect():
        print(f"{r['split']} size: {r['rows']}")
    return path


def prepare_time_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job into a fresh folder and return the written rows.

    Adds ``identity_rows``: how many identity records matched the row's id.
    """
    base = work_path(spark, "prepared")
    path = run_preparation(spark, data_dir, base)
    written = spark.read.parquet(path)
    ident = tables.identity(spark, data_dir)
    matches = ident.groupBy(C.TRANSACTION_ID).agg(F.count(F.lit(1)).alias("identity_rows"))
    return written.join(matches, C.TRANSACTION_ID, "left").select(
        C.TRANSACTION_ID, C.CLIENT, C.SPLIT, C.TIME,
        F.coalesce(F.col("identity_rows"), F.lit(0)).cast("bigint").alias("identity_rows"),
    )


PREPARE_TIME_SPLITS_SQL = f"""
WITH {PREPARED_CTES},
m AS (SELECT TransactionID, count(*) AS k FROM identity_info GROUP BY TransactionID)
SELECT p.TransactionID, p.ClientID, p.split, p.TransactionDT, CAST(coalesce(m.k, 0) AS BIGINT) AS identity_rows
FROM prepared p LEFT JOIN m ON p.TransactionID = m.TransactionID
"""


def prepare_splits_from_csv(spark: SparkSession, transactions_csv: str, identity_csv: str, out_base: str | None = None) -> DataFrame:
    """The preparation job from the two raw CSV exports: read, join, fill, key, split and write; returns the written rows.

    A rerun into the same ``out_base`` replaces what readers see there.
    """
    payments = read_csv_export(spark, transactions_csv, required=[C.TRANSACTION_ID, C.TIME, C.LABEL, *C.KEY_PARTS])
    identity = read_csv_export(spark, identity_csv, required=[C.TRANSACTION_ID])
    # The time cutoffs and the join both read the payments, so their text is parsed once and kept with its types.
    typed = work_path(spark, "csv-payments")
    payments.write.parquet(typed)
    path = write_prepared(P.prepare(spark.read.parquet(typed), identity), out_base or work_path(spark, "prepared"))
    return spark.read.parquet(path).select(C.TRANSACTION_ID, C.CLIENT, C.SPLIT, C.TIME, "TransactionAmt", "DeviceInfo")


def joined_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments left-joined to identity records, every payment kept."""
    joined = P.join_identity(tables.transactions(spark, data_dir), tables.identity(spark, data_dir))
    return joined.select(C.TRANSACTION_ID, C.TIME, C.LABEL, "id_01", "DeviceType", "DeviceInfo")


JOINED_TRANSACTIONS_SQL = f"""
WITH {PREPARED_CTES}
SELECT TransactionID, TransactionDT, isFraud, id_01, DeviceType, DeviceInfo FROM joined
"""


def fill_key_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine client key parts with gaps filled (``unknown`` or -1)."""
    filled = P.fill_key_parts(tables.transactions(spark, data_dir))
    return filled.select(C.TRANSACTION_ID, *C.KEY_PARTS)


FILL_KEY_PARTS_SQL = f"""
WITH tx AS ({TX_CLEAN}), f AS (SELECT TransactionID, {FILLED_PARTS} FROM tx)
SELECT TransactionID, f_card1 AS card1, f_card2 AS card2, f_card3 AS card3, f_card4 AS card4, f_card5 AS card5,
       f_card6 AS card6, f_addr1 AS addr1, f_addr2 AS addr2, f_P_emaildomain AS P_emaildomain FROM f
"""


def client_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pseudo client key of every payment."""
    keyed = P.add_client_key(P.fill_key_parts(tables.transactions(spark, data_dir)))
    return keyed.select(C.TRANSACTION_ID, C.CLIENT)


CLIENT_KEY_SQL = f"""
WITH tx AS ({TX_CLEAN}), f AS (SELECT TransactionID, {FILLED_PARTS} FROM tx)
SELECT TransactionID, {CLIENT_KEY} AS ClientID FROM f
"""


def client_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo client keys shared by different filled key-part tuples, with the tuple and row counts.

    Measures how often the separator-joined key merges clients that differ
    in their card, address or mail-domain attributes.
    """
    keyed = P.add_client_key(P.fill_key_parts(tables.transactions(spark, data_dir)))
    return P.key_collisions(keyed)


CLIENT_KEY_COLLISIONS_SQL = f"""
WITH tx AS ({TX_CLEAN}), f AS (SELECT TransactionID, {FILLED_PARTS} FROM tx),
k AS (SELECT *, {CLIENT_KEY} AS ClientID FROM f),
g AS (SELECT ClientID, f_card1, f_card2, f_card3, f_card4, f_card5, f_card6, f_addr1, f_addr2, f_P_emaildomain,
             count(*) AS n
      FROM k GROUP BY ClientID, f_card1, f_card2, f_card3, f_card4, f_card5, f_card6, f_addr1, f_addr2, f_P_emaildomain)
SELECT ClientID, CAST(count(*) AS BIGINT) AS key_tuples, CAST(sum(n) AS BIGINT) AS rows
FROM g GROUP BY ClientID HAVING count(*) >= 2
"""


def link_scattered_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment's pseudo client key, and the key that rejoins clients scattered by gaps and spelling."""
    payments = tables.transactions(spark, data_dir)
    keyed = P.add_client_key(P.fill_key_parts(payments)).select(C.TRANSACTION_ID, C.CLIENT).dropDuplicates([C.TRANSACTION_ID])
    # Both sides hold a row for each payment, so neither is broadcast.
    return keyed.hint("merge").join(P.link_scattered_clients(payments), C.TRANSACTION_ID)


_TEXT_PARTS = ["card4", "card6", "P_emaildomain"]
_TEXT = "trim(translate({c}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ')"
_KNOWN_PARTS = ", ".join(f"nullif(nullif({_TEXT.format(c=c)}, ''), '{C.UNKNOWN}') AS {c}" if c in _TEXT_PARTS
                         else f"nullif({c}, -1) AS {c}" for c in C.KEY_PARTS)

LINK_SCATTERED_CLIENTS_SQL = f"""
WITH tx AS ({TX_CLEAN}),
p AS (SELECT DISTINCT TransactionID, {", ".join(C.KEY_PARTS)} FROM tx),
own AS (SELECT TransactionID, {CLIENT_KEY} AS ClientID FROM (SELECT TransactionID, {FILLED_PARTS} FROM p)),
known AS (SELECT TransactionID, {_KNOWN_PARTS} FROM p),
k AS (SELECT *, row_number() OVER () AS id, {CLIENT_KEY} AS text
      FROM (SELECT *, {FILLED_PARTS} FROM (SELECT DISTINCT {", ".join(C.KEY_PARTS)} FROM known))),
extends AS (SELECT a.id AS small, b.id AS big FROM k a JOIN k b
            ON a.id <> b.id AND {" AND ".join(f"(a.{c} IS NULL OR a.{c} = b.{c})" for c in C.KEY_PARTS)}),
fullest AS (SELECT id, text FROM k WHERE id NOT IN (SELECT small FROM extends)),
only_one AS (SELECT small, min(text) AS text FROM extends JOIN fullest ON big = fullest.id GROUP BY small HAVING count(*) = 1)
SELECT own.TransactionID, own.ClientID, coalesce(only_one.text, k.text) AS linked_id
FROM own JOIN known ON own.TransactionID = known.TransactionID
JOIN k ON {" AND ".join(f"known.{c} IS NOT DISTINCT FROM k.{c}" for c in C.KEY_PARTS)}
LEFT JOIN only_one ON k.id = only_one.small
"""


def time_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The val and test cutoffs at 70% and 85% of the time span."""
    return P.time_cutoffs(tables.transactions(spark, data_dir))


TIME_CUTOFFS_SQL = f"""
WITH {PREPARED_CTES}
SELECT CAST(mn AS BIGINT) AS min_dt, CAST(mx AS BIGINT) AS max_dt, val_cut AS val_cutoff, test_cut AS test_cutoff
FROM cut
"""


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timed payment with its split."""
    tx = tables.transactions(spark, data_dir)
    return P.assign_split(tx, P.time_cutoffs(tx)).select(C.TRANSACTION_ID, C.TIME, C.SPLIT)


TIME_SPLIT_SQL = f"""
WITH {PREPARED_CTES}
SELECT TransactionID, TransactionDT,
       CASE WHEN CAST(TransactionDT AS DOUBLE) <= cut.val_cut THEN 'train'
            WHEN CAST(TransactionDT AS DOUBLE) <= cut.test_cut THEN 'val' ELSE 'test' END AS split
FROM tx, cut WHERE TransactionDT IS NOT NULL
"""


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows per split, 0 for an empty split."""
    return P.split_sizes(prepared_rows(spark, data_dir))


SPLIT_SIZES_SQL = f"""
WITH {PREPARED_CTES},
names AS (SELECT * FROM (VALUES ('train'), ('val'), ('test')) AS v(split))
SELECT names.split, CAST(count(prepared.split) AS BIGINT) AS rows
FROM names LEFT JOIN prepared ON names.split = prepared.split GROUP BY names.split
"""


def split_client_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: payments, fraud payments, clients, and clients whose latest payment is fraud."""
    return P.split_client_fraud_summary(prepared_rows(spark, data_dir))


SPLIT_CLIENT_FRAUD_SUMMARY_SQL = f"""
WITH {PREPARED_CTES},
per_client AS (
  SELECT split, ClientID, count(*) AS n, count(*) FILTER (WHERE isFraud = 1) AS n_fraud,
         arg_max(isFraud, struct_pack(t := TransactionDT, i := TransactionID)) AS last_label
  FROM prepared GROUP BY split, ClientID),
per_split AS (
  SELECT split, sum(n) AS transactions, sum(n_fraud) AS fraud_transactions, count(*) AS clients,
         count(*) FILTER (WHERE last_label = 1) AS fraud_clients
  FROM per_client GROUP BY split),
names AS (SELECT * FROM (VALUES ('train'), ('val'), ('test')) AS v(split))
SELECT names.split,
       CAST(coalesce(transactions, 0) AS BIGINT) AS transactions,
       CAST(coalesce(fraud_transactions, 0) AS BIGINT) AS fraud_transactions,
       CAST(coalesce(clients, 0) AS BIGINT) AS clients,
       CAST(coalesce(fraud_clients, 0) AS BIGINT) AS fraud_clients
FROM names LEFT JOIN per_split ON names.split = per_split.split
"""


def read_prepared_split(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    """Run the preparation job, then read one split back (refusing input without the client key)."""
    base = work_path(spark, "prepared")
    run_preparation(spark, data_dir, base)
    df = store.read_split(spark, base, split)
    return df.select(C.TRANSACTION_ID, C.CLIENT, C.TIME, C.LABEL)


READ_PREPARED_SPLIT_SQL = f"""
WITH {PREPARED_CTES}
SELECT TransactionID, ClientID, TransactionDT, isFraud FROM prepared WHERE split = 'train'
"""


def sort_by_client_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every joined, timed row with its 1-based place in (client key, time, id) order."""
    rows = prepared_rows(spark, data_dir).select(C.CLIENT, C.TIME, C.TRANSACTION_ID)
    ranked = row_numbers(rows, [], [C.CLIENT, C.TIME, C.TRANSACTION_ID], "ordinal", start=1)
    return ranked.select(F.col("ordinal").cast("bigint"), C.CLIENT, C.TIME, C.TRANSACTION_ID)


SORT_BY_CLIENT_TIME_SQL = f"""
WITH {PREPARED_CTES}
SELECT CAST(row_number() OVER (ORDER BY ClientID COLLATE "binary", TransactionDT, TransactionID) AS BIGINT) AS ordinal,
       ClientID, TransactionDT, TransactionID
FROM prepared
"""


def transaction_source_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input report: rows, repeats, missing times, NaN cells and identity match problems."""
    raw_tx = spark.read.parquet(tables.table_path(data_dir, tables.TRANSACTIONS))
    raw_id = spark.read.parquet(tables.table_path(data_dir, tables.IDENTITY))
    return P.source_check(raw_tx, raw_id)


def client_split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients per combination of the splits they occur in."""
    return P.client_split_overlap(prepared_rows(spark, data_dir))


CLIENT_SPLIT_OVERLAP_SQL = f"""
WITH {PREPARED_CTES},
flags AS (
  SELECT ClientID, bool_or(split = 'train') AS in_train, bool_or(split = 'val') AS in_val,
         bool_or(split = 'test') AS in_test
  FROM prepared GROUP BY ClientID)
SELECT in_train, in_val, in_test, CAST(count(*) AS BIGINT) AS clients FROM flags GROUP BY ALL
"""


def _nan_cells(table: str, cols: list[str]) -> str:
    return "SELECT " + " + ".join(f"count(*) FILTER (WHERE isnan({c}))" for c in cols) + f" AS n FROM {table}"


TRANSACTION_SOURCE_CHECK_SQL = f"""
WITH t AS (SELECT count(*) AS n, count(*) FILTER (WHERE TransactionDT IS NULL) AS missing FROM transactions),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM ({TX_CLEAN}) AS x) AS y),
nan_tx AS ({_nan_cells("transactions", TX_DOUBLES)}),
nan_id AS ({_nan_cells("identity_info", ID_DOUBLES)}),
multi AS (SELECT count(*) AS n FROM (SELECT TransactionID FROM identity_info WHERE TransactionID IS NOT NULL
                                     GROUP BY TransactionID HAVING count(*) >= 2) AS z),
orphan AS (SELECT count(*) AS n FROM identity_info i
           WHERE NOT EXISTS (SELECT 1 FROM transactions t WHERE t.TransactionID = i.TransactionID))
SELECT 'rows' AS check_name, CAST(n AS BIGINT) AS value FROM t
UNION ALL SELECT 'repeated_rows', CAST(t.n - d.n AS BIGINT) FROM t, d
UNION ALL SELECT 'missing_time', CAST(missing AS BIGINT) FROM t
UNION ALL SELECT 'nan_values', CAST(nan_tx.n + nan_id.n AS BIGINT) FROM nan_tx, nan_id
UNION ALL SELECT 'multi_identity_ids', CAST(n AS BIGINT) FROM multi
UNION ALL SELECT 'orphan_identity_rows', CAST(n AS BIGINT) FROM orphan
"""
