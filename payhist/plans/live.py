"""Client profiles that follow a stream of payments.

The stream keeps two kinds of state under its checkpoint: the ids seen so far,
so that a copy of a payment counts once however late it comes, and each
client's running totals.  Every batch appends the clients that it changed; the
current profile of a client is the one of its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payhist import columns as C
from payhist.operators import prepare as P
from payhist.plans.sqltext import CLIENT_KEY, FILLED_PARTS, TX_CLEAN
from payhist.session import work_path
from payhist.sources import tables

#: Amounts are summed as decimals, so that the order of arrival cannot change a total.
AMOUNT = "decimal(38,10)"
#: State lives on the executors' disks and, as changes, in the checkpoint, so it may exceed memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def payment_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Payments in the Parquet files at ``path``, a folder or a pattern, and those that arrive there later."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return tables.nan_as_null(reader.parquet(path))


def running_profiles(payments: DataFrame) -> DataFrame:
    """Per client: ``payments, fraud_payments, amount, last_dt, last_is_fraud`` over distinct payments; batch or stream."""
    keyed = P.add_client_key(P.fill_key_parts(payments)).select(C.CLIENT, C.TRANSACTION_ID, C.TIME, C.LABEL, "TransactionAmt")
    once = keyed.dropDuplicates([C.TRANSACTION_ID])
    timed = F.col(C.TIME).isNotNull()
    return once.groupBy(C.CLIENT).agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(F.col(C.LABEL) == 1).alias("fraud_payments"),
        F.coalesce(F.sum(F.col("TransactionAmt").cast(AMOUNT)), F.lit(0)).cast("double").alias("amount"),
        F.max(C.TIME).alias("last_dt"),
        F.max_by(F.when(timed, F.col(C.LABEL)), F.when(timed, F.struct(C.TIME, C.TRANSACTION_ID))).alias("last_is_fraud"))


def follow_payments(payments: DataFrame, base: str) -> None:
    """Bring the profiles under ``base`` up to date with all that the stream holds now, then return.

    A later call with the same ``base`` goes on where the last one ended or
    failed.  A batch that is repeated after a failure appends the same rows again,
    which readers cannot notice.
    """
    def append(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(f"{base}/profiles")

    spark = payments.sparkSession
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    spark.conf.set(provider, STATE_STORE)
    try:
        query = (running_profiles(payments).writeStream.outputMode("update").foreachBatch(append)
                 .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(provider, before) if before else spark.conf.unset(provider)


def current_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Each client's latest profile under ``base``."""
    rows = spark.read.parquet(f"{base}/profiles")
    fields = [c for c in rows.columns if c not in (C.CLIENT, "batch")]
    return rows.groupBy(C.CLIENT).agg(F.max_by(F.struct(*fields), "batch").alias("p")).select(C.CLIENT, "p.*")


def live_client_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of all clients after the whole payment table has passed as a stream."""
    base = work_path(spark, "live-profiles")
    path = tables.table_path(data_dir, tables.TRANSACTIONS)
    # A stream cannot be read from a path that names one file, but from a pattern that matches just that.
    follow_payments(payment_stream(spark, f"{path[:-1]}[{path[-1]}]"), base)
    return current_profiles(spark, base)


LIVE_CLIENT_PROFILES_SQL = f"""
WITH tx AS ({TX_CLEAN}), f AS (SELECT *, {FILLED_PARTS} FROM tx),
p AS (SELECT DISTINCT TransactionID, {CLIENT_KEY} AS ClientID, TransactionDT, isFraud, coalesce(TransactionAmt, 0) AS amount FROM f)
SELECT ClientID, CAST(count(*) AS BIGINT) AS payments, CAST(count(*) FILTER (WHERE isFraud = 1) AS BIGINT) AS fraud_payments,
       sum(amount) AS amount, max(TransactionDT) AS last_dt,
       arg_max(isFraud, struct_pack(t := TransactionDT, i := TransactionID)) FILTER (WHERE TransactionDT IS NOT NULL) AS last_is_fraud
FROM p GROUP BY ClientID
"""
