"""Writing and reading prepared tables.

A prepared table is written as a new version folder under its base path, and
an append-only log under ``<base>/_versions`` names the version that readers
see.  A rerun therefore replaces earlier output for every reader, and nothing
already written is deleted or overwritten in place: a job that dies half-way
leaves the previous version readable.  Old versions can be pruned by the
operator of the storage.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payhist import columns as C

VERSIONS = "_versions"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through the cluster's file system (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_version(df: DataFrame, base: str, partition_by: Sequence[str] = (), fmt: str = "parquet",
                  options: dict | None = None) -> str:
    """Write ``df`` as a new version under ``base`` and make it the current one. Returns its path."""
    version = f"v-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    path = f"{base.rstrip('/')}/{version}"
    writer = df.write.mode("errorifexists").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    # One log row built from literals: the entry is planned and written in the JVM, with no Python worker.
    log = df.sparkSession.range(1).select(
        F.lit(version).alias("version"), F.lit(time.time_ns()).cast("long").alias("written_ns"))
    log.coalesce(1).write.mode("append").json(f"{base.rstrip('/')}/{VERSIONS}")
    return path


def current_version(spark: SparkSession, base: str) -> str:
    """Path of the version that readers of ``base`` see; a base never written is an error."""
    log_path = f"{base.rstrip('/')}/{VERSIONS}"
    if not path_exists(spark, log_path):
        raise FileNotFoundError(f"no prepared table at {base}")
    row = spark.read.schema("version string, written_ns long").json(log_path).orderBy(
        F.desc("written_ns"), F.desc("version")).first()
    return f"{base.rstrip('/')}/{row['version']}"


def write_splits(df: DataFrame, base: str, split_col: str = C.SPLIT) -> str:
    """Write the prepared rows partitioned by split, as a new current version."""
    return write_version(df, base, partition_by=[split_col])


def read_split(spark: SparkSession, base: str, split: str | None = None,
               required: Sequence[str] = (C.CLIENT,), split_col: str = C.SPLIT,
               must_exist: bool = False) -> DataFrame:
    """Read one split (or all) of the current prepared table.

    The split filter prunes partitions, so only that split's files are read.
    Input without a required column (the client key) is refused with
    ``ValueError``.  With ``must_exist`` a split that has no files is an error;
    otherwise an unknown split reads as no rows.
    """
    path = current_version(spark, base)
    if must_exist and split is not None and not path_exists(spark, f"{path}/{split_col}={split}"):
        raise FileNotFoundError(f"split {split!r} missing under {path}")
    df = spark.read.parquet(path)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"prepared input lacks column(s) {missing}; run the preparation job first")
    if split is not None:
        df = df.where(F.col(split_col) == F.lit(split))
    return df


def write_results_csv(df: DataFrame, base: str) -> str:
    """Write a small results table (one row per model) as one CSV file with a header."""
    return write_version(df.coalesce(1), base, fmt="csv", options={"header": "true"})
