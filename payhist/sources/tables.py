"""Readers for the payment tables.

Every reader turns NaN into NULL in floating columns at the scan, so that
averages, fills and counts downstream treat a NaN exactly like a gap.  The
projection stays a plain ``select`` over the scan, so column pruning and
filter pushdown still reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from payhist.functions.expressions import nan_to_null
from payhist.sources.prepared import path_exists

TRANSACTIONS = "transactions"
IDENTITY = "identity_info"
PREDICTIONS = "model_predictions"
BATCH_LOSSES = "batch_losses"
MODEL_WEIGHTS = "model_weights"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double and float column, keeping names and order."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(nan_to_null(F.col(f.name)).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def _require(spark: SparkSession, path: str) -> None:
    """Fail with the name of a missing input, looked up where Spark would read it."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"input table not found: {path}")


def parquet_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read one Parquet table; a missing table is an error."""
    _require(spark, path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return nan_as_null(reader.parquet(path))


def csv_table(spark: SparkSession, path: str, schema: StructType | None = None, null_value: str = "") -> DataFrame:
    """Read a CSV export with a header.

    Pass a schema in production: inferring types needs an extra pass over the
    data, and a column holding a token such as ``NA`` would be inferred as text.
    Empty fields are missing values.
    """
    _require(spark, path)
    reader = spark.read.option("header", True).option("nullValue", null_value).option("nanValue", "NaN")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return nan_as_null(reader.csv(path))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return parquet_table(spark, table_path(data_dir, TRANSACTIONS))


def identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return parquet_table(spark, table_path(data_dir, IDENTITY))


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return parquet_table(spark, table_path(data_dir, PREDICTIONS))


def batch_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return parquet_table(spark, table_path(data_dir, BATCH_LOSSES))


def model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return parquet_table(spark, table_path(data_dir, MODEL_WEIGHTS))
