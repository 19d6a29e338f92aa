"""Small tables of literal rows, planned entirely in the JVM.

Split names, model names and the tensor list of a network configuration are
fixed by code or configuration, not by the data.  Building them with
``createDataFrame`` from a Python list would run a Python RDD and start a
Python worker on every task that reads them; building them from literals
gives Spark a local relation it plans and runs in the JVM.  Only tables whose
size is bounded by code belong here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def _literal(value, dtype: DataType) -> Column:
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, ArrayType):
        return F.array(*[_literal(v, dtype.elementType) for v in value]).cast(dtype)
    return F.lit(value).cast(dtype)


def literal_frame(spark: SparkSession, rows: Sequence[tuple], schema: str | StructType) -> DataFrame:
    """The given rows as a DataFrame with ``schema`` (a DDL string or a struct type)."""
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in st.fields])
    structs = [
        F.struct(*[_literal(v, f.dataType).alias(f.name) for v, f in zip(row, st.fields, strict=True)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))
