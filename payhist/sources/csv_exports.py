"""CSV exports read as tables, whatever characters their fields hold.

Fields may hold commas, doubled quotes and line breaks inside quotes.  Spark's
own reader handles such line breaks only by reading each file in one task.  Here
files are read as lines, which Spark splits; counting quotes tells which lines
begin inside a quoted field, and only those are put together again.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from payhist import columns as C
from payhist.operators.ordering import grouped_prefix_sums
from payhist.session import ship_package, work_path
from payhist.sources.prepared import path_exists
from payhist.sources.tables import nan_as_null

#: Columns of payments and identity records that are text, and whole numbers; the label is an int and all others are doubles.
TEXT_COLUMNS = ["ProductCD", "card4", "card6", "P_emaildomain", "R_emaildomain", *[f"M{i}" for i in range(1, 10)],
                "id_12", "id_15", "id_16", "id_23", *[f"id_{i}" for i in range(27, 32)], *[f"id_{i}" for i in range(33, 39)],
                "DeviceType", "DeviceInfo"]
WHOLE_COLUMNS = [C.TRANSACTION_ID, C.TIME, "card1"]

_LINES = "file string, block long, line long, value string, odd boolean, within boolean"


def column_type(name: str):
    """The type of a column of the raw exports, by its name."""
    return (StringType() if name in TEXT_COLUMNS else LongType() if name in WHOLE_COLUMNS
            else IntegerType() if name == C.LABEL else DoubleType())


def _count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each line its number, whether it has an odd number of quotes, and the same for all lines before it in its block."""
    place, lines, inside = None, 0, False
    for batch in batches:
        files, blocks, values = batch.columns
        odd = pc.bit_wise_and(pc.count_substring(values, '"'), 1).to_numpy(zero_copy_only=False).astype(bool)
        block = blocks.to_numpy(zero_copy_only=False)
        names = files.dictionary_encode()
        name = names.indices.to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.append(True, (block[1:] != block[:-1]) | (name[1:] != name[:-1]))) if len(block) else []
        line, within = np.zeros(len(block), dtype=np.int64), np.zeros(len(block), dtype=bool)
        for a, b in zip(starts, [*starts[1:], len(block)]):
            here = names.dictionary[int(name[a])].as_py(), int(block[a])
            if here != place:
                place, lines, inside = here, 0, False
            line[a:b] = lines + np.arange(b - a)
            after = (np.cumsum(odd[a:b]) + inside) % 2 == 1
            within[a:b] = np.append(inside, after[:-1])
            lines, inside = lines + int(b - a), bool(after[-1])
        yield pa.record_batch([files, blocks, pa.array(line), values, pa.array(odd), pa.array(within)],
                              ["file", "block", "line", "value", "odd", "within"])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Each record of the CSV files under ``path`` as one text, with ``first``: whether it opens its file.

    A record ends at the first line end outside quotes.  Empty lines are no
    records.  A file that ends inside quotes raises an error when it is read.
    """
    ship_package(spark)
    text = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    kept = work_path(spark, "csv-lines")
    # Written once, so that later steps see the same blocks.
    text.mapInArrow(_count_quotes, _LINES).write.parquet(kept)
    lines = spark.read.parquet(kept)
    blocks = lines.groupBy("file", "block").agg(F.count_if("odd").alias("odd"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Every later step needs it, so it is kept rather than counted again from the lines.
    opened = blocks.select("file", "block", (F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2 == 1).alias("opened")).checkpoint()
    # One row for each block of the files, so it is sent to the lines, which are the whole text.
    lines = lines.join(F.broadcast(opened), ["file", "block"]).withColumn("inside", F.col("within") != F.col("opened"))
    first = (F.col("block") == 0) & (F.col("line") == 0)
    whole = lines.where(~F.col("inside") & ~F.col("odd")).select("value", first.alias("first"))
    parts = lines.where(F.col("inside") | F.col("odd")).select("file", "block", "line", "value", (~F.col("inside")).cast("int").alias("opens"))
    # Mostly few lines; numbering reads them twice, which would read all lines twice.
    parts = parts.checkpoint()
    numbered = grouped_prefix_sums(parts, ["file"], ["block", "line"], {"earlier": F.col("opens")}).withColumn(
        "record", F.col("earlier") + F.col("opens"))
    # A group holds the lines of one record.
    joined = numbered.groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("block", "line", "value"))).alias("lines"))
    at = F.col("lines")[0]
    joined = joined.select(F.array_join(F.transform("lines", lambda x: x["value"]), "\n").alias("value"),
                           ((at["block"] == 0) & (at["line"] == 0)).alias("first"))
    records = whole.unionByName(joined).withColumn("value", F.regexp_replace("value", "\r$", ""))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return records.where("value != ''").withColumn("value", F.when(quotes % 2 == 0, F.col("value")).otherwise(
        F.raise_error(F.lit("a CSV file ends inside a quoted field"))))


def csv_columns(records: DataFrame) -> list[str]:
    """The column names in the header; files with different headers are an error."""
    headers = [r["value"] for r in records.where("first").select("value").distinct().limit(2).collect()]
    if len(headers) != 1:
        raise ValueError("CSV export without a header" if not headers else f"CSV exports with different headers: {headers}")
    return next(csv.reader([headers[0].removeprefix("\ufeff")]))


def read_csv_export(spark: SparkSession, path: str, schema: StructType | None = None, required: Sequence[str] = ()) -> DataFrame:
    """The table in the CSV files under ``path``, each with the same header.

    An empty field is missing, quoted or not, and so is a NaN number; any other
    text stays as it is, ``NA`` and blanks at its ends included.  Backslashes have no
    special meaning.  Types come from ``schema`` or else from the column names.
    A missing file or column, or a record that does not fit, is an error.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"CSV export not found: {path}")
    records = csv_records(spark, path)
    names = csv_columns(records)
    missing = [c for c in required if c not in names]
    if missing:
        raise ValueError(f"{path} lacks column(s) {missing}")
    known = {f.name: f.dataType for f in schema.fields} if schema is not None else {}
    wanted = StructType([StructField(n, known.get(n) or column_type(n)) for n in names])
    options = {"quote": '"', "escape": '"', "mode": "FAILFAST", "multiLine": "true", "maxCharsPerColumn": "-1",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    parsed = records.where(~F.col("first")).select(F.from_csv("value", F.lit(wanted.toDDL()), options).alias("r"))
    return nan_as_null(parsed.select("r.*"))
