"""Reading and writing: NaN as NULL, versioned outputs, and input guards."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from payhist.sources import prepared as store
from payhist.sources import tables
from payhist.sources.literals import literal_frame


def test_nan_read_as_null(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 1.5), (3, None)], "id long, x double")
    got = {r["id"]: r["x"] for r in tables.nan_as_null(df).collect()}
    assert got[1] is None and got[2] == 1.5 and got[3] is None


def test_missing_input_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        tables.transactions(spark, "/nonexistent-folder")


def test_rerun_replaces_output_and_client_key_is_required(spark):
    base = os.path.join(tempfile.mkdtemp(prefix="payhist-store-"), "prepared")
    first = spark.createDataFrame([(1, "a", "train"), (2, "b", "val")], "TransactionID long, ClientID string, split string")
    store.write_splits(first, base)
    second = spark.createDataFrame([(3, "c", "train")], "TransactionID long, ClientID string, split string")
    store.write_splits(second, base)
    assert [r["TransactionID"] for r in store.read_split(spark, base, "train").collect()] == [3]
    assert store.read_split(spark, base, "nope").count() == 0
    with pytest.raises(FileNotFoundError):
        store.read_split(spark, base, "val", must_exist=True)
    nokey = os.path.join(os.path.dirname(base), "nokey")
    store.write_splits(spark.createDataFrame([(1, "train")], "TransactionID long, split string"), nokey)
    with pytest.raises(ValueError):
        store.read_split(spark, nokey, "train")


def test_csv_scan_reads_gaps_as_null(spark):
    folder = tempfile.mkdtemp(prefix="payhist-csv-")
    path = os.path.join(folder, "tx.csv")
    with open(path, "w") as f:
        f.write("TransactionID,TransactionAmt,card4\n1,2.5,visa\n2,,\n3,NaN,debit\n")
    rows = {r["TransactionID"]: r for r in tables.csv_table(spark, path).collect()}
    assert rows[2]["TransactionAmt"] is None and rows[2]["card4"] is None
    assert rows[3]["TransactionAmt"] is None
    assert math.isclose(rows[1]["TransactionAmt"], 2.5)


def test_literal_frame_equals_created_frame(spark):
    rows = [("a", [1, 2], 0.5), ("b", [], None), (None, None, float("inf"))]
    ddl = "name string, shape array<int>, x double"
    got = literal_frame(spark, rows, ddl)
    want = spark.createDataFrame(rows, ddl)
    assert got.schema.simpleString() == want.schema.simpleString()
    assert got.collect() == want.collect()
    empty = literal_frame(spark, [], "split string")
    assert empty.columns == ["split"] and empty.count() == 0
    assert "Scan" not in got._jdf.queryExecution().executedPlan().toString()
