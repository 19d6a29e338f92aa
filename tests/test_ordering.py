"""Distributed row numbers and running sums equal the window functions they replace."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from payhist.operators.ordering import grouped_prefix_sums, row_numbers


@pytest.fixture(scope="module")
def skewed(spark):
    # One group holds a third of the rows; some rows have a NULL group and tied order keys.
    return spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise((F.col("id") % 40).cast("string")).alias("g"),
        (F.col("id") * 7919 % 500).alias("t"), F.col("id"), (F.col("id") % 5).alias("v"))


@pytest.mark.parametrize("parts", [1, 3, 8, 13])
def test_row_numbers_match_window(spark, skewed, parts):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    try:
        got = row_numbers(skewed, ["g"], ["t", "id"], "pos", num_partitions=parts)
        ref = skewed.withColumn("ref", F.row_number().over(Window.partitionBy("g").orderBy("t", "id")) - 1)
        j = got.join(ref.select("id", "ref"), "id")
        assert j.count() == 3000
        assert j.where(F.col("pos") != F.col("ref")).count() == 0
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_global_ordinal_and_sums(spark, skewed):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        got = row_numbers(skewed, [], ["g", "t", "id"], "ord", start=1, num_partitions=5)
        ref = skewed.withColumn("ref", F.row_number().over(Window.orderBy(F.col("g").asc_nulls_first(), "t", "id")))
        assert got.join(ref.select("id", "ref"), "id").where(F.col("ord") != F.col("ref")).count() == 0
        sums = grouped_prefix_sums(skewed, ["g"], [F.col("t").desc(), "id"], {"cs": F.col("v")}, num_partitions=6)
        w = Window.partitionBy("g").orderBy(F.col("t").desc(), "id").rowsBetween(Window.unboundedPreceding, -1)
        ref2 = skewed.withColumn("ref", F.coalesce(F.sum("v").over(w), F.lit(0)))
        assert sums.join(ref2.select("id", "ref"), "id").where(F.col("cs") != F.col("ref")).count() == 0
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_ties_take_consecutive_places(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), ("a", 0)], "g string, t int")
    pos = sorted(r["pos"] for r in row_numbers(df, ["g"], ["t"], "pos", num_partitions=2).collect())
    assert pos == [0, 1, 2, 3]


@pytest.mark.parametrize("parts", [1, 6])
def test_peers_do_not_count_one_another(spark, skewed, parts):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        sums = grouped_prefix_sums(skewed, ["g"], ["t"], {"cs": F.col("v"), "n": 1}, parts, peers=True)
        w = Window.partitionBy("g").orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
        ref = skewed.select("id", F.coalesce(F.sum("v").over(w), F.lit(0)).alias("a"), F.count("*").over(w).alias("b"))
        assert sums.join(ref, "id").where("cs = a AND n = b").count() == 3000
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
