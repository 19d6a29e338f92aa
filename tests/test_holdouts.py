"""Key rendering, input checks, AUC on probabilities, and holdout scoring, on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from payhist import session
from payhist.functions.expressions import render_key_part
from payhist.operators import metrics
from payhist.sources import tables


def test_doubles_render_in_plain_decimal_form(spark):
    expected = {194.0: "194.0", -1.0: "-1.0", 1e15: "1000000000000000.0", 12345678.5: "12345678.5", 0.0001: "0.0001",
                -1.25e-4: "-0.000125", 1e7: "10000000.0", 3.5e20: "350000000000000000000.0"}
    df = spark.createDataFrame([(v,) for v in expected], "v double")
    assert {r[0]: r[1] for r in df.select("v", render_key_part(F.col("v"), DoubleType())).collect()} == expected


def test_auc_counts_equal_probabilities_one_half(spark):
    """The margins 40 and 50 differ, but both give the probability 1."""
    rows = [("m", "val", 1, 0.0, 40.0), ("m", "val", 0, 0.0, 50.0), ("m", "val", 0, 0.0, -1.0)]
    scored = metrics.with_probability(spark.createDataFrame(
        rows, "model string, split string, isFraud int, logit0 double, logit1 double"))
    assert metrics.roc_auc(scored).first()["auc"] == pytest.approx(0.75)


def test_missing_input_is_named(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="transactions"):
        tables.parquet_table(spark, f"file://{tmp_path}/transactions.parquet")


def test_session_keeps_the_configured_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert session.build_session().conf.get("spark.sql.shuffle.partitions") == before
