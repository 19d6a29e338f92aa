"""How often and how much a client paid shortly before, on small made-up payments."""

from __future__ import annotations

import random

import pytest

from payhist.operators import sequences

SCHEMA = "TransactionID long, ClientID string, TransactionDT long, TransactionAmt double"
DAY = 86_400


def expected(rows):
    """The definition, payment by payment."""
    def one(row):
        earlier = [r for r in rows if r[1] == row[1] and r[2] < row[2]]
        within = lambda length: [r[3] or 0.0 for r in earlier if r[2] >= row[2] - length]
        hour, day = within(3600), within(DAY)
        return row[0], len(hour), sum(hour), len(day), sum(day), row[2] - max(r[2] for r in earlier) if earlier else None

    return sorted(map(one, rows), key=repr)


@pytest.mark.parametrize("days", [1, 6, 400])
def test_a_history_over_several_slices_counts_whole(spark, days):
    """One client has most payments; others have few, with long gaps, and amounts and an id are missing."""
    rng = random.Random(days)
    rows = [(i, rng.choice(["many"] * 8 + ["a", "b", "z", ""]), rng.randrange(-DAY, days * DAY, 600), rng.choice([None, 1.0, 2.5, 40.0]))
            for i in range(500)]
    rows += [(None, "many", 5, 3.0), (900, "once", 7, None)]
    found = sequences.client_velocity(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=repr) == expected(rows)


def test_rows_without_client_or_time_are_left_out(spark):
    rows = [(1, None, 5, 1.0), (2, "a", None, 1.0), (3, "a", 5, 1.0)]
    assert [tuple(r) for r in sequences.client_velocity(spark.createDataFrame(rows, SCHEMA)).collect()] == [(3, 0, 0.0, 0, 0.0, None)]
    assert sequences.client_velocity(spark.createDataFrame([], SCHEMA)).collect() == []


def test_payments_are_not_joined_with_payments(spark):
    """Such a join would send every payment over the network again."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = sequences.client_velocity(spark.createDataFrame([(i, "a", i, 1.0) for i in range(9)], SCHEMA))
        assert "SortMergeJoin" not in found._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
