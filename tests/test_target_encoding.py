"""Shares of positives among earlier rows, on small made-up rows."""

from __future__ import annotations

import random

import pytest

from payhist.operators import features

SCHEMA = "TransactionID long, split string, TransactionDT long, isFraud int, a string, b string"


def expected(rows):
    """The definition, row by row."""
    def share(row, i):
        seen = [r[3] == 1 for r in rows if r[1] == "train" and r[i] == row[i] and (row[1] != "train" or r[2] < row[2])]
        return sum(seen) / len(seen) if seen else None

    return sorted([(r[0], r[1], [share(r, 4), share(r, 5)]) for r in rows], key=repr)


@pytest.mark.parametrize("times", [3, 40, 100_000])
def test_only_earlier_rows_count(spark, times):
    """Few times reach over several slices; ids repeat or are missing, and so do texts and labels."""
    rng = random.Random(times)
    rows = []
    for i in range(600):
        t = rng.randrange(times)
        rows.append((rng.choice([i, i // 2, None]), "train", t, rng.choice([0, 0, 1, None]), rng.choice(["x", "x", "X", "x ", "", None]),
                     rng.choice([None, "common", "common", f"rare {i}"])))
    rows += [(1000 + i, rng.choice(["val", "test"]), times + i % 7, 1, rng.choice(["x", "new", None]), "common") for i in range(200)]
    found = features.target_encoding(spark.createDataFrame(rows, SCHEMA), ["a", "b"], slice_rows=20)
    assert sorted([(r[0], r[1], r[2]) for r in found.collect()], key=repr) == expected(rows)


def test_no_rows(spark):
    assert features.target_encoding(spark.createDataFrame([], SCHEMA), ["a", "b"]).collect() == []


def test_no_row_is_repeated_for_each_column(spark):
    """Rows stay whole: what tasks exchange must not grow with the number of columns times the rows."""
    rows = [(i, "train", i, i % 2, "x", "y") for i in range(500)]
    sent = []
    summed = features.grouped_prefix_sums

    def noted(df, *args, **kwargs):
        sent.append(df.count())
        return summed(df, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(features, "grouped_prefix_sums", noted)
        features.target_encoding(spark.createDataFrame(rows, SCHEMA), ["a", "b"]).collect()
    # Two totals for each column and slice at most, and 8 slices.
    assert sum(sent) <= 2 * 2 * 8
