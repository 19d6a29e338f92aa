"""CSV exports come back as they were, whatever their fields hold and wherever Spark splits the files."""

from __future__ import annotations

import csv
import random
import re

import pytest

from payhist.plans import preparation
from payhist.sources.csv_exports import read_csv_export

# Made-up device names, corrupted on purpose.
TEXTS = ["plain", "NA", "null", "NaN", " blanks ", "a,b", 'say "hi"', '"', '""', "back\\slash\\", "two\nlines", "\n", "a\r\nb", "\r",
         "many\n\n\nlines,\"x\"\n", "é 漢字", "#no comment", "x" * 5000, 'open"\nquote,"']


def write(path, rows, header=("TransactionID", "DeviceInfo", "TransactionAmt", "DeviceType"), end="\n", newline=""):
    with open(path, "w", newline=newline, encoding="utf-8") as f:
        out = csv.writer(f, lineterminator=end)
        out.writerow(header)
        out.writerows(rows)


def made_up_rows(n: int) -> list[tuple]:
    rng = random.Random(3)
    return [(i, rng.choice(TEXTS), repr(rng.random() * 10 ** rng.randint(-9, 9)), rng.choice(TEXTS)) for i in range(n)]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("block", [700, 1 << 27])
def test_fields_survive(spark, tmp_path, end, block):
    rows = made_up_rows(400)
    write(tmp_path / "a.csv", rows[:300], end=end)
    write(tmp_path / "b.csv", rows[300:], end=end)
    settings = {"spark.sql.files.maxPartitionBytes": str(block), "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = read_csv_export(spark, str(tmp_path)).orderBy("TransactionID").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [tuple(r) for r in found] == [(i, a, float(x), b) for i, a, x, b in rows]


def test_lines_are_not_shuffled_to_learn_where_quotes_are_open(spark, tmp_path):
    write(tmp_path / "a.csv", made_up_rows(50))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = read_csv_export(spark, str(tmp_path))._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_gaps_and_types(spark, tmp_path):
    path = tmp_path / "a.csv"
    path.write_text('\ufeffTransactionID,DeviceInfo,TransactionAmt,isFraud\n1,,,0\n2,"",NaN,1\n\n3,x,1e3,', encoding="utf-8")
    df = read_csv_export(spark, str(path))
    assert [tuple(r) for r in df.orderBy("TransactionID").collect()] == [(1, None, None, 0), (2, None, None, 1), (3, "x", 1000.0, None)]
    assert dict(df.dtypes) == {"TransactionID": "bigint", "DeviceInfo": "string", "TransactionAmt": "double", "isFraud": "int"}


def test_faulty_exports(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv_export(spark, str(tmp_path / "none.csv"))
    (tmp_path / "open.csv").write_text('TransactionID,DeviceInfo\n1,"never closed\n2,x\n')
    with pytest.raises(Exception, match="ends inside a quoted field"):
        read_csv_export(spark, str(tmp_path / "open.csv")).collect()
    (tmp_path / "wrong.csv").write_text("TransactionID,DeviceInfo\none,x\n")
    with pytest.raises(Exception):
        read_csv_export(spark, str(tmp_path / "wrong.csv")).collect()
    with pytest.raises(ValueError, match="lacks"):
        read_csv_export(spark, str(tmp_path / "wrong.csv"), required=["card1"])
    (tmp_path / "empty.csv").write_text("")
    with pytest.raises(ValueError, match="without a header"):
        read_csv_export(spark, str(tmp_path / "empty.csv"))


def test_preparation_from_csv_replaces_earlier_output(spark, tmp_path):
    header = ["TransactionID", "isFraud", "TransactionDT", "TransactionAmt", "card1", "card2", "card3", "card4", "card5", "card6",
              "addr1", "addr2", "P_emaildomain"]
    payments = [[i, i % 2, 100 * i, 1.5, 7, 1.0, "", "visa", "", "debit", "", "", "a,b"] for i in range(11)]
    write(tmp_path / "payments.csv", payments, header)
    write(tmp_path / "identity.csv", [(3, 'x\n"y"', 0, "mobile")], ["TransactionID", "DeviceInfo", "id_01", "DeviceType"])
    from payhist.sources.prepared import read_split

    for _ in range(2):
        rows = preparation.prepare_splits_from_csv(
            spark, str(tmp_path / "payments.csv"), str(tmp_path / "identity.csv"), str(tmp_path / "out")).orderBy("TransactionID").collect()
    assert [r["split"] for r in rows] == ["train"] * 8 + ["val"] + ["test"] * 2
    assert {r["ClientID"] for r in rows} == {"7-1.0--1.0-visa--1.0-debit--1.0--1.0-a,b"}
    assert [r["DeviceInfo"] for r in rows] == [None] * 3 + ['x\n"y"'] + [None] * 7
    assert read_split(spark, str(tmp_path / "out")).count() == 11


def test_payments_are_parsed_once(spark, tmp_path, monkeypatch):
    header = ["isFraud", "TransactionID", "TransactionDT", "card1", "card2", "card3", "card4", "card5", "card6", "addr1", "addr2", "P_emaildomain",
              "TransactionAmt"]
    write(tmp_path / "payments.csv", [[0, i, 10 * i, *[""] * 9, 1.5] for i in range(5)], header)
    write(tmp_path / "identity.csv", [(3, "x")], ["TransactionID", "DeviceInfo"])
    plans, kept = [], preparation.write_prepared

    def noted(rows, out_base):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return kept(rows, out_base)

    monkeypatch.setattr(preparation, "write_prepared", noted)
    found = preparation.prepare_splits_from_csv(spark, str(tmp_path / "payments.csv"), str(tmp_path / "identity.csv"))
    assert found.count() == 5
    # The join still parses the identity records, which nothing else reads.
    assert set(re.findall(r"from_csv\(StructField\((\w+)", plans[0])) == {"TransactionID"}


def test_preparation_keeps_odd_rows(spark, tmp_path):
    header = ["TransactionID", "isFraud", "TransactionDT", "card1", "card2", "card3", "card4", "card5", "card6", "addr1", "addr2",
              "P_emaildomain", "TransactionAmt"]
    gaps = [""] * 9
    # Made up: a payment and an identity record that come twice, a payment without id, one without time, and text over two lines.
    payments = [[1, 0, 0, *gaps, 1], [1, 0, 0, *gaps, 1], ["", 1, 100, *gaps, "NaN"], [2, 0, "", *gaps, 2], [3, 0, 50, *gaps[1:], "a\nb", 3]]
    write(tmp_path / "payments.csv", payments, header)
    write(tmp_path / "identity.csv", [(1, "x"), (1, "x"), ("", "y"), (9, "z")], ["TransactionID", "DeviceInfo"])
    rows = preparation.prepare_splits_from_csv(spark, str(tmp_path / "payments.csv"), str(tmp_path / "identity.csv")).collect()
    unknown = "-1--1.0--1.0-unknown--1.0-unknown--1.0--1.0-"
    assert sorted(map(tuple, rows), key=repr) == sorted(
        [(1, f"{unknown}unknown", "train", 0, 1.0, "x")] * 4 + [(3, f"{unknown}a\nb", "train", 50, 3.0, None),
                                                             (None, f"{unknown}unknown", "test", 100, None, None)], key=repr)
