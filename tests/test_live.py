"""Live profiles do not depend on how payments arrive."""

from __future__ import annotations

import random

from payhist.plans import live


def rows_of(df) -> list:
    return sorted(map(tuple, df.collect()), key=repr)


def test_any_batches_and_restarts_give_the_same(spark, sf_small, tmp_path):
    payments = spark.read.parquet(f"{sf_small}/transactions.parquet").limit(400).toPandas()
    schema = spark.read.parquet(f"{sf_small}/transactions.parquet").schema
    # Copies arrive long after the payment they repeat.
    order = list(range(len(payments))) + list(range(0, len(payments), 5))
    random.Random(1).shuffle(order)
    records = payments.astype(object).where(payments.notna(), None).values.tolist()
    for f in schema.fields:
        if f.dataType.typeName() in ("long", "integer"):
            at = schema.fieldNames().index(f.name)
            for r in records:
                r[at] = None if r[at] is None else int(r[at])
    make = lambda places: spark.createDataFrame([records[i] for i in places], schema).coalesce(1)
    incoming, base = str(tmp_path / "incoming"), str(tmp_path / "profiles")
    for start in range(0, len(order), 120):
        make(order[start:start + 120]).write.mode("append").parquet(incoming)
        if start in (0, 240):
            # The stream ends here and is taken up again with what arrives later.
            live.follow_payments(live.payment_stream(spark, incoming, files_per_batch=1), base)
    live.follow_payments(live.payment_stream(spark, incoming, files_per_batch=1), base)
    live.follow_payments(live.payment_stream(spark, incoming), base)
    found = live.current_profiles(spark, base)
    want = live.running_profiles(live.tables.nan_as_null(make(range(len(records)))))
    assert rows_of(found) == rows_of(want)
    assert sum(r["payments"] for r in found.collect()) == payments["TransactionID"].nunique()
