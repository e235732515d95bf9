"""Jobs that compare lines across files and feeds, on small hand-worked cases."""

from __future__ import annotations

import datetime as dt

from rivulet.operators.asof import with_latest
from rivulet.plans import ledger
from rivulet.plans.ledger import purchase_ledger


def at(second: int) -> dt.datetime:
    return dt.datetime(2026, 3, 2, 10) + dt.timedelta(seconds=second)


def test_latest_fact_crosses_slices_and_ties_take_the_highest(spark):
    rows = spark.createDataFrame([("A", at(0)), ("A", at(5)), ("A", at(9000)), ("B", at(5))], "k string, t timestamp")
    facts = spark.createDataFrame(
        [("A", at(5), 1.0), ("A", at(5), 3.0), ("A", at(4), 9.0), ("b", at(1), 7.0)], "id string, at timestamp, price double"
    )
    found = with_latest(rows, facts, key="k", time="t", fact_key="id", fact_time="at", fact_value="price", slice_ms=1000)
    got = {(r.k, r.t): r.latest and r.latest.value for r in found.collect()}
    assert got == {("A", at(0)): None, ("A", at(5)): 3.0, ("A", at(9000)): 3.0, ("B", at(5)): None}


HEADER = "transactionId,customerId,itemId,amountPaid"


def test_ledger_follows_corrections_over_restarts(spark, landing, folder):
    tills = landing()
    tills.land([HEADER, "1,c,i,5", "1,c,i,6", "2,c,i,NaN", ",c,i,1", ",c,i,1"])
    first = {tuple(r) for r in purchase_ledger(spark, tills.root, f"{folder}/job").collect()}
    assert first == {("1", "c", "i", 6.0, 5.0, 2), ("2", "c", "i", None, None, 1), (None, "c", "i", 1.0, 1.0, 1)}
    tills.land([HEADER, "2,c,j,4", "1,,i,7"])
    rows = [tuple(r) for r in purchase_ledger(spark, tills.root, f"{folder}/job").collect()]
    assert set(rows) == {("1", None, "i", 7.0, 5.0, 3), ("2", "c", "j", 4.0, None, 2), (None, "c", "i", 1.0, 1.0, 1)}
    assert sum(r[-1] for r in rows) == 7


def test_ledger_does_not_depend_on_how_files_are_batched(spark, landing, folder):
    tills = landing()
    for amount in (3, 1, 2):
        tills.land([HEADER, f"1,c,i,{amount}"])
    for files in (1, 3):
        rows = purchase_ledger(spark, tills.root, f"{folder}/by{files}", files_per_batch=files).collect()
        assert [tuple(r) for r in rows] == [("1", "c", "i", 2.0, 3.0, 3)]


def test_ledger_parts_are_folded(spark, landing, folder, monkeypatch):
    monkeypatch.setattr(ledger, "FOLDED_BATCHES", 2)
    tills = landing()
    for amount in (3, 1, 2, 5, 4):
        tills.land([HEADER, f"1,c,i,{amount}", ",c,i,1"])
    rows = purchase_ledger(spark, tills.root, f"{folder}/job").collect()
    assert sorted((tuple(r) for r in rows), key=str) == [("1", "c", "i", 4.0, 3.0, 5)] + [(None, "c", "i", 1.0, 1.0, 1)] * 5
    # A micro-batch writes its own two purchases, not the ledger.
    assert spark.read.parquet(f"{folder}/job/out").groupBy("batch").count().where("count <> 2").count() == 0
