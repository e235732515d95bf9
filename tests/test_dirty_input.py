"""Damaged and unusual deliveries: nothing valid is lost, nothing invalid gets in.

All lines here are made up for the tests, broken ones on purpose.
"""

from __future__ import annotations

import time

import pytest

from rivulet.functions.parsing import decimal_or_null, is_decimal, is_epoch_ms
from rivulet.operators.records import PURCHASE_SCHEMA
from rivulet.sources.landing import landing_csv, landing_lines


@pytest.mark.parametrize("text", ["NaN", "1.5d", "Infinity", "1.5\r", "1.5\n", "\t1.5", ""])
def test_decimals_refuse_what_is_no_number(spark, text):
    row = spark.createDataFrame([(text,)], "v string").select(is_decimal("v"), decimal_or_null("v")).first()
    assert tuple(row) == (False, None)


def test_epoch_field_ending_in_a_line_break_is_refused(spark):
    rows = spark.createDataFrame([("1000\r",), ("1000\n",), ("1000",)], "v string").select(is_epoch_ms("v")).collect()
    assert [r[0] for r in rows] == [False, False, True]


def test_csv_amounts_follow_the_decimal_rule(spark, landing):
    shop = landing()
    amounts = ["1.5", "NaN", "1.5d", "Infinity", "-2", ""]
    shop.land(["transactionId,customerId,itemId,amountPaid", *(f"{k},1,1,{a}" for k, a in enumerate(amounts))])
    rows = landing_csv(spark, shop.root, PURCHASE_SCHEMA, header=True, stream=False).orderBy("transactionId").collect()
    assert [r.amountPaid for r in rows] == [1.5, None, None, None, -2.0, None]


def test_carriage_returns_stay_in_their_line(spark, landing):
    feed = landing()
    feed.land(["a\rb", "c\r"])
    assert sorted(r.value for r in landing_lines(spark, feed.root, stream=False).collect()) == ["a\rb", "c\r"]


def test_files_with_old_times_are_read_after_a_restart(spark, landing, folder):
    feed, now = landing("feed"), time.time()

    def run():
        lines = landing_lines(spark, feed.root).select("value")
        query = lines.writeStream.format("parquet").option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/state")
        query.trigger(availableNow=True).start().awaitTermination()

    feed.land(["new"], at=now)
    run()
    feed.land(["delivered late"], at=now - 8 * 86400)
    run()
    assert sorted(r.value for r in spark.read.parquet(f"{folder}/out").collect()) == ["delivered late", "new"]
