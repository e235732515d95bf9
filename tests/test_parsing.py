from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rivulet.functions.parsing import decimal_or_null, is_decimal, is_epoch_ms, tokens
from rivulet.operators.records import QUOTES, TICKS, TRADES, parse_records, reject_lines

TOKEN_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("  ", []),
    ("a\tb", ["a\tb"]),
    ("Café café", ["Café", "café"]),
]


def test_tokens_follow_a_single_space_split(spark):
    df = spark.createDataFrame([(v,) for v, _ in TOKEN_CASES], "value string")
    got = [r["t"] for r in df.select(tokens("value").alias("t")).collect()]
    assert got == [want for _, want in TOKEN_CASES]


@pytest.mark.parametrize(
    "text, ok",
    [
        ("12", True), ("-3.5", True), ("+.5", True), ("1.", True), (" 7.25 ", True), ("1e3", True),
        ("2.5E-2", True), ("abc", False), ("", False), ("n/a", False), ("1,5", False), ("1.5d", False),
        ("NaN", False), ("--1", False), (None, False),
    ],
)
def test_decimal_rule(spark, text, ok):
    row = spark.createDataFrame([(text,)], "v string").select(is_decimal("v").alias("ok"), decimal_or_null("v").alias("x")).first()
    assert row["ok"] is ok
    assert (row["x"] is not None) is ok


@pytest.mark.parametrize(
    "text, ok",
    [("0", True), ("-12", True), ("123456789012345", True), ("1234567890123456", False), ("1.5", False),
     (" 12", False), ("12 ", False), ("", False), ("+1", False)],
)
def test_epoch_rule(spark, text, ok):
    assert spark.createDataFrame([(text,)], "v string").select(is_epoch_ms("v")).first()[0] is ok


def _lines(spark, values):
    return spark.createDataFrame([(f"f{i % 2}", v) for i, v in enumerate(values)], "file_name string, value string")


QUOTE_LINES = [
    "X,1.5,1000,extra",  # extra field ignored
    "X,1.5",  # too few fields
    "X,abc,1000",
    "X,1.5,10.5",  # fractional epoch
    "x ,2,0",  # id kept as written
    "Y; 1;2",
    "Z, 3.25 ,2000",  # spaces around the price are allowed
    "",
    "#heartbeat",
]


def test_quotes_parse_and_reject_partition_the_lines(spark):
    lines = _lines(spark, QUOTE_LINES)
    parsed = parse_records(lines, QUOTES).collect()
    rejected = reject_lines(lines, QUOTES).collect()
    assert len(parsed) + len(rejected) == len(QUOTE_LINES)
    assert [(r.id, r.price, r.timeStamp) for r in parsed] == [
        ("X", 1.5, dt.datetime(1970, 1, 1, 0, 0, 1)),
        ("x ", 2.0, dt.datetime(1970, 1, 1)),
        ("Z", 3.25, dt.datetime(1970, 1, 1, 0, 0, 2)),
    ]
    assert parse_records(lines, QUOTES).columns == ["id", "price", "timeStamp"]
    assert {r.value for r in rejected} == {"X,1.5", "X,abc,1000", "X,1.5,10.5", "Y; 1;2", "", "#heartbeat"}


def test_ticks_take_the_time_first(spark):
    rows = parse_records(_lines(spark, ["25000,A,7", "n/a,A,1", "1.5,B,2", "3000,B,n/a"]), TICKS).collect()
    assert [(r.time, r.symbol, r.value) for r in rows] == [(dt.datetime(1970, 1, 1, 0, 0, 25), "A", 7.0)]


def test_trades_split_at_every_single_space(spark):
    lines = _lines(spark, ["1000 A 5.5", "1000  A 5.5", "1000\tA\t5.5", "1000 A", "1000 A 5 odd-lot"])
    rows = parse_records(lines, TRADES).collect()
    assert [(r.symbol, r.value) for r in rows] == [("A", 5.5), ("A", 5.0)]
    assert reject_lines(lines, TRADES).count() == 3


def test_fail_policy_stops_at_the_first_bad_line(spark):
    lines = _lines(spark, ["X,1.5,1000", "X,abc,1000"])
    with pytest.raises(Exception, match="invalid line"):
        parse_records(lines, QUOTES, on_error="fail").collect()
    assert parse_records(lines.where(F.col("value") == "X,1.5,1000"), QUOTES, on_error="fail").count() == 1
