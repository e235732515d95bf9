"""Jobs that number files take many at a time, with the results of one micro-batch a file.

All feed lines are made up for the tests.
"""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from rivulet.operators.records import TRADES, parse_records
from rivulet.operators.windows import windowed
from rivulet.plans import trades
from rivulet.sources.landing import landing_lines
from rivulet.streaming import jobs


def rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in df.collect())


def steps(work):
    return [name for name in os.listdir(os.path.join(work, "checkpoint", "commits")) if name.isdigit()]


def second(draw, file):
    return file * 20 + draw.randrange(60, 120)


def quote_lines(draw, file):
    return [f"{draw.choice('aab')},{draw.randrange(1, 9)}.5,{1000 * second(draw, file)}" for _ in range(9)] + ["no quote"]


def trade_lines(draw, file):
    return [f"{1000 * second(draw, 3 * file)} {draw.choice('xy')} {draw.randrange(1, 9)}" for _ in range(9)]


def tick_lines(draw, file):
    stamp = lambda s: f"2026-03-02 14:{s // 60:02}:{s % 60:02}"
    return [f"{stamp(second(draw, file))},{draw.choice('xy')},{draw.randrange(1, 99)}" for _ in range(9)]


def test_closed_windows_equal_those_of_a_stream_with_a_file_per_batch(spark, landing, folder):
    draw, feed = random.Random(7), landing()
    for file in range(6):
        feed.land(trade_lines(draw, file))
    lines = parse_records(landing_lines(spark, feed.root), TRADES)
    sums = windowed(lines, "eventTime", "1 minute", {"sum_value": F.sum("value")}, keys=("symbol",), delay="2 seconds")
    plain = jobs.append_windows(sums, f"{folder}/plain", {"sum_value": "value.sum"}, partitions=2)
    assert rows(trades.minute_notional_closed(spark, feed.root, f"{folder}/job")) == rows(plain) != []
