"""The batch replay of the watermark rule agrees with what the stream keeps."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rivulet.operators.late import kept_rows, late_rows
from rivulet.operators.records import TICKS, parse_records
from rivulet.operators.windows import windowed
from rivulet.sources.landing import landing_lines
from rivulet.streaming import jobs
from rivulet.streaming.sinks import batch_positions

BATCHES = [
    ["1000,A,10", "9999,A,30", "10000,B,5"],
    ["25000,A,7"],
    ["26000,A,6", "15000,B,1"],
    ["2000,A,99", "21000,A,50", "24000,B,3"],
    ["40000,A,1"],
    ["15100,A,2", "31000,B,8"],
]


def test_replayed_watermark_matches_the_stream(spark, landing, folder):
    land = landing()
    for lines in BATCHES:
        land.land(lines)
    lines = landing_lines(spark, land.root, stream=False)
    ticks = parse_records(lines, TICKS, keep=("file_name",)).join(batch_positions(lines), "file_name")
    late = late_rows(ticks, "time", "10 seconds", "500 milliseconds")
    assert sorted((r.batch, int(r.time.timestamp() * 1000)) for r in late.collect()) == [(3, 2000), (5, 15100)]
    kept = kept_rows(ticks, "time", "10 seconds", "500 milliseconds")
    expected = kept.groupBy("symbol", F.window("time", "10 seconds").start.alias("w")).agg(F.max("value").alias("m"))

    stream = windowed(parse_records(landing_lines(spark, land.root), TICKS), "time", "10 seconds",
                      {"m": F.max("value")}, keys=("symbol",), delay="500 milliseconds")
    view = jobs.update_view(stream, os.path.join(folder, "job"), ["symbol", "window_start"], partitions=2)
    got = sorted((r.symbol, r.window_start, r.m) for r in view.collect())
    assert got == sorted((r.symbol, r.w, r.m) for r in expected.collect())
