"""Per-micro-batch behaviour of the streaming jobs on small landed files.

Each landed file is one micro-batch (files are admitted one per trigger, oldest first).
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rivulet.operators.records import TICKS, parse_records
from rivulet.operators.windows import windowed
from rivulet.sources.landing import landing_lines
from rivulet.streaming import jobs

WATERMARK_BATCHES = [
    ["1000,A,10", "9999,A,30", "10000,B,5"],
    ["25000,A,7"],
    ["26000,A,6"],
    ["2000,A,99", "21000,A,50"],
]


def _ticks(spark, root):
    return parse_records(landing_lines(spark, root), TICKS)


def _land_all(landing, batches):
    land = landing()
    for lines in batches:
        land.land(lines)
    return land


def _by_batch(rows, *cols):
    out = {}
    for r in rows:
        out.setdefault(r["batch"], set()).add(tuple(r[c] for c in cols))
    return out


def _sec(ts):
    return int(ts.timestamp())


def test_update_mode_emits_touched_windows_and_drops_late_rows(spark, landing, folder):
    land = _land_all(landing, WATERMARK_BATCHES)
    result = windowed(_ticks(spark, land.root), "time", "10 seconds", {"max_value": F.max("value")},
                      keys=("symbol",), delay="500 milliseconds")
    feed = jobs.update_feed(result, os.path.join(folder, "job"), partitions=2).collect()
    got = {b: {(s, _sec(w), m) for s, w, m in rows} for b, rows in _by_batch(feed, "symbol", "window_start", "max_value").items()}
    assert got == {
        0: {("A", 0, 30.0), ("B", 10, 5.0)},
        1: {("A", 20, 7.0)},
        2: {("A", 20, 7.0)},
        3: {("A", 20, 50.0)},
    }


def test_append_mode_writes_each_closed_window_once(spark, landing, folder):
    land = _land_all(landing, WATERMARK_BATCHES)
    result = windowed(_ticks(spark, land.root), "time", "10 seconds", {"max_value": F.max("value")},
                      keys=("symbol",), delay="500 milliseconds")
    rows = jobs.append(result, os.path.join(folder, "job"), partitions=2).collect()
    assert sorted((r.symbol, _sec(r.window_start), r.max_value) for r in rows) == [("A", 0, 30.0), ("B", 10, 5.0)]


def test_mean_in_append_mode_with_a_two_second_delay(spark, landing, folder):
    land = _land_all(landing, WATERMARK_BATCHES)
    result = windowed(_ticks(spark, land.root), "time", "10 seconds", {"avg": F.avg("value")},
                      keys=("symbol",), delay="2 seconds")
    rows = jobs.append(result, os.path.join(folder, "job"), partitions=2).collect()
    assert sorted((r.symbol, _sec(r.window_start), r.avg) for r in rows) == [("A", 0, 20.0), ("B", 10, 5.0)]


def test_complete_mode_keeps_every_row(spark, landing, folder):
    land = _land_all(landing, WATERMARK_BATCHES)
    sums = windowed(_ticks(spark, land.root), "time", "10 seconds", {"s": F.sum("value")})
    rows = jobs.complete(sums, os.path.join(folder, "job"), sort_by="window_start", partitions=2).collect()
    assert [(_sec(r.window_start), r.s) for r in rows] == [(0, 139.0), (10, 5.0), (20, 63.0)]


def test_one_batch_lag_keeps_a_row_right_after_the_watermark_jumps(spark, landing, folder):
    land = _land_all(landing, [["1000,A,10"], ["25000,A,7"], ["2000,A,99"]])
    result = windowed(_ticks(spark, land.root), "time", "10 seconds", {"m": F.max("value")},
                      keys=("symbol",), delay="500 milliseconds")
    feed = jobs.update_feed(result, os.path.join(folder, "job"), partitions=2).collect()
    assert ("A", 0, 99.0) in {(r.symbol, _sec(r.window_start), r.m) for r in feed if r.batch == 2}


def test_closing_border_needs_the_window_end_behind_the_watermark(spark, landing, folder):
    for last, expected in (("12000", [("A", 0, 10.0)]), ("11999", [])):
        land = _land_all(lambda: landing(f"landing-{last}"), [["1000,A,10"], [f"{last},A,7"]])
        result = windowed(_ticks(spark, land.root), "time", "10 seconds", {"avg": F.avg("value")},
                          keys=("symbol",), delay="2 seconds")
        rows = jobs.append(result, os.path.join(folder, f"job-{last}"), partitions=2).collect()
        assert [(r.symbol, _sec(r.window_start), r.avg) for r in rows] == expected


def test_running_mean_is_not_a_mean_of_batch_means(spark, landing, folder):
    land = _land_all(landing, WATERMARK_BATCHES)
    means = _ticks(spark, land.root).groupBy("symbol").agg(F.avg("value").alias("m"))
    feed = jobs.update_feed(means, os.path.join(folder, "job"), partitions=2).collect()
    got = _by_batch(feed, "symbol", "m")
    assert got[0] == {("A", 20.0), ("B", 5.0)}
    assert got[1] == {("A", 47 / 3)}
    assert got[2] == {("A", 13.25)}
    assert got[3] == {("A", 202 / 6)}


def _purchases(land, rows):
    land.land(["transactionId,customerId,itemId,amountPaid"] + [f"t{c}{a},{c},i,{a}" for c, a in rows])


def test_complete_mode_keeps_only_the_newest_snapshots_of_its_run(spark, landing, folder):
    land = _land_all(landing, WATERMARK_BATCHES)
    sums = windowed(_ticks(spark, land.root), "time", "10 seconds", {"s": F.sum("value")})
    work = os.path.join(folder, "job")
    rows = jobs.complete(sums, work, partitions=2).collect()
    assert sorted((_sec(r.window_start), r.s) for r in rows) == [(0, 139.0), (10, 5.0), (20, 63.0)]
    assert sorted(n for n in os.listdir(os.path.join(work, "out")) if n.startswith("batch=")) == ["batch=2", "batch=3"]
