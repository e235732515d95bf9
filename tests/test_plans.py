"""Plan shape: parsing stays in the JVM, stateless jobs keep no state, scans read only what they use."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from rivulet.operators.aggregates import map_groups
from rivulet.operators.records import QUOTES, parse_records
from rivulet.operators.windows import windowed
from rivulet.sources.landing import landing_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _stream_plan(df) -> str:
    return df._jdf.queryExecution().analyzed().toString()


def test_grouped_map_is_the_one_python_step(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, v long")
    out = map_groups(df, ("k",), lambda t: pa.table({"k": t.column("k").slice(0, 1), "n": pa.array([t.num_rows], pa.int64())}), "k string, n long")
    assert "FlatMapGroupsInArrow" in _plan(out)
    assert sorted(tuple(r) for r in out.collect()) == [("a", 2), ("b", 1)]


def test_scan_reads_only_the_value_column(spark, folder):
    path = f"{folder}/log.parquet"
    spark.createDataFrame([(1, "f", 1, "X,1,2")], "line_id long, file_name string, line_no int, value string").write.parquet(path)
    plan = _plan(parse_records(spark.read.parquet(path), QUOTES))
    assert "ReadSchema: struct<value:string>" in plan


def test_windowed_stream_uses_a_watermark(spark, landing):
    land = landing()
    land.land(["A,1,1000"])
    quotes = parse_records(landing_lines(spark, land.root), QUOTES)
    plan = _stream_plan(windowed(quotes, "timeStamp", "10 seconds", {"m": F.max("price")}, keys=("id",), delay="2 seconds"))
    assert "EventTimeWatermark" in plan
