"""The windowed mean of quotes with an account of every line: counted, late or invalid.

Spark's own watermark drops late rows without a trace.  This job keeps the watermark itself,
by the same rule: a file's rows are refused if their window ended at or before the newest event
time of the files up to two before it, less the delay.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.records import QUOTES, is_valid_line, parse_records, record_columns
from rivulet.operators.windows import windowed
from rivulet.plans.quotes import DELAY, WINDOW
from rivulet.sources.landing import landing_lines
from rivulet.streaming.deliveries import Delivery, overwrite_files, take_files
from rivulet.streaming.jobs import job_paths
from rivulet.streaming.sinks import overwrite_batch, read_batches

SUMS = "id string, window_start timestamp, window_end timestamp, total double, quotes long"


def quote_line_outcomes(spark: SparkSession, root: str, work: str, *, files_at_once: int | None = None) -> DataFrame:
    """Work new quote files in, and return `batch, file_name, value, outcome` for every line so far.

    `batch` numbers the files.  The same run adds the counted lines to the windowed mean, which
    `window_means` reads.  A step that is run again after a failure replaces what it wrote in any
    table in `work`, and a restart changes no outcome.
    """
    out, sums = job_paths(work)[0], posixpath.join(work, "sums")

    def judge(delivery: Delivery) -> None:
        lines = delivery.numbered(landing_lines(spark, root, stream=False, files=delivery.paths))
        measures = {"total": F.sum("price"), "quotes": F.count("price"), "newest": F.max(F.unix_micros("timeStamp"))}
        parts = windowed(parse_records(lines, QUOTES, keep=("batch",)), "timeStamp", WINDOW, measures, keys=("batch", "id")).persist()
        try:
            counted = delivery.in_time(parts, DELAY).groupBy("id", "window_start", "window_end")
            overwrite_batch(counted.agg(F.sum("total").alias("total"), F.sum("quotes").alias("quotes")), delivery.step, sums)
        finally:
            parts.unpersist()

        value = F.col("value")
        # A window of a null time would drop the row, so invalid lines get some time for it.
        time = F.coalesce(F.when(is_valid_line(value, QUOTES), record_columns(value, QUOTES)["timeStamp"]), F.timestamp_seconds(F.lit(0)))
        timed = lines.withColumn("time", time).withColumn("window_end", F.window("time", WINDOW).end)
        late = delivery.is_late(DELAY)
        outcome = F.when(~is_valid_line(value, QUOTES), "invalid").when(late, "late").otherwise("counted")
        overwrite_files(timed.select("batch", "file_name", "value", outcome.alias("outcome")), out)

    take_files(spark, root, work, judge, files_at_once=files_at_once)
    return read_batches(spark, out, "file_name string, value string, outcome string").select("batch", "file_name", "value", "outcome")


def window_means(spark: SparkSession, work: str) -> DataFrame:
    """The mean per id and window over all lines that `quote_line_outcomes` counted in `work`."""
    sums = read_batches(spark, posixpath.join(work, "sums"), SUMS).groupBy("window_start", "window_end", "id")
    return sums.agg((F.sum("total") / F.sum("quotes")).alias("avg_price"))
