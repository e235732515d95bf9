"""Account for delivered market files: what was accepted, set aside, or sent before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.quarantine import quarantine
from rivulet.operators.records import LineLayout, is_valid_line


def audit(feeds: dict[str, tuple[DataFrame, LineLayout]], quarantine_path: str) -> DataFrame:
    """One row per feed and file: `feed, file_name, accepted, rejected, repeats`.

    `repeats` names the first file of the feed that brought the same lines in the same
    order earlier.  Files are compared by two 64-bit sums over their numbered lines, so no
    task holds a whole file.  Rejected lines go to the table at `quarantine_path`.
    """
    lines = reduce(
        DataFrame.unionByName,
        [
            log.select(
                F.lit(feed).alias("feed"), "file_name", "line_no", "arrived_at", "value", is_valid_line(F.col("value"), layout).alias("valid")
            )
            for feed, (log, layout) in feeds.items()
        ],
    )
    quarantine(lines.where(~F.col("valid")).select("feed", "file_name", "value"), quarantine_path, ("feed", "file_name"))

    counts = {"accepted": F.count_if("valid"), "rejected": F.count_if(~F.col("valid"))}
    return delivered_files(lines, counts).select("feed", "file_name", "accepted", "rejected", "repeats")


def delivered_files(lines: DataFrame, measures: dict[str, Column] | None = None) -> DataFrame:
    """One row per feed and file with `measures`, and the first file that it `repeats`, if any.

    `lines` has the columns of a landing log and `feed`.
    """
    total = lambda *columns: F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))
    files = lines.groupBy("feed", "file_name").agg(
        F.min("arrived_at").alias("landed"),
        F.count(F.lit(1)).alias("lines"),
        total("line_no", "value").alias("sum_a"),
        total("value", "line_no", F.lit("b")).alias("sum_b"),
        *[measure.alias(name) for name, measure in (measures or {}).items()],
    )
    content = ["feed", "lines", "sum_a", "sum_b"]
    first = files.groupBy(*content).agg(F.min(F.struct("landed", "file_name")).alias("first"))
    repeats = F.when(F.col("first.landed") < F.col("landed"), F.col("first.file_name"))
    return files.join(first, content).withColumn("repeats", repeats).drop("first", "landed", "lines", "sum_a", "sum_b")
