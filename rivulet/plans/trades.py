"""Trade jobs: `epochMs symbol amount` lines separated by single spaces.

A double space or a tab shifts or merges fields, so such lines are invalid.  Streaming jobs
set them aside in their work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.parsing import field, is_epoch_ms, split_fields
from rivulet.operators.asof import with_latest
from rivulet.operators.records import QUOTES, TRADES, accepted_and_rejected, is_valid_line, parse_records, reject_lines
from rivulet.operators.windows import windowed
from rivulet.sources.landing import landing_lines
from rivulet.streaming import jobs
from rivulet.streaming.deliveries import Delivery, FileTotals, closed_windows


def trade_stream(spark: SparkSession, root: str, files_per_batch: int | None = 1) -> tuple[DataFrame, DataFrame]:
    """Typed trades streamed from a landing folder, one file per micro-batch, and the invalid lines."""
    return accepted_and_rejected(landing_lines(spark, root, max_files_per_trigger=files_per_batch), TRADES)


def trade_rejects(lines: DataFrame) -> DataFrame:
    return reject_lines(lines, TRADES)


def with_reject_reason(rejects: DataFrame) -> DataFrame:
    """Rejected trade lines with the first rule that each breaks: field count, time or amount."""
    fields = split_fields("value", TRADES.separator)
    missing = [F.coalesce(field(fields, k), F.lit("")) == "" for k in range(3)]
    reason = (
        F.when(missing[0] | missing[1] | missing[2], "field count")
        .when(~is_epoch_ms(field(fields, TRADES.time_index)), "time")
        .otherwise("amount")
    )
    return rejects.withColumn("reason", reason)


def with_quote(trade_lines: DataFrame, quote_lines: DataFrame) -> DataFrame:
    """Every trade with the price in force for its instrument when it was made."""
    found = with_latest(
        parse_records(trade_lines, TRADES),
        parse_records(quote_lines, QUOTES),
        key="symbol",
        time="eventTime",
        fact_key="id",
        fact_time="timeStamp",
        fact_value="price",
    )
    latest = [F.col("latest.value").alias("price"), F.col("latest.time").alias("quoteTime")]
    return found.select("eventTime", "symbol", "value", *latest)


def parse_append(spark: SparkSession, root: str, work: str, *, files_per_batch: int | None = 1) -> DataFrame:
    """Parse trade lines and append the typed rows to a table; resumes without loss or repeats."""
    trades, rejects = trade_stream(spark, root, files_per_batch)
    return jobs.append(trades, work, aside=rejects)


def window_sum(
    spark: SparkSession, root: str, work: str, *,
    size: str = "100 seconds", partitions: int | None = None, files_per_batch: int | None = 1,
) -> DataFrame:
    """Traded value per event-time window across all symbols, no watermark; complete mode."""
    trades, rejects = trade_stream(spark, root, files_per_batch)
    sums = windowed(trades, "eventTime", size, {"sum_value": F.sum("value")})
    return jobs.complete(sums, work, partitions=partitions, aside=rejects)


def minute_notional_closed(
    spark: SparkSession,
    root: str,
    work: str,
    *,
    size: str = "1 minute",
    delay: str = "2 seconds",
    partitions: int | None = None,
    files_at_once: int | None = None,
) -> DataFrame:
    """Traded value per symbol and minute, each window written once after the watermark closes it.

    The watermark moves on with every file, however many are taken at once.
    """

    def lines(delivery: Delivery) -> DataFrame:
        return delivery.numbered(landing_lines(spark, root, stream=False, files=delivery.paths))

    def read(delivery: Delivery) -> DataFrame:
        return parse_records(lines(delivery), TRADES, keep=("batch",)).withColumnRenamed("value", "sum_value")

    def aside(delivery: Delivery) -> DataFrame:
        return lines(delivery).where(~is_valid_line(F.col("value"), TRADES)).select("file_name", "value", "batch")

    sums = FileTotals(
        read, ("symbol",), {"sum_value": "double"}, {"sum_value": F.col("sum_value")}, window=("eventTime", size, delay), aside=aside
    )
    return closed_windows(spark, root, work, sums, partitions=partitions, files_at_once=files_at_once)
