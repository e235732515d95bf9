"""Jobs over the whole market: a typed history of all feeds, and an index."""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.parsing import decimal_or_null, field, is_decimal, split_fields, utc_seconds
from rivulet.operators.quarantine import add_new_sources
from rivulet.operators.records import QUOTES, LineLayout, is_valid_line, parse_records, record_columns
from rivulet.operators.running import running_sums
from rivulet.plans.intake import delivered_files

MINUTE, DAY = 60_000, 86_400_000


def instrument(name: Column) -> Column:
    """One spelling for all: without surrounding spaces, a-z as capitals."""
    return F.translate(F.trim(name), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _events(lines: DataFrame, layout: LineLayout | None) -> DataFrame:
    """The lines with `valid` and their typed event; without a layout they are CSV ticks."""
    value = F.col("value")
    if layout:
        typed, valid = record_columns(value, layout), is_valid_line(value, layout)
        symbol, number, time = typed[layout.key_name], typed[layout.number_name], typed[layout.time_name]
    else:
        fields = split_fields(value, ",")
        symbol, number, time = field(fields, 1), decimal_or_null(field(fields, 2)), utc_seconds(field(fields, 0))
        valid = (F.size(fields) >= 3) & time.isNotNull() & is_decimal(field(fields, 2))
    name = instrument(symbol)
    event = F.struct(F.when(name != "", name).alias("symbol"), number.alias("value"), time.alias("eventTime"))
    return lines.select("file_name", "value", valid.alias("valid"), event.alias("event"))


def load_history(feeds: dict[str, tuple[DataFrame, LineLayout | None]], work: str) -> DataFrame:
    """Add the market files that are new to the history kept in `work`, and return all of it.

    The history has one row per valid line: `feed, symbol, value, eventTime`.  A file that
    brings the same lines as an earlier one of its feed is left out.  Invalid lines go to the
    table `aside`, with their feed and file.  Running again adds only files not yet loaded.
    """
    loaded = []
    for feed, (lines, layout) in feeds.items():
        repeats = delivered_files(lines.select("*", F.lit(feed).alias("feed"))).where("repeats is not null").select("file_name")
        first = _events(lines, layout).join(repeats, "file_name", "left_anti")
        loaded.append(first.select(F.lit(feed).alias("feed"), "file_name", "value", "valid", "event"))
    lines, source = reduce(DataFrame.unionByName, loaded), ("feed", "file_name")
    add_new_sources(lines.where(~F.col("valid")).select("feed", "file_name", "value"), posixpath.join(work, "aside"), source)
    events = lines.where("valid").select("feed", "file_name", "event.*")
    return add_new_sources(events, posixpath.join(work, "history"), source).drop("file_name")


def minute_index(quote_lines: DataFrame) -> DataFrame:
    """The market's index per minute with a quote: `minute, instruments, index_value`.

    It is 100 times the mean, over all instruments quoted so far, of the latest price divided
    by the first one.  Of quotes that share a time the highest counts.

    An instrument adds to a minute only by how much its ratio changed there, so minutes
    without a quote cost nothing.  Changes are added as decimals, which leaves no rounding
    behind; ratios from 10^12 on are added as doubles.
    """
    quotes = parse_records(quote_lines, QUOTES).where("price > 0")
    quotes = quotes.select(instrument(F.col("id")).alias("id"), F.unix_millis("timeStamp").alias("ms"), "price")
    start = lambda size: F.col("ms") - F.pmod("ms", F.lit(size))
    minutes = quotes.groupBy("id", start(MINUTE).alias("minute")).agg(
        F.max(F.struct("ms", "price"))["price"].alias("last"), F.min(F.struct("ms", (-F.col("price")).alias("under"))).alias("first")
    )
    history = Window.partitionBy("id").orderBy("minute")
    ratio = F.col("last") / -F.first("first.under").over(history)
    ratios = minutes.select("id", "minute", ratio.alias("ratio"))
    parts = {
        "small": F.when(F.col("ratio") < 1e12, F.col("ratio")).otherwise(0.0).cast("decimal(30,18)"),
        "large": F.when(F.col("ratio") < 1e12, 0.0).otherwise(F.col("ratio")),
    }
    changes = ratios.withColumns(parts).select(
        "minute",
        F.lag("minute").over(history).isNull().cast("long").alias("instruments"),
        *[(F.col(part) - F.coalesce(F.lag(part).over(history), F.lit(0))).alias(part) for part in parts],
    )
    columns = ["instruments", *parts]
    changes = changes.groupBy("minute").agg(*[F.sum(c).alias(c) for c in columns])
    changes = changes.withColumn("day", F.col("minute") - F.pmod("minute", F.lit(DAY)))
    known = running_sums(changes, columns, order="minute", bucket="day")
    value = 100 * (F.col("small").cast("double") + F.col("large")) / F.col("instruments")
    return known.select(F.timestamp_millis("minute").alias("minute"), "instruments", value.alias("index_value"))
