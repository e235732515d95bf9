"""Alerts for jumping prices, raised once each while quotes stream in."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.parsing import field, split_fields
from rivulet.operators.records import QUOTES, parse_records
from rivulet.sources.landing import landing_lines
from rivulet.streaming.jobs import FOLDED_BATCHES, job_paths
from rivulet.streaming.sinks import CurrentView, overwrite_batch, read_batches, run_to_end, write_batches

# A quote as the next one is compared with it; `exact` is the price as written.
QUOTE = "struct<time: timestamp, price: double, exact: decimal(34,16)>"
LAST = f"id string, quote {QUOTE}"
ALERTS = "id string, eventTime timestamp, price double, previous_time timestamp, previous_price double"


def with_previous(quotes: DataFrame, last: DataFrame) -> DataFrame:
    """The quotes that are newer than all earlier ones of their id, each with the one before it.

    `quotes` has `id, quote, part, row`: lines are ordered by part, then row.  `last` has the
    newest quote of each id before them.  Rows are sorted within a part of a file only, so an
    id that dominates the stream is spread over as many tasks as there are parts; what came
    before a part is taken from one row per id and part.
    """
    in_part = Window.partitionBy("id", "part").orderBy("row")
    before_row = in_part.rowsBetween(Window.unboundedPreceding, -1)
    before_part = Window.partitionBy("id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)

    def known_before(rows: DataFrame) -> DataFrame:
        # The quotes of earlier batches are a part of their own, which nulls put first.
        newest = rows.groupBy("id", "part").agg(F.max("quote").alias("quote"))
        newest = newest.unionByName(last.select("id", "quote"), allowMissingColumns=True)
        return newest.select("id", "part", F.max("quote").over(before_part).alias("known")).where("part is not null")

    newer = lambda than: than.isNull() | (F.col("quote.time") > than)
    rows = quotes.withColumn("seen", F.max("quote.time").over(before_row)).where(newer(F.col("seen"))).drop("seen")
    rows = rows.join(known_before(quotes), ["id", "part"]).where(newer(F.col("known.time"))).drop("known")
    rows = rows.withColumn("earlier", F.lag("quote").over(in_part)).join(known_before(rows), ["id", "part"])
    return rows.select("id", "quote", F.coalesce("earlier", "known").alias("previous"))


def jumped(percent: int) -> Column:
    """Whether `quote` differs from `previous` by that many percent of it or more.

    Exact for prices from 10^-6 to 10^18 with up to 16 decimals, others are compared as doubles.
    """

    def apart(price, before):
        return (price * 100 >= before * (100 + percent)) | (price * 100 <= before * (100 - percent))

    # Of 38 digits, the type of `exact` leaves the four that the products need.
    return F.coalesce(apart(F.col("quote.exact"), F.col("previous.exact")), apart(F.col("quote.price"), F.col("previous.price")))


def price_jumps(spark: SparkSession, root: str, work: str, *, percent: int = 5, files_per_batch: int | None = None) -> DataFrame:
    """Raise an alert for each quote whose price is `percent` or more off the id's quote before it.

    Lines count in the order in which they were delivered; those that aren't newer than all
    earlier ones of their id are ignored, as are prices of 0 or less.  The last quote of every
    id is kept in `work` by micro-batch, so neither restarts nor the size of micro-batches
    change the alerts, and a batch that is run again replaces its own.
    """
    out, checkpoint = job_paths(work)
    kept = posixpath.join(work, "last")
    view = CurrentView(spark, kept, posixpath.join(work, "view"), ["id"], LAST)
    stored: list[DataFrame] = []

    def find(batch: DataFrame, batch_id: int) -> DataFrame:
        if batch_id and batch_id % FOLDED_BATCHES == 0:
            view.fold(batch_id - 1)
        # Rows of a part stay in order within one partition, so the id orders them.
        lines = batch.withColumns({"part": F.struct("arrived_at", "file_name", "block"), "row": F.monotonically_increasing_id()})
        quotes = parse_records(lines, QUOTES, keep=("value", "part", "row")).where("price > 0")
        written = F.trim(field(split_fields("value", QUOTES.separator), QUOTES.number_index)).try_cast("decimal(34,16)")
        exact = F.when(F.col("price") >= 1e-6, written)
        quote = F.struct(F.col("timeStamp").alias("time"), "price", exact.alias("exact"))
        found = with_previous(quotes.select("id", quote.alias("quote"), "part", "row"), view.read(batch_id - 1)).persist()
        stored.append(found)
        overwrite_batch(found.groupBy("id").agg(F.max("quote").alias("quote")), batch_id, kept)
        return found.where(jumped(percent)).select(
            "id",
            F.col("quote.time").alias("eventTime"),
            F.col("quote.price").alias("price"),
            F.col("previous.time").alias("previous_time"),
            F.col("previous.price").alias("previous_price"),
        )

    lines = landing_lines(spark, root, max_files_per_trigger=files_per_batch, position="block")
    release = lambda _batch_id: stored.pop().unpersist()
    run_to_end(write_batches(lines, out, checkpoint, output_mode="append", transform=find, after=release))
    return read_batches(spark, out, ALERTS).drop("batch")
