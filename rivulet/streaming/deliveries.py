"""Jobs whose results tell landed files apart, taking many files at a time.

A change feed holds the totals after each file, and a watermark moves on with each file, so
every file counts as a micro-batch of its own.  To run one for each costs a fixed time a file,
whatever its size.  Here one micro-batch of the stream, a *step*, takes files up to a number of
bytes.  Rows carry the number of their file as `batch`, and the results are those of one
micro-batch a file, wherever steps and runs end.

Steps hand on totals, open windows and event times in tables of the job folder.  A step that is
run again after a failure takes the same files and overwrites what it wrote.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.operators.late import interval_ms
from rivulet.operators.windows import windowed
from rivulet.sources.landing import landed_files
from rivulet.streaming.jobs import aside_path, job_paths
from rivulet.streaming.sinks import (
    BATCH_COLUMN,
    CurrentView,
    batch_writer,
    latest_snapshot,
    overwrite_batch,
    read_batches,
    run_to_end,
    state_width,
)

PROGRESS = "file long, newest long"
REFUSED = "file long, watermark timestamp, refused long"
BOUNDS = ("window_start", "window_end")


class Delivery:
    """The files that a step takes, oldest first, and the event times met before them.

    `files` has their paths by name, and `met` the newest event time up to each of the last files.
    """

    def __init__(self, spark: SparkSession, step: int, files: dict[str, str], met: dict[int, int | None]):
        self.spark, self.step, self.met = spark, step, met
        self.paths = list(files.values())
        first = max(met, default=-1) + 1
        self.files = range(first, first + len(files))
        self._numbers = spark.createDataFrame(list(zip(files, self.files)), f"file_name string, {BATCH_COLUMN} long")
        self.meet({})

    def numbered(self, rows: DataFrame) -> DataFrame:
        """The rows with the number of their file."""
        return rows.join(F.broadcast(self._numbers), "file_name")

    def meet(self, newest: dict[int, int]) -> None:
        """Take in the newest event time of each file, in microseconds."""
        for file in self.files:
            times = [time for time in (self.met.get(file - 1), newest.get(file)) if time is not None]
            self.met[file] = max(times, default=None)

    def watermark(self, file: int, delay: str) -> int | None:
        """Where the watermark stands for the rows of a file: it is two files behind."""
        return watermark(self.met.get(file - 2), delay)

    def is_late(self, delay: str) -> Column:
        """Whether a row's window had closed before its file came, by `batch` and `window_end`."""
        marks = F.array(*[F.lit(self.watermark(file, delay)).cast("long") for file in self.files])
        return is_closed(marks[(F.col(BATCH_COLUMN) - self.files.start).cast("int")])

    def in_time(self, parts: DataFrame, delay: str) -> DataFrame:
        """Windowed parts of the files without those that come after their window has closed.

        `parts` has the newest event time of each part as `newest`, in microseconds.
        """
        newest = parts.groupBy(BATCH_COLUMN).agg(F.max("newest").alias("newest")).collect()
        self.meet({row[BATCH_COLUMN]: row["newest"] for row in newest})
        return parts.where(~self.is_late(delay))


    def refused(self, parts: DataFrame, delay: str, rows: str) -> DataFrame:
        """For each file, its watermark and how many rows `in_time` leaves out; `rows` counts those of a part."""
        late = parts.where(self.is_late(delay)).groupBy(BATCH_COLUMN).agg(F.sum(rows).alias("refused"))
        marks = [(file, self.watermark(file, delay)) for file in self.files]
        found = self.spark.createDataFrame(marks, f"{BATCH_COLUMN} long, mark long").join(late, BATCH_COLUMN, "left")
        mark, count = F.timestamp_micros("mark").alias("watermark"), F.coalesce("refused", F.lit(0)).alias("refused")
        return found.select(F.col(BATCH_COLUMN).alias("file"), mark, count)


def watermark(newest: int | None, delay: str) -> int | None:
    return None if newest is None else newest - 1000 * interval_ms(delay)


def is_closed(mark: Column) -> Column:
    """Whether a window ended at or before a watermark in microseconds; never without one."""
    return F.coalesce(F.unix_micros("window_end") <= mark, F.lit(False))


def take_files(
    spark: SparkSession, root: str, work: str, take: Callable[[Delivery], None], *, files_at_once: int | None = None, partitions: int | None = None
) -> tuple[int, int | None]:
    """Hand all newly landed files to `take`, step by step; resumes from `work`.

    Returns the last step ever taken, or -1, and the newest event time met, in microseconds.
    """
    progress, checkpoint = posixpath.join(work, "progress"), job_paths(work)[1]
    keep = batch_writer(progress, keep_last=2)

    def step(landed: DataFrame, number: int) -> None:
        met = {row["file"]: row["newest"] for row in read_batches(spark, progress, PROGRESS).where(F.col(BATCH_COLUMN) == number - 1).collect()}
        if number and not met:
            raise ValueError(f"{work} holds a checkpoint without the progress of its files; use a new folder")
        paths = {row["file_name"]: row["path"] for row in landed.orderBy("arrived_at", "file_name").collect()}
        delivery = Delivery(spark, number, paths, met)
        take(delivery)
        keep(spark.createDataFrame(sorted(delivery.met.items())[-2:], PROGRESS), number)

    files = landed_files(spark, root, max_files_per_trigger=files_at_once)
    with state_width(spark, partitions, empty_batches=False):
        run_to_end(files.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    last = read_batches(spark, progress, PROGRESS).orderBy(F.desc(BATCH_COLUMN), F.desc("file")).first()
    return (last[BATCH_COLUMN], last["newest"]) if last else (-1, None)


def overwrite_files(rows: DataFrame, path: str) -> None:
    """Write each file's rows as partition `batch=<number>` of the table, in place of what it held."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet(path)


@dataclass(frozen=True)
class FileTotals:
    """A running aggregate over landed files.

    `read` gives the rows of a delivery: `batch`, the keys (text), and a column for each of the
    `measures`, which have their types.  `merge` aggregates a measure, and its own results, such as
    a sum or a maximum.  `result` makes the columns to return, all doubles, from the measures.
    `window` names the time column, the size of tumbling windows and the delay of the watermark.
    `aside` gives rows of a delivery to set aside.  `rows`, a measure that counts rows, is asked for
    to keep an account of late ones (`refused_rows`).
    """

    read: Callable[[Delivery], DataFrame]
    keys: tuple[str, ...]
    measures: dict[str, str]
    result: dict[str, Column]
    merge: Callable[[str], Column] = F.sum
    window: tuple[str, str, str] | None = None
    aside: Callable[[Delivery], DataFrame] | None = None
    rows: str | None = None

    @property
    def groups(self) -> tuple[str, ...]:
        return (*self.keys, *BOUNDS) if self.window else self.keys

    def schema(self, columns: dict[str, str]) -> str:
        """The groups and these columns, as a schema."""
        kinds = dict.fromkeys(self.keys, "string") | (dict.fromkeys(BOUNDS, "timestamp") if self.window else {}) | columns
        return ", ".join(f"{name} {kind}" for name, kind in kinds.items())

    def parts(self, delivery: Delivery) -> DataFrame:
        """The measures of each file and group."""
        rows, merged = self.read(delivery), {m: self.merge(m) for m in self.measures}
        if not self.window:
            return rows.groupBy(BATCH_COLUMN, *self.keys).agg(*[column.alias(name) for name, column in merged.items()])
        time, size, _ = self.window
        return windowed(rows, time, size, merged | {"newest": F.max(F.unix_micros(time))}, keys=(BATCH_COLUMN, *self.keys))

    def merged(self, parts: DataFrame) -> DataFrame:
        return parts.groupBy(*self.groups).agg(*[self.merge(m).alias(m) for m in self.measures])

    def running(self, parts: DataFrame) -> DataFrame:
        """The measures after each file that changed them; parts without a file came before."""
        upto = Window.partitionBy(*self.groups).orderBy(F.asc_nulls_first(BATCH_COLUMN)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return parts.withColumns({m: self.merge(m).over(upto) for m in self.measures}).where(F.col(BATCH_COLUMN).isNotNull())

    def results(self, rows: DataFrame, *more: str) -> DataFrame:
        return rows.select(*more, *self.groups, *[column.alias(name) for name, column in self.result.items()])


def _totals(spark: SparkSession, work: str, totals: FileTotals, before: int | None = None) -> DataFrame:
    """The totals that the last step (before a step) has handed on."""
    return latest_snapshot(spark, posixpath.join(work, "totals"), totals.schema(totals.measures), before=before)


def _run(spark: SparkSession, root: str, work: str, totals: FileTotals, write: Callable, **options) -> tuple[int, int | None]:
    """Keep the totals in `work`, and `write` from the old ones and the new parts of each step."""
    keep = batch_writer(posixpath.join(work, "totals"), keep_last=2)

    def take(delivery: Delivery) -> None:
        if totals.aside:
            overwrite_files(totals.aside(delivery), aside_path(work))
        parts = totals.parts(delivery).persist()
        try:
            new = delivery.in_time(parts, totals.window[2]) if totals.window else parts
            if totals.window and totals.rows:
                overwrite_batch(delivery.refused(parts, totals.window[2], totals.rows), delivery.step, posixpath.join(work, "refused"))
            new = new.select(BATCH_COLUMN, *totals.groups, *totals.measures)
            both = new.unionByName(_totals(spark, work, totals, delivery.step).withColumn(BATCH_COLUMN, F.lit(None).cast("long")))
            closed = is_closed(F.lit(delivery.watermark(delivery.files.stop, totals.window[2]))) if totals.window else F.lit(False)
            write(delivery.step, both, closed)
            keep(totals.merged(both).where(~closed), delivery.step)
        finally:
            parts.unpersist()

    return take_files(spark, root, work, take, **options)


def _result_schema(totals: FileTotals) -> str:
    return totals.schema(dict.fromkeys(totals.result, "double"))


def change_feed(spark: SparkSession, root: str, work: str, totals: FileTotals, **options) -> DataFrame:
    """For each file, the new value of every group that it changed."""
    out = job_paths(work)[0]

    def write(_step: int, parts: DataFrame, _closed: Column) -> None:
        feed = totals.results(totals.running(parts), BATCH_COLUMN)
        overwrite_files(feed.hint("rebalance", F.col(BATCH_COLUMN)), out)

    _run(spark, root, work, totals, write, **options)
    return read_batches(spark, out, _result_schema(totals)).select(BATCH_COLUMN, *totals.groups, *totals.result)


def current_view(spark: SparkSession, root: str, work: str, totals: FileTotals, **options) -> DataFrame:
    """The newest value of every group, read from the change feed."""
    feed = change_feed(spark, root, work, totals, **options)
    view = CurrentView(spark, job_paths(work)[0], posixpath.join(work, "view"), list(totals.groups), _result_schema(totals))
    newest = feed.agg(F.max(BATCH_COLUMN)).first()[0]
    if newest is not None:
        view.fold(newest)
    return view.read()


def closed_windows(spark: SparkSession, root: str, work: str, totals: FileTotals, **options) -> DataFrame:
    """Every window once, after the watermark has passed its end.

    The next file may still add to windows that the last one closed.  They go to the partition
    of the next step, which writes them again in their place.
    """
    out, delay = job_paths(work)[0], totals.window[2]

    def write(step: int, parts: DataFrame, closed: Column) -> None:
        overwrite_batch(totals.results(totals.merged(parts).where(closed)), step, out)

    step, newest = _run(spark, root, work, totals, write, **options)
    closed_last = is_closed(F.lit(watermark(newest, delay)))
    overwrite_batch(totals.results(_totals(spark, work, totals).where(closed_last)), step + 1, out)
    return read_batches(spark, out, _result_schema(totals)).drop(BATCH_COLUMN)


def refused_rows(spark: SparkSession, work: str) -> DataFrame:
    """For each file that a job in `work` took: `file, watermark, refused`, the rows that came too late."""
    return read_batches(spark, posixpath.join(work, "refused"), REFUSED).drop(BATCH_COLUMN)
