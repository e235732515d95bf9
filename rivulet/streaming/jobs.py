"""Run a streaming result to the end of the available input and read its table back.

Each helper starts the query with an available-now trigger (work through every file
already landed, one micro-batch per admitted group of files, then stop), waits for
it, and returns the result table as a batch DataFrame.  A job folder holds `out/`
(the result table) and `checkpoint/`; running the same job again on the same folder
resumes from the checkpoint and processes only new files.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rivulet.streaming.sinks import (
    CurrentView,
    latest_snapshot,
    read_batches,
    run_dry,
    run_to_end,
    write_append,
    write_batches,
    write_closed_windows,
    written_batches,
)

#: Micro-batches of an update-mode table that are folded into its base at once.
FOLDED_BATCHES = 100


def job_paths(work: str) -> tuple[str, str]:
    return posixpath.join(work, "out"), posixpath.join(work, "checkpoint")


def aside_path(work: str) -> str:
    """The table of what a job set aside, beside its result."""
    return posixpath.join(work, "aside")


def set_aside(spark: SparkSession, work: str, schema: str = "file_name string, value string") -> DataFrame:
    """The lines that a job in `work` set aside, with the micro-batch that met them."""
    return read_batches(spark, aside_path(work), schema)


def _schema_of(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def complete(
    result: DataFrame, work: str, *, sort_by: str | None = None, partitions: int | None = None, aside: DataFrame | None = None
) -> DataFrame:
    """Complete mode: every micro-batch writes the whole result; returns the newest snapshot.

    `sort_by` orders every snapshot, and the rows that are returned.
    """
    out, checkpoint = job_paths(work)
    schema = _schema_of(result)
    run_to_end(
        write_batches(result, out, checkpoint, output_mode="complete", partitions=partitions, sort_by=sort_by, aside=aside, aside_path=aside_path(work))
    )
    snapshot = latest_snapshot(result.sparkSession, out, schema)
    return snapshot.orderBy(sort_by) if sort_by else snapshot


def update_feed(result: DataFrame, work: str, *, partitions: int | None = None, aside: DataFrame | None = None) -> DataFrame:
    """Update mode: each micro-batch writes the keys it changed; returns the change feed."""
    out, checkpoint = job_paths(work)
    schema = _schema_of(result)
    run_to_end(write_batches(result, out, checkpoint, output_mode="update", partitions=partitions, aside=aside, aside_path=aside_path(work)))
    feed = read_batches(result.sparkSession, out, schema)
    return feed.select("batch", *[c for c in feed.columns if c != "batch"])


def update_view(
    result: DataFrame, work: str, keys: list[str], *, partitions: int | None = None, aside: DataFrame | None = None
) -> DataFrame:
    """Update mode, read as the current view: each key's newest value.

    The changes are folded into a base table now and then and at the end, so the view costs
    as much as its keys, however many micro-batches have been written.
    """
    out, checkpoint = job_paths(work)
    view = CurrentView(result.sparkSession, out, posixpath.join(work, "view"), keys, _schema_of(result))
    fold = lambda batch: view.fold(batch) if (batch + 1) % FOLDED_BATCHES == 0 else None
    run_to_end(
        write_batches(result, out, checkpoint, output_mode="update", partitions=partitions, aside=aside, aside_path=aside_path(work), after=fold)
    )
    batches = written_batches(read_batches(result.sparkSession, out, view.schema))
    if batches:
        view.fold(batches[-1])
    return view.read().select(*result.columns)


def append(result: DataFrame, work: str, *, partitions: int | None = None, aside: DataFrame | None = None) -> DataFrame:
    """Append mode into a Parquet table; returns the table.  See `append_windows` for windows."""
    out, checkpoint = job_paths(work)
    columns, spark = result.columns, result.sparkSession
    if aside is None:
        run_to_end(write_append(result, out, checkpoint, partitions=partitions))
        return spark.read.parquet(out).select(*columns)
    run_to_end(write_batches(result, out, checkpoint, output_mode="append", partitions=partitions, aside=aside, aside_path=aside_path(work)))
    return read_batches(spark, out, _schema_of(result)).select(*columns)


def append_windows(
    result: DataFrame, work: str, measures: dict[str, str], *, partitions: int | None = None, aside: DataFrame | None = None
) -> DataFrame:
    """Append mode for windows: each is written once the watermark has closed it; returns the table.

    A run may stop after any file: the table is that of an unbroken one.  `measures` tells how
    each measure follows from what Spark keeps for it, such as `value.sum / value.count`.
    """
    out, checkpoint = job_paths(work)
    spark, schema = result.sparkSession, _schema_of(result)
    bounds = {"window_start": "key.window.start", "window_end": "key.window.end"}
    columns = {name: bounds.get(name) or measures.get(name) or f"key.`{name}`" for name in result.columns}
    run_to_end(
        write_batches(result, out, checkpoint, output_mode="append", partitions=partitions, aside=aside, aside_path=aside_path(work))
    )
    write_closed_windows(spark, out, checkpoint, columns)
    return read_batches(spark, out, schema).select(*result.columns)


def per_batch(
    stream: DataFrame,
    work: str,
    transform: Callable[[DataFrame, int], DataFrame],
    schema: str,
    *,
    interval: str | None = None,
    aside: DataFrame | None = None,
) -> DataFrame:
    """Run `transform` on each micro-batch on its own (nothing carried over); returns all batches.

    With `interval`, a micro-batch starts every so often until all landed input is taken.
    """
    out, checkpoint = job_paths(work)
    query = write_batches(stream, out, checkpoint, output_mode="append", transform=transform, processing_time=interval, aside=aside, aside_path=aside_path(work))
    run_dry(query) if interval else run_to_end(query)
    return read_batches(stream.sparkSession, out, schema)
