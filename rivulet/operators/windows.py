"""Tumbling-window aggregates, with an optional watermark for late data.

`windowed` groups rows by keys and a tumbling window of a time column and computes
named measures.  It works on batch and streaming input.  On a stream:

* without a watermark every window stays in the state store and a row of any
  lateness revises its window (use complete or update mode);
* with `delay`, Spark drops rows whose window already closed (window end at or below
  the watermark of the previous micro-batch), evicts closed windows from state, and
  append mode writes each window once, after the watermark passes its end.

Spark computes partial aggregates before the shuffle, so a hot key costs one row per
task in the exchange, not one row per input record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.timewindows import with_window_bounds


def windowed(
    df: DataFrame,
    time_col: str,
    size: str,
    measures: dict[str, Column],
    *,
    keys: tuple[str, ...] = (),
    delay: str | None = None,
    window_first: bool = False,
) -> DataFrame:
    """Aggregate `measures` per `keys` and tumbling window of `time_col`.

    The window becomes `window_start, window_end`; they follow the keys, or come
    first when `window_first` is set.
    """
    if delay:
        df = df.withWatermark(time_col, delay)
    window = F.window(time_col, size).alias("window")
    grouped = df.groupBy(window, *keys) if window_first else df.groupBy(*keys, window)
    aggregated = grouped.agg(*[m.alias(name) for name, m in measures.items()])
    return with_window_bounds(aggregated)
