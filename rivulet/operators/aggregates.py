"""Keyed aggregates for running (stateful) and per-micro-batch (stateless) results.

Running aggregates are ordinary `groupBy().agg()` plans: on a stream Spark keeps one
state row per key and merges each micro-batch's partial aggregates into it, so the
result is exact whatever the split into micro-batches (a running mean is the sum over
the count, never a mean of batch means).

Per-micro-batch aggregates run inside `foreachBatch` as batch jobs on the batch's
rows only; nothing carries over.  `map_groups` calls a user function once per key
within each micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def map_groups(
    df: DataFrame,
    keys: tuple[str, ...],
    fn: Callable,
    schema: str,
    *,
    api: str = "arrow",
) -> DataFrame:
    """Call `fn` once per key with that key's rows; it may return any number of rows.

    With `api="arrow"` the function takes and returns a `pyarrow.Table` (the cheaper
    hand-over); with `api="pandas"` a `pandas.DataFrame`.  On a stream this runs per
    micro-batch and keeps no state.  A group is handed to `fn` whole, so the
    micro-batch size (bounded by the source's files per trigger) bounds the memory
    one call needs.
    """
    grouped = df.groupBy(*keys)
    if api == "arrow":
        return grouped.applyInArrow(fn, schema)
    if api == "pandas":
        return grouped.applyInPandas(fn, schema)
    raise ValueError(f"api must be 'arrow' or 'pandas', not {api!r}")
