"""Tumbling time windows as plain start and end columns.

Windows are half-open `[start, end)` and aligned to the Unix epoch.  Spark's
`window()` expression yields a struct; the helpers here unpack it into the
`window_start` and `window_end` columns that result tables carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_window_bounds(df: DataFrame, window_col: str = "window") -> DataFrame:
    """Replace a window struct column by `window_start` and `window_end`, in its place."""
    out = []
    for name in df.columns:
        if name == window_col:
            out.append(F.col(f"{window_col}.start").alias("window_start"))
            out.append(F.col(f"{window_col}.end").alias("window_end"))
        else:
            out.append(F.col(name))
    return df.select(*out)
