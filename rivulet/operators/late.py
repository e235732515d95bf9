"""Which rows a watermark refuses, computed as a batch job over landed lines.

A streaming window aggregate with watermark delay `d` drops, in micro-batch `n`, every
row whose window ended at or before `M(n-2) - d`, where `M(k)` is the largest event
time seen in micro-batches `0..k` (Spark filters late rows with the watermark of the
previous micro-batch).  Spark drops such rows silently.  `late_rows` reproduces the
rule over the archived lines, so the refused rows can be reported next to the
streaming result, and `kept_rows` gives the complement.

The per-batch maxima form a tiny table (one row per landed file); only that table
is ordered, and it is broadcast back to the rows after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rivulet.operators.joins import DEFAULT_BROADCAST_LIMIT, fits_broadcast
from rivulet.streaming.sinks import BATCH_COLUMN


def interval_ms(text: str) -> int:
    amount, unit = text.split()
    scale = {
        "millisecond": 1,
        "milliseconds": 1,
        "second": 1000,
        "seconds": 1000,
        "minute": 60_000,
        "minutes": 60_000,
        "hour": 3_600_000,
        "hours": 3_600_000,
    }[unit.lower()]
    return int(float(amount) * scale)


def watermark_thresholds(rows: DataFrame, time_col: str) -> DataFrame:
    """Per micro-batch, `M(n-2)`: the largest event time in batches up to two before."""
    per_batch = rows.groupBy(BATCH_COLUMN).agg(F.max(time_col).alias("_batch_max"))
    earlier = Window.orderBy(BATCH_COLUMN).rangeBetween(Window.unboundedPreceding, -2)
    return per_batch.select(BATCH_COLUMN, F.max("_batch_max").over(earlier).alias("_seen"))


def _flag_late(rows: DataFrame, time_col: str, size: str, delay: str, broadcast_limit: int) -> DataFrame:
    thresholds = watermark_thresholds(rows, time_col)
    side = F.broadcast(thresholds) if fits_broadcast(thresholds, broadcast_limit) else thresholds
    window_end = F.window(time_col, size).end
    limit = F.col("_seen") - F.expr(f"INTERVAL {interval_ms(delay)} MILLISECONDS")
    late = F.coalesce(window_end <= limit, F.lit(False))
    return rows.join(side, BATCH_COLUMN, "left").withColumn("_late", late).drop("_seen")


def late_rows(
    rows: DataFrame,
    time_col: str,
    size: str,
    delay: str,
    *,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Rows (with a `batch` column) that a watermarked window aggregate refuses."""
    return _flag_late(rows, time_col, size, delay, broadcast_limit).where("_late").drop("_late")


def kept_rows(
    rows: DataFrame,
    time_col: str,
    size: str,
    delay: str,
    *,
    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Rows (with a `batch` column) that a watermarked window aggregate accepts."""
    return _flag_late(rows, time_col, size, delay, broadcast_limit).where(~F.col("_late")).drop("_late")
