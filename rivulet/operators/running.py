"""Running totals over a whole table, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(rows: DataFrame, sums: list[str], *, order: str, bucket: str, descending: bool = False) -> DataFrame:
    """The rows with each column of `sums` replaced by its total over all rows up to this one.

    `bucket` must follow `order`: a row of a later bucket comes later.  Rows are sorted
    within their bucket only; what came before a bucket is taken from one row per bucket.
    `order` should tell all rows apart.
    """
    by = F.desc if descending else F.asc
    within = Window.partitionBy(bucket).orderBy(by(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy(by(bucket)).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(bucket).agg(*[F.sum(c).alias(c) for c in sums])
    before = totals.select(bucket, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in sums])
    joined = rows.withColumns({c: F.sum(c).over(within) for c in sums}).join(before, bucket)
    return joined.withColumns({c: F.col(c) + F.col(f"_before_{c}") for c in sums}).drop(*[f"_before_{c}" for c in sums])


def value_bucket(rows: DataFrame, value: str, buckets: int = 256) -> Column:
    """A number that grows with `value` and parts its distinct values about evenly."""
    shares = [k / buckets for k in range(1, buckets)]
    edges = rows.select(value).distinct().agg(F.percentile_approx(value, shares).alias("edges")).first()["edges"] or []
    held = F.array(*[F.lit(edge) for edge in sorted(set(edges))]) if edges else F.array().cast("array<double>")
    return F.size(F.filter(held, lambda edge: edge < F.col(value)))
