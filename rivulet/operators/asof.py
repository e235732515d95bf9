"""As-of join: to every row, the latest fact known about its key at that moment.

Rows and facts are sorted together by time, but only within slices of time, so a key that
dominates the data is spread over as many tasks as it has slices.  What was known when a
slice began comes from a table with one row per key and slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest(
    rows: DataFrame, facts: DataFrame, *, key: str, time: str, fact_key: str, fact_time: str, fact_value: str, slice_ms: int = 3_600_000
) -> DataFrame:
    """All `rows` with a struct `latest` (`time, value`) of the newest fact at or before their time.

    Of facts that share a time the highest value counts.  `latest` is null where no fact
    is old enough.
    """
    fact = F.struct(F.col(fact_time).alias("time"), F.col(fact_value).alias("value"))
    events = rows.select(
        F.struct(*rows.columns).alias("row"), F.col(key).alias("key"), F.col(time).alias("at"), F.lit(None).alias("fact")
    ).unionByName(facts.select(F.lit(None).alias("row"), F.col(fact_key).alias("key"), F.col(fact_time).alias("at"), fact.alias("fact")))
    events = events.withColumn("slice", F.floor(F.unix_millis("at") / slice_ms))

    before = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = events.groupBy("key", "slice").agg(F.max("fact").alias("fact"))
    slices = slices.select("key", "slice", F.max("fact").over(before).alias("known"))

    # The default frame reaches to the last event of the same time, whatever its side.
    within = Window.partitionBy("key", "slice").orderBy("at")
    found = events.withColumn("found", F.max("fact").over(within)).where(F.col("row").isNotNull())
    return found.join(slices, ["key", "slice"], "left").select("row.*", F.coalesce("found", "known").alias("latest"))
