"""What known customers paid over all sales channels, and how revenue is spread among them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.records import purchase_records
from rivulet.operators.running import running_sums, value_bucket


def _newest_copies(lines: DataFrame) -> DataFrame:
    """Each purchase of a channel as its last line states it; lines without an id all count."""
    sold = purchase_records(lines, keep=("arrived_at", "line_no"))
    stated, place = F.struct("customerId", "amountPaid", "amount"), F.struct("arrived_at", "line_no")
    last = sold.where("transactionId is not null").groupBy("transactionId").agg(F.max_by(stated, place).alias("last"))
    return last.select("last.*").unionByName(sold.where("transactionId is null").select("customerId", "amountPaid", "amount"))


def _totals(sold: DataFrame) -> DataFrame:
    """The exact sum per customer, to the cent; amounts beyond 10^16 are added as doubles."""
    exact = F.col("amount").try_cast("decimal(28,12)")
    sums = sold.where("amountPaid is not null").groupBy("customerId").agg(
        F.sum(exact).alias("exact"), F.sum("amountPaid").alias("rough"), F.count_if(exact.isNull()).alias("beyond")
    )
    cents = F.when(F.col("beyond") == 0, F.round("exact", 2).cast("double")).otherwise(F.round("rough", 2))
    return sums.select("customerId", cents.alias("total_paid"))


def ranking(channels: list[DataFrame], customers: DataFrame) -> DataFrame:
    """Known customers by what they paid: `customerId, total_paid, place, revenue_share`.

    `channels` are archived purchase lines, `customers` the archived lookup lines.  Customers
    with equal totals share a place.  `revenue_share` is the part of all revenue that
    customers at this place or a better one brought; it is null where there is no revenue.
    """
    listed = customers.where("line_no > 1").select(F.split("value", ",", -1)[0].alias("customerId")).where("customerId != ''")
    sold = reduce(DataFrame.unionByName, [_newest_copies(lines) for lines in channels])
    totals = _totals(sold).join(listed.distinct(), "customerId", "left_semi")

    same = totals.groupBy("total_paid").agg(F.count(F.lit(1)).alias("n"), F.sum("total_paid").alias("revenue"))
    same = same.withColumns({"bucket": value_bucket(totals, "total_paid"), "customers": F.col("n")})
    upto = running_sums(same, ["n", "revenue"], order="total_paid", bucket="bucket", descending=True)
    whole = totals.agg(F.sum("total_paid").alias("whole"))
    share = F.when(F.col("whole") != 0, F.col("revenue") / F.col("whole"))
    placed = upto.join(F.broadcast(whole)).select("total_paid", (F.col("n") - F.col("customers") + 1).alias("place"), share.alias("revenue_share"))
    return totals.join(placed, "total_paid").select("customerId", "total_paid", "place", "revenue_share")
