"""A table of purchases that follows the corrections tills send.

A till corrects a purchase by sending its line again under the same transaction id.  The
ledger holds one row per purchase with its newest values, its first amount and the number
of lines seen.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.records import PURCHASE_OPTIONS, PURCHASE_SCHEMA
from rivulet.sources.landing import landing_csv
from rivulet.streaming.jobs import FOLDED_BATCHES, job_paths
from rivulet.streaming.sinks import BATCH_COLUMN, CurrentView, run_to_end, write_batches

# Where a line stands among all lines: files by arrival, then the line's place in its file.
PLACE = "struct<arrived_at: timestamp, file_name: string, block: bigint, row: bigint>"
LEDGER = (
    "transactionId string, newest struct<customerId: string, itemId: string, amountPaid: double>, "
    f"first_amount double, copies long, first_at {PLACE}, newest_at {PLACE}"
)


def _as_entries(purchases: DataFrame) -> DataFrame:
    """Every purchase line of a micro-batch as a ledger row of its own."""
    # Rows of one file block stay in order within one partition, so the id orders them.
    place = F.struct("arrived_at", "file_name", "block", F.monotonically_increasing_id().alias("row"))
    return purchases.withColumn("place", place).select(
        "transactionId",
        F.struct("customerId", "itemId", "amountPaid").alias("newest"),
        F.col("amountPaid").alias("first_amount"),
        F.lit(1).cast("long").alias("copies"),
        F.col("place").alias("first_at"),
        F.col("place").alias("newest_at"),
    )


def _merged(entries: DataFrame) -> DataFrame:
    """One row per transaction id; rows without an id stay as they are."""
    merged = entries.where("transactionId is not null").groupBy("transactionId").agg(
        F.max_by("newest", "newest_at").alias("newest"),
        F.min_by("first_amount", "first_at").alias("first_amount"),
        F.sum("copies").alias("copies"),
        F.min("first_at").alias("first_at"),
        F.max("newest_at").alias("newest_at"),
    )
    return merged.unionByName(entries.where("transactionId is null"))


def purchase_ledger(spark: SparkSession, root: str, work: str, *, files_per_batch: int | None = 1) -> DataFrame:
    """Work new till files into the ledger kept in `work`, and return its current rows.

    A micro-batch writes only what it knows of its own purchases, so it costs as much as its
    lines, however long the ledger is.  These parts merge into one row per purchase on reading,
    and are folded into a base table now and then.  A batch that is repeated after a failure
    replaces its own part and counts nothing twice.
    """
    out, checkpoint = job_paths(work)
    purchases = landing_csv(
        spark, root, PURCHASE_SCHEMA, header=True, max_files_per_trigger=files_per_batch, options=PURCHASE_OPTIONS, position="block"
    )
    merged = lambda parts: _merged(parts.drop(BATCH_COLUMN))
    ledger = CurrentView(spark, out, posixpath.join(work, "view"), ["transactionId"], LEDGER, merged)
    part = lambda batch, _batch_id: _merged(_as_entries(batch))
    fold = lambda batch_id: ledger.fold(batch_id) if (batch_id + 1) % FOLDED_BATCHES == 0 else None
    run_to_end(write_batches(purchases, out, checkpoint, output_mode="append", transform=part, after=fold))
    return ledger.read().select("transactionId", "newest.*", "first_amount", "copies")
