"""Result tables for streaming queries, one writer per output mode, and their readers.

* **append** (`write_append`): each row is written once and never revised.  Spark's
  Parquet file sink commits every micro-batch to its `_spark_metadata` log, so a
  restarted query neither loses nor repeats rows.
* **per batch** (`write_batches`): each micro-batch's rows are written to the
  partition `batch=<id>` of a Parquet table, overwriting that partition.  A batch that
  is run again after a failure overwrites itself, so the table stays exact.  This
  writer serves update mode (the batch holds the keys it changed), complete mode (the
  batch holds the whole result) and stateless per-batch jobs.

Readers turn a per-batch table into the view a consumer wants: the change feed as
written, the latest value of every key (`CurrentView`), or the newest complete
snapshot (`latest_snapshot`).

A job can set rows aside, such as lines that don't parse.  They pass through the same
micro-batch as its result (`with_aside`), and the writer deals both to their tables, so a
batch that is run again after a failure overwrites both.

All writers take a checkpoint folder; source offsets, state and commits live there,
so a stopped query resumes where it stopped.
"""

from __future__ import annotations

import contextlib
import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException
from pyspark.sql.window import Window

BATCH_COLUMN = "batch"


# State store kept in RocksDB on local disk, for state that outgrows executor memory.
# A micro-batch uploads what it changed, not the files of the whole store.
ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextlib.contextmanager
def state_width(
    spark: SparkSession, partitions: int | None, state_store: str | None = None, *, empty_batches: bool = True
) -> Iterator[None]:
    """Set the shuffle width (and state store) a new streaming query starts with, then restore them.

    A stateful query keeps this many state partitions for its whole life (the value is
    stored in its checkpoint), so it should match the cluster's parallelism rather
    than a default tuned for batch jobs.  Without `partitions`, the cluster's default
    parallelism is used.  `state_store="rocksdb"` keeps state in RocksDB instead of
    executor memory, for state that grows with the number of keys ever seen.

    Spark ends a run with an empty batch that moves the watermark on, so the next run
    would refuse rows that an unbroken one keeps.  `empty_batches=False` leaves it out;
    append mode needs it to write the windows that closed last.
    """
    settings = {"spark.sql.shuffle.partitions": str(int(partitions or default_state_width(spark)))}
    if not empty_batches:
        settings["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    if state_store == "rocksdb":
        settings |= ROCKSDB
    elif state_store is not None:
        raise ValueError(f"state_store must be None or 'rocksdb', not {state_store!r}")
    old = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in old.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_state_width(spark: SparkSession) -> int:
    """The cluster's default parallelism: one state partition per task slot."""
    return max(1, spark.sparkContext.defaultParallelism)


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None, query_name: str | None):
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def write_append(
    df: DataFrame,
    path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
    partitions: int | None = None,
    state_store: str | None = None,
) -> StreamingQuery:
    """Append every result row once to the Parquet table at `path`."""
    writer = df.writeStream.format("parquet").outputMode("append").option("path", path)
    with state_width(df.sparkSession, partitions, state_store):
        return _start(writer, checkpoint, available_now, processing_time, query_name)


def _remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder on whatever file system holds it (local, HDFS, object store)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)


def with_aside(result: DataFrame, aside: DataFrame) -> DataFrame:
    """One stream of both: each row is a `result` or a row set `aside`, the other one is null."""
    rows = {"result": result, "aside": aside}
    kinds = {name: df.select(F.struct(*df.columns).alias("row")).schema["row"].dataType for name, df in rows.items()}
    tagged = lambda name: [
        (F.struct(*rows[name].columns) if name == other else F.lit(None).cast(kind)).alias(other) for other, kind in kinds.items()
    ]
    return result.select(*tagged("result")).union(aside.select(*tagged("aside")))


def overwrite_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Write the rows as partition `batch=<id>` of the table, in place of what it held."""
    numbered = rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
    numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet(path)


def batch_writer(
    path: str,
    transform: Callable[[DataFrame, int], DataFrame] | None = None,
    *,
    keep_last: int | None = None,
    sort_by: str | None = None,
    aside_path: str | None = None,
    after: Callable[[int], None] | None = None,
):
    """A `foreachBatch` function that overwrites partition `batch=<id>` of `path`.

    With `keep_last`, only that many of the newest partitions written by this writer
    are kept; older ones it wrote itself are removed once a newer one is complete.
    Partitions written by earlier runs are never touched.

    `sort_by` orders the rows written.  With `aside_path`, the micro-batch is one of
    `with_aside`, and the rows set aside go to that table.  Both need the batch more than
    once, so it is stored first: state is worked out and committed once.  `after` is called
    with the id of every batch written.
    """
    written: list[int] = []

    def write(batch_df: DataFrame, batch_id: int) -> None:
        stored = batch_df.persist() if sort_by or aside_path else batch_df
        try:
            rows = stored
            if aside_path:
                overwrite_batch(stored.where("aside is not null").select("aside.*"), batch_id, aside_path)
                rows = stored.where("result is not null").select("result.*")
            rows = transform(rows, batch_id) if transform else rows
            overwrite_batch(rows.orderBy(sort_by) if sort_by else rows, batch_id, path)
        finally:
            if sort_by or aside_path:
                stored.unpersist()
        if batch_id not in written:
            written.append(batch_id)
        while keep_last and len(written) > keep_last:
            _remove_folder(batch_df.sparkSession, f"{path.rstrip('/')}/{BATCH_COLUMN}={written.pop(0)}")
        if after:
            after(batch_id)

    return write


def write_batches(
    df: DataFrame,
    path: str,
    checkpoint: str,
    *,
    output_mode: str = "update",
    transform: Callable[[DataFrame, int], DataFrame] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
    partitions: int | None = None,
    state_store: str | None = None,
    snapshots: bool = False,
    keep_snapshots: int = 2,
    sort_by: str | None = None,
    aside: DataFrame | None = None,
    aside_path: str | None = None,
    after: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Write each micro-batch's output to its own partition `batch=<id>` of `path`.

    `transform`, when given, turns the micro-batch into the rows to write; it runs as
    an ordinary batch job, which is how per-batch (stateless) aggregates are made.  In
    complete mode, or with `snapshots`, every partition is a whole snapshot, so only the
    newest `keep_snapshots` written by this run are kept.  `aside` is a stream over the same
    source whose rows go to `aside_path`; see `batch_writer` for it, `sort_by` and `after`.

    In append mode, windows that closed with the last batch are not written until the next
    one; `write_closed_windows` writes them from the state.
    """
    keep = keep_snapshots if snapshots or output_mode == "complete" else None
    rows = df if aside is None else with_aside(df, aside)
    write = batch_writer(path, transform, keep_last=keep, sort_by=sort_by, aside_path=aside_path if aside is not None else None, after=after)
    with state_width(df.sparkSession, partitions, state_store, empty_batches=False):
        return _start(rows.writeStream.outputMode(output_mode).foreachBatch(write), checkpoint, available_now, processing_time, query_name)


def write_closed_windows(spark: SparkSession, path: str, checkpoint: str, columns: dict[str, str]) -> None:
    """Write the windows that the last micro-batch closed, taken from its stored state.

    An empty micro-batch would write them too, but it moves the watermark on, so that the
    next run refuses rows which an unbroken one keeps.  Here they go to the partition of the
    next micro-batch, which writes them again, with any rows that still came, in its place.
    `columns` has an expression over the state's `key` and `value` for each column.
    """
    files = spark.read.text(f"{checkpoint}/commits").select(F.col("_metadata.file_name").cast("long").alias("batch"), "value")
    watermark = F.get_json_object("value", "$.nextBatchWatermarkMs").cast("long").alias("watermark")
    last = files.select("batch", watermark).where("watermark is not null").orderBy(F.desc("batch")).first()
    if last is None:
        return
    state = spark.read.format("statestore").load(checkpoint)
    closed = state.where(F.unix_millis("key.window.end") <= last["watermark"])
    overwrite_batch(closed.select(*(F.expr(value).alias(name) for name, value in columns.items())), last["batch"] + 1, path)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an available-now trigger; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")
    return query


def run_dry(query: StreamingQuery) -> StreamingQuery:
    """Let a query on a fixed interval take all input that has landed, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The per-batch table as written, with its `batch` column as a long."""
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, {BATCH_COLUMN} long")
    try:
        df = reader.parquet(path)
    except AnalysisException as error:
        if not schema or error.getCondition() != "PATH_NOT_FOUND":
            raise
        # No micro-batch has written a row yet: the table is empty.
        return spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} long")
    return df.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("long"))


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """The current view of an update-mode table: each key's row from its newest batch."""
    values = [c for c in batches.columns if c not in keys and c != BATCH_COLUMN]
    newest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH_COLUMN)).alias("_row")
    return batches.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


class CurrentView:
    """The newest row of every key of an update-mode table, at a cost that follows its keys.

    The batches up to some point are folded into a base table, one row a key.  Readers take
    the newest base that is complete, which its success mark tells, and only the batches
    after it.  `merge`, when given, makes a key's row from all its rows instead, such as their
    sum; the rows it returns must merge with later ones in the same way.
    """

    def __init__(
        self, spark: SparkSession, batches: str, bases: str, keys: list[str], schema: str, merge: Callable[[DataFrame], DataFrame] | None = None
    ):
        self.spark, self.batches, self.bases, self.schema = spark, batches, bases, schema
        self.merge = merge or (lambda rows: latest_per_key(rows, keys))
        self.written: list[int] = []

    def _base(self) -> int:
        """The last batch in the newest complete base, or -1."""
        marks = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.bases}/through=*/_SUCCESS")
        found = marks.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(marks) or []
        return max((int(mark.getPath().getParent().getName().split("=")[1]) for mark in found), default=-1)

    def read(self, through: int | None = None) -> DataFrame:
        """The view after all batches, or after those up to `through`."""
        base = self._base()
        rows = read_batches(self.spark, self.batches, self.schema).where(F.col(BATCH_COLUMN) > base)
        if through is not None:
            rows = rows.where(F.col(BATCH_COLUMN) <= through)
        if base >= 0:
            held = self.spark.read.schema(self.schema).parquet(f"{self.bases}/through={base}")
            rows = rows.unionByName(held.withColumn(BATCH_COLUMN, F.lit(base).cast("long")))
        return self.merge(rows)

    def fold(self, through: int) -> None:
        """Write a new base that holds all batches up to `through`; of those of this run, two stay."""
        if through <= self._base():
            return
        self.read(through).write.mode("overwrite").parquet(f"{self.bases}/through={through}")
        self.written.append(through)
        while len(self.written) > 2:
            _remove_folder(self.spark, f"{self.bases}/through={self.written.pop(0)}")


def written_batches(df: DataFrame) -> list[int]:
    """Batch ids present in a per-batch table, read from its file listing only."""
    ids = set()
    for path in df.inputFiles():
        found = re.search(rf"/{BATCH_COLUMN}=(\d+)/", path)
        if found:
            ids.add(int(found.group(1)))
    return sorted(ids)


def latest_snapshot(spark: SparkSession, path: str, schema: str | None = None, *, before: int | None = None) -> DataFrame:
    """The newest snapshot of a per-batch table (older than batch `before`), without its batch column."""
    df = read_batches(spark, path, schema)
    ids = [k for k in written_batches(df) if before is None or k < before]
    newest = ids[-1] if ids else -1
    return df.where(F.col(BATCH_COLUMN) == F.lit(newest)).drop(BATCH_COLUMN)


def batch_positions(files: DataFrame, order_col: str = "arrived_at", name_col: str = "file_name") -> DataFrame:
    """Number files 0, 1, 2, ... in landing order: the micro-batch each file forms.

    `files` holds one row per file (it is deduplicated here), so the window that
    numbers them runs over file metadata only, never over the lines.
    """
    distinct = files.select(order_col, name_col).distinct()
    order = Window.orderBy(F.col(order_col), F.col(name_col))
    return distinct.select(name_col, (F.row_number().over(order) - 1).cast("long").alias(BATCH_COLUMN))
