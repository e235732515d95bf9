"""Sources for landed text files, as batch or streaming DataFrames.

A *landing folder* receives delivered files, possibly in nested sub-folders.  Each
reader here returns the records of the files together with two columns taken from
the file itself:

* `file_name`: the file's path relative to the landing folder;
* `arrived_at`: the file's modification time, i.e. its ingestion time.

Streams read the folder with Spark's file source.  `max_files_per_trigger` bounds how
many new files one micro-batch admits (files are taken oldest first), which is how a
backlog is worked through in landing order and what bounds the size of a batch.  Without
it, `max_bytes_per_trigger` does: every micro-batch has a fixed cost, so jobs whose result
doesn't depend on the batches read a backlog of many small files in a few large ones.

An *archived landing log* is the same content kept as a Parquet table with one row
per delivered line: `line_id, file_name, line_no, arrived_at, value`.  `landing_log`
reads it for batch jobs that need exact line numbers.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from rivulet.functions.parsing import decimal_or_null, doubles_as_text

LINE_SCHEMA = "value string"

# Longer than any backlog: a stream otherwise skips files a week older than the newest it saw.
MAX_FILE_AGE = "36500d"

# Bytes of new files in one micro-batch where no number of files is asked for; one file at least.
BATCH_BYTES = 256 * 1024 * 1024


def _root_pattern(root: str) -> str:
    """A regular expression matching the landing root inside a file URI."""
    path = root.split("://", 1)[1] if "://" in root else root
    if path.startswith("file:"):
        path = path[len("file:") :]
    return re.escape(path.rstrip("/")) + "/(.*)$"


def relative_file_name(root: str) -> Column:
    """The current row's source file path, relative to the landing root."""
    return F.regexp_extract(F.col("_metadata.file_path"), _root_pattern(root), 1)


def _reader(spark: SparkSession, stream: bool, max_files_per_trigger: int | None, max_bytes_per_trigger: int | None):
    reader = spark.readStream if stream else spark.read
    reader = reader.option("recursiveFileLookup", "true")
    if stream:
        reader = reader.option("maxFileAge", MAX_FILE_AGE)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    elif stream and max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return reader


def landed_files(
    spark: SparkSession, root: str, *, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = BATCH_BYTES
) -> DataFrame:
    """A stream of the landed files themselves, empty ones included: `path, file_name, arrived_at`.

    Their content isn't read.  The other readers take the paths of a micro-batch as `files`.
    """
    reader = _reader(spark, True, max_files_per_trigger, max_bytes_per_trigger).format("binaryFile")
    return _with_file_columns(reader.schema("path string, modificationTime timestamp, length long, content binary").load(root), root, ["path"])


def _exactly(paths: list[str]) -> list[str]:
    """The paths for Spark's readers, which take some characters for a pattern."""
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]


def _with_file_columns(df: DataFrame, root: str, columns: list[str]) -> DataFrame:
    return df.select(
        *[F.col(c) for c in columns],
        relative_file_name(root).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )


def landing_lines(
    spark: SparkSession,
    root: str,
    *,
    stream: bool = True,
    max_files_per_trigger: int | None = 1,
    max_bytes_per_trigger: int | None = BATCH_BYTES,
    position: str | None = None,
    files: list[str] | None = None,
) -> DataFrame:
    """Text lines of the landed files: `value, file_name, arrived_at`.

    Only a line feed ends a line; a carriage return stays part of its text.  `position` names
    a column for where the line's part of the file begins.  A batch may read only some `files`.
    """
    df = _reader(spark, stream, max_files_per_trigger, max_bytes_per_trigger).format("text").option("lineSep", "\n").load(_exactly(files) if files else root)
    if position:
        df = df.withColumn(position, F.col("_metadata.file_block_start"))
    return _with_file_columns(df, root, ["value", *([position] if position else [])])


def landing_csv(
    spark: SparkSession,
    root: str,
    schema: StructType | str,
    *,
    header: bool,
    stream: bool = True,
    max_files_per_trigger: int | None = 1,
    max_bytes_per_trigger: int | None = BATCH_BYTES,
    options: dict[str, str] | None = None,
    position: str | None = None,
    files: list[str] | None = None,
) -> DataFrame:
    """CSV records of the landed files under a declared schema, plus the file columns.

    With `header=True` the first line of every file is its header and gives no row.
    Fields that do not fit their declared type become null; the rest of the row is kept.
    Doubles are read by the library's rule for decimals, which refuses `NaN`, `Infinity`
    and type suffixes.  `position` names a column for where the row's part of the file begins.
    A batch may read only some `files`.
    """
    declared = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    reader = _reader(spark, stream, max_files_per_trigger, max_bytes_per_trigger).format("csv").schema(doubles_as_text(declared))
    reader = reader.option("header", str(header).lower()).option("mode", "PERMISSIVE")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    df = reader.load(_exactly(files) if files else root)
    df = df.withColumns({f.name: decimal_or_null(f.name) for f in declared.fields if isinstance(f.dataType, DoubleType)})
    if position:
        df = df.withColumn(position, F.col("_metadata.file_block_start"))
    return _with_file_columns(df, root, [*declared.names, *([position] if position else [])])


def landing_log(spark: SparkSession, path: str) -> DataFrame:
    """An archived landing log: one row per delivered line, with its file and position."""
    return spark.read.parquet(path)


def spread(df: DataFrame, partitions: int) -> DataFrame:
    """Spread a narrow source (few files per micro-batch) over `partitions` tasks.

    This is a round-robin shuffle of the raw rows, so it pays off only when the step
    after it is heavier than moving the rows; large files are already split by the
    file source.
    """
    return df.repartition(int(partitions))


def numbered(df: DataFrame, column: str = "row") -> DataFrame:
    """The rows with a number that grows within each part of a file, in the order of its lines.

    Spark's own row ids are not for streams, so the numbers are added batch by batch.
    """
    import pyarrow as pa

    def number(batches):
        rows = 0
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(range(rows, rows + batch.num_rows), pa.int64())], [*batch.schema.names, column])
            rows += batch.num_rows

    return df.mapInArrow(number, StructType([*df.schema.fields, StructField(column, LongType())]))
