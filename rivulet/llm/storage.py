"""Tables that an operator writes between its steps, on storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rivulet.session import job_folder


class Scratch:
    """A folder of intermediate tables for one run of an operator.

    Writing a table and reading it back cuts the lineage: a lost executor costs the
    tasks it ran, not the steps before.  The tables stay for the returned result, which
    reads them lazily; the cluster's clean-up of `spark.checkpoint.dir` removes them.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = job_folder(spark, job)
        self.tables = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write the rows as a Parquet table and return a reader of that table."""
        self.tables += 1
        path = f"{self.folder}/table-{self.tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def numbered(self, df: DataFrame, id_col: str) -> DataFrame:
        """The rows, each as `row` with a `number` of its own.

        This is the row's id if all ids are whole numbers and differ.  If not, rows get new
        numbers, in a table that keeps them.
        """
        row = F.struct(*df.columns).alias("row")
        if isinstance(df.schema[id_col].dataType, IntegralType):
            rows, ids = df.agg(F.count("*"), F.count_distinct(id_col)).first()
            if rows == ids:
                return df.select(F.col(id_col).cast("long").alias("number"), row)
        return self.keep(df.select(F.monotonically_increasing_id().alias("number"), row))
