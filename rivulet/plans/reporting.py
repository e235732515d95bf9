"""Who heads each person's reporting line, how far up, and how many people report to them."""

from __future__ import annotations

import itertools
import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.json_schema import is_json_object

PERSON = "empId bigint, manager struct<empId: bigint>"


def _people(lines: DataFrame) -> DataFrame:
    """Each person's newest record: `id, manager`."""
    record = lines.where(is_json_object(F.col("value"))).select(F.from_json("value", PERSON).alias("r"), "arrived_at", "line_no")
    newest = F.max_by(F.struct(F.col("r.manager.empId").alias("manager")), F.struct("arrived_at", "line_no"))
    return record.where("r.empId is not null").groupBy(F.col("r.empId").alias("id")).agg(newest.alias("n")).select("id", "n.manager")


def reporting_lines(lines: DataFrame, work: str) -> DataFrame:
    """`empId, head_id, levels, team_size` for everyone with a staff record.

    A line ends at someone without a manager or without a record.  Lines that run into a loop
    have no head and no levels; everyone who reaches a loop is in the team of all in it.

    Each step doubles how far up everyone looks, so a line of a million people takes 20 steps.
    A step joins everyone with the person they look at, and adds the teams found below that
    one.  Its result is a table in `work`, so no step is worked out twice.
    """
    spark = lines.sparkSession
    steps = itertools.count()

    def stored(rows: DataFrame) -> DataFrame:
        path = posixpath.join(work, f"step={next(steps)}")
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    people = stored(_people(lines))
    strangers = people.select(F.col("manager").alias("id")).where("id is not null").distinct().join(people, "id", "left_anti")
    everyone = people.withColumn("team", F.lit(1).cast("long")).unionByName(
        strangers.select("id", F.lit(None).cast("long").alias("manager"), F.lit(0).cast("long").alias("team"))
    )
    # `up` is the person 2^k levels above, null once the head is known; `least` the smallest id on the way.
    top = F.col("manager").isNull()
    line = stored(
        everyone.select(
            "id", F.col("manager").alias("up"), F.when(top, F.col("id")).alias("head"), F.when(top, 0).cast("long").alias("levels"), "team", F.col("id").alias("least")
        )
    )
    reach, climbing, before = 1, line.where("up is not null").count(), -1
    # Where a step ends nobody's climb, the rest are in loops; they go on until they are round them.
    while climbing and not (climbing == before and reach >= climbing):
        above = line.select(F.col("id").alias("up"), *[F.col(c).alias(f"up_{c}") for c in ("up", "head", "levels", "least")])
        below = line.where("up is not null").groupBy(F.col("up").alias("id")).agg(F.sum("team").alias("more"))
        done = F.col("up").isNull()
        line = stored(
            line.join(above, "up", "left").join(below, "id", "left").select(
                "id",
                F.col("up_up").alias("up"),
                F.when(done, F.col("head")).otherwise(F.col("up_head")).alias("head"),
                F.when(done, F.col("levels")).otherwise(F.col("up_levels") + reach).alias("levels"),
                (F.col("team") + F.coalesce("more", F.lit(0))).alias("team"),
                F.least("least", "up_least").alias("least"),
            )
        )
        reach, before, climbing = 2 * reach, climbing, line.where("up is not null").count()

    # After that many levels everyone who still climbs stands in a loop, and every place in it is taken.
    looped = line.where("up is not null").groupBy(F.col("up").alias("id")).agg(F.count(F.lit(1)).alias("reached"))
    looped = looped.join(line.select("id", F.col("least").alias("loop")), "id")
    sizes = looped.groupBy("loop").agg(F.sum("reached").alias("size"))
    looped = looped.join(sizes, "loop").select("id", "size")
    return line.join(people.select("id"), "id", "left_semi").join(looped, "id", "left").select(
        F.col("id").alias("empId"), F.col("head").alias("head_id"), "levels", (F.coalesce("size", "team") - 1).alias("team_size")
    )
