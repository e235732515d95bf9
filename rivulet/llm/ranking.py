"""Ranks of rows within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spread_rank(rows: DataFrame, groups: list[str], place: Column, cells: int, ties: list[str]) -> DataFrame:
    """Add `rank`, gapless from 0 within each group, in an order drawn from `place`.

    Each group is dealt into `cells` cells by the hash `place`.  A cell's ranks start after
    the rows of the cells before it; inside a cell rows are ordered by the hash and `ties`.
    `place` must depend on `ties` alone, so that counting and ranking see the same cells.
    """
    rows = rows.withColumn("_place", place).withColumn("_cell", F.pmod(F.shiftright("_place", 20), F.lit(cells)))
    before = Window.partitionBy(*groups).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*groups, "_cell").agg(F.count("*").alias("_rows"))
    starts = counts.select(*(F.col(g).alias(f"_of_{g}") for g in groups), F.col("_cell").alias("_of_cell"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*groups, "_cell").orderBy("_place", *ties)
    ranked = rows.withColumn("_rank", F.row_number().over(inside) - 1)
    same = F.col("_cell") == F.col("_of_cell")
    for group in groups:
        same &= F.col(group).eqNullSafe(F.col(f"_of_{group}"))
    found = ranked.join(starts, same)
    return found.withColumn("rank", F.col("_start") + F.col("_rank")).drop("_place", "_cell", "_rank", "_start", "_of_cell", *(f"_of_{g}" for g in groups))


def with_group_value(rows: DataFrame, values: DataFrame, group: str, hot: int = 1000) -> DataFrame:
    """The rows with the other columns of `values`, which has one row for each group, null included.

    Groups with more than one in `hot` rows are fewer than `hot`, so theirs go to all tasks;
    what is left has no group that could crowd a task.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("_rows"))
    least = rows.count() / hot
    crowded = sizes.where(F.col("_rows") > least).select(F.col(group).alias("_hot"), F.lit(True).alias("_crowded"))
    values = values.withColumnRenamed(group, "_of")
    marked = rows.join(F.broadcast(crowded), F.col(group).eqNullSafe(F.col("_hot")), "left").drop("_hot")
    few = values.join(F.broadcast(crowded), F.col("_of").eqNullSafe(F.col("_hot"))).drop("_hot", "_crowded")
    same = F.col(group).eqNullSafe(F.col("_of"))
    crowds, others = marked.where("_crowded"), marked.where("_crowded is null")
    return crowds.join(F.broadcast(few), same).unionByName(others.join(values, same)).drop("_of", "_crowded")
