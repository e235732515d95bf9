"""A uniform shuffle of all rows into shards whose row counts differ by at most one.

Rows lie in source blocks.  How many rows each block sends to each shard is drawn first,
from the distribution that a random permutation of all rows would give (hypergeometric,
with the shards' exact sizes as margins).  Every block then permutes its rows and deals
them out by these counts, and every shard permutes what it received.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from rivulet.llm.ranking import spread_rank
from rivulet.llm.storage import Scratch

#: Least number of blocks, and rows in each where there are more.
BLOCKS, BLOCK_ROWS = 1024, 10_000


def shuffle_into_shards(rows: DataFrame, shards: int, *, seed: int = 0, blocks: int | None = None) -> DataFrame:
    """All rows with `shard`, from 0, and `slot`, their place in the shard, gapless from 0.

    The same rows and seed give the same shards, whatever the cluster; `blocks` follows from
    the number of rows unless it is given.  Equal rows are dealt out one by one like any
    others.  Columns named `shard` and `slot` are replaced, all others stay as they are.
    """
    spark, scratch = rows.sparkSession, Scratch(rows.sparkSession, "sharding")
    given = [f.name for f in rows.schema.fields if f.name not in ("shard", "slot")]
    hashed = [f"`{f.name}`" for f in rows.schema.fields if f.name in given and not isinstance(f.dataType, MapType)]
    draw = lambda step, *of: F.xxhash64(F.lit(f"{seed}/{step}"), *of)
    content = [F.struct(F.isnull(name), F.col(name)) for name in hashed]
    rows = rows.select(F.struct(*(F.col(f"`{name}`") for name in given)).alias("row"), draw("a", *content).alias("a"), draw("b", *content).alias("b"))
    # Places are drawn for slim tickets, one for each row; equal rows have interchangeable ones.
    copies = rows.groupBy("a", "b").agg(F.count("*").alias("copies"))
    some = F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / BLOCK_ROWS))
    copies = copies.withColumn("some", F.explode(some)).withColumn("first", F.col("some") * BLOCK_ROWS)
    each = F.sequence(F.col("first"), F.least("copies", F.col("first") + BLOCK_ROWS) - 1)
    tickets = copies.select("a", "b", F.explode(each).alias("copy")).select("a", "b", draw("deal", "a", "b", "copy").alias("own"))
    tickets = scratch.keep(tickets)
    blocks = blocks or max(BLOCKS, tickets.count() // BLOCK_ROWS)
    tickets = tickets.withColumn("block", F.pmod("own", F.lit(blocks)).cast("int"))
    counts = {row["block"]: row["count"] for row in tickets.groupBy("block").count().collect()}
    ends = np.cumsum(communication_matrix([counts.get(b, 0) for b in range(blocks)], shards, seed), axis=1)
    table = json.dumps([{"block": b, "ends": row} for b, row in enumerate(ends.tolist())])
    plan = spark.range(1).select(F.inline(F.from_json(F.lit(table), "array<struct<block: int, ends: array<bigint>>>")))
    turn = F.row_number().over(Window.partitionBy("block").orderBy("own", "a", "b"))
    dealt = tickets.withColumn("turn", turn).join(F.broadcast(plan), "block")
    # The ticket's shard is the number of shards whose tickets all come before its turn.
    shard = F.size(F.filter("ends", lambda end: end < F.col("turn"))).alias("shard")
    ties = ["own", "a", "b"]
    placed = spread_rank(dealt.select(*ties, shard), ["shard"], draw("slot", "own"), max(1, blocks // shards), ties)
    found = rows.dropDuplicates(["a", "b"]).join(placed, ["a", "b"])
    return found.select(*(F.col("row")[name].alias(name) for name in given), "shard", F.col("rank").alias("slot"))


def communication_matrix(counts: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each block sends to each shard: row sums are `counts`, column sums even."""
    rng = np.random.default_rng(seed)
    total = sum(counts)
    free = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = np.zeros((len(counts), shards), np.int64)
    for block, count in enumerate(counts):
        rest = sum(free)
        for shard in range(shards):
            rest -= free[shard]
            matrix[block, shard] = taken = _hypergeometric(rng, free[shard], rest, count)
            free[shard] -= taken
            count -= taken
    return matrix


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, count: int) -> int:
    """How many of `count` rows drawn from good + bad are good.

    The generator takes up to 10**9 of each.  Beyond, the probabilities follow from one
    another, starting at any of them; those left out, 40 standard deviations from the mean,
    are smaller than the rounding of the others.
    """
    if max(good, bad) < 10**9:
        return int(rng.hypergeometric(good, bad, count))
    total = good + bad
    mean = count * good // total
    reach = 40 * int((count * (good / total) * (bad / total) * (total - count) / max(total - 1, 1)) ** 0.5 + 2)
    least, most = max(mean - reach, count - bad, 0), min(mean + reach, good, count)
    k = np.arange(least, most, dtype=np.float64)
    ratios = np.log(good - k) + np.log(count - k) - np.log(k + 1) - np.log(bad - count + k + 1)
    weights = np.concatenate([[0.0], np.cumsum(ratios)])
    chances = np.cumsum(np.exp(weights - weights.max()))
    return least + int(np.searchsorted(chances, rng.random() * chances[-1], side="right"))
