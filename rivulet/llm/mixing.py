"""Mix sources to target weights by copying or leaving out whole documents.

Each source has a target number of words.  Among all ways to give documents rates
(expected copies, from 0 to a limit) that reach the targets, entropy balancing takes the
one closest to taking everything once.  Its rates are exponential in a document's size,
rate = min(limit, exp(tilt * size)), with one tilt for each source, which is found by
Newton's method on the convex dual problem.  Documents of one source and size have the
same rate, so the steps run over a table of their counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.ranking import spread_rank
from rivulet.llm.storage import Scratch
from rivulet.llm.textblocks import WORD

TOLERANCE = 1e-4
#: Documents of one source and size that are ranked in one piece.
CELLS = 64
MEASURES = ("size", "source_size", "target", "copies", "taken")


def targets(sizes: list[float], weights: list[float], total: float, limit: float) -> list[float]:
    """Share the total by weight; what a source can't give within the limit, the others share."""
    found, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        whole = sum(weights[k] for k in open_)
        full = {k for k in open_ if total * weights[k] / whole > limit * sizes[k]}
        for k in full or open_:
            found[k] = limit * sizes[k] if full else total * weights[k] / whole
        if not full:
            break
        total -= sum(found[k] for k in full)
        open_ -= full
    return found


def mix(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, limit: int = 2,
) -> DataFrame:
    """All documents with `size`, `source_size`, `target`, `copies` and `taken` added.

    `size` counts words, `taken` is size times copies.  Sources in code point order, null
    last, take the weights in turn and share `share` times all words.  A source's taken
    words miss its target by about half its smallest document.  Reruns agree; rows that
    repeat an id get the same number of copies.  Null texts have size 0 and are copied once.
    Columns with the five names are replaced, all others stay as they are.
    """
    found = _taken(docs, id_col, text_col, source_col, weights, share, limit)
    given = [c for c in docs.columns if c not in MEASURES]
    return found.select(*(F.col("row")[c].alias(c) for c in given), *MEASURES)


def _taken(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: tuple[float, ...], share: float, limit: int) -> DataFrame:
    """Each document as `row`, with its measures."""
    spark = docs.sparkSession
    scratch = Scratch(spark, "mixing")
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    place = F.xxhash64(F.col(id_col).cast("string"))
    slim = scratch.keep(docs.select(F.col(source_col).alias("source"), size.alias("size"), place.alias("place")))
    classes = scratch.keep(slim.groupBy("source", "size").agg(F.count("*").alias("n")))
    sums = classes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()
    sums.sort(key=lambda row: (row["source"] is None, (row["source"] or "").encode()))
    sizes = [row["words"] for row in sums]
    goals = targets(sizes, [weights[k % len(weights)] for k in range(len(sizes))], share * sum(sizes), limit)
    names = [row["source"] for row in sums]
    tilts = _tilts(classes, names, np.array(sizes, float), np.array(goals), limit)
    plan = _frame(spark, names, source_size=sizes, target=goals, tilt=tilts.tolist())
    plan = classes.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    schema = "source string, size long, n long, source_size long, target double, base long, extra long"
    rounded = scratch.keep(plan.groupBy("source").applyInPandas(_rounder(limit), schema))
    # Of each class, the `extra` documents with the smallest hashes get one copy more.
    partly = rounded.where("extra > 0").select(F.col("source").alias("s"), F.col("size").alias("z"), "extra")
    same = F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))
    ranked = spread_rank(slim.join(partly, same).drop("s", "z"), ["source", "size"], F.col("place"), CELLS, ["place"])
    last = ranked.where("rank = extra - 1").select(F.col("source").alias("s"), F.col("size").alias("z"), F.col("place").alias("last"))
    rounded = scratch.keep(rounded.join(last, same, "left").select("source", "size", "source_size", "target", "base", F.shiftright("last", 20).alias("cell"), "last"))
    rule = rounded.select(F.col("source").alias("_source"), F.col("size").alias("_size"), "source_size", "target", "base", "last")
    sized = docs.select(F.struct(*docs.columns).alias("row"), F.col(source_col).alias("source"), size.alias("size"), place.alias("place"))
    found = sized.join(rule, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
    order = lambda at: F.struct(F.pmod(F.shiftright(at, 20), F.lit(CELLS)), F.col(at))
    copies = F.col("base") + F.coalesce(order("place") <= order("last"), F.lit(False)).cast("long")
    return found.withColumn("copies", copies).withColumn("taken", F.col("size") * F.col("copies"))


def mixed_documents(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, limit: int = 2,
) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns unchanged."""
    found = _taken(docs, id_col, text_col, source_col, weights, share, limit).where("copies > 0")
    repeated = found.select("row", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(*(F.col("row")[c].alias(c) for c in docs.columns))


def _frame(spark, names: list, **columns: list) -> DataFrame:
    rows = pd.DataFrame({"name": pd.Series(names, dtype=object), **columns})
    kinds = ", ".join(f"{c} {'long' if c == 'source_size' else 'double'}" for c in columns)
    return spark.createDataFrame(list(rows.itertuples(index=False, name=None)), f"name string, {kinds}")


def _tilts(classes: DataFrame, names: list, sizes: np.ndarray, goals: np.ndarray, limit: int) -> np.ndarray:
    """The tilt of each source, by Newton steps that stay between known bounds."""
    tilts = np.where(goals >= limit * sizes * (1 - TOLERANCE), np.inf, 0.0)
    low, high = np.full(len(tilts), -np.inf), np.full(len(tilts), np.inf)
    rate = F.least(F.lit(float(limit)), F.exp(F.col("tilt") * F.col("size")))
    words = F.col("size") * F.col("n") * rate
    while (pending := np.isfinite(tilts) & (sizes > 0)).any():
        table = _frame(classes.sparkSession, [n for n, p in zip(names, pending, strict=True) if p], tilt=tilts[pending].tolist())
        rows = classes.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("name")))
        slope = F.when(rate < limit, words * F.col("size")).otherwise(0.0)
        found = {r["name"]: r for r in rows.groupBy("name").agg(F.sum(words).alias("words"), F.sum(slope).alias("slope")).collect()}
        done = True
        for k in np.flatnonzero(pending):
            miss = found[names[k]]["words"] - goals[k]
            if abs(miss) <= TOLERANCE * goals[k]:
                continue
            done = False
            low[k], high[k] = (tilts[k], high[k]) if miss < 0 else (low[k], tilts[k])
            step = tilts[k] - miss / max(found[names[k]]["slope"], 1e-9)
            if not low[k] < step < high[k]:
                step = (low[k] + high[k]) / 2 if np.isfinite(low[k] + high[k]) else 2 * tilts[k]
            tilts[k] = step
        if done or (high - low <= 1e-12).any():
            break
    return np.where(np.isinf(tilts), 1e9, tilts)


def _rounder(limit: int):
    def rounded(classes: pd.DataFrame) -> pd.DataFrame:
        """Whole copies for each size, largest first; what rounding leaves goes to the next."""
        classes = classes.sort_values("size", ascending=False).reset_index(drop=True)
        size, n = classes["size"].to_numpy(float), classes["n"].to_numpy(float)
        words = size * n * np.minimum(limit, np.exp(np.minimum(classes["tilt"].to_numpy() * size, 50)))
        left, copies = classes["target"][0] - words.sum(), []
        for one, many, wanted in zip(size, n, words, strict=True):
            taken = min(max(round((wanted + left) / one), 0), limit * many) if one else many
            left += wanted - taken * one
            copies.append(int(taken))
        base, extra = np.divmod(np.array(copies, np.int64), classes["n"].to_numpy())
        return classes[["source", "size", "n", "source_size", "target"]].assign(base=base, extra=extra)

    return rounded
