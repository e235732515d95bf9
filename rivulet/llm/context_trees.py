"""Score texts with context-tree weighting over bytes.

A byte is predicted as eight binary decisions.  Each decision has its own tree of contexts
(the bytes before, nearest first), and every context an estimate of Krichevsky and
Trofimov from the bits seen there.  The prediction mixes the estimates of all depths along
the path of contexts; a context's weight is the probability that the training text gives
to "no need to look further back here".  Where the training text has no longer context,
the longest one it has takes what is left.  Texts are lower-cased (A-Z) and end with a mark.

The tree holds every context of the training text, so it lives in tables.  A gram is a byte
with the `DEPTH` bytes before it, and all that scoring needs is one number for each gram.
Contexts that share their nearest bytes are weighed together in one task; only what they
add up to for the shortest contexts is gathered.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm import textblocks
from rivulet.llm.storage import Scratch

DEPTH = 5
#: Depth of the contexts that are weighed in one place; there are at most 65536 of them.
SHORT = 2
#: Grams that a task weighs at once, or all of one context of depth SHORT + 1.
BLOCK = 1 << 18
#: Not a byte of UTF-8 text: stands before a text's start and for its end.
MARK = 0xFF


def fit(learnt: DataFrame, others: DataFrame | None = None, *, text_col: str = "text") -> DataFrame:
    """`gram, times, score` for every gram of the texts: its count, and log10 of its last byte.

    The tree learns from `learnt` alone; `others` are texts that will be scored too.  Null
    texts count as empty.  Without anything learnt, all bytes are alike.
    """
    spark = learnt.sparkSession
    scratch = Scratch(spark, "context_trees")
    count = lambda docs: docs.select(F.col(text_col).alias("text")).mapInArrow(_count_grams, "gram long, times long")
    grams = count(learnt).withColumn("learnt", F.col("times"))
    if others is not None:
        grams = grams.union(count(others).withColumn("learnt", F.lit(0).cast("long")))
    grams = grams.groupBy("gram").agg(F.sum("times").alias("times"), F.sum("learnt").alias("learnt"))
    together = grams.repartition(F.shiftright("gram", 8 * (DEPTH - SHORT))).sortWithinPartitions("gram")
    long = scratch.keep(together.mapInArrow(_weigh_long, "gram long, times long, learnt long, codes array<double>, chances array<double>"))
    short = long.groupBy(_shortened(F.col("gram"), F.shiftright).alias("gram")).agg(
        F.sum("learnt").alias("learnt"), *(F.sum(F.get("codes", F.lit(bit))).alias(f"code_{bit}") for bit in range(8))
    )
    short = short.toArrow().sort_by("gram")
    codes = np.stack([short[f"code_{bit}"].to_numpy() for bit in range(8)], axis=1)
    keys = short["gram"].to_numpy()
    _, *start = weigh(keys, short["learnt"].to_numpy(), SHORT, 0, codes)
    model = spark.sparkContext.broadcast((keys, *start))
    return scratch.keep(long.select("gram", "times", "chances").mapInArrow(_joined(model), "gram long, times long, score double"))


def _shortened(gram, right):
    """The gram with the nearest `SHORT` bytes of its context."""
    return right(gram, 8 * (DEPTH - SHORT + 1)) * 256 + gram % 256


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = np.ones_like(x)
    for k in range(6):
        shift *= x + k
    x = x + 6
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - np.log(shift)


def weigh(grams: np.ndarray, times: np.ndarray, deepest: int, least: int, below: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Mix the contexts of depth `deepest` to `least` of sorted grams, decision by decision.

    Returns four tables with a row for each gram and a column for each decision: `codes`,
    `mixed`, `left` and `last`.  The gram's bit has the probability `mixed` in the mix of
    these contexts, `left` is the weight that remains for longer ones, and `last` is the
    bit's probability in the longest context that was learnt (NaN without any).  `codes`
    sum to the log probabilities of all learnt text below each context of depth `least`;
    `below` are the codes of the contexts one deeper than `deepest`.
    """
    codes, mixed, left, last = np.zeros((4, len(grams), 8))
    left += 1
    last += np.nan
    for bit in range(8):
        side = grams >> (7 - bit) & 1
        node, place = np.unique(grams >> (8 - bit), return_inverse=True)
        counts = np.bincount(2 * place + side, times, 2 * len(node)).reshape(-1, 2)
        deeper = None if below is None else np.bincount(place, below[:, bit], len(node))
        levels = []
        for depth in range(deepest, least - 1, -1):
            code = _log_gamma(counts[:, 0] + 0.5) + _log_gamma(counts[:, 1] + 0.5) - _log_gamma(counts.sum(axis=1) + 1) - np.log(np.pi)
            both = code if deeper is None else np.logaddexp(code, deeper) - np.log(2)
            weight = np.ones(len(node)) if deeper is None else np.exp(code - np.log(2) - both)
            levels.append((place, counts, weight))
            if depth > least:
                node, up = np.unique(node >> (8 + bit) << bit | node & ((1 << bit) - 1), return_inverse=True)
                deeper = np.bincount(up, both, len(node))
                counts = np.stack([np.bincount(up, counts[:, k], len(node)) for k in (0, 1)], axis=1)
                place = up[place]
        _, first = np.unique(place, return_index=True)
        codes[first, bit] = both
        for place, counts, weight in reversed(levels):
            total = counts.sum(axis=1)
            guess = ((counts + 0.5) / (total + 1)[:, None])[place, side]
            seen, weight = total[place] > 0, weight[place]
            mixed[:, bit] += np.where(seen, left[:, bit] * weight * guess, 0)
            left[:, bit] *= np.where(seen, 1 - weight, 1)
            last[:, bit] = np.where(seen, guess, last[:, bit])
    return codes, mixed, left, last


def _lists(table: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1, dtype=np.int32) * 8), pa.array(table.reshape(-1)))


def _weigh_long(batches):
    """Weigh the contexts longer than `SHORT`; the grams come sorted."""
    names = ["gram", "times", "learnt"]

    def weighed(table: np.ndarray) -> pa.RecordBatch:
        codes, mixed, left, last = weigh(table[0], table[2], DEPTH, SHORT + 1)
        # What is left belongs to the last context; NaN stays where a shorter one has to do.
        return pa.RecordBatch.from_arrays([*map(pa.array, table), _lists(codes), _lists(mixed + left * last)], [*names, "codes", "chances"])

    held, size, limit = [np.zeros((3, 0), np.int64)], 0, BLOCK
    for batch in batches:
        held.append(np.stack([column.to_numpy() for column in batch.columns]))
        size += batch.num_rows
        if size >= limit:
            table = np.concatenate(held, axis=1)
            bits = 8 * (DEPTH - SHORT)
            cut = int(np.searchsorted(table[0], table[0, -1] >> bits << bits))
            if cut:
                yield weighed(table[:, :cut])
            held, size = [table[:, cut:]], table.shape[1] - cut
            limit = max(BLOCK, 2 * size)
    yield weighed(np.concatenate(held, axis=1))


def _joined(model):
    def join(batches):
        keys, mixed, left, last = model.value
        for batch in batches:
            gram = batch.column(0).to_numpy()
            at = np.searchsorted(keys, _shortened(gram, np.right_shift))
            longer = batch.column(2).flatten().to_numpy().reshape(-1, 8)
            rest = np.where(np.isnan(longer), np.where(np.isnan(last[at]), 0.5, last[at]), longer)
            score = np.log10(mixed[at] + left[at] * rest).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(score)], ["gram", "times", "score"])

    return join


def _marked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased texts with marks around them, and the places of each text's bytes and end."""
    data, offsets = textblocks.text_bytes(column)
    code = np.arange(256, dtype=np.uint8)
    code[65:91] += 32
    rows = np.repeat(np.arange(len(column)), np.diff(offsets))
    marked = np.full(len(data) + (DEPTH + 1) * len(column), MARK, np.uint8)
    marked[np.arange(len(data)) + (DEPTH + 1) * rows + DEPTH] = code[data]
    inside = np.ones(len(marked), bool)
    starts = offsets[:-1] + (DEPTH + 1) * np.arange(len(column))
    inside[(starts[:, None] + np.arange(DEPTH)).reshape(-1)] = False
    return marked, np.flatnonzero(inside)


def summed(keys: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of several tables and the sums of their counts."""
    key, times = np.concatenate(keys), np.concatenate(times)
    order = np.argsort(key)
    key, times = key[order], times[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
    return key[first], np.add.reduceat(times, first) if len(first) else times


def counted(batches, keys_of, names: list[str], memory: int = 2_000_000):
    """Count the keys that `keys_of` finds in the batches' texts, within a bound of memory."""
    keys, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    table = lambda: pa.RecordBatch.from_arrays([pa.array(x[0]) for x in (keys, times)], names)
    for batch in batches:
        for first, last in textblocks.row_blocks(batch.column(0)):
            key, count = np.unique(keys_of(batch.column(0)[first:last]), return_counts=True)
            keys.append(key)
            times.append(count)
            if sum(map(len, keys)) > 2 * len(keys[0]) + memory // 4:
                keys, times = ([x] for x in summed(keys, times))
            if len(keys[0]) > memory:
                yield table()
                keys, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    keys, times = ([x] for x in summed(keys, times))
    yield table()


def grams_of(column: pa.Array) -> np.ndarray:
    """The grams of all texts in a row, one for each byte and each end.

    The nearest byte of the context comes first in a gram, and the byte itself last.
    """
    marked, places = _marked(column)
    gram = np.zeros(len(places), np.int64)
    for back in (*range(1, DEPTH + 1), 0):
        gram <<= 8
        gram |= marked[places - back]
    return gram


def _count_grams(batches):
    return counted(batches, grams_of, ["gram", "times"])


class Lookup:
    """Scores of some grams; `slots` finds most of them without a search."""

    def __init__(self, grams: np.ndarray, scores: np.ndarray, bits: int = 22):
        """The grams come sorted by how often they occur, the most frequent last."""
        self.shift = np.uint64(64 - bits)
        order = np.argsort(grams)
        self.grams, self.scores, self.order = grams, scores, order
        self.sorted = grams[order]
        self.slots = np.zeros(1 << bits, np.int32)
        self.slots[self._slot(grams)] = np.arange(len(grams))

    def _slot(self, grams: np.ndarray) -> np.ndarray:
        return (grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def __call__(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The grams' scores, 0 for unknown ones, and the places of those."""
        if not len(self.grams):
            return np.zeros(len(grams)), np.arange(len(grams))
        at = self.slots[self._slot(grams)]
        found = self.scores[at]
        missed = np.flatnonzero(self.grams[at] != grams)
        row = np.minimum(np.searchsorted(self.sorted, grams[missed]), len(self.sorted) - 1)
        known = self.sorted[row] == grams[missed]
        found[missed] = np.where(known, self.scores[self.order[row]], 0)
        return found, missed[~known]
