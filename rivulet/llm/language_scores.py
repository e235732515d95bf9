"""Score texts with two models of one training set: a context tree, and word frequencies.

The word model is the base that the tree is compared with.  Both models' tables grow with
the corpus, so only the most frequent words and grams go to every task; the others are
looked up by joins of those that the tasks couldn't score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm import context_trees, textblocks
from rivulet.llm.storage import Scratch

#: Words whose counts every task holds (16 bytes each).
FREQUENT = 1 << 19
#: Grams of the context tree whose scores every task holds (16 bytes each).
FREQUENT_GRAMS = 1 << 20


def score(docs: DataFrame, training: Column, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id, n_tokens, n_known, train_tokens, base_score, score` for every distinct id and text.

    Both models learn from the rows where `training` holds.  Tokens are lower-cased (A-Z)
    words and one end for each text.  `base_score` sums log10((c + 0.5) / (N + (V + 1) / 2))
    for a token's count c, all N tokens and V distinct ones; `n_known` counts tokens with
    c > 0.  `score` is the tree's log10 probability of the text.  Null texts are empty.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "language_scores")
    learnt = docs.where(training).select(F.col(text_col).alias("text"))
    others = docs.where(~F.coalesce(training, F.lit(False))).select(F.col(text_col).alias("text"))
    grams = context_trees.fit(learnt, others)
    words = scratch.keep(learnt.mapInArrow(_count_words, "word long, times long").groupBy("word").agg(F.sum("times").alias("times")))
    texts, distinct = learnt.count(), words.count()
    total = (words.agg(F.sum("times")).first()[0] or 0) + texts
    distinct += texts > 0
    frequent = words.orderBy(F.desc("times"), "word").limit(FREQUENT).toArrow().sort_by("word")
    known = (frequent["word"].to_numpy(), frequent["times"].to_numpy())
    model = spark.sparkContext.broadcast((_frequent_grams(grams), known, texts))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, place long, n_tokens long, n_known long, logs double, score double, rare array<bigint>, rare_grams array<bigint>"
    scored = scratch.keep(rows.mapInArrow(_scorer(model), schema).dropDuplicates(["id", "place"]))
    # Words that aren't frequent: their counts come from the whole table.
    rare = scored.select("id", "place", F.explode("rare").alias("word")).join(words, "word", "left")
    rare = rare.groupBy("id", "place").agg(F.sum(F.log10(F.coalesce("times", F.lit(0)) + 0.5)).alias("more"), F.count("times").alias("found"))
    both = scored.alias("s").join(rare.alias("r"), F.col("s.id").eqNullSafe(F.col("r.id")) & (F.col("s.place") == F.col("r.place")), "left")
    long = scored.select("id", "place", F.explode("rare_grams").alias("gram")).join(grams.select("gram", F.col("score").alias("log")), "gram")
    long = long.groupBy("id", "place").agg(F.sum("log").alias("rest"))
    both = both.join(long.alias("g"), F.col("s.id").eqNullSafe(F.col("g.id")) & (F.col("s.place") == F.col("g.place")), "left")
    scale = float(np.log10(total + 0.5 * (distinct + 1)))
    return both.select(
        F.col("s.id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("score") + F.coalesce("rest", F.lit(0.0))).alias("score"),
    )


def _frequent_grams(grams: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent grams and their scores, the most frequent last.

    Counts are compared in steps of a sixteenth of a doubling, so no task sorts all grams.
    """
    step = F.floor(16 * F.log2("times"))
    steps = sorted(grams.groupBy(step.alias("step")).count().collect(), reverse=True)
    sizes = np.cumsum([row["count"] for row in steps])
    chosen = [row["step"] for row, size in zip(steps, sizes, strict=True) if size <= FREQUENT_GRAMS]
    found = grams.where(step >= min(chosen)) if chosen else grams.limit(0)
    found = found.toArrow().sort_by("times")
    return found["gram"].to_numpy(), found["score"].to_numpy()


def _count_words(batches):
    hasher = textblocks.WordHasher()
    return context_trees.counted(batches, lambda column: hasher(*textblocks.text_bytes(column))[0].view(np.int64), ["word", "times"])


def _scorer(model):
    def scores(batches):
        tree, (known, times), ends = model.value
        tree = context_trees.Lookup(*tree)
        hasher = textblocks.WordHasher()
        logs = np.log10(times + 0.5)
        for batch in batches:
            for first, last in textblocks.row_blocks(batch.column(1)):
                column = batch.column(1)[first:last]
                words, bounds = hasher(*textblocks.text_bytes(column))
                some, inverse = np.unique(words.view(np.int64), return_inverse=True)
                at = np.minimum(np.searchsorted(known, some), max(len(known) - 1, 0))
                hit = known[at] == some if len(known) else np.zeros(len(some), bool)
                value = np.where(hit, logs[at], 0.0)[inverse] if len(known) else np.zeros(len(words))
                hit = hit[inverse]
                sums = np.concatenate([[0.0], np.cumsum(value)])
                hits = np.concatenate([[0], np.cumsum(hit)])
                missed = words.view(np.int64)[~hit]
                starts = np.concatenate([[0], np.cumsum(~hit)])[bounds]
                place = textblocks.windows(words, bounds, 1)
                place = np.concatenate([[np.uint64(0)], np.cumsum(place[0] * (np.arange(len(words), dtype=np.uint64) - np.repeat(bounds[:-1], np.diff(bounds)).astype(np.uint64) + np.uint64(1)))])[bounds]
                logs_of, unknown = tree(grams := context_trees.grams_of(column))
                ends_at = np.concatenate([[0], np.cumsum(np.diff(textblocks.text_bytes(column)[1]) + 1)])
                scores_to = np.concatenate([[0.0], np.cumsum(logs_of)])[ends_at]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[first:last],
                        pa.array(np.diff(place).view(np.int64)),
                        pa.array(np.diff(bounds) + 1),
                        pa.array(np.diff(hits[bounds]) + (ends > 0)),
                        pa.array(np.diff(sums[bounds]) + np.log10(ends + 0.5)),
                        pa.array(np.diff(scores_to)),
                        pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(missed)),
                        pa.ListArray.from_arrays(pa.array(np.searchsorted(unknown, ends_at), pa.int32()), pa.array(grams[unknown])),
                    ],
                    ["id", "place", "n_tokens", "n_known", "logs", "score", "rare", "rare_grams"],
                )

    return scores
