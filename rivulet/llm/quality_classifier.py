"""A quality classifier: naive Bayes ratios as features of a linear support vector machine.

A text's features are indicators: which runs of three bytes it has, and which patterns
of repeated words.  Each indicator is scaled by the logarithm of how much more often it
occurs in good than in bad texts; a linear model with hinge loss is then fitted by dual
coordinate descent.  The model is two vectors of fixed length, whatever it learnt from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm import textblocks

GRAMS = 1 << 16
#: Patterns of "this word equals the one before it" over five words.
REPEATS = 1 << 5
FEATURES = GRAMS + REPEATS
#: Labelled texts that a model is fitted on, at most about; more don't change it noticeably.
SAMPLE = 8000
BLOCK_BYTES = 256 << 10


@dataclass
class Model:
    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    shift: float


def fit(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Model:
    """Learn from the labelled texts, or an even sample of them by hash of the id.

    Rows with a null id or label are ignored.  Without examples of both classes the model
    knows no features and scores every text with the share of good labels (0.5 without any).
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna().distinct()
    share = min(1.0, SAMPLE / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("label", F.xxhash64("id").alias("place"), "text")
    found = rows.mapInArrow(_examples, "place long, label int, features binary").toArrow().sort_by("place")
    y = np.where(found["label"].to_numpy() > 0, 1.0, -1.0)
    return train([np.frombuffer(x.as_py(), np.int32) for x in found["features"]], y)


def train(examples: list[np.ndarray], y: np.ndarray, *, cost: float = 1.0, epochs: int = 15) -> Model:
    """Fit on lists of feature numbers and labels of 1 and -1."""
    good, bad = np.ones(FEATURES), np.ones(FEATURES)
    for features, label in zip(examples, y, strict=True):
        (good if label > 0 else bad)[features] += 1
    if not (y > 0).any() or not (y < 0).any():
        share = np.clip((y > 0).mean(), 0.01, 0.99) if len(y) else 0.5
        return Model(np.zeros(FEATURES, np.float32), np.zeros(FEATURES, np.float32), 0.0, float(np.log(share / (1 - share))))
    ratios = np.log(good / ((y > 0).sum() + 2)) - np.log(bad / ((y < 0).sum() + 2))
    scaled = [ratios[features] / max(np.linalg.norm(ratios[features]), 1e-9) for features in examples]
    weights, duals, bias = np.zeros(FEATURES), np.zeros(len(y)), 0.0
    rng = np.random.default_rng(3)
    for _ in range(epochs):
        for k in rng.permutation(len(y)):
            gradient = y[k] * (weights[examples[k]] @ scaled[k] + bias) - 1
            moved = min(max(duals[k] - gradient / 2, 0.0), cost)
            if moved != duals[k]:
                step = (moved - duals[k]) * y[k]
                weights[examples[k]] += step * scaled[k]
                bias += step
                duals[k] = moved
    margins = np.array([weights[f] @ x for f, x in zip(examples, scaled, strict=True)]) + bias
    slope, shift = _calibrated(margins, y)
    return Model(ratios.astype(np.float32), weights.astype(np.float32), slope, slope * bias + shift)


def _calibrated(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to the share of good texts."""
    x = np.stack([margins, np.ones_like(margins)])
    point = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-(point @ x)))
        slope = x @ ((y > 0) - p) - 0.01 * point
        point = point + np.linalg.solve((x * (p * (1 - p))) @ x.T + 0.01 * np.eye(2), slope)
    return float(point[0]), float(point[1])


def score(docs: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id, score` of every row: the estimated probability that the text is good.

    Null texts count as empty.  An empty text has no features and gets the model's score
    for that.  Repeated rows get a score each.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(_scorer(model, id_col), f"`{id_col}` {kind}, score double")


def _features(hasher: textblocks.WordHasher, column: pa.Array):
    """Blocks of texts: their number, the text of each feature found, and the feature."""
    for first, last in textblocks.row_blocks(column, BLOCK_BYTES):
        data, offsets = textblocks.text_bytes(column[first:last])
        rows = last - first
        has = np.zeros((rows, FEATURES), bool)
        owner = np.repeat(np.arange(rows), np.diff(offsets))
        if len(data) > 2:
            wide = data.astype(np.uint32)
            grams = ((wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761)) >> np.uint32(16)
            whole = owner[:-2] == owner[2:]
            has[owner[:-2][whole], grams[whole]] = True
        words, bounds = hasher(data, offsets)
        owner = np.repeat(np.arange(rows), np.diff(bounds))
        same = np.zeros(len(words), np.int64)
        same[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
        pattern = sum(np.concatenate([np.zeros(k, np.int64), same[: len(same) - k]]) << k for k in range(5) if k <= len(same))
        if len(words):
            has[owner, GRAMS + pattern] = True
        yield rows, *np.divmod(np.flatnonzero(has), FEATURES)


def _examples(batches):
    hasher = textblocks.WordHasher()
    for batch in batches:
        found = []
        for rows, owner, features in _features(hasher, batch.column(2)):
            found += [x.astype(np.int32).tobytes() for x in np.split(features, np.searchsorted(owner, np.arange(1, rows)))]
        yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(0), pa.array(found, pa.binary())], ["place", "label", "features"])


def _scorer(model: Model, id_col: str):
    def scores(batches):
        hasher = textblocks.WordHasher()
        both, squares = model.ratios * model.weights, model.ratios**2
        for batch in batches:
            found = [np.zeros(0)]
            for rows, owner, features in _features(hasher, batch.column(1)):
                size = np.sqrt(np.bincount(owner, squares[features], rows))
                margin = np.bincount(owner, both[features], rows) / np.maximum(size, 1e-9)
                found.append(1 / (1 + np.exp(-(model.slope * margin + model.shift))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(found))], [id_col, "score"])

    return scores


def accepted(docs: DataFrame, model: Model, *, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows whose text scores at least `least`, in their own columns."""
    number = docs.columns.index(text_col)
    features = _scorer(model, "row")

    def keep(batches):
        for batch in batches:
            rows = pa.RecordBatch.from_arrays([pa.array(range(batch.num_rows), pa.int64()), batch.column(number)], ["row", "text"])
            scores = next(features([rows])).column(1).to_numpy()
            yield batch.filter(pa.array(scores >= least))

    return docs.mapInArrow(keep, docs.schema)
