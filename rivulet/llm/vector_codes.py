"""Compress vectors to short codes: a codebook for each part of a vector, one byte for each part.

Codebooks are learned by k-means over all vectors, in whole numbers, so results don't depend
on the order of rows or tasks.  Most entries move little from round to round.  Each part
therefore keeps its nearest entries, in order, with lower bounds of their distances, and one
bound for all other entries.  When entries have moved, the bounds shrink by as much; an
entry whose bound still exceeds the distance to the part's own entry can't be nearer.  The
others are uncertain and measured in whole numbers, so ties go to the lower entry for sure.
How many entries a part keeps follows from how many were uncertain in the round before.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.storage import Scratch

#: Nearest entries that each part keeps in the first round, and at least in later ones.
TRACKED, LEAST_TRACKED = 12, 4
#: Share of the parts whose uncertain entries must be among those they keep.
COVERED = 0.99
#: Vectors that are measured at once.
BLOCK = 2048
#: Components from this size on are refused: sums of their squares could exceed 64 bits.
LARGEST = 2**20


def compress(
    vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = (),
    parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
) -> tuple[DataFrame, np.ndarray]:
    """`id, keep..., codes, error` for each vector, and the codebooks by part, entry and place.

    Components become floor(scale * x).  `codes` has a byte for each part, the index of its
    nearest entry, and `error` sums the squared distances.  Codebooks start as the parts of
    the `entries` vectors with the smallest ids (then the smallest components); after each
    of `rounds` assignments, entries move to the floored mean of their parts, unused ones
    stay.  Left out are null vectors, vectors with a component that is null, not finite or
    beyond 2**20, and vectors of another length than the first one's.  Rows that repeat an
    id are coded each on their own.  Without any vector left the codebooks are empty.
    """
    if not 0 < entries <= 256:
        raise ValueError("entries must be from 1 to 256, to fit in a byte")
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "vector_codes")
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.where(F.forall(vector, usable) & (F.size(vector) > 0))
    rows = rows.select(F.col(id_col).alias("id"), F.struct(F.lit(0).alias("_"), *keep).alias("kept"), F.transform(vector, lambda x: F.floor(x * scale)).alias("whole"))
    first = [row["whole"] for row in rows.orderBy(F.col("id").asc_nulls_last(), "whole").limit(entries).select("whole").collect()]
    fixed = f"id {rows.schema['id'].dataType.simpleString()}, kept {rows.schema['kept'].dataType.simpleString()}"
    width = len(first[0]) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components have no {parts} equal parts")
    books = np.array([v for v in first if len(v) == width], np.int64).reshape(-1, parts, width // parts).swapaxes(0, 1)
    rows = rows.where(F.size("whole") == width)
    state = "whole binary, near binary, bounds binary, depths binary"
    tracked, moved = min(TRACKED, books.shape[1]), None
    for _ in range(rounds if first else 0):
        rows = scratch.keep(rows.mapInArrow(_assigner(books, moved, tracked), f"{fixed}, {state}"))
        sums = rows.select("whole", "near", "depths").mapInArrow(_summer(books.shape), "kind int, cell int, total long")
        found = {(row["kind"], row["cell"]): row["total"] for row in sums.groupBy("kind", "cell").agg(F.sum("total").alias("total")).collect()}
        before, books = books, _means(books, found)
        moved = np.sqrt(((books - before) ** 2).sum(axis=2)) * (1 + 1e-12)
        tracked = _enough(found, tracked)
    coded = rows.mapInArrow(_coder(books, moved), f"{fixed}, codes binary, error long")
    return coded.select(F.col("id").alias(id_col), *(F.col("kept")[c].alias(c) for c in keep), "codes", "error"), books


def _means(books: np.ndarray, found: dict[tuple[int, int], int]) -> np.ndarray:
    """The entries moved to the floored means of their parts."""
    count = np.array([found.get((0, k), 0) for k in range(books.shape[0] * books.shape[1])], np.int64).reshape(*books.shape[:2], 1)
    total = np.array([found.get((1, k), 0) for k in range(books.size)], np.int64).reshape(books.shape)
    return np.where(count > 0, total // np.maximum(count, 1), books)


def _enough(found: dict[tuple[int, int], int], tracked: int) -> int:
    """The fewest entries to keep that would have covered nearly all parts, never more than before."""
    depths = np.array([found.get((2, k), 0) for k in range(257)])
    wanted = int(np.searchsorted(np.cumsum(depths), COVERED * depths.sum()))
    return min(tracked, max(wanted, LEAST_TRACKED))


class Bounds:
    """The nearest entries of one part of many vectors, best first, with lower bounds for them and the rest."""

    def __init__(self, near: np.ndarray, bounds: np.ndarray):
        self.near, self.bounds = near, bounds

    @classmethod
    def measured(cls, points: np.ndarray, book: np.ndarray, tracked: int) -> tuple[Bounds, np.ndarray]:
        """All entries measured; also the squared distances to the nearest ones."""
        squares = ((points[:, None, :] - book[None, :, :]) ** 2).sum(axis=2)
        # A stable sort puts the lower of equally near entries first.
        order = np.argsort(squares, axis=1, kind="stable")[:, : tracked + 1]
        squares = np.take_along_axis(squares, order, axis=1)
        bounds = np.sqrt(squares)
        if order.shape[1] == tracked:
            bounds = np.concatenate([bounds, np.full((len(points), 1), np.inf)], axis=1)
        return cls(order[:, :tracked], bounds), squares[:, 0]

    def updated(self, points: np.ndarray, book: np.ndarray, moved: np.ndarray, tracked: int) -> tuple[Bounds, np.ndarray, np.ndarray]:
        """The bounds after the entries moved, squared distances to the nearest, and how deep each part had to look."""
        width = self.near.shape[1]
        bounds = self.bounds - np.concatenate([moved[self.near], np.full((len(points), 1), moved.max())], axis=1)
        squares = ((points - book[self.near[:, 0]]) ** 2).sum(axis=1)
        unsure = bounds <= np.sqrt(squares)[:, None] * (1 + 1e-9)
        unsure[:, 0] = True
        depth = width + 1 - np.argmax(unsure[:, ::-1], axis=1)
        row, rank = np.nonzero(unsure[:, :width])
        entry = self.near[row, rank]
        exact = ((points[row] - book[entry]) ** 2).sum(axis=1)
        bounds[row, rank] = np.sqrt(exact)
        # Nearest first: by distance, then by entry; bounds of the others are all larger.
        best = np.full(len(points), np.iinfo(np.int64).max)
        np.minimum.at(best, row, exact * 256 + entry)
        squares, nearest = np.divmod(best, 256)
        lead = np.where(self.near == nearest[:, None], -1.0, bounds[:, :width])
        order = np.argsort(lead, axis=1, kind="stable")
        near, inner = np.take_along_axis(self.near, order, axis=1), np.take_along_axis(bounds[:, :width], order, axis=1)
        outer = np.concatenate([inner[:, tracked:], bounds[:, width:]], axis=1).min(axis=1, keepdims=True)
        result = Bounds(near[:, :tracked], np.concatenate([inner[:, :tracked], outer], axis=1))
        far = np.flatnonzero(unsure[:, width])
        if len(far):
            again, squares[far] = Bounds.measured(points[far], book, tracked)
            result.near[far], result.bounds[far] = again.near, again.bounds
        return result, squares, depth


def _lower(bounds: np.ndarray) -> np.ndarray:
    """Bounds in two bytes each, never larger than they were."""
    short = np.minimum(np.maximum(bounds, 0), 65504).astype(np.float16)
    return np.where(short > bounds, np.nextafter(short, np.float16(-np.inf)), short)


def _blocks(batch: pa.RecordBatch, books: np.ndarray, moved: np.ndarray | None, tracked: int):
    """Rows of the batch with their points, and for each part its bounds, squared distances and depths."""
    parts, _, width = books.shape
    for first in range(0, batch.num_rows, BLOCK):
        block = batch.slice(first, BLOCK)
        if moved is None:
            points = block.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.int32)
        else:
            points = np.frombuffer(b"".join(block.column(2).to_pylist()), np.int32)
            near, bounds = (np.frombuffer(b"".join(block.column(k).to_pylist()), kind).reshape(block.num_rows, parts, -1) for k, kind in ((3, np.uint8), (4, np.float16)))
        points, found = points.reshape(-1, parts, width), []
        for part, book in enumerate(books):
            own = points[:, part].astype(np.int64)
            if moved is None:
                found.append((*Bounds.measured(own, book, tracked), np.full(len(own), tracked)))
            else:
                kept = Bounds(near[:, part].astype(np.int64), bounds[:, part].astype(float))
                found.append(kept.updated(own, book, moved[part], tracked))
        yield block, points, *zip(*found, strict=True)


def _packed(values: np.ndarray) -> pa.Array:
    """One binary value for each row of an array."""
    return pa.array([row.tobytes() for row in np.ascontiguousarray(values)], pa.binary())


def _assigner(books: np.ndarray, moved: np.ndarray | None, tracked: int):
    def assign(batches):
        for batch in batches:
            for block, points, kept, _, depths in _blocks(batch, books, moved, tracked):
                near = np.stack([k.near for k in kept], axis=1).astype(np.uint8)
                bounds = _lower(np.stack([k.bounds for k in kept], axis=1))
                depth = np.minimum(np.stack(depths, axis=1), 255).astype(np.uint8)
                columns = [block.column(0), block.column(1), *map(_packed, (points, near, bounds, depth))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "kept", "whole", "near", "bounds", "depths"])

    return assign


def _summer(shape: tuple[int, int, int]):
    """Sums over a task's rows: (0) parts of each entry, (1) their components, (2) parts by depth."""

    def total(batches):
        parts, entries, width = shape
        counts, sums, depths = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64), np.zeros(257, np.int64)
        for batch in batches:
            points, near, depth = (np.frombuffer(b"".join(batch.column(k).to_pylist()), kind) for k, kind in enumerate((np.int32, np.uint8, np.uint8)))
            nearest = near.reshape(batch.num_rows, parts, -1)[:, :, 0].astype(np.int64)
            cells = (nearest + np.arange(parts) * entries).reshape(-1)
            counts += np.bincount(cells, minlength=len(counts))
            np.add.at(sums, cells, points.reshape(-1, width))
            depths += np.bincount(depth, minlength=len(depths))
        for kind, values in enumerate((counts, sums.reshape(-1), depths)):
            cell = np.flatnonzero(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cell), kind, np.int32)), pa.array(cell.astype(np.int32)), pa.array(values[cell])], ["kind", "cell", "total"])

    return total


def _coder(books: np.ndarray, moved: np.ndarray | None):
    def code(batches):
        for batch in batches:
            for block, _, kept, squares, _ in _blocks(batch, books, moved, 1):
                codes = np.stack([k.near[:, 0] for k in kept], axis=1).astype(np.uint8)
                columns = [block.column(0), block.column(1), _packed(codes), pa.array(np.sum(squares, axis=0))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "kept", "codes", "error"])

    return code
