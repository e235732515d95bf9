"""Vector codes against plain k-means that measures every entry in every round."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from rivulet.llm import vector_codes


def plain(vectors, parts, entries, rounds, scale):
    points = np.floor(np.array(vectors) * scale).astype(np.int64).reshape(len(vectors), parts, -1)
    books = points[:entries].swapaxes(0, 1).copy()
    for last in range(rounds + 1):
        squares = ((points.swapaxes(0, 1)[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        nearest = squares.argmin(axis=2)
        if last == rounds:
            return nearest.T, squares.min(axis=2).sum(axis=0), books
        for part, entry in np.ndindex(books.shape[:2]):
            own = points[nearest[part] == entry, part]
            books[part, entry] = own.sum(axis=0) // len(own) if len(own) else books[part, entry]


@pytest.mark.parametrize("scale", [3, 256])
def test_codes_equal_those_of_plain_means(spark, scale):
    rng = random.Random(1)
    # Coarse components bring many ties; a few vectors repeat.
    vectors = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(700)]
    vectors[400:450] = [vectors[3]] * 50
    rows = [(k, vector, k % 3) for k, vector in enumerate(vectors)]
    odd = [(900, None, 1), (901, [1.0, math.nan] * 4, 1), (902, [math.inf] * 8, 1), (903, [None] + [1.0] * 7, 1), (904, [], 1), (905, [1.0] * 4, 1), (906, [1e30] * 8, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, codes int").repartition(3)
    found, books = vector_codes.compress(table, parts=4, entries=40, rounds=5, scale=scale)
    found = {row.vec_id: row for row in found.collect()}
    codes, errors, expected = plain(vectors, 4, 40, 5, scale)
    assert (books == expected).all() and sorted(found) == [*range(700)]
    assert all((list(found[k].codes), found[k].error) == (codes[k].tolist(), errors[k]) for k in range(700))


def test_bounds_never_exceed_the_distances():
    rng = np.random.default_rng(2)
    points, book = rng.integers(-300, 300, (500, 4)), rng.integers(-300, 300, (64, 4))
    kept, _ = vector_codes.Bounds.measured(points, book, 12)
    for step in range(6):
        after = book + rng.integers(-30, 31, book.shape) // (step + 1)
        moved = np.sqrt(((after - book) ** 2).sum(axis=1))
        kept = vector_codes.Bounds(kept.near, vector_codes._lower(kept.bounds).astype(float))
        kept, squares, depth = kept.updated(points, after, moved, 12 - step)
        book = after
        true = np.sqrt(((points[:, None] - book) ** 2).sum(axis=2))
        assert (squares == (true**2).min(axis=1).round()).all() and depth.max() <= 14
        assert (kept.bounds[:, :-1] <= np.take_along_axis(true, kept.near, axis=1) + 1e-9).all()
        np.put_along_axis(true, kept.near, np.inf, axis=1)
        assert (kept.bounds[:, -1] <= true.min(axis=1) + 1e-9).all()


def test_tables_without_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    found, books = vector_codes.compress(table)
    assert found.columns == ["vec_id", "codes", "error"] and found.count() == 0 and books.size == 0
