"""The whole pipeline on small tables of made-up texts, odd rows and empty tables included."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, size int, rank string"


@pytest.fixture
def tables(spark, folder):
    def write(documents, labels, benchmark):
        spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        return folder

    return write


def test_documents_become_even_shards(spark, tables):
    rng = random.Random(3)
    text = lambda size=60: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(size))
    item = text(12)
    row = lambda k, text, source="a": (k, text, "en", source, len(text or ""), k, "r")
    good = [row(k, text(rng.randrange(40, 90)), rng.choice(["a", "b", None])) for k in range(300)]
    bad = [row(1000 + k, " ".join(f"{word}!!" for word in text().split())) for k in range(100)]
    copies = [row(2000 + k, good[k][1] + " more") for k in range(40)] + [row(None, good[50][1])]
    leaks = [row(3000 + k, f"{text(30)} {item.upper()} {text(30)}") for k in range(10)]
    labels = [(k, 1, 0) for k in range(0, 300, 2)] + [(1000 + k, 0, 0) for k in range(0, 100, 2)]
    folder = tables([*good, *bad, *copies, *leaks, row(None, None), row(4000, "")], labels, [(1, item), (2, None)])
    found = corpus_pipeline.run(spark, folder).collect()
    texts = {r.text for r in found}
    assert not texts & {r[1] for r in [*bad, *leaks]}
    assert not any(good[k][1] in texts and copies[k][1] in texts for k in range(40))
    assert sum(r.size == r.doc_id and r.rank == "r" for r in found if r.doc_id is not None) >= len(found) - 4
    counts = [sum(r.shard == shard for r in found) for shard in range(16)]
    assert max(counts) - min(counts) <= 1
    assert all(sorted(r.slot for r in found if r.shard == shard) == [*range(counts[shard])] for shard in range(16))


def test_no_documents_make_no_shards(spark, tables):
    assert corpus_pipeline.run(spark, tables([], [], [])).count() == 0
