"""Scores, mixes, shards, archives and conversations: laws, round trips, plain versions.

All texts and conversations are made up for the tests.
"""

from __future__ import annotations

import gzip
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from rivulet.llm import chat_format, context_trees, language_scores, mixing, quality_classifier, sharding, token_counts, warc

ODD = [None, "", " ", "a", "Été <|endoftext|> 12  \n\n x's", "z" * 5000]


def docs(spark, rows, extra=""):
    return spark.createDataFrame(rows, "doc_id long, text string" + extra)


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = token_counts.count_tokens(docs(spark, [*enumerate(ODD), (0, "again")]), path).collect()
    expected = sorted((k, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for k, t in [*enumerate(ODD), (0, "again")])
    assert sorted(map(tuple, rows)) == expected


def test_archives_give_back_what_was_written(spark, folder):
    rng = random.Random(1)
    # Payloads that don't compress make archives of several ranges, some with a false mark.
    pages = [(k, f"http://a/{k}", bytes(rng.randbytes(3000)) + warc.MAGIC * 3) for k in range(60)]
    pages += [(100, None, None), (101, "u v", b""), (103, "w", pages[5][2])]
    table = spark.createDataFrame(pages, "id long, url string, body binary")
    warc.write_archives(table.coalesce(1), f"{folder}/archives", id_col="id", uri_col="url", payload_col="body")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = warc.read_archives(spark, f"{folder}/archives").withColumn("id", warc.record_number("record_id")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(r.id for r in found) == sorted(k for k, _, _ in pages)
    for row in found:
        body = dict((k, b) for k, _, b in pages)[row.id] or b""
        assert row.payload_bytes == len(body)
        assert (row.record_type, row.payload) == (("revisit", b"") if row.id in (101, 103) else ("response", body))


def test_archives_with_their_usual_name_are_read_in_ranges(spark, folder):
    rng = random.Random(2)
    bodies = {k: rng.randbytes(3000) for k in range(40)}
    members = [warc._record(id=str(k), uri=None, digest="00", first=None, size=3000, payload=body, date="d") for k, body in bodies.items()]
    for name in ("a.warc.gz", "b.gz", "c .gz"):
        with open(f"{folder}/{name}", "wb") as file:
            file.write(b"".join(map(gzip.compress, members)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for name in ("a.warc.gz", "b.gz", "c .gz"):
            records = warc.read_archives(spark, f"{folder}/{name}")
            assert sorted((r.id, r.payload) for r in records.select(warc.record_number("record_id").alias("id"), "payload").collect()) == [*bodies.items()]
        assert warc.read_archives(spark, f"{folder}/a.warc.gz").rdd.getNumPartitions() > 5
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_members_are_found_behind_false_marks():
    record = warc._record(id="1", uri=None, digest="00", first=None, size=3, payload=b"abc", date="d")
    # Stored, not compressed, so the mark inside the payload stays visible.
    import zlib

    packer = zlib.compressobj(0, zlib.DEFLATED, 31)
    member = packer.compress(record.replace(b"abc", warc.MAGIC)) + packer.flush()
    pieces = (member * 2).split(warc.MAGIC)
    batch = pa.RecordBatch.from_arrays([pa.array(pieces), pa.array(["f"] * len(pieces)), pa.array([0] * len(pieces))], ["piece", "file", "start"])
    assert [(complete, found) for _, _, complete, found in warc._members([batch])] == [(True, member)] * 2


def test_mix_reaches_its_targets(spark):
    rng = random.Random(4)
    rows = [(k, "w " * rng.randint(0, 200), rng.choice(["a", "b", "é", None]), 1) for k in range(800)]
    found = mixing.mix(docs(spark, rows, ", source string, size int")).toPandas()
    assert len(found) == 800 and (found.taken <= 2 * found["size"]).all()
    sums = found.groupby("source", dropna=False).agg(goal=("target", "first"), taken=("taken", "sum"))
    assert (abs(sums.goal - sums.taken) <= 5).all()
    assert sums.goal.sum() == pytest.approx(1.5 * found["size"].sum())
    again = mixing.mix(docs(spark, rows[::-1], ", source string, size int")).toPandas()
    assert dict(zip(found.doc_id, found.taken)) == dict(zip(again.doc_id, again.taken))


def test_targets_stop_at_the_limit():
    assert mixing.targets([10, 100, 100], [5, 2, 1], 315, 2) == pytest.approx([20, 196.6666, 98.3333], rel=1e-4)
    assert mixing.targets([0, 0], [5, 2], 0, 2) == [0, 0]


def test_shards_are_even_and_gapless(spark):
    rows = [(k % 300 if k % 7 else None, str(k), 0) for k in range(1000)]
    found = sharding.shuffle_into_shards(docs(spark, rows, ", shard int"), 7).toPandas()
    assert sorted(found.text) == sorted(str(k) for k in range(1000))
    slots = [sorted(rows.slot) for _, rows in found.groupby("shard")]
    assert sorted(map(len, slots)) == [142, 143, 143, 143, 143, 143, 143]
    assert all(s == [*range(len(s))] for s in slots)


def test_shuffle_deals_copies_apart_and_alike_on_any_cluster(spark):
    rows = [(k // 2, "same", 1, 2, 3) for k in range(8000)]
    table = docs(spark, rows, ", b int, ends int, rank int")
    found = sharding.shuffle_into_shards(table, 16)
    assert found.columns == [*table.columns, "shard", "slot"]
    found = found.toPandas()
    together = (found.groupby("doc_id").shard.nunique() == 1).mean()
    assert 0.04 < together < 0.09
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        again = sharding.shuffle_into_shards(table.repartition(3), 16).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    order = lambda rows: [*rows.sort_values(["shard", "slot"]).doc_id]
    assert order(found) == order(again)


def test_large_counts_follow_the_same_law():
    rng = np.random.default_rng(1)
    drawn = np.array([sharding._hypergeometric(rng, 2 * 10**9, 6 * 10**9, 10**6) for _ in range(300)])
    spread = (10**6 * 0.25 * 0.75) ** 0.5
    assert abs(drawn.mean() - 250_000) < 4 * spread / 300**0.5 and 0.85 < drawn.std() / spread < 1.15
    assert sharding._hypergeometric(rng, 10**9, 0, 5) == 5 and sharding._hypergeometric(rng, 10**9, 10**9, 2 * 10**9) == 10**9


def test_mixed_documents_keep_their_columns(spark):
    table = docs(spark, [(k % 30, "w " * (k % 50), "ab"[k % 2], k, "x", "y", "z") for k in range(100)], ", source string, size int, target string, base string, last string")
    found = mixing.mixed_documents(table)
    assert found.columns == table.columns
    assert set(map(tuple, found.collect())) <= set(map(tuple, table.collect()))


def test_communication_matrix_has_its_margins():
    matrix = sharding.communication_matrix([5, 0, 17, 3 * 10**9], 4, 0)
    assert matrix.sum(axis=1).tolist() == [5, 0, 17, 3 * 10**9]
    assert np.ptp(matrix.sum(axis=0)) <= 1 and matrix.min() >= 0


def test_repairs_are_the_cheapest():
    def legal(roles):
        return all(b in chat_format.LEGAL[a] for a, b in zip([None, *roles], roles))

    def price(given, steps):
        """The price of a repair, or None where it leaves an illegal order."""
        messages, total = [], 0
        for (role, merged, before), turn in zip(steps, given, strict=True):
            if merged and (not messages or messages[-1] != role):
                return None
            total += chat_format.relabel_price(turn, role) + merged * chat_format.MERGE + bool(before) * chat_format.INSERT
            messages += ([before] if before else []) + ([] if merged else [role])
        return total if legal(messages) else None

    ways = [(role, True, None) for role in chat_format.ROLES]
    ways += [(role, False, before) for role in chat_format.ROLES for before in (None, *chat_format.ROLES)]
    for size in range(1, 4):
        repairs = [*itertools.product(ways, repeat=size)]
        for roles in itertools.product([*chat_format.ROLES, None], repeat=size):
            cost, steps = chat_format.repair(list(roles))
            assert price(roles, steps) == cost == min(p for steps in repairs if (p := price(roles, steps)) is not None)
            assert (cost == 0) == legal(roles)


def test_an_opening_answer_never_becomes_instructions():
    for rest in (["user", "assistant"], ["assistant"], []):
        _, steps = chat_format.repair(["assistant", *rest])
        assert all(role != "system" for role, _, _ in steps) and steps[0][2] == "user"


def test_conversations_with_odd_turns(spark):
    turns = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 1, "user", None), (1, 2, None, "x"), (2, None, "assistant", "y")]
    rows = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    found = {r.conv_id: r for r in rows.collect()}
    assert (found[1].n_turns, found[1].n_messages, found[1].repair_cost) == (3, 2, 4)
    assert found[1].text == "<|user|>\nhi\n\n<|end|>\n<|assistant|>\nx\n<|end|>\n"
    assert found[2].repair_cost == chat_format.INSERT


def chances(grams, times):
    _, mixed, left, last = context_trees.weigh(grams, times, context_trees.DEPTH, 0)
    return (mixed + left * np.where(np.isnan(last), 0.5, last)).prod(axis=1)


def test_tree_on_tables_is_one_tree_and_learns_the_parts(spark):
    rng = random.Random(6)
    parts = ["ab", "cde", "fg", "hij"]
    # Most words are new, but all are made of four parts: two bits each, and the word's end.
    rows = [(k, " ".join("".join(rng.choices(parts, k=8)) for _ in range(80))) for k in range(60)]
    learnt, others = [*rows, (99, None)], [(k, start) for k, start in enumerate(["", "abx", "fgcdeabh", "zzzab", "zzzzzz"])]
    tree = context_trees.fit(docs(spark, learnt), docs(spark, others)).toPandas().sort_values("gram")
    # Weighed in two steps on tables, the predictions are those of one tree.
    grams, times = np.unique(context_trees.grams_of(pa.array([text for _, text in learnt])), return_counts=True)
    counts = dict(zip(grams.tolist(), times.tolist(), strict=True))
    every = tree.gram.to_numpy()
    assert set(every.tolist()) == set(counts) | set(context_trees.grams_of(pa.array([text for _, text in others])).tolist())
    assert np.allclose(10.0**tree.score, chances(every, np.array([counts.get(gram, 0) for gram in every.tolist()])))
    from pyspark.sql import functions as F

    found = language_scores.score(docs(spark, [*rows, (98, ""), (99, None)]), F.col("doc_id") % 5 != 1).toPandas()
    unseen = found[found.doc_id % 5 == 1]
    assert len(found) == 62 and (unseen.score > -80 * 8 * 3 * np.log10(2)).all()
    assert found[found.doc_id > 90].n_tokens.tolist() == [1, 1]


def test_tree_weights_sum_to_one_over_all_bytes():
    rng = np.random.default_rng(3)
    contexts = np.unique(rng.integers(0, 3, (40, 5)) @ (256 ** np.arange(5)))
    grams = (contexts[:, None] * 256 + np.arange(256)).reshape(-1)
    times = np.where(rng.random(len(grams)) < 0.02, rng.integers(1, 50, len(grams)), 0)
    assert np.allclose(chances(grams, times).reshape(-1, 256).sum(axis=1), 1)


def test_tree_keeps_every_context(spark, monkeypatch):
    rng = random.Random(8)
    # Only long contexts tell the next letter, and all of them are equally rare.
    text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=100_000))
    table = docs(spark, [(k, text) for k in range(11)])
    from pyspark.sql import functions as F

    whole = {r.doc_id: r.score for r in language_scores.score(table, F.col("doc_id") < 10).collect()}
    assert all(score > -100_000 * np.log10(26) / 5 for score in whole.values())
    monkeypatch.setattr(language_scores, "FREQUENT_GRAMS", 1000)
    joined = {r.doc_id: r.score for r in language_scores.score(table, F.col("doc_id") < 10).collect()}
    assert joined == pytest.approx(whole)


def test_classifier_on_held_out_texts(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = [(k, " ".join(word() + ("!!" if k % 4 == 0 else "") for _ in range(30))) for k in range(400)]
    table, labels = docs(spark, rows), spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(300)] + [(5, None)], "doc_id long, quality int")
    model = quality_classifier.fit(table, labels)
    scores = {r.doc_id: r.score for r in quality_classifier.score(table, model).collect()}
    assert all((scores[k] >= 0.5) == (k % 4 > 0) for k in range(300, 400))
    odd = quality_classifier.score(docs(spark, [*enumerate(ODD)]), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert quality_classifier.accepted(table, model).count() == 300
    empty = quality_classifier.fit(table, labels.limit(0))
    assert {r.score for r in quality_classifier.score(table, empty).collect()} == {0.5}
