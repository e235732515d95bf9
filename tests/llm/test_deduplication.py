"""Near duplicates, benchmark leaks and quality rules against plain Python versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from rivulet.llm import decontamination, near_duplicates, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words)]


@pytest.fixture(scope="module")
def texts():
    """Families of near copies with more and more changes, exact copies, and odd texts."""
    rng = random.Random(5)
    found = []
    for _ in range(12):
        base = sentence(rng, rng.choice([6, 30, 200]))
        for changes in [0, 0, 1, 1, 2, 4, 9, 20]:
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "".join(rng.choices("klmnop", k=5))
            found.append(" ".join(copy))
    odd = [None, "", " \n\t", "one", "One", "two words", "TWO\twords", "é É", "x " * 3000]
    return [*enumerate(found + odd + odd)]


def brute_components(texts: list, words: int) -> dict:
    upper = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for key, text in texts:
        found = WORD.findall((text or "").translate(upper))
        sets[key] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    group = {key: key for key in sets}
    for a in sets:
        for b in sets:
            if b < a and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {key: low if g == high else g for key, g in group.items()}
    return {key: (len(sets[key]), group[key]) for key in sets}


def test_groups_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts], "doc_id long, text string, n long")
    rows = near_duplicates.near_duplicates(docs, words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_components(texts, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_clusters_of_two_are_compared_unless_their_pair_was(spark):
    table = lambda rows, names: spark.createDataFrame(rows, ", ".join(f"{name} long" for name in names))
    clusters, groups = table([(2, 1), (4, 3)], ["id", "component"]), table([], ["id", "component"])
    found = near_duplicates._outside(clusters, groups, table([(4, 3)], ["a", "b"])).collect()
    assert sorted(r.id for r in found) == [1, 2]


def test_no_documents_no_groups(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicates(docs).collect() == []
    assert near_duplicates.one_of_each(docs).columns == ["doc_id", "text"]


def test_shared_counts_are_intersections():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 60, 40).astype(np.uint64)) for _ in range(9)]
    query = np.arange(9) % 3 == 0
    found = near_duplicates.shared_counts(sets, query, width=7)
    expected = [[len(set(a) & set(b)) for b, q in zip(sets, query) if not q] for a, p in zip(sets, query) if p]
    assert found.tolist() == expected


def test_items_are_found_despite_edits(spark):
    rng = random.Random(2)
    item = " ".join(sentence(rng, 40))
    around = " ".join(sentence(rng, 300))
    edited = item.replace("a", "A", 5).replace(" ", ",  ", 7)
    edited = edited[:50] + "xy" + edited[50:90] + edited[92:]
    docs = [(1, around + item + around), (2, f"é {edited} {around}"), (3, around), (4, None), (5, item[:100]), (5, item)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_items(docs, items).collect()}
    assert set(found) == {1, 2, 5}
    assert (found[1].edits, found[1].start, found[1].end) == (0, len(around), len(around + item))
    assert 0 < found[2].edits <= 4
    kept = decontamination.without_items(docs, items)
    # Rows that share an id are judged one by one: only the first half of the item is in one of them.
    assert sorted((r.doc_id, r.text and len(r.text)) for r in kept.collect()) == [(3, len(around)), (4, None), (5, 100)]
    assert decontamination.find_items(docs, items.limit(0)).collect() == []


def test_alignment_equals_edit_distance():
    rng = random.Random(3)
    for _ in range(30):
        text = "".join(rng.choices("abc", k=30))
        item = list(text[8:24])
        for _ in range(rng.randint(0, 3)):
            item[rng.randrange(len(item))] = rng.choice(["", "a", "bc"])
        item = "".join(item)
        row = [0] * (len(text) + 1)
        for k, char in enumerate(item, 1):
            new = [k]
            for j, other in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (char != other)))
            row = new
        as_bytes = [np.frombuffer(x.encode(), np.uint8) for x in (item, text)]
        assert decontamination.align(*as_bytes, -len(item), len(text))[0] == min(row)


def test_line_measures_equal_plain_counts(spark, texts):
    loud = "GOOD!! OFFER!! HERE!! NOW!!\n"
    extra = ["a b c d e f a b c d e\na b\na b", "Home | About | News\n" * 3 + "Plain words follow here.", loud * 4, "# $ % é\n\n é"]
    docs = [*texts, *((1000 + k, t) for k, t in enumerate(extra))]
    rows = quality_rules.clean_lines(spark.createDataFrame(docs, "doc_id long, text string")).where("kept or not kept").collect()
    assert len(rows) == len(docs)
    for row in rows:
        text = dict(docs)[row.doc_id] or ""
        words = WORD.findall(text)
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(runs)
        repeated = {k + step for k, run in enumerate(runs) if times[run] > 1 for step in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert {r.doc_id: r.clean_text for r in rows}[1001] == "Plain words follow here."


def test_short_documents_must_keep_their_share(spark):
    plain = "Ten plain words stand here so that this text stays."
    licence = "This text is licensed under a free licence that lets everybody copy and change all of it."
    texts = {
        "one | two | three | four | five | six": False,  # nothing is left of it
        f"{plain}\n{licence}": True,
        f"{plain}\n{licence}\n{licence} Again.": False,
        f"Few words.\n{licence}": False,
        f"{plain}\nHome | About | News | Privacy policy | Contact | Imprint | Archive": False,
        plain: True,
    }
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.text: r.kept for r in quality_rules.clean_lines(docs).collect()}
    assert found == texts


def test_short_items_are_found_word_for_word(spark):
    # All texts are made up.
    items = [(1, "What is 2+2?"), (2, "Why?"), (3, "who are you and what do you do"), (4, "?!"), (5, "")]
    texts = ["So: what IS 2 + 2", "what is 22b", "somewhat is 22", "Whyever", "... why", "who are you, and what do you do.", "who are you and what do you dq", "", None]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_items(docs, table).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(0, 1, 0), (4, 2, 0), (5, 3, 0)]
    assert {r.doc_id: texts[r.doc_id][r.start : r.end] for r in found} == {0: "what IS 2 + 2", 4: "why", 5: "who are you, and what do you do"}


def test_filters_judge_rows_without_an_id_of_their_own(spark):
    text = " ".join(f"word{k}" for k in range(60))
    rows = [(None, text, 1), (None, text, 2), (7, text, 3), (7, "something else entirely", 4), (7, "a why b", 5), (None, "why", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, number int")
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.number for r in kept.collect())[1:] == [4, 5, 6]
    clean = decontamination.without_items(docs, spark.createDataFrame([(1, "Why?")], "item_id long, text string"))
    assert clean.columns == docs.columns and sorted(r.number for r in clean.collect()) == [1, 2, 3, 4]
