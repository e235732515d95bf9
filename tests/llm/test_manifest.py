"""Merkle manifests against trees built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from rivulet.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[k : k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0]


@pytest.mark.parametrize("levels", [1, 2, 3])
def test_proofs_lead_to_the_root(spark, monkeypatch, levels):
    # Short stretches make trees of several storeys; 257 leaves end in runs of one.
    monkeypatch.setattr(manifest, "LEVELS", levels)
    sizes = {None: 257, "": 1, "a": 300, "z": 17, "é": 16}
    rows = [(k, name, None if k % 9 == 0 else f"té {k}", "own") for name, size in sizes.items() for k in range(size)]
    rows += [(None, "a", "no id", "own"), (5, "a", "té 5", "own")]
    table = spark.createDataFrame(rows, "n long, source string, text string, root string").repartition(5)
    found = manifest.proofs(table, manifest.record_digest(F.col("n"), F.col("text")), group="source", order="n")
    found = found.withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    trees = {}
    for name in sizes:
        mine = [(n, leaf(n, text)) for n, source, text, _ in rows if source == name]
        trees[name] = [node for _, node in sorted(mine, key=lambda pair: (pair[0] is not None, pair[0] or 0, pair[1]))]
    roots = {name: root_of(nodes) for name, nodes in trees.items()}
    whole = root_of([*roots.values()])
    assert sorted(r.leaf for r in found) == sorted(node for nodes in trees.values() for node in nodes)
    assert all((r.leaf, r.subroot, r.root, r.folded) == (leaf(r.n, r.text), roots[r.source], whole, whole) for r in found)


def test_places_follow_the_order_of_completion():
    for leaves in (1, 2, 16, 17, 33, 256, 257, 300):
        levels = len(f"{leaves - 1:x}") if leaves > 1 else 0
        done = []
        for number in range(1, leaves + 1):
            done.append((0, number - 1))
            for level in range(1, levels + 1):
                if number == leaves or number % 16**level == 0:
                    done.append((level, (number - 1) // 16**level))
                else:
                    break
        assert [manifest.place(*node, leaves, levels) for node in done] == [*range(len(done))]


def test_no_rows_have_no_root(spark):
    table = spark.createDataFrame([], "n long, source string")
    found = manifest.proofs(table, manifest.record_digest(F.col("n")), group="source", order="n")
    assert found.columns == ["n", "source", "leaf", "subroot", "root", "proof"] and found.count() == 0
