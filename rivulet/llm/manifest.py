"""A Merkle manifest: one digest for a whole dataset, and short proofs for each of its rows.

The rows of a group, in order, are the leaves of the group's tree; the groups' roots are the
leaves of a tree above them, whose root stands for the dataset.  Runs of `FAN` nodes have a
parent, the digest of their joined digests.

Trees are kept as logs that only grow.  A builder takes an aligned stretch of leaves and
writes every node as soon as its children are written: in postorder.  So the size of the
subtrees before a node gives its place in the log, and the siblings that a proof needs are
read from their places without any links.  The last nodes of all stretches are the leaves
of the next storey, until one is left for each tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import Scratch

FAN = 16
#: Levels that one builder completes; its stretch has FAN**LEVELS leaves.
LEVELS = 3
STEP = "struct<before: string, after: string>"


def record_digest(*values: Column) -> Column:
    """Lower-case hex SHA-256 of the values, each as its length in bytes, a colon and its text; `-` for null."""
    texts = [value.cast("string") for value in values]
    marked = (F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)
    return F.sha2(F.concat(*marked), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def siblings_digest(proof: Column) -> Column:
    """Digest of all siblings, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def proofs(rows: DataFrame, digest: Column, *, group: str, order: str) -> DataFrame:
    """All columns of the rows with `leaf`, `subroot`, `root` and `proof`.

    `digest` is a row's leaf, `subroot` the root of its group's tree.  `proof` has a step
    for each level up to `root`, with the siblings' digests joined, before and after the
    node.  Groups are ordered by their text, rows by `order`, nulls first in both; rows of
    equal order by their leaf.  Repeated rows are leaves of their own.  An empty table has
    no root and gives no rows.  Columns with the four names are replaced.
    """
    scratch = Scratch(rows.sparkSession, "manifest")
    given = [c for c in rows.columns if c not in ("leaf", "subroot", "root", "proof")]
    # A text for every group, the first one for null.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("place"), digest.alias("digest"), F.struct(*given).alias("row"))
    groups = _storeys(_numbered(leaves, scratch), scratch)
    roots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest", F.struct("tree").alias("row"))
    above = _storeys(_numbered(roots, scratch), scratch)
    top = above[-1].select("tree", "number", F.col("digest").alias("root"), F.array().cast(f"array<{STEP}>").alias("proof"))
    for storey in reversed(above[1:]):
        top = _lowered(storey, top, "root").select("row.*", "root", "proof")
    top = _lowered(above[0], top, "root").select("row.tree", F.lit(0).cast("long").alias("number"), F.struct("root", F.col("digest").alias("subroot")).alias("roots"), "proof")
    for storey in reversed(groups[1:]):
        top = _lowered(storey, top, "roots").select("row.*", "roots", "proof")
    found = _lowered(groups[0], top, "roots")
    return found.select(*(F.col("row")[c].alias(c) for c in given), F.col("digest").alias("leaf"), "roots.subroot", "roots.root", "proof")


def _numbered(leaves: DataFrame, scratch: Scratch) -> DataFrame:
    """The leaves with their `number` in the tree, from 0, and the tree's `levels`.

    A range shuffle sorts all leaves; a part's numbers start after the tree's leaves in the
    parts before it, so no task needs a whole tree.
    """
    order = ["tree", "place", "digest"]
    ordered = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    ordered = scratch.keep(ordered.withColumn("part", F.shiftright("at", 33)))
    parts = ordered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("leaves"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("leaves").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # A tree of n leaves has as many levels as n - 1 has digits to the base FAN, which is 16.
    last = F.sum("leaves").over(tree) - 1
    levels = F.when(last > 0, F.length(F.hex(last))).otherwise(0)
    starts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), levels.alias("levels"))
    return ordered.join(starts, ["tree", "part"]).select("tree", (F.col("at") + F.col("shift")).alias("number"), "levels", "digest", "row")


def _storeys(leaves: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """The logs of all stretches, from the leaves up to the storey with one node for each tree."""
    storeys = []
    while not storeys or not storeys[-1].where("levels > 0").isEmpty():
        row = leaves.schema["row"].dataType.simpleString()
        stretches = leaves.withColumn("stretch", F.floor(F.col("number") / FAN**LEVELS)).groupBy("tree", "stretch")
        schema = f"tree string, number long, levels int, built int, digest string, log array<string>, rows array<{row}>"
        storeys.append(scratch.keep(stretches.applyInArrow(_build, schema)))
        leaves = storeys[-1].select("tree", "number", "levels", "digest", F.struct("tree", "number").alias("row"))
    return storeys


def _lowered(storey: DataFrame, above: DataFrame, carried: str) -> DataFrame:
    """Proofs of a storey's leaves: the siblings inside the stretch, then those of the stretch itself."""
    row = storey.schema["rows"].dataType.elementType.simpleString()
    found = storey.select("tree", "number", "built", "log", "rows").join(above, ["tree", "number"])
    kind = found.schema[carried].dataType.simpleString()
    schema = f"row {row}, digest string, {carried} {kind}, proof array<{STEP}>"
    return found.select("built", "log", "rows", F.col(carried), "proof").mapInArrow(_extract(carried), schema)


def place(level: int, index: int, leaves: int, levels: int) -> int:
    """Where the log of a stretch has a node: after all nodes that were complete before it.

    Complete are, on the levels below, all nodes up to the node's last leaf, and from its
    own level on those that end before its first.
    """
    last = min((index + 1) * FAN**level, leaves)
    below = sum(-(-last // FAN**k) for k in range(level))
    return below + sum(index * FAN**level // FAN**k for k in range(level, levels + 1))


def _build(leaves: pa.Table) -> pa.Table:
    """One stretch: its leaves' rows, all its nodes in the order of their completion, and the last of them."""
    leaves = leaves.combine_chunks().sort_by("number")
    left = leaves["levels"][0].as_py()
    built, log, open_ = min(left, LEVELS), [], [[] for _ in range(LEVELS + 1)]
    digests = leaves["digest"].to_pylist()
    for number, digest in enumerate(digests, 1):
        for level in range(built + 1):
            log.append(digest)
            open_[level].append(digest)
            if level == built or (number < len(digests) and len(open_[level]) < FAN):
                break
            digest = hashlib.sha256("".join(open_[level]).encode()).hexdigest()
            open_[level] = []
    one = lambda values: pa.ListArray.from_arrays([0, len(values)], values)
    columns = {
        "tree": leaves["tree"][:1], "number": leaves["stretch"][:1], "levels": pa.array([left - built], pa.int32()),
        "built": pa.array([built], pa.int32()), "digest": pa.array(log[-1:]), "log": one(pa.array(log)), "rows": one(leaves["row"].combine_chunks()),
    }
    return pa.table(columns)


def _steps(log: list[str], leaves: int, built: int) -> Iterator[list[tuple[str, str]]]:
    """For each leaf, the joined siblings before and after it and its ancestors."""
    above: list[list[tuple[str, str]]] = [[]]
    for level in reversed(range(built)):
        size, found = -(-leaves // FAN**level), []
        for first in range(0, size, FAN):
            run = [log[place(level, k, leaves, built)] for k in range(first, min(first + FAN, size))]
            joined = "".join(run)
            width = len(run[0])
            found += [[(joined[: k * width], joined[(k + 1) * width :]), *above[first // FAN]] for k in range(len(run))]
        above = found
    yield from above


def _extract(carried: str):
    def write(batches):
        for batch in batches:
            for built, log, rows, roots, proof in zip(*(batch.column(k) for k in range(5)), strict=True):
                log, count, built = log.as_py(), len(rows), built.as_py()
                upper = [(step["before"], step["after"]) for step in proof.as_py()]
                # Upper siblings are the same for all leaves, so the parts below stay small.
                steps = list(_steps(log, count, built))
                leaves = [log[place(0, k, count, built)] for k in range(count)]
                for first in range(0, count, 1024):
                    part = [[*own, *upper] for own in steps[first : first + 1024]]
                    before, after = ([step[side] for own in part for step in own] for side in (0, 1))
                    joined = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
                    offsets = pa.array(range(0, len(before) + 1, len(part[0])) if part[0] else [0] * (len(part) + 1), pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [rows.values[first : first + 1024], pa.array(leaves[first : first + 1024]), pa.repeat(roots, len(part)), pa.ListArray.from_arrays(offsets, joined)],
                        ["row", "digest", carried, "proof"],
                    )

    return write
