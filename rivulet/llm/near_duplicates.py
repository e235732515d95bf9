"""Near-duplicate documents by HyperMinHash sketches, confirmed on the full shingle sets.

A document's set holds the distinct runs of a few lower-cased words.  Two documents are
linked when their sets overlap enough (Jaccard similarity), and linked documents form
groups.  Sketches only propose links:

1. Every document gets one register per hash function: the leading zeros of the smallest
   hash value plus a few bits after the first one.  Documents with equal sets are
   represented by one of them from here on.
2. Bands of registers are hashed to buckets.  The members of a bucket are compared with
   its smallest members by their registers, whose agreement estimates the similarity
   once chance agreement is taken out.  Pairs far below the threshold are dropped; the
   others join their ends to a cluster.  Thousands of near copies thus cost each of them
   a few comparisons.  Members left in several clusters after that form one.
3. The pairs that the registers proposed are confirmed on the full sets.  Where a cluster
   still falls into several groups, the documents outside its largest group are compared
   with all its members on full sets, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm import textblocks
from rivulet.llm.components import connected_components
from rivulet.llm.storage import Scratch

REGISTERS = 256
MANTISSA_BITS = 10
BAND = 8
#: Standard deviations that an estimate may lie below the threshold and still be checked.
MARGIN = 5.0
#: Smallest members that the others of a bucket are compared with, in each round.
HUBS = (1, 4)
#: Documents on either side of a block that is compared on full sets.
BLOCK = 256


def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """`id, n_shingles, component_id, kept` for every document.

    `component_id` is the smallest id among the documents reachable over links, the
    document's own included; `kept` marks the document with that id.  Links join sets
    with 100 * intersection >= percent * union, over shingles of `words` words.  A text
    with fewer words has its whole sequence as its one shingle.  Null, empty and blank
    texts have no shingles and are linked with nothing, not even each other.  Rows with a
    null id are dropped, and of rows that repeat an id one text counts.  `percent` is from
    50 to 100: lower similarities would need other bands.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be between 50 and 100")
    scratch = Scratch(docs.sparkSession, "near_duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sketches = scratch.keep(
        texts.mapInArrow(_sketcher(words), "id long, n long, set_a long, set_b long, registers binary")
    )
    same_set = ["n", "set_a", "set_b"]
    sets = scratch.keep(sketches.where("n > 0").groupBy(*same_set).agg(F.min("id").alias("rep")))
    reps = scratch.keep(sketches.join(sets, [*same_set]).where("id = rep").select("id", "n", "registers").distinct())
    groups = _link(reps, texts, scratch, words, percent)
    members = sketches.select("id", *same_set).join(sets, same_set, "left")
    found = members.join(groups.withColumnRenamed("id", "rep"), "rep", "left")
    component = F.coalesce("component", "rep", "id")
    return (
        found.groupBy("id")
        .agg(F.max("n").alias("n_shingles"), F.min(component).alias("component_id"))
        .select(F.col("id").alias(id_col), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
    )


def _link(reps: DataFrame, texts: DataFrame, scratch: Scratch, words: int, percent: int) -> DataFrame:
    """`id, component` of all representatives that have a link."""
    proposed, clusters = _proposed(reps, scratch, percent)
    best = proposed.groupBy("a").agg(F.max_by("b", F.struct("similarity", "b")).alias("b"))
    links = scratch.keep(_confirmed(best, texts, words, percent))
    groups = connected_components(links, scratch)
    more = _confirmed(_across(proposed, groups), texts, words, percent)
    groups = connected_components(_as_links(groups).union(more), scratch)
    outside = scratch.keep(_outside(clusters, groups, proposed))
    if outside.isEmpty():
        return groups
    more = _compared_in_blocks(outside, texts, words, percent)
    return connected_components(_as_links(groups).union(more), scratch)


def _as_links(groups: DataFrame) -> DataFrame:
    return groups.select(F.col("id").alias("a"), F.col("component").alias("b"))


def _proposed(reps: DataFrame, scratch: Scratch, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs that may be links, and the clusters `id, component` that they form."""
    buckets = scratch.keep(reps.select("id", "registers").mapInArrow(_band_keys, "key long, id long"))
    shared = buckets.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    buckets = scratch.keep(buckets.join(shared.select("key"), "key").withColumn("cluster", F.col("id")))
    proposed = clusters = None
    for hubs in HUBS:
        first = _hubs(buckets, hubs)
        pairs = buckets.join(first, "key").where("id > hub and cluster <> hub_cluster")
        pairs = pairs.select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
        found = scratch.keep(_likely(pairs, reps, percent))
        if proposed is None or not found.isEmpty():
            known = found if clusters is None else _as_links(clusters).union(found.select("a", "b"))
            proposed = found if proposed is None else proposed.union(found)
            clusters = connected_components(known.select("a", "b"), scratch)
        rest = buckets.join(first.select("key", F.col("hub").alias("id")), ["key", "id"], "left_anti")
        buckets = scratch.keep(_unsettled(rest.select("key", "id"), clusters))
        if buckets.isEmpty():
            return proposed, clusters
    # What is left are crowded buckets; comparing them in blocks costs less than pair by pair.
    crowds = buckets.groupBy("key").agg(F.min("id").alias("b")).join(buckets.select("key", "id"), "key")
    crowds = scratch.keep(crowds.where("id <> b").select(F.col("id").alias("a"), "b").distinct())
    if not crowds.isEmpty():
        clusters = connected_components(_as_links(clusters).union(crowds), scratch)
    return proposed, clusters


def _hubs(buckets: DataFrame, count: int) -> DataFrame:
    """The `count` smallest members of each bucket."""
    hub = [F.col("id").alias("hub"), F.col("cluster").alias("hub_cluster")]
    if count == 1:
        return buckets.groupBy("key").agg(F.min(F.struct("id", "cluster")).alias("least")).select("key", "least.*").select("key", *hub)
    ranked = buckets.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy("id")))
    return ranked.where(F.col("rank") <= count).select("key", *hub)


def _across(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs `a, b` whose ends are not in one group yet."""
    for end in ("a", "b"):
        pairs = pairs.join(groups.select(F.col("id").alias(end), F.col("component").alias(f"group_{end}")), end, "left")
    return pairs.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")


def _unsettled(buckets: DataFrame, clusters: DataFrame) -> DataFrame:
    """The buckets whose remaining members are in more than one cluster."""
    members = buckets.join(clusters, "id", "left").select("key", "id", F.coalesce("component", "id").alias("cluster"))
    mixed = members.groupBy("key").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high")).where("low < high")
    return members.join(mixed.select("key"), "key", "left_semi")


def _outside(clusters: DataFrame, groups: DataFrame, proposed: DataFrame) -> DataFrame:
    """`cluster, id, part, outside` of clusters whose members are in several groups.

    `part` is the member's group; `outside` marks members that are not in the largest one.
    A cluster of two is left out if its only pair was proposed, and so has been compared.
    """
    smallest = clusters.select(F.col("component").alias("id"), "component").distinct()
    members = clusters.union(smallest).withColumnRenamed("component", "cluster").join(groups, "id", "left")
    members = members.select("cluster", "id", F.coalesce("component", "id").alias("part"))
    parts = members.groupBy("cluster", "part").agg(F.count("*").alias("size"))
    largest = parts.groupBy("cluster").agg(
        F.max_by("part", F.struct("size", "part")).alias("largest"), F.count("*").alias("parts"), F.sum("size").alias("size")
    )
    # The smaller end of a cluster's only pair is the cluster's name.
    pairs = proposed.select(F.col("b").alias("cluster"), F.lit(True).alias("compared")).distinct()
    largest = largest.where("parts > 1").join(pairs, "cluster", "left").where("size > 2 or compared is null")
    members = members.join(largest, "cluster")
    return members.select("cluster", "id", "part", (F.col("part") != F.col("largest")).alias("outside"))


def _compared_in_blocks(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the outside members of each cluster and all its members."""
    blocks = members.groupBy("cluster").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("rows"), F.ceil(F.count_if("outside") / BLOCK).cast("int").alias("queries")
    )
    members = members.join(blocks, "cluster").join(texts, "id")
    place = F.xxhash64("id")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    rows = members.select("cluster", "id", "part", "text", F.lit(False).alias("query"), F.pmod(place, "rows").cast("int").alias("i"), every("queries").alias("j"))
    queries = members.where("outside").select(
        "cluster", "id", "part", "text", F.lit(True).alias("query"), every("rows").alias("i"), F.pmod(place, "queries").cast("int").alias("j")
    )
    return rows.union(queries).groupBy("cluster", "i", "j").applyInArrow(_block_comparer(words, percent), "a long, b long")


def _likely(pairs: DataFrame, reps: DataFrame, percent: int) -> DataFrame:
    """The pairs whose estimated similarity doesn't rule out a link."""
    for end in ("a", "b"):
        pairs = pairs.join(reps.select(F.col("id").alias(end), F.col("n").alias(f"n_{end}"), F.col("registers").alias(f"r_{end}")), end)
    least = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    return pairs.where(least).mapInArrow(_estimator(percent / 100), "a long, b long, similarity double")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full sets overlap enough."""
    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("id").alias(end), F.col("text").alias(f"text_{end}")), end)
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(_comparer(words, percent), "a long, b long")


def _sets(hasher: textblocks.WordHasher, column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for first, last in textblocks.row_blocks(column):
        hashes, bounds = hasher(*textblocks.text_bytes(column[first:last]))
        hashes, bounds = textblocks.windows(hashes, bounds, words)
        for row in range(last - first):
            yield np.unique(hashes[bounds[row] : bounds[row + 1]])


def registers_of(shingles: np.ndarray) -> np.ndarray:
    """One register per hash function: leading zeros of the smallest value, then mantissa bits."""
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 31, (REGISTERS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, (REGISTERS, 1), dtype=np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for first in range(0, len(values), 1024):
        np.minimum(least, (factors * values[first : first + 1024] + shifts).min(axis=1), out=least)
    fraction, exponent = np.frexp(np.maximum(least, 1).astype(np.float64))
    mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
    return ((32 - exponent).astype(np.uint16) << np.uint16(MANTISSA_BITS)) | mantissa


def _sketcher(words: int):
    def sketch(batches):
        hasher = textblocks.WordHasher()
        for batch in batches:
            sizes, set_a, set_b, registers = [], [], [], []
            for shingles in _sets(hasher, batch.column(1), words):
                sizes.append(len(shingles))
                set_a.append(shingles.sum(dtype=np.uint64))
                set_b.append(textblocks.mix(shingles).sum(dtype=np.uint64))
                registers.append(registers_of(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(set_a, np.uint64).view(np.int64)),
                    pa.array(np.array(set_b, np.uint64).view(np.int64)),
                    pa.array(registers, pa.binary()),
                ],
                ["id", "n", "set_a", "set_b", "registers"],
            )

    return sketch


def _registers(column: pa.Array) -> np.ndarray:
    data, _ = textblocks.text_bytes(column)
    return data.view(np.uint16).reshape(len(column), REGISTERS)


def _band_keys(batches):
    """Every register takes part in two bands, beside other registers each time."""
    order = np.concatenate([np.arange(REGISTERS), np.random.default_rng(8).permutation(REGISTERS)]).reshape(-1, BAND)
    for batch in batches:
        for first in range(0, batch.num_rows, 2048):
            part = batch.slice(first, 2048)
            registers = _registers(part.column(1)).astype(np.uint64)
            keys = np.broadcast_to(np.arange(len(order), dtype=np.uint64), (part.num_rows, len(order)))
            for k in range(BAND):
                keys = textblocks.mix(keys * np.uint64(65537) + registers[:, order[:, k]])
            ids = np.repeat(part.column(0).to_numpy(), len(order))
            yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1).view(np.int64)), pa.array(ids)], ["key", "id"])


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Similarity of pairs of register rows, without the agreement expected by chance.

    Two unrelated minima agree when they fall into one cell of relative width
    2**-MANTISSA_BITS; over sets of n and m members that has the probability below.
    """
    n_a, n_b = n_a.astype(float), n_b.astype(float)
    chance = 2.0**-MANTISSA_BITS / (2 * np.log(2)) * n_a * n_b / (n_a + n_b) ** 2
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def _estimator(threshold: float):
    least = threshold - MARGIN * np.sqrt(threshold * (1 - threshold) / REGISTERS) - 1e-9

    def keep_likely(batches):
        for batch in batches:
            at = {name: batch.column(k) for k, name in enumerate(batch.schema.names)}
            near = estimate(_registers(at["r_a"]), _registers(at["r_b"]), at["n_a"].to_numpy(), at["n_b"].to_numpy())
            chosen = pa.RecordBatch.from_arrays([at["a"], at["b"], pa.array(near)], ["a", "b", "similarity"])
            yield chosen.filter(pa.array(near >= least))

    return keep_likely


def _comparer(words: int, percent: int):
    def compare(batches):
        hasher = textblocks.WordHasher()
        for batch in batches:
            linked = []
            for a, b in zip(_sets(hasher, batch.column(2), words), _sets(hasher, batch.column(3), words), strict=True):
                common = len(a) + len(b) - len(np.union1d(a, b))
                linked.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return compare


def _block_comparer(words: int, percent: int):
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets = list(_sets(textblocks.WordHasher(), table["text"].combine_chunks(), words))
        sizes = np.array([len(s) for s in sets])
        query = table["query"].to_numpy()
        common = shared_counts(sets, query)
        union = sizes[query][:, None] + sizes[~query][None, :] - common
        ids, parts = table["id"].to_numpy(), table["part"].to_numpy()
        near = (100 * common >= percent * union) & (parts[query][:, None] != parts[~query][None, :])
        a, b = np.nonzero(near)
        # One link from a document to each group tells as much as all of them.
        _, first = np.unique(np.stack([a, parts[~query][b]]), axis=1, return_index=True)
        return pa.table({"a": ids[query][a[first]], "b": ids[~query][b[first]]})

    return compare


def shared_counts(sets: list[np.ndarray], query: np.ndarray, width: int = 4096) -> np.ndarray:
    """Sizes of the intersections of every query set with every other set.

    Products of 0/1 matrices over `width` shingles at a time, so memory doesn't grow
    with the length of the texts.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((query.sum(), (~query).sum()), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [first, first + width])
        holds = np.zeros((len(sets), width), np.float32)
        holds[owner[low:high], column[low:high] - first] = 1
        common += holds[query] @ holds[~query].T
    return common.astype(np.int64)


def one_of_each(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without all but one of each group, in their own columns.

    Each row is judged by itself, whether or not its id is null or repeated.
    """
    rows = Scratch(docs.sparkSession, "near_duplicates").numbered(docs, id_col)
    texts = rows.select("number", F.col("row")[text_col].alias("text"))
    repeated = near_duplicates(texts, id_col="number", **options).where("not kept").select("number")
    return rows.join(repeated, "number", "left_anti").select(*(F.col("row")[c].alias(c) for c in docs.columns))
