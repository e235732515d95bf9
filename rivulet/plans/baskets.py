"""Items bought by the same customers, for "customers also bought" lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.streaming.sinks import default_state_width

# Customers with more distinct items than this are compared by groups of items, not by pairs.
BASKET_LIMIT = 10_000

# Pairs of items that a task makes and counts, about.
TASK_PAIRS = 4_000_000


def _best(rows: DataFrame, key: str, places: int) -> DataFrame:
    """The first `places` other items of every key, with their `place`."""
    order = Window.partitionBy(key).orderBy(F.desc("customers"), "other_item")
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= places)


def _pair_counter(places: int | None):
    """Counts how often `held` items meet others in `basket`; with `places`, gives each one's best only."""

    def count(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        codes: dict[str, int] = {}
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]

        def coded(lists):
            """The lists' items as numbers, and the length of every list."""
            items = lists.flatten().dictionary_encode()
            numbers = np.array([codes.setdefault(item, len(codes)) for item in items.dictionary.to_pylist()], np.int64)
            return numbers[items.indices.to_numpy()], pc.list_value_length(lists).to_numpy().astype(np.int64)

        def add_up():
            """Make one row of equal pairs in what has been found."""
            pairs, customers = map(np.concatenate, zip(*found))
            order = np.argsort(pairs, kind="stable")
            pairs, customers = pairs[order], customers[order]
            first = np.flatnonzero(np.diff(pairs, prepend=-1))
            found[:] = [(pairs[first], np.add.reduceat(customers, first) if len(first) else customers)]

        for batch in batches:
            held, held_sizes = coded(batch.column(0))
            basket, sizes = coded(batch.column(1))
            starts = np.repeat(np.cumsum(sizes) - sizes, held_sizes)
            sizes = np.repeat(sizes, held_sizes)
            ends = np.cumsum(sizes)
            cuts = np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, 1 << 22), side="right")
            for k, m in zip(cuts, [*cuts[1:], len(ends)]):
                if k < m:
                    at = np.repeat(starts[k:m] - ends[k:m] + sizes[k:m], sizes[k:m]) + np.arange(ends[k] - sizes[k], ends[m - 1])
                    found.append(np.unique(np.repeat(held[k:m] << 32, sizes[k:m]) | basket[at], return_counts=True))
                    if sum(len(pairs) for pairs, _ in found[1:]) > len(found[0][0]) + (1 << 22):
                        add_up()

        add_up()
        pairs, customers = found[0]
        names = pa.array(codes, pa.string())
        items, others = pairs >> 32, pairs & 0xFFFFFFFF
        if places is not None:
            by_name = np.empty(len(names), np.int64)
            by_name[pc.sort_indices(names).to_numpy()] = np.arange(len(names))
            order = np.lexsort((by_name[others], -customers, items))
            first = np.searchsorted(items, items)
            order = order[np.arange(len(items)) - first < places]
            items, others, customers = items[order], others[order], customers[order]
        for k in range(0, len(items), 1 << 16):
            part = slice(k, k + (1 << 16))
            yield pa.RecordBatch.from_arrays([names.take(pa.array(items[part])), names.take(pa.array(others[part])), pa.array(customers[part])], ["itemId", "other_item", "customers"])

    return count


def _shared(bought: DataFrame, parts: int, places: int | None = None) -> DataFrame:
    """`itemId, other_item, customers` for items in one basket, both ways round and with themselves.

    Shuffling pairs would move the square of every basket.  Instead, items are dealt into
    `parts`; each gets the baskets that hold any of its items, and counts its pairs on the spot.
    With `places`, every item comes with that many others only, those with the most customers.
    """
    held = bought.groupBy("customerId", F.pmod(F.xxhash64("itemId"), F.lit(parts)).alias("part")).agg(F.collect_list("itemId").alias("held"))
    baskets = bought.groupBy("customerId").agg(F.collect_list("itemId").alias("basket"))
    met = held.join(baskets, "customerId").repartition(parts, "part").select("held", "basket")
    return met.mapInArrow(_pair_counter(places), "itemId string, other_item string, customers long")


def _offers(buyers: DataFrame, places: int, parts: int) -> DataFrame:
    """The best other items of every item, as far as customers with large baskets tell.

    Items with the same such buyers form a group, named after its first item.  Within a group
    only the first few by name can reach a place, so groups are compared instead of items.
    """
    by_name = Window.partitionBy("buyers").orderBy("itemId")
    grouped = buyers.withColumns({"group": F.first("itemId").over(by_name), "n": F.row_number().over(by_name)})
    groups = grouped.where("n = 1").select(F.explode("buyers").alias("customerId"), "itemId")
    # One more than the places, as an item may meet itself.
    near = _shared(groups, parts, places + 1).select(F.col("itemId").alias("group"), F.col("other_item").alias("other_group"), "customers")
    first = grouped.where(F.col("n") <= places + 1).select(F.col("group").alias("other_group"), F.col("itemId").alias("other_item"))
    best = _best(near.join(first, "other_group"), "group", places + 1)
    return grouped.select("itemId", "group").join(best, "group").where("itemId != other_item").select("itemId", "other_item", "customers")


def also_bought(purchases: DataFrame, *, places: int = 10, basket_limit: int = BASKET_LIMIT) -> DataFrame:
    """For every item, the `places` others that most of its customers bought too.

    Returns `itemId, place, other_item, customers`; of equal numbers the smaller item id comes
    first.  Repeated purchases count once, those without a customer or an item not at all.

    Pairs are made within baskets of up to `basket_limit` items, so a customer who bought
    nearly everything doesn't cost the square of that.  Larger baskets count in full, too:
    they add to the pairs found, and pairs that only they hold are found through `_offers`.
    """
    named = (F.col("customerId") != "") & (F.col("itemId") != "")
    bought = purchases.where(named).select("customerId", "itemId").distinct()
    sizes = bought.groupBy("customerId").count()
    size, columns = F.least("count", F.lit(basket_limit)), ["itemId", "place", "other_item", "customers"]
    largest, pairs = sizes.agg(F.max("count"), F.sum(size * size)).first()
    parts = max(default_state_width(bought.sparkSession), (pairs or 0) // TASK_PAIRS)
    if (largest or 0) <= basket_limit:
        # One more than the places, as an item meets itself.
        return _best(_shared(bought, parts, places + 1).where("itemId != other_item"), "itemId", places).select(*columns)
    large = sizes.where(F.col("count") > basket_limit).select("customerId")
    pairs = _shared(bought.join(large, "customerId", "left_anti"), parts).where("itemId != other_item")
    buyers = bought.join(large, "customerId", "left_semi").groupBy("itemId").agg(F.array_sort(F.collect_set("customerId")).alias("buyers"))

    other = buyers.select(F.col("itemId").alias("other_item"), F.col("buyers").alias("other_buyers"))
    more = F.coalesce(F.size(F.array_intersect("buyers", "other_buyers")), F.lit(0))
    more = F.when(F.col("buyers").isNull() | F.col("other_buyers").isNull(), 0).otherwise(more)
    pairs = pairs.join(buyers, "itemId", "left").join(other, "other_item", "left")
    pairs = pairs.select("itemId", "other_item", (F.col("customers") + more).alias("customers"))

    found = pairs.unionByName(_offers(buyers, places, parts)).groupBy("itemId", "other_item").agg(F.max("customers").alias("customers"))
    return _best(found, "itemId", places).select(*columns)
