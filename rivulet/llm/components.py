"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.storage import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """`id, component` for the ends of the links `a, b`; the component is its smallest id.

    The smallest id of a component has no row of its own.  Alternates two steps until every
    node is linked with the smallest one alone: every node hands its larger neighbours to
    its smallest one, then its smaller neighbours and itself.  The number of steps grows
    with the logarithm of a component's length, and a node with very many links is only
    ever reduced to a minimum, never gathered.
    """
    edges = scratch.keep(_oriented(links))
    while not _settled(edges):
        edges = scratch.keep(_towards_smallest(_towards_smallest(edges, larger=True), larger=False))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _oriented(links: DataFrame) -> DataFrame:
    """Each link once, from its larger end `a` to its smaller end `b`."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node has either a single smaller neighbour or only larger ones."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("has_larger"))
    ends = ends.union(edges.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("has_larger").alias("has_larger"))
    return nodes.where("smaller + has_larger > 1").isEmpty()


def _towards_smallest(edges: DataFrame, *, larger: bool) -> DataFrame:
    """Replace each node's links to its larger (or smaller) neighbours by links to its smallest."""
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if larger:
        both = both.union(edges.select("b", "a"))
    smallest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    moved = both.where("other > node") if larger else both
    out = moved.join(smallest, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    if not larger:
        out = out.union(smallest.select("node", "least"))
    return _oriented(out)
