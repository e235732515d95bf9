"""Connected components against a plain search."""

from __future__ import annotations

import random

from rivulet.llm.components import connected_components
from rivulet.llm.storage import Scratch


def plain_components(links: list[tuple[int, int]]) -> dict[int, int]:
    group = {node: node for link in links for node in link}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {node: low if g == high else g for node, g in group.items()}
    return {node: g for node, g in group.items() if node != g}


def test_components_of_chains_stars_and_chance_links(spark):
    rng = random.Random(4)
    chain = [(k, k + 1) for k in range(100, 130)]
    star = [(250, k) for k in range(200, 240)]
    chance = [(rng.randrange(300, 360), rng.randrange(300, 360)) for _ in range(40)]
    links = [*chain, *star, *chance, (7, 7), (9, 8), (8, 9), (9, 8)]
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "components")).collect()
    assert {row.id: row.component for row in found} == plain_components(links)
    assert len(found) == len({row.id for row in found})


def test_no_links_no_components(spark):
    links = spark.createDataFrame([], "a long, b long")
    assert connected_components(links, Scratch(spark, "components")).collect() == []
