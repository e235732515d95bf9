"""Running aggregates and watermark-free windows do not depend on how input is split into batches."""

from __future__ import annotations

import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rivulet.operators.records import TICKS, parse_records
from rivulet.operators.windows import windowed
from rivulet.sources.landing import landing_lines
from rivulet.streaming import jobs
from tests.conftest import Landing

WORD = st.sampled_from(["a", "b", "", "Ab", "b.", "c"])
LINE = st.lists(WORD, max_size=5).map(" ".join)


def _split(items, cuts):
    cuts = sorted(set(c % (len(items) + 1) for c in cuts))
    bounds = [0, *cuts, len(items)]
    return [items[a:b] for a, b in zip(bounds, bounds[1:]) if b > a]


TICK = st.tuples(st.integers(0, 60_000), st.sampled_from(["A", "B"]), st.integers(-5, 50)).map(lambda t: f"{t[0]},{t[1]},{t[2]}")


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ticks=st.lists(TICK, min_size=1, max_size=15), cuts=st.lists(st.integers(0, 20), max_size=3))
def test_window_sums_without_watermark_equal_the_batch_sums(spark, folder, ticks, cuts):
    run = os.path.join(folder, uuid.uuid4().hex)
    land = Landing(os.path.join(run, "landing"))
    for batch in _split(ticks, cuts):
        land.land(batch)
    measures = {"s": F.sum("value")}
    streamed = jobs.complete(
        windowed(parse_records(landing_lines(spark, land.root), TICKS), "time", "10 seconds", measures, keys=("symbol",)),
        os.path.join(run, "job"), partitions=2,
    )
    whole = parse_records(spark.createDataFrame([("f", v) for v in ticks], "file_name string, value string"), TICKS)
    batch = windowed(whole, "time", "10 seconds", {"s": F.sum("value")}, keys=("symbol",))
    assert sorted(tuple(r) for r in streamed.collect()) == sorted(tuple(r) for r in batch.collect())
