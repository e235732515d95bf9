"""Batch jobs over the archived landing log agree with their SQL statements."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from rivulet.plans import archive

FEEDS = ["quote_lines", "tick_lines", "trade_lines", "desk_trade_lines", "tick_csv", "purchase_csv", "till_csv", "buyer_csv", "employee_json", "word_lines"]


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    path = os.path.join(data_dir, "sf0.01")
    if not os.path.isdir(path):
        pytest.skip("sf0.01 is not available")
    return path


@pytest.fixture(scope="module")
def con(sf_dir):
    db = duckdb.connect()
    db.execute("SET TimeZone = 'UTC'")
    for feed in FEEDS:
        db.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, feed + '.parquet')}')")
    return db


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(round(v, 9) if not math.isnan(v) else "nan")
        elif isinstance(v, dt.datetime) and v.tzinfo is not None:
            out.append(v.astimezone(dt.timezone.utc).replace(tzinfo=None))
        else:
            out.append(v)
    return tuple(out)


@pytest.mark.parametrize("name", sorted(archive.SQL))
def test_job_equals_its_sql(spark, sf_dir, con, name):
    got = getattr(archive, name)(spark, sf_dir)
    expected = con.execute(archive.SQL[name]).fetchall()
    assert got.columns == [d[0] for d in con.description]
    assert Counter(_key(r) for r in got.collect()) == Counter(_key(r) for r in expected)
