"""Reports over the archived feeds, against plain Python on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest

from rivulet.operators.records import QUOTES, TRADES
from rivulet.plans import baskets, market, reporting, revenue

LOG = "file_name string, line_no int, line_id long, arrived_at timestamp, value string"
NOON = dt.datetime(2026, 3, 2, 12)


def log(spark, files: dict[str, list[str]]):
    """A landing log of made-up files that landed a minute apart."""
    rows, landed = [], NOON
    for name, lines in files.items():
        landed += dt.timedelta(minutes=1)
        rows += [(name, n, len(rows) + n, landed, line) for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, LOG)


@pytest.mark.parametrize("basket_limit", [0, 3, 1000])
def test_also_bought_counts_every_customer(spark, basket_limit):
    draw = random.Random(5)
    items = [f"i{k}" for k in range(14)]
    rows = [(f"c{c}", item) for c in range(12) for item in draw.sample(items, draw.choice([0, 1, 2, 4, 13]))]
    rows += rows[:5] + [(None, "i1"), ("c1", None), ("", "i2"), ("c1", ""), ("alone", "only")]
    customers = defaultdict(set)
    for customer, item in rows:
        if customer and item:
            customers[item].add(customer)
    expected = set()
    for item, mine in customers.items():
        shared = sorted((-len(mine & theirs), other) for other, theirs in customers.items() if other != item and mine & theirs)
        expected |= {(item, place, other, -n) for place, (n, other) in enumerate(shared[:3], 1)}
    found = baskets.also_bought(spark.createDataFrame(rows, "customerId string, itemId string"), places=3, basket_limit=basket_limit)
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_also_bought_moves_baskets_not_pairs(spark):
    draw = random.Random(6)
    baskets_of = {f"c{c}": set(draw.sample(range(700), 550)) for c in range(20)}
    rows = [(customer, f"i{item}") for customer, items in baskets_of.items() for item in items]
    found = baskets.also_bought(spark.createDataFrame(rows, "customerId string, itemId string"), places=2)
    shared = Counter(f"i{item}" for items in baskets_of.values() if 7 in items for item in items if item != 7)
    best = sorted(shared.items(), key=lambda pair: (-pair[1], pair[0]))[:2]
    assert [(r.other_item, r.customers) for r in found.where("itemId = 'i7'").orderBy("place").collect()] == best
    exchanges = [line for line in found._jdf.queryExecution().toString().splitlines() if "Exchange" in line]
    assert exchanges and not any("other_item" in line or "buyers" in line for line in exchanges)


def test_revenue_ranking(spark):
    header = "transactionId,customerId,itemId,amountPaid"
    shop = log(spark, {"a": [header, "1,ann,x,1.005", "2,bob,x,9", "3,cid,x,", ",dan,x,2", ",dan,x,2"], "b": [header, "2,bob,x,1.01", "4,eve,x,7"]})
    tills = log(spark, {"t": [header, "1,fay,x,4", "9, ann,x,50", "10,gus,x,1e1", "10,gus,x,oops"]})
    known = log(spark, {"k": ["customerId,customerName", "ann,A", "ann,B", "bob,B", "cid,C", "dan,D", "fay,F", "gus,G"]})
    found = {r.customerId: tuple(r)[1:] for r in revenue.ranking([shop, tills], known).collect()}
    assert {k: v[:2] for k, v in found.items()} == {"dan": (4.0, 1), "fay": (4.0, 1), "ann": (1.01, 3), "bob": (1.01, 3)}
    assert found["dan"][2] == pytest.approx(8 / 10.02) and found["ann"][2] == pytest.approx(1)
    assert revenue.ranking([shop.limit(0)], known).count() == 0


def test_history_takes_each_file_once(spark, folder):
    quotes = {"a": ["x ,1,1000", " ,2,2000", "bad"], "b": ["y,3,3000"], "again": ["y,3,3000"]}
    trades = {"a": ["1000 z 5"]}
    load = lambda: market.load_history({"quotes": (log(spark, quotes), QUOTES), "trades": (log(spark, trades), TRADES)}, folder)
    first = {("quotes", "X", 1.0), ("quotes", None, 2.0), ("quotes", "Y", 3.0), ("trades", "Z", 5.0)}
    assert Counter(tuple(r)[:3] for r in load().collect()) == Counter(first)
    quotes["new"] = ["w,4,4000", "worse"]
    assert Counter(tuple(r)[:3] for r in load().collect()) == Counter(first | {("quotes", "W", 4.0)})
    aside = spark.read.parquet(os.path.join(folder, "aside")).collect()
    assert sorted(map(tuple, aside)) == [("quotes", "a", "bad"), ("quotes", "new", "worse")]


def test_csv_ticks_need_a_valid_time(spark, folder):
    ticks = ["2026-03-02 14:00:00,a,1", "2026-02-30 14:00:00,a,2", "2026-03-02 24:00:00,a,3", "2026-03-02,a,4", "2026-03-02 14:00:00,b"]
    found = market.load_history({"tick_csv": (log(spark, {"f": ticks}), None)}, folder).collect()
    assert [(r.value, r.eventTime) for r in found] == [(1.0, dt.datetime(2026, 3, 2, 14))]


def test_index_forgets_a_price_that_was_wrong_for_a_minute(spark):
    day = 86_400_000
    lines = ["a,2,0", "a,1,0", " A ,3,61000", "b,5,62000", "a,2e30,130000", "a,4,190000", "a,0,200000", f"b,10,{day + 5}", "a,1,-1"]
    found = {r.minute: (r.instruments, r.index_value) for r in market.minute_index(log(spark, {"f": lines})).collect()}
    at = lambda ms: dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    # The base of A is 1, its quote just before 1970.
    expected = {-60_000: (1, 100), 0: (1, 200), 60_000: (2, 200), 120_000: (2, 1e32), 180_000: (2, 250), day: (2, 300)}
    assert found == {at(ms): (n, pytest.approx(value)) for ms, (n, value) in expected.items()}


def plain_lines(manager: dict[int, int | None]) -> set[tuple]:
    ways = {}
    for person in manager:
        way, up = [], manager[person]
        while up is not None and up not in way:
            way.append(up)
            up = manager.get(up)
        ways[person] = (way, up is not None)
    return {
        (p, None if loop else (way or [p])[-1], None if loop else len(way), sum(p in other for q, (other, _) in ways.items() if q != p))
        for p, (way, loop) in ways.items()
    }


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_reporting_lines(spark, folder, seed):
    draw = random.Random(seed)
    people = {p: draw.choice([None, draw.randrange(45), p - 1, p - 1]) for p in range(1, 40)}
    people |= {100 + k: 99 + k for k in range(20)} | {200: 200, 201: 200, 300: 302, 301: 300, 302: 301, 303: 301}
    lines = ['{"empId": %d, "manager": {"empId": %s}}' % (p, "null" if m is None else m) for p, m in people.items()]
    old = ['{"empId": 1, "manager": {"empId": 17}}', '{"empId": "7"}', '{"empId": 7.5}', "[]", "", '{"empId": 5} x']
    found = reporting.reporting_lines(log(spark, {"old": old, "new": lines}), os.path.join(folder, "steps"))
    assert Counter(map(tuple, found.collect())) == Counter(plain_lines(people))


def test_reporting_lines_of_nobody(spark, folder):
    assert reporting.reporting_lines(log(spark, {"f": ["{}"]}), os.path.join(folder, "steps")).count() == 0
