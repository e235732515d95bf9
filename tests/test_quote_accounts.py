"""Streaming jobs that keep their own account of quotes: outcomes of lines, and price alerts."""

from __future__ import annotations

import os
import random
from collections import Counter
from fractions import Fraction

from rivulet.plans import alerts, outcomes


def made_up_files(seed: int, files: int) -> list[list[str]]:
    draw = random.Random(seed)
    price = lambda: draw.choice(["1", "1.05", "1.0499999999999999", " 0.95 ", "1e0", "2", "0", "0.9975"])
    lines = lambda k: [f"{draw.choice('aab')},{price()},{1000 * (k * 20 + draw.randrange(60, 120))}" for _ in range(12)]
    return [lines(k) + ["", "bad,line", f"a,1,{k}.5"] for k in range(files)]


def plain_alerts(files: list[list[str]]) -> list[tuple]:
    last, found = {}, []
    for line in (line for lines in files for line in lines[:-3]):
        name, price, ms = line.split(",")
        price, ms = Fraction(price.strip()), int(ms)
        if price <= 0 or name in last and ms <= last[name][1]:
            continue
        if name in last and abs(price - last[name][0]) * 20 >= last[name][0]:
            found.append((name, ms, float(price), last[name][1], float(last[name][0])))
        last[name] = (price, ms)
    return found


def test_alerts_do_not_depend_on_batches_or_restarts(spark, landing, folder, monkeypatch):
    monkeypatch.setattr(alerts, "FOLDED_BATCHES", 2)
    files, land = made_up_files(8, 5), landing()
    for lines in files[:3]:
        land.land(lines)
    alerts.price_jumps(spark, land.root, os.path.join(folder, "work"))
    for lines in files[3:]:
        land.land(lines)
    ms = lambda time: round(time.timestamp() * 1000)
    expected = Counter(plain_alerts(files))
    assert expected
    for work, size in (("work", 1), ("at once", None)):
        found = alerts.price_jumps(spark, land.root, os.path.join(folder, work), files_per_batch=size).collect()
        assert Counter((r.id, ms(r.eventTime), r.price, ms(r.previous_time), r.previous_price) for r in found) == expected
