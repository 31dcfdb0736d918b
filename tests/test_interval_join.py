"""The exact interval join pairs each point with exactly the intervals holding it,
checked against brute force on random intervals, including points outside the
intervals' date range, open intervals, overlaps and gaps."""

from __future__ import annotations

import datetime as dt
import random

from dimforge.operators.intervals import interval_join


def test_interval_join_equals_brute_force(spark):
    rng = random.Random(7)
    base = dt.date(2020, 1, 1)
    intervals, points = [], []
    for k in range(6):
        for i in range(rng.randint(0, 8)):
            a = base + dt.timedelta(days=rng.randint(0, 400))
            b = None if rng.random() < 0.3 else a + dt.timedelta(days=rng.randint(0, 90))
            intervals.append((f"k{k}", f"i{k}-{i}", a, b))
        for j in range(25):
            points.append((f"k{k}", k * 100 + j, base + dt.timedelta(days=rng.randint(-60, 520))))
    iv = spark.createDataFrame(intervals, "key STRING, iid STRING, s DATE, e DATE")
    pt = spark.createDataFrame(points, "key STRING, pid INT, d DATE")
    starts = [a for _, _, a, _ in intervals]
    ends = [b for _, _, _, b in intervals if b is not None]
    origin, horizon = min(starts), max(starts + ends)
    got = sorted((r["pid"], r["iid"]) for r in interval_join(
        pt, iv, "key", "d", "s", "e", origin.isoformat(), horizon.isoformat()).collect())
    want = sorted((pid, iid) for key, pid, d in points for k2, iid, a, b in intervals
                  if key == k2 and a <= d and (b is None or d < b))
    assert got == want


def test_first_interval_equals_brute_force_on_overlaps_and_a_hot_key(spark):
    rng = random.Random(11)
    base = dt.date(2021, 1, 1)
    day = lambda n: base + dt.timedelta(days=n)
    # Most intervals and points belong to one key, whose intervals overlap widely.
    keys = ["hot"] * 8 + ["cold", "rare"]
    intervals = []
    for i in range(120):
        a = rng.randint(0, 200)
        intervals.append((rng.choice(keys), i, day(a), None if rng.random() < 0.2 else day(a + rng.randint(0, 150))))
    points = sorted({(rng.choice(keys), day(rng.randint(-20, 400))) for _ in range(300)})
    got = {(r["key"], r["d"]): r["iid"] for r in interval_join(
        spark.createDataFrame(points, "key STRING, d DATE"),
        spark.createDataFrame(intervals, "key STRING, iid INT, s DATE, e DATE"),
        "key", "d", "s", "e", day(0).isoformat(), day(350).isoformat(), first_by="iid").collect()}
    held = {(k, d): [i for k2, i, a, b in intervals if k == k2 and a <= d and (b is None or d < b)] for k, d in points}
    assert got == {point: min(ids) for point, ids in held.items() if ids}
