"""The search for the accepted row that repairs a rejected one, with a third of all rows on one key and day."""

from __future__ import annotations

import random

import pytest

from dimforge.plans.quarantine import recoveries


@pytest.mark.parametrize("block_rows", [7, 1000])
def test_recoveries_equal_brute_force(spark, block_rows):
    rng = random.Random(5)
    rows = [(i, "hot" if rng.random() < 0.33 else rng.choice(["a", "b", "A", None]), rng.choice([1, 2, None]),
             "missing_address" if rng.random() < 0.6 else None) for i in range(300)]
    rows += [(300, "never", 1, "invalid_email"), (301, "never", 1, "invalid_email"), (302, "hot", 1, "invalid_email")]
    visits = spark.createDataFrame(rows, "feed_row long, key string, day int, reject_reason string")
    expected = set()
    for row, key, day, reason in rows:
        if reason and key and day:
            accepted = [r for r, k, d, why in rows if (k, d) == (key, day) and not why]
            expected.add((row, key, day, reason, min((r for r in accepted if r > row), default=None), not accepted))
    got = recoveries(visits, ["key", "day"], block_rows).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "feed_row long, key string, reject_reason string")
    assert recoveries(empty, ["key"]).collect() == []
