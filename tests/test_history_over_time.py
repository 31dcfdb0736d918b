"""Censuses and rewritten ends against brute force on small made-up histories."""

from __future__ import annotations

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from compare import assert_same

from dimforge.plans.census import monthly_patient_census
from dimforge.plans.history_rewrites import late_arrival_rewrites, moved_ends
from dimforge.plans.reference_sql import reference_sql

HISTORY = pa.schema([("id", pa.string()), ("patient_id", pa.string()), ("nationality", pa.string()), ("marital_status", pa.string()),
                     ("valid_from", pa.date32()), ("valid_to", pa.date32())])


@pytest.mark.parametrize("seed", [1, 2])
def test_census_of_overlapping_versions(spark, tmp_path, seed):
    """Made-up versions that overlap, nest, end before they begin or never end, with months without any."""
    rng = random.Random(seed)
    rows = []
    for i in range(300):
        start = dt.date(2020, 1, 1) + dt.timedelta(rng.choice([0, 400]) + rng.randrange(200))
        end = None if rng.random() < 0.2 else start + dt.timedelta(rng.randrange(-20, 300))
        rows.append((f"v{i:03d}", f"p{rng.randrange(60)}", rng.choice(["x", "y", None, ""]), rng.choice(["single", None]), start, end))
    rows += [rows[5], rows[5]]
    pq.write_table(pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), HISTORY)], schema=HISTORY), tmp_path / "patient_history.parquet")
    assert_same(monthly_patient_census(spark, str(tmp_path)), str(tmp_path), reference_sql("monthly_patient_census"))


def test_census_of_an_empty_history(spark, tmp_path):
    pq.write_table(HISTORY.empty_table(), tmp_path / "patient_history.parquet")
    assert monthly_patient_census(spark, str(tmp_path)).collect() == []


def replayed(versions: list[tuple[str, int, int]]) -> set[tuple]:
    """Adds the loads one by one and compares every version's end before and after; versions are (patient, day, load)."""
    moved = set()
    for load in sorted({v[2] for v in versions}):
        for who, day, came in versions:
            later = lambda until: min((d for p, d, n in versions if p == who and d > day and n <= until), default=None)
            if came < load and later(load - 1) is not None and later(load) < later(load - 1):
                moved.add((who, day, load, later(load - 1), later(load)))
    return moved


@pytest.mark.parametrize("loads", [2, 6, 40])
def test_moved_ends_equal_a_replay(spark, loads):
    rng = random.Random(loads)
    versions = [(f"p{p}", day, rng.randrange(loads)) for p in range(12) for day in rng.sample(range(90), 25)]
    first = dt.date(2024, 1, 1)
    df = spark.createDataFrame([(p, f"{p}-{d}", first + dt.timedelta(d), n) for p, d, n in versions], "patient_id string, id string, valid_from date, load int")
    day = lambda value: (value - first).days
    got = [(r["patient_id"], day(r["valid_from"]), r["load"], day(r["old_valid_to"]), day(r["new_valid_to"])) for r in moved_ends(df).collect()]
    assert len(got) == len(set(got)) and set(got) == replayed(versions)


def test_rewrites_of_the_feed(spark, small):
    rows = late_arrival_rewrites(spark, small).collect()
    assert rows and all(r["valid_from"] < r["new_valid_to"] < r["old_valid_to"] for r in rows)
    ends = {}
    for r in rows:
        ends.setdefault(r["id"], []).append((r["old_valid_to"], r["new_valid_to"]))
    for moves in ends.values():
        moves.sort(reverse=True)
        assert all(a[1] == b[0] for a, b in zip(moves, moves[1:]))
