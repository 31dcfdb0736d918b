"""Comparing stored versions, values that merges keep, recalled deliveries and repeated loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dimforge.operators.diff import row_changes
from dimforge.plans import control as CTL
from dimforge.plans import patients as P
from dimforge.plans.load_audits import stale_values
from dimforge.plans.marts import (accepted, current_projection, history_projection, merge_into_current, merge_into_history,
                                  stored_current, stored_history)
from dimforge.plans.recall import marts_of, recall
from dimforge.sources.snapshots import TableSet


def test_row_changes(spark):
    before = spark.createDataFrame([("same", None, 1), ("gone", "x", 1), ("changed", None, 1)], "id string, a string, b int")
    after = spark.createDataFrame([("same", None, 1), ("new", "x", 1), ("changed", "", 2)], "id string, a string, b int")
    assert {tuple(r) for r in row_changes(before, after, "id").collect()} == {
        ("gone", "removed", None), ("new", "inserted", None), ("changed", "updated", "a,b")}


def test_merging_leaves_stale_values(spark, small):
    current, history, visits = stored_current(spark, small), stored_history(spark, small), accepted(spark, small)
    merged = (merge_into_current(current, current_projection(spark, small)), merge_into_history(history, history_projection(spark, small)))
    found = {tuple(r) for r in stale_values(current, history, visits).collect()}
    assert found and found == {tuple(r) for r in stale_values(*merged, visits).collect()}


@pytest.mark.parametrize("recalled", ["feed_row % 7 = 3", "feed_row < 0", "feed_row >= 0", "insurance_number like 'SELFPAY%'"])
def test_a_recall_equals_building_without_the_rows(spark, small, tmp_path, recalled):
    visits = accepted(spark, small).where(F.col(P.KEY).isNotNull())
    marts = TableSet(spark, str(tmp_path))
    marts.replace(marts_of(visits))
    rows = lambda tables: {t: {tuple(r) for r in tables(t).collect()} for t in (CTL.CURRENT, CTL.HISTORY)}
    before = rows(marts.read)
    changes = {(r["table_name"], r["id"]): r["change"] for r in recall(marts, visits, F.expr(recalled)).collect()}
    after = rows(marts.read)
    assert after == rows(marts_of(visits.where(f"not ({recalled})")).get)
    for table in before:
        gone = {r[0] for r in before[table]} - {r[0] for r in after[table]}
        assert {i for (t, i), change in changes.items() if t == table and change == "removed"} == gone
        assert {i for (t, i) in changes if t == table} == {r[0] for r in before[table] - after[table]}
    assert recall(marts, visits, F.expr(recalled)).count() == 0 and rows(marts.read) == after
