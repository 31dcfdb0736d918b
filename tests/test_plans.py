"""Physical plans keep the properties the scale design relies on."""

from __future__ import annotations

import re

from dimforge.plans import intake, marts, patients, quality
from dimforge.sources.snapshots import written_once
from dimforge.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_run_without_python(spark, small):
    current, history = (read_table(spark, small, t) for t in ("patient_current", "patient_history"))
    new_current, new_history = marts.current_projection(spark, small), marts.history_projection(spark, small)
    for df in (new_current, new_history, marts.merge_into_current(current, new_current),
               marts.merge_into_history(history, new_history), quality.dq_suite(spark, small)):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_latest_row_per_key_combines_before_the_shuffle(spark, small):
    plan = plan_of(marts.current_projection(spark, small))
    assert "partial_max" in plan
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "Window" not in plan


def test_history_window_runs_after_the_per_day_aggregate(spark, small):
    plan = plan_of(marts.history_projection(spark, small))
    assert re.search(r"Window \[lead", plan)
    # key and day first (partial then final aggregate), then the per-key window
    assert plan.index("Window") < plan.index("partial_max")
    assert "SinglePartition" not in plan


def test_narrow_queries_read_only_needed_columns(spark, small):
    plan = plan_of(intake.validate_email(spark, small))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert schema == "struct<feed_row:bigint,email:string>"


def test_both_marts_come_from_the_visit_days_without_a_shuffle(spark, small):
    days = written_once(patients.visit_days(marts.accepted(spark, small)), "visit-days")
    for mart in (patients.current_from_days(days), patients.history_from_days(days)):
        assert "Exchange" not in plan_of(mart)
