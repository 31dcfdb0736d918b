"""Looking up one value in a stored table reads few of its row groups."""

from __future__ import annotations

from pyspark.sql import functions as F

from dimforge.sources.snapshots import SnapshotTable

ROWS, FILES = 400_000, 8


def rows_scanned(df) -> int:
    """Rows that the scan of ``df`` hands on when it runs."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    plan = plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


def test_lookup_skips_row_groups(spark, tmp_path):
    rows = spark.range(0, ROWS, 1, FILES).select(F.md5(F.col("id").cast("string")).alias("patient_id"), "id")
    scanned = {}
    for lookup in (None, "patient_id"):
        table = SnapshotTable(spark, f"{tmp_path}/{lookup}")
        table.commit(*table.stage(rows, lookup))
        one = table.read().where(F.col("patient_id") == F.md5(F.lit("123456")))
        assert [r["id"] for r in one.collect()] == [123456]
        scanned[lookup] = rows_scanned(one)
    assert scanned["patient_id"] <= 2 * ROWS / FILES < scanned[None]
