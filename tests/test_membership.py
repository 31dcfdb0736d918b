"""Splitting a table by a list of keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from dimforge.operators.membership import possible, split_by_keys


def test_only_listed_rows_are_joined(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 100 != 7, F.md5(F.col("id").cast("string"))).alias("patient"))
    keys = rows.where("id % 50 = 0").select(F.col("patient").alias("listed"))
    marked = possible(rows, F.col("patient"), keys).where("_possible")
    assert marked.where("id % 50 = 0").count() == 400
    assert marked.count() < 410
    listed, others = split_by_keys(rows, F.col("patient"), keys)
    assert {r["id"] for r in listed.collect()} == set(range(0, 20_000, 50))
    assert sorted(r["id"] for r in others.collect()) == [i for i in range(20_000) if i % 50]


def test_full_bitmap_keeps_the_split_exact(spark, monkeypatch):
    monkeypatch.setattr("dimforge.operators.membership.BITS", 2)
    listed, others = split_by_keys(spark.range(100), F.col("id"), spark.range(0, 100, 3).withColumnRenamed("id", "listed"))
    assert (listed.count(), others.count()) == (34, 66)
    assert split_by_keys(spark.range(5), F.col("id"), spark.range(0).withColumnRenamed("id", "listed"))[1].count() == 5
