"""A node with most of the edges is spread over several tasks and still labelled right."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dimforge.operators.components import component_of, large_star

SPLIT_EARLY = {"spark.sql.autoBroadcastJoinThreshold": "-1",
               "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
               "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000"}


@pytest.fixture
def split_early(spark):
    """Adaptive thresholds low enough for a small test to count as skewed."""
    before = {k: spark.conf.get(k) for k in SPLIT_EARLY}
    for k, v in SPLIT_EARLY.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_dominant_node_is_split(spark, split_early):
    hub = F.when(F.col("id") < 60_000, "a").otherwise(F.concat(F.lit("b"), F.col("id").cast("string")))
    edges = spark.range(80_000, numPartitions=8).select(
        F.concat(F.lit("v"), F.col("id").cast("string")).alias("a"), hub.alias("b")).checkpoint()
    starred = large_star(edges)
    starred.collect()
    assert "SortMergeJoin(skew=true)" in starred._jdf.queryExecution().executedPlan().toString()
    nodes = edges.select(F.col("a").alias("node"))
    sizes = component_of(edges, nodes).groupBy("component").count()
    assert {r["count"]: r["component"] for r in sizes.where("count > 1").collect()} == {60_000: "a"}
    assert sizes.count() == 20_001
