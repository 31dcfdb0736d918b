"""Approximate feed statistics and probable-identity clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.text import clean
from dimforge.operators.approx import frequent_items
from dimforge.operators.components import component_of
from dimforge.plans import patients as P
from dimforge.session import shared_root
from dimforge.sources.tables import read_table

# Distinct counts use theta sketches (k minimum values) with 2^14 nominal
# entries: exact up to 16,384 distinct values and about 0.8% relative standard
# error beyond, so the 3% (patients) and 5% (columns) bounds sit more than
# three standard errors out. Sketches merge across map tasks, so only one
# sketch per group and task crosses the network.
SKETCH_LG_ENTRIES = 14
# Frequent-key thresholds as shares of the keyed rows, and the summary size
# giving an error below 0.1% of them.
FREQUENT_SHARE = 0.01
REPORTED_FROM_SHARE = 0.0075
KEY_COUNTERS = 2000
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000


def distinct_estimate(c: F.Column) -> F.Column:
    """Estimated number of distinct non-NULL values, as BIGINT."""
    return F.round(F.theta_sketch_estimate(F.theta_sketch_agg(c, SKETCH_LG_ENTRIES))).cast("bigint")


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    return P.accepted_visits(read_table(spark, folder, "visit_feed"))


def approx_distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct patients per visit month, from mergeable sketches."""
    a = _accepted(spark, folder).where(F.col("visit_date").isNotNull())
    return a.groupBy(F.date_format("visit_date", "yyyy-MM").alias("month")).agg(
        distinct_estimate(F.col(P.KEY)).alias("approx_patients"))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct cleaned values per feed column, in one pass.

    The feed is unpivoted to ``(column, value)`` and one sketch is kept per
    column; map tasks merge their sketches before the small shuffle.
    """
    feed = read_table(spark, folder, "visit_feed")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), clean(c).alias("value"))
                      for c in P.FEED_COLUMNS])
    long = feed.select(F.explode(pairs).alias("p")).select("p.*")
    estimates = long.groupBy("column_name").agg(distinct_estimate(F.col("value")).alias("approx_distinct"))
    return P.feed_column_names(spark).join(estimates, "column_name", "left").fillna(0, ["approx_distinct"])


def approx_frequent_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys carried by more than 1% of keyed rows (and possibly some above 0.5%)."""
    keys = read_table(spark, folder, "visit_feed").select(clean(P.KEY).alias(P.KEY))
    n = keys.where(F.col(P.KEY).isNotNull()).count()
    summary = frequent_items(keys, P.KEY, KEY_COUNTERS)
    return summary.where(F.col("approx_count") > F.lit(REPORTED_FROM_SHARE * n)).select(
        F.col("item").alias(P.KEY), F.col("approx_count").alias("approx_rows"))


def approx_visit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of accepted rows per patient key (the maximum exactly)."""
    per_key = _accepted(spark, folder).where(F.col(P.KEY).isNotNull()).groupBy(P.KEY).agg(
        F.count(F.lit(1)).alias("v"))
    stats = per_key.agg(
        F.percentile_approx("v", list(QUANTILES), QUANTILE_ACCURACY).alias("q"),
        F.max("v").alias("top"))
    pairs = [F.struct(F.lit(q).cast("double").alias("quantile"),
                      F.col("q")[i].cast("bigint").alias("visits")) for i, q in enumerate(QUANTILES)]
    pairs.append(F.struct(F.lit(1.0).cast("double").alias("quantile"),
                          F.col("top").cast("bigint").alias("visits")))
    return stats.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def ascii_lower(c) -> F.Column:
    """Lower-case the ASCII letters only; other characters are kept as they are."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(c, upper, upper.lower())


def patient_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Keys linked by shared (case-folded) emails, grouped into connected clusters.

    Each email links its keys to the smallest of them (a star), so an email
    shared by many keys adds one edge per key, never one per pair. Aggregates are
    checkpointed before they are joined, so that the joins of a widely shared email
    and of a giant cluster can be split.
    """
    shared_root(spark)
    a = _accepted(spark, folder).where(F.col(P.KEY).isNotNull())
    pairs = a.select(F.col(P.KEY).alias("node"), ascii_lower(F.col("email")).alias("email")).distinct().checkpoint()
    hub = pairs.groupBy("email").agg(F.min("node").alias("hub")).checkpoint()
    edges = pairs.join(hub, "email").where(F.col("node") != F.col("hub")).select(
        F.col("node").alias("a"), F.col("hub").alias("b"))
    nodes = pairs.select("node").distinct()
    comp = component_of(edges, nodes).checkpoint()
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size")).checkpoint()
    return comp.join(sizes, "component").select(
        F.col("node").alias(P.KEY), F.col("component").alias("cluster_id"), "cluster_size")
