"""What becomes of quarantined visits: which of them arrive again and are accepted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.functions.text import parse_ymd
from dimforge.plans import patients as P
from dimforge.plans.intake import visit_feed

#: Feed rows of one key and day that a task sorts at once.
BLOCK_ROWS = 1_000_000


def recoveries(visits: DataFrame, keys: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The rejected rows of ``visits`` with ``recovered_by`` and ``adds_version``.

    ``visits`` has ``feed_row``, ``reject_reason`` (NULL for accepted rows) and the columns ``keys``; rows with a
    NULL key are left out. ``recovered_by`` is the next accepted ``feed_row`` with equal keys, and ``adds_version``
    tells that no accepted row, earlier or later, has them.

    The search runs in blocks of ``block_rows`` feed rows. A second window carries one row a block, so a
    group that holds much of the feed is spread over many tasks.
    """
    block = [*keys, "block"]
    rows = visits.dropna(subset=keys).withColumn("block", F.floor(F.col("feed_row") / block_rows)).withColumn(
        "accepted_row", F.when(F.col("reject_reason").isNull(), F.col("feed_row")))
    # Both orders descend: what comes before a row in them arrived later.
    later = Window.partitionBy(*block).orderBy(F.desc("feed_row")).rangeBetween(Window.unboundedPreceding, -1)
    later_blocks = Window.partitionBy(*keys).orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*block).agg(F.min("accepted_row").alias("first")).select(
        *block, F.min("first").over(later_blocks).alias("in_later_block"),
        F.max("first").over(Window.partitionBy(*keys)).isNull().alias("adds_version"))
    rejected = rows.withColumn("in_block", F.min("accepted_row").over(later)).where(F.col("reject_reason").isNotNull())
    return rejected.join(blocks, block).select(
        *visits.columns, F.coalesce("in_block", "in_later_block").alias("recovered_by"), "adds_version")


def quarantine_recoveries(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected visits with a key and a date: the later row that repairs each, and whether the history lacks its version."""
    tagged = P.with_reject_reason(P.cleaned_feed(visit_feed(spark, folder)))
    visits = tagged.select(
        "feed_row", P.KEY, parse_ymd(F.col("last_visit_date")).alias("visit_date"), F.col(P.REJECT_REASON).alias("reject_reason"))
    return recoveries(visits, [P.KEY, "visit_date"])
