"""What loads did to the stored marts, and what they leave wrong."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.diff import row_changes, value_differences
from dimforge.plans import control as CTL
from dimforge.plans import patients as P
from dimforge.plans.jobs import Warehouse, full_load, set_strategy, transform, warehouse_from
from dimforge.plans.marts import accepted, stored_current, stored_history
from dimforge.session import run_folder
from dimforge.sources.snapshots import written_once
from dimforge.sources.tables import read_table

CURRENT, HISTORY = CTL.CURRENT, CTL.HISTORY
COLUMNS = {CURRENT: P.CURRENT_COLUMNS, HISTORY: P.HISTORY_COLUMNS}
#: What merges never change in a stored row.
KEPT = {CURRENT: P.FROZEN, HISTORY: [c for c in P.HISTORY_COLUMNS if c not in ("id", "valid_to")]}


def _both(of_table) -> DataFrame:
    """``of_table(name)`` of both marts, led by the column ``table_name``."""
    current, history = (of_table(t).select(F.lit(t).alias("table_name"), "*") for t in (CURRENT, HISTORY))
    return current.unionByName(history)


def version_changes(wh: Warehouse, first: int, second: int) -> DataFrame:
    """Ids inserted, updated or removed in each mart between two of its committed versions, in either order."""
    return _both(lambda t: row_changes(*(wh.table(t).read(v).select(*COLUMNS[t]) for v in (first, second)), "id"))


def snapshot_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that rebuilding both marts from the feed inserts, updates or removes."""
    wh = warehouse_from(spark, folder, "snapshot_version_diff")
    given = wh.table(CURRENT).version()
    rebuild = spark.createDataFrame([(t, CTL.TRUNCATE_INSERT, CTL.now_utc()) for t in CTL.MART_TABLES], CTL.CONTROL_SCHEMA)
    transform(wh, accepted(spark, folder), rebuild)
    return version_changes(wh, given, wh.table(CURRENT).version())


def stale_values(current: DataFrame, history: DataFrame, visits: DataFrame) -> DataFrame:
    """Values of the marts that differ from what ``visits`` say and that no merge will ever update.

    Visits without a key are passed over.
    """
    days = written_once(P.visit_days(visits.where(F.col(P.KEY).isNotNull())), "visit-days")
    marts = {CURRENT: (current, P.current_from_days(days)), HISTORY: (history, P.history_from_days(days))}
    return _both(lambda t: value_differences(*marts[t], "id", KEPT[t])).withColumnRenamed("source_value", "feed_value")


def ignored_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Stored values that merges keep although the feed says otherwise, such as a mistyped birth date."""
    return stale_values(stored_current(spark, folder), stored_history(spark, folder), accepted(spark, folder))


#: When each run's rows arrive: from the end of the run before until this instant, and the strategies set before it.
RUNS = (
    (dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc), {}),
    (dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), {CURRENT: CTL.MERGE, HISTORY: CTL.MERGE}),
    (None, {CURRENT: CTL.TRUNCATE_INSERT}),
)


def repeated_warehouse_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Three loads of one lasting warehouse with changing strategies: each mart's rows before, emptied and after."""
    root, feed = run_folder(spark, "repeated_warehouse_runs"), read_table(spark, folder, "visit_feed")
    rows, since = [], None
    for run, (until, strategies) in enumerate(RUNS, 1):
        # Each run knows nothing but what the warehouse stores.
        wh = Warehouse(spark, root)
        for table, strategy in strategies.items():
            set_strategy(wh, table, strategy)
        arrived = feed
        if since is not None:
            arrived = arrived.where(F.col("received_at") >= F.lit(since))
        if until is not None:
            arrived = arrived.where(F.col("received_at") < F.lit(until))
        _, report = full_load(wh, arrived, CTL.now_utc())
        rows += [(run, t, report.strategies[t], report.rows_before[t], report.emptied(t), report.rows_after[t]) for t in CTL.MART_TABLES]
        since = until
    return spark.createDataFrame(
        rows, "run INT, table_name STRING, strategy STRING, rows_before BIGINT, emptied BIGINT, rows_after BIGINT")
