"""The load-control table: which load strategy each mart gets.

The table is small configuration (one row per target table). Seeding and
updating produce a new version of it; dispatch resolves the two marts'
strategies and fails the query on a missing, NULL or unknown strategy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.session import run_folder
from dimforge.sources.snapshots import SnapshotTable
from dimforge.sources.tables import read_table

MERGE, TRUNCATE_INSERT = "merge", "truncate_insert"
STRATEGIES = (MERGE, TRUNCATE_INSERT)
CURRENT, HISTORY = "patient_current", "patient_history"
MART_TABLES = (CURRENT, HISTORY)
DEFAULT_STRATEGY = TRUNCATE_INSERT
CONTROL_SCHEMA = "table_name STRING, strategy STRING, updated_at TIMESTAMP"


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def seeded(control: DataFrame, run_at: dt.datetime) -> DataFrame:
    """The control table with a default row added for each mart that has none.

    Existing rows, whatever their strategy, are kept unchanged.
    """
    spark = control.sparkSession
    defaults = spark.createDataFrame([(t, DEFAULT_STRATEGY, run_at) for t in MART_TABLES],
                                     CONTROL_SCHEMA)
    missing = defaults.join(control.select("table_name"), "table_name", "left_anti")
    return control.select("table_name", "strategy", "updated_at").unionByName(missing)


def updated(control: DataFrame, table_name: str, strategy: str, run_at: dt.datetime) -> DataFrame:
    """The control table with one table's strategy switched.

    Only ``merge`` and ``truncate_insert`` are accepted, and the table must have
    a row; otherwise the query fails and nothing changes.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}, not {strategy!r}")
    hit = F.col("table_name") == F.lit(table_name)
    if not control.where(hit).limit(1).collect():
        raise ValueError(f"no control row for {table_name!r}")
    return control.select(
        "table_name",
        F.when(hit, F.lit(strategy)).otherwise(F.col("strategy")).alias("strategy"),
        F.when(hit, F.lit(run_at)).otherwise(F.col("updated_at")).alias("updated_at"))


def dispatch(control: DataFrame) -> DataFrame:
    """Each mart's strategy and whether its load clears the history first.

    Fails the query when a mart has no row or a strategy outside the allowed two.
    """
    spark = control.sparkSession
    targets = spark.createDataFrame([(t,) for t in MART_TABLES], "table_name STRING")
    rows = targets.join(control.select("table_name", "strategy",
                                       F.lit(True).alias("_present")), "table_name", "left")
    bad = F.col("_present").isNull() | ~F.coalesce(F.col("strategy").isin(*STRATEGIES), F.lit(False))
    strategy = F.when(bad, F.raise_error(F.concat(
        F.lit("no valid load strategy for "), F.col("table_name")))).otherwise(F.col("strategy"))
    return rows.select("table_name", strategy.cast("string").alias("strategy"),
                       (F.col("strategy") == F.lit(TRUNCATE_INSERT)).alias("clears_history"))


def resolve(control: DataFrame) -> dict[str, str]:
    """The two marts' strategies as a dict, read once on the driver (two rows)."""
    rows = dispatch(control).collect()
    return {r["table_name"]: r["strategy"] for r in rows}


def control_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Seed both marts' default strategy, keeping existing rows; writes the new table."""
    table = SnapshotTable(spark, run_folder(spark, "control_seed") + "/load_control")
    table.write(seeded(read_table(spark, folder, "load_control"), now_utc()))
    return table.read()


def control_update(spark: SparkSession, folder: str, table_name: str = HISTORY,
                   strategy: str = TRUNCATE_INSERT) -> DataFrame:
    """Switch one table's strategy; writes the changed control table."""
    table = SnapshotTable(spark, run_folder(spark, "control_update") + "/load_control")
    table.write(updated(read_table(spark, folder, "load_control"), table_name, strategy, now_utc()))
    return table.read()


def strategy_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    """Which load each mart gets, and whether it clears the history first."""
    return dispatch(read_table(spark, folder, "load_control"))
