"""Removing patients whose data is no longer kept, from the feed and both marts at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.keys import entity_key
from dimforge.functions.text import clean, parse_ymd
from dimforge.plans import patients as P
from dimforge.session import run_folder, shared_root
from dimforge.sources.snapshots import TableSet
from dimforge.sources.tables import table_path

FEED, CURRENT, HISTORY = "visit_feed", "patient_current", "patient_history"
#: Patients without a visit since this day are removed.
KEEP_FROM = dt.date(2023, 1, 1)


def patient_rows(feed: DataFrame, current: DataFrame, history: DataFrame) -> DataFrame:
    """``patient_id``, ``last_visit`` and the number of rows in each table, for every patient in any of them.

    Feed rows count whether they were accepted or not; those without a key belong to no patient.
    """
    visit = parse_ymd(clean("last_visit_date"))
    tables = {"current_rows": current.select(F.col("id").alias("patient_id"), F.lit(None).cast("date").alias("visit")),
              "history_rows": history.select("patient_id", F.col("valid_from").alias("visit")),
              "feed_rows": feed.select(entity_key(clean(P.KEY)).alias("patient_id"), visit.alias("visit"))}
    rows = None
    for name, table in tables.items():
        table = table.withColumn("of", F.lit(name))
        rows = table if rows is None else rows.unionByName(table)
    return rows.where("patient_id is not null").groupBy("patient_id").agg(
        F.max("visit").alias("last_visit"), *(F.count_if(F.col("of") == name).alias(name) for name in tables))


def purge_patients(tables: TableSet, keep_from: dt.date) -> DataFrame:
    """Remove every row of the patients whose last visit was before ``keep_from``; returns these patients with their removed rows.

    The three tables switch together, so none is ever seen purged beside one that isn't.
    Patients without any dated visit stay. A second purge finds nothing to remove.
    """
    shared_root(tables.spark)
    feed, current, history = (tables.read(t) for t in (FEED, CURRENT, HISTORY))
    purged = patient_rows(feed, current, history).where(F.col("last_visit") < F.lit(keep_from)).checkpoint()
    gone = purged.select(F.col("patient_id").alias("_purged"))
    without = lambda rows, patient: rows.join(gone, patient == F.col("_purged"), "left_anti")
    tables.replace({FEED: without(feed, entity_key(clean(P.KEY))), CURRENT: without(current, F.col("id")),
                    HISTORY: without(history, F.col("patient_id"))})
    return purged


def patient_retention_purge(spark: SparkSession, folder: str) -> DataFrame:
    """The patients removed for want of a visit since 2023, and how many rows each table lost."""
    tables = TableSet(spark, run_folder(spark, "patient_retention_purge"))
    tables.adopt({t: table_path(folder, t) for t in (FEED, CURRENT, HISTORY)})
    return purge_patients(tables, KEEP_FROM)
