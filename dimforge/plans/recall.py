"""Taking faulty deliveries back out of the marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.keys import entity_key
from dimforge.operators.diff import UPDATED, row_changes
from dimforge.operators.membership import split_by_keys
from dimforge.plans import patients as P
from dimforge.plans.control import CURRENT, HISTORY
from dimforge.session import run_folder, shared_root
from dimforge.sources.snapshots import TableSet, written_once
from dimforge.sources.tables import read_table

#: Deliveries received from the first instant until before the second are recalled.
RECALLED = (dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc))
PATIENT = {CURRENT: "id", HISTORY: "patient_id"}


def marts_of(visits: DataFrame) -> dict[str, DataFrame]:
    """Both marts from accepted visits with a key."""
    days = written_once(P.visit_days(visits), "visit-days")
    return {CURRENT: P.current_from_days(days), HISTORY: P.history_from_days(days)}


def recall(marts: TableSet, visits: DataFrame, recalled: Column) -> DataFrame:
    """Rebuild the patients that ``recalled`` rows of ``visits`` belong to from their other visits; returns what changed.

    ``visits`` are the accepted visits with a key that the marts were built from. All other patients' rows are
    copied as they are. Both marts switch together, and a second recall of the same rows changes nothing.
    The result names each table's removed and changed ids, with the changed columns.
    """
    shared_root(marts.spark)
    recalled = F.coalesce(recalled, F.lit(False))
    patients = visits.where(recalled).select(entity_key(F.col(P.KEY)).alias("_patient")).distinct().checkpoint()
    theirs, _ = split_by_keys(visits.where(~recalled), entity_key(F.col(P.KEY)), patients)
    rebuilt = marts_of(theirs)
    stored = {t: split_by_keys(marts.read(t), F.col(PATIENT[t]), patients) for t in rebuilt}
    marts.replace({t: others.unionByName(rebuilt[t]) for t, (_, others) in stored.items()})
    changes = [row_changes(before, rebuilt[t], "id").select(
        F.lit(t).alias("table_name"), "id", F.when(F.col("change") == UPDATED, "changed").otherwise(F.col("change")).alias("change"),
        "changed_columns") for t, (before, _) in stored.items()]
    return changes[0].unionByName(changes[1])


def delivery_recall_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that recalling the deliveries of March 2024 removes from or changes in marts built from the whole feed."""
    shared_root(spark)
    visits = P.accepted_visits(read_table(spark, folder, "visit_feed"), ("feed_row", "received_at")).where(F.col(P.KEY).isNotNull())
    marts = TableSet(spark, run_folder(spark, "delivery_recall_job"))
    marts.replace(marts_of(visits))
    start, end = map(F.lit, RECALLED)
    return recall(marts, visits, (F.col("received_at") >= start) & (F.col("received_at") < end))
