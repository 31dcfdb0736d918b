"""Mart queries: building the current-state and history marts from the feed, and
merging them into the stored marts.

Each function takes a Spark session and the folder holding the tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.compare import changed_columns
from dimforge.functions.keys import entity_key, version_key
from dimforge.operators.constraints import key_violations, missing_references
from dimforge.operators.intervals import next_start
from dimforge.operators.merge import ACTIONS, merge
from dimforge.plans import patients as P
from dimforge.session import run_folder
from dimforge.sources.snapshots import SnapshotTable, replace_checked, written_once
from dimforge.sources.tables import read_table, table_path


def accepted(spark: SparkSession, folder: str) -> DataFrame:
    return P.accepted_visits(read_table(spark, folder, "visit_feed"))


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's latest accepted visit row (undated rows last, ties to the highest
    feed_row) with the key's number of accepted rows."""
    visits = accepted(spark, folder).select(P.KEY, "visit_date", "feed_row")
    best = P.latest_visit_rows(visits)
    return best.select(P.KEY, "feed_row", F.col("visit_date").alias("last_visit_date"), "visits")


def current_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The current-state mart built from the feed alone."""
    return P.current_state(accepted(spark, folder))


def scd2_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and distinct visit date: the validity interval up to the key's next
    visit date, the winning feed_row and how many rows share that day."""
    visits = accepted(spark, folder).select(P.KEY, "visit_date", "feed_row")
    days = P.dated_versions(visits)
    return next_start(days, [P.KEY], "visit_date").select(
        P.KEY, F.col("visit_date").alias("valid_from"), "valid_to", "feed_row", "same_day_rows")


def history_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The Type 2 history mart built from the feed alone."""
    return P.history_versions(accepted(spark, folder))


def stored_current(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "patient_current").select(*P.CURRENT_COLUMNS)


def stored_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "patient_history").select(*P.HISTORY_COLUMNS)


def change_detection(spark: SparkSession, folder: str) -> DataFrame:
    """For patients both stored and in the feed: which tracked attributes changed."""
    t = stored_current(spark, folder).alias("t")
    s = current_projection(spark, folder).alias("s")
    changed = changed_columns(P.TRACKED, "t", "s")
    return t.join(s, F.col("t.id") == F.col("s.id"), "inner").select(
        F.col("t.id").alias("id"), changed.alias("changed_columns"),
        changed.isNotNull().alias("changed"))


def merge_into_current(target: DataFrame, source: DataFrame, unconditional: bool = False,
                       action_col: str | None = None) -> DataFrame:
    """Merge current-state rows: insert new ids; for existing ids update the tracked
    attributes when any differs (or every attribute but the key, unconditionally),
    keeping birth date, gender and insurance number frozen in the conditional form."""
    if unconditional:
        update = [c for c in P.CURRENT_COLUMNS if c not in ("id", "insurance_number")]
        return merge(target, source, "id", update, None, action_col, ["id"])
    return merge(target, source, "id", P.TRACKED, P.TRACKED, action_col, ["id"])


def merge_into_history(target: DataFrame, source: DataFrame,
                       action_col: str | None = None) -> DataFrame:
    """Merge history versions: insert new ids; for existing ids only valid_to follows
    the source, so corrections to stored versions are ignored."""
    return merge(target, source, "id", ["valid_to"], ["valid_to"], action_col, ["id", "patient_id"])


def upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Current mart after inserting new patients and overwriting existing ones."""
    return merge_into_current(stored_current(spark, folder), current_projection(spark, folder),
                              unconditional=True)


def insert_ignore(spark: SparkSession, folder: str) -> DataFrame:
    """History after adding only the versions not yet stored."""
    return merge(stored_history(spark, folder), history_projection(spark, folder), "id", [])


def key_problems(df: DataFrame, key: str = "id") -> DataFrame:
    """Violations of a primary key, as ``constraint`` rows."""
    return key_violations(df, key).select(F.lit(f"{key} key").alias("constraint"))


def history_problems(history: DataFrame, current: DataFrame) -> DataFrame:
    """Violations of the history's key, required start and patient reference."""
    return key_problems(history).unionByName(
        history.where(F.col("valid_from").isNull()).select(F.lit("valid_from not null").alias("constraint"))
    ).unionByName(
        missing_references(history, "patient_id", current, "id", ["id"]).select(
            F.lit("patient_id reference").alias("constraint")))


def merge_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current mart after merging the feed's latest states (changed rows only).

    The merged mart replaces the stored one (as a new snapshot version) only
    after its key is checked.
    """
    table = SnapshotTable(spark, run_folder(spark, "merge_current") + "/patient_current")
    table.adopt(table_path(folder, "patient_current"))
    merged = merge_into_current(table.read().select(*P.CURRENT_COLUMNS),
                                current_projection(spark, folder))
    replace_checked(table, merged, key_problems)
    return table.read()


def merge_history(spark: SparkSession, folder: str) -> DataFrame:
    """History after merging the feed's versions (new versions and end dates).

    The merged history replaces the stored one only after its key, required
    start dates and patient references (against the current mart merged from
    the same feed) are checked.
    """
    root = run_folder(spark, "merge_history")
    table = SnapshotTable(spark, f"{root}/patient_history")
    table.adopt(table_path(folder, "patient_history"))
    # One stored per-day reduction of the feed serves both the history
    # source and the current mart the references are checked against.
    days = written_once(P.visit_days(accepted(spark, folder)), "visit-days")
    merged = merge_into_history(table.read().select(*P.HISTORY_COLUMNS), P.history_from_days(days))
    current = merge_into_current(stored_current(spark, folder), P.current_from_days(days))
    replace_checked(table, merged, lambda staged: history_problems(staged, current))
    return table.read()


def merge_action_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How many ids each merge inserts, updates, leaves unchanged or retains.

    Both sources come from one stored per-day reduction of the feed.
    """
    days = written_once(P.visit_days(accepted(spark, folder)), "visit-days")
    cur = merge_into_current(stored_current(spark, folder), P.current_from_days(days),
                             action_col="action")
    hist = merge_into_history(stored_history(spark, folder), P.history_from_days(days),
                              action_col="action")
    counted = (cur.groupBy("action").count().withColumn("table_name", F.lit("patient_current"))
               .unionByName(hist.groupBy("action").count()
                            .withColumn("table_name", F.lit("patient_history"))))
    grid = spark.createDataFrame(
        [(t, a) for t in ("patient_current", "patient_history") for a in ACTIONS],
        "table_name STRING, action STRING")
    return grid.join(counted, ["table_name", "action"], "left").select(
        "table_name", "action", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("rows"))


def entity_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted feed row: the patient id (hash of the key) and, for dated visits,
    the version id (hash of the key followed by the ISO visit date)."""
    a = accepted(spark, folder)
    return a.select("feed_row", P.KEY, entity_key(F.col(P.KEY)).alias("patient_id"),
                    version_key(F.col(P.KEY), F.col("visit_date")).alias("version_id"))
