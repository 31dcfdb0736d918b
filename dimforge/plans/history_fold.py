"""Folding new visits into a stored Type 2 history, restartably.

A fold adds the versions (key and visit date) that are not stored yet and then
recomputes every version's end as the next later start of the same patient.
Versions added by earlier folds remember the feed row that supplied their
values, so a later batch holding a higher feed row for the same version
replaces them; versions stored before any fold keep their values. The result
therefore does not depend on how the feed is cut into batches or files.

The file-by-file load never rewrites the history. It appends the files' versions
and commits each file by one line in the load's record file; readers combine the
stored history with the versions of the committed files.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.keys import entity_key, version_key
from dimforge.operators.intervals import next_later_start
from dimforge.plans import patients as P
from dimforge.session import run_folder
from dimforge.sources.snapshots import RecordFile
from dimforge.sources.tables import read_table

SOURCE_ROW = "_source_row"
VALUES = ["patient_id", "full_name", "address", "telecom", "marital_status", "nationality",
          "valid_from"]


def start_state(history: DataFrame) -> DataFrame:
    """The stored history as fold state: its versions never take new values."""
    return history.select(*P.HISTORY_COLUMNS, F.lit(None).cast("bigint").alias(SOURCE_ROW))


def new_versions(feed: DataFrame) -> DataFrame:
    """One candidate version per key and visit date of a feed batch, from its highest
    feed row. A NULL key among accepted rows fails the query."""
    return versions_of(P.dated_values(P.accepted_visits(feed)))


def versions_of(values: DataFrame) -> DataFrame:
    """One candidate version per key and visit date of dated visit values."""
    return P.dated_versions(values).select(
        version_key(F.col(P.KEY), F.col("visit_date")).alias("id"),
        entity_key(F.col(P.KEY)).alias("patient_id"),
        "full_name", "address", "telecom", "marital_status", "nationality",
        F.col("visit_date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
        F.col("feed_row").alias(SOURCE_ROW))


def fold_versions(state: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge candidate versions into the state and recompute every validity end."""
    s = state.select("id", *[F.col(c).alias(f"s_{c}") for c in VALUES],
                     F.col(SOURCE_ROW).alias("s_row"), F.lit(True).alias("_in_s"))
    n = incoming.select("id", *[F.col(c).alias(f"n_{c}") for c in VALUES],
                        F.col(SOURCE_ROW).alias("n_row"))
    j = s.join(n, "id", "full")
    take_new = F.col("_in_s").isNull() | (
        F.col("s_row").isNotNull() & F.col("n_row").isNotNull() & (F.col("n_row") > F.col("s_row")))
    merged = j.select("id", *[F.when(take_new, F.col(f"n_{c}")).otherwise(F.col(f"s_{c}")).alias(c)
                              for c in VALUES],
                      F.lit(None).cast("date").alias("valid_to"),
                      F.when(take_new, F.col("n_row")).otherwise(F.col("s_row")).alias(SOURCE_ROW))
    ended = next_later_start(merged, "patient_id", "valid_from", "_next")
    return ended.select(*[F.col("_next").alias("valid_to") if c == "valid_to" else F.col(c)
                          for c in P.HISTORY_COLUMNS], SOURCE_ROW)


def committed_files(spark: SparkSession, log: str) -> DataFrame:
    """``part`` and ``feed_file`` of every file that the load in the folder ``log`` has committed."""
    # A line that a stopped load left unfinished has no file name.
    return spark.read.schema("part STRING, feed_file STRING").json(f"{log}/files").where("feed_file is not null")


def create_record(records: RecordFile, part: str, feed_file: str) -> None:
    """Commit one file of the load ``part``: readers count its versions from now on, and later loads pass it over."""
    records.add(json.dumps({"part": part, "feed_file": feed_file}))


def add_files(spark: SparkSession, feed: DataFrame, log: str) -> int:
    """Commit each file of ``feed`` that the load in the folder ``log`` lacks; returns their number.

    The versions of all these files are written first, by one distributed job. Then
    the files are committed one by one, in order of first arrival and name. A file's
    record makes its versions part of the history and marks it as done at once, so
    wherever a load stops, the next one neither loses nor repeats a file. Only file
    names pass through the session.
    """
    part = uuid.uuid4().hex
    with RecordFile(spark, f"{log}/files/{part}") as records:
        pending = feed.join(committed_files(spark, log), "feed_file", "left_anti")
        visits = P.accepted_visits(pending, ("feed_row", "feed_file"))
        P.dated_values(visits, ("feed_file",)).withColumn("part", F.lit(part)).write.mode("append").parquet(f"{log}/versions")
        order = pending.groupBy("feed_file").agg(F.min("received_at").alias("first_at")).orderBy("first_at", "feed_file")
        count = 0
        for row in order.select("feed_file").toLocalIterator():
            create_record(records, part, row["feed_file"])
            count += 1
    return count


def loaded_history(spark: SparkSession, stored: DataFrame, log: str) -> DataFrame:
    """The history ``stored`` with the versions of all files committed in ``log``, every validity end derived anew."""
    added = spark.read.parquet(f"{log}/versions").join(committed_files(spark, log), ["part", "feed_file"], "left_semi")
    return fold_versions(start_state(stored), versions_of(added.drop("part", "feed_file"))).select(*P.HISTORY_COLUMNS)


def incremental_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history after adding the feed file by file."""
    log = run_folder(spark, "incremental_history_load")
    add_files(spark, read_table(spark, folder, "visit_feed"), log)
    return loaded_history(spark, read_table(spark, folder, "patient_history"), log)
