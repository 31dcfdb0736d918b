"""Which stored versions late visits have cut short, load by load.

A load that brings a visit between two known visits of a patient moves the end of the earlier
version. To tell this without replaying the loads, every visit date gets the number of the load
that first brought it. A date met the nearest dates on both sides with smaller numbers when it
came, so these are the versions between which it was folded in.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.functions.keys import entity_key, version_key
from dimforge.plans import patients as P
from dimforge.sources.tables import read_table

MOVED = "patient_id string, id string, valid_from date, load int, old_valid_to date, new_valid_to date"


def load_numbers(feed: DataFrame) -> DataFrame:
    """``feed_file`` and ``load``: the files from 1 on in order of first arrival and name (one row a file)."""
    files = feed.groupBy("feed_file").agg(F.min("received_at").alias("first_at"))
    return files.select("feed_file", F.row_number().over(Window.orderBy("first_at", "feed_file")).alias("load"))


def _moved_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ends moved by later loads; rows come sorted by patient and date, each date once.

    ``open`` holds the dates whose next date with a smaller number is still to come; numbers never fall along it.
    """
    schema = pa.schema([("patient_id", pa.string()), ("id", pa.string()), ("valid_from", pa.date32()), ("load", pa.int32()),
                        ("old_valid_to", pa.date32()), ("new_valid_to", pa.date32())])
    patient, open_ = None, []
    for batch in batches:
        moved = []
        for who, version, day, load in zip(*(batch[c].to_pylist() for c in ("patient_id", "id", "valid_from", "load"))):
            if who != patient:
                patient, open_ = who, []
            while open_ and open_[-1][2] > load:
                late = open_[-1][2]
                while open_ and open_[-1][2] == late:
                    first = open_.pop()[1]
                if open_:
                    moved.append((who, open_[-1][0], open_[-1][1], late, day, first))
            open_.append((version, day, load))
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*moved) if moved else [[]] * 6, schema)], schema=schema)


def moved_ends(versions: DataFrame) -> DataFrame:
    """The versions whose end a later load moved, a row for each such load.

    ``versions`` has ``patient_id``, ``id``, ``valid_from`` and ``load``, the number of the load that first
    brought the version, with one row a patient and day. A patient's rows, one a day at most, are read in order by one task.
    """
    return versions.select("patient_id", "id", "valid_from", "load").repartition("patient_id").sortWithinPartitions(
        "patient_id", "valid_from").mapInArrow(_moved_ends, MOVED)


def late_arrival_rewrites(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed file, the versions whose end moved because the file brought a late visit.

    The files are added to the stored history in order of arrival. Accepted visits without a key are left out.
    """
    feed = read_table(spark, folder, "visit_feed")
    loads = load_numbers(feed)
    visits = P.accepted_visits(feed, ("feed_file",)).where(F.col(P.KEY).isNotNull() & F.col("visit_date").isNotNull())
    brought = visits.select("feed_file", P.KEY, "visit_date").distinct().join(loads, "feed_file").select(
        entity_key(F.col(P.KEY)).alias("patient_id"), version_key(F.col(P.KEY), F.col("visit_date")).alias("id"),
        F.col("visit_date").alias("valid_from"), "load")
    stored = read_table(spark, folder, "patient_history").where("valid_from is not null").select(
        "patient_id", "id", "valid_from", F.lit(0).alias("load"))
    versions = stored.unionByName(brought).groupBy("patient_id", "valid_from").agg(
        F.min("load").alias("load"), F.min_by("id", "load").alias("id"))
    return moved_ends(versions).join(loads, "load").select(
        "feed_file", "id", "patient_id", "valid_from", "old_valid_to", "new_valid_to")
