"""How many patients the history knew at the end of every month, by attributes.

Months are not joined to versions. Each version adds a patient to its group in the month in
which it begins and takes the patient out in the month in which it ends, and running totals of
these changes give the counts. Only patients whose versions overlap need a closer look.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.operators.intervals import interval_join
from dimforge.session import shared_root
from dimforge.sources.tables import read_table

GROUP = ["nationality", "marital_status"]


def _month(day: Column) -> Column:
    """Months since year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def _month_end(month: Column) -> Column:
    return F.last_day(F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)))


def month_states(history: DataFrame, group: list[str], last: int) -> DataFrame:
    """``begin``, ``end`` and ``group``: a row for each run of month ends, the last one excluded, at which a patient's state stays the same version.

    Of several versions valid on one day the latest ``valid_from`` counts, then the smallest id.
    ``last`` is the number of the last month.
    """
    shared_root(history.sparkSession)
    begin, end = _month(F.col("valid_from")), F.least(F.coalesce(_month(F.col("valid_to")), F.lit(last + 1)), F.lit(last + 1))
    spans = history.select("patient_id", "id", "valid_from", *group, begin.alias("begin"), end.alias("end")).where("begin < end")
    # Versions of one span hide each other, so one a patient and span is left, however often rows repeat.
    best = F.min(F.struct((-F.unix_date("valid_from")).alias("order"), "id", *group)).alias("v")
    spans = spans.groupBy("patient_id", "begin", "end").agg(best)
    before = Window.partitionBy("patient_id").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    overlaps = F.coalesce(F.max("end").over(before) > F.col("begin"), F.lit(False))
    marked = spans.withColumn("overlaps", overlaps).withColumn("tangled", F.max("overlaps").over(Window.partitionBy("patient_id"))).checkpoint()

    plain = marked.where("not tangled").select("begin", "end", *(F.col(f"v.{g}").alias(g) for g in group))
    tangled = marked.where("tangled")
    turns = tangled.select("patient_id", F.explode(F.array("begin", "end")).alias("begin")).where(F.col("begin") <= last).distinct()
    following = F.lead("begin", 1, last + 1).over(Window.partitionBy("patient_id").orderBy("begin"))
    # The join works on days, so months since the first one stand for days.
    first = marked.agg(F.min("begin")).first()[0] or last
    day = lambda month: F.date_from_unix_date(F.col(month) - first)
    winners = interval_join(
        turns.withColumn("end", following).withColumn("day", day("begin")),
        tangled.select("patient_id", "v", day("begin").alias("from"), day("end").alias("to")),
        "patient_id", "day", "from", "to", "1970-01-01", str(dt.date(1970, 1, 1) + dt.timedelta(last + 1 - first)), first_by="v")
    return plain.unionByName(winners.select("begin", "end", *(F.col(f"v.{g}").alias(g) for g in group)))


def census(history: DataFrame, group: list[str]) -> DataFrame:
    """``month_end``, ``group`` and ``patients``: the patients with a state on the last day of every month.

    The months are those from the earliest to the latest ``valid_from``; versions without one count nowhere.
    """
    last = history.agg(F.max(_month(F.col("valid_from")))).first()[0] or 0
    states = month_states(history, group, last)
    changes = states.select(*group, F.explode(F.array(
        F.struct(F.col("begin").alias("month"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("month"), F.lit(-1).alias("change")))).alias("c")).groupBy(*group, "c.month").agg(F.sum("c.change").alias("change"))
    in_order = Window.partitionBy(*group).orderBy("month")
    counts = changes.select(*group, "month", F.sum("change").over(in_order).alias("patients"), F.lead("month").over(in_order).alias("next"))
    months = F.explode(F.sequence(F.col("month"), F.col("next") - 1)).alias("month")
    return counts.where("patients > 0").select(*group, "patients", months).select(_month_end(F.col("month")).alias("month_end"), *group, "patients")


def monthly_patient_census(spark: SparkSession, folder: str) -> DataFrame:
    """Patients by nationality and marital status at the end of every month."""
    return census(read_table(spark, folder, "patient_history"), GROUP)
