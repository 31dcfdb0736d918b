"""Data-quality and constraint queries over the stored tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.text import email_ok
from dimforge.operators import constraints as C
from dimforge.operators import quality as Q
from dimforge.plans import patients as P
from dimforge.sources.tables import read_table

log = logging.getLogger(__name__)

ALLOWED_STRATEGIES = ("merge", "truncate_insert")
# Coded feed columns and their accepted values.
ACCEPTED_LISTS = {"gender": P.GENDERS, "blood_type": P.BLOOD_TYPES,
                  "marital_status": P.MARITAL_STATUSES}


def dq_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a NULL value, for every column of the visit feed."""
    feed = read_table(spark, folder, "visit_feed")
    return Q.null_counts(feed, feed.columns)


def dq_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values held by two or more rows, for every column of the visit feed."""
    feed = read_table(spark, folder, "visit_feed")
    return Q.repeated_value_counts(feed, feed.columns)


def dq_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose coded value is outside its list (NULL passes), per coded column."""
    feed = read_table(spark, folder, "visit_feed")
    counts = feed.agg(*[
        F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(vals)).alias(c)
        for c, vals in ACCEPTED_LISTS.items()])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("violations"))
             for c in ACCEPTED_LISTS]
    return counts.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def dq_valid_email(spark: SparkSession, folder: str) -> DataFrame:
    """Stored emails (not stripped) that do not look like an email; NULL passes."""
    feed = read_table(spark, folder, "visit_feed")
    bad = F.col("email").isNotNull() & ~F.coalesce(email_ok(F.col("email")), F.lit(False))
    return feed.agg(F.count_if(bad).cast("bigint").alias("violations"))


def read_checks(spark: SparkSession, folder: str) -> list[Q.Check]:
    """The check spec: a small fixed table, read once on the driver."""
    rows = read_table(spark, folder, "quality_checks").collect()
    return [Q.Check(int(r["check_id"]), r["asset"], r["column_name"], r["check_name"],
                    tuple(r["accepted_values"]) if r["accepted_values"] is not None else None)
            for r in rows]


CHECKED_TABLES = ("visit_feed", "patient_current", "patient_history")


def dq_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Every check of the spec with its violation count and pass/fail."""
    checks = read_checks(spark, folder)
    tables = {t: read_table(spark, folder, t) for t in CHECKED_TABLES}
    return Q.run_checks(tables, checks)


def dq_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Passed and failed checks and the exit status of a quality run.

    Each failed check is logged with a statement of its violation predicate.
    """
    for row in dq_failures(spark, folder).orderBy("check_id").collect():
        log.warning("check %s failed on %s.%s (%s violations): %s", row["check_id"], row["asset"],
                    row["column_name"], row["violations"], row["violation"])
    return Q.summarize(dq_suite(spark, folder))


def dq_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Each failed check with a description of its violation predicate."""
    checks = {c.check_id: c for c in read_checks(spark, folder)}
    described = spark.createDataFrame([(i, Q.describe(c)) for i, c in checks.items()],
                                      "check_id BIGINT, violation STRING")
    return dq_suite(spark, folder).where(~F.col("passed")).join(described, "check_id")


# --- constraints -------------------------------------------------------------------

PRIMARY_KEYS = {"visit_feed": "feed_row", "patient_current": "id", "patient_history": "id",
                "load_control": "table_name"}


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Key values that are NULL or repeated, in every table with a primary key."""
    out = None
    for table, key in PRIMARY_KEYS.items():
        v = C.key_violations(read_table(spark, folder, table), key).select(
            F.lit(table).alias("table_name"), "key_value", "rows")
        out = v if out is None else out.unionByName(v)
    return out


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """History versions whose patient_id is missing from the current mart."""
    return C.missing_references(read_table(spark, folder, "patient_history"), "patient_id",
                                read_table(spark, folder, "patient_current"), "id",
                                ["id", "patient_id"])


def not_null_constraint(spark: SparkSession, folder: str) -> DataFrame:
    """History versions without the required valid_from."""
    return C.null_violations(read_table(spark, folder, "patient_history"), "valid_from",
                             ["id", "patient_id"])


def check_constraint(spark: SparkSession, folder: str) -> DataFrame:
    """Control rows whose strategy is not an allowed value (NULL passes)."""
    control = read_table(spark, folder, "load_control")
    return C.check_violations(control, F.col("strategy").isin(*ALLOWED_STRATEGIES),
                              ["table_name", "strategy"])
