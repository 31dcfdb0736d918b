"""The patient visit domain: feed columns, validation rules and both marts.

The business key is ``insurance_number`` (cleaned, case-sensitive) and the
event time is the visit date. The current-state mart keeps each key's latest
visit; the Type 2 history keeps one version per key and visit date, valid until
the key's next visit date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.functions.json import json_object
from dimforge.functions.keys import entity_key, required, version_key
from dimforge.functions.text import clean, parse_ymd, valid_email
from dimforge.operators.cleaning import clean_columns, reason_list, split_by_reason
from dimforge.operators.intervals import next_start
from dimforge.operators.latest import top_row_per_key

# The 20 text columns of a visit feed, in delivery order.
FEED_COLUMNS = [
    "first_name", "last_name", "birth_date", "gender", "address", "city", "state",
    "zip_code", "phone_number", "email", "emergency_contact_name",
    "emergency_contact_phone", "blood_type", "insurance_provider", "insurance_number",
    "marital_status", "preferred_language", "nationality", "allergies", "last_visit_date",
]
KEY = "insurance_number"
REJECT_REASON = "_reject_reason"

# Reject labels, in the order they are listed in a reason.
INVALID_EMAIL, MISSING_BIRTH_DATE, MISSING_ADDRESS = (
    "invalid_email", "missing_birth_date", "missing_address")
REASONS = (INVALID_EMAIL, MISSING_BIRTH_DATE, MISSING_ADDRESS)
# Only loads that ask for it reject rows without a key; elsewhere such a row fails the mart.
MISSING_KEY = "missing_insurance_number"

# Accepted values of the coded columns.
GENDERS = ["male", "female", "other"]
BLOOD_TYPES = ["A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"]
MARITAL_STATUSES = ["single", "married", "divorced", "widowed"]

# Attributes whose change makes a new state of a patient.
TRACKED = ["full_name", "address", "telecom", "marital_status", "nationality"]
# Columns a conditional merge never changes for an existing patient.
FROZEN = ["birth_date", "gender", "insurance_number"]
NATIONALITY_WIDTH = 20

CURRENT_COLUMNS = ["id", "full_name", "birth_date", "gender", "address", "telecom",
                   "marital_status", "insurance_number", "nationality"]
HISTORY_COLUMNS = ["id", "patient_id", "full_name", "address", "telecom", "marital_status",
                   "nationality", "valid_from", "valid_to"]
RAW_COLUMNS = ["id", *FEED_COLUMNS, "created_at", "updated_at"]

CURRENT_SCHEMA = ("id STRING, full_name STRING, birth_date DATE, gender STRING, address STRING, "
                  "telecom STRING, marital_status STRING, insurance_number STRING, "
                  "nationality STRING")
HISTORY_SCHEMA = ("id STRING, patient_id STRING, full_name STRING, address STRING, "
                  "telecom STRING, marital_status STRING, nationality STRING, "
                  "valid_from DATE, valid_to DATE")
RAW_SCHEMA = ("id BIGINT, " + ", ".join(
    f"{c} {'DATE' if c in ('birth_date', 'last_visit_date') else 'STRING'}" for c in FEED_COLUMNS)
    + ", created_at TIMESTAMP, updated_at TIMESTAMP")
FEED_TEXT_SCHEMA = ", ".join(f"{c} STRING" for c in FEED_COLUMNS)


# --- validation ----------------------------------------------------------------

def cleaned_feed(feed: DataFrame, keep: tuple[str, ...] = ("feed_row",)) -> DataFrame:
    """The feed's ``keep`` columns and its 20 text columns cleaned."""
    return clean_columns(feed, FEED_COLUMNS, keep)


def reject_rules(cleaned: DataFrame):
    """The ingest rules as ``(label, failed)`` pairs over cleaned columns."""
    return [
        (INVALID_EMAIL, ~valid_email(F.col("email"))),
        (MISSING_BIRTH_DATE, parse_ymd(F.col("birth_date")).isNull()),
        (MISSING_ADDRESS, F.col("address").isNull()),
    ]


def with_reject_reason(cleaned: DataFrame, need_key: bool = False) -> DataFrame:
    """Add ``_reject_reason``: the failing rules, comma-joined; NULL when accepted.

    With ``need_key``, a missing insurance number is the last of the rules.
    """
    rules = reject_rules(cleaned) + [(MISSING_KEY, F.col(KEY).isNull())] * need_key
    return cleaned.withColumn(REJECT_REASON, reason_list(rules))


def feed_column_names(spark: SparkSession) -> DataFrame:
    """``column_name``: one row for each feed column."""
    return spark.range(1).select(F.explode(F.array(*map(F.lit, FEED_COLUMNS))).alias("column_name"))


def split_feed(feed: DataFrame, keep: tuple[str, ...] = ("feed_row",)) -> tuple[DataFrame, DataFrame]:
    """Clean and validate a feed; returns (accepted, rejected-with-reason)."""
    return split_by_reason(with_reject_reason(cleaned_feed(feed, keep)), REJECT_REASON)


def accepted_visits(feed: DataFrame, keep: tuple[str, ...] = ("feed_row",)) -> DataFrame:
    """Accepted rows, cleaned, plus ``visit_date``: the visit date parsed leniently
    (an unusable value becomes NULL and the row stays)."""
    accepted, _ = split_feed(feed, keep)
    return accepted.withColumn("visit_date", parse_ymd(F.col("last_visit_date")))


# --- mart projections ------------------------------------------------------------

def full_name() -> F.Column:
    return F.concat_ws(" ", F.col("first_name"), F.col("last_name"))


def telecom() -> F.Column:
    return json_object(phone=F.col("phone_number"), email=F.col("email"))


def mart_values(visits: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per accepted visit: key, visit date, load position, the mart attributes and the columns ``keep``."""
    return visits.select(
        *keep, F.col(KEY), F.col("visit_date"), F.col("feed_row"),
        full_name().alias("full_name"),
        parse_ymd(F.col("birth_date")).alias("birth_date"),
        F.col("gender"), F.col("address"), telecom().alias("telecom"),
        F.col("marital_status"),
        F.substring(F.col("nationality"), 1, NATIONALITY_WIDTH).alias("nationality"),
    )


def latest_visit_rows(values: DataFrame) -> DataFrame:
    """Each key's latest visit (undated visits rank last; ties go to the highest
    feed_row), with the key's visit count."""
    return top_row_per_key(
        values, [KEY],
        [("has_date", F.col("visit_date").isNotNull()), ("date", F.col("visit_date")),
         ("row", F.col("feed_row"))],
        [c for c in values.columns if c not in (KEY,)],
        count_as="visits",
    )


def current_state(visits: DataFrame) -> DataFrame:
    """The current-state mart: one row per key from its latest accepted visit.

    A NULL key fails the query, because it would give a NULL primary key.
    """
    values = mart_values(visits).withColumn(
        KEY, required(F.col(KEY), "accepted visit without insurance_number"))
    best = latest_visit_rows(values)
    return best.select(entity_key(F.col(KEY)).alias("id"), *CURRENT_COLUMNS[1:])


def dated_versions(values: DataFrame) -> DataFrame:
    """One row per key and visit date from the visit with the highest feed_row,
    with ``same_day_rows``; undated visits are left out.

    This aggregate runs before any per-key window, so each key's window later
    holds at most one row per calendar day however hot the key is.
    """
    dated = values.where(F.col("visit_date").isNotNull())
    payload = [c for c in values.columns if c not in (KEY, "visit_date", "feed_row")]
    return top_row_per_key(dated, [KEY, "visit_date"], [("row", F.col("feed_row"))],
                           payload, count_as="same_day_rows").withColumnRenamed(
        "_order_row", "feed_row")


def dated_values(visits: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """:func:`mart_values` of the dated visits. A NULL key fails the query, also that of an undated visit."""
    values = mart_values(visits, keep).withColumn(
        KEY, required(F.col(KEY), "accepted visit without insurance_number"))
    # The key comes first, so that the check on it also sees undated rows.
    return values.where(F.when(F.col(KEY).isNull(), F.lit(False)).otherwise(F.col("visit_date").isNotNull()))


def visit_days(visits: DataFrame) -> DataFrame:
    """Accepted visits reduced to one row per key and visit date (undated visits
    form one row per key with a NULL date), from the highest feed_row, with
    ``same_day_rows``. Both marts can be built from this smaller table without
    a further shuffle: ``valid_to`` is the key's next visit date, and ``latest``
    marks its latest visit (an undated one only if there is no other).

    A NULL key fails the query.
    """
    values = mart_values(visits).withColumn(
        KEY, required(F.col(KEY), "accepted visit without insurance_number"))
    payload = [c for c in values.columns if c not in (KEY, "visit_date", "feed_row")]
    days = top_row_per_key(values, [KEY, "visit_date"], [("row", F.col("feed_row"))],
                           payload, count_as="same_day_rows").withColumnRenamed(
        "_order_row", "feed_row")
    previous = F.lag("visit_date").over(Window.partitionBy(KEY).orderBy(F.col("visit_date").asc_nulls_last()))
    return next_start(days, [KEY], "visit_date").withColumn("_previous", previous).withColumn(
        "latest", F.when(F.col("visit_date").isNull(), F.col("_previous").isNull()).otherwise(F.col("valid_to").isNull())
    ).drop("_previous")


def current_from_days(days: DataFrame) -> DataFrame:
    """The current-state mart from :func:`visit_days` rows."""
    return days.where("latest").select(entity_key(F.col(KEY)).alias("id"), *CURRENT_COLUMNS[1:])


def history_from_days(days: DataFrame) -> DataFrame:
    """The Type 2 history mart from :func:`visit_days` rows."""
    return days.where(F.col("visit_date").isNotNull()).select(
        version_key(F.col(KEY), F.col("visit_date")).alias("id"),
        entity_key(F.col(KEY)).alias("patient_id"),
        "full_name", "address", "telecom", "marital_status", "nationality",
        F.col("visit_date").alias("valid_from"), F.col("valid_to"),
    )


def history_versions(visits: DataFrame) -> DataFrame:
    """The Type 2 history mart: one version per key and visit date, valid until the
    key's next visit date (NULL for the latest). A NULL key fails the query."""
    versions = next_start(dated_versions(dated_values(visits)), [KEY], "visit_date")
    return versions.select(
        version_key(F.col(KEY), F.col("visit_date")).alias("id"),
        entity_key(F.col(KEY)).alias("patient_id"),
        "full_name", "address", "telecom", "marital_status", "nationality",
        F.col("visit_date").alias("valid_from"), F.col("valid_to"),
    )
