"""Intake queries over a stored visit feed: cleaning, validation and quarantine.

Each function takes a Spark session and the folder holding the tables and
returns a lazy DataFrame. All of them are narrow projections of one scan,
except the report, which adds one small grouped count.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.text import parse_ymd, valid_email
from dimforge.plans import patients as P
from dimforge.session import run_folder
from dimforge.sources.snapshots import SnapshotTable
from dimforge.sources.tables import read_table


def visit_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "visit_feed")


def clean_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed value with outer whitespace stripped and '' turned into NULL."""
    return P.cleaned_feed(visit_feed(spark, folder))


def validate_email(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed row, whether its cleaned email is present and well-formed."""
    cleaned = P.cleaned_feed(visit_feed(spark, folder).select("feed_row", *P.FEED_COLUMNS))
    return cleaned.select("feed_row", valid_email(F.col("email")).alias("email_valid"))


def validate_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed row, whether the birth date is a real year-month-day date, and its value."""
    cleaned = P.cleaned_feed(visit_feed(spark, folder))
    parsed = parse_ymd(F.col("birth_date"))
    return cleaned.select("feed_row", parsed.isNotNull().alias("birth_date_valid"),
                          parsed.alias("birth_date"))


def lenient_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed row, the visit date parsed, NULL when unusable; no row is dropped."""
    cleaned = P.cleaned_feed(visit_feed(spark, folder))
    return cleaned.select("feed_row", parse_ymd(F.col("last_visit_date")).alias("last_visit_date"))


def reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed row, the validation rules it fails, comma-joined in a fixed order."""
    tagged = P.with_reject_reason(P.cleaned_feed(visit_feed(spark, folder)))
    return tagged.select("feed_row", F.col(P.REJECT_REASON).alias("reject_reason"))


def split_feed_sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The accepted side and the quarantine of the cleaned feed."""
    return P.split_feed(visit_feed(spark, folder))


def split_valid_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine: cleaned rejected rows with their reasons.

    Both sides are written, each to its own table (``accepted`` and
    ``quarantine`` under a fresh run folder); the quarantine is returned.
    """
    root = run_folder(spark, "split_valid_rejected")
    accepted, rejected = split_feed_sides(spark, folder)
    SnapshotTable(spark, f"{root}/accepted").write(accepted)
    quarantine = SnapshotTable(spark, f"{root}/quarantine")
    quarantine.write(rejected)
    return quarantine.read()


def reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, accepted and rejected, and rejected rows per distinct reason list."""
    tagged = P.with_reject_reason(P.cleaned_feed(visit_feed(spark, folder)))
    return report_from_tagged(tagged)


def reason_lists(reasons=P.REASONS) -> list[str]:
    """Every reason list a row can carry: the non-empty subsets of the rules, each
    in rule order, comma-joined."""
    return [",".join(c) for k in range(1, len(reasons) + 1)
            for c in itertools.combinations(reasons, k)]


def report_from_tagged(tagged: DataFrame) -> DataFrame:
    """Report rows ``(category, label, rows)`` from a frame tagged with reasons.

    One scan and one global aggregate (combined on each task): it counts all
    rows, accepted rows and the rows of each possible reason list, and always
    yields one row, so the three totals exist even for an empty feed. Reason
    lists no row carries are left out.
    """
    reason = F.col(P.REJECT_REASON)
    lists = reason_lists()
    counts = tagged.agg(
        F.count(F.lit(1)).alias("read"), F.count_if(reason.isNull()).alias("accepted"),
        *[F.count_if(reason == F.lit(label)).alias(f"r{i}") for i, label in enumerate(lists)])
    entries = [
        F.struct(F.lit("total").alias("category"), F.lit("read").alias("label"),
                 F.col("read").cast("bigint").alias("rows")),
        F.struct(F.lit("total").alias("category"), F.lit("accepted").alias("label"),
                 F.col("accepted").cast("bigint").alias("rows")),
        F.struct(F.lit("total").alias("category"), F.lit("rejected").alias("label"),
                 (F.col("read") - F.col("accepted")).cast("bigint").alias("rows")),
        *[F.struct(F.lit("reason").alias("category"), F.lit(label).alias("label"),
                   F.col(f"r{i}").cast("bigint").alias("rows")) for i, label in enumerate(lists)],
    ]
    out = counts.select(F.explode(F.array(*entries)).alias("r")).select("r.*")
    return out.where((F.col("category") == "total") | (F.col("rows") > 0))
