"""Reports over the visit feed: keys, files, arrival, rejects and visit patterns.

Every report is a scan followed by grouped aggregates that Spark combines on
each map task before the shuffle, so a hot key (such as a placeholder policy
number carried by a large share of all rows) costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.text import clean, code_point_length, fold_key, parse_ymd
from dimforge.plans import patients as P
from dimforge.sources.tables import read_table

LATE_AFTER_DAYS = 30


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "visit_feed")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _tagged(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned feed with reasons, parsed visit date and the file columns."""
    feed = _feed(spark, folder)
    tagged = P.with_reject_reason(P.cleaned_feed(feed, ("feed_row", "feed_file", "received_at")))
    return tagged.withColumn("visit_date", parse_ymd(F.col("last_visit_date")))


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    return _tagged(spark, folder).where(F.col(P.REJECT_REASON).isNull())


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned keys held by two or more feed rows (NULL counts as one key)."""
    keys = _feed(spark, folder).select(clean(P.KEY).alias(P.KEY))
    return (keys.groupBy(P.KEY).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


STORED_TABLES = ("visit_feed", "feed_lines", "patient_current", "patient_history",
                 "load_control", "quality_checks")


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every stored table."""
    out = None
    for t in STORED_TABLES:
        c = read_table(spark, folder, t).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), F.col("rows").cast("bigint"))
        out = c if out is None else out.unionByName(c)
    return out


def _long_cleaned(feed: DataFrame) -> DataFrame:
    """Unpivot the 20 feed columns to ``(column_name, raw, value)`` with value cleaned."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw"),
                               clean(c).alias("value")) for c in P.FEED_COLUMNS])
    return feed.select(F.explode(pairs).alias("p")).select("p.*")


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed column: NULL rows, blank rows, distinct cleaned values and their lengths.

    Two aggregates: per (column, cleaned value), then per column; the first
    combines repeated values on each map task.
    """
    long = _long_cleaned(_feed(spark, folder))
    per_value = long.groupBy("column_name", "value").agg(
        F.count_if(F.col("raw").isNull()).alias("nulls"),
        F.count_if(F.col("raw").isNotNull() & F.col("value").isNull()).alias("blanks"))
    per_col = per_value.groupBy("column_name").agg(
        F.sum("nulls").cast("bigint").alias("nulls"),
        F.sum("blanks").cast("bigint").alias("blanks"),
        F.count("value").cast("bigint").alias("distinct_values"),
        F.min(code_point_length("value")).cast("int").alias("min_length"),
        F.max(code_point_length("value")).cast("int").alias("max_length"))
    # An empty feed has its columns too.
    return P.feed_column_names(spark).join(per_col, "column_name", "left").fillna(
        0, ["nulls", "blanks", "distinct_values"])


def repeated_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of feed rows whose 20 cleaned values are equal (NULL equals NULL).

    Rows are compared by a SHA-256 digest of all their values, so only digests are shuffled, not texts.
    """
    cleaned = P.cleaned_feed(_feed(spark, folder), ("feed_row", "feed_file"))
    values = F.sha2(F.to_json(F.array(*P.FEED_COLUMNS)), 256)
    groups = cleaned.groupBy(values.alias("digest"), P.KEY, "last_visit_date").agg(
        F.min("feed_row").alias("first_feed_row"), F.max("feed_row").alias("last_feed_row"),
        F.count(F.lit(1)).alias("copies"), F.count_distinct("feed_file").alias("files"))
    return groups.where(F.col("copies") > 1).select(
        "first_feed_row", "last_feed_row", F.col("copies").cast("bigint"),
        F.col("files").cast("bigint"), P.KEY, "last_visit_date")


def feed_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: arrival, rows, accepted and rejected, row and visit ranges."""
    t = _tagged(spark, folder)
    ok = F.col(P.REJECT_REASON).isNull()
    return t.groupBy("feed_file").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(ok).cast("bigint").alias("accepted"),
        F.count_if(~ok).cast("bigint").alias("rejected"),
        F.min("feed_row").alias("first_feed_row"), F.max("feed_row").alias("last_feed_row"),
        F.min(F.when(ok, F.col("visit_date"))).alias("min_visit_date"),
        F.max(F.when(ok, F.col("visit_date"))).alias("max_visit_date"))


def reject_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC month of arrival: rows, rejected rows, rows per reason and the share."""
    t = _tagged(spark, folder).withColumn(
        "month", F.date_format(utc_date(F.col("received_at")), "yyyy-MM"))
    reasons = F.split(F.col(P.REJECT_REASON), ",")
    agg = t.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col(P.REJECT_REASON).isNotNull()).cast("bigint").alias("rejected"),
        *[F.count_if(F.coalesce(F.array_contains(reasons, r), F.lit(False))).cast("bigint").alias(r)
          for r in P.REASONS])
    return agg.select("month", "rows", "rejected", *P.REASONS,
                      (F.col("rejected") / F.col("rows")).cast("double").alias("rejected_share"))


def late_arrivals(spark: SparkSession, folder: str, threshold_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Accepted dated visits received more than ``threshold_days`` after the visit."""
    a = _accepted(spark, folder).where(F.col("visit_date").isNotNull())
    a = a.withColumn("received_date", utc_date(F.col("received_at")))
    a = a.withColumn("days_late", F.datediff("received_date", "visit_date").cast("int"))
    return a.where(F.col("days_late") > threshold_days).select(
        "feed_row", P.KEY, "visit_date", "received_date", "days_late")


def nationality_truncations(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned nationalities of accepted rows longer than the mart width, and counts."""
    a = _accepted(spark, folder).where(code_point_length("nationality") > P.NATIONALITY_WIDTH)
    return a.groupBy("nationality").agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        "nationality", F.substring("nationality", 1, P.NATIONALITY_WIDTH).alias("truncated"),
        "rows")


def visits_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of keys by their number of distinct visit dates (0 included)."""
    a = _accepted(spark, folder).where(F.col(P.KEY).isNotNull())
    per_day = a.groupBy(P.KEY, "visit_date").agg(F.lit(1).alias("_one"))
    per_key = per_day.groupBy(P.KEY).agg(F.count("visit_date").cast("bigint").alias("visits"))
    return per_key.groupBy("visits").agg(F.count(F.lit(1)).cast("bigint").alias("patients"))


def monthly_active_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Per visit month: distinct patients and accepted dated visits."""
    a = _accepted(spark, folder).where(F.col("visit_date").isNotNull()).withColumn(
        "month", F.date_format("visit_date", "yyyy-MM"))
    per_key = a.groupBy("month", P.KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("month").agg(
        F.count(P.KEY).cast("bigint").alias("patients"),
        F.sum("n").cast("bigint").alias("visits"))


def same_day_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys with several accepted visits on one date: rows, distinct contents, winner."""
    a = _accepted(spark, folder).where(F.col("visit_date").isNotNull())
    content = F.struct(*[F.col(c) for c in P.FEED_COLUMNS])
    per_content = a.groupBy(P.KEY, "visit_date", content.alias("content")).agg(
        F.count(F.lit(1)).alias("n"), F.max("feed_row").alias("top"))
    per_day = per_content.groupBy(P.KEY, "visit_date").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_contents"),
        F.max("top").alias("winner_feed_row"))
    return per_day.where(F.col("rows") > 1)


def undated_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows without a usable visit date, with the text as stored."""
    feed = _feed(spark, folder).select("feed_row", F.col("last_visit_date").alias("visit_text"),
                                       *P.FEED_COLUMNS)
    tagged = P.with_reject_reason(P.cleaned_feed(feed, ("feed_row", "visit_text")))
    return tagged.where(F.col(P.REJECT_REASON).isNull()
                        & parse_ymd(F.col("last_visit_date")).isNull()).select(
        "feed_row", P.KEY, "visit_text")


def key_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Folded keys (no whitespace, upper case) shared by two or more cleaned keys."""
    keys = _feed(spark, folder).select(clean(P.KEY).alias("k")).where(F.col("k").isNotNull())
    per_key = keys.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    folded = per_key.groupBy(fold_key("k").alias("folded_key")).agg(
        F.count(F.lit(1)).cast("bigint").alias("variants"),
        F.sum("n").cast("bigint").alias("rows"))
    return folded.where(F.col("variants") > 1)
