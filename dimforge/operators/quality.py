"""Declarative data-quality checks compiled to Spark aggregates.

Checks on one table are fused: every per-row check (not_null, accepted_values,
valid_email) becomes one ``count_if`` in a single aggregate over one scan, and
all unique checks of the table share one grouped pass over an unpivoted
``(column, value)`` frame, whose partial aggregation combines repeated values
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.text import email_ok

NOT_NULL, UNIQUE, ACCEPTED_VALUES, VALID_EMAIL = (
    "not_null", "unique", "accepted_values", "valid_email")
KNOWN_CHECKS = (NOT_NULL, UNIQUE, ACCEPTED_VALUES, VALID_EMAIL)


@dataclass(frozen=True)
class Check:
    """One check: a column of an asset (table) and a named rule with its values."""
    check_id: int
    asset: str
    column: str
    name: str
    values: tuple[str, ...] | None = field(default=None)


def row_violation(check: Check) -> Column | None:
    """Predicate marking a violating row, or None for checks that are not per row."""
    c = F.col(check.column)
    if check.name == NOT_NULL:
        return c.isNull()
    if check.name == ACCEPTED_VALUES:
        allowed = [str(v) for v in (check.values or ())]
        return c.isNotNull() & ~c.cast("string").isin(allowed)
    if check.name == VALID_EMAIL:
        return c.isNotNull() & ~F.coalesce(email_ok(c.cast("string")), F.lit(False))
    return None


def describe(check: Check) -> str:
    """A readable statement of the rows that violate the check."""
    c = check.column
    if check.name == NOT_NULL:
        return f"{check.asset}.{c} IS NULL"
    if check.name == UNIQUE:
        return f"{check.asset}.{c} values held by two or more rows"
    if check.name == ACCEPTED_VALUES:
        listed = ", ".join(repr(str(v)) for v in (check.values or ()))
        return f"{check.asset}.{c} IS NOT NULL AND {c} NOT IN ({listed})"
    if check.name == VALID_EMAIL:
        return f"{check.asset}.{c} IS NOT NULL AND {c} does not match the email pattern"
    return f"unknown check {check.name!r}"


def row_check_counts(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """``(check_id, violations)`` for the per-row checks, in one aggregate."""
    exprs = [(ch.check_id, row_violation(ch)) for ch in checks]
    exprs = [(i, e) for i, e in exprs if e is not None]
    if not exprs:
        return df.sparkSession.createDataFrame([], "check_id BIGINT, violations BIGINT")
    counts = df.agg(*[F.count_if(e).alias(f"c{n}") for n, (_, e) in enumerate(exprs)])
    pairs = [F.struct(F.lit(i).cast("bigint").alias("check_id"),
                      F.col(f"c{n}").cast("bigint").alias("violations"))
             for n, (i, _) in enumerate(exprs)]
    return counts.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def repeated_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, violations)``: distinct non-NULL values held by two or more
    rows, for each column (0 included). Values compare exactly, as text."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name STRING, violations BIGINT")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(c).cast("string").alias("value")) for c in columns])
    long = df.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("value").isNotNull())
    repeated = (long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).groupBy("column_name")
                .agg(F.count(F.lit(1)).alias("violations")))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name STRING")
    return names.join(repeated, "column_name", "left").select(
        "column_name", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, violations)``: rows where each column is NULL, one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{n}") for n, c in enumerate(columns)])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{n}").cast("bigint").alias("violations"))
             for n, c in enumerate(columns)]
    return counts.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def run_checks(tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run every check; one result row per check with violations and passed.

    An unknown check name fails with -1 violations; a check naming a missing
    table or column raises ``ValueError`` before any job runs.
    """
    for ch in checks:
        if ch.asset not in tables:
            raise ValueError(f"check {ch.check_id}: unknown table {ch.asset!r}")
        if ch.column not in tables[ch.asset].columns:
            raise ValueError(f"check {ch.check_id}: unknown column {ch.asset}.{ch.column}")
    spark = next(iter(tables.values())).sparkSession
    parts: list[DataFrame] = []
    for asset in sorted({ch.asset for ch in checks}):
        mine = [ch for ch in checks if ch.asset == asset]
        df = tables[asset]
        row_checks = [ch for ch in mine if ch.name in (NOT_NULL, ACCEPTED_VALUES, VALID_EMAIL)]
        if row_checks:
            parts.append(row_check_counts(df, row_checks))
        unique = [ch for ch in mine if ch.name == UNIQUE]
        if unique:
            cols = sorted({ch.column for ch in unique})
            per_col = repeated_value_counts(df, cols)
            ids = spark.createDataFrame([(ch.check_id, ch.column) for ch in unique],
                                        "check_id BIGINT, column_name STRING")
            parts.append(ids.join(per_col, "column_name").select("check_id", "violations"))
    meta = spark.createDataFrame(
        [(ch.check_id, ch.asset, ch.column, ch.name) for ch in checks],
        "check_id BIGINT, asset STRING, column_name STRING, check_name STRING")
    if parts:
        counted = parts[0]
        for p in parts[1:]:
            counted = counted.unionByName(p)
        out = meta.join(counted, "check_id", "left")
    else:
        out = meta.withColumn("violations", F.lit(None).cast("bigint"))
    violations = F.when(F.col("check_name").isin(*KNOWN_CHECKS), F.col("violations")).otherwise(
        F.lit(-1)).cast("bigint")
    return out.select("check_id", "asset", "column_name", "check_name",
                      violations.alias("violations"), (violations == 0).alias("passed"))


def summarize(results: DataFrame) -> DataFrame:
    """One row: checks, passed, failed and status (1 when any check failed)."""
    return results.agg(
        F.count(F.lit(1)).cast("bigint").alias("checks"),
        F.count_if(F.col("passed")).cast("bigint").alias("passed"),
        F.count_if(~F.col("passed")).cast("bigint").alias("failed"),
    ).withColumn("status", F.when(F.col("failed") > 0, 1).otherwise(0).cast("int"))
