"""Table-level cleaning and validation: one narrow projection, no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.text import clean


def clean_columns(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep`` unchanged and every column of ``columns`` cleaned.

    Cleaning strips outer whitespace and turns '' into NULL.
    """
    return df.select(*[F.col(k) for k in keep], *[clean(c).alias(c) for c in columns])


def reason_list(rules: Sequence[tuple[str, Column]]) -> Column:
    """Comma-joined labels of the failing rules, in the given order; NULL if none fails.

    Each rule is ``(label, failed)`` where ``failed`` is a never-NULL boolean.
    """
    return F.nullif(
        F.concat_ws(",", *[F.when(failed, F.lit(label)) for label, failed in rules]),
        F.lit(""),
    )


def split_by_reason(tagged: DataFrame, reason: str) -> tuple[DataFrame, DataFrame]:
    """Two disjoint sides of one tagged frame: accepted (no reason, column dropped)
    and rejected (reason kept). Together they hold every input row once."""
    accepted = tagged.where(F.col(reason).isNull()).drop(reason)
    rejected = tagged.where(F.col(reason).isNotNull())
    return accepted, rejected
