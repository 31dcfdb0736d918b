"""Null-safe comparisons of tracked attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def differs(a: Column, b: Column) -> Column:
    """True when the values differ, treating NULL as an ordinary value. Never NULL."""
    return ~a.eqNullSafe(b)


def changed_columns(names: Sequence[str], left: str, right: str) -> Column:
    """Comma-joined names of the columns whose values differ between two aliases.

    Names keep the given order; the result is NULL when nothing differs.
    """
    parts = [
        F.when(differs(F.col(f"{left}.{n}"), F.col(f"{right}.{n}")), F.lit(n)) for n in names
    ]
    return F.nullif(F.concat_ws(",", *parts), F.lit(""))


def any_differs(names: Sequence[str], left: str, right: str) -> Column:
    """True when any named column differs between two aliases."""
    out = F.lit(False)
    for n in names:
        out = out | differs(F.col(f"{left}.{n}"), F.col(f"{right}.{n}"))
    return out
