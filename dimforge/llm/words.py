"""Column expressions on the words and lines of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of anything but a space, tab, line feed, vertical tab, form feed or carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def count_matching(text: Column, characters: str) -> Column:
    """How many characters of the text are in a regular-expression class such as ``0-9``."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often a lambda in ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def total(numbers: Column, kind: str = "long") -> Column:
    return F.aggregate(numbers, F.lit(0).cast(kind), lambda acc, x: acc + x.cast(kind))
