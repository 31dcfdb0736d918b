"""What differs between two states of one table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions.compare import changed_columns, differs

INSERTED, UPDATED, REMOVED = "inserted", "updated", "removed"


def row_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """``key``, ``change`` and ``changed_columns`` for every key that isn't the same in both tables.

    ``changed_columns`` names the differing columns of an updated row in the order of ``before``. NULL
    equals NULL. Both tables have the same columns, and no key twice.
    """
    b, a = before.withColumn("_in", F.lit(True)).alias("b"), after.withColumn("_in", F.lit(True)).alias("a")
    changed = changed_columns([c for c in before.columns if c != key], "b", "a")
    change = F.when(F.col("b._in").isNull(), INSERTED).when(F.col("a._in").isNull(), REMOVED).when(changed.isNotNull(), UPDATED)
    return b.join(a, F.col(f"b.{key}") == F.col(f"a.{key}"), "full").select(
        F.coalesce(f"b.{key}", f"a.{key}").alias(key), change.alias("change"),
        F.when(change == UPDATED, changed).alias("changed_columns")).where("change is not null")


def value_differences(stored: DataFrame, source: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``key``, ``column_name``, ``stored_value`` and ``source_value`` (as text) for each of ``columns`` that differs between matched rows."""
    s, n = stored.select(key, *columns).alias("s"), source.select(key, *columns).alias("n")
    found = F.array_compact(F.array(*(
        F.when(differs(F.col(f"s.{c}"), F.col(f"n.{c}")), F.struct(
            F.lit(c).alias("column_name"), F.col(f"s.{c}").cast("string").alias("stored_value"),
            F.col(f"n.{c}").cast("string").alias("source_value"))) for c in columns)))
    return s.join(n, key).select(key, F.explode(found).alias("found")).select(key, "found.*")
