"""Merging a source into a target table by key, as a pure function.

Parquet has no MERGE statement, so a merge is one full outer equi-join of the
stored target with the new source, followed by a per-row choice of side. Both
sides hold one row per key, so the join is skew-free; Spark plans it as a
sort-merge join (a full outer join cannot broadcast either side).

The same function covers the load strategies:

* upsert: ``update`` lists the columns to overwrite and ``compare`` is None, so
  matched rows always take the source values;
* conditional merge: ``compare`` lists the tracked columns, and matched rows
  take the source values of ``update`` only when a tracked column differs;
* insert-ignore: ``update`` is empty, so matched rows keep the target row.

Source-only keys are inserted whole; target-only keys are kept unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.compare import differs
from dimforge.functions.keys import required

INSERTED, UPDATED, UNCHANGED, RETAINED = "inserted", "updated", "unchanged", "retained"
ACTIONS = (INSERTED, UPDATED, UNCHANGED, RETAINED)


DIGEST = "^[0-9a-f]{32}$"


def packed(text: Column) -> Column:
    """Text as bytes for a shuffle: hexadecimal digests take half their length; other text gets a prefix
    that makes it longer than any digest, so that different texts stay different."""
    return F.when(text.rlike(DIGEST) & (F.length(text) == 32), F.unhex(text)).otherwise(
        F.concat(F.lit(bytes(17)), text.cast("binary")))


def unpacked(data: Column) -> Column:
    """The text that :func:`packed` turned into ``data``."""
    return F.when(F.length(data) == 16, F.lower(F.hex(data))).otherwise(F.substring(data, 18, 2**31 - 1).cast("string"))


def merge(target: DataFrame, source: DataFrame, key: str, update: Sequence[str],
          compare: Sequence[str] | None = None, action_col: str | None = None,
          digests: Sequence[str] = ()) -> DataFrame:
    """Merge ``source`` into ``target`` on ``key``; columns follow the target's order.

    The text columns ``digests`` mostly hold hexadecimal digests and are shuffled in half their length.

    A NULL key in the source fails the query. When ``action_col`` is given, each
    output row is labelled inserted, updated, unchanged or retained.
    """
    columns = target.columns
    source = source.withColumn(key, required(F.col(key), f"merge source has a NULL {key}"))
    target, source = (df.withColumns({c: packed(F.col(c)) for c in digests}) for df in (target, source))
    t = target.select(*[F.col(c).alias(f"t_{c}") if c != key else F.col(c) for c in columns],
                      F.lit(True).alias("_in_t"))
    s = source.select(
        *[F.col(c).alias(f"s_{c}") if c != key else F.col(c) for c in columns],
        F.lit(True).alias("_in_s"),
    )
    j = t.join(s, [key], "full")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    if compare is None:
        changed: Column = F.lit(True)
    else:
        changed = F.lit(False)
        for c in compare:
            changed = changed | differs(F.col(f"t_{c}"), F.col(f"s_{c}"))
    take_update = in_s & (~in_t | changed)

    out = []
    for c in columns:
        if c == key:
            out.append(F.col(key))
        elif c in update:
            out.append(F.when(take_update, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
        else:
            out.append(F.when(in_t, F.col(f"t_{c}")).otherwise(F.col(f"s_{c}")).alias(c))
    if action_col:
        # A matched row is updated when the merge takes the source's values and
        # at least one of them differs from the stored one.
        would_change = F.lit(False)
        for c in update:
            would_change = would_change | differs(F.col(f"t_{c}"), F.col(f"s_{c}"))
        would_change = take_update & would_change
        out.append(
            F.when(~in_t, F.lit(INSERTED))
            .when(~in_s, F.lit(RETAINED))
            .when(would_change, F.lit(UPDATED))
            .otherwise(F.lit(UNCHANGED))
            .alias(action_col)
        )
    merged = j.select(*out)
    return merged.withColumns({c: unpacked(F.col(c)) for c in digests})
