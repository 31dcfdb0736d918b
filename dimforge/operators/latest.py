"""Top row per key as an aggregate, so hot keys are combined before the shuffle.

``max(struct(order..., values...))`` keeps the row with the greatest ordering
tuple. Spark plans it as a partial aggregate on each map task followed by a
final one after a single exchange, so a key holding a third of all rows sends
at most one row per map task across the network, unlike a window over the raw
rows, which would sort every row of that key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, Column]],
    values: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """One row per key group: ``values`` of the row with the greatest ``order`` tuple.

    ``order`` is a list of ``(name, expression)`` compared left to right; NULL
    sorts lowest in Spark's struct ordering, so wrap an expression in a
    presence flag to push rows without a value last. The last order field
    should be unique so the winner is deterministic. NULL keys form one group.
    When ``count_as`` is given, the group's row count is added under that name.
    """
    best = F.max(F.struct(*[e.alias(n) for n, e in order], *[F.col(v) for v in values]))
    aggs = [best.alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    extra = [count_as] if count_as else []
    return out.select(
        *keys,
        *[F.col(f"_best.{n}").alias(f"_order_{n}") for n, _ in order],
        *[F.col(f"_best.{v}").alias(v) for v in values],
        *extra,
    )
