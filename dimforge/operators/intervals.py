"""Validity intervals: deriving them, auditing them and joining points to them."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_start(df: DataFrame, partition: Sequence[str], start: str, tiebreak: Sequence[str] = (),
               name: str = "valid_to") -> DataFrame:
    """Add ``name`` = the next row's ``start`` within ``partition`` (NULL for the last).

    Rows are ordered by ``start`` then ``tiebreak``. Callers reduce the input to
    one row per partition key and start first, which bounds each window
    partition by the number of distinct start values, not by raw row counts.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(start).asc_nulls_last(),
                                               *[F.col(t).asc_nulls_last() for t in tiebreak])
    return df.withColumn(name, F.lead(start).over(w))


def next_later_start(df: DataFrame, partition: str, start: str, name: str = "valid_to") -> DataFrame:
    """Add ``name`` = the least ``start`` greater than this row's, within ``partition``.

    Unlike :func:`next_start`, rows sharing a start value get the same result,
    and a row with a NULL start gets NULL and is never a successor. Computed as
    the minimum over the greater values, read in descending order, so that the
    frame only grows from row to row.
    """
    tmp = "_start_days"
    out = df.withColumn(tmp, F.unix_date(F.col(start)))
    w = (Window.partitionBy(partition).orderBy(F.col(tmp).desc_nulls_last())
         .rangeBetween(Window.unboundedPreceding, -1))
    nxt = F.min(F.col(tmp)).over(w)
    return (out.withColumn(name, F.when(F.col(tmp).isNotNull(), F.date_from_unix_date(nxt)))
            .drop(tmp))


def valid_on(day: Column, start: str = "valid_from", end: str = "valid_to",
             open_end: Column | None = None, inclusive_end: bool = False) -> Column:
    """Predicate: the version is valid on ``day``.

    Half-open ``[start, end)`` by default; ``inclusive_end`` gives
    ``start <= day <= end``. An open version (NULL end) ends at ``open_end``
    when given, else never.
    """
    s, e = F.col(start), F.col(end)
    if open_end is not None:
        e = F.coalesce(e, open_end)
    starts = s <= day
    if inclusive_end:
        ends = day <= e if open_end is not None else (e.isNull() | (day <= e))
    else:
        ends = day < e if open_end is not None else (e.isNull() | (day < e))
    return starts & ends


# --- exact range join --------------------------------------------------------
#
# Each interval [a, b) of day numbers is covered by at most two aligned blocks
# per level (block (l, j) covers days [j*2^l, (j+1)*2^l)), the canonical
# segment-tree decomposition. A point d lies in exactly one block per level,
# (l, d >> l). Joining on (key, level, block) therefore pairs each point only
# with the intervals that contain it: no candidate is filtered away afterwards,
# so a key with many points and many intervals emits no pairs beyond the true
# matches. Each interval becomes at most 2*levels rows and each point levels+1.

def _levels_for(span: int) -> int:
    levels = 0
    while (1 << levels) < span + 2:
        levels += 1
    return levels


def interval_blocks(start_day: Column, end_day: Column, levels: int) -> Column:
    """Array of ``struct(level, block)`` covering ``[start_day, end_day)`` exactly,
    with NULL entries where a level needs no block (drop them after exploding).

    Written out per level with literal shifts, so it compiles with the rest of
    the stage instead of running as an interpreted lambda. Days must be >= 0.
    """
    a, b = start_day.cast("long"), end_day.cast("long")
    blocks = []
    for lvl in range(levels + 1):
        lo = F.shiftright(a + F.lit((1 << lvl) - 1), lvl)   # ceil(a / 2^l)
        hi = F.shiftright(b, lvl)                           # floor(b / 2^l)
        some = lo < hi
        blocks.append(F.when(some & (lo.bitwiseAND(F.lit(1)) == 1),
                             F.struct(F.lit(lvl).alias("level"), lo.alias("block"))))
        blocks.append(F.when(some & (hi.bitwiseAND(F.lit(1)) == 1),
                             F.struct(F.lit(lvl).alias("level"), (hi - 1).alias("block"))))
    return F.array(*blocks)


def point_blocks(day: Column, levels: int) -> Column:
    """Array of ``struct(level, block)``: the one block per level holding ``day``."""
    d = day.cast("long")
    return F.array(*[F.struct(F.lit(lvl).alias("level"), F.shiftright(d, lvl).alias("block"))
                     for lvl in range(levels + 1)])


def interval_join(points: DataFrame, intervals: DataFrame, key: str, point_day: str,
                  start: str, end: str, origin: str, horizon: str,
                  first_by: str | None = None) -> DataFrame:
    """Pair each point with every interval of the same key that contains it.

    ``points`` has ``key`` and the DATE ``point_day``; ``intervals`` has ``key``,
    DATE ``start`` and nullable DATE ``end`` (NULL = open), half-open.
    ``origin`` and ``horizon`` are ISO dates bounding every interval date; an
    open end is treated as ``horizon`` + 1 day. Points outside the bounds are
    clamped: before ``origin`` no interval holds them, and after ``horizon`` only
    open intervals do, exactly as on ``horizon`` itself (every closed interval
    ends by then), so such points are joined as if on ``horizon``. The result
    holds all point columns and all interval columns (which must not clash).

    With ``first_by``, a column of ``intervals``, each point (a distinct row) that
    some interval contains comes once, with the least ``first_by`` of these intervals.
    Only the least value of each block takes part in the join, so a point meets
    one row per level at most, however many intervals overlap.

    The joins always shuffle both sides: points multiply by level, which Spark's estimate
    leaves out, so it would send a side that is many times too large to every task.
    """
    base = F.to_date(F.lit(origin))
    span = (_dt.date.fromisoformat(horizon) - _dt.date.fromisoformat(origin)).days + 2
    levels = _levels_for(span)
    open_end = F.date_add(F.to_date(F.lit(horizon)), 1)

    iv = intervals.withColumn("_a", F.datediff(F.col(start), base)).withColumn(
        "_b", F.datediff(F.coalesce(F.col(end), open_end), base))
    iv = iv.where(F.col("_a") < F.col("_b"))
    iv = iv.select("*", F.explode(interval_blocks(F.col("_a"), F.col("_b"), levels)).alias("_blk"))
    iv = iv.where(F.col("_blk").isNotNull())
    iv = iv.select(*intervals.columns, F.col("_blk.level").alias("_lvl"),
                   F.col("_blk.block").alias("_blk"))

    # Points before origin match nothing; a point after horizon lies in exactly
    # the intervals holding horizon itself (only open ones reach past it).
    horizon_day = span - 2
    pt = points.withColumn("_d", F.least(F.datediff(F.col(point_day), base), F.lit(horizon_day)))
    pt = pt.where(F.col("_d") >= 0)
    pt = pt.select("*", F.explode(point_blocks(F.col("_d"), levels)).alias("_blk"))
    pt = pt.select(*points.columns, F.col("_blk.level").alias("_lvl"),
                   F.col("_blk.block").alias("_blk"))

    block = [key, "_lvl", "_blk"]
    if first_by is None:
        return pt.hint("merge").join(iv.hint("merge"), block, "inner").drop("_lvl", "_blk")
    firsts = iv.groupBy(*block).agg(F.min(first_by).alias(first_by))
    return pt.hint("merge").join(firsts.hint("merge"), block).groupBy(*points.columns).agg(F.min(first_by).alias(first_by))
