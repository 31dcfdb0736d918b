"""Mixing document sources to target weights by weighted fair queueing.

Each source's documents are put in a random but repeatable order, and the whole
queue may be served more than once. A document's virtual finish time is the
number of words its source has queued up to and including it, divided by the
source's target. Serving documents by finish time, whatever their source, keeps
all sources in proportion at every moment; the mix ends when the total budget is
spent.

Neither the order within a source nor the global order passes through one task.
Documents are cut into ranges of about ``ROWS_PER_RANGE`` rows; totals of the
ranges, a small table, tell where each range starts, and exact running totals
are needed within ranges only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.llm.staging import stage
from dimforge.llm.words import words
from dimforge.sources.tables import read_table

WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_TIMES = 2
ROWS_PER_RANGE = 50_000
SEED = 17


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE,
                   max_times: int = MAX_TIMES) -> DataFrame:
    """Target words of every source, from ``sizes`` (``source``, ``source_size``).

    Sources in code-point order, NULL last, take the weights in turn and share
    ``budget_share`` times all words by weight. No target exceeds ``max_times`` the
    source's size; what a source cannot take is shared by the others. With sources
    sorted by size per weight, those capped come first, and the level that the
    others reach is the greatest of the levels computed as if the cap ended there.
    This reads one row for each source.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), rank % len(weights)).cast("double")
    cap = F.col("source_size") * F.lit(float(max_times))
    capped = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(capped.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    # The weight left is the whole minus that of the rows before, which needs no frame that ends at the last row.
    left = F.sum("weight").over(Window.partitionBy()) - F.coalesce(
        F.sum("weight").over(capped.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    budget = F.sum("source_size").over(Window.partitionBy()) * F.lit(budget_share)
    levels = sizes.withColumn("weight", weight).withColumn("cap", cap).withColumn("level", (budget - before) / left)
    level = F.max("level").over(Window.partitionBy())
    return levels.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def _range_starts(rows: DataFrame, group: list[str], rng: str, size: str) -> DataFrame:
    """Words queued before each range of a group."""
    totals = rows.groupBy(*group, rng).agg(F.sum(size).alias("range_size"))
    order = Window.partitionBy(*group).orderBy(rng).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return totals.withColumn("before", F.sum("range_size").over(order) - F.col("range_size"))


def _same_source(a: str, b: str) -> Column:
    return F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", out: str = "mix",
                weights: tuple[int, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE, max_times: int = MAX_TIMES,
                seed: int = SEED) -> DataFrame:
    """Every row of ``docs`` with a struct column ``out`` that says how often the mix takes it.

    ``out`` holds ``size`` (words of the text, 0 for NULL), ``source_size``,
    ``target`` (words wanted of the source) and ``times`` (0 to ``max_times``).
    Documents are taken whole, so a source's words differ from its target by about one
    document. Reruns agree: the order follows a hash of ``key``, the text and ``seed``.
    Rows equal in both are taken equally often. Texts without words are not
    taken. A NULL source is a source of its own. An input column named ``out`` is
    replaced, all others are kept.
    """
    place = F.xxhash64(F.lit(seed), F.col(f"row.{key}").cast("string"), F.col(f"row.{text}"))
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", F.col(f"row.{source}").alias("source"), F.size(words(F.col(f"row.{text}"))).cast("long").alias("size"),
        place.alias("place"))
    queue = stage(rows.select("source", "size", "place"), "mix-queue")
    sizes = queue.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    targets = stage(source_targets(sizes, weights, budget_share, max_times).alias("t").join(
        sizes.alias("s"), _same_source("t", "s")).select("t.*", "s.source_rows"), "mix-targets")

    # Finish times: hashes are spread evenly, so equal slices of their range hold about equally many documents.
    slices = F.ceil(F.col("source_rows") / ROWS_PER_RANGE)
    ranged = queue.where("size > 0").alias("q").join(targets.alias("t"), _same_source("q", "t")).select(
        "q.*", "source_size", "target", F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * slices).alias("slice"))
    starts = _range_starts(ranged, ["source"], "slice", "size")
    within = Window.partitionBy("q.source", "q.slice").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    queued = ranged.alias("q").join(starts.alias("s"), _same_source("q", "s") & (F.col("q.slice") == F.col("s.slice"))).select(
        "q.*", (F.col("before") + F.sum("size").over(within)).alias("queued"))
    served = stage(queued.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(max_times - 1)))).select(
        "source", "place", "turn", "size",
        ((F.col("turn") * F.col("source_size") + F.col("queued")) / F.col("target")).alias("finish")), "mix-served")

    # The budget ends within one range of finish times; only that range is sorted.
    totals = served.agg(F.count(F.lit(1)).alias("n")).crossJoin(targets.agg(F.sum("target").alias("budget")))
    spread = served.crossJoin(F.broadcast(totals)).withColumn(
        "slice", F.floor(F.col("finish") * F.ceil(F.col("n") / ROWS_PER_RANGE)))
    budget = F.col("budget") * (1 + 1e-12)
    last = _range_starts(spread, [], "slice", "size").crossJoin(F.broadcast(totals)).where(
        F.col("before") <= budget).agg(F.max_by(F.struct("slice", "before"), "slice").alias("last"))
    spent = F.col("last.before") + F.sum("size").over(Window.orderBy("finish"))
    end = spread.crossJoin(F.broadcast(last)).where(F.col("slice") == F.col("last.slice")).withColumn("spent", spent).agg(
        F.min(F.when(F.col("spent") > budget, F.col("finish"))).alias("end"))
    taken = served.crossJoin(F.broadcast(end)).where(F.col("end").isNull() | (F.col("finish") < F.col("end")))
    # Each source's queue is taken up to one place a turn, so two numbers a source tell what becomes of any document.
    cuts = taken.groupBy("source").agg(F.array(*(
        F.max(F.when(F.col("turn") == i, F.col("place"))) for i in range(max_times))).alias("cuts"))
    plan = stage(targets.alias("t").join(cuts.alias("c"), _same_source("t", "c"), "left").select(
        "t.source", "source_size", "target", "cuts"), "mix-plan")
    times = F.when(F.col("size") > 0, F.size(F.filter("cuts", lambda cut: cut >= F.col("place")))).otherwise(F.lit(0))
    return rows.alias("r").join(plan.alias("p"), _same_source("r", "p"), "left").select(
        *(F.col("row")[c].alias(c) for c in docs.columns if c != out),
        F.struct("size", "source_size", "target", F.greatest(times, F.lit(0)).alias("times")).alias(out))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its source's size and target and the words that the mix takes of it."""
    mixed = mix_sources(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    mix = F.col("mix")
    return mixed.select("doc_id", mix["size"].alias("size"), mix["source_size"].alias("source_size"),
                        mix["target"].alias("target"), (mix["size"] * mix["times"]).alias("taken"))
