"""Removing lines that a site repeats on many of its pages.

Menus, headers, footers and notices stand on many of one site's pages, if only on those
of one section or language, while a sentence that several sites quote does not. For every site and line, the pages
that hold the line are counted and divided by the site's pages. Near-duplicates
count as one page: what they share is their text, not boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.near_duplicates import group_duplicates
from dimforge.llm.staging import stage
from dimforge.llm.words import WORD
from dimforge.sources.tables import read_table

MAX_SHARE = 0.01
MIN_PAGES = 5
#: Pages that share this much of their five-word shingles are near-duplicates.
SIMILAR_PERCENT = 80


def _key(line: Column) -> Column:
    """Lines are told apart by a hash; lines without a word have none and always stay."""
    return F.when(line.rlike(WORD), F.xxhash64(line))


def site_boilerplate(docs: DataFrame, text: str = "text", site: str = "source", max_share: float = MAX_SHARE,
                     min_pages: int = MIN_PAGES, id: str = "doc_id") -> DataFrame:
    """``site`` and ``lines``, the hashes of its lines found on more than ``max_share`` of its pages and on ``min_pages`` at least.

    A page counts once for a line, however often it repeats it. The copies and near-duplicates
    of a page on one site count as one page with the lines of all, both for a line and for the
    site, so that a much-copied page isn't taken for boilerplate. Rows without an ``id`` are
    grouped with exact copies only.
    The list of a site holds at most the mean number of lines of its pages divided by ``max_share``,
    whatever the number of pages.
    """
    groups = group_duplicates(docs.select(id, text), id, text, SIMILAR_PERCENT).where((F.col("n_shingles") > 0) & F.col(id).isNotNull())
    lines = F.array_distinct(F.transform(F.split(F.col(text), "\n", -1), _key))
    rows = docs.select(F.col(id).alias("id"), F.col(site).alias("site"), F.xxhash64(text).alias("copy"), lines.alias("lines"))
    grouped = rows.join(groups.groupBy(F.col(id).alias("id")).agg(F.min("component_id").alias("group")), "id", "left")
    pages = stage(grouped.select("site", F.coalesce("group", "copy").alias("page"), "lines"), "boilerplate-pages")
    found = pages.select("site", "page", F.explode("lines").alias("line")).where("line is not null").distinct()
    counted = found.groupBy("site", "line").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= min_pages)
    sites = pages.select("site", "page").distinct().groupBy("site").agg(F.count(F.lit(1)).alias("site_pages"))
    often = counted.alias("c").join(sites.alias("s"), F.col("c.site").eqNullSafe(F.col("s.site"))).where(
        F.col("pages") > F.col("site_pages") * max_share)
    return often.groupBy("c.site").agg(F.sort_array(F.collect_list("line")).alias("lines"))


def remove_boilerplate(docs: DataFrame, text: str = "text", site: str = "source", out: str = "boilerplate",
                       max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES, id: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` with its site's boilerplate lines taken out of ``text``.

    The struct column ``out`` holds ``n_lines`` and ``n_dropped``. NULL texts stay
    NULL with no lines; pages without a site form a site of their own. A page may lose all its lines and is then an empty
    text. An input column named ``out`` is replaced, all others are kept.
    """
    listed = stage(site_boilerplate(docs, text, site, max_share, min_pages, id), "boilerplate-lines")
    rows = docs.select(F.struct("*").alias("row"), F.split(F.col(text), "\n", -1).alias("parts"), F.col(site).alias("site"))
    joined = rows.alias("r").join(listed.alias("l"), F.col("r.site").eqNullSafe(F.col("l.site")), "left")
    stays = F.filter("parts", lambda line: ~F.coalesce(F.array_contains("lines", _key(line)), F.lit(False)))
    cleaned = joined.select("row", "parts", F.when(F.col("lines").isNull(), F.col("parts")).otherwise(stays).alias("left"))
    n = lambda c: F.greatest(F.coalesce(F.size(c), F.lit(0)), F.lit(0)).cast("long")
    return cleaned.select(
        *(F.array_join("left", "\n").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c != out),
        F.struct(n("parts").alias("n_lines"), (n("parts") - n("left")).alias("n_dropped")).alias(out))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that its source repeats, and how many were dropped."""
    cleaned = remove_boilerplate(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return cleaned.select("doc_id", "source", "boilerplate.n_lines", "boilerplate.n_dropped", "text")
