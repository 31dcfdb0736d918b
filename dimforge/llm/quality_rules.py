"""Quality rules that reject documents whose make-up departs from their language.

Every document is described by two histograms: the share of its characters in
each character class, and the share of its words that are each of its
language's commonest function words. Both are compared with the average
histogram of that language over the whole corpus by the Jensen-Shannon distance
(0: alike, 1: nothing in common). Menus, tables, shouted text and symbol soup lie
far from running prose. A short text's histogram is mostly noise, so each
comparison applies from a minimum length on.

Simple counts (words, repeated lines, repeated five-word windows) come with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.staging import stage
from dimforge.llm.words import SPACE, WORD, bind, count_matching, total, words
from dimforge.sources.tables import read_table

#: The commonest function words of each language that has a word reference.
FUNCTION_WORDS = {
    "en": "the of and to in a is that it for was on as with be by".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par".split(),
    "es": "de la que el en y a los se del las un por con no una".split(),
}
OTHER_LANGUAGE = "other"
#: Character classes, as the inside of a regular-expression class: capitals, digits, punctuation, other ASCII marks.
#: Gaps between words form one more, and so do all other characters, which are mostly lower-case letters.
CHARACTER_CLASSES = (r"\p{Lu}", r"\p{Nd}", r".,;:!?'\"()\-", r"#*$%&|<>@=+/\\_~^{}\[\]`")
CLASSES = len(CHARACTER_CLASSES) + 2
SYMBOLS = r"#*$%&|<>"
WINDOW = 5
MILLION = 1_000_000

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_CHARACTERS_COMPARED = 300
MIN_WORDS_COMPARED = 100
#: A language with fewer long enough texts has no reference, so that none consists mostly of the text compared with it.
MIN_REFERENCE_TEXTS = 10
MAX_CLASS_DISTANCE = 0.22
MAX_WORD_DISTANCE = 0.25


def repeated_window_words(tokens: Column, width: int = WINDOW) -> Column:
    """How many words lie in a window of ``width`` words that occurs at least twice in the text."""

    def covered(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))

        def starts(s: Column) -> Column:
            twice = F.filter(s, lambda x, j: (F.get(s, j + 1)["k"] == x["k"])
                             | ((j > 0) & (F.get(s, j - 1)["k"] == x["k"])))
            return F.sort_array(F.transform(twice, lambda x: x["i"]))

        return bind(bind(placed, starts), lambda p: total(F.transform(
            p, lambda start, j: F.least(F.lit(width), F.coalesce(F.get(p, j + 1) - start, F.lit(width))))))

    def joined(a: Column, b: Column, shift: int) -> Column:
        """A hash of each element of ``a`` with the element of ``b`` that stands ``shift`` places later."""
        later = F.slice(b, shift + 1, F.greatest(F.size(b) - shift, F.lit(0)))
        return bind(later, lambda y: F.zip_with(F.slice(a, 1, F.size(y)), y, lambda p, q: F.xxhash64(p, q)))

    def windows(one: Column) -> Column:
        # Hashes of 1, 2, 4, ... words from each place on are joined to those of ``width`` words.
        def grow(keys: Column, k: int) -> Column:
            if k == width:
                return keys
            if 2 * k <= width:
                return bind(joined(keys, keys, k), lambda x: grow(x, 2 * k))
            return bind(joined(keys, one, k), lambda x: grow(x, k + 1))
        return grow(one, 1)

    keys = bind(F.transform(tokens, lambda w: F.xxhash64(w)), windows)
    return bind(keys, lambda k: F.when(F.size(F.array_distinct(k)) < F.size(k), covered(k)).otherwise(F.lit(0).cast("long")))


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    return bind(F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD)),
                lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms given as arrays of shares of equal length."""
    part = lambda a, m: F.when(a > 0, a * F.log2(a / m)).otherwise(F.lit(0.0))
    terms = F.zip_with(p, q, lambda a, b: part(a, (a + b) / 2) + part(b, (a + b) / 2))
    return F.sqrt(F.greatest(F.lit(0.0), total(terms, "double") / 2))


def _shares(counts: Column) -> Column:
    return bind(counts, lambda c: bind(total(c), lambda n: F.transform(c, lambda x: x / F.greatest(n, F.lit(1)))))


def _class_shares(text: Column, tokens: Column) -> Column:
    counts = F.array(F.size(tokens).cast("long"), *(count_matching(text, c) for c in CHARACTER_CLASSES))
    return _shares(bind(counts, lambda c: F.concat(c, F.array(F.length(text) - total(c)))))


def _word_shares(tokens: Column, language: Column) -> Column:
    lists = F.create_map(*(F.lit(x) for k, v in FUNCTION_WORDS.items() for x in (k, v)))
    common = sorted({x for v in FUNCTION_WORDS.values() for w in v for x in (w, w.capitalize(), w.upper())})
    found = F.transform(F.filter(tokens, lambda w: w.isin(common)), lambda w: F.lower(w))
    empty = F.array().cast("array<string>")

    def counts(args: Column) -> Column:
        each = F.transform(args["list"], lambda w: F.size(F.filter(args["found"], lambda x: x == w)).cast("long"))
        return bind(each, lambda c: F.concat(c, F.array(args["n"] - total(c))))

    return _shares(bind(F.struct(F.coalesce(F.try_element_at(lists, language), empty).alias("list"), found.alias("found"),
                                 F.size(tokens).cast("long").alias("n")), counts))


def describe(docs: DataFrame, text: str, lang: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row as ``row``, its reference language, and its measures as ``m``."""
    rows = docs.select(F.struct(*keep).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.coalesce(F.col(lang), F.lit(OTHER_LANGUAGE)).alias("language"))
    t, w = F.col("text"), F.col("words")
    return rows.withColumn("words", words(t)).select("row", "language", F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.regexp_replace(t, SPACE, "")).cast("long").alias("word_chars"),
        F.length(t).alias("n_chars"), count_matching(t, SYMBOLS).alias("n_symbols"),
        repeated_lines(t).alias("n_dup_lines"), repeated_window_words(w).alias("n_repeat_words"),
        _class_shares(t, w).alias("class_shares"), _word_shares(w, F.col("language")).alias("word_shares")).alias("m"))


def language_references(described: DataFrame) -> DataFrame:
    """The average histograms of each language over all documents that pass the base rules and are long enough.

    Character classes count from a number of characters on, as some languages hardly part their
    words by spaces. One row for each language; a histogram is NULL if too few texts make it up. Shares are
    summed as whole millionths, which makes the averages independent of the order of the rows.
    """
    means = {}
    for name, bins, long in (("class_shares", CLASSES, F.col("m.n_chars") >= MIN_CHARACTERS_COMPARED),
                             ("word_shares", 1 + max(map(len, FUNCTION_WORDS.values())), F.col("m.n_words") >= MIN_WORDS_COMPARED)):
        sums = F.array(*(F.sum(F.when(long, F.round(F.get(f"m.{name}", F.lit(i)) * MILLION).cast("long"))) for i in range(bins)))
        means[name] = F.when(F.count_if(long) >= MIN_REFERENCE_TEXTS, _shares(F.filter(sums, lambda x: x.isNotNull())))
    return described.where(~_base_failed()).groupBy("language").agg(
        *(v.alias(f"reference_{k}") for k, v in means.items())).where("reference_class_shares is not null or reference_word_shares is not null")


def _base_failed() -> Column:
    return (F.col("m.n_words") < MIN_WORDS) | (
        100 * F.col("m.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("m.n_words"))


def assess_quality(docs: DataFrame, text: str = "text", lang: str = "lang", out: str = "quality",
                   keep: list[str] | None = None, max_class_distance: float = MAX_CLASS_DISTANCE,
                   max_word_distance: float = MAX_WORD_DISTANCE) -> DataFrame:
    """Every row of ``docs`` with a struct column ``out`` of its counts, distances and verdict.

    ``out.kept`` is false if ``out.base_failed`` (too few words, or too many of them
    in repeated windows) or if a distance exceeds its limit. A NULL or empty text has
    no words and fails. Languages without a list of
    function words are compared by character classes only, and so are texts of no language,
    with each other. Where too few documents can serve as a reference, and for texts below the minimum lengths, distances are NULL and
    reject nothing. Repeated rows get equal results. ``keep`` names the input
    columns to return (default: all); one named ``out`` is replaced. The measures are
    stored once with these columns, so texts are read and measured a single time.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != out]
    described = stage(describe(docs, text, lang, keep), "quality-measures")
    m = F.col("m")
    near = described.join(F.broadcast(language_references(described)), "language", "left").withColumns({
        "class_distance": F.when(m["n_chars"] >= MIN_CHARACTERS_COMPARED, jensen_shannon(
            m["class_shares"], F.col("reference_class_shares"))),
        "word_distance": F.when(m["n_words"] >= MIN_WORDS_COMPARED, jensen_shannon(
            m["word_shares"], F.col("reference_word_shares")))})
    far = F.coalesce(F.col("class_distance") > max_class_distance, F.lit(False)) | F.coalesce(
        F.col("word_distance") > max_word_distance, F.lit(False))
    counts = (m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    return near.select(*(F.col("row")[c].alias(c) for c in keep), F.struct(
        *counts, "class_distance", "word_distance", _base_failed().alias("base_failed"),
        (~_base_failed() & ~far).alias("kept")).alias(out))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances from the language's average and the verdict for every document."""
    judged = assess_quality(read_table(spark, folder, "documents").select("doc_id", "text", "lang"), keep=["doc_id"])
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
             "class_distance", "word_distance")
    return judged.select("doc_id", *(F.col("quality")[n].alias(n) for n in names))
