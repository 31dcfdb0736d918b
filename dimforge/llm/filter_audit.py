"""What each of five text filters removes, in every order in which they can be applied.

All words get numbers from one dictionary, and the documents form a sparse matrix of word
counts, stored as shards of compressed rows. A row's sum is a document's length and its number
of entries the number of distinct words, which decide the first two filters:

- A: the text has under 200 words;
- B: under half of its words are distinct;
- C: over 3% of its characters are capitals;
- D: it holds a character of ``#$%&*|``;
- E: a document with a smaller id has the same text.

A shard numbers its own words first, so that a word reaches the dictionary once for each shard
that has it, however frequent it is. The dictionary knows words by 64-bit hashes. Identical
texts meet as digests that are combined on every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.batches import as_bytes, in_pieces
from dimforge.llm.staging import stage
from dimforge.sources.tables import read_table

FILTERS = "ABCDE"
LEAST_WORDS = 200
DISTINCT_PERCENT = 50
CAPITALS_PERCENT = 3
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MARKUP = b"#$%&*|"
SHARD_BYTES = 32 << 20

FILTER_AUDIT_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents
), counted AS (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           doc_id > min(doc_id) OVER (PARTITION BY text) AS repeated
    FROM texts
), failing AS (
    SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
           CASE WHEN len(words) < 200 THEN 'A' ELSE '' END
        || CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' ELSE '' END
        || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]+', '', 'g')) > 3 * length(text) THEN 'C' ELSE '' END
        || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
        || CASE WHEN repeated THEN 'E' ELSE '' END AS fails
    FROM counted LEFT JOIN labels USING (doc_id)
), grouped AS (
    SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
    FROM failing GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS filter, filter_order[1:step - 1] AS earlier
    FROM orders, range(1, 6) r(step)
), judged AS (
    SELECT *, contains(fails, filter) AS hit, translate(fails, earlier, '') <> fails AS gone FROM grouped, steps
)
SELECT part, filter_order, step,
       coalesce(sum(n) FILTER (NOT hit AND NOT gone), 0)::BIGINT AS kept,
       coalesce(sum(n) FILTER (hit AND NOT gone), 0)::BIGINT AS removed,
       coalesce(sum(n) FILTER (hit AND gone), 0)::BIGINT AS redundant,
       coalesce(sum(n) FILTER (fails = filter), 0)::BIGINT AS unique_fails,
       coalesce(sum(good) FILTER (hit AND NOT gone), 0)::BIGINT AS good_lost,
       coalesce(sum(toxic) FILTER (hit AND NOT gone), 0)::BIGINT AS toxic_lost,
       coalesce(sum(n * 120 // nullif(length(fails), 0)) FILTER (hit), 0)::BIGINT AS shapley
FROM judged GROUP BY part, filter_order, step
"""

_DOCS = pa.struct([("id", pa.int64()), ("part", pa.string()), ("digest", pa.binary()), ("capitals", pa.bool_()), ("markup", pa.bool_())])
_SHARD = "docs array<struct<id:long,part:string,digest:binary,capitals:boolean,markup:boolean>>, starts binary, words binary, counts binary, vocabulary binary"


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """One shard for each piece of the texts; its words are numbered in order of appearance in ``vocabulary``."""
    for piece in in_pieces(batches, most=most):
        numbers: dict[bytes, int] = {}
        rows, found, digests, capitals, markup = [], [], [], [], []
        for text in as_bytes(piece["text"]):
            row = np.array([numbers.setdefault(w, len(numbers)) for w in text.split()], np.int32)
            word, count = np.unique(row, return_counts=True)
            rows.append(word)
            found.append(count.astype(np.int32))
            digests.append(xxhash.xxh3_128_digest(text))
            capitals.append(len(text) - len(text.translate(None, CAPITALS)))
            markup.append(len(text.translate(None, MARKUP)) < len(text))
        length = pc.fill_null(pc.utf8_length(piece["text"]), 0).to_numpy(zero_copy_only=False)
        docs = pa.StructArray.from_arrays([
            piece["id"].cast(pa.int64()), piece["part"].cast(pa.string()), pa.array(digests, pa.binary()),
            pa.array(100 * np.array(capitals) > CAPITALS_PERCENT * length), pa.array(markup)], fields=list(_DOCS))
        starts = np.cumsum([0, *map(len, rows)])
        yield pa.RecordBatch.from_pydict({
            "docs": pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs),
            "starts": [starts.tobytes()], "words": [np.concatenate(rows).tobytes()], "counts": [np.concatenate(found).tobytes()],
            "vocabulary": [np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers)).tobytes()]})


def _vocabularies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, words in zip(batch["shard"].to_pylist(), batch["vocabulary"]):
            words = np.frombuffer(words.as_buffer(), np.int64)
            yield pa.RecordBatch.from_pydict({
                "word": words, "shard": np.full(len(words), shard), "place": np.arange(len(words), dtype=np.int32)})


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the words of one task; rows come sorted by word, and no other task has these words."""
    number, last = (TaskContext.get().partitionId() << 40) - 1, None
    for batch in batches:
        word = batch["word"].to_numpy()
        if len(word):
            numbers = number + np.cumsum(np.append(word[0] != last, word[1:] != word[:-1]))
            number, last = numbers[-1], word[-1]
            yield pa.RecordBatch.from_arrays([batch["shard"], batch["place"], pa.array(numbers)], ["shard", "place", "number"])


class Shard(NamedTuple):
    """Some rows of the matrix, each a document that ``docs`` describes.

    The entries of row i stand from ``starts[i]`` to ``starts[i + 1]`` in ``words``, numbers that
    mean the same word in every shard, and ``counts``, how often the text has each word.
    """

    docs: pa.StructArray
    starts: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def over_term_matrix(docs: DataFrame, use: Callable[[Shard], pa.Table], schema: str) -> DataFrame:
    """What ``use`` makes of every shard of the documents' (``id``, ``part``, ``text``) sparse matrix of word counts.

    It has a row for each document and a column for each word. ``use`` runs where the shard is put together.
    """
    def assembled(shard: pa.Table, numbers: pa.Table) -> pa.Table:
        entries = {name: np.frombuffer(shard[name][0].as_buffer(), kind) for name, kind in
                   (("starts", np.int64), ("words", np.int32), ("counts", np.int32))}
        number = np.empty(len(numbers), np.int64)
        number[numbers["place"].to_numpy()] = numbers["number"].to_numpy()
        return use(Shard(shard["docs"].combine_chunks().values, entries["starts"], number[entries["words"]], entries["counts"]))

    shards = stage(docs.mapInArrow(partial(_shards, most=SHARD_BYTES), _SHARD).withColumn(
        "shard", F.monotonically_increasing_id()), "word-shards")
    words = shards.select("shard", "vocabulary").mapInArrow(_vocabularies, "word long, shard long, place int")
    numbers = words.repartition("word").sortWithinPartitions("word").mapInArrow(_numbered, "shard long, place int, number long")
    return shards.drop("vocabulary").groupBy("shard").cogroup(numbers.groupBy("shard")).applyInArrow(assembled, schema)


def _measured(shard: Shard) -> pa.Table:
    """Each document with its row's sum and number of entries."""
    sums = np.concatenate([[0], np.cumsum(shard.counts, dtype=np.int64)])[shard.starts]
    return pa.Table.from_arrays([*shard.docs.flatten(), pa.array(np.diff(sums)), pa.array(np.diff(shard.starts))],
                                [*(f.name for f in _DOCS), "n_words", "n_distinct"])


def failed_filters(docs: DataFrame) -> DataFrame:
    """``id``, ``part`` and ``fails``, the letters of all filters that a document (``id``, ``part``, ``text``) fails.

    NULL texts count as empty. Rows that share an id are documents of their own, and neither
    repeats the other. A row without an id repeats nothing and is repeated by nothing.
    """
    measured = stage(over_term_matrix(
        docs, _measured, "id long, part string, digest binary, capitals boolean, markup boolean, n_words long, n_distinct long"), "word-counts")
    first = measured.where("id is not null").groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    rules = {"A": F.col("n_words") < LEAST_WORDS, "B": 100 * F.col("n_distinct") < DISTINCT_PERCENT * F.col("n_words"),
             "C": F.col("capitals"), "D": F.col("markup"), "E": F.col("first").isNull() & F.col("id").isNotNull()}
    return measured.join(first, ["digest", "id"], "left").select(
        "id", "part", F.concat(*(F.when(rule, letter).otherwise("") for letter, rule in rules.items())).alias("fails"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at each step of each order, by ``part``; a NULL part counts as an empty one.

    ``labels`` (``id``, ``good``, ``toxic``) may lack documents and name one repeatedly; one true mark is enough.
    ``shapley`` divides every removed document evenly among the filters that it fails, 120 shares each.
    """
    marks = labels.groupBy("id").agg(F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    failed = failed_filters(docs.withColumn("part", F.coalesce("part", F.lit("")))).join(marks, "id", "left")
    groups = failed.groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    orders = F.array(*(F.lit("".join(p)) for p in permutations(FILTERS)))
    steps = groups.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    earlier = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    judged = steps.withColumn("letter", letter).withColumn("hit", F.contains("fails", "letter")).withColumn(
        "gone", F.call_function("translate", F.col("fails"), earlier, F.lit("")) != F.col("fails"))

    def total(rows: str, where: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.expr(where), F.expr(rows))), F.lit(0)).cast("long")

    return judged.groupBy("part", "filter_order", "step").agg(
        total("n", "not hit and not gone").alias("kept"), total("n", "hit and not gone").alias("removed"),
        total("n", "hit and gone").alias("redundant"), total("n", "fails = letter").alias("unique_fails"),
        total("good", "hit and not gone").alias("good_lost"), total("toxic", "hit and not gone").alias("toxic_lost"),
        total("n * 120 div length(fails)", "hit").alias("shapley"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents by language, with the labelled ones that are lost."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), F.col("lang").alias("part"), "text")
    labels = read_table(spark, folder, "labels").select(
        F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    return audit_filters(docs, labels)
