"""Ranked search for words in an index whose documents are grouped by length.

A score depends on a document's length only through its normaliser ``m``, a whole number. The
index therefore groups documents of equal ``m`` into strata, and a word's postings within a
stratum by how often the word occurs. A word then adds the same to all documents of such a
run, and this impact is computed once for the run.

The best impact of each of a query's words in a stratum bounds the scores there. Strata are
visited from the highest bound down, until none can reach the query's best results so far.

The index is cut into segments of documents. Each is searched in the task that reads it, and
only its best results leave the task, so neither frequent words nor long documents gather anywhere.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.llm.batches import as_bytes, in_pieces
from dimforge.llm.query_sets import Best, query_sets
from dimforge.llm.staging import stage
from dimforge.session import run_folder
from dimforge.sources.tables import read_table

BEST = 10
#: How much of the normaliser follows a document's length, in percent.
LENGTH_PERCENT = 90
#: Queries that go to every task at once; more are searched in turn.
QUERIES = 10_000
#: Text in a segment of the index.
SEGMENT_BYTES = 2 << 20
ROW_GROUP_BYTES = 4 << 20
#: Strata are visited in groups that hold so many documents at least.
VISIT = 256
#: Letters and digits; A-Z become a-z, other ASCII characters part words.
_FOLD = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))

LEXICAL_SEARCH_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms FROM documents
), sized AS (
    SELECT doc_id, terms, len(terms) AS n, count(*) OVER () AS total, (sum(len(terms)) OVER ())::BIGINT AS length
    FROM docs WHERE len(terms) > 0
), postings AS (
    SELECT doc_id, term, count(*) AS tf, any_value(total) AS total, any_value(10 + (90 * n * total) // length) AS m
    FROM (SELECT *, unnest(terms) AS term FROM sized) GROUP BY doc_id, term
), weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(total) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM postings GROUP BY term
), wanted AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                       '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark
), scored AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM wanted JOIN weights USING (term) JOIN postings USING (term) GROUP BY item_id, doc_id
), ranked AS (
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
    FROM scored WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 10
"""


def terms(text: bytes) -> list[bytes]:
    """The words of a text in UTF-8: runs of letters, digits and characters outside ASCII, A-Z lower-cased."""
    return text.translate(_FOLD).split()


def _hashes(text: bytes) -> np.ndarray:
    """The words as 64-bit hashes."""
    return np.array([xxhash.xxh3_64_intdigest(w) for w in terms(text)], np.uint64).view(np.int64)


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [len(terms(t)) for t in as_bytes(batch["text"])]
        yield pa.RecordBatch.from_pydict({"docs": [sum(map(bool, found))], "words": [sum(found)]})


class Segment(NamedTuple):
    """An index of some documents; they are numbered by stratum, then id.

    ``ids`` and ``stratum`` (its number) have an entry for each document, ``m`` one for each stratum. The runs of word i, by stratum and falling
    frequency, are those from ``runs[i]`` to ``runs[i + 1]``, and the postings of run j, documents' numbers, those from ``postings[j]`` on.
    """

    ids: np.ndarray
    stratum: np.ndarray
    m: np.ndarray
    words: np.ndarray
    runs: np.ndarray
    run_stratum: np.ndarray
    run_tf: np.ndarray
    postings: np.ndarray
    docs: np.ndarray


_TYPES = Segment(*map(np.dtype, (np.int64, np.int32, np.int64, np.int64, np.int32, np.int32, np.int32, np.int32, np.int32)))
_SEGMENT = ", ".join(f"{name} binary" for name in Segment._fields)


def index_segment(ids: np.ndarray, texts: list[np.ndarray], docs: int, length: int) -> Segment:
    """The index of texts given as words' hashes, in a corpus of ``docs`` documents with ``length`` words."""
    n = np.array([len(t) for t in texts])
    m = 100 - LENGTH_PERCENT + LENGTH_PERCENT * n * docs // length
    order = np.lexsort((ids, m))
    strata, stratum = np.unique(m[order], return_inverse=True)
    words, word = np.unique(np.concatenate([texts[i] for i in order]), return_inverse=True)
    found, tf = np.unique(word * len(ids) + np.repeat(np.arange(len(ids)), n[order]), return_counts=True)
    word, doc = np.divmod(found, len(ids))
    by_run = np.lexsort((doc, -tf, stratum[doc], word))
    word, doc, tf = word[by_run], doc[by_run], tf[by_run]
    start = np.flatnonzero(np.diff(word, prepend=-1) | np.diff(stratum[doc], prepend=-1) | np.diff(tf, prepend=-1))
    return Segment(ids[order], stratum, strata, words, np.searchsorted(word[start], np.arange(len(words) + 1)),
                   stratum[doc[start]], tf[start], np.append(start, len(doc)), doc)


def _segments(batches: Iterator[pa.RecordBatch], docs: int, length: int, most: int) -> Iterator[pa.RecordBatch]:
    for piece in in_pieces(batches, most=most):
        texts = [_hashes(t) for t in as_bytes(piece["text"])]
        some = np.flatnonzero([len(t) > 0 for t in texts])
        if len(some):
            ids = piece["id"].cast(pa.int64()).to_numpy()[some]
            segment = index_segment(ids, [texts[i] for i in some], docs, length)
            yield pa.RecordBatch.from_pydict({
                name: pa.array([values.astype(kind).tobytes()], pa.binary())
                for name, values, kind in zip(Segment._fields, segment, _TYPES)})


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a segment each word stands."""
    for batch in batches:
        for words, runs, postings in zip(*(batch[c].to_pylist() for c in ("words", "runs", "postings"))):
            bounds = np.frombuffer(postings, _TYPES.postings)[np.frombuffer(runs, _TYPES.runs)]
            yield pa.RecordBatch.from_pydict({"word": np.frombuffer(words, _TYPES.words), "docs": np.diff(bounds).astype(np.int64)})


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All whole numbers of several ranges, one range after another."""
    size = end - start
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def search_segment(segment: Segment, query: int, words: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Add the segment's best documents for a query, given by its words and their weights, to ``best``."""
    at = np.minimum(np.searchsorted(segment.words, words), len(segment.words) - 1)
    known = segment.words[at] == words
    start, end = segment.runs[at[known]], segment.runs[at[known] + 1]
    run = _ranges(start, end)
    if not len(run):
        return
    word = np.repeat(np.arange(len(start)), end - start)
    stratum, tf = segment.run_stratum[run], segment.run_tf[run].astype(np.int64)
    impact = weights[known][word] * (1_000_000_000 * tf // (1000 * tf + 8 * segment.m[stratum]))
    # A word's first run in a stratum has its highest impact there.
    first = (np.diff(word, prepend=-1) != 0) | (np.diff(stratum, prepend=-1) != 0)
    bound = np.bincount(stratum[first], impact[first], len(segment.m))
    visits = np.argsort(-bound, kind="stable")
    place = np.empty(len(visits), np.int64)
    place[visits] = np.arange(len(visits))
    by_visit = np.argsort(place[stratum], kind="stable")
    run, impact, place = run[by_visit], impact[by_visit], place[stratum[by_visit]]
    reached = np.cumsum(np.bincount(segment.stratum, minlength=len(visits))[visits])
    done = 0
    while done < len(visits) and bound[visits[done]] >= max(best.score[query, -1], 1):
        goal = VISIT + (reached[done - 1] * 2 if done else 0)
        following = max(int(np.searchsorted(reached, goal)), done) + 1
        a, b = np.searchsorted(place, [done, following])
        start, end = segment.postings[run[a:b]], segment.postings[run[a:b] + 1]
        docs = segment.docs[_ranges(start, end)]
        touched, which = np.unique(docs, return_inverse=True)
        score = np.bincount(which, np.repeat(impact[a:b], end - start))
        good = score >= max(best.score[query, -1], 1)
        best.add(np.full(good.sum(), query), segment.ids[touched[good]], score[good])
        done = following


def _search(batches: Iterator[pa.RecordBatch], queries: Broadcast, k: int) -> Iterator[pa.RecordBatch]:
    """The best results of every query among the segments of one task."""
    ids, wanted = queries.value
    best = Best(len(ids), k)
    for batch in batches:
        for row in zip(*(batch[name] for name in Segment._fields)):
            segment = Segment(*(np.frombuffer(x.as_buffer(), kind) for x, kind in zip(row, _TYPES)))
            for q, (words, weights) in enumerate(wanted):
                search_segment(segment, q, words, weights, best)
    query, place = np.nonzero(best.score > -np.inf)
    yield pa.RecordBatch.from_pydict({
        "query": pa.array(query), "query_id": pa.array(ids[query]), "id": pa.array(best.id[query, place]),
        "score": pa.array(best.score[query, place].astype(np.int64))})


class LexicalIndex:
    """An index of ``docs`` (``id``, ``text``), kept in the shared folder.

    Rows without an id and texts without a word take no part. Rows that share an id are documents of their own.
    """

    def __init__(self, docs: DataFrame):
        self.spark = docs.sparkSession
        docs = docs.where("id is not null").select("id", "text")
        size = docs.mapInArrow(_lengths, "docs long, words long").agg(F.sum("docs"), F.sum("words")).first()
        self.docs, self.length = size[0] or 0, size[1] or 0
        self.segments = stage(docs.mapInArrow(partial(_segments, docs=self.docs, length=self.length, most=SEGMENT_BYTES), _SEGMENT), "word-index", ROW_GROUP_BYTES)
        self.frequencies = stage(self.segments.select("words", "runs", "postings").mapInArrow(
            _frequencies, "word long, docs long").groupBy("word").agg(F.sum("docs").alias("docs")), "word-frequencies")

    def _weighted(self, queries: pa.Table) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """The ids of some queries, and each one's words with their weights; words that no document has are left out."""
        words = [np.unique(_hashes(t)) for t in as_bytes(queries["text"].combine_chunks())]
        every = np.unique(np.concatenate([np.empty(0, np.int64), *words]))
        listed = self.spark.createDataFrame(pa.table({"word": every}))
        found = self.frequencies.join(F.broadcast(listed), "word").toArrow().sort_by("word")
        key = found["word"].to_numpy()
        weight = np.array([math.floor(1000 * math.log((2 * self.docs + 2) / (2 * n + 1))) for n in found["docs"].to_pylist()], np.int64)
        known = [np.isin(key, w) for w in words]
        return queries["id"].to_numpy(), [(key[k], weight[k]) for k in known]

    def search(self, queries: DataFrame, k: int = BEST) -> DataFrame:
        """``query_id``, ``rank``, ``id`` and ``score`` of the ``k`` best documents with a score above 0 for each query (``id``, ``text``).

        Equal scores rank by id. Queries without an id or without a known word find nothing.
        """
        path = run_folder(self.spark, "search-results")
        for part in query_sets(queries.where("id is not null").select(F.col("id").cast("long").alias("id"), "text"), QUERIES):
            sent = self.spark.sparkContext.broadcast(self._weighted(part))
            found = self.segments.mapInArrow(partial(_search, queries=sent, k=k), "query long, query_id long, id long, score long")
            rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
            found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score").write.mode("append").parquet(path)
        return self.spark.read.schema("query_id long, rank int, id long, score long").parquet(path)


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    index = LexicalIndex(read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text"))
    found = index.search(read_table(spark, folder, "benchmark").select(F.col("item_id").alias("id"), "text"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
