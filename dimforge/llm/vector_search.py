"""Exact search for the vectors with the largest inner products, by branch and bound on columns.

Vectors are stored in blocks that hold one dimension after another. A task goes through a block
some dimensions at a time and adds up the products of all queries with all vectors. What the
remaining dimensions can still add is bounded by the product of both remaining lengths
(Cauchy-Schwarz), so pairs that cannot reach a query's best results so far are dropped, and only
the survivors go on. Dimensions in which the queries are longest come first.

Components are scaled and rounded down to integers, so scores are exact and do not depend on the
order of additions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.llm.query_sets import Best, query_sets
from dimforge.llm.staging import stage
from dimforge.session import run_folder
from dimforge.sources.tables import read_table

SCALE = 64
NEAREST = 20
#: Vectors of a block and queries compared with it at once; together they bound a task's memory.
BLOCK = 4096
TILE = 256
#: Queries that go to every task at once; more are searched in turn.
QUERIES = 1 << 15
#: Dimensions added between two checks.
STEP = 16
#: Under this share of surviving pairs, only these are multiplied.
SPARSE = 0.05
#: Up to here sums of products are exact in double precision.
EXACT = 2.0**53

VECTOR_SEARCH_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v::DOUBLE[], c.v::DOUBLE[])::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
), ranked AS (
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score FROM scored
)
SELECT * FROM ranked WHERE rank <= 20
"""


def _scaled(vectors: pa.ListArray, dims: int) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    return np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(float)).reshape(-1, dims)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors of one length, dimension by dimension."""
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy(zero_copy_only=False)
        for dims in np.unique(lengths):
            rows = batch.filter(pa.array(lengths == dims))
            for start in range(0, len(rows), BLOCK):
                part = rows.slice(start, BLOCK)
                yield pa.RecordBatch.from_pydict({
                    "dims": pa.array([dims], pa.int32()), "ids": [part["id"].cast(pa.int64()).to_numpy().tobytes()],
                    "columns": [np.ascontiguousarray(_scaled(part["vector"], dims).T).tobytes()]})


def vector_blocks(vectors: DataFrame) -> DataFrame:
    """``vectors`` (``id``, ``vector``) as blocks: ``dims``, ``ids`` and ``columns``, the scaled components dimension by dimension.

    Rows without an id, empty and NULL vectors, and vectors that hold NULL, NaN or an infinite component, are left out.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite).mapInArrow(_blocks, "dims int, ids binary, columns binary")


def _products(queries: np.ndarray, columns: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and inner product of all pairs that reach ``least``, a score for each query.

    ``queries`` has a row for each query, ``columns`` one for each dimension.
    """
    def rest(squares: np.ndarray) -> np.ndarray:
        """The length of what follows each dimension."""
        return np.sqrt(np.maximum(squares[::-1].cumsum(axis=0)[::-1], 0))

    ahead, behind = rest(queries.T**2), rest(columns**2)
    query, vector = np.arange(len(queries)), np.arange(columns.shape[1])
    dims, done, sums = len(columns), 0, np.zeros((len(query), len(vector)))
    while done < dims:
        step = slice(done, done + STEP)
        sums += queries[query, step] @ columns[step, vector] if len(vector) < columns.shape[1] else queries[query, step] @ columns[step]
        done += STEP
        reach = sums if done >= dims else sums + np.outer(ahead[done, query], behind[done, vector]) * (1 + 1e-9)
        alive = reach >= least[query, None]
        if done >= dims or alive.mean() < SPARSE:
            break
        rows, kept = alive.any(axis=1), alive.any(axis=0)
        if not (rows.all() and kept.all()):
            query, vector, sums = query[rows], vector[kept], sums[np.ix_(rows, kept)]
    i, j = np.nonzero(alive)
    score, q, v = sums[i, j], query[i], vector[j]
    while done < dims and len(q):
        step = slice(done, done + STEP)
        score = score + np.einsum("ij,ji->i", queries[q, step], columns[step, v])
        done += STEP
        reach = score if done >= dims else score + ahead[done, q] * behind[done, v] * (1 + 1e-9)
        alive = reach >= least[q]
        q, v, score = q[alive], v[alive], score[alive]
    return q, v, score


def _search(batches: Iterator[pa.RecordBatch], queries: Broadcast, k: int) -> Iterator[pa.RecordBatch]:
    """The best results of every query among the blocks of one task."""
    ids, by_length = queries.value
    best = Best(len(ids), k)
    for batch in batches:
        for dims, found, columns in zip(*(batch[c].to_pylist() for c in ("dims", "ids", "columns"))):
            if dims not in by_length:
                continue
            number, wanted = by_length[dims]
            found = np.frombuffer(found, np.int64)
            columns = np.frombuffer(columns).reshape(dims, len(found))
            if np.abs(wanted).max(initial=0) * np.abs(columns).max(initial=0) * dims >= EXACT:
                raise OverflowError("vectors are too long for exact inner products")
            order = np.argsort(-(wanted**2).sum(axis=0))
            wanted, columns = wanted[:, order], columns[order]
            for start in range(0, len(number), TILE):
                tile = number[start:start + TILE]
                q, v, score = _products(wanted[start:start + TILE], columns, best.score[tile, -1])
                other = ids[tile[q]] != found[v]
                best.add(tile[q[other]], found[v[other]], score[other])
    query, place = np.nonzero(best.score > -np.inf)
    yield pa.RecordBatch.from_pydict({
        "query": pa.array(query), "query_id": pa.array(ids[query]), "id": pa.array(best.id[query, place]),
        "score": pa.array(best.score[query, place].astype(np.int64))})


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = NEAREST) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score``: the ``k`` vectors with the largest inner products for each query.

    Both tables have ``id`` and ``vector``; what :func:`vector_blocks` leaves out takes no part. Components
    are scaled by ``SCALE`` and rounded down. Equal scores rank by id. A query never finds vectors
    with its own id, nor vectors of another length. Rows that share an id are vectors of their own. Vectors so long that their
    products are no longer exact in double precision fail the search.
    """
    spark = vectors.sparkSession
    blocks = stage(vector_blocks(vectors), "vector-blocks")
    path = run_folder(spark, "nearest-vectors")
    for part in query_sets(vector_blocks(queries), max(QUERIES // BLOCK, 1)):
        ids, by_length, count = [], {}, 0
        for row in part.sort_by("dims").to_pylist():
            found = np.frombuffer(row["ids"], np.int64)
            rows = np.frombuffer(row["columns"]).reshape(row["dims"], len(found)).T
            number, wanted = by_length.get(row["dims"], (np.empty(0, np.int64), np.empty((0, row["dims"]))))
            by_length[row["dims"]] = np.append(number, np.arange(count, count + len(found))), np.concatenate([wanted, rows])
            ids.append(found)
            count += len(found)
        sent = spark.sparkContext.broadcast((np.concatenate([np.empty(0, np.int64), *ids]), by_length))
        found = blocks.mapInArrow(partial(_search, queries=sent, k=k), "query long, query_id long, id long, score long")
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
        found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score").write.mode("append").parquet(path)
    return spark.read.schema("query_id long, rank int, id long, score long").parquet(path)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors.where("id % 20 = 0"), vectors).withColumnRenamed("id", "vec_id")
