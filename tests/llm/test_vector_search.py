"""The vector search equals its reference SQL and plain products, also where pruning and ties decide."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from compare import assert_same
from llm.tables import write_tables

from dimforge.llm import vector_search
from dimforge.llm.vector_search import VECTOR_SEARCH_SQL, nearest_embeddings, nearest_vectors

NAN, INF = float("nan"), float("inf")


def test_equals_sql(spark, tmp_path):
    random = np.random.default_rng(1)
    vectors = [(random.normal(size=40) * 2.0 ** -np.arange(40)).tolist() for _ in range(300)]
    vectors[7:12] = [None, [0.5, None] * 20, [NAN] * 40, [INF] * 40, [-INF] * 40]
    vectors[30:60] = [vectors[30]] * 30  # ties
    table = pa.table({"vec_id": pa.array(range(300)), "embedding": pa.array(vectors, pa.list_(pa.float32())), "ids": ["clash"] * 300})
    folder = write_tables(tmp_path, embeddings=table)
    assert_same(nearest_embeddings(spark, folder), folder, VECTOR_SEARCH_SQL)


def test_stored_tables(spark, small):
    assert_same(nearest_embeddings(spark, small), small, VECTOR_SEARCH_SQL)


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_pruned_products_are_whole(monkeypatch, spread):
    monkeypatch.setattr(vector_search, "SPARSE", 0.3)
    random = np.random.default_rng(2)
    scale = 2.0 ** (-spread * np.arange(50) / 4)
    queries, columns = np.floor(64 * random.normal(size=(20, 50)) * scale), np.floor(64 * random.normal(size=(50, 500)) * scale[:, None])
    scores = queries @ columns
    least = np.sort(scores, axis=1)[:, -20]
    least[3], least[4] = -np.inf, np.inf
    got = {(q, v): s for q, v, s in zip(*(x.tolist() for x in vector_search._products(queries, columns, least)))}
    assert got == {(q, v): scores[q, v] for q, v in zip(*(x.tolist() for x in np.nonzero(scores >= least[:, None])))}


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES", 1)
    monkeypatch.setattr(vector_search, "BLOCK", 1)
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 0.5]), (None, [1.0, 1.0]), (3, [1.0]), (4, [])]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>")
    found = sorted(tuple(r) for r in nearest_vectors(vectors, vectors, 5).collect())
    assert found == [(1, 1, 2, 2048), (1, 1, 2, 2048), (2, 1, 1, 2048), (2, 2, 1, 2048)]
    none = vectors.where("id > 9")
    assert nearest_vectors(none, vectors).collect() == nearest_vectors(vectors, none).collect() == []
