"""The lexical search equals its reference SQL, whatever the size of segments and query sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from compare import assert_same
from llm.tables import write_tables

from dimforge.llm import lexical_search
from dimforge.llm.lexical_search import LEXICAL_SEARCH_SQL, LexicalIndex, documents_for_benchmark, terms


def made_up_texts(seed: int, count: int, longest: int) -> list[str]:
    random = np.random.default_rng(seed)
    return [" ".join(f"w{w}" for w in random.zipf(1.4, size=random.integers(1, longest)) % 500) for _ in range(count)]


@pytest.mark.parametrize("segment_bytes, queries", [(8 << 20, 10_000), (2_000, 3)])
def test_equals_sql(spark, tmp_path, monkeypatch, segment_bytes, queries):
    monkeypatch.setattr(lexical_search, "SEGMENT_BYTES", segment_bytes)
    monkeypatch.setattr(lexical_search, "QUERIES", queries)
    texts = made_up_texts(1, 400, 60) + [None, "", "-- !", "ÄÖ äö x W1", "w1 W1 w1,w1"] + ["w7 w8 w9"] * 30
    docs = pa.table({"doc_id": pa.array(range(len(texts), 0, -1)), "text": texts, "words": [0] * len(texts)})
    items = made_up_texts(2, 12, 20) + [None, "", "unseen", "äÖ x", "w7 w7 w8"]
    folder = write_tables(tmp_path, documents=docs, benchmark=pa.table({"item_id": pa.array(range(len(items))), "text": items}))
    assert_same(documents_for_benchmark(spark, folder), folder, LEXICAL_SEARCH_SQL)


def test_stored_tables(spark, small):
    assert_same(documents_for_benchmark(spark, small), small, LEXICAL_SEARCH_SQL)


def test_terms():
    assert terms("Don't PANIC_2: Ünï-\x7fx".encode()) == [w.encode() for w in ("don", "t", "panic", "2", "Ünï", "x")]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a"), (None, "a a"), (2, None)], "id long, text string")
    queries = spark.createDataFrame([(5, "a"), (5, "b"), (None, "a")], "id long, text string")
    found = LexicalIndex(docs).search(queries).collect()
    assert sorted((r["query_id"], r["rank"], r["id"]) for r in found) == [(5, 1, 1), (5, 1, 1), (5, 2, 1)]
    none = docs.where("id > 9")
    assert LexicalIndex(none).search(queries).collect() == LexicalIndex(docs).search(none).collect() == []
