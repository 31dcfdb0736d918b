"""The filter audit equals its reference SQL, and the word matrix holds every text."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from compare import assert_same
from llm.tables import write_tables

from dimforge.llm import filter_audit
from dimforge.llm.filter_audit import FILTER_AUDIT_SQL, audit_filters, failed_filters, filter_interactions, over_term_matrix

LONG = " ".join(f"w{i}" for i in range(200))
# Texts made up for the test, each near the limit of some filter.
TEXTS = [None, "", " \n\t", LONG, LONG, LONG + " #", "a b", "a a", "a a a", "A" + "b" * 32, "A" + "b" * 33, "É é x", "x y " * 300,
         "50% | & *", "Word word", LONG.rsplit(" ", 1)[0], "same", "same", "same", "\x1f\x7f"]


def test_equals_sql(spark, tmp_path):
    n = len(TEXTS)
    docs = pa.table({"doc_id": pa.array(range(n, 0, -1)), "text": TEXTS, "lang": [["en", None, "", "x'y"][i % 4] for i in range(n)],
                     "number": ["clash"] * n})
    labels = pa.table({"doc_id": pa.array(range(0, n, 2)), "quality": pa.array([i % 2 for i in range(n // 2)]),
                       "toxic": pa.array([(i % 3 == 0) * 1 for i in range(n // 2)])})
    folder = write_tables(tmp_path, documents=docs, labels=labels)
    assert_same(filter_interactions(spark, folder), folder, FILTER_AUDIT_SQL)


def test_stored_tables(spark, small):
    assert_same(filter_interactions(spark, small), small, FILTER_AUDIT_SQL)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "id long, part string, text string")
    assert audit_filters(docs, spark.createDataFrame([], "id long, good boolean, toxic boolean")).collect() == []


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a", LONG), (1, "b", LONG), (2, "a", LONG), (None, "a", LONG), (3, "a", LONG)]
    failed = failed_filters(spark.createDataFrame(rows, "id long, part string, text string"))
    assert Counter((r["id"], r["fails"]) for r in failed.collect()) == {(1, ""): 2, (None, ""): 1, (2, "E"): 1, (3, "E"): 1}


@pytest.mark.parametrize("shard_bytes", [1, 1 << 20])
def test_matrix_counts_words_alike_in_all_shards(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", shard_bytes)
    texts = {i: f"the w{i} the w{i // 2}" for i in range(12)}

    def entries(shard):
        row = np.repeat(np.arange(len(shard.docs)), np.diff(shard.starts))
        return pa.table({"id": shard.docs.field("id").take(pa.array(row)), "word": shard.words, "n": shard.counts})

    docs = spark.createDataFrame([(i, "", t) for i, t in texts.items()], "id long, part string, text string").repartition(3)
    found = over_term_matrix(docs, entries, "id long, word long, n int").collect()
    expected = Counter((i, w, n) for i, t in texts.items() for w, n in Counter(t.split()).items())
    assert sorted((r["id"], r["n"]) for r in found) == sorted((i, n) for i, _, n in expected)
    # Two entries have one number exactly if they are of one word.
    together = lambda rows: sorted(sorted(i for i, w, _ in rows if w == word) for word in {w for _, w, _ in rows})
    assert together([tuple(r) for r in found]) == together(list(expected))
