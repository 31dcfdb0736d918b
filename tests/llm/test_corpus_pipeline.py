"""The corpus pipeline end to end, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from dimforge.sources.tables import read_table


def test_stages_keep_columns_and_take_effect(spark, small):
    docs = read_table(spark, small, "documents")
    kept = docs
    for name, function in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stage(function(spark, kept, small), "test-stage")
        assert kept.columns == docs.columns, name
    assert 0 < kept.select("doc_id").distinct().count() < docs.count()
    tokens = corpus_pipeline.tokens(spark, kept, small)
    assert tokens.count() == kept.count() and tokens.where("not round_trip").count() == 0


def test_odd_and_empty_documents(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(None, None, None, None, None), (1, "", "en", None, 0), (2, "a b", None, "s", 3), (2, "a b", None, "s", 3)]
    for data in ([], rows):
        docs = spark.createDataFrame(data, schema)
        for _, function in corpus_pipeline.STAGES:
            assert function(spark, docs, "").count() <= 2 * len(data)


def test_near_copies_from_80_percent_on_are_dropped(spark):
    """Made-up words: 176 of 216 shingles are shared, then 166 of 226."""
    text = lambda changed: " ".join(f"new{changed}x{i}" if i % 20 == 10 and i < 20 * changed else f"word{i}" for i in range(200))
    docs = lambda changed: spark.createDataFrame([(1, text(0)), (2, text(changed))], "doc_id long, text string")
    assert [corpus_pipeline.near_dedup(spark, docs(k), "").count() for k in (4, 6)] == [1, 2]
