"""The quality model on held-out labels and odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dimforge.llm.quality_model import document_quality_scores, fit, quality_score
from dimforge.sources.tables import read_table


def test_held_out_accuracy(spark, small):
    folder = os.path.join(os.path.dirname(small), "sf0.01")
    labels = read_table(spark, folder, "labels")
    rows = document_quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r["score"] for r in rows if r["quality"] == q] for q in (1, 0))
    right = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert right >= 0.95 * len(good) * len(bad)
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.93 * len(rows)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a"), (3, "word " * 50_000), (3, "b c")], "doc_id long, text string")
    for labels in ([], [(1, 1), (2, None), (None, 0)], [(1, 1), (3, 0), (3, 0), (9, 1)]):
        model = fit(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        scores = [r[0] for r in docs.select(quality_score(F.col("text"), model)).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
