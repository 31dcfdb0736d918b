"""Differences recovered from fingerprints, against Python sets of passages of made-up texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from dimforge.llm.fingerprints import cells, fingerprint, likeness, passages, with_difference


def test_recovers_differences(spark):
    lines = [f"line {i}" for i in range(3000)]
    page = lambda a, b: "\n".join(lines[a:b])
    pairs = [(page(0, 40), page(0, 40)), (page(0, 40), page(2, 43)), (page(0, 30), page(50, 75)), (page(0, 300), page(100, 420)), (None, ""),
             (None, "a"), ("a\na\na", "a"), (page(0, 3000), "b"), ("x" * 100_000, "x" * 100_000 + "\ny"), (" ", None)]
    df = spark.createDataFrame([(i, *p, "clash") for i, p in enumerate(pairs)], "id long, x string, y string, cells string")
    found = with_difference(df.withColumns({"a": passages(F.col("x")), "b": passages(F.col("y"))}), "a", "b", "d")
    for r in found.withColumn("near", likeness(F.col("a"), F.col("b"), F.col("d"))).collect():
        a, b = set(r["a"]), set(r["b"])
        assert sorted(r["d"]) == sorted(a ^ b), r["id"]
        assert abs(r["near"] - (len(a & b) / len(a | b) if a | b else 1)) < 1e-12


def test_equal_texts_have_equal_fingerprints(spark):
    df = spark.createDataFrame([("one\ntwo",), ("one\ntwo",), ("one\ntwO",), (None,), ("",)], "t string")
    a, b, c, d, e = (r[0] for r in df.select(fingerprint(cells(passages(F.col("t"))))).collect())
    assert a == b != c and d == e
    assert df.limit(0).select(fingerprint(cells(passages(F.col("t"))))).count() == 0


def test_half_of_a_short_text_is_recognised(spark):
    words = [f"word{i}" for i in range(200)]
    texts = [(" ".join(words[:n]), " ".join(words[:n // 2] + words[-n // 2:])) for n in (10, 20, 60, 100)]
    df = spark.createDataFrame(texts, "x string, y string").withColumns({"a": passages(F.col("x")), "b": passages(F.col("y"))})
    assert all(0 < r[0] < 1 for r in with_difference(df, "a", "b", "d").select(likeness(F.col("a"), F.col("b"), F.col("d"))).collect())
