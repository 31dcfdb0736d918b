"""Source mixing against targets computed step by step, and near them in the result."""

from __future__ import annotations

import pytest

from dimforge.llm import source_mix
from dimforge.llm.source_mix import mix_sources, source_targets


def shared_out(sizes: list[int], weights: list[int], budget: float, times: int) -> list[float]:
    """Share the budget by weight, cap, and share the excess again until none is left."""
    open_, got = set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        level = (budget - sum(got[i] for i in range(len(sizes)) if i not in open_)) / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * level >= times * sizes[i]}
        for i in full or open_:
            got[i] = float(times * sizes[i]) if full else weights[i] * level
        open_ = open_ - full if full else set()
    return got


@pytest.mark.parametrize("sizes", [[10, 10, 10], [1, 100, 1, 50, 3], [5], [0, 7, 9], [1, 1, 1, 1000]])
def test_targets(spark, sizes):
    df = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(df).collect()}
    expected = shared_out(sizes, [(3, 1, 2)[i % 3] for i in range(len(sizes))], 1.5 * sum(sizes), 2)
    assert [got[f"s{i}"] for i in range(len(sizes))] == pytest.approx(expected)


def rows(n=600):
    texts = ["w " * (1 + i * 7 % 40) for i in range(n)]
    # A third of all rows come from one source; a few have none.
    return [(i, t, "hot" if i % 3 == 0 else None if i % 50 == 1 else f"s{i % 5}", "x") for i, t in enumerate(texts)]


@pytest.mark.parametrize("rows_per_range", [50_000, 40])
def test_mix_is_near_targets_and_repeatable(spark, monkeypatch, rows_per_range):
    monkeypatch.setattr(source_mix, "ROWS_PER_RANGE", rows_per_range)
    docs = spark.createDataFrame(rows(), "doc_id long, text string, source string, slice string")
    got = mix_sources(docs).collect()
    assert len(got) == 600 and {r["mix"]["times"] for r in got} <= {0, 1, 2}
    by = {}
    for r in got:
        by.setdefault(r["source"], []).append(r["mix"])
    for mixes in by.values():
        taken = sum(m["size"] * m["times"] for m in mixes)
        assert abs(taken - mixes[0]["target"]) <= 40
    again = {r["doc_id"]: r["mix"] for r in mix_sources(docs.repartition(5)).collect()}
    assert again == {r["doc_id"]: r["mix"] for r in got}


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string, mix string"
    odd = [(None, None, None, "a"), (1, "", "a", "b"), (2, "one two", "a", None), (2, "one two", "a", None), (None, "x", None, None)]
    got = mix_sources(spark.createDataFrame(odd, schema)).collect()
    assert len(got) == 5 and all(r["mix"]["times"] == 0 for r in got if r["mix"]["size"] == 0)
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    nothing = mix_sources(spark.createDataFrame([(1, None, "a", None)], schema)).collect()
    assert [r["mix"]["times"] for r in nothing] == [0]
