"""Near-duplicate groups against comparing every pair."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from dimforge.llm import near_duplicates
from dimforge.llm.near_duplicates import drop_near_duplicates, group_duplicates, shingles, sketch

SCHEMA = "doc_id long, text string, component_id string"


def exact_groups(docs: dict[int, str]) -> dict[int, int]:
    sets = {}
    for i, text in docs.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in docs}
    for i in docs:
        for j in docs:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def copies(seed: int) -> dict[int, str]:
    """Made-up word soup: a base text with few to many words changed, exact copies, and texts that share a passage."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    docs, passage = [], [word() for _ in range(60)]
    for _ in range(4):
        base = [word() for _ in range(150)]
        for changes in [0, 0, 0, *(rng.randrange(8) for _ in range(45))]:
            text = list(base)
            for _ in range(changes):
                text[rng.randrange(150)] = word()
            docs.append(" ".join(text))
    docs += [" ".join(passage + [word() for _ in range(rng.randrange(5, 90))]) for _ in range(60)]
    rng.shuffle(docs)
    return dict(enumerate(docs))


def test_matches_every_pair(spark):
    docs = copies(3)
    docs |= {1000: None, 1001: "", 1002: " \n", 1003: "One two", 1004: "one\ttwo", 1005: "one two three", 1006: "x" * 100_000}
    df = spark.createDataFrame([(i, t, "clash") for i, t in docs.items()], SCHEMA)
    got = {r["doc_id"]: r for r in group_duplicates(df).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == exact_groups(docs)
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())
    assert got[1000]["n_shingles"] == got[1002]["n_shingles"] == 0 and got[1003]["n_shingles"] == 1


def test_odd_rows_and_dropping(spark):
    rows = [(None, "a b c d e f", "x"), (None, None, None), (5, "a b c d e f", "x"), (5, "a b c d e f", "x"), (7, "A b c d e f", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = group_duplicates(df).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got) == [
        (0, 0, True), (0, 0, True), (5, 5, True), (5, 5, True), (7, 5, False)]
    left = drop_near_duplicates(df)
    assert left.columns == df.columns and sorted(r["doc_id"] or 0 for r in left.collect()) == [0, 0, 5]
    empty = spark.createDataFrame([], SCHEMA)
    assert group_duplicates(empty).count() == 0 and drop_near_duplicates(empty).count() == 0


def test_dropping_keeps_different_texts_of_one_id(spark):
    rows = [("u/1", None), ("u/1", "one two three four five six"), ("u/1", "quite another text of several words"),
            ("u/2", "ONE two three four five six"), ("u/1", "one two three four five six")]
    left = drop_near_duplicates(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in left), key=str) == sorted(rows[:3], key=str)


@pytest.mark.parametrize("cell", [2, 7])
def test_large_buckets_are_shared_out(spark, monkeypatch, cell):
    """Groups stay whole, and no task compares more than its cells, when most texts are near copies that all differ."""
    monkeypatch.setattr(near_duplicates, "FIRST_CELL", cell)
    monkeypatch.setattr(near_duplicates, "CELL", cell)
    docs = copies(4)
    got = group_duplicates(spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == exact_groups(docs)


def test_all_rows_of_different_groups_share_a_cell(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL", 5)
    group = {i: 0 if i < 30 else i // 7 for i in range(60)}
    members = spark.createDataFrame([(i, b) for i in group for b in (1, 2) if b == 1 or i < 9], "node long, bucket long")
    cells = defaultdict(list)
    for r in near_duplicates._grid_cells(members, spark.createDataFrame(list(group.items()), "node long, group long")).collect():
        cells[r["cell"]].append((r["node"], r["side"], r["bucket"]))
    assert max(map(len, cells.values())) < 30 and {b for c in cells.values() for _, _, b in c} == {1}
    met = {(a, b) for c in cells.values() for a, x, _ in c for b, y, _ in c if x != y}
    assert {(a, b) for a in group for b in group if group[a] != group[b]} <= met


def test_sketches_merge():
    a, b = shingles(" ".join(map(str, range(300)))), shingles(" ".join(map(str, range(200, 900))))
    assert np.array_equal(np.maximum(sketch(a), sketch(b)), sketch(np.union1d(a, b)))
