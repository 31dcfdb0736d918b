"""The language model: exact counts, probabilities that add up to one, and odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path

import pytest

from dimforge.llm import katz
from dimforge.llm.katz import KatzModel
from dimforge.session import shared_root


def texts(n=300):
    """Made-up sentences with frequent and rare words."""
    rng = random.Random(4)
    return [" ".join(f"w{int(rng.paretovariate(0.7)) % 500}" for _ in range(rng.randrange(12))) for _ in range(n)]


def test_counts_and_scores(spark):
    rows = [(i, t, 0) for i, t in enumerate(texts())]
    model = KatzModel(spark.createDataFrame(rows, "id long, text string, key long"))
    odd = [(1000, "never Seen words", 0), (1001, None, 0), (1002, "", 0), (None, "W1 w2", 0), (1002, "W1", 0)]
    got = model.score(spark.createDataFrame(rows + odd, "id long, text string, key long")).collect()
    assert len(got) == len(rows) + len(odd)
    count = Counter(w for _, t, _ in rows for w in [*t.lower().split(), ""])
    assert (model.train_tokens, model.distinct) == (sum(count.values()), len(count))
    by_id = {r["id"]: r for r in got if r["id"] != 1002}
    for i, t, _ in rows + odd[:2]:
        words = [*(t or "").lower().split(), ""]
        assert (by_id[i]["n_tokens"], by_id[i]["n_known"]) == (len(words), sum(w in count for w in words))
        assert by_id[i]["log_counts"] == pytest.approx(sum(math.log10(count[w] + 1) for w in words))
        assert by_id[i]["score"] < 0


def brute_force(trained: list[str]):
    """log10 P(word | word before) of a plain Katz model, with None before the first word."""
    split = [[*t.lower().split(), ""] for t in trained]
    words = Counter(w for t in split for w in t)
    pairs = Counter(p for t in split for p in zip([None, *t], t))
    def cut(counts):
        factors = katz.discounts(Counter(counts.values()))
        return {x: c * (factors[c - 1] if c <= katz.DISCOUNTED else 1) for x, c in counts.items()}
    single = {w: c / words.total() for w, c in cut(words).items()}
    after = {}
    for (before, word), c in cut(pairs).items():
        after.setdefault(before, {})[word] = c
    total = Counter(before for t in split for before in [None, *t[:-1]])
    def log_p(before, word):
        lower = single.get(word, 1 - sum(single.values()))
        if before not in after:
            return math.log10(lower)
        seen, n = after[before], total[before]
        n += sum(seen.values()) > n - 1e-9
        if word in seen:
            return math.log10(seen[word] / n)
        return math.log10(lower * (1 - sum(seen.values()) / n) / (1 - sum(single[w] for w in seen)))
    return log_p


@pytest.mark.parametrize("frequent", [1 << 20, 60, 0])
def test_scores_equal_a_plain_model(spark, monkeypatch, frequent):
    """Whether n-grams are sent to the workers or looked up."""
    monkeypatch.setattr(katz, "FREQUENT", frequent)
    trained = texts()
    scored = [*trained[:100], *(" ".join(reversed(t.split())) for t in trained[:100]), "never Seen words", "w1 never w1 never w1", "", None]
    got = KatzModel(spark.createDataFrame([(t,) for t in trained], "text string")).score(
        spark.createDataFrame(list(enumerate(scored)), "id long, text string")).collect()
    log_p = brute_force(trained)
    for r in got:
        words = [*(scored[r["id"]] or "").lower().split(), ""]
        assert r["score"] == pytest.approx(sum(map(log_p, [None, *words], words)), abs=1e-4)
    assert len(got) == len(scored)


def test_a_stored_pair_takes_a_few_bytes(spark):
    """Made-up texts in which hardly any pair occurs twice."""
    rng = random.Random(5)
    trained = [(" ".join(f"w{rng.randrange(20_000)}" for _ in range(500)),) for _ in range(400)]
    kept = lambda: sum(f.stat().st_size for f in Path(shared_root(spark)).rglob("*.parquet"))
    before = kept()
    KatzModel(spark.createDataFrame(trained, "text string"))
    assert kept() - before < 5 * 400 * 500


def test_probabilities_add_up_to_one():
    trained = texts()
    log_p, words = brute_force(trained), {w for t in trained for w in [*t.split(), "", "unknown"]}
    for before in [None, *sorted(words - {""})]:
        assert sum(10 ** log_p(before, w) for w in words) == pytest.approx(1)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "id long, text string")
    assert KatzModel(empty).score(empty).count() == 0
    assert KatzModel(empty).score(spark.createDataFrame([(1, "a b")], "id long, text string")).first()["n_known"] == 0
