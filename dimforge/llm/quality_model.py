"""A quality classifier: a generalised additive model with pairwise interactions.

The score of a text is a sum of table entries, one for each feature and one for each of
a few pairs of features, looked up by the bin that the feature's value falls in. The
tables are learned by boosting: the features take turns, and each turn adds a small
step, a tree with few leaves over one feature's bins, towards the labels.
Every table can be read as a curve, so each verdict can be explained.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.sources.tables import read_table

#: The model is fitted to at most this many labelled texts, picked by a hash of their ids.
MAX_TRAINING_ROWS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE = 60, 30, 0.2
FEATURES = ("words", "word_length", "capitals", "digits", "marks", "symbols", "wide", "distinct_words", "commonest_word",
            "repeated_neighbours", "repeated_triples", "repeated_lines", "words_per_line", "short_words", "marks_alone")
_CLASS = np.zeros(256, np.int64)
for _i, _chars in enumerate((r"A-Z", r"0-9", r".,;:!?'\"()\-", r"#*$%&|<>@=+/\\_~^{}\[\]`", r"\x80-\xff"), 1):
    _CLASS[[b for b in range(256) if re.match(f"[{_chars}]", chr(b))]] = _i


def features(text: str | None) -> list[float]:
    """The measures of ``FEATURES``: mostly shares, all 0 for a text without words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, counts = len(words), Counter(words)
    kinds = np.bincount(_CLASS[np.frombuffer(data, np.uint8)], minlength=6) / len(data)
    lines = [x for x in data.split(b"\n") if x.strip()]
    return [np.log1p(n), sum(map(len, words)) / n, *kinds[1:], len(counts) / n**0.8, max(counts.values()) / n,
            sum(map(bytes.__eq__, words, words[1:])) / n, 1 - len(set(zip(words, words[1:], words[2:]))) / max(1, n - 2),
            1 - len(set(lines)) / len(lines), np.log1p(n / len(lines)), sum(len(w) < 4 for w in words) / n,
            sum(not w.isalnum() and len(w) == 1 for w in words) / n]


def _table(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Step values by bin of a tree with up to three leaves, from the gradient and curvature sums of the bins."""
    gain = lambda g, h: g * g / (h + 1.0)
    edges = [0, len(g)]
    for _ in range(2):
        best = (1e-6, None)
        for a, b in zip(edges, edges[1:]):
            left_g, left_h = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
            if len(left_g):
                gains = gain(left_g, left_h) + gain(g[a:b].sum() - left_g, h[a:b].sum() - left_h) - gain(g[a:b].sum(), h[a:b].sum())
                best = max(best, (gains.max(), a + 1 + int(gains.argmax())), key=lambda x: x[0])
        if best[1] is None:
            break
        edges = sorted([*edges, best[1]])
    return np.concatenate([np.full(b - a, g[a:b].sum() / (h[a:b].sum() + 1.0)) for a, b in zip(edges, edges[1:])])


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and step values of the best tree that cuts both features of a pair once."""
    sums = [np.cumsum(np.cumsum(x, 0), 1) for x in (g, h)]
    parts = []
    for s in sums:
        a, b, c = s[:-1, :-1], s[:-1, -1:], s[-1:, :-1]
        parts.append(np.stack([a, b - a, c - a, s[-1, -1] - b - c + a]))
    gains = (parts[0] ** 2 / (parts[1] + 1.0)).sum(axis=0)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    values = (parts[0] / (parts[1] + 1.0))[:, i, j]
    step = np.empty(g.shape)
    step[:i + 1, :j + 1], step[:i + 1, j + 1:], step[i + 1:, :j + 1], step[i + 1:, j + 1:] = values
    return float(gains[i, j]), step


class AdditiveModel:
    """Lookup tables by feature and by pair of features, fitted to rows of ``FEATURES`` with labels 0 or 1."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.cuts = [np.unique(np.quantile(c, np.arange(1, BINS) / BINS)) if len(c) else np.empty(0) for c in x.T]
        share = (y.sum() + 1) / (len(y) + 2)
        self.start = float(np.log(share / (1 - share)))
        self.tables = [np.zeros(BINS) for _ in self.cuts]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        if not 0 < y.sum() < len(y):
            return
        bins, total = self._bins(x), np.full(len(y), self.start)

        def slopes(where: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return np.bincount(where, y - p, n), np.bincount(where, p * (1 - p), n)

        for _ in range(ROUNDS):
            for f, table in enumerate(self.tables):
                step = RATE * _table(*slopes(bins[f], BINS))
                table += step
                total += step[bins[f]]
        grid = lambda i, j: bins[i] * PAIR_BINS // BINS * PAIR_BINS + bins[j] * PAIR_BINS // BINS
        tree = lambda i, j: _quadrants(*(s.reshape(PAIR_BINS, PAIR_BINS) for s in slopes(grid(i, j), PAIR_BINS**2)))
        chosen = sorted(combinations(range(len(bins)), 2), key=lambda p: -tree(*p)[0])[:PAIRS]
        self.pairs = {p: np.zeros((PAIR_BINS, PAIR_BINS)) for p in chosen}
        for _ in range(PAIR_ROUNDS):
            for p, table in self.pairs.items():
                step = RATE * tree(*p)[1]
                table += step
                total += step.ravel()[grid(*p)]

    def _bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(cuts, c, side="right") for cuts, c in zip(self.cuts, x.T)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row."""
        bins = self._bins(x)
        total = self.start + sum(t[b] for t, b in zip(self.tables, bins))
        for (i, j), table in self.pairs.items():
            total = total + table[bins[i] * PAIR_BINS // BINS, bins[j] * PAIR_BINS // BINS]
        return 1 / (1 + np.exp(-total))


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"label": batch["label"], "x": pa.array(
            [features(t.as_py()) for t in batch["text"]], pa.list_(pa.float64()))})


def fit(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality",
        max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """A model of the texts of ``docs`` with a row in ``labels``.

    At most ``max_rows`` labels are used, those with the smallest hashes of their
    ids, so the sample is the same on every run and goes to the session as a whole.
    Labels that are NULL or belong to no text are passed over. With labels of one
    kind or none, every text gets the same score.
    """
    sample = labels.where(F.col(id).isNotNull() & F.col(label).isNotNull()).select(
        F.col(id).alias("id"), F.col(label).cast("double").alias("label")).orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id").select("label", "text")
    found = rows.mapInArrow(_measured, "label double, x array<double>").toArrow()
    x = np.array(found["x"].to_pylist(), float).reshape(-1, len(FEATURES))
    y = found["label"].to_numpy()
    order = np.lexsort([*x.T, y])  # sums then don't depend on the order in which tasks end
    return AdditiveModel(x[order], y[order])


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Probability that a text is of good quality; NULL counts as an empty text."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array([features(t.as_py()) for t in texts], float).reshape(-1, len(FEATURES))))

    return scored(text)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, from a model that never saw the held-out quarter of labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
