"""A Katz backoff language model of words, trained on and applied to whole corpora.

``P(w | h)`` is the discounted share of ``w`` among the words that followed ``h``, if the
pair was seen; else it backs off to ``P(w)`` times a weight of ``h`` that makes all
probabilities after ``h`` add up to one. ``P(w)`` does the same with the words seen and one
unknown word. Counts are discounted by Good-Turing estimates.

Every word and every pair of the training texts counts. The ``FREQUENT`` most frequent words and
pairs, a bounded number, go to every worker, so that no hot key is ever shuffled. All other pairs of
frequent words, by far the most n-grams, are counted and looked up in sorted blocks, which take a
few bytes a pair. Only n-grams with a rare word are rows of a table and looked up by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dimforge.llm.batches import in_pieces
from dimforge.llm.staging import stage, staged_for_now
from dimforge.sources.tables import read_table

FREQUENT = 1 << 20
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Text that is scored at once; what a task holds grows with it.
PIECE_BYTES = 4 << 20
#: Pairs that a task counts or looks up at once.
PART = 1 << 21
#: Packed keys that a task looks up at most in one part of the counted pairs.
SHARE_BYTES = 4 * PART
#: Row groups of the counted pairs.
BLOCK_BYTES = 8 << 20
_BITS = 20
# Words have numbers: frequent ones from 0 to FREQUENT - 1, all others a negative one made of their hash.
_RARE = np.iinfo(np.int64).min
# What can stand before a word besides words: the start of the text; nothing, for a word by itself; the mark of a text's own row.
_START, _ALONE, _TEXT = (1 << _BITS) + np.arange(3)

_LONG, _DOUBLE, _BINARY = pa.int64(), pa.float64(), pa.binary()
_BLOCK = {"part": pa.int32(), "keys": _BINARY, "counts": _BINARY}
BLOCKS = pa.schema(_BLOCK)
PAIRS = pa.schema({"before": _LONG, "word": _LONG, "count": _LONG, **_BLOCK})
DOC = pa.struct({"id": _LONG, "n_tokens": _LONG, "n_known": _LONG, "log_counts": _DOUBLE, "score": _DOUBLE})
_SCORED = {"row": _LONG, "before": _LONG, "word": _LONG, "times": pa.int32(), "doc": DOC}
SCORED = pa.schema(_SCORED)
SOUGHT = pa.schema({**_SCORED, "part": pa.int32(), "piece": _LONG, "keys": _BINARY, "rows": _BINARY})
ANSWERS = pa.schema({"piece": _LONG, "rows": _BINARY, "gains": _BINARY})


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a batch, A-Z lower-cased, with the end of each text; and how many each text has."""
    found = [[*(t.as_py() or "").encode("utf-8", "surrogatepass").lower().split(), b""] for t in texts]
    sizes = np.array([len(x) for x in found], np.int64)
    flat = (w for words in found for w in words)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, flat), np.uint64, sizes.sum()).view(np.int64), sizes


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands in sorted keys, and whether it does."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers. Their first bytes stand together, then their second ones and so on, as the last ones hardly differ."""
    return pa.compress(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: pa.Scalar) -> np.ndarray:
    """The numbers that :func:`packed` turned into ``data``."""
    planes = pa.input_stream(pa.BufferReader(data.as_buffer()), compression="zstd").read()
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def packed_sorted(numbers: np.ndarray) -> bytes:
    return packed(np.diff(numbers, prepend=0))


def unpacked_sorted(data: pa.Scalar) -> np.ndarray:
    return unpacked(data).cumsum()


def _joined(blocks: pa.ChunkedArray, unpack: Callable[[pa.Scalar], np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *map(unpack, blocks)])


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of the values of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values


def _filled(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Rows with NULL in the columns that are not given."""
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema], schema=schema)


class Words(NamedTuple):
    """The most frequent words: sorted hashes, log probabilities and counts. A word's number is its place.

    ``upto`` counts the occurrences of all words with smaller numbers, and in the end the starts of texts.
    """

    hash: np.ndarray
    log_p: np.ndarray
    count: np.ndarray
    upto: np.ndarray

    def pairs(self, words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the word before each word, and of the word."""
        place, known = _find(self.hash, words)
        number = np.where(known, place, words | _RARE)
        before = np.roll(number, 1)
        before[np.cumsum(sizes) - sizes] = _START
        return before, number

    def parts(self, keys: np.ndarray) -> tuple[np.ndarray, list[slice]]:
        """Cuts sorted keys of pairs into parts that hold about ``PART`` of the training texts' pairs each.

        A pair's part follows from how often the words before it occur. The pairs after one word spread like all words.
        """
        before, word = keys >> _BITS, keys & (1 << _BITS) - 1
        place = self.upto[before] + (self.upto[before + 1] - self.upto[before]) * (self.upto[word] / self.upto[-1])
        part = (place / PART).astype(np.int32)
        first = np.flatnonzero(np.diff(part, prepend=-1))
        return part[first], [slice(a, b) for a, b in zip(first, [*first[1:], len(part)])]


def _distinct(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the distinct rows, in order of the columns, and how often each occurs."""
    order = np.lexsort(columns[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.any([np.diff(c[order]) != 0 for c in columns], axis=0)
    first = np.flatnonzero(new)
    return order[first], np.diff(np.append(first, len(order)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in in_pieces(batches):
        values, counts = np.unique(tokens(piece["text"])[0], return_counts=True)
        yield pa.RecordBatch.from_pydict({"key": pa.array(values), "count": pa.array(counts, pa.int64())})


def _count_pairs(batches: Iterator[pa.RecordBatch], words: Broadcast) -> Iterator[pa.RecordBatch]:
    """A block for each part of the pairs of frequent words, and a row for each other pair."""
    for piece in in_pieces(batches):
        before, word = words.value.pairs(*tokens(piece["text"]))
        frequent = (before >= 0) & (word >= 0)
        keys, counts = np.unique(before[frequent] << _BITS | word[frequent], return_counts=True)
        parts, slices = words.value.parts(keys)
        yield _filled(PAIRS, part=parts, keys=[packed_sorted(keys[s]) for s in slices], counts=[packed(counts[s]) for s in slices])
        before, word = before[~frequent], word[~frequent]
        at, counts = _distinct(before, word)
        yield _filled(PAIRS, before=before[at], word=word[at], count=counts)


def _add_blocks(blocks: pa.Table) -> pa.Table:
    """The blocks of one part as one."""
    keys, counts = _summed(_joined(blocks["keys"], unpacked_sorted), _joined(blocks["counts"], unpacked))
    return pa.Table.from_batches([_filled(BLOCKS, part=blocks["part"][:1].combine_chunks(), keys=[packed_sorted(keys)], counts=[packed(counts)])])


def _of_blocks(blocks: DataFrame, use: Callable[[np.ndarray, np.ndarray], dict], **schema: pa.DataType) -> DataFrame:
    """The rows that ``use`` makes of the keys and counts of each block."""
    schema = pa.schema(schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch["keys"], batch["counts"]):
                yield _filled(schema, **use(unpacked_sorted(keys), unpacked(counts)))

    return blocks.select("keys", "counts").mapInArrow(rows, from_arrow_schema(schema))


def _add_known(batches: Iterator[pa.RecordBatch], words: Broadcast, after: Broadcast | None) -> Iterator[pa.RecordBatch]:
    """Adds ``known``: what the workers know of the word's log probability and of the value that ``after`` has for the word before."""
    for batch in batches:
        before, word = batch["before"].to_numpy(), batch["word"].to_numpy()
        known = np.zeros(len(batch))
        known[word >= 0] = words.value.log_p[word[word >= 0]]
        if after is not None:
            known[before >= 0] += after.value[before[before >= 0]]
        yield batch.append_column("known", pa.array(known))


def discounts(numbers: dict[int, int]) -> list[float]:
    """Good-Turing discount factors of the counts 1 to ``DISCOUNTED``, from how many n-grams have each count.

    Where the numbers are too irregular for a factor between 0 and 1, half an occurrence is taken off.
    """
    n = [0, *(numbers.get(r, 0) for r in range(1, DISCOUNTED + 2))]
    rest = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
    found = []
    for r in range(1, DISCOUNTED + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if n[r] and rest < 1 else 0.0
        found.append(factor if 0 < factor < 1 else 1 - 0.5 / r)
    return found


def _discounted(factors: list[float]) -> Column:
    """A count after its discount."""
    return F.col("count") * F.coalesce(F.get(F.array(*map(F.lit, factors)), (F.col("count") - 1).cast("int")), F.lit(1.0))


def _taken_off(counts: np.ndarray, factors: list[float]) -> np.ndarray:
    """Like :func:`_discounted`, for an array."""
    return counts * np.array([*factors, 1.0])[np.minimum(counts, DISCOUNTED + 1) - 1]


def _numbers(counts: DataFrame) -> dict[int, int]:
    """How many keys have each count: one row for each distinct count. Each row stands for ``n`` keys, or one."""
    n = F.sum("n") if "n" in counts.columns else F.count(F.lit(1))
    return {r["count"]: r["n"] for r in counts.groupBy("count").agg(n.alias("n")).collect()}


def _least(numbers: dict[int, int], most: int) -> int:
    """The smallest count that at most ``most`` keys reach."""
    reached, least = 0, max(numbers, default=0) + 1
    for count in sorted(numbers, reverse=True):
        reached += numbers[count]
        if reached > most:
            break
        least = count
    return least


class KatzModel:
    """A model trained on the column ``text`` of ``docs``. Without any text, every word is unknown and certain."""

    def __init__(self, docs: DataFrame):
        self.spark = docs.sparkSession
        docs = docs.select("text")
        words = docs.mapInArrow(_count_words, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))
        with staged_for_now(words, "word-counts") as words:
            rare = self._learn_words(words)
            found = docs.mapInArrow(partial(_count_pairs, words=self.words), from_arrow_schema(PAIRS))
            with staged_for_now(found, "pairs") as found:
                blocks = found.where("part is not null").select("part", "keys", "counts")
                self.blocks = stage(blocks.groupBy("part").applyInArrow(_add_blocks, from_arrow_schema(BLOCKS)), "pair-blocks", BLOCK_BYTES)
                pairs = found.where("part is null").groupBy("before", "word").agg(F.sum("count").alias("count"))
                with staged_for_now(pairs, "pair-counts") as pairs:
                    self._learn_pairs(pairs, rare)

    def _learn_words(self, counts: DataFrame) -> DataFrame:
        """Sends the frequent words to the workers and returns the others: number, count and log probability."""
        numbers = _numbers(counts)
        self.train_tokens, self.distinct = sum(c * n for c, n in numbers.items()), sum(numbers.values())
        factors = discounts(numbers)
        kept = sum(c * n * (factors[c - 1] if c <= DISCOUNTED else 1.0) for c, n in numbers.items())
        # Where nothing is discounted, one more occurrence makes room for the unknown word.
        total = self.train_tokens + (kept >= self.train_tokens)
        self.unknown = float(np.log10(1 - kept / total))
        words = counts.withColumn("log_p", F.log10(_discounted(factors) / total))
        often = F.col("count") >= _least(numbers, FREQUENT)
        frequent = words.where(often).toArrow().sort_by("key")
        key, log_p, count = (frequent[c].to_numpy().astype(t) for c, t in (("key", np.int64), ("log_p", float), ("count", np.int64)))
        upto = np.full(_START + 2, float(count.sum()))
        upto[:len(count)] = np.cumsum(count) - count
        # Texts start as often as they end.
        upto[-1] += count[key == tokens(pa.array([""]))[0]].sum()
        self.words = self.spark.sparkContext.broadcast(Words(key, log_p, count, upto))
        return words.where(~often).select(F.col("key").bitwiseOR(F.lit(int(_RARE))).alias("word"), "count", "log_p")

    def _learn_pairs(self, pairs: DataFrame, rare: DataFrame) -> None:
        """Writes the table of n-grams with a rare word and sends the frequent pairs and backoff weights to the workers.

        The table tells what a seen n-gram adds to the score of one that isn't. A word by itself brings the
        weight for the word after it, too.
        """
        def numbers_of(_, counts):
            count, n = np.unique(counts, return_counts=True)
            return {"count": count, "n": n}
        numbers = _numbers(pairs.select("count", F.lit(1).cast("long").alias("n")).unionByName(
            _of_blocks(self.blocks, numbers_of, count=_LONG, n=_LONG)))
        self.factors = discounts(numbers)
        discounted = _discounted(self.factors)
        with staged_for_now(self._histories(self._with_known(pairs, rare), discounted), "histories") as histories:
            self.weights, self.after = self._sent(histories, "weight"), self._sent(histories, "after")
            gains = self._with_known(pairs, rare, histories).select(
                "before", "word", "count", (F.log10(discounted) - F.col("known")).cast("float").alias("gain"))
            alone = rare.join(histories.withColumnRenamed("before", "word"), "word", "left").select(
                F.lit(int(_ALONE)).alias("before"), "word", "count",
                (F.col("log_p") - self.unknown + F.coalesce("weight", F.lit(0.0))).cast("float").alias("gain"))
            self.ngrams = stage(alone.withColumn("order", F.lit(1)).unionByName(gains.withColumn("order", F.lit(2))), "n-grams", by=("order",))
        least = _least(numbers, FREQUENT)
        top = _of_blocks(self.blocks, lambda keys, counts: {"key": keys[counts >= least], "count": counts[counts >= least]},
                         key=_LONG, count=_LONG).toArrow().sort_by("key")
        keys, counts = (top[c].to_numpy().astype(np.int64) for c in ("key", "count"))
        self.pairs = self.spark.sparkContext.broadcast((keys, _gains(keys, counts, self.factors, self.words.value, self.after.value)))

    def _with_known(self, pairs: DataFrame, rare: DataFrame, histories: DataFrame | None = None) -> DataFrame:
        """``pairs`` with ``known``: the word's log probability, and with ``histories`` also ``after`` of the word before."""
        joined = pairs.mapInArrow(partial(_add_known, words=self.words, after=None if histories is None else self.after),
                                  "before long, word long, count long, known double").join(rare.select("word", "log_p"), "word", "left")
        known = F.col("known") + F.coalesce("log_p", F.lit(0.0))
        if histories is not None:
            joined = joined.join(histories.where("before < 0").select("before", "after"), "before", "left")
            known += F.coalesce("after", F.lit(0.0))
        return joined.select("before", "word", "count", known.alias("known"))

    def _histories(self, pairs: DataFrame, discounted: Column) -> DataFrame:
        """For every word with a word after it, and the start: its log backoff ``weight``, and ``after``, the weight and its log count.

        ``pairs`` are those with a rare word.
        """
        words, factors = self.words, self.factors

        def sums_of(keys, counts):
            before = keys >> _BITS
            first = np.flatnonzero(np.diff(before, prepend=-1))
            parts = {"n": counts, "kept": _taken_off(counts, factors), "lower": 10 ** words.value.log_p[keys & (1 << _BITS) - 1]}
            return {"before": before[first]} | {name: np.add.reduceat(x, first) for name, x in parts.items()}

        rows = pairs.select("before", F.col("count").alias("n"), discounted.alias("kept"), F.pow(F.lit(10.0), "known").alias("lower"))
        sums = rows.unionByName(_of_blocks(self.blocks, sums_of, before=_LONG, n=_LONG, kept=_DOUBLE, lower=_DOUBLE)).groupBy("before").agg(
            *(F.sum(c).alias(c) for c in ("n", "kept", "lower")))
        total = F.col("n") + (F.col("kept") > F.col("n") - 1e-9).cast("int")
        weight = F.log10(1 - F.col("kept") / total) - F.log10(1 - F.col("lower"))
        return sums.select("before", weight.alias("weight"), (weight + F.log10(total)).alias("after"))

    def _sent(self, histories: DataFrame, column: str) -> Broadcast:
        """A column of the frequent words and the start, by number, on every worker."""
        some = histories.where("before >= 0").select("before", column).toArrow()
        values = np.zeros(_START + 1)
        values[some["before"].to_numpy()] = some[column].to_numpy()
        return self.spark.sparkContext.broadcast(values)

    def score(self, docs: DataFrame) -> DataFrame:
        """``id``, ``n_tokens``, ``n_known``, ``log_counts`` and ``score`` for every row of ``docs`` (``id``, ``text``).

        ``score`` is the log10 probability of the text and its end, ``log_counts`` the sum of
        log10(count + 1). NULL texts count as empty; rows that share an id are scored apart.
        """
        rows = docs.select(F.monotonically_increasing_id().alias("row"), "id", "text").mapInArrow(
            partial(_scored, words=self.words, pairs=self.pairs, weights=self.weights, unknown=self.unknown), from_arrow_schema(SOUGHT))
        with staged_for_now(rows, "sought") as rows:
            return stage(self._summed_up(rows), "scores")

    def _summed_up(self, rows: DataFrame) -> DataFrame:
        """Every text's sums over what :func:`_scored` tells and what is looked up for it."""
        blocks = rows.where("part is not null").select("part", "piece", "keys", "rows")
        # If far more is looked up than was counted, several tasks share the blocks of a part.
        most = blocks.groupBy("part").agg(F.sum(F.octet_length("keys")).alias("size")).agg(F.max("size")).first()[0] or 0
        shares = 1 + most // SHARE_BYTES
        answer = partial(_answered, words=self.words, after=self.after, factors=self.factors)
        gains = blocks.withColumn("share", F.pmod(F.hash("piece"), F.lit(shares))).groupBy("part", "share").cogroup(
            self.blocks.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))).groupBy("part", "share")
        ).applyInArrow(lambda sought, counted: answer(sought, counted), from_arrow_schema(ANSWERS)).groupBy("piece").applyInArrow(_by_row, from_arrow_schema(SCORED))
        # Only words by themselves need their count.
        count = F.when(F.col("order") == 1, F.col("count"))
        found = rows.where("part is null").drop("part", "piece", "keys", "rows").unionByName(gains).join(
            self.ngrams.select("before", "word", "gain", count.alias("count")), ["before", "word"], "left")
        add = lambda told, looked_up: F.coalesce(F.sum(F.coalesce(told, F.col("times") * looked_up)), F.lit(0))
        return found.groupBy("row").agg(
            F.max("doc.id").alias("id"), F.sum("doc.n_tokens").alias("n_tokens"),
            add("doc.n_known", F.col("count").isNotNull().cast("long")).alias("n_known"),
            add("doc.log_counts", F.log10(F.col("count") + 1)).alias("log_counts"),
            add("doc.score", F.col("gain").cast("double")).alias("score")).drop("row")


def _gains(keys: np.ndarray, counts: np.ndarray, factors: list[float], words: Words, after: np.ndarray) -> np.ndarray:
    """What seen pairs of frequent words add to the score of pairs that aren't seen."""
    known = words.log_p[keys & (1 << _BITS) - 1] + after[keys >> _BITS]
    # In single precision, like the gains in the table of n-grams.
    return (np.log10(_taken_off(counts, factors)) - known).astype(np.float32).astype(float)


def _answered(sought: pa.Table, counted: pa.Table, words: Broadcast, after: Broadcast, factors: list[float]) -> pa.Table:
    """For each block of pairs looked up in one part: the rows with seen pairs, and what these add to each row's score."""
    known, counts = _joined(counted["keys"], unpacked_sorted), _joined(counted["counts"], unpacked)
    pieces, rows, gains = [], [], []
    for piece, keys, of in zip(sought["piece"], sought["keys"], sought["rows"]):
        keys = unpacked_sorted(keys)
        at, seen = _find(known, keys)
        if seen.any():
            row, gain = _summed(unpacked(of)[seen], _gains(keys[seen], counts[at[seen]], factors, words.value, after.value))
            pieces.append(piece.as_py())
            rows.append(packed_sorted(row))
            gains.append(gain.astype("<f4").tobytes())
    return pa.Table.from_batches([_filled(ANSWERS, piece=pieces, rows=rows, gains=gains)])


def _by_row(answers: pa.Table) -> pa.Table:
    """One row a text with all that pairs looked up add to its score."""
    gains = np.concatenate([np.frombuffer(g.as_buffer(), "<f4") for g in answers["gains"]]).astype(float)
    row, gain = _summed(_joined(answers["rows"], unpacked_sorted), gains)
    none = np.zeros(len(row), np.int64)
    doc = pa.StructArray.from_arrays([pa.nulls(len(row), _LONG), pa.array(none), pa.array(none), pa.array(none.astype(float)), pa.array(gain)], fields=[*DOC])
    return pa.Table.from_batches([_filled(SCORED, row=row, before=none + _TEXT, word=row, times=none + 1, doc=doc)])


def _scored(batches: Iterator[pa.RecordBatch], words: Broadcast, pairs: Broadcast, weights: Broadcast, unknown: float) -> Iterator[pa.RecordBatch]:
    """What frequent n-grams tell of each text, and what must be looked up for it.

    The former is one row a text. The latter are blocks for the pairs of frequent words, and a row for each other n-gram of a text.
    """
    common, (often, gains), weight = words.value, pairs.value, weights.value
    for batch in in_pieces(batches, most=PIECE_BYTES):
        found, sizes = tokens(batch["text"])
        before, word = common.pairs(found, sizes)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        known, follows = word >= 0, before >= 0
        value = np.full(len(found), unknown)
        value[known] = common.log_p[word[known]]
        value[follows] += weight[before[follows]]
        at, frequent = _find(often, np.where(known & follows, before << _BITS | word, -1))
        value[frequent] += gains[at[frequent]]
        add = lambda values, where=slice(None): np.bincount(doc[where], values, len(sizes)).astype(float)
        told = pa.StructArray.from_arrays([
            batch["id"].cast(pa.int64()), pa.array(sizes), pa.array(add(known).astype(np.int64)),
            pa.array(add(np.log10(common.count[word[known]] + 1.0), known)), pa.array(add(value))],
            fields=[*DOC])

        row = batch["row"].to_numpy()
        both = known & follows
        keys, of = (before << _BITS | word)[both & ~frequent], row[doc[both & ~frequent]]
        order = np.argsort(keys, kind="stable")
        keys, of = keys[order], of[order]
        parts, slices = common.parts(keys)
        yield _filled(SOUGHT, part=parts, piece=np.full(len(parts), row[0]), keys=[packed_sorted(keys[s]) for s in slices], rows=[packed(of[s]) for s in slices])

        sought = [np.concatenate(parts) for parts in (
            (np.full((~known).sum(), _ALONE), before[~both]), (word[~known], word[~both]), (doc[~known], doc[~both]))]
        at, times = _distinct(*sought)
        before, word, doc = (x[at] for x in sought)
        yield _filled(
            SOUGHT, row=np.concatenate([row, row[doc]]), before=np.concatenate([np.full(len(row), _TEXT), before]),
            word=np.concatenate([row, word]), times=np.concatenate([np.ones(len(row), np.int64), times]),
            doc=pa.concat_arrays([told, pa.nulls(len(at), told.type)]))


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them, beside that of an add-one word model."""
    docs = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    held_out = F.coalesce(F.crc32(F.col("id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = KatzModel(docs.where(~held_out))
    base = F.col("log_counts") - F.col("n_tokens") * float(np.log10(model.train_tokens + model.distinct + 1))
    return model.score(docs).select(
        F.col("id").alias("doc_id"), held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
