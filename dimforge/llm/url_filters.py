"""URL filters: path rules, and a list of blocked hosts as a Bloom filter cascade.

A Bloom filter of the listed hosts also accepts a few others. As all hosts of the
corpus are known, those few can be found and put in a second filter, the listed hosts
that the second one wrongly accepts in a third, and so on until none is left. For
every host of the corpus the cascade then gives the exact answer from a few bits a key,
so pages are judged where they are read, without a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.staging import stage

HASHES = 5
BITS_PER_KEY = 8
#: Filters up to this size go to every worker; a larger list is joined instead.
MAX_FILTER_BYTES = 64 << 20
MAX_LEVELS = 40


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


def _places(h: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    """The bits of each key in a filter. Every level mixes the hashes anew, so keys that share all bits in one part in the next."""
    h = h + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    h ^= h >> np.uint64(31)
    low, high = h & np.uint64(0xFFFFFFFF), h >> np.uint64(32)
    return ((low + np.uint64(i) * high) % np.uint64(size) for i in range(HASHES))


def _set_bits(batches: Iterator[pa.RecordBatch], level: int, size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = np.unique(np.concatenate(list(_places(batch["h"].to_numpy().view(np.uint64), level, size))))
        words, first = np.unique(bits // np.uint64(64), return_index=True)
        values = np.bitwise_or.reduceat(np.uint64(1) << bits % np.uint64(64), first) if len(bits) else bits
        yield pa.RecordBatch.from_pydict({"word": pa.array(words.view(np.int64)), "bits": pa.array(values.view(np.int64))})


def _bits(keys: DataFrame, level: int, size: int) -> np.ndarray:
    """A filter of ``size`` bits of the column ``h``, as 64-bit words."""
    set_ = keys.select("h").mapInArrow(partial(_set_bits, level=level, size=size), "word long, bits long").groupBy("word").agg(
        F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(size // 64, np.int64)
    words[set_["word"].to_numpy()] = set_["bits"].to_numpy()
    return words.view(np.uint64)


def _accepts(bits: np.ndarray, level: int, h: np.ndarray) -> np.ndarray:
    found = np.ones(len(h), bool)
    for bit in _places(h, level, len(bits) * 64):
        found &= (bits[bit // np.uint64(64)] >> (bit % np.uint64(64))) & np.uint64(1) == 1
    return found


def _listed(levels: list[np.ndarray], h: np.ndarray) -> np.ndarray:
    """The first filter that refuses a key decides: the odd ones hold wrongly accepted keys."""
    answer, open_ = np.full(len(h), len(levels) % 2 == 1), np.ones(len(h), bool)
    for level, bits in enumerate(levels):
        refused = open_ & ~_accepts(bits, level, h)
        answer[refused] = level % 2 == 1
        open_ &= ~refused
    return answer


def _test(df: DataFrame, test) -> Column:
    """``test`` applied to the column ``h``, with its filters sent to each worker once."""
    shared = df.sparkSession.sparkContext.broadcast(test)

    @F.arrow_udf("boolean")
    def tested(h: pa.Array) -> pa.Array:
        kind, *args = shared.value
        return pa.array(kind(*args, h.to_numpy(zero_copy_only=False).view(np.uint64)))

    return tested("h")


def build_cascade(universe: DataFrame, listed: DataFrame) -> list[np.ndarray] | None:
    """Filters that tell the keys of ``listed`` from all others of ``universe`` (one string column ``key`` each).

    None if a filter would exceed ``MAX_FILTER_BYTES``, or if a listed key and another have one hash, which no filter tells apart. NULL keys are never listed.
    """
    keys = universe.where("key is not null").distinct().join(listed.distinct().withColumn("listed", F.lit(True)), "key", "left")
    hashed = stage(keys.select(F.xxhash64("key").alias("h"), F.col("listed").isNotNull().alias("listed")), "url-keys")
    inside, outside, levels = hashed.where("listed").select("h"), hashed.where("not listed").select("h"), []
    while (n := inside.count()):
        if len(levels) == MAX_LEVELS:
            return None
        size = -(-n * BITS_PER_KEY // 64) * 64
        if size // 8 > MAX_FILTER_BYTES:
            return None
        levels.append(_bits(inside, len(levels), size))
        wrong = outside.where(_test(outside, (_accepts, levels[-1], len(levels) - 1)))
        inside, outside = stage(wrong, "url-level"), inside
    return levels


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for NULL or without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _rule(rules: list[Rule]) -> Column:
    """The longest rule that fits ``host`` or a domain above it and the start of ``path``."""
    fits = lambda r: ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        found = F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: list[Rule], listed: DataFrame, url: str = "url", out: str = "judged") -> DataFrame:
    """Every row of ``pages`` with a struct ``out``: ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    The longest fitting rule decides; without one, a page is blocked if its host is a
    ``key`` of ``listed``. Rows without a host are allowed. Repeated rows get equal
    verdicts. An input column named ``out`` is replaced, all others are kept.
    """
    host, path = host_and_path(F.col(url))
    levels = build_cascade(pages.select(host.alias("key")), listed)
    rows = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    if levels is None:
        keys = listed.where("key is not null").distinct().select(F.col("key").alias("host"), F.lit(True).alias("hit"))
        tested = rows.join(keys, "host", "left").withColumn("hit", F.col("hit").isNotNull())
    else:
        hashed = rows.withColumn("h", F.xxhash64("host"))
        tested = hashed.withColumn("hit", _test(hashed, (_listed, levels)))
    by_list = F.when(F.col("hit"), "block").otherwise("allow")
    return tested.withColumn("rule", _rule(rules)).select(
        *(F.col("row")[c].alias(c) for c in pages.columns if c != out),
        F.struct("host", "path", "rule.rule", F.coalesce("rule.verdict", by_list).alias("verdict")).alias(out))
