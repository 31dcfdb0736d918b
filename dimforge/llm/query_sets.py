"""Searching for a stated set of queries: taking them in parts that fit into every task, and keeping their best results."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.staging import stage


def query_sets(queries: DataFrame, most: int) -> Iterator[pa.Table]:
    """The rows of ``queries`` in sets of about ``most``, one after another; a single empty set if there are none."""
    dealt = stage(queries.withColumn("_deal", F.xxhash64(F.monotonically_increasing_id())), "queries")
    sets = -(-dealt.count() // most) or 1
    for number in range(sets):
        yield dealt.where(F.pmod("_deal", F.lit(sets)) == number).drop("_deal").toArrow()


class Best:
    """The ``k`` best results of each query so far."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.score = np.full((queries, k), -np.inf)
        self.id = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        """Take in results of some queries; ``query`` is sorted. Of equal scores, smaller ids are better."""
        touched, start = np.unique(query, return_index=True)
        for q, a, b in zip(touched, start, [*start[1:], len(query)]):
            scores, found = np.concatenate([self.score[q], score[a:b]]), np.concatenate([self.id[q], ids[a:b]])
            order = np.lexsort((found, -scores))[:self.k]
            self.score[q], self.id[q] = scores[order], found[order]
