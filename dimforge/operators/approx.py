"""Approximate aggregates that stay cheap at any scale.

* Distinct counts use Spark's theta sketches (``theta_sketch_agg``), exact up to
  their nominal size and merged across map tasks.
* Quantiles use Spark's ``percentile_approx`` summaries.
* Frequent items (here) use a Misra-Gries summary per partition: each partition
  keeps at most ``counters`` items with counts under-estimated by at most
  ``rows_in_partition / (counters + 1)``; when more items are seen, the
  ``counters + 1``-th largest count is subtracted from every count and items
  reaching zero are dropped. Summing the partition summaries keeps the total
  error below ``N / (counters + 1)``, and only the summaries, never the rows,
  cross the network.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, column: str, counters: int = 2000) -> DataFrame:
    """``(item, approx_count)`` for items that may be frequent in ``column``.

    NULL values are ignored. ``approx_count`` never exceeds the true count and
    falls short of it by at most ``N / (counters + 1)`` for ``N`` non-NULL rows.
    """
    # Defined inside this function so it is shipped to executors by value,
    # with no import of this package needed there.
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        for batch in batches:
            vc = batch[column].dropna().value_counts()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > counters:
                cut = counts.nlargest(counters + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        if counts is not None and len(counts):
            yield pd.DataFrame({"item": counts.index.astype(str),
                                "approx_count": counts.values.astype("int64")})

    partial = df.select(column).mapInPandas(summarize, "item STRING, approx_count BIGINT")
    return partial.groupBy("item").agg(F.sum("approx_count").cast("bigint").alias("approx_count"))
