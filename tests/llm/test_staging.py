"""Intermediate tables keep to the size of row groups that their callers ask for."""

from __future__ import annotations

from urllib.parse import urlparse

import pyarrow.dataset as ds
from pyspark.sql import functions as F

from dimforge.llm.staging import stage


def test_few_large_rows_are_written_in_small_row_groups(spark):
    rows = spark.range(0, 60, 1, 1).select("id", F.repeat(F.sha2(F.col("id").cast("string"), 256), 4_000).alias("value"))
    stored = stage(rows, "large-rows", 1 << 20)
    groups = [group for file in ds.dataset([urlparse(f).path for f in stored.inputFiles()]).get_fragments() for group in file.row_groups]
    assert max(group.total_byte_size for group in groups) < 3 << 20
    assert stored.count() == sum(group.num_rows for group in groups) == 60
