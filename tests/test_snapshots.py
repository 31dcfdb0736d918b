"""Written tables are stored compactly."""

from __future__ import annotations

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dimforge.session import run_folder
from dimforge.sources.snapshots import SnapshotTable, TableSet, written_once


def in_version(ids):
    table = SnapshotTable(ids.sparkSession, run_folder(ids.sparkSession, "ids"))
    table.write(ids)
    return table.read()


def in_set(ids):
    tables = TableSet(ids.sparkSession, run_folder(ids.sparkSession, "ids"))
    tables.replace({"ids": ids})
    return tables.read("ids")


@pytest.mark.parametrize("write", [in_version, in_set, lambda ids: written_once(ids, "ids")])
def test_digests_take_little_more_than_half_their_length(spark, write):
    ids = spark.range(0, 20_000, 1, 1).select(F.md5(F.col("id").cast("string")).alias("id"))
    files = [pq.read_metadata(urlparse(f).path) for f in write(ids).inputFiles()]
    size = sum(m.row_group(i).column(0).total_compressed_size for m in files for i in range(m.num_row_groups))
    assert size < 20_000 * 32 * 0.65
