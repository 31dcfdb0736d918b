"""Splitting a large table by a list of keys that fit few of its rows.

A join would shuffle the whole table. Here every worker gets a bitmap of the keys' hashes first,
and only rows whose bit is set are joined with the list, so that the result stays exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap: at most 16 MB, however many keys there are.
BITS = 1 << 27


def possible(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """``rows`` with ``_possible``: true wherever ``key`` is in the only column of ``keys``, and by chance for a few others."""
    slot = lambda value: F.pmod(F.xxhash64(value), F.lit(BITS))
    bitmap = keys.select(slot(F.col(keys.columns[0])).alias("_slot")).groupBy(F.bitmap_bucket_number("_slot").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_bits"))
    place = F.bitmap_bit_position(slot(key))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    is_set = F.getbit(byte, (place % 8).cast("int")) == 1
    return rows.join(F.broadcast(bitmap), F.bitmap_bucket_number(slot(key)) == F.col("_bucket"), "left").select(
        *rows.columns, F.coalesce(is_set & key.isNotNull(), F.lit(False)).alias("_possible"))


def split_by_keys(rows: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` is in the only column of ``keys``, and all others, also those with a NULL key."""
    marked = possible(rows, key, keys)
    likely = marked.where("_possible").drop("_possible")
    listed = key == F.col(keys.columns[0])
    return likely.join(keys, listed, "left_semi"), marked.where("not _possible").drop("_possible").unionByName(
        likely.join(keys, listed, "left_anti"))
