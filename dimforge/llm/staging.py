"""Intermediate tables on shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dimforge.session import run_folder

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside remove their shuffle files when they end, not when the session gets round to it."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def _written(df: DataFrame, path: str, group_bytes: int | None, by: tuple[str, ...]) -> DataFrame:
    # Otherwise a row group ends after 100 rows at the earliest, however large they are.
    options = {"parquet.page.size.row.check.min": 1}
    if group_bytes:
        options |= {"parquet.page.size.row.check.max": 1, "parquet.block.size": group_bytes}
    with _shuffles_removed(df.sparkSession):
        df.write.options(**options).partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, name: str, group_bytes: int | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir``, partitioned by the columns ``by``, and read it back.

    Later steps then start from stored rows: nothing upstream is computed twice,
    a lost executor costs no recomputation of it, and Spark knows the real size
    when it chooses between a broadcast and a shuffle. Tables with large values need smaller row groups
    (``group_bytes``), as tasks hold one at a time.
    """
    return _written(df, run_folder(df.sparkSession, name), group_bytes, by)


@contextmanager
def staged_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``stage``, for a table that nothing reads after the ``with`` block: its files go at the end."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    try:
        yield _written(df, path, None, ())
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
