"""Versioned Parquet snapshots: replace a table while readers keep the old one.

Overwriting a Parquet folder that the same plan reads deletes the data before
the new rows exist. Instead each write goes to a fresh, uniquely named folder,
and a one-row commit record naming it is appended only once the write (and any
check on it) succeeded. Readers take the highest committed version, so a
failed write or a refused check leaves the previous version readable. Nothing
is ever overwritten or deleted. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.session import run_folder


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def create_record(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that readers see whole or not at all; an existing one stays as it is."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    # Readers pass over names that begin with an underscore.
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{uuid.uuid4().hex}")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target):
        return
    out = fs.create(draft)
    out.write(text.encode("utf-8"))
    out.close()
    if not fs.rename(draft, target):
        raise OSError(f"could not create {path}")


class RecordFile:
    """A text file of records, one a line. Readers see each as soon as :meth:`add` returns.

    Creating a file takes far longer than adding a line. Only where the store shows
    a file's text no earlier than its end does each record get a file of its own.
    """

    def __init__(self, spark: SparkSession, path: str):
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        self._path = jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(conf)
        if self._fs.getUri().getScheme() == "file":
            # The usual local file system holds text back until it fills a checksummed block.
            uri, self._fs = self._fs.getUri(), jvm.org.apache.hadoop.fs.RawLocalFileSystem()
            self._fs.initialize(uri, conf)
        self._out = self._fs.create(self._path, False)
        self._shows = self._out.hasCapability("hflush")
        self._more = 0

    def add(self, text: str) -> None:
        self._out.write(f"{text}\n".encode("utf-8"))
        if self._shows:
            self._out.hflush()
        else:
            self._out.close()
            self._more += 1
            self._out = self._fs.create(self._path.suffix(f"-{self._more}"), False)

    def __enter__(self) -> RecordFile:
        return self

    def __exit__(self, *_) -> None:
        self._out.close()


#: Ids are hexadecimal digests, which take half the space in this form.
COMPRESSION = "zstd"


def written_once(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once to the shared folder for several later steps."""
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class SnapshotTable:
    """A table stored as ``<root>/v=<n>-<tag>`` folders plus a ``<root>/_commits`` log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # The latest commit this object wrote or read; with one writer per table
        # it stays current, so the log is read at most once per object.
        self._latest: dict | None = None

    def _latest_commit(self):
        if self._latest is not None:
            return self._latest
        log = f"{self.root}/_commits"
        if not path_exists(self.spark, log):
            return None
        row = self.spark.read.parquet(log).orderBy(F.col("version").desc()).limit(1).first()
        self._latest = None if row is None else row.asDict()
        return self._latest

    def version(self) -> int | None:
        """The highest committed version, or None for a table never written."""
        row = self._latest_commit()
        return None if row is None else int(row["version"])

    def exists(self) -> bool:
        return self.version() is not None

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a committed version, by default the latest."""
        row = self._latest_commit()
        if row is not None and version not in (None, row["version"]):
            row = self.spark.read.parquet(f"{self.root}/_commits").where(F.col("version") == version).first()
        if row is None:
            raise FileNotFoundError(f"no committed version {'' if version is None else f'{version} '}under {self.root}")
        return self.spark.read.parquet(row["path"])

    def stage(self, df: DataFrame, lookup: str | None = None) -> tuple[int, str]:
        """Write ``df`` as the next version without committing it.

        Queries for single values of the column ``lookup`` then skip the row groups
        that lack them, by Bloom filters in the files.

        Returns ``(version, path)``. Readers keep seeing the committed version
        until :meth:`commit` runs, so a staged version can be checked first.
        """
        current = self.version()
        v = 0 if current is None else current + 1
        path = f"{self.root}/v={v:06d}-{uuid.uuid4().hex[:8]}"
        filters = {f"parquet.bloom.filter.enabled#{lookup}": "true", "parquet.bloom.filter.adaptive.enabled": "true"} if lookup else {}
        df.write.mode("error").option("compression", COMPRESSION).options(**filters).parquet(path)
        return v, path

    def staged(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def commit(self, version: int, path: str, committed_at: _dt.datetime | None = None,
               tag: str | None = None) -> None:
        """Append the commit record that makes a staged version the current one.

        ``tag`` names what produced the version (such as a micro-batch id), so a
        replayed producer can see it already committed.
        """
        stamp = committed_at or _dt.datetime.now(_dt.timezone.utc)
        record = self.spark.createDataFrame(
            [(version, path, stamp, tag)],
            "version INT, path STRING, committed_at TIMESTAMP, tag STRING")
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
        self._latest = {"version": version, "path": path, "committed_at": stamp, "tag": tag}

    def has_tag(self, tag: str) -> bool:
        log = f"{self.root}/_commits"
        if not path_exists(self.spark, log):
            return False
        return bool(self.spark.read.parquet(log).where(F.col("tag") == tag).limit(1).collect())

    def adopt(self, path: str) -> int:
        """Commit an existing Parquet folder as the next version, by reference.

        The folder is only read, never changed, so a stored table can serve as
        the starting version without a copy.
        """
        current = self.version()
        v = 0 if current is None else current + 1
        self.commit(v, path)
        return v

    def write(self, df: DataFrame, committed_at: _dt.datetime | None = None,
              tag: str | None = None) -> int:
        """Write ``df`` as the next version and commit it; returns the new version."""
        v, path = self.stage(df)
        self.commit(v, path, committed_at, tag)
        return v

    def create_if_missing(self, empty: DataFrame) -> bool:
        """Create version 0 from ``empty`` unless the table exists; True if created."""
        if self.exists():
            return False
        self.write(empty)
        return True


def replace_checked(table: SnapshotTable, df: DataFrame, violations) -> int:
    """Stage ``df`` as the next version, run ``violations(staged)`` on the written
    rows, and commit only when it returns no row; returns the committed version.

    ``violations`` maps the staged DataFrame to a DataFrame of violations with a
    ``constraint`` column. A refused version stays uncommitted, so readers keep
    the previous one.
    """
    version, path = table.stage(df)
    bad = violations(table.staged(path)).limit(1).collect()
    if bad:
        raise ValueError(f"refusing to replace {table.root}: {bad[0]['constraint']} violated")
    table.commit(version, path)
    return version


class TableSet:
    """Several tables that change together.

    A small record ``<root>/versions/<n>`` names the folder that holds each table, and the highest
    one counts. All new tables are written before their record, so readers see either every old
    table or every new one, wherever a write fails. One writer per set is assumed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _latest(self) -> tuple[int, dict[str, str]]:
        if not path_exists(self.spark, f"{self.root}/versions"):
            return -1, {}
        records = self.spark.read.schema("version INT, paths MAP<STRING, STRING>").json(f"{self.root}/versions")
        row = records.orderBy(F.desc("version")).first()
        return row["version"], row["paths"]

    def adopt(self, paths: dict[str, str]) -> None:
        """Switch the named tables to existing Parquet folders, which are only read; other tables stay."""
        version, known = self._latest()
        record = json.dumps({"version": version + 1, "paths": known | paths})
        create_record(self.spark, f"{self.root}/versions/{version + 1:09d}", record)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._latest()[1][name])

    def replace(self, tables: dict[str, DataFrame]) -> None:
        """Write new rows for the named tables, then switch to all of them at once."""
        paths = {name: f"{self.root}/{name}/{uuid.uuid4().hex}" for name in tables}
        for name, rows in tables.items():
            rows.write.mode("error").option("compression", COMPRESSION).parquet(paths[name])
        self.adopt(paths)
