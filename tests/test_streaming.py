"""Streaming results equal the batch results whatever the micro-batch boundaries,
and a stopped stream restarts from its checkpoint without losing or repeating rows.

The feed is staged here as several Parquet files in arrival order (by first
received_at, then file name), one file per micro-batch.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dimforge.plans import history_fold, marts
from dimforge.plans.reference_sql import reference_sql
from dimforge.sources.snapshots import SnapshotTable
from dimforge.sources.tables import read_table
from dimforge.streaming import feed_stream as S

from compare import assert_same, rows_of

CHUNKS = 5


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def same_rows(a, b):
    assert a.columns == b.columns
    assert sorted(rows_of(a), key=_key) == sorted(rows_of(b), key=_key)


@pytest.fixture(scope="module")
def staged(spark, small):
    """The small feed as CHUNKS files in arrival order; returns (folder, file paths)."""
    feed = read_table(spark, small, "visit_feed")
    files = feed.groupBy("feed_file").agg(F.min("received_at").alias("first_at"))
    order = files.withColumn("chunk", F.floor(
        (F.row_number().over(Window.orderBy("first_at", "feed_file")) - 1)
        * CHUNKS / F.count(F.lit(1)).over(Window.partitionBy())))
    chunked = feed.join(order.select("feed_file", "chunk"), "feed_file")
    root = tempfile.mkdtemp(prefix="staged-feed-")
    paths = []
    for c in range(CHUNKS):
        path = os.path.join(root, f"chunk={c}")
        chunked.where(F.col("chunk") == c).drop("chunk").select(*feed.columns) \
            .coalesce(1).write.parquet(path)
        paths.append(path)
    return root, paths


def _arrivals(paths, upto):
    """A folder holding the first ``upto`` chunk files, as if they had arrived."""
    folder = tempfile.mkdtemp(prefix="arrivals-")
    for i, p in enumerate(paths[:upto]):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(folder, f"{i:03d}-{name}"))
    return folder


def _add_arrivals(folder, paths, start, upto):
    for i, p in enumerate(paths[start:upto], start=start):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(folder, f"{i:03d}-{name}"))


def test_current_state_independent_of_batches_and_restart(spark, small, staged):
    _, paths = staged
    folder = _arrivals(paths, 2)
    root = tempfile.mkdtemp(prefix="stream-current-")
    table = SnapshotTable(spark, f"{root}/mart")
    result = S.current_state_stream(S.feed_stream(spark, folder, max_files_per_trigger=1))
    S.publish_each_batch(result, table, f"{root}/checkpoint")
    _add_arrivals(folder, paths, 2, CHUNKS)
    result = S.current_state_stream(S.feed_stream(spark, folder, max_files_per_trigger=1))
    S.publish_each_batch(result, table, f"{root}/checkpoint")
    assert table.version() >= CHUNKS - 1
    same_rows(table.read(), marts.current_projection(spark, small))


def test_raw_ingest_restart_loses_and_repeats_nothing(spark, small, staged):
    _, paths = staged
    folder = _arrivals(paths, 3)
    root = tempfile.mkdtemp(prefix="stream-raw-")
    S.raw_ingest(S.feed_stream(spark, folder, max_files_per_trigger=1), root)
    _add_arrivals(folder, paths, 3, CHUNKS)
    raw, quarantine = S.raw_ingest(S.feed_stream(spark, folder, max_files_per_trigger=1), root)
    got = spark.read.parquet(raw)
    assert got.count() == got.select("feed_row").distinct().count()
    same_rows(got, S.stream_raw_ingest(spark, small))
    total = read_table(spark, small, "visit_feed").count()
    assert got.count() + spark.read.parquet(quarantine).count() == total


def test_history_fold_equals_folding_at_once(spark, small, staged):
    _, paths = staged
    folder = _arrivals(paths, CHUNKS)
    root = tempfile.mkdtemp(prefix="stream-history-")
    history = SnapshotTable(spark, f"{root}/history")
    history.write(history_fold.start_state(read_table(spark, small, "patient_history")))
    S.fold_stream_into(history, S.feed_stream(spark, folder, max_files_per_trigger=1),
                       f"{root}/checkpoint")
    streamed = history.read().select(*marts.P.HISTORY_COLUMNS)
    at_once = history_fold.incremental_history_load(spark, small)
    same_rows(streamed, at_once)


def test_incremental_load_resumes_wherever_it_stopped(spark, small, tmp_path, monkeypatch):
    feed = read_table(spark, small, "visit_feed")
    files = [r["feed_file"] for r in feed.groupBy("feed_file").agg(F.min("received_at").alias("t"))
             .orderBy("t", "feed_file").limit(12).collect()]
    feed, log, left = feed.where(F.col("feed_file").isin(files)), str(tmp_path / "log"), []
    create = history_fold.create_record

    def stopping(spark, path, text):
        if text and not left:
            raise OSError("made-up failure")
        if text:
            left.pop()
        create(spark, path, text)

    stored = read_table(spark, small, "patient_history")
    monkeypatch.setattr(history_fold, "create_record", stopping)
    for done, commits in ((0, 0), (5, 5), (6, 1)):
        left[:] = [None] * commits
        with pytest.raises(OSError):
            history_fold.add_files(spark, feed, log)
        committed = [r["feed_file"] for r in history_fold.committed_files(spark, log).collect()]
        assert sorted(committed) == sorted(files[:done])
        so_far = feed.where(F.col("feed_file").isin(files[:done]))
        same_rows(history_fold.loaded_history(spark, stored, log), history_fold.fold_versions(
            history_fold.start_state(stored), history_fold.new_versions(so_far)).select(*marts.P.HISTORY_COLUMNS))
    monkeypatch.setattr(history_fold, "create_record", create)
    assert history_fold.add_files(spark, feed, log) == 6
    assert history_fold.add_files(spark, feed, log) == 0
    same_rows(history_fold.loaded_history(spark, stored, log), history_fold.fold_versions(
        history_fold.start_state(stored), history_fold.new_versions(feed)).select(*marts.P.HISTORY_COLUMNS))


def test_a_load_keeps_its_committed_files_in_one_record_file(spark, small, tmp_path):
    feed, log = read_table(spark, small, "visit_feed"), tmp_path / "log"
    files = [r["feed_file"] for r in feed.select("feed_file").distinct().orderBy("feed_file").limit(5).collect()]
    assert history_fold.add_files(spark, feed.where(F.col("feed_file").isin(files)), str(log)) == 5
    record, = [f for f in (log / "files").iterdir() if not f.name.startswith((".", "_"))]
    # Made up for the test: the load stopped in the middle of its last line.
    record.write_text(record.read_text()[:-8])
    assert [r["feed_file"] for r in history_fold.committed_files(spark, str(log)).collect()] == files[:4]
    assert history_fold.add_files(spark, feed.where(F.col("feed_file").isin(files)), str(log)) == 1


def test_counts_independent_of_batches(spark, small, staged):
    _, paths = staged
    folder = _arrivals(paths, CHUNKS)
    root = tempfile.mkdtemp(prefix="stream-counts-")
    rejects = SnapshotTable(spark, f"{root}/rejects")
    S.publish_each_batch(S.reject_counts_stream(S.feed_stream(spark, folder, max_files_per_trigger=1)),
                         rejects, f"{root}/checkpoints/rejects")
    assert_same(rejects.read(), small, reference_sql("stream_reject_counts"))
    visits = SnapshotTable(spark, f"{root}/visits")
    counts, _ = S.visit_counts_stream(S.feed_stream(spark, folder, max_files_per_trigger=1))
    S.publish_each_batch(counts, visits, f"{root}/checkpoints/visits")
    assert visits.version() == CHUNKS - 1
    assert_same(visits.read(), small, reference_sql("stream_visit_counts"))
