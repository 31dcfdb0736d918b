"""Purging patients: what stays, what a failed write leaves, and that a second purge finds nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimforge.plans.retention import CURRENT, FEED, HISTORY, KEEP_FROM, purge_patients
from dimforge.sources.snapshots import TableSet
from dimforge.sources.tables import read_table, table_path


@pytest.fixture
def tables(spark, small, tmp_path):
    found = TableSet(spark, str(tmp_path))
    found.adopt({t: table_path(small, t) for t in (FEED, CURRENT, HISTORY)})
    return found


def counts(tables):
    return {t: tables.read(t).count() for t in (FEED, CURRENT, HISTORY)}


def test_purged_rows_add_up(tables):
    before = counts(tables)
    gone = purge_patients(tables, KEEP_FROM).agg(F.sum("feed_rows"), F.sum("current_rows"), F.sum("history_rows")).first()
    after = counts(tables)
    assert gone[0] and [before[t] - after[t] for t in (FEED, CURRENT, HISTORY)] == list(gone)
    assert purge_patients(tables, KEEP_FROM).count() == 0 and counts(tables) == after


@pytest.mark.parametrize("failing", [FEED, CURRENT, HISTORY])
def test_a_failed_write_changes_no_table(spark, small, tables, failing):
    broken = {t: tables.read(t).limit(1) for t in (FEED, CURRENT, HISTORY)}
    broken[failing] = broken[failing].withColumn("x", F.raise_error(F.lit("made to fail")).cast("int"))
    with pytest.raises(Exception, match="made to fail"):
        tables.replace(broken)
    assert counts(tables) == {t: read_table(spark, small, t).count() for t in (FEED, CURRENT, HISTORY)}


def test_undated_and_keyless_rows_stay(spark, tmp_path):
    """Feed rows made up for the test."""
    feed = spark.createDataFrame([(" k1 ", "2020-1-5"), ("k1", "soon"), ("K1", "2024-01-01"), (None, "2019-01-01"), (" ", "2019-01-01"), ("k2", None)],
                                 "insurance_number string, last_visit_date string")
    tables = TableSet(spark, str(tmp_path))
    tables.replace({FEED: feed, CURRENT: spark.createDataFrame([], "id string"),
                    HISTORY: spark.createDataFrame([], "patient_id string, valid_from date")})
    row, = purge_patients(tables, dt.date(2023, 1, 1)).collect()
    assert tuple(row)[1:] == (dt.date(2020, 1, 5), 0, 0, 2)
    assert sorted(map(str, (r[0] for r in tables.read(FEED).collect()))) == [" ", "K1", "None", "k2"]
