"""Load strategies end to end on two small deliveries, refused writes, dense ids,
and value-level rules.

Every row below is made up for the test: five patients A-E, two deliveries.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from dimforge.functions.text import clean, parse_ymd, valid_email
from dimforge.operators import merge
from dimforge.operators.quality import Check, run_checks
from dimforge.plans import control as CTL
from dimforge.plans import patients as P
from dimforge.plans.patients import FEED_COLUMNS

RUN_AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def feed_row(row_no, key, visit, address, gender):
    values = {c: None for c in FEED_COLUMNS}
    values.update(first_name="Pat", last_name=key, birth_date="1980-01-01", gender=gender,
                  address=address, email=f"{key.lower()}@example.org", insurance_number=key,
                  phone_number="555-0100", marital_status="single", nationality="Nowhere",
                  last_visit_date=f"2024-{visit}")
    return (row_no, "file.csv", RUN_AT, *[values[c] for c in FEED_COLUMNS])


FEED_SCHEMA = "feed_row BIGINT, feed_file STRING, received_at TIMESTAMP, " + P.FEED_TEXT_SCHEMA

LOAD_1 = [("A", "01-10", "a1", "female"), ("A", "03-01", "a2", "female"),
          ("B", "02-01", "b1", "male"), ("C", "02-05", "c1", "male"),
          ("E", "01-01", "e1", "male"), ("E", "06-01", "e2", "male")]
LOAD_2 = [("A", "01-10", "a1-fixed", "female"), ("A", "03-01", "a2", "female"),
          ("A", "05-01", "a3", "other"), ("B", "04-01", "b2", "male"),
          ("D", "04-02", "d1", "female"), ("E", "01-01", "e1", "male")]


def feed(spark, load):
    return spark.createDataFrame([feed_row(i, *r) for i, r in enumerate(load, 1)], FEED_SCHEMA)


def test_merged_digests_are_shuffled_in_half_their_length(spark):
    texts = [hashlib.md5(b"a").hexdigest(), "A" * 32, "0" * 32 + "\n", "", "é", "\0" * 16, "abc", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", merge.packed(F.col("t")).alias("p"))
    got = df.select("t", "p", merge.unpacked(F.col("p")).alias("back")).collect()
    assert [r["back"] for r in got] == texts
    assert len(got[0]["p"]) == 16 and len({bytes(r["p"]) for r in got if r["p"] is not None}) == len(texts) - 1


def test_values(spark):
    # Made-up values exercising the cleaning and validation rules.
    cases = [("\tx y ", "x y"), ("   ", None), ("　a​", "a​")]
    df = spark.createDataFrame([(a,) for a, _ in cases], "v STRING")
    assert [r[0] for r in df.select(clean("v")).collect()] == [b for _, b in cases]
    emails = {"a@b.co": True, "a..b@-.co": True, "A@B.CO": True, "a@b.c": False,
              "é@b.co": False, "a@b.co\n": False, "a b@c.de": False, "a@b.c1": False}
    df = spark.createDataFrame([(e,) for e in emails] + [(None,)], "e STRING")
    got = {r[0]: r[1] for r in df.select("e", valid_email("e")).collect()}
    assert got == {**emails, None: False}
    dates = {"2020-1-5": dt.date(2020, 1, 5), "2020-02-29": dt.date(2020, 2, 29),
             "2021-02-29": None, "0000-01-01": None, "2020": None, "2020-01-05 x": None,
             "2020-001-05": None, "2020/01/05": None, "2020-13-01": None}
    df = spark.createDataFrame([(d,) for d in dates], "d STRING")
    assert {r[0]: r[1] for r in df.select("d", parse_ymd("d")).collect()} == dates


def test_reject_reason_lists_all_rules(spark):
    row = feed_row(1, "K", "01-01", "   ", "male")
    values = list(row)
    values[3 + FEED_COLUMNS.index("email")] = "nope"
    values[3 + FEED_COLUMNS.index("birth_date")] = "1990-02-30"
    df = spark.createDataFrame([tuple(values)], FEED_SCHEMA)
    reason = P.with_reject_reason(P.cleaned_feed(df)).first()[P.REJECT_REASON]
    assert reason == "invalid_email,missing_birth_date,missing_address"


def test_checks_on_empty_table_and_unknown_check(spark):
    empty = spark.createDataFrame([], "c STRING")
    checks = [Check(1, "t", "c", "not_null"), Check(2, "t", "c", "unique"),
              Check(3, "t", "c", "accepted_values", ("a",)), Check(4, "t", "c", "valid_email"),
              Check(5, "t", "c", "no_such_check")]
    got = {r["check_id"]: (r["violations"], r["passed"]) for r in run_checks({"t": empty}, checks).collect()}
    assert got == {1: (0, True), 2: (0, True), 3: (0, True), 4: (0, True), 5: (-1, False)}
    values = spark.createDataFrame([(v,) for v in ["a", "a", "a", "b", "b", "c", None, None]], "c STRING")
    got = {r["check_id"]: r["violations"] for r in run_checks({"t": values}, checks[:2]).collect()}
    assert got == {1: 2, 2: 2}
    with pytest.raises(ValueError):
        run_checks({"t": values}, [Check(9, "t", "missing", "not_null")])


def test_reject_report_on_empty_and_small_feeds(spark):
    from dimforge.plans.intake import report_from_tagged
    empty = P.with_reject_reason(P.cleaned_feed(spark.createDataFrame([], FEED_SCHEMA)))
    got = sorted(tuple(r) for r in report_from_tagged(empty).collect())
    assert got == [("total", "accepted", 0), ("total", "read", 0), ("total", "rejected", 0)]
    tagged = P.with_reject_reason(P.cleaned_feed(feed(spark, LOAD_1)))
    got = sorted(tuple(r) for r in report_from_tagged(tagged).collect())
    assert got == [("total", "accepted", 6), ("total", "read", 6), ("total", "rejected", 0)]


def test_control_update_switches_one_table_only(spark, small):
    before = {r["table_name"]: r.asDict() for r in spark.read.parquet(f"{small}/load_control.parquet").collect()}
    for strategy in CTL.STRATEGIES:
        after = {r["table_name"]: r.asDict() for r in CTL.control_update(spark, small, CTL.HISTORY, strategy).collect()}
        assert after[CTL.HISTORY]["strategy"] == strategy
        assert after[CTL.HISTORY]["updated_at"] > before[CTL.HISTORY]["updated_at"]
        assert {t: r for t, r in after.items() if t != CTL.HISTORY} == {t: r for t, r in before.items() if t != CTL.HISTORY}
    with pytest.raises(ValueError, match="strategy must be one of"):
        CTL.control_update(spark, small, CTL.HISTORY, "append")
    with pytest.raises(ValueError, match="no control row"):
        CTL.control_update(spark, small, "no_such_table", CTL.MERGE)


def test_split_writes_the_accepted_rows_too(spark, small):
    from dimforge.plans.intake import split_feed_sides
    accepted, rejected = split_feed_sides(spark, small)
    feed_rows = spark.read.parquet(f"{small}/visit_feed.parquet").select("feed_row").collect()
    a, r = ([x[0] for x in side.select("feed_row").collect()] for side in (accepted, rejected))
    assert a and r and sorted(a + r) == sorted(x[0] for x in feed_rows)
    assert P.with_reject_reason(accepted.drop(P.REJECT_REASON)).where(F.col(P.REJECT_REASON).isNotNull()).count() == 0


def test_failed_checks_are_described(spark, small):
    from dimforge.plans import quality
    failed = {r["check_id"] for r in quality.dq_suite(spark, small).where("not passed").collect()}
    described = {r["check_id"]: r["violation"] for r in quality.dq_failures(spark, small).collect()}
    stored = {c["check_id"]: c for c in spark.read.parquet(f"{small}/quality_checks.parquet").collect()}
    assert failed and set(described) == failed < set(stored)
    for check_id, text in described.items():
        # An unknown check has no predicate; it is named instead.
        assert stored[check_id]["column_name"] in text or text.startswith("unknown check")


def write_csv(folder, name, load, end="\n"):
    with open(f"{folder}/{name}", "w", newline="") as f:
        f.write(",".join(FEED_COLUMNS) + end)
        for i, row in enumerate(load, 1):
            f.write(",".join(f'"{v}"' if v else "" for v in feed_row(i, *row)[3:]) + end)
