"""Archives read back as written, and runs merged in order; pages and times are made up."""

from __future__ import annotations

import base64
import hashlib
import random
from datetime import datetime

from dimforge.llm.warc import capture_index, merge_runs, read_archives, write_archives
from dimforge.session import run_folder

SCHEMA = "id long, url string, captured_at timestamp, payload string, digest string"


def test_round_trip(spark):
    tricky = "a page on archives\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 2
    when = datetime(2024, 5, 1, 12, 30, 1, 250)
    rows = [(1, "http://b.example.com/x?y", when, "é" * 10, "x"), (2, "http://a.example.com/", when, tricky, None), (3, None, None, None, None),
            (4, "http://b.example.com/x?y", when, "é" * 10, "x"), (5, "line\r\nbreak", when, "", "x"), (None, "u", when, tricky, "x"),
            (4, "http://b.example.com/x?y", when, "é" * 10, "x"), (6, "http://c", when, "z" * 500_000, "x")]
    path = run_folder(spark, "test-archives")
    write_archives(spark.createDataFrame(rows, SCHEMA), path)
    records = read_archives(spark, path)
    got = {r["id"]: r for r in records.collect()}
    assert records.count() == len(rows)
    for i, url, time, payload, _ in rows:
        data, r = (payload or "").encode(), got[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert r["captured_at"] == time and r["payload"] in (None, data)
        assert r["url"] == (url or "").replace("\r\n", "")
    assert {i: r["refers_to"] for i, r in got.items() if r["record_type"] == "revisit"} == {1: 4, 3: 5}
    keys = [(r["url_key"], r["captured_at"] or datetime.min, r["id"] or 0) for r in capture_index(records).collect()]
    assert keys == sorted(keys) and keys[-1][0].startswith("com,example,b)/x")


def test_empty_archive(spark):
    path = run_folder(spark, "test-archives")
    write_archives(spark.createDataFrame([], SCHEMA), path)
    assert capture_index(read_archives(spark, path)).count() == 0


def test_merge_runs():
    rng = random.Random(1)
    for runs in (1, 2, 3, 7, 16):
        parts = [sorted(rng.randrange(50) for _ in range(rng.randrange(1, 30))) for _ in range(runs)]
        keys = [k for p in parts for k in p]
        starts = [sum(map(len, parts[:i])) for i in range(runs)]
        assert [keys[i] for i in merge_runs(keys, starts)] == sorted(keys)
