"""URL rules and the cascade of hosts, on made-up addresses."""

from __future__ import annotations

import xxhash

from dimforge.llm import url_filters
from dimforge.llm.url_filters import Rule, build_cascade, judge_urls

RULES = [Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("com", "/de/", "block")]


def pages(spark):
    urls = [f"https://host{i}.net/{i}" for i in range(3000)]
    urls += ["http://A.Example.ORG/es/1", "http://example.org/en/", "http://example.org", "http://notexample.org/es/1",
             "x.com/de/", None, "", "ftp://shop.com/de/?q=/es/", "http://host1.net?x://y", "http://host3.net/"]
    return spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")


def test_exact_verdicts(spark, monkeypatch):
    listed = spark.createDataFrame([(f"host{i}.net",) for i in range(0, 4000, 3)] + [(None,), ("host0.net",)], "key string")
    got = [r["judged"] for r in judge_urls(pages(spark), RULES, listed).orderBy("page_id").collect()]
    assert [r["verdict"] == "block" for r in got[:3000]] == [i % 3 == 0 for i in range(3000)]
    assert [tuple(r) for r in got[3000:]] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/", "org/", "allow"), ("example.org", "", None, "allow"),
        ("notexample.org", "/es/1", "org/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("shop.com", "/de/", "com/de/", "block"), ("host1.net", "", None, "allow"), ("host3.net", "/", None, "block")]
    monkeypatch.setattr(url_filters, "MAX_FILTER_BYTES", 0)
    assert [r["judged"] for r in judge_urls(pages(spark), RULES, listed).orderBy("page_id").collect()] == got


def test_tells_apart_hosts_with_similar_hashes(spark, monkeypatch):
    """Both halves of the hashes of these hosts agree in their last six bits."""
    ends = lambda host: xxhash.xxh64_intdigest(host, 42) & (63 << 32 | 63)
    alike = [h for h in (f"host{i}.net" for i in range(40_000)) if ends(h) == ends("host0.net")]
    urls = spark.createDataFrame([(f"http://{h}/",) for h in alike], "url string")
    listed = spark.createDataFrame([("host0.net",)], "key string")
    blocked = lambda: [r["url"] for r in judge_urls(urls, [], listed).where("judged.verdict = 'block'").collect()]
    assert len(alike) > 1 and build_cascade(spark.createDataFrame([(h,) for h in alike], "key string"), listed)
    assert blocked() == ["http://host0.net/"]
    monkeypatch.setattr(url_filters, "MAX_LEVELS", 0)
    assert blocked() == ["http://host0.net/"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "key string")
    assert judge_urls(pages(spark).limit(0), RULES, none).count() == 0
    assert judge_urls(pages(spark), [], none).where("judged.verdict = 'block'").count() == 0
