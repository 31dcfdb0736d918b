"""Reports on an empty feed, and the case mapping of policy numbers."""

from __future__ import annotations

from dimforge.functions.text import fold_key
from dimforge.plans import approximate, feed_reports
from dimforge.plans.patients import FEED_COLUMNS
from dimforge.sources.tables import read_table


def test_profiles_of_an_empty_feed_list_every_column(spark, small, tmp_path):
    read_table(spark, small, "visit_feed").limit(0).write.parquet(f"{tmp_path}/visit_feed.parquet")
    exact = feed_reports.column_profile(spark, str(tmp_path)).collect()
    assert sorted(r["column_name"] for r in exact) == sorted(FEED_COLUMNS)
    assert {tuple(r)[1:] for r in exact} == {(0, 0, 0, None, None)}
    rough = approximate.approx_column_profile(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in rough) == sorted((c, 0) for c in FEED_COLUMNS)


def test_keys_fold_one_character_for_one(spark):
    texts = ["ab 1", "straße", "ŉé", "\u1fb3\u1f80", "\ufb01x", "", None]
    got = [r[0] for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(fold_key("t")).collect()]
    assert got == ["AB1", "STRAßE", "ŉÉ", "\u1fbc\u1f88", "\ufb01X", "", None]
