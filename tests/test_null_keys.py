"""An accepted visit without a policy number stops a history build, dated or not."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dimforge.plans.history_fold import incremental_history_load
from dimforge.plans.intake import split_feed_sides
from dimforge.plans.marts import history_projection, insert_ignore
from dimforge.sources.tables import read_table
from dimforge.streaming.feed_stream import stream_history_upsert


@pytest.mark.parametrize("query", [history_projection, insert_ignore, incremental_history_load, stream_history_upsert])
def test_undated_visit_without_key_fails(spark, small, tmp_path, query):
    feed = read_table(spark, small, "visit_feed")
    good = split_feed_sides(spark, small)[0].select(F.min("feed_row")).first()[0]
    keyless = F.col("feed_row") == good
    blank = lambda c: F.when(keyless, F.lit(None)).otherwise(F.col(c))
    feed.withColumns({c: blank(c) for c in ("insurance_number", "last_visit_date")}).write.parquet(f"{tmp_path}/visit_feed.parquet")
    read_table(spark, small, "patient_history").write.parquet(f"{tmp_path}/patient_history.parquet")
    with pytest.raises(Exception, match="without insurance_number"):
        query(spark, str(tmp_path)).collect()
