"""Properties of the merge and top-row operators on generated tables: they equal
brute-force Python, merging twice equals merging once, and results do not
depend on how the input is partitioned."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimforge.functions.text import clean
from dimforge.operators.latest import top_row_per_key
from dimforge.operators.merge import merge

KEYS = st.sampled_from(["a", "b", "c", "d", None])
VALUES = st.one_of(st.none(), st.sampled_from(["x", "y", "z"]))
DAYS = st.one_of(st.none(), st.integers(min_value=0, max_value=5))

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=st.lists(st.tuples(KEYS, DAYS, VALUES), min_size=0, max_size=30),
       parts=st.integers(min_value=1, max_value=4))
def test_top_row_per_key_matches_brute_force(spark, rows, parts):
    data = [(k, d, v, i) for i, (k, d, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k STRING, d INT, v STRING, r BIGINT").repartition(parts)
    got = {row["k"]: (row["r"], row["v"]) for row in top_row_per_key(
        df, ["k"], [("has", F.col("d").isNotNull()), ("day", F.col("d")), ("row", F.col("r"))],
        ["v", "r"]).collect()}
    want = {}
    for k, d, v, i in data:
        rank = (d is not None, d if d is not None else -1, i)
        if k not in want or rank > want[k][0]:
            want[k] = (rank, (i, v))
    assert got == {k: w[1] for k, w in want.items()}


@SETTINGS
@given(target=st.dictionaries(st.sampled_from("abcdef"), st.tuples(VALUES, VALUES), max_size=6),
       source=st.dictionaries(st.sampled_from("abcdefgh"), st.tuples(VALUES, VALUES), max_size=6),
       parts=st.integers(min_value=1, max_value=3))
def test_conditional_merge(spark, target, source, parts):
    schema = "id STRING, tracked STRING, frozen STRING"
    t = spark.createDataFrame([(k, *v) for k, v in target.items()], schema).repartition(parts)
    s = spark.createDataFrame([(k, *v) for k, v in source.items()], schema).repartition(parts)
    once = merge(t, s, "id", ["tracked"], ["tracked"])
    got = {r["id"]: (r["tracked"], r["frozen"]) for r in once.collect()}
    want = dict(target)
    for k, (tracked, frozen) in source.items():
        if k not in target:
            want[k] = (tracked, frozen)
        elif target[k][0] != tracked:
            want[k] = (tracked, target[k][1])
    assert got == want
    twice = {r["id"]: (r["tracked"], r["frozen"]) for r in merge(once, s, "id", ["tracked"], ["tracked"]).collect()}
    assert twice == got


TEXT = st.text(alphabet=st.sampled_from(list("ab é") + [chr(c) for c in (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1F, 0x20, 0x85, 0xA0, 0x1680, 0x2000, 0x200A, 0x200B,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF)]), max_size=8)


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), TEXT), max_size=20))
def test_clean_equals_python_strip_and_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    once = df.select(clean("v").alias("c"))
    got = [r["c"] for r in once.collect()]
    assert got == [None if v is None or v.strip() == "" else v.strip() for v in values]
    assert [r[0] for r in once.select(clean("c")).collect()] == got
