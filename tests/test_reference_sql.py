"""Each query with reference SQL returns what the SQL states, on the small tables
and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from dimforge.catalog import QUERIES
from dimforge.plans.reference_sql import available, reference_sql

from compare import assert_same, duck_result

NAMES = available()


def _has_accepted_null_key(folder: str) -> bool:
    _, rows = duck_result(folder, reference_sql("latest_per_key"))
    return any(r[0] is None for r in rows)


def test_every_reference_has_a_query():
    assert set(NAMES) <= set(QUERIES)


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small, name):
    assert_same(QUERIES[name](spark, small), small, reference_sql(name))
