"""Approximate queries stay within their stated error of the exact answers, and the
identity clusters equal a brute-force union-find over the same links."""

from __future__ import annotations

import pytest

from dimforge.plans import approximate as A
from dimforge.plans.reference_sql import reference_sql

from compare import duck_result

FEED_CHECKS = reference_sql("validate_email").split("SELECT feed_row, email_ok")[0]


def exact(folder: str, body: str):
    return duck_result(folder, FEED_CHECKS + body)[1]


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_patients_within_three_percent(spark, folder):
    want = dict(exact(folder, "SELECT strftime(visit_date, '%Y-%m'), count(DISTINCT insurance_number) "
                              "FROM accepted WHERE visit_date IS NOT NULL GROUP BY 1"))
    got = {r["month"]: r["approx_patients"] for r in A.approx_distinct_patients(spark, folder).collect()}
    assert set(got) == set(want)
    for m, n in want.items():
        assert abs(got[m] - n) <= 0.03 * n, (m, got[m], n)


def test_column_profile_within_five_percent(spark, folder):
    got = {r["column_name"]: r["approx_distinct"] for r in A.approx_column_profile(spark, folder).collect()}
    for c, n in got.items():
        want = exact(folder, f"SELECT count(DISTINCT {c}) FROM cleaned")[0][0]
        assert abs(n - want) <= 0.05 * want, (c, n, want)


def test_frequent_keys_bounds(spark, folder):
    counts = exact(folder, "SELECT insurance_number, count(*) FROM cleaned "
                           "WHERE insurance_number IS NOT NULL GROUP BY 1")
    n = sum(c for _, c in counts)
    true = dict(counts)
    got = {r["insurance_number"]: r["approx_rows"] for r in A.approx_frequent_keys(spark, folder).collect()}
    for k, c in true.items():
        if c > 0.01 * n:
            assert k in got
    for k, c in got.items():
        assert true[k] > 0.005 * n
        assert abs(c - true[k]) <= 0.001 * n


def test_visit_quantiles_rank_error(spark, folder):
    per_key = sorted(c for (c,) in exact(folder, "SELECT count(*) FROM accepted "
                                                 "WHERE insurance_number IS NOT NULL GROUP BY insurance_number"))
    n = len(per_key)
    rows = {r["quantile"]: r["visits"] for r in A.approx_visit_quantiles(spark, folder).collect()}
    assert rows[1.0] == per_key[-1]
    for q in (0.5, 0.9, 0.99):
        v = rows[q]
        lo = sum(1 for x in per_key if x < v)
        hi = sum(1 for x in per_key if x <= v)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (q, v)


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = {}
    for key, email in pairs:
        find(key)
        if email is not None:
            by_email.setdefault(email, []).append(key)
    for keys in by_email.values():
        for k in keys[1:]:
            a, b = find(keys[0]), find(k)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for k in parent:
        groups.setdefault(find(k), []).append(k)
    out = {}
    for members in groups.values():
        for k in members:
            out[k] = (min(members), len(members))
    return out


def test_identity_clusters_match_union_find(spark, folder):
    pairs = exact(folder, "SELECT DISTINCT insurance_number, lower(email) FROM accepted "
                          "WHERE insurance_number IS NOT NULL")
    want = _union_find(pairs)
    got = {r["insurance_number"]: (r["cluster_id"], r["cluster_size"])
           for r in A.patient_identity_clusters(spark, folder).collect()}
    assert got == want
