"""Approximate profiles against exact counts and ranks computed from the same records."""

from __future__ import annotations

import bisect
import math

from callsift.plans import encoding_jobs
from callsift.plans.common import labelled
from callsift.spec import NUMERIC
from tests.conftest import data_dir


def test_cardinality_within_five_percent(spark):
    base = data_dir("sf0.01")
    est = {r["column_name"]: r["distinct_values"]
           for r in encoding_jobs.approx_category_cardinality(spark, base).collect()}
    exact: dict[str, int] = {}
    for r in encoding_jobs.category_vocabulary(spark, base).collect():
        exact[r["column_name"]] = exact.get(r["column_name"], 0) + 1
    assert set(est) == set(exact)
    for c, n in exact.items():
        assert abs(est[c] - n) <= max(1, 0.05 * n), (c, est[c], n)


def test_quantiles_within_rank_error_and_monotone(spark):
    base = data_dir("sf0.01")
    got: dict[str, list[tuple[float, float]]] = {}
    for r in encoding_jobs.approx_numeric_quantiles(spark, base).collect():
        got.setdefault(r["column_name"], []).append((r["probability"], r["value"]))
    rows = labelled(spark, base).select(*NUMERIC).collect()
    assert set(got) == set(NUMERIC)
    for c in NUMERIC:
        values = sorted(float(r[c]) for r in rows)
        n = len(values)
        pairs = sorted(got[c])
        assert [p for p, _ in pairs] == [k / 32 for k in range(1, 32)]
        assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))
        for p, v in pairs:
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            assert hi >= lo, (c, v, "not a value of the column")
            target = math.ceil(p * n)
            distance = 0 if lo <= target <= hi else min(abs(target - lo), abs(target - hi))
            assert distance <= 0.01 * n, (c, p, v, lo, hi, target)
