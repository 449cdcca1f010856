"""Approximate summaries stay within their stated rank error."""

from __future__ import annotations

import bisect

from claimlens.jobs import approx as jobs
from claimlens.sources.tables import policy_records


def _rank_ok(sorted_vals, value, target, slack):
    lo = bisect.bisect_left(sorted_vals, value) + 1
    hi = bisect.bisect_right(sorted_vals, value)
    return lo - slack <= target <= hi + slack


def test_percentiles_within_rank_error(spark, small_dir):
    vals = sorted(r[0] for r in policy_records(spark, small_dir)
                  .where("premium_amount IS NOT NULL").select("premium_amount").collect())
    n = len(vals)
    rows = jobs.approx_premium_percentiles(spark, small_dir).orderBy("probability").collect()
    assert len(rows) == 99
    assert all(a.value <= b.value for a, b in zip(rows, rows[1:]))
    for r in rows:
        assert _rank_ok(vals, r.value, r.probability * n, 0.001 * n + 1)


def test_segment_medians_within_rank_error(spark, odd_dir):
    policies = policy_records(spark, odd_dir).where("premium_amount IS NOT NULL")
    groups = {}
    for r in policies.select("policy_type", "location", "premium_amount").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    out = jobs.approx_segment_premium_medians(spark, odd_dir).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = sorted(groups[(r.policy_type, r.location)])
        assert r.n == len(vals)
        assert _rank_ok(vals, r.median, 0.5 * r.n, 0.01 * r.n + 1)
