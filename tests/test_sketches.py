"""Approximate queries stay within their stated error of the exact answers."""

import math

from authlens.plans import core, sketches
from tests.conftest import sf_dir
from tests.frames import duck


def test_distinct_hosts_estimate_within_five_percent(spark):
    d = sf_dir("sf0.01")
    exact = {
        r[0]: r[1]
        for r in duck(d).sql(
            f"WITH {core.EVENTS_CTE} SELECT src_user, count(DISTINCT dst_host) FROM events GROUP BY 1"
        ).fetchall()
    }
    got = {r["account"]: r["dst_hosts_estimate"] for r in sketches.approx_distinct_hosts_per_user(spark, d).collect()}
    assert got.keys() == exact.keys()
    close = sum(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)


def test_heavy_accesses_bounds(spark):
    d = sf_dir("sf0.01")
    exact = dict(duck(d).sql(core.ACCESS_COUNTS_SQL).fetchall())
    n = sum(exact.values())
    got = {r["access"]: r["count_estimate"] for r in sketches.approx_heavy_accesses(spark, d).collect()}
    assert all(k in got for k, c in exact.items() if c >= 0.001 * n)
    assert all(exact[k] >= 0.0005 * n and abs(c - exact[k]) <= 0.0005 * n for k, c in got.items())


def test_quantiles_rank_error(spark):
    d = sf_dir("sf0.01")
    counts = sorted(c for _, c in duck(d).sql(core.ACCESS_COUNTS_SQL).fetchall())
    m = len(counts)
    rows = {r["q"]: r["value"] for r in sketches.approx_access_count_quantiles(spark, d).collect()}
    assert sorted(rows) == list(sketches.QUANTILES)
    for q, v in rows.items():
        assert v in counts
        lo = next(i for i, c in enumerate(counts) if c == v)
        hi = max(i for i, c in enumerate(counts) if c == v)
        target = q * m
        assert lo - 0.01 * m <= target <= hi + 1 + 0.01 * m


def test_sampled_counts_scale_up(spark):
    d = sf_dir("sf0.1")
    exact = dict(duck(d).sql(core.ACCESS_COUNTS_SQL).fetchall())
    n = sum(exact.values())
    rows = sketches.sampled_access_counts(spark, d).collect()
    est_total = sum(r["count_estimate"] for r in rows)
    assert abs(est_total - n) <= 5 * math.sqrt(n * 100)
    assert all(r["count_estimate"] == round(r["sampled_lines"] * 100) for r in rows)
    top = max(exact, key=exact.get)
    got_top = {r["access"]: r["count_estimate"] for r in rows}.get(top, 0)
    assert abs(got_top - exact[top]) <= 5 * math.sqrt(exact[top] * 100)
