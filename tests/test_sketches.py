"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from feedlens import duckdb_sql
from feedlens.plans import feed_jobs
from tests.conftest import tables_in
from tests.compare import duckdb_rows

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _clean(name: str) -> str:
    return duckdb_sql.statement(name)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_posters_within_bound(spark, data_root, folder):
    tables = tables_in(data_root, folder)
    got = {r["country"]: r["distinct_posters"]
           for r in feed_jobs.run_approx_distinct_posters_by_country(spark, tables).collect()}
    sql = (f"WITH p AS ({_clean('clean_pin')}), g AS ({_clean('clean_geo')}) "
           "SELECT g.country, count(DISTINCT p.poster_name) FROM p JOIN g ON p.ind = g.ind GROUP BY 1")
    _, exact = duckdb_rows(tables, sql)
    assert set(got) == {c for c, _ in exact}
    for country, n in exact:
        assert abs(got[country] - n) <= 0.15 * n, (country, got[country], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_follower_quantiles_are_ranked_values(spark, data_root, folder):
    tables = tables_in(data_root, folder)
    got = {r["category"]: r for r in
           feed_jobs.run_approx_follower_quantiles_by_category(spark, tables).collect()}
    _, rows = duckdb_rows(tables, f"WITH p AS ({_clean('clean_pin')}) "
                                  "SELECT category, list(follower_count ORDER BY follower_count) "
                                  "FILTER (WHERE follower_count IS NOT NULL) FROM p GROUP BY 1")
    assert set(got) == {c for c, _ in rows}
    for category, values in rows:
        values = list(values or [])
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            if not values:
                assert got[category][col] is None
                continue
            n, target = len(values), math.ceil(q * len(values))
            slack = n / 10000
            allowed = {values[p - 1] for p in range(1, n + 1) if abs(p - target) <= slack}
            assert got[category][col] in allowed, (category, col)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters(spark, data_root, folder):
    tables = tables_in(data_root, folder)
    got = {r["poster_name"]: r["share"]
           for r in feed_jobs.run_heavy_hitter_posters(spark, tables).collect()}
    _, rows = duckdb_rows(tables, f"WITH p AS ({_clean('clean_pin')}) "
                                  "SELECT poster_name, count(*) / sum(count(*)) OVER () FROM p "
                                  "WHERE poster_name IS NOT NULL GROUP BY 1")
    for name, share in rows:
        if share >= 0.01:
            assert name in got and abs(got[name] - share) <= 0.001
        if share < 0.009:
            assert name not in got
    assert got, "the hot poster must be reported"
