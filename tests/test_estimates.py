"""Estimates and samples: checked against exact answers and bounds."""

from __future__ import annotations

import math

from tests.duck_compare import duck
from tickbars.plans import bars, pages


def test_symbols_per_day_within_five_percent(spark, odd):
    got = {r["poll_date"]: r["symbols"] for r in pages.approx_symbols_per_day(spark, odd).collect()}
    exact = dict(
        duck(odd).execute(
            "SELECT CAST(polled_at AS DATE), count(DISTINCT code) FROM quote_pages GROUP BY 1"
        ).fetchall()
    )
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_price_quantiles_within_rank_bounds(spark, odd):
    got = {(r["code"], r["date"]): r for r in bars.approx_daily_price_quantiles(spark, odd).collect()}
    groups = duck(odd).execute(
        "SELECT code, CAST(datetime AS DATE), list(value ORDER BY value) FROM ticks "
        "WHERE value IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    assert len(got) == len(groups)
    for code, day, values in groups:
        n = len(values)
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            value = got[(code, day)][col]
            assert value in values
            exact_rank = max(1, math.ceil(q * n))
            first = values.index(value) + 1
            last = n - values[::-1].index(value)
            assert first - slack <= exact_rank <= last + slack, (code, day, col)


def test_sample_is_reproducible_and_about_one_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    first = sorted(r["id"] for r in pages.sample_pages(spark, folder).collect())
    again = sorted(r["id"] for r in pages.sample_pages(spark, folder).collect())
    assert first == again
    total = duck(folder).execute("SELECT count(DISTINCT id) FROM quote_pages").fetchone()[0]
    assert 0.004 * total <= len(first) <= 0.02 * total
    assert len(set(first)) == len(first)
    other = sorted(r["id"] for r in pages.sample_pages(spark, folder, seed=7).collect())
    assert other != first
