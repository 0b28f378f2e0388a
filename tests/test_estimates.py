"""Approximate analytics stay within their stated error of the exact answers."""

from __future__ import annotations

import duckdb
import pytest

from conftest import data_dir
from gatehouse.plans import analytics


def _duck():
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dwell_time_quantiles_rank_error(spark, folder):
    loc = data_dir(folder)
    got = {r.estate_id: r for r in analytics.dwell_time_quantiles(spark, loc).collect()}
    rows = _duck().execute(f"""
        select estate_id, (epoch_us(checked_out_at) - epoch_us(checked_in_at)) / 60000000.0
        from (select distinct on (id) * from read_parquet('{loc}/visitor_logs.parquet'))
        where checked_out_at is not null and checked_out_at >= checked_in_at""").fetchall()
    per_estate: dict[str, list[float]] = {}
    for e, m in rows:
        per_estate.setdefault(e, []).append(m)
    assert set(got) == set(per_estate)
    for e, values in per_estate.items():
        values.sort()
        n = len(values)
        assert got[e].visits == n
        for q, col in ((0.5, "p50_minutes"), (0.9, "p90_minutes")):
            est = getattr(got[e], col)
            ranks = [i for i, v in enumerate(values) if abs(v - est) < 1e-6]
            assert ranks, f"{col} of {e} is not one of the visit lengths"
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_visitors_monthly_error(spark, folder):
    loc = data_dir(folder)
    got = {(r.estate_id, r.month): r.visitors
           for r in analytics.distinct_visitors_monthly(spark, loc).collect()}
    want = _duck().execute(f"""
        select estate_id, cast(date_trunc('month', checked_in_at) as date),
               count(distinct lower(trim(visitor_name)))
        from read_parquet('{loc}/visitor_logs.parquet') group by all""").fetchall()
    assert len(got) == len(want)
    for e, m, n in want:
        assert abs(got[(e, m)] - n) <= max(0.05 * n, 2)
