"""Physical plans: filters reach the scan, and no job pairs two large sides."""

from __future__ import annotations

import pytest

from conftest import data_dir
from gatehouse.plans import ( analytics, ingest,
                              workflows)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_range_reaches_the_scan(spark):
    import datetime as dt

    from gatehouse.operators.reports import in_utc_days
    from gatehouse.sources.tables import load_table
    logs = load_table(spark, data_dir("sf0.001"), "visitor_logs")
    plan = _plan(logs.where(in_utc_days(logs.checked_in_at, dt.date(2025, 3, 1),
                                        dt.date(2025, 3, 7))))
    assert "GreaterThanOrEqual(checked_in_at,2025-03-01 00:00:00.0)" in plan
    assert "PushedFilters" in _plan(analytics.estate_stats(spark, data_dir("sf0.001")))


def test_scans_read_only_needed_columns(spark):
    plan = _plan(analytics.gate_traffic_daily(spark, data_dir("sf0.001")))
    assert "notes" not in plan and "visitor_name" not in plan


@pytest.mark.parametrize("job", [analytics.gate_traffic_daily, analytics.frequent_visitors_top_k,
                                 workflows.join_request_queue, ingest.change_feed_dedup],
                         ids=lambda j: j.__name__)
def test_no_window_over_one_partition_of_data(spark, job):
    # The only single-partition window allowed is over per-range sizes (one row per range).
    plan = _plan(job(spark, data_dir("sf0.001")))
    for line in plan.splitlines():
        if "Window [" in line and "__gh_part" not in line:
            assert "partitionBy" not in line or "SinglePartition" not in line


def test_audits_shuffle_keys_and_not_rows(spark):
    from gatehouse.operators import quality as Q
    from gatehouse.sources.tables import load_table
    logs = load_table(spark, data_dir("sf0.001"), "visitor_logs")
    assert _plan(Q.check_unique({"visitor_logs": logs})).count("Exchange hashpartitioning") == 1
    flagged = spark.createDataFrame([("visitor_logs", "made up", "id")], "table_name string, row_id string, rule string")
    assert all("SortMergeJoin" not in _plan(part) for part in Q.split_table(logs, "visitor_logs", flagged))
