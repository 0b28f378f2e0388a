"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import pytest

from conftest import data_dir
from gatehouse.plans import analytics, reports, workflows

JOBS = [reports.visitor_report, workflows.join_request_queue, analytics.issue_resolution_hours,
        workflows.gate_admission, workflows.invite_acceptance, analytics.frequent_visitors_top_k]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_with_other_partition_counts(spark, job):
    loc = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "29"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            df = job(spark, loc)
            results.append(sorted(repr(tuple(r)) for r in df.select(*sorted(df.columns)).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_shuffles_are_sized_from_the_input(spark, monkeypatch):
    from gatehouse.plans import runtime
    before = spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(runtime, "TARGET_PARTITION_BYTES", 64 * 1024)
    monkeypatch.setattr(runtime, "_sized", set())
    try:
        loc = data_dir("sf0.01")
        size = runtime.input_bytes(spark, [f"{loc}/{t}.parquet" for t in runtime_tables()])
        got = runtime.size_shuffles(spark, loc)
        assert got == max(int(before), -(-size // (64 * 1024)))
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(got)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def runtime_tables():
    from gatehouse.schema import TABLES
    return list(TABLES)
