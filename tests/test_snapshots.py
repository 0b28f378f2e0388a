"""Jobs that write new snapshots: what they write, and that reruns are safe."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from gatehouse.operators import notifications as N
from gatehouse.plans import (alerts, ingest, quality, reports, sweeps,
                             workflows)
from gatehouse.schema import DOMAIN_TABLES, REQUIRED
from gatehouse.sources.documents import write_documents
from gatehouse.sources.tables import load_table


def test_sweep_writes_snapshots_and_second_run_moves_nothing(spark, scratch_dir):
    loc = data_dir("sf0.01")
    first = {r.table_name: r.changed
             for r in sweeps.lifecycle_sweep(spark, loc, output=scratch_dir).collect()}
    assert sum(first.values()) > 0
    again = {r.table_name: r.changed for r in sweeps.lifecycle_sweep(spark, scratch_dir).collect()}
    assert again == {name: 0 for name in first}
    for name in first:
        assert (spark.read.parquet(f"{scratch_dir}/{name}.parquet").count()
                == load_table(spark, loc, name).count())


def test_integrity_audit_splits_every_row_once(spark, scratch_dir):
    loc = data_dir("odd")
    quality.integrity_audit(spark, loc, output=scratch_dir)
    for name in DOMAIN_TABLES:
        clean = spark.read.parquet(f"{scratch_dir}/clean/{name}.parquet")
        bad = spark.read.parquet(f"{scratch_dir}/quarantine/{name}.parquet")
        assert clean.count() + bad.count() == load_table(spark, loc, name).count()
        assert bad.where(F.size("rules") == 0).count() == 0


def test_report_documents_are_written_with_header(spark, scratch_dir):
    loc = data_dir("sf0.001")
    scratch_dir = os.path.join(scratch_dir, "documents")
    docs = reports.visitor_report_documents(spark, loc, output=scratch_dir).collect()
    ok = [d for d in docs if d.outcome == "ok"]
    assert ok
    assert set(os.listdir(scratch_dir)) == {d.file_name for d in ok}
    for d in ok:
        with open(os.path.join(scratch_dir, d.file_name), encoding="utf-8", newline="") as file:
            text = file.read().removesuffix("\n").split("\n")
        assert text[0] == d.title and text[1] == d.subtitle
        assert text[2] == "\t".join(reports.R.HEADER)
        if d.line_count == 0:
            assert text[3:] == [reports.R.EMPTY_PERIOD]
        else:
            assert len(text) == 3 + d.line_count


def test_a_failed_write_leaves_no_document(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "documents")
    lines = spark.createDataFrame([("a", 0, "one"), ("a", 1, "two"), ("b", 0, None)], "file_name string, line_no int, text string")
    with pytest.raises(Exception, match="encode"):
        write_documents(lines, folder)
    assert not {"a", "b"} & set(os.listdir(folder))
    with pytest.raises(FileExistsError):
        write_documents(lines, folder)


def test_outbox_messages_carry_push_constants(spark, scratch_dir):
    loc = data_dir("sf0.01")
    scratch_dir = os.path.join(scratch_dir, "outbox")
    alerts.emergency_broadcast_outbox(spark, loc, output=scratch_dir)
    rows = spark.read.json(scratch_dir).collect()
    assert rows
    for r in rows:
        for m in json.loads(r.messages):
            assert m["sound"] == "emergency_alert.wav" and m["priority"] == "high"
            assert m["channelId"] == "emergency" and m["interruptionLevel"] == "timeSensitive"
            assert m["data"]["kind"] == "emergency_alert" and "category" in m["data"]
            assert m["title"].startswith("🚨 ")
        assert len(json.loads(r.messages)) <= 100


def test_message_files_take_little_more_than_the_devices(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "messages")
    batches = spark.range(50).selectExpr("'a' as call_id", "cast(id as int) as batch_no",
                                         "transform(sequence(1, 100), i -> concat('device-', id * 100 + i)) as tokens")
    resolved = spark.sql("select 'a' as call_id, 'Emergency' as push_title, repeat('Stay inside. ', 30) as body,"
                         " map('category', 'other', 'kind', 'emergency_alert') as data")
    alerts.write_messages(batches, resolved, folder)
    sent = [m["to"] for r in spark.read.json(folder).collect() for m in json.loads(r.messages)]
    assert sorted(sent) == sorted(f"device-{i}" for i in range(1, 5001))
    assert sum(os.path.getsize(os.path.join(folder, f)) for f in os.listdir(folder)) < 40 * len(sent)


def test_join_decisions_write_requests_profiles_and_changes(spark, scratch_dir):
    loc = data_dir("sf0.01")
    out = {r.call_id: r.outcome
           for r in workflows.join_request_decisions(spark, loc, output=scratch_dir).collect()}
    reqs = spark.read.parquet(f"{scratch_dir}/estate_join_requests.parquet")
    changes = spark.read.parquet(f"{scratch_dir}/row_changes.parquet")
    decided = [c for c, o in out.items() if o in ("approved", "rejected")]
    assert changes.count() == len(decided)
    approved = changes.where(F.col("after.status") == "approved")
    notes = N.notify_join_approved(approved.withColumn("seq", F.lit(0).cast("long")))
    assert notes.count() == approved.count()
    profiles = spark.read.parquet(f"{scratch_dir}/profiles.parquet")
    applicants = [r.after.owner_id for r in approved.collect()]
    if applicants:
        assert profiles.where(F.col("id").isin(applicants) & ~F.col("approved")).count() == 0
    assert reqs.count() == load_table(spark, loc, "estate_join_requests").count()


def test_gate_logs_written_by_day(spark, scratch_dir):
    loc = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "logs")
    n = ingest.gate_log_dedup(spark, loc, output=out).count()
    stored = spark.read.parquet(out)
    assert stored.count() == n
    assert stored.where(F.to_date("checked_in_at") != F.col("check_in_date")).count() == 0


def test_day_folders_prune_the_report(spark, scratch_dir):
    import shutil

    from oracle import assert_same
    loc = data_dir("sf0.01")
    laid_out = os.path.join(scratch_dir, "tables")
    ingest.gate_log_dedup(spark, loc, output=os.path.join(laid_out, "visitor_logs.parquet"))
    shutil.copy(os.path.join(loc, "estates.parquet"), os.path.join(laid_out, "estates.parquet"))
    logs = load_table(spark, laid_out, "visitor_logs")
    assert "check_in_date" in logs.columns
    from gatehouse.operators.reports import logs_on_days
    import datetime as dt
    plan = logs_on_days(logs, dt.date(2025, 3, 1), dt.date(2025, 3, 7)) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(check_in_date" in plan
    assert_same(reports.visitor_report(spark, laid_out), loc, reports.VISITOR_REPORT_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_client_changes_leave_required_columns_filled(spark, scratch_dir, folder):
    loc = data_dir(folder)
    summary = {r.table_name: (r.changes, r.permitted, r.rows_after)
               for r in ingest.client_change_apply(spark, loc, output=scratch_dir).collect()}
    for name, (changes, permitted, rows_after) in summary.items():
        assert spark.read.parquet(f"{scratch_dir}/{name}.parquet").count() == rows_after
        assert 0 <= permitted <= changes
        empty = lambda df: df.select([F.count_if(F.col(c).isNull()).alias(c) for c in REQUIRED[name]]).first()
        before, after = empty(load_table(spark, loc, name)), empty(spark.read.parquet(f"{scratch_dir}/{name}.parquet"))
        assert all(a <= b for a, b in zip(after, before)), (name, before, after)
