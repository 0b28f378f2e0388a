"""Streams give the same rows as their batch jobs, across micro-batches and a restart.

Each table is split into several files in arrival order; the stream reads one
file per micro-batch, is stopped after the first half of the files, and resumed
from its checkpoint once the rest have arrived.
"""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from gatehouse.plans import alerts, workflows
from gatehouse.schema import TABLES
from gatehouse.streaming import jobs as S

PARTS = 4


def _split(location: str, name: str, dest: str) -> list[str]:
    """Write table ``name`` as PARTS files in row order; return their paths."""
    table = pq.read_table(os.path.join(location, f"{name}.parquet"))
    staged = os.path.join(dest, "staged", name)
    os.makedirs(staged, exist_ok=True)
    step = -(-table.num_rows // PARTS)
    paths = []
    for i in range(PARTS):
        path = os.path.join(staged, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _deliver(paths: list[str], dest: str, name: str) -> None:
    folder = os.path.join(dest, "live", f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        target = os.path.join(folder, os.path.basename(p))
        shutil.copy2(p, target)


def _rows(df, cols):
    return sorted(repr(tuple(r[c] for c in cols)) for r in df.select(*cols).collect())


def _two_runs(spark, job, tables, batch_df, location):
    root = tempfile.mkdtemp(prefix="gatehouse-stream-")
    work = os.path.join(root, "work")
    staged = {t: _split(location, t, root) for t in tables}
    for t in tables:
        _deliver(staged[t][: PARTS // 2], root, t)
    job(spark, location, work=work, source=os.path.join(root, "live"), max_files=1)
    for t in tables:
        _deliver(staged[t][PARTS // 2:], root, t)
    got = job(spark, location, work=work, source=os.path.join(root, "live"), max_files=1)
    cols = batch_df.columns
    assert _rows(got, cols) == _rows(batch_df, cols)


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_alert_outbox_stream_equals_batch(spark, folder):
    loc = data_dir(folder)
    _two_runs(spark, S.stream_alert_outbox, ["api_calls"], alerts.push_batches(spark, loc), loc)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_household_scans_stream_equals_batch(spark, folder):
    loc = data_dir(folder)
    _two_runs(spark, S.stream_household_scans, ["api_calls"],
              workflows.household_scan_recording(spark, loc), loc)


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_join_decisions_stream_equals_batch(spark, folder):
    # The calls are stored in event order, so arrival order and (event_at, call_id) agree.
    loc = data_dir(folder)
    _two_runs(spark, S.stream_join_decisions, ["api_calls"],
              workflows.join_request_decisions(spark, loc), loc)


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_gate_admission_stream_equals_batch(spark, folder):
    loc = data_dir(folder)
    _two_runs(spark, S.stream_gate_admission, ["api_calls"],
              workflows.gate_admission(spark, loc), loc)


def test_gate_traffic_hourly_counts_distinct_logs(spark):
    loc = data_dir("odd")
    got = {(r.estate_id, r.window_start): r.check_ins
           for r in S.stream_gate_traffic_hourly(spark, loc).collect()}
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    want = con.execute(f"""
        select estate_id, time_bucket(interval 1 hour, checked_in_at) as w, count(distinct id)
        from read_parquet('{loc}/visitor_logs.parquet') group by all""").fetchall()
    assert len(got) == len(want)
    for estate, w, n in want:
        assert got[(estate, w.replace(tzinfo=None))] == n


def test_on_site_count_after_both_streams(spark):
    loc = data_dir("odd")
    got = sorted((r.estate_id, r.on_site) for r in S.stream_on_site_count(spark, loc).collect())
    con = duckdb.connect()
    want = sorted(con.execute(f"""
        select estate_id, count(distinct id) filter (where checked_out_at is null and id not in (
          select row_id from read_parquet('{loc}/row_changes.parquet')
          where source_table = 'visitor_logs' and op = 'update'
            and "after".checked_out_at is not null))
        from read_parquet('{loc}/visitor_logs.parquet') group by 1""").fetchall())
    assert got == want


def test_lapse_timers_fire_once_event_time_passes(spark):
    loc = data_dir("sf0.001")
    events = S.stream_sweep_alerts(spark, loc)
    ids = [r.id for r in events.select("id").collect()]
    assert len(ids) == len(set(ids))
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    want = con.execute(f"""
        with m as (select max(t) - interval 1 day as wm from (
            select created_at t from read_parquet('{loc}/visitor_passes.parquet')
            union all select created_at from read_parquet('{loc}/scheduled_visits.parquet')
            union all select created_at from read_parquet('{loc}/household_members.parquet')))
        select id from read_parquet('{loc}/visitor_passes.parquet'), m
          where status = 'pending' and valid_until < wm
        union all select id from read_parquet('{loc}/scheduled_visits.parquet'), m
          where status = 'pending' and scheduled_for + interval 6 hours < wm
        union all select id from read_parquet('{loc}/household_members.parquet'), m
          where status = 'active' and next_review_at < wm""").fetchall()
    assert sorted(ids) == sorted(r[0] for r in want)


def test_gate_stream_uses_arrival_order(spark, scratch_dir):
    """A pass goes to the scan that arrives first, even when a later-arriving scan
    happened earlier (all rows are made up for the test)."""
    import datetime as dt

    from gatehouse.schema import TABLES

    def frame(table, rows):
        schema = TABLES[table]
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows],
                                     schema)

    t0 = dt.datetime(2025, 4, 1, 9)
    loc = os.path.join(scratch_dir, "tables")
    frame("visitor_passes", [{"id": "p1", "estate_id": "e1", "resident_id": "r", "code": "AB12CD",
                              "status": "pending", "valid_from": t0,
                              "valid_until": t0 + dt.timedelta(hours=5), "visitor_name": "V",
                              "created_at": t0}]).write.parquet(f"{loc}/visitor_passes.parquet")
    frame("profiles", [{"id": "r", "role": "resident", "approved": True, "created_at": t0,
                        "estate_id": "e1"}]).write.parquet(f"{loc}/profiles.parquet")
    frame("household_members", []).write.parquet(f"{loc}/household_members.parquet")
    calls = os.path.join(scratch_dir, "live", "api_calls.parquet")
    os.makedirs(calls)
    late_event = frame("api_calls", [{"call_id": "late", "kind": "gate_scan", "estate_id": "e1",
                                      "code": "ab12cd", "event_at": t0 + dt.timedelta(hours=2)}])
    early_event = frame("api_calls", [{"call_id": "early", "kind": "gate_scan",
                                       "estate_id": "e1", "code": "AB12CD ",
                                       "event_at": t0 + dt.timedelta(hours=1)}])
    for i, df in enumerate([late_event, early_event]):
        part = os.path.join(scratch_dir, f"part{i}")
        df.coalesce(1).write.parquet(part)
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                target = os.path.join(calls, f"part-{i}.parquet")
                shutil.copy(os.path.join(part, f), target)
                os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    got = {r.call_id: (r.outcome, r.credential_id) for r in S.stream_gate_admission(
        spark, loc, work=os.path.join(scratch_dir, "work"),
        source=os.path.join(scratch_dir, "live"), max_files=1).collect()}
    assert got == {"late": ("pass", "p1"), "early": ("denied", None)}


def test_final_hours_are_written_once_with_their_counts(spark, scratch_dir):
    loc = data_dir("sf0.01")
    work = os.path.join(scratch_dir, "traffic")
    current = {(r.estate_id, r.window_start): r.check_ins
               for r in S.stream_gate_traffic_hourly(spark, loc, work=work).collect()}
    final = spark.read.parquet(os.path.join(work, "output", "final")).collect()
    keys = [(r.estate_id, r.window_start) for r in final]
    assert final and len(keys) == len(set(keys))
    assert all(current[(r.estate_id, r.window_start)] == r.check_ins for r in final)


def test_a_moved_deadline_moves_its_timer(spark, scratch_dir):
    """Made-up passes: one is extended, one used, one withdrawn before event time reaches their deadlines."""
    day = lambda n: dt.datetime(2025, 3, n, tzinfo=dt.timezone.utc)
    schema = TABLES["visitor_passes"]
    row = lambda id_, created, until, status="pending": {"id": id_, "estate_id": "e", "resident_id": "r", "status": status,
                                                        "created_at": day(created), "valid_until": day(until)}
    batches = [[row("kept", 1, 5), row("moved", 1, 5), row("used", 1, 5), row("far", 1, 28)],
               [row("moved", 2, 12), row("used", 2, 5, "used")],
               [row("new", 9, 30)], [row("newer", 16, 30), row("late", 16, 3)], [row("last", 17, 30)]]
    live = os.path.join(scratch_dir, "live")
    for name in ("scheduled_visits", "household_members"):
        spark.createDataFrame([], TABLES[name]).write.parquet(f"{live}/{name}.parquet")
    os.makedirs(f"{live}/visitor_passes.parquet")
    seen = []
    for i, rows in enumerate(batches):
        table = pa.Table.from_pylist([{f.name: r.get(f.name) for f in schema.fields} for r in rows],
                                     pa.schema([(f.name, pa.timestamp("us", "UTC") if "timestamp" in f.dataType.simpleString() else pa.string())
                                                for f in schema.fields]))
        pq.write_table(table, f"{live}/visitor_passes.parquet/{i}.parquet")
        got = S.stream_expiries(spark, live, work=os.path.join(scratch_dir, "work")).collect()
        seen.append(sorted((r.id, r.lapsed_at.day) for r in got))
    assert seen == [[], [], [("kept", 5)], [("kept", 5), ("late", 3), ("moved", 12)], [("kept", 5), ("late", 3), ("moved", 12)]]
