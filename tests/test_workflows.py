"""Sequential workflows checked against plain-Python walks of the same calls."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from conftest import data_dir
from gatehouse.plans import ingest, workflows


def _table(location, name):
    df = pd.read_parquet(os.path.join(location, f"{name}.parquet"))
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64") and getattr(df[c].dt, "tz", None) is not None:
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return df


def _calls(location, kind):
    c = _table(location, "api_calls")
    return c[c.kind == kind].drop_duplicates("call_id").sort_values(["event_at", "call_id"])


def _by_key(df, key):
    return {r[key]: r for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_invite_acceptance_walk(spark, folder):
    loc = data_dir(folder)
    calls = _calls(loc, "accept_staff_invite")
    inv = _table(loc, "staff_invites")
    taken: set[str] = set()
    want = {}
    for _, c in calls.iterrows():
        email = c["email"]
        if email is None or email == "":
            want[c.call_id] = (False, None, None)
            continue
        live = inv[(inv.email.str.lower() == email.lower()) & (inv.status == "pending")
                   & (inv.expires_at > c.event_at) & ~inv.id.isin(taken)]
        if live.empty:
            want[c.call_id] = (False, None, None)
            continue
        best = live.sort_values(["created_at", "id"], ascending=[False, True]).iloc[0]
        taken.add(best.id)
        want[c.call_id] = (True, best.role, best.id)
    got = {k: (r.accepted, r.role, r.invite_id)
           for k, r in _by_key(workflows.invite_acceptance(spark, loc), "call_id").items()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_gate_admission_walk(spark, folder):
    loc = data_dir(folder)
    scans = _calls(loc, "gate_scan")
    passes = _table(loc, "visitor_passes")
    profiles = _table(loc, "profiles")
    cards = _table(loc, "household_members")
    used: set[str] = set()
    want = {}
    for _, s in scans.iterrows():
        code = s.code.strip(" ").upper() if s.code is not None else None
        p = passes[(passes.estate_id == s.estate_id) & (passes.code == code)
                   & (passes.status == "pending") & (passes.valid_from <= s.event_at)
                   & (passes.valid_until >= s.event_at) & ~passes.id.isin(used)]
        if not p.empty:
            pid = sorted(p.id)[0]
            used.add(pid)
            want[s.call_id] = ("pass", pid)
            continue
        r = profiles[(profiles.resident_code == code) & profiles.approved.fillna(False).astype(bool)
                     & (profiles.estate_id == s.estate_id)]
        if not r.empty:
            want[s.call_id] = ("resident", sorted(r.id)[0])
            continue
        c = cards[(cards.code == code) & (cards.status == "active")
                  & (cards.estate_id == s.estate_id)]
        want[s.call_id] = ("card", sorted(c.id)[0]) if not c.empty else ("denied", None)
    got = {k: (r.outcome, r.credential_id)
           for k, r in _by_key(workflows.gate_admission(spark, loc), "call_id").items()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resident_codes_are_fresh_and_unique(spark, folder):
    loc = data_dir(folder)
    got = workflows.resident_code_rotation(spark, loc).collect()
    profiles = _table(loc, "profiles")
    callers = set(_calls(loc, "regenerate_resident_code").caller_id.dropna()) & set(profiles.id)
    assert {r.profile_id for r in got} == callers
    codes = [r.new_code for r in got]
    assert len(codes) == len(set(codes))
    assert all(len(c) == 6 and all(ch in "0123456789ABCDEF" for ch in c) for c in codes)
    assert not set(codes) & set(profiles.resident_code.dropna())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_code_assignment_fills_every_missing_code(spark, folder):
    loc = data_dir(folder)
    got = ingest.code_assignment(spark, loc).collect()
    profiles = _table(loc, "profiles")
    assert {r.id for r in got} == set(profiles[profiles.resident_code.isna()].id)
    codes = [r.code for r in got]
    assert len(codes) == len(set(codes))
    assert not set(codes) & set(profiles.resident_code.dropna())


def test_code_draws_retry_until_unique(spark):
    # Made-up keys and a nearly full one-character code space force several rounds.
    from gatehouse.functions.codes import assign_unique_codes
    rows = spark.createDataFrame([(f"k{i}",) for i in range(12)], "key string")
    taken = spark.createDataFrame([(c,) for c in "0123"], "code string")
    got = assign_unique_codes(rows, "key", taken, length=1, salt="t").collect()
    codes = [r.code for r in got]
    assert len(got) == 12 and len(set(codes)) == 12 and not set(codes) & set("0123")
