"""Jobs write their tables to a new folder of their own when no output is named."""

from __future__ import annotations

from gatehouse.plans import alerts, runtime, sweeps, workflows
from conftest import data_dir


def test_jobs_write_without_being_told_where(spark, monkeypatch):
    folders = []

    def remember(session, label, make=runtime.scratch_location):
        folders.append(make(session, label))
        return folders[-1]

    monkeypatch.setattr(runtime, "scratch_location", remember)
    location = data_dir("odd")
    tokens = alerts.push_token_upsert(spark, location)
    assert spark.read.parquet(folders[-1]).count() == tokens.count()
    workflows.invite_revocation(spark, location)
    before = spark.read.parquet(f"{location}/staff_invites.parquet").where("status = 'revoked'").count()
    after = spark.read.parquet(f"{folders[-1]}/staff_invites.parquet").where("status = 'revoked'").count()
    assert after > before
    sweeps.lifecycle_sweep(spark, location)
    assert spark.read.parquet(f"{folders[-1]}/visitor_passes.parquet").where(
        "status = 'pending' and valid_until < timestamp'2025-01-01'").isEmpty()
    assert len(set(folders)) == len(folders)
