"""Entitlement jobs: what each report viewer may read, and which client writes pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators import access as X
from gatehouse.operators.principals import report_viewers, resolve_principals
from gatehouse.operators.changes import STORED_OWNER, judge_client_changes
from gatehouse.plans.common import Tables
from gatehouse.sources.changes import distinct_changes


def _viewers(t: Tables) -> DataFrame:
    return report_viewers(t.api_calls, t.profiles)


def principal_resolution(spark: SparkSession, location: str) -> DataFrame:
    """Role and estate of every distinct caller in the call log, from stored profiles."""
    t = Tables(spark, location)
    return resolve_principals(t.api_calls.select("caller_id"), t.profiles)


def visible_estates(spark: SparkSession, location: str) -> DataFrame:
    """Every estate for every report viewer, whether or not the viewer has a profile."""
    t = Tables(spark, location)
    return X.visible_estates(t.estates, _viewers(t))


def visible_profiles(spark: SparkSession, location: str) -> DataFrame:
    """Profiles each report viewer may read: self, estate staff view, applicants, or all."""
    t = Tables(spark, location)
    return X.visible_profiles(t.profiles, t.estate_join_requests, _viewers(t))


def visible_gate_records(spark: SparkSession, location: str) -> DataFrame:
    """Passes, household cards and scheduled visits each report viewer may read."""
    t = Tables(spark, location)
    return X.visible_gate_records({"visitor_passes": t.visitor_passes,
                                   "household_members": t.household_members,
                                   "scheduled_visits": t.scheduled_visits}, _viewers(t))


def visible_visitor_logs(spark: SparkSession, location: str) -> DataFrame:
    """Gate logs each report viewer may read: staff, super admins and pass owners."""
    t = Tables(spark, location)
    return X.visible_visitor_logs(t.visitor_logs, t.visitor_passes, _viewers(t))


def visible_cases(spark: SparkSession, location: str) -> DataFrame:
    """Issues and join requests each report viewer may read."""
    t = Tables(spark, location)
    return X.visible_cases({"issues": (t.issues, "resident_id"),
                            "estate_join_requests": (t.estate_join_requests, "profile_id")},
                           _viewers(t))


def visible_staff_invites(spark: SparkSession, location: str) -> DataFrame:
    """Staff invites each report viewer may read: super admins and estate admins."""
    t = Tables(spark, location)
    return X.visible_staff_invites(t.staff_invites, _viewers(t))


def visible_announcements(spark: SparkSession, location: str) -> DataFrame:
    """Announcements each report viewer may read: same estate, or all for super admins."""
    t = Tables(spark, location)
    return X.visible_announcements(t.announcements, _viewers(t))


def change_authorization(spark: SparkSession, location: str) -> DataFrame:
    """Allowed or denied, per distinct client write in the change feed, judged on
    the changed row and the caller's stored role and estate."""
    t = Tables(spark, location)
    tables = {name: getattr(t, name) for name in STORED_OWNER}
    judged = judge_client_changes(tables, distinct_changes(t.row_changes), t.profiles)
    return judged.select("seq", "source_table", "op", "row_id", "caller_id", "caller_role",
                         "allowed")


_VIEWERS = """
(select v.caller_id as viewer_id, p.role, p.estate_id from
  (select distinct caller_id from api_calls where kind = 'visitor_report'
   and caller_id is not null) v left join profiles p on p.id = v.caller_id)
"""

PRINCIPAL_RESOLUTION_SQL = """
select c.caller_id as viewer_id, p.id is not null as has_profile, p.role, p.estate_id
from (select distinct caller_id from api_calls where caller_id is not null) c
left join profiles p on p.id = c.caller_id
"""

VISIBLE_ESTATES_SQL = f"select v.viewer_id, e.id from {_VIEWERS} v, estates e"

VISIBLE_PROFILES_SQL = f"""
select distinct v.viewer_id, p.id from {_VIEWERS} v join profiles p on
  p.id = v.viewer_id or v.role = 'super_admin'
  or (v.role in ('admin', 'security') and p.estate_id = v.estate_id)
  or (v.role = 'admin' and exists (select 1 from estate_join_requests r where r.profile_id = p.id
      and r.status = 'pending' and r.estate_id = v.estate_id))
"""

VISIBLE_GATE_RECORDS_SQL = " union ".join(f"""
select distinct v.viewer_id, '{t}' as source_table, r.id from {_VIEWERS} v join {t} r on
  r.resident_id = v.viewer_id or v.role = 'super_admin'
  or (v.role in ('admin', 'security') and r.estate_id = v.estate_id)
""" for t in ["visitor_passes", "household_members", "scheduled_visits"])

VISIBLE_VISITOR_LOGS_SQL = f"""
select distinct v.viewer_id, l.id from {_VIEWERS} v join visitor_logs l on
  v.role = 'super_admin' or (v.role in ('admin', 'security') and l.estate_id = v.estate_id)
  or l.pass_id in (select id from visitor_passes where resident_id = v.viewer_id)
"""

VISIBLE_CASES_SQL = " union ".join(f"""
select distinct v.viewer_id, '{t}' as source_table, r.id from {_VIEWERS} v join {t} r on
  r.{owner} = v.viewer_id or v.role = 'super_admin'
  or (v.role = 'admin' and r.estate_id = v.estate_id)
""" for t, owner in [("issues", "resident_id"), ("estate_join_requests", "profile_id")])

VISIBLE_STAFF_INVITES_SQL = f"""
select distinct v.viewer_id, i.id from {_VIEWERS} v join staff_invites i on
  v.role = 'super_admin' or (v.role = 'admin' and i.estate_id = v.estate_id)
"""

VISIBLE_ANNOUNCEMENTS_SQL = f"""
select distinct v.viewer_id, a.id from {_VIEWERS} v join announcements a on
  v.role = 'super_admin' or a.estate_id = v.estate_id
"""
