"""Workflow jobs over the call log: join decisions, staff invites, gate scans and codes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.ranking import previous_in_group
from gatehouse.operators import gate as G
from gatehouse.operators import workflows as W
from gatehouse.plans.common import Tables
from gatehouse.plans.runtime import materialize, output_folder
from gatehouse.sources.calls import calls_of_kind

# Validity instant of the standing invite lookup: the end of the business period.
INVITE_AS_OF = dt.datetime(2025, 10, 1)
# Salt of the resident code draws of the standing rotation job.
CODE_SALT = "resident-code"


def _write(df: DataFrame, output: str, name: str) -> None:
    df.write.mode("errorifexists").parquet(f"{output.rstrip('/')}/{name}.parquet")


def join_request_decisions(spark: SparkSession, location: str,
                           output: str | None = None) -> DataFrame:
    """One outcome per approve / reject call; in ``output`` the new requests,
    profiles and the decision change rows are written."""
    t = Tables(spark, location)
    calls = calls_of_kind(t.api_calls, "approve_join_request", "reject_join_request")
    d = materialize(W.join_request_decisions(calls, t.estate_join_requests, t.profiles), "decisions")
    output = output_folder(spark, output, "join-request-decisions")
    reqs, profs, changes = W.apply_join_decisions(d, t.estate_join_requests, t.profiles)
    _write(reqs, output, "estate_join_requests")
    _write(profs, output, "profiles")
    _write(changes, output, "row_changes")
    return d.select("call_id", "outcome")


def invite_code_validation(spark: SparkSession, location: str) -> DataFrame:
    """Whether each typed invite code names a live invite, with its estate, role and email."""
    t = Tables(spark, location)
    return W.validate_invite_codes(calls_of_kind(t.api_calls, "validate_staff_invite_code"),
                                   t.staff_invites, t.estates)


def invite_profile_save(spark: SparkSession, location: str,
                        output: str | None = None) -> DataFrame:
    """Details saved per matched invite. In ``output``, writes whether each call
    found a live invite (``save_outcomes``) and the updated ``staff_invites``."""
    t = Tables(spark, location)
    calls = calls_of_kind(t.api_calls, "save_staff_invite_profile")
    saved = W.save_invite_profiles(calls, t.staff_invites)
    output = output_folder(spark, output, "invite-profile-save")
    found = W.match_live_invites(calls, t.staff_invites).select(
        "call_id", F.col("invite_id").isNotNull().alias("found"), "invite_id")
    _write(found, output, "save_outcomes")
    _write(W.apply_saved_profiles(saved, t.staff_invites), output, "staff_invites")
    return saved


def invite_acceptance(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Invites accepted at login by email; in ``output`` the profiles, the invites and a
    change row per accepted invite (for the inviter's notice) are written."""
    t = Tables(spark, location)
    acc = materialize(W.accept_invites(calls_of_kind(t.api_calls, "accept_staff_invite"),
                                       t.staff_invites), "acceptances")
    output = output_folder(spark, output, "invite-acceptance")
    profs, invs, changes = W.apply_acceptances(acc, t.staff_invites, t.profiles)
    _write(profs, output, "profiles")
    _write(invs, output, "staff_invites")
    _write(changes, output, "row_changes")
    return acc.select("call_id", "accepted", F.col("invite_role").alias("role"), "invite_id")


def invite_revocation(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """One outcome per revoke call; in ``output`` the revoked invites are written."""
    t = Tables(spark, location)
    d = W.invite_revocations(calls_of_kind(t.api_calls, "revoke_staff_invite"), t.staff_invites,
                             t.profiles)
    output = output_folder(spark, output, "invite-revocation")
    _write(W.apply_revocations(d, t.staff_invites), output, "staff_invites")
    return d.select("call_id", "outcome")


def latest_live_invite(spark: SparkSession, location: str,
                       as_of: dt.datetime = INVITE_AS_OF) -> DataFrame:
    """The newest live invite per lower-cased email at ``as_of``."""
    t = Tables(spark, location)
    return W.latest_live_invites(t.staff_invites,
                                 F.lit(as_of).cast("timestamp_ntz").cast("timestamp"))


def staff_invite_workflow(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """The invite lifecycle over all its calls in order, one outcome row per call.

    ``outcome`` is ``valid`` / ``invalid``, ``saved`` / ``not_found``, ``accepted`` /
    ``not_accepted`` or the revocation outcome; ``invite_id`` names the invite acted on.
    In ``output`` the invites, the profiles and the invites' change rows are written.
    """
    t = Tables(spark, location)
    calls = materialize(calls_of_kind(
        t.api_calls, "validate_staff_invite_code", "save_staff_invite_profile",
        "accept_staff_invite", "revoke_staff_invite"), "invite-calls")
    outcomes, invites, profiles, changes = W.invite_lifecycle(calls, t.staff_invites, t.profiles)
    output = output_folder(spark, output, "staff-invite-workflow")
    _write(invites, output, "staff_invites")
    _write(profiles, output, "profiles")
    _write(changes, output, "row_changes")
    return outcomes


def household_scan_recording(spark: SparkSession, location: str,
                             output: str | None = None) -> DataFrame:
    """One outcome per card scan and the card's latest scan time; in ``output`` the
    cards and one change row per ok scan are written."""
    t = Tables(spark, location)
    d = materialize(W.record_household_scans(
        calls_of_kind(t.api_calls, "record_household_member_scan"), t.household_members, t.profiles), "scans")
    output = output_folder(spark, output, "household-scan-recording")
    stamped = d.where(F.col("outcome") == "ok").groupBy(F.col("target_id").alias("id")) \
        .agg(F.max("last_scanned_at").alias("new_scan"))
    m = t.household_members
    _write(m.join(stamped, "id", "left").select(
        *[F.coalesce("new_scan", "last_scanned_at").alias(c) if c == "last_scanned_at"
          else F.col(c) for c in m.columns]), output, "household_members")
    _write(scan_changes(d, m), output, "row_changes")
    return d.select("call_id", F.col("target_id").alias("card_id"), "outcome", "last_scanned_at")


def scan_changes(decisions: DataFrame, members: DataFrame) -> DataFrame:
    """One card change row per ok scan, for the gate-access notifications.

    Each scan's before image holds the card's previous scan time: the previous ok
    scan of the batch, else the stored value.
    """
    ok = decisions.where(F.col("outcome") == "ok")
    m = members.select(F.col("id").alias("target_id"), "resident_id", "full_name", "status",
                       F.col("last_scanned_at").alias("stored"))
    s = previous_in_group(ok.select("call_id", "target_id", "caller_id", "event_at"),
                          ["target_id"], [F.col("event_at"), F.col("call_id")], "event_at",
                          "prev_scan")
    s = s.join(m, "target_id").withColumn("prev", F.coalesce("prev_scan", "stored"))
    return s.select(
        F.col("call_id"), F.lit("household_members").alias("source_table"),
        F.lit("update").alias("op"), F.col("target_id").alias("row_id"), "caller_id", "event_at",
        W.image(owner_id=F.col("resident_id"), status=F.col("status"), name=F.col("full_name"),
                last_scanned_at=F.col("prev")).alias("before"),
        W.image(owner_id=F.col("resident_id"), status=F.col("status"), name=F.col("full_name"),
                last_scanned_at=F.col("event_at")).alias("after"))


def scheduled_visit_checkin(spark: SparkSession, location: str,
                            output: str | None = None) -> DataFrame:
    """One outcome per check-in call; in ``output`` the visits and the new manual
    gate logs are written."""
    t = Tables(spark, location)
    d = materialize(W.check_in_visits(calls_of_kind(t.api_calls, "check_in_scheduled_visit"),
                                      t.scheduled_visits, t.profiles), "check-ins")
    output = output_folder(spark, output, "scheduled-visit-checkin")
    visits, logs = W.apply_check_ins(d, t.scheduled_visits, t.visitor_logs)
    _write(visits, output, "scheduled_visits")
    _write(logs, output, "visitor_logs")
    return d.select("call_id", "outcome", "log_estate_id", "visitor_name")


def resident_code_rotation(spark: SparkSession, location: str, salt: str = CODE_SALT,
                           output: str | None = None) -> DataFrame:
    """A fresh unique resident code per caller; in ``output`` the profiles are
    written with the new codes."""
    t = Tables(spark, location)
    codes = W.rotate_resident_codes(calls_of_kind(t.api_calls, "regenerate_resident_code"),
                                    t.profiles, salt)
    output = output_folder(spark, output, "resident-code-rotation")
    p = t.profiles
    _write(p.join(codes.withColumnRenamed("profile_id", "id"), "id", "left").select(
        *[F.coalesce("new_code", "resident_code").alias(c) if c == "resident_code"
          else F.col(c) for c in p.columns]), output, "profiles")
    return codes


def gate_admission(spark: SparkSession, location: str) -> DataFrame:
    """Each gate scan admitted by pass, resident code or household card, or denied."""
    t = Tables(spark, location)
    return G.admit(calls_of_kind(t.api_calls, "gate_scan"), t.visitor_passes, t.profiles,
                   t.household_members)


def scheduled_visit_matches(spark: SparkSession, location: str) -> DataFrame:
    """Visitors announced at the gate matched by name to pending scheduled visits."""
    t = Tables(spark, location)
    return G.match_scheduled_visits(calls_of_kind(t.api_calls, "gate_arrival"), t.scheduled_visits)


def visit_history(spark: SparkSession, location: str) -> DataFrame:
    """Each resident's passes with the check-ins of the logs that used them."""
    t = Tables(spark, location)
    return G.visit_history(t.visitor_passes, t.visitor_logs)


def join_request_queue(spark: SparkSession, location: str) -> DataFrame:
    """Pending join requests per estate, oldest first, with the applicant's name."""
    t = Tables(spark, location)
    return G.join_request_queue(t.estate_join_requests, t.profiles)


_CALLS = "(select distinct on (call_id) * from api_calls where kind in ({}))"


def _calls(*kinds: str) -> str:
    return _CALLS.format(", ".join(f"'{k}'" for k in kinds))


_DECISIONS = """
with c as (select c.*, p.role, p.estate_id as caller_estate from {calls} c
           left join profiles p on p.id = c.caller_id),
j as (select c.*, t.status as t_status, t.estate_id as t_estate,
        coalesce(c.role in ('admin', 'super_admin'), false) as allowed,
        coalesce(t.status = 'pending', false) as pending,
        c.role = 'admin' and (c.caller_estate is null or c.caller_estate <> t.estate_id)
          as wrong
      from c left join {targets} t on t.id = c.target_id),
f as (select target_id, min((event_at, call_id)) as first from j
      where allowed and pending and not coalesce(wrong, false) group by target_id)
select j.call_id, case when not j.allowed then 'forbidden'
  when not j.pending or (f.first is not null and (j.event_at, j.call_id) > f.first) then 'not_pending'
  when j.wrong then 'wrong_estate' else {decided} end as outcome
from j left join f using (target_id)
"""

JOIN_REQUEST_DECISIONS_SQL = _DECISIONS.format(
    calls=_calls("approve_join_request", "reject_join_request"), targets="estate_join_requests",
    decided="case when j.kind = 'approve_join_request' then 'approved' else 'rejected' end")

INVITE_REVOCATION_SQL = _DECISIONS.format(
    calls=_calls("revoke_staff_invite"), targets="staff_invites", decided="'revoked'")

_INVITE_MATCH = """
(select a.call_id, i.id as invite_id, i.estate_id, i.role, i.email, i.avatar_url,
   row_number() over (partition by a.call_id order by i.created_at desc, i.id) as rn
 from {calls} a join staff_invites i
   on i.code = upper(trim(a.code, ' ')) and i.status = 'pending' and i.expires_at > a.event_at)
"""

INVITE_CODE_VALIDATION_SQL = f"""
select a.call_id, m.invite_id is not null as valid, e.name as estate_name,
  m.role as invite_role, m.email as invite_email
from {_calls("validate_staff_invite_code")} a
left join {_INVITE_MATCH.format(calls=_calls("validate_staff_invite_code"))} m
  on m.call_id = a.call_id and m.rn = 1
left join estates e on e.id = m.estate_id
"""

INVITE_PROFILE_SAVE_SQL = f"""
with m as (select a.*, x.invite_id, x.avatar_url as stored_avatar
           from {_calls("save_staff_invite_profile")} a
           join {_INVITE_MATCH.format(calls=_calls("save_staff_invite_profile"))} x
             on x.call_id = a.call_id and x.rn = 1)
select invite_id,
  arg_max({{'f': first_name, 'l': last_name, 'p': phone}}, (event_at, call_id)).f as first_name,
  arg_max({{'f': first_name, 'l': last_name, 'p': phone}}, (event_at, call_id)).l as last_name,
  arg_max({{'f': first_name, 'l': last_name, 'p': phone}}, (event_at, call_id)).p as phone,
  coalesce(arg_max(avatar_url, (event_at, call_id)) filter (where avatar_url is not null),
           any_value(stored_avatar)) as avatar_url,
  count(*) as saves
from m group by invite_id
"""

LATEST_LIVE_INVITE_SQL = """
select email_key, invite_id, estate_id, role, created_at from (
  select lower(email) as email_key, id as invite_id, estate_id, role, created_at,
    row_number() over (partition by lower(email) order by created_at desc, id) as rn
  from staff_invites where status = 'pending'
    and expires_at > timestamptz '2025-10-01 00:00:00+00') where rn = 1
"""

HOUSEHOLD_SCAN_RECORDING_SQL = f"""
with c as (select c.*, p.role, p.estate_id as caller_estate, m.id as card, m.estate_id as card_estate,
             m.last_scanned_at as stored
           from {_calls("record_household_member_scan")} c
           left join profiles p on p.id = c.caller_id
           left join household_members m on m.id = c.target_id),
o as (select *, case when role is null or role not in ('security', 'admin', 'super_admin')
        then 'forbidden' when card is null then 'not_found'
        when not (role = 'super_admin' or coalesce(caller_estate = card_estate, false))
        then 'wrong_estate' else 'ok' end as outcome from c),
l as (select target_id, max(event_at) as latest from o where outcome = 'ok' group by target_id)
select o.call_id, o.target_id as card_id, o.outcome,
  case when o.outcome = 'ok' then greatest(l.latest, coalesce(o.stored, l.latest)) end
    as last_scanned_at
from o left join l using (target_id)
"""

SCHEDULED_VISIT_CHECKIN_SQL = f"""
with c as (select c.*, p.role, p.estate_id as caller_estate, v.id as visit, v.estate_id as v_estate,
             v.status as v_status, v.visitor_name as v_name
           from {_calls("check_in_scheduled_visit")} c
           left join profiles p on p.id = c.caller_id
           left join scheduled_visits v on v.id = c.target_id),
k as (select *, coalesce(role in ('security', 'admin', 'super_admin'), false) as allowed,
        role = 'super_admin' or coalesce(caller_estate = v_estate, false) as in_estate from c),
f as (select target_id, min((event_at, call_id)) as first from k
      where allowed and visit is not null and in_estate and v_status = 'pending'
      group by target_id),
o as (select k.*, case when not allowed then 'forbidden' when visit is null then 'not_found'
        when not in_estate then 'wrong_estate'
        when v_status <> 'pending' then 'already_' || v_status
        when (event_at, call_id) > f.first then 'already_arrived' else 'ok' end as outcome
      from k left join f using (target_id))
select call_id, outcome, case when outcome = 'ok' then v_estate end as log_estate_id,
  case when outcome = 'ok' then v_name end as visitor_name
from o
"""

SCHEDULED_VISIT_MATCHES_SQL = f"""
select a.call_id, v.id as visit_id, v.scheduled_for
from {_calls("gate_arrival")} a join scheduled_visits v
  on v.estate_id = a.estate_id and lower(v.visitor_name) = lower(a.visitor_name)
 and v.status = 'pending'
"""

VISIT_HISTORY_SQL = """
select p.id as pass_id, p.resident_id, p.visitor_name, l.id as log_id, l.checked_in_at
from visitor_passes p left join (select distinct id, pass_id, checked_in_at from visitor_logs) l
  on l.pass_id = p.id
"""

JOIN_REQUEST_QUEUE_SQL = """
select r.id as request_id, r.estate_id, r.profile_id, coalesce(p.full_name, 'Unnamed')
  as applicant_name, r.unit_no, r.created_at,
  row_number() over (partition by r.estate_id order by r.created_at, r.id) as position
from estate_join_requests r left join profiles p on p.id = r.profile_id
where r.status = 'pending'
"""
