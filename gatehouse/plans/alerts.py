"""Emergency-alert and device-token jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators import alerts as A
from gatehouse.plans.common import Tables
from gatehouse.plans.runtime import output_folder
from gatehouse.sources.calls import calls_of_kind


def tokens_of(t: Tables) -> DataFrame:
    """The device token table from all registration calls in ``t``."""
    return A.upsert_push_tokens(calls_of_kind(t.api_calls, "register_push_token"))


def push_token_upsert(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """The device token table built from all registration calls."""
    tokens = tokens_of(Tables(spark, location))
    output = output_folder(spark, output, "push-token-upsert")
    tokens.write.mode("errorifexists").parquet(output)
    return tokens


def resolved_alerts(t: Tables) -> DataFrame:
    """Every alert call, checked and resolved, from the tables of ``t``."""
    return A.resolve_alerts(calls_of_kind(t.api_calls, "broadcast_alert"), t.profiles)


def alert_request_resolution(spark: SparkSession, location: str) -> DataFrame:
    """Outcome, target estate, push title and payload of every alert call."""
    return resolved_alerts(Tables(spark, location)).select(
        "call_id", "outcome", "target_estate_id", "push_title", "data")


def recipients_of(t: Tables, resolved: DataFrame) -> DataFrame:
    """Device tokens each valid alert must reach."""
    return A.alert_recipients(resolved, tokens_of(t), t.profiles)


def alert_recipients(spark: SparkSession, location: str) -> DataFrame:
    """Every device token each valid alert must reach."""
    t = Tables(spark, location)
    return recipients_of(t, resolved_alerts(t))


def write_messages(batches: DataFrame, resolved: DataFrame, output: str) -> None:
    """Write each batch's message list as JSON.

    The messages of an alert differ in the device only, so the files are compressed.
    """
    A.push_messages(batches, resolved).write.mode("errorifexists").json(output, compression="gzip")


def push_batches(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Each alert's recipient tokens in batches of at most 100.

    In ``output``, every batch is written as its JSON message list.
    """
    t = Tables(spark, location)
    resolved = resolved_alerts(t)
    batches = A.push_batches(recipients_of(t, resolved))
    output = output_folder(spark, output, "push-batches")
    write_messages(batches, resolved, output)
    return batches


def push_delivery_summary(spark: SparkSession, location: str) -> DataFrame:
    """Per valid alert: devices to reach, messages that the push service accepted, and errors."""
    t = Tables(spark, location)
    resolved = resolved_alerts(t)
    # Replies may be stored twice.
    replies = t.push_replies.dropDuplicates(["reply_id"])
    return A.delivery_summary(resolved, recipients_of(t, resolved), replies)


def emergency_broadcast_outbox(spark: SparkSession, location: str,
                               output: str | None = None) -> DataFrame:
    """One outcome per alert call with its device and batch counts.

    In ``output``, the push message lists of every batch are written as JSON.
    """
    t = Tables(spark, location)
    resolved = resolved_alerts(t)
    recipients = recipients_of(t, resolved)
    output = output_folder(spark, output, "emergency-broadcast-outbox")
    write_messages(A.push_batches(recipients), resolved, output)
    return A.broadcast_outbox(resolved, recipients)


_CALLS = "select distinct on (call_id) * from api_calls"

PUSH_TOKEN_UPSERT_SQL = f"""
with r as (select * from ({_CALLS}) where kind = 'register_push_token'
           and token is not null and caller_id is not null),
o as (select token, arg_min(caller_id, (event_at, call_id)) as owner, min(event_at) as created_at
      from r group by token)
select o.token, o.owner as profile_id,
  (arg_max({{'p': r.platform}}, (r.event_at, r.call_id))
     filter (where r.caller_id = o.owner)).p as platform,
  o.created_at,
  max(r.event_at) filter (where r.caller_id = o.owner) as updated_at,
  count(*) filter (where r.caller_id <> o.owner) as refused
from o join r using (token) group by o.token, o.owner, o.created_at
"""

_RESOLVED_SQL = f"""
with a as (select * from ({_CALLS}) where kind = 'broadcast_alert'),
b as (
  select a.*, p.role, p.estate_id as caller_estate,
    case when p.role = 'super_admin' and a.estate_id is not null and a.estate_id <> ''
         then a.estate_id else p.estate_id end as target
  from a left join profiles p on p.id = a.caller_id),
c as (
  select *, case
    when role is null or role not in ('security', 'admin', 'super_admin') then 'forbidden'
    when title is null or body is null or length(title) < 1 or length(title) > 120
         or length(body) < 1 or length(body) > 500 then 'invalid'
    when target is null then 'no_estate' else 'ok' end as outcome
  from b)
select call_id, outcome,
  case when outcome = 'ok' then target end as target_estate_id,
  case when outcome = 'ok' then '🚨 ' || case category
      when 'missing_child' then 'Missing Child' when 'security_breach' then 'Security Breach'
      when 'epidemic' then 'Epidemic' when 'other' then 'Emergency' else title end end
    as push_title,
  case when outcome = 'ok' then map {{'category': category, 'kind': 'emergency_alert'}} end as data,
  event_at
from c
"""

ALERT_REQUEST_RESOLUTION_SQL = f"""
select call_id, outcome, target_estate_id, push_title, data from ({_RESOLVED_SQL})
"""

ALERT_RECIPIENTS_SQL = f"""
with a as ({_RESOLVED_SQL}), t as ({PUSH_TOKEN_UPSERT_SQL})
select a.call_id, t.token, t.profile_id
from a join t on t.created_at <= a.event_at
join profiles p on p.id = t.profile_id and p.estate_id = a.target_estate_id
where a.outcome = 'ok'
"""

PUSH_BATCHES_SQL = f"""
with r as ({ALERT_RECIPIENTS_SQL}),
n as (select call_id, token,
        row_number() over (partition by call_id order by token) - 1 as i from r)
select call_id, cast(i // 100 as integer) as batch_no, list(token order by token) as tokens,
       cast(count(*) as integer) as message_count
from n group by call_id, i // 100
"""

EMERGENCY_BROADCAST_OUTBOX_SQL = f"""
with a as ({_RESOLVED_SQL}), r as ({ALERT_RECIPIENTS_SQL}),
c as (select call_id, count(*) as n from r group by call_id)
select a.call_id, a.outcome, a.target_estate_id, a.push_title,
       cast(coalesce(c.n, 0) as bigint) as recipients,
       cast(ceil(coalesce(c.n, 0) / 100.0) as bigint) as batches
from a left join c using (call_id)
"""
