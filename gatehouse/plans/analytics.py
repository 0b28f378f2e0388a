"""Gate and estate analytics jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators import analytics as A
from gatehouse.plans.common import Tables

# The dashboard instant of the standing dashboard jobs.
DASHBOARD_AS_OF = dt.datetime(2025, 6, 15, 12, 0, 0)
TOP_VISITORS = 5
# The instant at which the standing digest job looks back and ahead by a week.
DIGEST_AS_OF = dt.datetime(2025, 10, 1)


def estate_stats(spark: SparkSession, location: str,
                 as_of: dt.datetime = DASHBOARD_AS_OF) -> DataFrame:
    """Dashboard counts per estate at ``as_of``."""
    t = Tables(spark, location)
    return A.estate_stats(t.estates, t.profiles, t.estate_join_requests, t.visitor_logs, t.issues,
                          as_of)


def resident_digest(spark: SparkSession, location: str, as_of: dt.datetime = DIGEST_AS_OF) -> DataFrame:
    """The counts of every approved resident's weekly digest at ``as_of``."""
    t = Tables(spark, location)
    return A.resident_digest(t.profiles, t.visitor_passes, t.visitor_logs, t.announcements, t.issues,
                             t.scheduled_visits, t.household_members, as_of)


def on_site_visitors(spark: SparkSession, location: str,
                     as_of: dt.datetime = DASHBOARD_AS_OF) -> DataFrame:
    """Visitors on site at ``as_of`` per estate."""
    return A.on_site_at(Tables(spark, location).visitor_logs, as_of)


def gate_traffic_daily(spark: SparkSession, location: str) -> DataFrame:
    """Check-ins per estate, UTC day and entry method, and how many used a pass."""
    return A.gate_traffic_daily(Tables(spark, location).visitor_logs)


def pass_usage_by_estate(spark: SparkSession, location: str) -> DataFrame:
    """Passes issued per estate, how many a gate log named, and how many are marked used."""
    t = Tables(spark, location)
    return A.pass_usage(t.visitor_passes, t.visitor_logs)


def issue_resolution_hours(spark: SparkSession, location: str) -> DataFrame:
    """Issue counts and median hours to resolution per estate and category."""
    return A.issue_resolution_hours(Tables(spark, location).issues)


def guard_daily_activity(spark: SparkSession, location: str) -> DataFrame:
    """Check-ins per guard and UTC day, and how many never checked out."""
    return A.guard_daily_activity(Tables(spark, location).visitor_logs)


def frequent_visitors_top_k(spark: SparkSession, location: str, k: int = TOP_VISITORS) -> DataFrame:
    """Each estate's ``k`` most frequent visitor names."""
    return A.frequent_visitors(Tables(spark, location).visitor_logs, k)


def dwell_time_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median and 90th percentile of visit minutes per estate."""
    return A.dwell_time_quantiles(Tables(spark, location).visitor_logs)


def distinct_visitors_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct visitor names per estate and UTC month."""
    return A.distinct_visitors_monthly(Tables(spark, location).visitor_logs)


def plates_across_estates(spark: SparkSession, location: str) -> DataFrame:
    """Vehicle plates seen entering at least three estates."""
    return A.plates_across_estates(Tables(spark, location).visitor_logs)


def pass_turnaround(spark: SparkSession, location: str) -> DataFrame:
    """How quickly issued passes are used at the gate, per estate."""
    t = Tables(spark, location)
    return A.pass_turnaround(t.visitor_passes, t.visitor_logs)


def estate_activity_weekly(spark: SparkSession, location: str) -> DataFrame:
    """Weekly activity per estate across gate logs, issues, announcements and requests."""
    t = Tables(spark, location)
    return A.estate_activity_weekly(t.visitor_logs, t.issues, t.announcements,
                                    t.estate_join_requests)


_LOGS = "(select distinct on (id) * from visitor_logs)"

ESTATE_STATS_SQL = f"""
select e.id as estate_id,
  (select count(*) from profiles p where p.estate_id = e.id and p.role = 'resident'
     and p.approved) as total_residents,
  (select count(*) from estate_join_requests r where r.estate_id = e.id
     and r.status = 'pending') as pending_approvals,
  (select count(*) from {_LOGS} l where l.estate_id = e.id
     and cast(l.checked_in_at as date) = date '2025-06-15') as visitors_today,
  (select count(*) from issues i where i.estate_id = e.id and i.status = 'open') as open_issues
from (select distinct id from estates) e
"""

ON_SITE_VISITORS_SQL = f"""
select estate_id, count(*) as on_site from {_LOGS}
where checked_in_at <= timestamptz '2025-06-15 12:00:00+00'
  and (checked_out_at is null or checked_out_at > timestamptz '2025-06-15 12:00:00+00')
group by estate_id
"""

GATE_TRAFFIC_DAILY_SQL = f"""
select estate_id, cast(checked_in_at as date) as day, method, count(*) as check_ins,
  count(pass_id) as with_pass
from {_LOGS} group by all
"""

PASS_USAGE_BY_ESTATE_SQL = """
select estate_id, count(*) as passes,
  count(*) filter (where id in (select pass_id from visitor_logs)) as seen,
  count(*) filter (where status = 'used') as used_status,
  (count(*) filter (where id in (select pass_id from visitor_logs)))::double / count(*)
    as seen_rate
from visitor_passes group by estate_id
"""

ISSUE_RESOLUTION_HOURS_SQL = """
select estate_id, lower(trim(category)) as category_key, count(*) as issues,
  count(*) filter (where status = 'resolved' and resolved_at is not null) as resolved,
  median((epoch_us(resolved_at) - epoch_us(created_at)) / 3600000000.0)
    filter (where status = 'resolved' and resolved_at is not null) as median_hours
from issues group by all
"""

GUARD_DAILY_ACTIVITY_SQL = f"""
select security_id, cast(checked_in_at as date) as day, count(*) as check_ins,
  count(*) filter (where checked_out_at is null) as open_exits
from {_LOGS} group by all
"""

FREQUENT_VISITORS_TOP_K_SQL = f"""
select estate_id, cast(position as integer) as position, name_key, visits from (
  select estate_id, name_key, visits,
    row_number() over (partition by estate_id order by visits desc, name_key) as position
  from (select estate_id, lower(trim(visitor_name)) as name_key, count(*) as visits
        from {_LOGS} group by all))
where position <= 5
"""

PLATES_ACROSS_ESTATES_SQL = f"""
select upper(regexp_replace(vehicle_plate, '[ -]', '', 'g')) as plate_key,
  count(distinct estate_id) as estates, count(*) as entries, max(checked_in_at) as last_seen
from {_LOGS}
where vehicle_plate is not null and upper(regexp_replace(vehicle_plate, '[ -]', '', 'g')) <> ''
group by 1 having count(distinct estate_id) >= 3
"""

PASS_TURNAROUND_SQL = """
with f as (select pass_id, min(checked_in_at) as first_use from visitor_logs
           where pass_id is not null group by pass_id),
p as (select p.id, p.estate_id, p.status, f.first_use,
        (epoch_us(f.first_use) - epoch_us(p.created_at)) / 60000000.0 as lead_minutes
      from visitor_passes p left join f on f.pass_id = p.id)
select estate_id, count(*) as passes, count(first_use) as used,
  count(*) filter (where first_use is null) as never_used,
  count(*) filter (where first_use is null and status = 'expired') as expired_unused,
  median(lead_minutes) as median_lead_minutes
from p group by estate_id
"""

ESTATE_ACTIVITY_WEEKLY_SQL = f"""
with e as (
  select estate_id, cast(date_trunc('week', checked_in_at) as date) as week, 'c' as k
  from {_LOGS}
  union all select estate_id, cast(date_trunc('week', created_at) as date), 'i' from issues
  union all select estate_id, cast(date_trunc('week', created_at) as date), 'a' from announcements
  union all select estate_id, cast(date_trunc('week', created_at) as date), 'r'
  from estate_join_requests)
select estate_id, week, count(*) filter (where k = 'c') as check_ins,
  count(*) filter (where k = 'i') as issues_opened,
  count(*) filter (where k = 'a') as announcements,
  count(*) filter (where k = 'r') as join_requests
from e group by all
"""


RESIDENT_DIGEST_SQL = """
with t as (select timestamptz '2025-10-01 00:00:00+00' as now, interval 7 days as week),
e as (select resident_id, count(distinct l.id) as n from visitor_logs l
      join visitor_passes p on p.id = l.pass_id, t
      where checked_in_at >= now - week and checked_in_at < now group by resident_id),
a as (select estate_id, count(*) as n from announcements, t
      where created_at >= now - week and created_at < now group by estate_id),
i as (select resident_id, count(*) as n from issues where status in ('open', 'in_progress') group by resident_id),
v as (select resident_id, count(*) as n from scheduled_visits, t
      where status = 'pending' and scheduled_for >= now and scheduled_for < now + week group by resident_id),
c as (select resident_id, count(*) as n from household_members where status = 'pending_review' group by resident_id)
select p.id as profile_id, p.estate_id, coalesce(e.n, 0) as entries, coalesce(a.n, 0) as announcements,
  coalesce(i.n, 0) as open_issues, coalesce(v.n, 0) as visits_ahead, coalesce(c.n, 0) as cards_to_review
from profiles p left join e on e.resident_id = p.id left join a on a.estate_id = p.estate_id
left join i on i.resident_id = p.id left join v on v.resident_id = p.id left join c on c.resident_id = p.id
where p.role = 'resident' and p.approved and p.estate_id is not null
"""
