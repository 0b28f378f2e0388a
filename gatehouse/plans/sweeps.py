"""Lifecycle sweep jobs at a fixed instant, and review cadence jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators import sweeps as S
from gatehouse.plans.common import Tables
from gatehouse.plans.runtime import output_folder
from gatehouse.sources.changes import changes_of

# The sweep instant of the standing sweep jobs: the end of the business period.
SWEEP_AS_OF = dt.datetime(2025, 10, 1)
# Sweep instants of the what-if counts: the first of each month of 2025 to October.
SWEEP_INSTANTS = [dt.datetime(2025, m, 1) for m in range(1, 11)]


def _swept(spark, location, name, as_of):
    t = Tables(spark, location)
    return S.sweep(getattr(t, name), name, as_of)


def visitor_pass_expiry(spark: SparkSession, location: str,
                        as_of: dt.datetime = SWEEP_AS_OF) -> DataFrame:
    """Every pass after the expiry sweep at ``as_of``, flagging the moved ones."""
    return _swept(spark, location, "visitor_passes", as_of).select("id", "status", "changed")


def household_review_flags(spark: SparkSession, location: str,
                           as_of: dt.datetime = SWEEP_AS_OF) -> DataFrame:
    """Every card after the review sweep at ``as_of``, flagging the moved ones."""
    return _swept(spark, location, "household_members", as_of).select(
        "id", "status", "changed")


def scheduled_visit_expiry(spark: SparkSession, location: str,
                           as_of: dt.datetime = SWEEP_AS_OF) -> DataFrame:
    """Every scheduled visit after the expiry sweep at ``as_of``, flagging the moved ones."""
    return _swept(spark, location, "scheduled_visits", as_of).select(
        "id", "status", "changed")


def lifecycle_sweep(spark: SparkSession, location: str, output: str | None = None,
                    as_of: dt.datetime = SWEEP_AS_OF) -> DataFrame:
    """Run the three sweeps at ``as_of`` and count the moved rows per table.

    In ``output``, each table's new snapshot is written to ``output/<table>.parquet``;
    the input snapshot is never overwritten.
    """
    output = output_folder(spark, output, "lifecycle-sweep")
    counts = []
    for name in S.SWEEPS:
        swept = _swept(spark, location, name, as_of).persist()
        swept.drop("changed").write.mode("errorifexists").parquet(
            f"{output.rstrip('/')}/{name}.parquet")
        counts.append(swept.agg(F.count_if("changed").cast("long").alias("changed"))
                      .select(F.lit(name).alias("table_name"), "changed"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def sweep_counts_by_instant(spark: SparkSession, location: str,
                            instants: list[dt.datetime] | None = None) -> DataFrame:
    """Rows each sweep would move at each instant (by default the first of each
    month of 2025 to October), each on the unchanged input."""
    t = Tables(spark, location)
    return S.sweep_counts({n: getattr(t, n) for n in S.SWEEPS}, instants or SWEEP_INSTANTS)


def review_cadence_backfill(spark: SparkSession, location: str,
                            output: str | None = None,
                            as_of: dt.datetime = SWEEP_AS_OF) -> DataFrame:
    """Cards given a yearly cadence at ``as_of``."""
    t = Tables(spark, location)
    filled = S.backfill_review_cadence(t.household_members, as_of)
    output = output_folder(spark, output, "review-cadence-backfill")
    filled.drop("changed").write.mode("errorifexists").parquet(output)
    return filled.where("changed").select("id", "review_frequency", "next_review_at")


def household_next_review(spark: SparkSession, location: str) -> DataFrame:
    """Next review date of every card change that restarts its review cadence."""
    t = Tables(spark, location)
    return S.household_next_review(changes_of(t.row_changes, "household_members",
                                              ("insert", "update")))


def stale_household_cards(spark: SparkSession, location: str,
                          as_of: dt.datetime = SWEEP_AS_OF,
                          days: int = S.STALE_CARD_DAYS) -> DataFrame:
    """Active cards not scanned (or created) within ``days`` before ``as_of``."""
    return S.stale_cards(Tables(spark, location).household_members, as_of, days)


_AS_OF = "timestamptz '2025-10-01 00:00:00+00'"

VISITOR_PASS_EXPIRY_SQL = f"""
select id, case when status = 'pending' and valid_until < {_AS_OF} then 'expired' else status end
  as status, coalesce(status = 'pending' and valid_until < {_AS_OF}, false) as changed
from visitor_passes
"""

HOUSEHOLD_REVIEW_FLAGS_SQL = f"""
select id, case when status = 'active' and next_review_at < {_AS_OF} then 'pending_review'
  else status end as status,
  coalesce(status = 'active' and next_review_at < {_AS_OF}, false) as changed
from household_members
"""

SCHEDULED_VISIT_EXPIRY_SQL = f"""
select id, case when status = 'pending' and scheduled_for < {_AS_OF} - interval 6 hours
  then 'expired' else status end as status,
  coalesce(status = 'pending' and scheduled_for < {_AS_OF} - interval 6 hours, false) as changed
from scheduled_visits
"""

LIFECYCLE_SWEEP_SQL = f"""
select 'visitor_passes' as table_name, count(*) filter (where changed) as changed
from ({VISITOR_PASS_EXPIRY_SQL})
union all select 'household_members', count(*) filter (where changed)
from ({HOUSEHOLD_REVIEW_FLAGS_SQL})
union all select 'scheduled_visits', count(*) filter (where changed)
from ({SCHEDULED_VISIT_EXPIRY_SQL})
"""

SWEEP_COUNTS_BY_INSTANT_SQL = """
with i as (select (timestamptz '2025-01-01 00:00:00+00' + to_months(m)) as as_of
           from range(0, 10) t(m))
select i.as_of, 'visitor_passes' as table_name,
  (select count(*) from visitor_passes where status = 'pending' and valid_until < i.as_of) as changed
from i
union all
select i.as_of, 'household_members',
  (select count(*) from household_members where status = 'active' and next_review_at < i.as_of)
from i
union all
select i.as_of, 'scheduled_visits',
  (select count(*) from scheduled_visits where status = 'pending'
     and scheduled_for < i.as_of - interval 6 hours)
from i
"""

REVIEW_CADENCE_BACKFILL_SQL = f"""
select id, 'yearly' as review_frequency, {_AS_OF} + interval 12 months as next_review_at
from household_members where status = 'active' and review_frequency is null
"""

HOUSEHOLD_NEXT_REVIEW_SQL = """
with c as (select distinct on (seq) * from row_changes
           where source_table = 'household_members' and op in ('insert', 'update')),
m as (select *, case "after".review_frequency when 'monthly' then 1 when 'quarterly' then 3
        when 'semiannual' then 6 when 'yearly' then 12 end as months from c)
select seq, row_id, event_at + to_months(months) as next_review_at
from m where months is not null and (op = 'insert'
  or "after".review_frequency is distinct from "before".review_frequency
  or ("after".status = 'active' and "before".status is distinct from 'active'))
"""

STALE_HOUSEHOLD_CARDS_SQL = f"""
select id, estate_id, resident_id,
  cast(floor((epoch_us({_AS_OF}) - epoch_us(coalesce(last_scanned_at, created_at)))
             / 86400000000.0) as bigint) as idle_days
from household_members
where status = 'active' and coalesce(last_scanned_at, created_at) < {_AS_OF} - interval 90 days
"""
