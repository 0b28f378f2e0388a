"""Visitor-report jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators import reports as R
from gatehouse.plans.common import Tables
from gatehouse.plans.runtime import materialize, output_folder
from gatehouse.sources.calls import calls_of_kind
from gatehouse.sources.documents import write_documents

# The standing report period of the report jobs.
REPORT_START = dt.date(2025, 3, 1)
REPORT_END = dt.date(2025, 3, 7)


def visitor_report(spark: SparkSession, location: str, start: dt.date = REPORT_START,
                   end: dt.date = REPORT_END, estate_id: str | None = None) -> DataFrame:
    """Gate logs checked in on the UTC days ``start`` .. ``end`` (by default 1-7
    March 2025), newest first, for one estate or all of them."""
    t = Tables(spark, location)
    return R.visitor_report(t.visitor_logs, t.estates, start, end, estate_id)


def visitor_report_rows_formatted(spark: SparkSession, location: str,
                                  start: dt.date = REPORT_START, end: dt.date = REPORT_END,
                                  estate_id: str | None = None) -> DataFrame:
    """The same report as printed: five display columns per row."""
    return R.format_visitor_rows(visitor_report(spark, location, start, end, estate_id))


def report_request_validation(spark: SparkSession, location: str) -> DataFrame:
    """Outcome and cross-estate flag of every visitor-report request."""
    t = Tables(spark, location)
    reqs = calls_of_kind(t.api_calls, "visitor_report")
    return R.validate_report_requests(reqs, t.profiles, t.estates).select(
        "call_id", "outcome", "cross_estate")


def visitor_report_documents(spark: SparkSession, location: str,
                             output: str | None = None) -> DataFrame:
    """Serve every report request: outcome, document name, title, subtitle, line count.

    In ``output``, each ``ok`` document is also written as a text file of that name.
    """
    t = Tables(spark, location)
    reqs = calls_of_kind(t.api_calls, "visitor_report")
    docs = materialize(R.report_documents(reqs, t.profiles, t.estates, t.visitor_logs), "documents")
    write_documents(R.report_document_lines(docs, t.visitor_logs),
                    output_folder(spark, output, "visitor-report-documents"))
    return docs.select("call_id", "outcome", "file_name", "title", "subtitle", "line_count")


VISITOR_REPORT_SQL = """
with l as (select distinct id, estate_id, visitor_name, vehicle_plate, method,
                  checked_in_at, checked_out_at
           from visitor_logs
           where checked_in_at >= timestamptz '2025-03-01 00:00:00+00'
             and checked_in_at < timestamptz '2025-03-08 00:00:00+00')
select l.id, l.estate_id, e.name as estate_name, l.visitor_name, l.vehicle_plate, l.method,
       l.checked_in_at, l.checked_out_at,
       row_number() over (order by l.checked_in_at desc, l.id) as rank
from l join estates e on e.id = l.estate_id
"""

VISITOR_REPORT_ROWS_FORMATTED_SQL = f"""
with r as ({VISITOR_REPORT_SQL})
select id, rank, visitor_name as visitor,
       case when vehicle_plate is null or vehicle_plate = '' then 'N/A' else vehicle_plate end
         as vehicle,
       method, strftime(checked_in_at, '%d/%m %H:%M') as checked_in,
       coalesce(strftime(checked_out_at, '%d/%m %H:%M'), 'on-site') as checked_out
from r
"""

REPORT_REQUEST_VALIDATION_SQL = """
with c as (select distinct on (call_id) * from api_calls where kind = 'visitor_report'),
v as (
  select c.call_id, p.role, p.estate_id as caller_estate, c.estate_id,
    case when p.role is null or p.role not in ('admin', 'super_admin') then 'forbidden'
         when c.start_date is null or c.end_date is null or c.start_date > c.end_date
           then 'bad_range'
         when not exists (select 1 from estates e where e.id = c.estate_id)
           then 'estate_not_found'
         else 'ok' end as outcome
  from c left join profiles p on p.id = c.caller_id)
select call_id, outcome,
       coalesce(outcome = 'ok' and role = 'admin'
                and (caller_estate is null or caller_estate <> estate_id), false) as cross_estate
from v
"""

VISITOR_REPORT_DOCUMENTS_SQL = f"""
with v as ({REPORT_REQUEST_VALIDATION_SQL}),
c as (select distinct on (call_id) * from api_calls where kind = 'visitor_report'),
l as (select distinct id, estate_id, checked_in_at from visitor_logs)
select v.call_id, v.outcome,
  case when v.outcome = 'ok' then 'visitors-' || c.estate_id || '-' || cast(c.start_date as varchar)
       || '-' || cast(c.end_date as varchar) || '.pdf' end as file_name,
  case when v.outcome = 'ok' then e.name end as title,
  case when v.outcome = 'ok' then 'Visitor log: ' || strftime(c.start_date, '%d %b %Y') || ' – '
       || strftime(c.end_date, '%d %b %Y') end as subtitle,
  case when v.outcome = 'ok' then (select count(*) from l where l.estate_id = c.estate_id
       and l.checked_in_at >= c.start_date::timestamptz
       and l.checked_in_at < (c.end_date + 1)::timestamptz) end as line_count
from v join c using (call_id) left join estates e on e.id = c.estate_id
"""
