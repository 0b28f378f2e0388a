"""Visitor reports: gate logs of a date range, their display form, request checks and documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.ranking import global_rank, group_rank
from gatehouse.operators.principals import with_caller

REPORT_COLUMNS = ["id", "estate_id", "estate_name", "visitor_name", "vehicle_plate",
                  "method", "checked_in_at", "checked_out_at"]
HEADER = ["Visitor", "Vehicle", "Method", "Checked in", "Checked out"]
EMPTY_PERIOD = "No visitor activity in this period."


def _day_start(d: dt.date) -> Column:
    return F.lit(dt.datetime(d.year, d.month, d.day)).cast("timestamp_ntz").cast("timestamp")


def in_utc_days(ts: Column, start: dt.date, end: dt.date) -> Column:
    """``ts`` falls on one of the UTC days ``start`` .. ``end`` (half-open on the raw
    timestamp, so the Parquet reader can skip row groups by min/max)."""
    return (ts >= _day_start(start)) & (ts < _day_start(end + dt.timedelta(days=1)))


def logs_on_days(logs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Gate logs checked in on the UTC days ``start`` .. ``end``.

    The raw timestamp range reaches the Parquet scan; when the logs are stored
    in check-in-day folders the same range also prunes the folders.
    """
    cond = in_utc_days(F.col("checked_in_at"), start, end)
    if "check_in_date" in logs.columns:
        cond = cond & F.col("check_in_date").between(F.lit(start), F.lit(end))
    return logs.where(cond)


def visitor_report(logs: DataFrame, estates: DataFrame, start: dt.date, end: dt.date,
                   estate_id: str | None = None) -> DataFrame:
    """Gate logs checked in on the UTC days ``start`` .. ``end``, newest first.

    One row per log id (replayed copies count once), with the estate name. Logs
    of unknown estates are dropped. ``rank`` orders all rows by check-in time
    descending, then id.
    """
    rows = logs_on_days(logs, start, end)
    if estate_id is not None:
        rows = rows.where(F.col("estate_id") == estate_id)
    rows = (
        rows
        .select("id", "estate_id", "visitor_name", "vehicle_plate", "method",
                "checked_in_at", "checked_out_at")
        .distinct()
        .join(estates.select(F.col("id").alias("estate_id"), F.col("name").alias("estate_name")),
              "estate_id")
        .select(*REPORT_COLUMNS)
    )
    return global_rank(rows, [F.col("checked_in_at").desc(), F.col("id").asc()], "rank")


def display_time(ts: Column) -> Column:
    """``dd/MM HH:mm`` in the session time zone (UTC)."""
    return F.date_format(ts, "dd/MM HH:mm")


def printed_columns() -> list[Column]:
    """The five printed columns of a report row.

    A null or empty plate prints ``N/A`` (a blank of spaces is kept); an open
    visit prints ``on-site``.
    """
    return [
        F.col("visitor_name").alias("visitor"),
        F.coalesce(F.nullif(F.col("vehicle_plate"), F.lit("")), F.lit("N/A")).alias("vehicle"),
        F.col("method"),
        display_time(F.col("checked_in_at")).alias("checked_in"),
        F.coalesce(display_time(F.col("checked_out_at")), F.lit("on-site")).alias("checked_out"),
    ]


def format_visitor_rows(report: DataFrame) -> DataFrame:
    """Id, rank and the ``printed_columns`` of each report row."""
    return report.select("id", "rank", *printed_columns())


def validate_report_requests(requests: DataFrame, profiles: DataFrame,
                             estates: DataFrame) -> DataFrame:
    """Outcome of each report request, checked in order.

    ``forbidden`` unless the caller's stored role is admin or super_admin;
    ``bad_range`` if a date is missing or start > end; ``estate_not_found``;
    else ``ok``. Any admin may report on any estate, so ``cross_estate`` flags an
    admin reporting on an estate other than their own. Adds ``estate_name``.
    """
    known = estates.select(F.col("id").alias("estate_id"), F.col("name").alias("estate_name"))
    r = with_caller(requests, profiles).join(known, "estate_id", "left")
    role = F.col("caller_role")
    outcome = (
        F.when(~F.coalesce(role.isin("admin", "super_admin"), F.lit(False)), "forbidden")
        .when(F.col("start_date").isNull() | F.col("end_date").isNull()
              | (F.col("start_date") > F.col("end_date")), "bad_range")
        .when(F.col("estate_name").isNull(), "estate_not_found")
        .otherwise("ok")
    )
    r = r.withColumn("outcome", outcome)
    cross = (
        (F.col("outcome") == "ok") & (role == "admin")
        & (F.col("caller_estate_id").isNull()
           | (F.col("caller_estate_id") != F.col("estate_id")))
    )
    return r.withColumn("cross_estate", F.coalesce(cross, F.lit(False)))


def report_file_name(estate_id: Column, start: Column, end: Column) -> Column:
    """``visitors-<estate>-<start>-<end>.pdf`` with ISO dates."""
    return F.concat(F.lit("visitors-"), estate_id, F.lit("-"), start.cast("string"),
                    F.lit("-"), end.cast("string"), F.lit(".pdf"))


def report_subtitle(start: Column, end: Column) -> Column:
    """``Visitor log: <start> – <end>`` with ``dd MMM yyyy`` dates."""
    return F.concat(F.lit("Visitor log: "), F.date_format(start, "dd MMM yyyy"),
                    F.lit(" – "), F.date_format(end, "dd MMM yyyy"))


def requested_days(requests: DataFrame) -> DataFrame:
    """Every estate and day that some request covers, once."""
    return requests.select("estate_id", F.explode(F.sequence("start_date", "end_date")).alias("day")).distinct()


def requested_logs(requests: DataFrame, logs: DataFrame) -> DataFrame:
    """The logs that some request covers, before their copies are removed."""
    return logs.withColumn("day", F.to_date("checked_in_at")).join(requested_days(requests), ["estate_id", "day"])


def daily_check_ins(logs: DataFrame) -> DataFrame:
    """Distinct log ids per estate and UTC check-in day.

    A log has one check-in day, so summing days counts each log once.
    """
    return (logs.select("id", "estate_id", F.to_date("checked_in_at").alias("day"))
            .distinct()
            .groupBy("estate_id", "day").agg(F.count(F.lit(1)).alias("n")))


def report_documents(requests: DataFrame, profiles: DataFrame, estates: DataFrame,
                     logs: DataFrame) -> DataFrame:
    """One row per report request: outcome, and for ``ok`` the document's name,
    title, subtitle and number of lines.

    Line counts come from per-day counts, so the range join touches one row per
    estate and day, never the logs themselves.
    """
    checked = validate_report_requests(requests, profiles, estates)
    ok = checked.where(F.col("outcome") == "ok").select("call_id", "estate_id",
                                                          "start_date", "end_date")
    per_day = daily_check_ins(requested_logs(ok, logs))
    counts = (
        ok.join(per_day, (ok.estate_id == per_day.estate_id)
                & (per_day.day >= ok.start_date) & (per_day.day <= ok.end_date), "left")
        .groupBy(ok.call_id).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("line_count"))
    )
    is_ok = F.col("outcome") == "ok"
    return (
        checked.join(counts, "call_id", "left")
        .select(
            "call_id", "outcome",
            F.when(is_ok, report_file_name(F.col("estate_id"), F.col("start_date"),
                                           F.col("end_date"))).alias("file_name"),
            F.when(is_ok, F.col("estate_name")).alias("title"),
            F.when(is_ok, report_subtitle(F.col("start_date"), F.col("end_date"))).alias("subtitle"),
            F.when(is_ok, F.col("line_count")).alias("line_count"),
            "estate_id", "start_date", "end_date",
        )
    )


def report_document_lines(documents: DataFrame, logs: DataFrame) -> DataFrame:
    """Text lines of every ``ok`` document: ``(file_name, line_no, text)``.

    Lines 0-2 are the title, subtitle and tab-separated header; then the rows,
    newest first, as printed by ``format_visitor_rows``; an empty period gets one
    line saying so. Requests for the same estate and period share one document. Row
    numbers are computed per document without gathering a document into one task.
    """
    docs = documents.where(F.col("outcome") == "ok").select(
        "file_name", "title", "subtitle", "line_count", "estate_id", "start_date", "end_date").distinct()
    # Each document names its days, and logs join on (estate, day): a request is
    # paired only with the logs it prints, never with all logs of its estate.
    days = docs.select("file_name", "estate_id",
                       F.explode(F.sequence("start_date", "end_date")).alias("day"))
    printed_logs = requested_logs(docs, logs).select(
        "id", "estate_id", "day", "visitor_name", "vehicle_plate", "method", "checked_in_at", "checked_out_at").distinct()
    rows = days.join(printed_logs, ["estate_id", "day"]).drop("day")
    rows = group_rank(rows, ["file_name"], [F.col("checked_in_at").desc(), F.col("id")], "rank")
    body = rows.select("file_name", (F.col("rank") + 2).alias("line_no"),
                       F.concat_ws("\t", *printed_columns()).alias("text"))
    head = docs.select(
        "file_name",
        F.explode(F.array(
            F.struct(F.lit(0).cast("long").alias("line_no"), F.col("title").alias("text")),
            F.struct(F.lit(1).cast("long").alias("line_no"), F.col("subtitle").alias("text")),
            F.struct(F.lit(2).cast("long").alias("line_no"),
                     F.lit("\t".join(HEADER)).alias("text")),
        )).alias("l"),
    ).select("file_name", "l.line_no", "l.text")
    empty = docs.where(F.col("line_count") == 0).select(
        "file_name", F.lit(3).cast("long").alias("line_no"), F.lit(EMPTY_PERIOD).alias("text"))
    return head.unionByName(body).unionByName(empty)
