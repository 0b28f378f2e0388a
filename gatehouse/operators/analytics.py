"""Gate and estate analytics over whole tables.

Gate logs are delivered at least once, so every count over them is a count of
distinct log ids: each job prunes the columns it needs, drops replayed copies
by id, then aggregates with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.ranking import global_rank, top_k_per_group
from gatehouse.operators.reports import logs_on_days
from gatehouse.operators.sweeps import ts_lit

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000


def distinct_logs(logs: DataFrame, *columns: str) -> DataFrame:
    """The named columns of each distinct log id.

    Replayed copies of a log are identical rows, so a plain ``distinct`` on the
    pruned columns (a hash aggregate, no sort) leaves one row per id.
    """
    return logs.select("id", *columns).distinct()


def name_key(col: Column) -> Column:
    """Names compare without surrounding spaces and case."""
    return F.lower(F.trim(col))


def plate_key(col: Column) -> Column:
    """Plates compare upper-cased without spaces or hyphens."""
    return F.upper(F.regexp_replace(col, "[ -]", ""))


def estate_stats(estates: DataFrame, profiles: DataFrame, requests: DataFrame,
                 logs: DataFrame, issues: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Dashboard counts per estate; every count is aggregated before its join."""
    residents = profiles.where((F.col("role") == "resident") & F.col("approved")) \
        .groupBy("estate_id").agg(F.count(F.lit(1)).alias("total_residents"))
    pending = requests.where(F.col("status") == "pending").groupBy("estate_id") \
        .agg(F.count(F.lit(1)).alias("pending_approvals"))
    today = (logs_on_days(logs, as_of.date(), as_of.date())
             .select("id", "estate_id").distinct()
             .groupBy("estate_id").agg(F.count(F.lit(1)).alias("visitors_today")))
    open_ = issues.where(F.col("status") == "open").groupBy("estate_id") \
        .agg(F.count(F.lit(1)).alias("open_issues"))
    out = estates.select(F.col("id").alias("estate_id")).distinct()
    for part in (residents, pending, today, open_):
        out = out.join(part, "estate_id", "left")
    return out.select("estate_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in
                                     ("total_residents", "pending_approvals", "visitors_today",
                                      "open_issues")])


def on_site_at(logs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Visitors on site at ``as_of`` per estate: checked in, not yet checked out."""
    t = ts_lit(as_of)
    return (logs.where((F.col("checked_in_at") <= t)
                       & (F.col("checked_out_at").isNull() | (F.col("checked_out_at") > t)))
            .select("id", "estate_id").distinct()
            .groupBy("estate_id").agg(F.count(F.lit(1)).alias("on_site")))


def gate_traffic_daily(logs: DataFrame) -> DataFrame:
    """Check-ins per estate, UTC day and method, and how many used a pass."""
    d = distinct_logs(logs, "estate_id", "method", "pass_id", "checked_in_at")
    return (d.groupBy("estate_id", F.to_date("checked_in_at").alias("day"), "method")
            .agg(F.count(F.lit(1)).alias("check_ins"),
                 F.count("pass_id").alias("with_pass")))


def pass_usage(passes: DataFrame, logs: DataFrame) -> DataFrame:
    """Passes issued per estate, how many any log named, and how many are marked used."""
    named = logs.where(F.col("pass_id").isNotNull()).select(F.col("pass_id").alias("id")) \
        .distinct().withColumn("seen", F.lit(True))
    p = passes.select("id", "estate_id", "status").join(named, "id", "left")
    return (p.groupBy("estate_id").agg(
        F.count(F.lit(1)).alias("passes"),
        F.count_if(F.coalesce("seen", F.lit(False))).alias("seen"),
        F.count_if(F.col("status") == "used").alias("used_status"))
        .withColumn("seen_rate", F.col("seen") / F.col("passes")))


def group_median(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values).

    Values are numbered in one distributed sort instead of being gathered per
    group, so a large group never has to fit in one task.
    """
    v = df.where(F.col(value).isNotNull()).select(*group, value)
    ranked = global_rank(v, [F.col(g) for g in group] + [F.col(value)], "__r")
    keys = [f"__g{i}" for i in range(len(group))]
    bounds = ranked.groupBy(*[F.col(g).alias(k) for g, k in zip(group, keys)]).agg(
        F.min("__r").alias("__lo"), F.count(F.lit(1)).alias("__n"))
    j = ranked.join(bounds, [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(group, keys)])
    pos = F.col("__r") - F.col("__lo")
    middle = (pos == F.floor((F.col("__n") - 1) / 2)) | (pos == F.floor(F.col("__n") / 2))
    return j.where(middle).groupBy(*group).agg(F.avg(value).alias("median"))


def issue_resolution_hours(issues: DataFrame) -> DataFrame:
    """Issue counts and median hours to resolution per estate and normalised category."""
    i = issues.select("id", "estate_id", name_key(F.col("category")).alias("category_key"),
                      "status", "created_at", "resolved_at")
    done = (F.col("status") == "resolved") & F.col("resolved_at").isNotNull()
    hours = F.when(done, (F.unix_micros("resolved_at") - F.unix_micros("created_at"))
                   / F.lit(MICROS_PER_HOUR))
    i = i.withColumn("hours", hours.cast("double"))
    counts = i.groupBy("estate_id", "category_key").agg(
        F.count(F.lit(1)).alias("issues"), F.count_if(done).alias("resolved"))
    med = group_median(i, ["estate_id", "category_key"], "hours")
    return counts.join(med, ["estate_id", "category_key"], "left") \
        .select("estate_id", "category_key", "issues", "resolved",
                F.col("median").alias("median_hours"))


def guard_daily_activity(logs: DataFrame) -> DataFrame:
    """Check-ins per guard and UTC day, and how many of those never checked out."""
    d = distinct_logs(logs, "security_id", "checked_in_at", "checked_out_at")
    return (d.groupBy("security_id", F.to_date("checked_in_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("check_ins"),
                 F.count_if(F.col("checked_out_at").isNull()).alias("open_exits")))


def frequent_visitors(logs: DataFrame, k: int = 5) -> DataFrame:
    """Each estate's ``k`` most frequent visitor names (ties by name)."""
    d = distinct_logs(logs, "estate_id", "visitor_name")
    counts = d.groupBy("estate_id", name_key(F.col("visitor_name")).alias("name_key")) \
        .agg(F.count(F.lit(1)).alias("visits"))
    top = top_k_per_group(counts, ["estate_id"], [F.col("visits").desc(), F.col("name_key")], k)
    return top.select("estate_id", F.col("position").cast("int").alias("position"), "name_key",
                      "visits")


def dwell_time_quantiles(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of visit minutes per estate.

    ``percentile_approx`` keeps a bounded sketch per estate on each task, so the
    estimate merges across partitions without gathering the visits.
    """
    d = distinct_logs(logs, "estate_id", "checked_in_at", "checked_out_at").where(
        F.col("checked_out_at").isNotNull() & (F.col("checked_out_at") >= F.col("checked_in_at")))
    minutes = (F.unix_micros("checked_out_at") - F.unix_micros("checked_in_at")) \
        / F.lit(MICROS_PER_MINUTE)
    q = d.groupBy("estate_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.percentile_approx(minutes.cast("double"), [0.5, 0.9], accuracy).alias("q"))
    return q.select("estate_id", "visits", F.col("q")[0].alias("p50_minutes"),
                    F.col("q")[1].alias("p90_minutes"))


def distinct_visitors_monthly(logs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct visitor names per estate and UTC month (HyperLogLog++)."""
    d = logs.select("estate_id", "visitor_name", "checked_in_at")
    return (d.groupBy("estate_id", F.trunc(F.to_date("checked_in_at"), "month").alias("month"))
            .agg(F.approx_count_distinct(name_key(F.col("visitor_name")), rsd).alias("visitors")))


def plates_across_estates(logs: DataFrame, min_estates: int = 3) -> DataFrame:
    """Plates seen entering at least ``min_estates`` different estates."""
    d = distinct_logs(logs, "estate_id", "vehicle_plate", "checked_in_at") \
        .withColumn("plate_key", plate_key(F.col("vehicle_plate"))) \
        .where(F.col("plate_key").isNotNull() & (F.col("plate_key") != ""))
    return (d.groupBy("plate_key").agg(
        F.countDistinct("estate_id").alias("estates"),
        F.count(F.lit(1)).alias("entries"),
        F.max("checked_in_at").alias("last_seen"))
        .where(F.col("estates") >= min_estates))


def pass_turnaround(passes: DataFrame, logs: DataFrame) -> DataFrame:
    """Per estate: passes issued, used at the gate, never used, expired unused, and
    the exact median minutes from issuing a pass to its first check-in."""
    first_use = (logs.where(F.col("pass_id").isNotNull())
                 .groupBy(F.col("pass_id").alias("id"))
                 .agg(F.min("checked_in_at").alias("first_use")))
    p = passes.select("id", "estate_id", "status", "created_at").join(first_use, "id", "left")
    p = p.withColumn("lead_minutes", ((F.unix_micros("first_use") - F.unix_micros("created_at"))
                                      / F.lit(MICROS_PER_MINUTE)).cast("double"))
    used = F.col("first_use").isNotNull()
    counts = p.groupBy("estate_id").agg(
        F.count(F.lit(1)).alias("passes"), F.count_if(used).alias("used"),
        F.count_if(~used).alias("never_used"),
        F.count_if(~used & (F.col("status") == "expired")).alias("expired_unused"))
    med = group_median(p, ["estate_id"], "lead_minutes")
    return counts.join(med, "estate_id", "left").select(
        "estate_id", "passes", "used", "never_used", "expired_unused",
        F.col("median").alias("median_lead_minutes"))


def estate_activity_weekly(logs: DataFrame, issues: DataFrame, announcements: DataFrame,
                           requests: DataFrame) -> DataFrame:
    """Per estate and UTC week (starting Monday): check-ins, issues opened,
    announcements posted and join requests received."""
    def weekly(df: DataFrame, ts: str, name: str) -> DataFrame:
        return (df.groupBy("estate_id", F.to_date(F.date_trunc("week", ts)).alias("week"))
                .agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit(name)))

    parts = (weekly(distinct_logs(logs, "estate_id", "checked_in_at"), "checked_in_at",
                    "check_ins")
             .unionByName(weekly(issues, "created_at", "issues_opened"))
             .unionByName(weekly(announcements, "created_at", "announcements"))
             .unionByName(weekly(requests, "created_at", "join_requests")))
    kinds = ["check_ins", "issues_opened", "announcements", "join_requests"]
    return parts.groupBy("estate_id", "week").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).cast("long").alias(k)
          for k in kinds])


def resident_digest(profiles: DataFrame, passes: DataFrame, logs: DataFrame, announcements: DataFrame,
                    issues: DataFrame, visits: DataFrame, cards: DataFrame, as_of: dt.datetime) -> DataFrame:
    """What each approved resident's weekly digest says at ``as_of``.

    Entries on their passes and the estate's announcements of the week before, open
    issues of any age, pending visits of the week ahead and household cards to review.
    Every count is aggregated before its join.
    """
    week = dt.timedelta(days=7)
    within = lambda column, start, end: (F.col(column) >= ts_lit(start)) & (F.col(column) < ts_lit(end))
    count = lambda rows, key, name: rows.groupBy(F.col(key).alias("of")).agg(F.count(F.lit(1)).alias(name))
    entries = distinct_logs(logs.where(within("checked_in_at", as_of - week, as_of)), "pass_id").groupBy("pass_id").agg(
        F.count(F.lit(1)).alias("n"))
    by_resident = [
        passes.select(F.col("id").alias("pass_id"), "resident_id").join(entries, "pass_id")
        .groupBy(F.col("resident_id").alias("of")).agg(F.sum("n").alias("entries")),
        count(issues.where(F.col("status").isin("open", "in_progress")), "resident_id", "open_issues"),
        count(visits.where((F.col("status") == "pending") & within("scheduled_for", as_of, as_of + week)),
              "resident_id", "visits_ahead"),
        count(cards.where(F.col("status") == "pending_review"), "resident_id", "cards_to_review")]
    out = profiles.where((F.col("role") == "resident") & F.col("approved") & F.col("estate_id").isNotNull()).select(
        F.col("id").alias("profile_id"), "estate_id")
    news = count(announcements.where(within("created_at", as_of - week, as_of)), "estate_id", "announcements")
    out = out.join(news, F.col("estate_id") == F.col("of"), "left").drop("of")
    for part in by_resident:
        out = out.join(part, F.col("profile_id") == F.col("of"), "left").drop("of")
    return out.select("profile_id", "estate_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (
        "entries", "announcements", "open_issues", "visits_ahead", "cards_to_review")])
