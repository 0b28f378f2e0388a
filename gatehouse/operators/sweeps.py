"""Periodic lifecycle sweeps and review cadences of household cards.

Every sweep is a pure transformation from one snapshot to the next at an
explicit instant ``as_of``; the wall clock is never read. Deadlines are strict:
a row exactly at its deadline is unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.schema import REVIEW_MONTHS

SCHEDULED_VISIT_GRACE = dt.timedelta(hours=6)
STALE_CARD_DAYS = 90


def ts_lit(value: dt.datetime) -> Column:
    """A UTC instant as a timestamp literal (naive values are read as UTC)."""
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value).cast("timestamp_ntz").cast("timestamp")


def pass_lapsed(as_of: dt.datetime) -> Column:
    """A pending pass whose validity ended before ``as_of``."""
    return (F.col("status") == "pending") & (F.col("valid_until") < ts_lit(as_of))


def card_review_due(as_of: dt.datetime) -> Column:
    """An active card whose review date passed before ``as_of``."""
    return (F.col("status") == "active") & F.col("next_review_at").isNotNull() \
        & (F.col("next_review_at") < ts_lit(as_of))


def visit_lapsed(as_of: dt.datetime) -> Column:
    """A pending visit more than six hours past its time at ``as_of``."""
    return (F.col("status") == "pending") & (F.col("scheduled_for") < ts_lit(as_of - SCHEDULED_VISIT_GRACE))


# Sweep rule per table: (condition builder, new status).
SWEEPS = {
    "visitor_passes": (pass_lapsed, "expired"),
    "household_members": (card_review_due, "pending_review"),
    "scheduled_visits": (visit_lapsed, "expired"),
}


def sweep(table: DataFrame, name: str, as_of: dt.datetime) -> DataFrame:
    """The table's next snapshot, with a ``changed`` flag on moved rows."""
    cond, new_status = SWEEPS[name]
    moved = F.coalesce(cond(as_of), F.lit(False))
    return (table.withColumn("changed", moved)
            .withColumn("status", F.when(F.col("changed"), F.lit(new_status))
                        .otherwise(F.col("status"))))


def expire_visitor_passes(passes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """pending -> expired where the validity ended before ``as_of``."""
    return sweep(passes, "visitor_passes", as_of)


def flag_household_reviews(members: DataFrame, as_of: dt.datetime) -> DataFrame:
    """active -> pending_review where the review date passed; a null date never lapses."""
    return sweep(members, "household_members", as_of)


def expire_scheduled_visits(visits: DataFrame, as_of: dt.datetime) -> DataFrame:
    """pending -> expired more than six hours after the scheduled time."""
    return sweep(visits, "scheduled_visits", as_of)


def sweep_counts(tables: dict[str, DataFrame], instants: list[dt.datetime]) -> DataFrame:
    """Rows each sweep would move at each instant, each on the unchanged input.

    One scan per table evaluates every instant as a conditional count, then the
    counts are unpivoted to ``(as_of, table_name, changed)``.
    """
    parts = []
    for name, df in tables.items():
        cond, _ = SWEEPS[name]
        counts = df.agg(*[F.count_if(F.coalesce(cond(t), F.lit(False))).alias(f"c{i}")
                          for i, t in enumerate(instants)])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(ts_lit(t).alias("as_of"), F.lit(name).alias("table_name"),
                     F.col(f"c{i}").cast("long").alias("changed"))
            for i, t in enumerate(instants)])).alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def add_months(ts: Column, months: Column) -> Column:
    """Calendar-month arithmetic that keeps the time of day and clamps to month end."""
    return ts + F.make_ym_interval(F.lit(0), months.cast("int"))


def review_months(frequency: Column) -> Column:
    """Months of a review cadence; null for an unknown cadence."""
    m = F.create_map(*[x for k, v in REVIEW_MONTHS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, frequency)


def backfill_review_cadence(members: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Active cards without a cadence become yearly, due one year after ``as_of``.

    Returns the whole table with a ``changed`` flag.
    """
    target = (F.col("status") == "active") & F.col("review_frequency").isNull()
    due = add_months(ts_lit(as_of), F.lit(REVIEW_MONTHS["yearly"]))
    return (members.withColumn("changed", F.coalesce(target, F.lit(False)))
            .withColumn("review_frequency", F.when(F.col("changed"), F.lit("yearly"))
                        .otherwise(F.col("review_frequency")))
            .withColumn("next_review_at", F.when(F.col("changed"), due)
                        .otherwise(F.col("next_review_at"))))


def household_next_review(changes: DataFrame) -> DataFrame:
    """Next review date of every card change that restarts its cadence.

    A change with a known cadence restarts it when it inserts the card, changes
    the cadence, or makes the card active. Returns ``(seq, row_id, next_review_at)``.
    """
    months = review_months(F.col("after.review_frequency"))
    restarts = (
        (F.col("op") == "insert")
        | ~F.col("after.review_frequency").eqNullSafe(F.col("before.review_frequency"))
        | ((F.col("after.status") == "active")
           & ~F.coalesce(F.col("before.status") == "active", F.lit(False)))
    )
    return (changes.where(months.isNotNull() & restarts)
            .select("seq", "row_id", add_months(F.col("event_at"), months).alias("next_review_at")))


def stale_cards(members: DataFrame, as_of: dt.datetime, days: int = STALE_CARD_DAYS) -> DataFrame:
    """Active cards whose last scan (or creation) is more than ``days`` before ``as_of``."""
    ref = F.coalesce("last_scanned_at", "created_at")
    now = ts_lit(as_of)
    idle = F.floor((F.unix_micros(now) - F.unix_micros(ref)) / F.lit(86_400_000_000)).cast("long")
    return (members.where((F.col("status") == "active")
                          & (ref < ts_lit(as_of - dt.timedelta(days=days))))
            .select("id", "estate_id", "resident_id", idle.alias("idle_days")))
