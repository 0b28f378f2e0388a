"""Gate decisions and gate-side lookups: admissions, expected visitors, pass history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.matching import match_in_rounds
from gatehouse.functions.ranking import group_rank
from gatehouse.operators.workflows import normalized_code

def pass_admissions(scans: DataFrame, passes: DataFrame) -> DataFrame:
    """``(call_id, pass_id)`` for scans admitted by a visitor pass.

    A pending pass is good for one admission while the scan time lies within its
    validity. Scans in ``(event_at, call_id)`` order each take the smallest-id
    valid pass of their estate and code that no earlier scan used, computed as
    first-come matching rounds over passes sharing a code.
    """
    p = passes.where(F.col("status") == "pending").select(
        F.col("id").alias("pass_id"), "estate_id", F.col("code").alias("norm_code"),
        "valid_from", "valid_until")
    eligible = (scans.select("call_id", "estate_id", "norm_code", "event_at")
                .join(p, ["estate_id", "norm_code"])
                .where((F.col("valid_from") <= F.col("event_at"))
                       & (F.col("event_at") <= F.col("valid_until"))))
    return match_in_rounds(eligible, ["estate_id", "norm_code"], "pass_id", [F.col("pass_id")],
                           "call_id", F.struct("event_at", "call_id"))


def admit(scans: DataFrame, passes: DataFrame, profiles: DataFrame,
          members: DataFrame) -> DataFrame:
    """Decide each gate scan: pass, resident code, household card, or denied.

    The first match in that order wins, within the scan's estate; a kind with
    several matches takes the smallest id.
    """
    s = scans.withColumn("norm_code", normalized_code(F.col("code")))
    by_pass = pass_admissions(s, passes)
    residents = (profiles.where(F.col("approved") & F.col("resident_code").isNotNull())
                 .groupBy("estate_id", F.col("resident_code").alias("norm_code"))
                 .agg(F.min("id").alias("resident_match")))
    cards = (members.where(F.col("status") == "active")
             .groupBy("estate_id", F.col("code").alias("norm_code"))
             .agg(F.min("id").alias("card_match")))
    d = (s.join(by_pass, "call_id", "left")
         .join(residents, ["estate_id", "norm_code"], "left")
         .join(cards, ["estate_id", "norm_code"], "left"))
    outcome = (F.when(F.col("pass_id").isNotNull(), "pass")
               .when(F.col("resident_match").isNotNull(), "resident")
               .when(F.col("card_match").isNotNull(), "card").otherwise("denied"))
    return d.select("call_id", outcome.alias("outcome"),
                    F.coalesce("pass_id", "resident_match", "card_match").alias("credential_id"))


def match_scheduled_visits(arrivals: DataFrame, visits: DataFrame) -> DataFrame:
    """Arrivals matched by lower-cased name to pending visits of the same estate."""
    a = arrivals.where(F.col("visitor_name").isNotNull()).select(
        "call_id", "estate_id", F.lower("visitor_name").alias("name_key"))
    v = visits.where(F.col("status") == "pending").select(
        F.col("id").alias("visit_id"), "estate_id", F.lower("visitor_name").alias("name_key"),
        "scheduled_for")
    return a.join(v, ["estate_id", "name_key"]).select("call_id", "visit_id", "scheduled_for")


def visit_history(passes: DataFrame, logs: DataFrame) -> DataFrame:
    """Each pass with the check-ins of the distinct logs that used it; a pass
    never used keeps one row with no log."""
    used = logs.where(F.col("pass_id").isNotNull()).select(
        F.col("id").alias("log_id"), "pass_id", "checked_in_at").distinct()
    return (passes.select(F.col("id").alias("pass_id"), "resident_id", "visitor_name")
            .join(used, "pass_id", "left")
            .select("pass_id", "resident_id", "visitor_name", "log_id", "checked_in_at"))


def join_request_queue(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pending requests per estate, oldest first, with the applicant's name."""
    names = profiles.select(F.col("id").alias("profile_id"), "full_name")
    q = (requests.where(F.col("status") == "pending")
         .join(names, "profile_id", "left")
         .select(F.col("id").alias("request_id"), "estate_id", "profile_id",
                 F.coalesce("full_name", F.lit("Unnamed")).alias("applicant_name"),
                 "unit_no", "created_at"))
    return group_rank(q, ["estate_id"], [F.col("created_at"), F.col("request_id")], "position")


def audit_gate_passes(logs: DataFrame, passes: DataFrame) -> DataFrame:
    """Gate entries that their pass did not cover, one row per log and broken rule.

    ``unknown_pass`` if no pass has that id, else each of ``wrong_estate``, ``too_early``,
    ``too_late`` and ``reused`` that holds. A pass admits once: its first use is the log
    with the earliest check-in (ties: smallest id), a minimum that combines before the
    shuffle however often a pass was used.
    """
    columns = ["id", "estate_id", "pass_id", "security_id", "checked_in_at"]
    used = logs.where(F.col("pass_id").isNotNull()).select(*columns).distinct()
    first = used.groupBy("pass_id").agg(F.min(F.struct("checked_in_at", "id")).alias("first_use"))
    known = passes.select(F.col("id").alias("pass_id"), F.col("estate_id").alias("pass_estate"),
                          "valid_from", "valid_until").join(first, "pass_id", "right")
    rules = {"unknown_pass": F.col("pass_estate").isNull(),
             "wrong_estate": F.col("pass_estate") != F.col("estate_id"),
             "too_early": F.col("checked_in_at") < F.col("valid_from"),
             "too_late": F.col("checked_in_at") > F.col("valid_until"),
             "reused": F.col("pass_estate").isNotNull() & (F.struct("checked_in_at", "id") > F.col("first_use"))}
    broken = F.array_compact(F.array(*[F.when(holds, F.lit(rule)) for rule, holds in rules.items()]))
    return used.join(known, "pass_id").select(
        F.col("id").alias("log_id"), F.explode(broken).alias("rule"), "estate_id", "pass_id", "security_id")
