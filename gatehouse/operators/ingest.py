"""Ingest: typed loads, replay de-duplication, inserts with schema defaults, signups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.codes import assign_unique_codes
from gatehouse.functions.ranking import global_rank
from gatehouse.operators.sweeps import ts_lit
from gatehouse.schema import TABLES

PASS_VALIDITY = dt.timedelta(hours=24)
# Largest number of rows written to one file of a day folder.
MAX_RECORDS_PER_FILE = 5_000_000
INVITE_VALIDITY = dt.timedelta(days=7)


def dedup_gate_logs(logs: DataFrame) -> DataFrame:
    """One row per log id; replayed copies are identical, so any one is kept."""
    return logs.dropDuplicates(["id"])


def write_gate_logs_by_day(logs: DataFrame, output: str) -> None:
    """Write logs partitioned by UTC check-in date, so date filters prune folders.

    A busy day is spread over several tasks by range partitioning, and
    ``maxRecordsPerFile`` bounds file sizes.
    """
    (logs.withColumn("check_in_date", F.to_date("checked_in_at"))
     # Range partitioning splits a busy day over several tasks (and files).
     .repartitionByRange("check_in_date", "estate_id", "id")
     # Files sorted by estate keep tight min/max statistics for estate filters.
     .sortWithinPartitions("estate_id", "checked_in_at")
     .write.mode("errorifexists").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy("check_in_date").parquet(output))


def dedup_change_feed(changes: DataFrame) -> DataFrame:
    """One row per seq, numbered in commit order (``position`` from 1)."""
    return global_rank(changes.dropDuplicates(["seq"]), [F.col("seq")], "position")


def latest_change_state(changes: DataFrame) -> DataFrame:
    """The last change per (source_table, row_id): last write wins by seq."""
    c = changes.dropDuplicates(["seq"])
    return (c.groupBy("source_table", "row_id").agg(
        F.max_by(F.struct("seq", "op", F.col("after.status").alias("status")), "seq").alias("l"),
        F.countDistinct("seq").alias("changes"))
        .select("source_table", "row_id", F.col("l.seq").alias("last_seq"),
                F.col("l.op").alias("last_op"),
                F.when(F.col("l.op") == "delete", F.lit(None).cast("string"))
                .otherwise(F.col("l.status")).alias("status"),
                (F.col("l.op") == "delete").alias("deleted"), "changes"))


def json_string(document: Column, key: str) -> Column:
    """The string at ``key`` of a JSON object; null for any other value and for text
    that isn't JSON from end to end."""
    # The parser stops after the first value. Text behind it breaks one of the two wrappings.
    listed = F.try_parse_json(F.concat(F.lit("["), document, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), document, F.lit("}")))
    is_string = F.schema_of_variant(F.try_variant_get(named, f"$.v.{key}", "variant")) == "STRING"
    return F.when(listed.isNotNull() & is_string, F.try_variant_get(named, f"$.v.{key}", "string"))


def profiles_from_signups(signups: DataFrame, profiles: DataFrame) -> DataFrame:
    """Starting profile of each new account: an unapproved resident with no estate.

    The earliest signup call per account is used; accounts that already have a
    profile are skipped. The name is read from the JSON metadata; a missing or
    malformed document gives a null name.
    """
    first = (signups.where(F.col("target_id").isNotNull())
             .groupBy("target_id")
             .agg(F.min_by(F.struct("event_at", "metadata", "phone"),
                           F.struct("event_at", "call_id")).alias("s")))
    fresh = first.join(profiles.select(F.col("id").alias("target_id")), "target_id", "left_anti")
    return fresh.select(
        F.col("target_id").alias("id"), F.lit(None).cast("string").alias("estate_id"),
        F.lit("resident").alias("role"),
        json_string(F.col("s.metadata"), "full_name").alias("full_name"),
        F.col("s.phone").alias("phone"), F.lit(False).alias("approved"),
        F.col("s.event_at").alias("created_at"))


def new_pass_id(source: str) -> F.Column:
    """A stable uuid-shaped id derived from the source row, so replays agree."""
    h = F.sha2(F.concat_ws("|", F.lit("visitor_pass"), F.col(source)), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def append_passes_with_defaults(inserts: DataFrame, passes: DataFrame, as_of: dt.datetime,
                                salt: str) -> DataFrame:
    """Fill every column an insert omits with its schema default.

    Defaults: a new id, a unique 6-character code, status ``pending``, validity
    from ``as_of`` for 24 hours and ``created_at = as_of``. A column the insert
    gives keeps its value, null included. ``inserts`` carries ``source_id``.
    """
    given = set(inserts.columns)
    now = ts_lit(as_of)
    defaults = {
        "id": new_pass_id("source_id"),
        "status": F.lit("pending"),
        "valid_from": now,
        "valid_until": ts_lit(as_of + PASS_VALIDITY),
        "created_at": now,
    }
    rows = inserts
    for f in TABLES["visitor_passes"].fields:
        if f.name in given or f.name == "code":
            continue
        rows = rows.withColumn(f.name, defaults.get(f.name, F.lit(None)).cast(f.dataType))
    if "code" not in given:
        codes = assign_unique_codes(rows.select("id"), "id",
                                    passes.select("code"), 6, salt)
        rows = rows.join(codes, "id")
    return rows


def assign_resident_codes(profiles: DataFrame, salt: str) -> DataFrame:
    """A unique code for every profile without one; stored codes are left alone."""
    need = profiles.where(F.col("resident_code").isNull()).select("id")
    taken = profiles.select(F.col("resident_code").alias("code"))
    return assign_unique_codes(need, "id", taken, 6, salt)
