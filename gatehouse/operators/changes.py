"""Client writes as a change feed: the profile column guard and applying changes.

Images carry only the fields of their table; ``CHANGE_FIELDS`` maps image
fields onto table columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.ranking import group_rank, previous_in_group
from gatehouse.operators.access import authorize_changes
from gatehouse.schema import REQUIRED

# Image field -> table column, per table, for the fields a client write carries.
CHANGE_FIELDS: dict[str, dict[str, str]] = {
    "profiles": {"estate_id": "estate_id", "role": "role", "approved": "approved"},
    "visitor_passes": {"estate_id": "estate_id", "owner_id": "resident_id", "status": "status",
                       "name": "visitor_name"},
    "visitor_logs": {"checked_out_at": "checked_out_at"},
    "issues": {"owner_id": "resident_id", "status": "status", "category": "category"},
    "estate_join_requests": {"owner_id": "profile_id", "status": "status"},
    "staff_invites": {"status": "status", "email": "email", "first_name": "first_name",
                      "last_name": "last_name", "invited_by": "invited_by"},
    "household_members": {"owner_id": "resident_id", "status": "status", "name": "full_name",
                          "last_scanned_at": "last_scanned_at",
                          "review_frequency": "review_frequency",
                          "next_review_at": "next_review_at"},
    "scheduled_visits": {"status": "status", "name": "visitor_name"},
}
# Owner column of the tables whose rules need an estate or owner that images leave out.
STORED_OWNER = {
    "visitor_logs": "security_id", "issues": "resident_id", "announcements": "author_id",
    "staff_invites": "invited_by", "scheduled_visits": "resident_id",
}
GUARDED = ["role", "approved", "estate_id"]


def guard_profile_columns(changes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Keep a profile update's role, approval and estate only when the caller is
    an admin or super admin; otherwise restore the old values.

    Adds ``kept`` and the guarded values as top-level columns.
    """
    callers = profiles.select(F.col("id").alias("caller_id"), F.col("role").alias("caller_role"))
    c = changes.join(callers, "caller_id", "left")
    kept = F.coalesce(F.col("caller_role").isin("admin", "super_admin"), F.lit(False))
    return c.withColumn("kept", kept).select(
        "*", *[F.when(F.col("kept"), F.col(f"after.{g}")).otherwise(F.col(f"before.{g}")).alias(g)
               for g in GUARDED])


def judge_client_changes(tables: dict[str, DataFrame], changes: DataFrame,
                         profiles: DataFrame) -> DataFrame:
    """Allowed or denied for every client write, with the stored row telling the
    estate and owner where a table's images leave them out.

    ``tables`` holds at least those of ``STORED_OWNER``. Only rows that the feed
    changes are looked up, so the tables are cut before they are shuffled further.
    """
    keys = ["source_table", "row_id"]
    stored = reduce(DataFrame.unionByName, [
        tables[name].select(F.lit(name).alias("source_table"), F.col("id").alias("row_id"),
                            F.struct(F.col("estate_id").alias("stored_estate"),
                                     F.col(owner).alias("stored_owner")).alias("row"))
        for name, owner in STORED_OWNER.items()])
    # Stored rows may be repeated; each gives one estate and owner.
    stored = stored.join(changes.select(*keys), keys, "left_semi").groupBy(*keys).agg(
        F.min("row").alias("row")).select(*keys, "row.*")
    return authorize_changes(changes.join(stored, keys, "left"), profiles)


def last_permitted_changes(judged: DataFrame, profiles: DataFrame) -> DataFrame:
    """The last permitted change per row (by seq), with profile updates passed
    through the column guard: ``(source_table, id, last)``."""
    permitted = judged.where("allowed").drop("caller_role")
    guarded = guard_profile_columns(permitted, profiles)
    after = F.when((F.col("source_table") == "profiles") & (F.col("op") == "update"),
                   F.col("after").withField("role", F.col("role"))
                   .withField("approved", F.col("approved"))
                   .withField("estate_id", F.col("estate_id"))).otherwise(F.col("after"))
    return (guarded.withColumn("after", after)
            .groupBy("source_table", F.col("row_id").alias("id"))
            .agg(F.max_by(F.struct("op", "after"), "seq").alias("last")))


def merge_changes(name: str, table: DataFrame, last: DataFrame) -> DataFrame:
    """Table ``name`` with its last permitted changes applied: deletes remove the
    row, inserts and updates set the fields the change carries.

    A required column never becomes null: the stored value stays where a change
    has none, and a new row without all required values is left out.
    """
    fields, required = CHANGE_FIELDS.get(name, {}), REQUIRED[name]
    stored = table.dropDuplicates(["id"]) if name == "visitor_logs" else table
    mine = last.where(F.col("source_table") == name).drop("source_table")
    merged = stored.withColumn("is_stored", F.lit(True)).join(mine, "id", "full")
    deleted = F.coalesce(F.col("last.op") == "delete", F.lit(False))
    written = F.col("last").isNotNull() & ~deleted
    cols = []
    for f in table.schema.fields:
        src = next((k for k, v in fields.items() if v == f.name), None)
        value = F.col(f.name)
        if src is not None:
            new = F.col(f"last.after.{src}").cast(f.dataType)
            new = F.coalesce(new, value) if f.name in required else new
            value = F.when(written, new).otherwise(value).alias(f.name)
        cols.append(value)
    complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in required])
    return (merged.where(~deleted).select(*cols, "is_stored")
            .where(F.col("is_stored").isNotNull() | complete).drop("is_stored"))


def status_history(changes: DataFrame) -> DataFrame:
    """Every unbroken stretch of one status of each changed row, from the change feed.

    A stretch begins with the change that set the status, or before the first change
    (``valid_from`` null), and ends with the one that set another or none. Neighbouring
    changes are compared by their positions in the feed, so the changes of a busy row
    are never gathered in one task. Stretches without a status are left out.
    """
    row = ["source_table", "row_id"]
    c = changes.select("seq", *row, "op", "event_at", F.col("before.status").alias("old"),
                       F.col("after.status").alias("new")).dropDuplicates(["seq"])
    start = c.groupBy(*row).agg(F.min("seq").alias("seq"), F.min_by(F.struct("old"), "seq").alias("first"))
    steps = (start.select(*row, "seq", F.lit(0).alias("step"), F.col("first.old").alias("status"),
                          F.lit(None).cast("timestamp").alias("event_at"))
             .unionByName(c.select(*row, "seq", F.lit(1).alias("step"), "event_at",
                                   F.when(F.col("op") != "delete", F.col("new")).alias("status"))))
    # A struct is there for every earlier step, even one without a status.
    before = previous_in_group(steps.withColumn("held", F.struct("status")), row, [F.col("seq"), F.col("step")],
                               "held", "previous")
    turns = before.where(F.col("previous").isNull() | ~F.col("previous.status").eqNullSafe(F.col("status")))
    closed = previous_in_group(turns.select(*row, "seq", "step", "status", "event_at"), row,
                               [F.desc("seq"), F.desc("step")], "event_at", "valid_to")
    return group_rank(closed.where(F.col("status").isNotNull()), row, [F.col("seq"), F.col("step")], "stretch").select(
        *row, "stretch", "status", F.col("event_at").alias("valid_from"), "valid_to")
