"""Declared schemas, value domains, unique keys and references of the estate tables.

Everything that describes the data model lives here as data, so that loads,
defaults, audits, cascades and entitlement rules are all driven by one source.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()
B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Before / after image of a changed row in the change feed.
CHANGE_IMAGE = _struct(
    ("estate_id", S), ("owner_id", S), ("status", S), ("name", S), ("category", S),
    ("email", S), ("first_name", S), ("last_name", S), ("invited_by", S), ("role", S),
    ("approved", B), ("checked_out_at", TS), ("last_scanned_at", TS),
    ("review_frequency", S), ("next_review_at", TS),
)

TABLES: dict[str, T.StructType] = {
    "estates": _struct(("id", S), ("name", S), ("address", S), ("created_at", TS)),
    "profiles": _struct(
        ("id", S), ("estate_id", S), ("role", S), ("full_name", S), ("phone", S),
        ("unit_no", S), ("approved", B), ("created_at", TS), ("avatar_url", S),
        ("resident_code", S),
    ),
    "visitor_passes": _struct(
        ("id", S), ("estate_id", S), ("resident_id", S), ("visitor_name", S),
        ("visitor_phone", S), ("vehicle_plate", S), ("code", S), ("status", S),
        ("valid_from", TS), ("valid_until", TS), ("created_at", TS),
    ),
    "visitor_logs": _struct(
        ("id", S), ("estate_id", S), ("pass_id", S), ("security_id", S),
        ("visitor_name", S), ("vehicle_plate", S), ("method", S),
        ("checked_in_at", TS), ("checked_out_at", TS), ("notes", S),
    ),
    "issues": _struct(
        ("id", S), ("estate_id", S), ("resident_id", S), ("category", S),
        ("description", S), ("photo_urls", T.ArrayType(S)), ("status", S),
        ("created_at", TS), ("resolved_at", TS),
    ),
    "announcements": _struct(
        ("id", S), ("estate_id", S), ("author_id", S), ("title", S), ("body", S),
        ("severity", S), ("created_at", TS), ("category", S),
    ),
    "estate_join_requests": _struct(
        ("id", S), ("profile_id", S), ("estate_id", S), ("unit_no", S), ("status", S),
        ("created_at", TS), ("reviewed_at", TS), ("reviewed_by", S),
    ),
    "staff_invites": _struct(
        ("id", S), ("estate_id", S), ("role", S), ("email", S), ("code", S),
        ("status", S), ("invited_by", S), ("created_at", TS), ("expires_at", TS),
        ("first_name", S), ("last_name", S), ("phone", S), ("avatar_url", S),
        ("reviewed_at", TS), ("accepted_profile_id", S),
    ),
    "household_members": _struct(
        ("id", S), ("estate_id", S), ("resident_id", S), ("full_name", S),
        ("relationship", S), ("phone", S), ("avatar_url", S), ("code", S),
        ("status", S), ("created_at", TS), ("review_frequency", S),
        ("next_review_at", TS), ("last_scanned_at", TS),
    ),
    "scheduled_visits": _struct(
        ("id", S), ("estate_id", S), ("resident_id", S), ("visitor_name", S),
        ("description", S), ("scheduled_for", TS), ("status", S), ("created_at", TS),
        ("visitor_phone", S),
    ),
    "row_changes": _struct(
        ("seq", T.LongType()), ("source_table", S), ("op", S), ("row_id", S),
        ("caller_id", S), ("event_at", TS), ("before", CHANGE_IMAGE),
        ("after", CHANGE_IMAGE),
    ),
    "api_calls": _struct(
        ("call_id", S), ("kind", S), ("event_at", TS), ("caller_id", S),
        ("target_id", S), ("estate_id", S), ("code", S), ("email", S),
        ("first_name", S), ("last_name", S), ("phone", S), ("avatar_url", S),
        ("visitor_name", S), ("title", S), ("body", S), ("category", S),
        ("token", S), ("platform", S), ("metadata", S), ("start_date", T.DateType()),
        ("end_date", T.DateType()),
    ),
}

# Tables that other services fill: replies of the push service to sent batches, and
# the listing of uploaded files.
SERVICE_TABLES: dict[str, T.StructType] = {
    "push_replies": _struct(
        ("reply_id", S), ("call_id", S), ("batch_no", T.LongType()), ("error", S), ("payload", S),
    ),
    "storage_objects": _struct(
        ("id", S), ("bucket_id", S), ("name", S), ("writer_id", S), ("size_bytes", T.LongType()),
        ("mime_type", S), ("created_at", TS),
    ),
}

# Tables derived by jobs (not part of the stored input).
DERIVED_TABLES: dict[str, T.StructType] = {
    "push_tokens": _struct(
        ("token", S), ("profile_id", S), ("platform", S), ("created_at", TS),
        ("updated_at", TS), ("refused", T.LongType()),
    ),
    "notifications": _struct(
        ("notification_id", S), ("source_id", S), ("profile_id", S), ("type", S),
        ("title", S), ("body", S), ("data", T.MapType(S, S)), ("read_at", TS),
        ("created_at", TS),
    ),
}

# Folder partitions a stored table may carry (written by the jobs that lay them
# out), with their types: gate logs by UTC check-in day.
PARTITIONS: dict[str, list[tuple[str, T.DataType]]] = {
    "visitor_logs": [("check_in_date", T.DateType())],
}

# The domain tables of the estate schema, in parent-before-child order.
DOMAIN_TABLES = [
    "estates", "profiles", "visitor_passes", "visitor_logs", "issues",
    "announcements", "estate_join_requests", "staff_invites", "household_members",
    "scheduled_visits",
]

# Columns that must never be null, per table.
REQUIRED: dict[str, list[str]] = {
    "estates": ["id", "name", "created_at"],
    "profiles": ["id", "role", "approved", "created_at"],
    "visitor_passes": ["id", "estate_id", "resident_id", "visitor_name", "code", "status",
                       "valid_from", "valid_until", "created_at"],
    "visitor_logs": ["id", "estate_id", "security_id", "visitor_name", "method",
                     "checked_in_at"],
    "issues": ["id", "estate_id", "resident_id", "category", "description", "photo_urls",
               "status", "created_at"],
    "announcements": ["id", "estate_id", "author_id", "title", "body", "severity",
                      "created_at"],
    "estate_join_requests": ["id", "profile_id", "estate_id", "unit_no", "status",
                             "created_at"],
    "staff_invites": ["id", "estate_id", "role", "email", "code", "status", "invited_by",
                      "created_at", "expires_at"],
    "household_members": ["id", "estate_id", "resident_id", "full_name", "relationship",
                          "code", "status", "created_at"],
    "scheduled_visits": ["id", "estate_id", "resident_id", "visitor_name", "scheduled_for",
                         "status", "created_at"],
}

# Allowed values of enumerated columns: (table, column) -> (values, null allowed).
DOMAINS: dict[tuple[str, str], tuple[list[str], bool]] = {
    ("profiles", "role"): (["resident", "security", "admin", "super_admin"], False),
    ("visitor_passes", "status"): (["pending", "used", "expired", "revoked"], False),
    ("visitor_logs", "method"): (["qr", "code", "manual"], False),
    ("issues", "status"): (["open", "in_progress", "resolved"], False),
    ("announcements", "severity"): (["info", "emergency"], False),
    ("announcements", "category"): (
        ["missing_child", "security_breach", "epidemic", "other"], True),
    ("estate_join_requests", "status"): (["pending", "approved", "rejected"], False),
    ("staff_invites", "status"): (["pending", "accepted", "revoked", "expired"], False),
    ("staff_invites", "role"): (["security", "admin"], False),
    ("household_members", "status"): (["active", "revoked", "pending_review"], False),
    ("household_members", "review_frequency"): (
        ["monthly", "quarterly", "semiannual", "yearly"], True),
    ("scheduled_visits", "status"): (["pending", "arrived", "expired", "cancelled"], False),
}

# References: (child table, column, parent table, on delete).
# on delete: 'cascade', 'set_null' or 'block'.
REFERENCES: list[tuple[str, str, str, str]] = [
    ("profiles", "estate_id", "estates", "set_null"),
    ("visitor_passes", "estate_id", "estates", "cascade"),
    ("visitor_passes", "resident_id", "profiles", "cascade"),
    ("visitor_logs", "estate_id", "estates", "cascade"),
    ("visitor_logs", "pass_id", "visitor_passes", "set_null"),
    ("visitor_logs", "security_id", "profiles", "block"),
    ("issues", "estate_id", "estates", "cascade"),
    ("issues", "resident_id", "profiles", "cascade"),
    ("announcements", "estate_id", "estates", "cascade"),
    ("announcements", "author_id", "profiles", "block"),
    ("estate_join_requests", "profile_id", "profiles", "cascade"),
    ("estate_join_requests", "estate_id", "estates", "cascade"),
    ("estate_join_requests", "reviewed_by", "profiles", "block"),
    ("staff_invites", "estate_id", "estates", "cascade"),
    ("staff_invites", "invited_by", "profiles", "block"),
    ("staff_invites", "accepted_profile_id", "profiles", "block"),
    ("household_members", "estate_id", "estates", "cascade"),
    ("household_members", "resident_id", "profiles", "cascade"),
    ("scheduled_visits", "estate_id", "estates", "cascade"),
    ("scheduled_visits", "resident_id", "profiles", "cascade"),
]

# Staff roles and the review cadences of household cards, in months.
STAFF_ROLES = ["admin", "security"]
MANAGER_ROLES = ["admin", "super_admin"]
GATE_ROLES = ["security", "admin", "super_admin"]
REVIEW_MONTHS = {"monthly": 1, "quarterly": 3, "semiannual": 6, "yearly": 12}
