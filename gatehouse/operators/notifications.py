"""Notification fan-out: from inserted announcements and issues, and from row changes.

Every notification operator returns
``(source_id, profile_id, type, title, body, data, created_at)``. Change-driven
types react to updates only, one notification per change (so two scans of a
card notify twice).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.joins import fan_out, pair_with_audience
from gatehouse.functions.ranking import top_k_per_group

NOTIFICATION_COLUMNS = ["source_id", "profile_id", "type", "title", "body", "data", "created_at"]
INBOX_COLUMNS = ["notification_id"] + NOTIFICATION_COLUMNS + ["read_at"]
# What tells one notification from another.
NOTIFICATION_KEY = ["type", "source_id", "profile_id"]

# Fixed texts of the change-driven notifications.
ISSUE_IN_PROGRESS = "Your report was marked in progress."
ISSUE_RESOLVED = "Your report was marked resolved."
ISSUE_CHANGED_PREFIX = "Your report status changed to "
PASS_USED_SUFFIX = "'s pass was used at the gate."
JOIN_APPROVED_TITLE = "Request approved"
JOIN_APPROVED_BODY = "Your request to join the estate was approved."
INVITE_ACCEPTED_TITLE = "Invite accepted"
INVITE_ACCEPTED_SUFFIX = " accepted your staff invite."
SCAN_TITLE = "Gate Access"
SCAN_SUFFIX = " was just granted access and is on their way."
ISSUE_REPORTED_MIDDLE = " reported an issue: "
ANONYMOUS_REPORTER = "A resident"


def _approved(profiles: DataFrame, roles: list[str]) -> DataFrame:
    return profiles.where(F.col("approved") & F.col("role").isin(roles))


def _shape(df: DataFrame, source_id: Column, profile_id: Column, type_: Column, title: Column,
           body: Column, data: Column, created_at: Column) -> DataFrame:
    return df.select(source_id.alias("source_id"), profile_id.alias("profile_id"),
                     type_.alias("type"), title.alias("title"), body.alias("body"),
                     data.alias("data"), created_at.alias("created_at"))


def _feed_order() -> list[Column]:
    """Newest first (ties by type, then source)."""
    return [F.col("created_at").desc(), F.col("type"), F.col("source_id")]


def _announcement_events(announcements: DataFrame) -> DataFrame:
    """The notification each announcement makes, still without its recipients."""
    kind = F.when(F.col("severity") == "emergency", "emergency").otherwise("announcement")
    return announcements.select(
        F.col("id").alias("source_id"), kind.alias("type"), "title", "body",
        F.create_map(F.lit("announcement_id"), F.col("id")).alias("data"), "created_at",
        "estate_id", "author_id")


def _newest(events: DataFrame, k: int | None, group: str | None = None,
            author: str | None = None) -> DataFrame:
    """The events among which each recipient's newest ``k`` are: all of them without ``k``.

    A recipient misses only events of their own. Each ``author`` keeps ``k``, so no
    recipient misses more than that, and twice as many are enough for everyone.
    """
    if k is None:
        return events
    if author:
        by = [group, author] if group else [author]
        events = top_k_per_group(events, by, _feed_order(), k, "__place").drop("__place")
        k = 2 * k
    if group is None:
        return events.orderBy(*_feed_order()).limit(k)
    return top_k_per_group(events, [group], _feed_order(), k, "__place").drop("__place")


def notify_announcement(announcements: DataFrame, profiles: DataFrame,
                        newest: int | None = None) -> DataFrame:
    """Each announcement to the approved residents of its estate (author included).

    With ``newest``, only those that can be among a recipient's newest so many.
    """
    residents = _approved(profiles, ["resident"]).select(
        F.col("id").alias("profile_id"), "estate_id")
    events = _newest(_announcement_events(announcements), newest, "estate_id")
    return fan_out(events, residents, "estate_id").select(*NOTIFICATION_COLUMNS)


def notify_emergency_staff(announcements: DataFrame, profiles: DataFrame,
                           newest: int | None = None) -> DataFrame:
    """Emergencies to the approved staff of the estate and every approved super
    admin, except the author.

    The ``OR`` of the two audiences is split into an equi-join on the estate and
    a pairing with the platform-wide super admins, so no nested-loop join runs
    over the estate staff. ``newest`` is that of ``notify_announcement``.
    """
    em = _announcement_events(announcements.where(F.col("severity") == "emergency"))
    staff = _approved(profiles, ["admin", "security"]).select(
        F.col("id").alias("profile_id"), "estate_id")
    supers = _approved(profiles, ["super_admin"]).select(F.col("id").alias("profile_id"))
    local = fan_out(_newest(em, newest, "estate_id", "author_id"), staff, "estate_id")
    wide = pair_with_audience(_newest(em, newest, author="author_id"), supers)
    return (local.unionByName(wide).where(~F.col("profile_id").eqNullSafe(F.col("author_id")))
            .select(*NOTIFICATION_COLUMNS))


def notify_issue_reported(issues: DataFrame, profiles: DataFrame, newest: int | None = None,
                          audience: DataFrame | None = None) -> DataFrame:
    """Each new issue to the approved admins of its estate and every approved super admin.

    Recipients are taken from ``audience``, by default all ``profiles``; ``newest`` is
    that of ``notify_announcement``.
    """
    audience = profiles if audience is None else audience
    reporters = profiles.select(F.col("id").alias("resident_id"),
                                F.col("full_name").alias("reporter_name"))
    body = F.concat(F.coalesce("reporter_name", F.lit(ANONYMOUS_REPORTER)),
                    F.lit(ISSUE_REPORTED_MIDDLE), F.col("description"))
    events = issues.join(reporters, "resident_id", "left").select(
        F.col("id").alias("source_id"), F.lit("issue_reported").alias("type"),
        F.col("category").alias("title"), body.alias("body"),
        F.create_map(F.lit("issue_id"), F.col("id")).alias("data"), "created_at", "estate_id")
    admins = _approved(audience, ["admin"]).select(F.col("id").alias("profile_id"), "estate_id")
    supers = _approved(audience, ["super_admin"]).select(F.col("id").alias("profile_id"))
    return (fan_out(_newest(events, newest, "estate_id"), admins, "estate_id")
            .unionByName(pair_with_audience(_newest(events, newest), supers))
            .select(*NOTIFICATION_COLUMNS))


def _became(status: str) -> Column:
    return (F.col("after.status") == status) & ~F.coalesce(
        F.col("before.status") == status, F.lit(False))


def _change_shape(changes: DataFrame, profile_id: Column, type_: str, title: Column,
                  body: Column, data: Column) -> DataFrame:
    return _shape(changes, F.col("seq").cast("string"), profile_id, F.lit(type_), title, body,
                  data, F.col("event_at"))


def notify_issue_status(changes: DataFrame) -> DataFrame:
    """Issue updates whose status changed (null-safely), to the reporter."""
    c = changes.where(~F.col("after.status").eqNullSafe(F.col("before.status")))
    status = F.col("after.status")
    body = (F.when(status == "in_progress", ISSUE_IN_PROGRESS)
            .when(status == "resolved", ISSUE_RESOLVED)
            .otherwise(F.concat(F.lit(ISSUE_CHANGED_PREFIX), F.replace(status, F.lit("_"),
                                                                        F.lit(" ")), F.lit("."))))
    return _change_shape(c, F.col("after.owner_id"), "issue_status", F.col("after.category"),
                         body, F.create_map(F.lit("issue_id"), F.col("row_id"),
                                            F.lit("status"), status))


def notify_pass_used(changes: DataFrame) -> DataFrame:
    """Pass updates entering ``used``, to the resident who issued the pass."""
    c = changes.where(_became("used"))
    return _change_shape(c, F.col("after.owner_id"), "visitor_pass_used", F.col("after.name"),
                         F.concat(F.col("after.name"), F.lit(PASS_USED_SUFFIX)),
                         F.create_map(F.lit("visitor_pass_id"), F.col("row_id")))


def notify_join_approved(changes: DataFrame) -> DataFrame:
    """Join-request updates entering ``approved``, to the applicant."""
    c = changes.where(_became("approved"))
    return _change_shape(c, F.col("after.owner_id"), "join_request_approved",
                         F.lit(JOIN_APPROVED_TITLE), F.lit(JOIN_APPROVED_BODY),
                         F.create_map(F.lit("join_request_id"), F.col("row_id")))


def notify_invite_accepted(changes: DataFrame) -> DataFrame:
    """Invite updates entering ``accepted``, to the inviter."""
    c = changes.where(_became("accepted"))
    name = F.trim(F.concat(F.coalesce("after.first_name", F.lit("")), F.lit(" "),
                           F.coalesce("after.last_name", F.lit(""))))
    who = F.when(name == "", F.col("after.email")).otherwise(name)
    return _change_shape(c, F.col("after.invited_by"), "staff_invite_accepted",
                         F.lit(INVITE_ACCEPTED_TITLE), F.concat(who, F.lit(INVITE_ACCEPTED_SUFFIX)),
                         F.create_map(F.lit("staff_invite_id"), F.col("row_id")))


def notify_household_scanned(changes: DataFrame) -> DataFrame:
    """Card updates that changed the last scan time of an active card, to its resident."""
    c = changes.where(~F.col("after.last_scanned_at").eqNullSafe(F.col("before.last_scanned_at"))
                      & (F.col("after.status") == "active"))
    return _change_shape(c, F.col("after.owner_id"), "household_member_scanned", F.lit(SCAN_TITLE),
                         F.concat(F.col("after.name"), F.lit(SCAN_SUFFIX)),
                         F.create_map(F.lit("household_member_id"), F.col("row_id")))


# Change-driven notification types: source table -> operator.
CHANGE_NOTIFIERS = {
    "issues": notify_issue_status,
    "visitor_passes": notify_pass_used,
    "estate_join_requests": notify_join_approved,
    "staff_invites": notify_invite_accepted,
    "household_members": notify_household_scanned,
}


def change_notifications(distinct_updates: DataFrame) -> DataFrame:
    """All five change-driven types from de-duplicated update rows of any table."""
    parts = [fn(distinct_updates.where(F.col("source_table") == t))
             for t, fn in CHANGE_NOTIFIERS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def insert_notifications(announcements: DataFrame, issues: DataFrame, profiles: DataFrame,
                         newest: int | None = None, audience: DataFrame | None = None) -> DataFrame:
    """The three insert-driven types: announcements, emergency staff alerts, reported issues.

    ``audience`` limits the recipients to some of the ``profiles``. With ``newest``, only
    events that can be among a recipient's newest so many are sent out.
    """
    audience = profiles if audience is None else audience
    return (notify_announcement(announcements, audience, newest)
            .unionByName(notify_emergency_staff(announcements, audience, newest))
            .unionByName(notify_issue_reported(issues, profiles, newest, audience)))


def notification_id(df: DataFrame) -> Column:
    """Stable id: the type, the source row or change and the recipient.

    It is not hashed: an event's ids differ in the recipient only, so files store
    them in a few bytes each, and a hash in all of its own.
    """
    return F.concat_ws("|", *NOTIFICATION_KEY)


def build_inbox(insert_driven: DataFrame, change_driven: DataFrame) -> DataFrame:
    """The whole inbox: every type, unread, with a stable id. No de-duplication."""
    both = insert_driven.unionByName(change_driven)
    return both.select(notification_id(both).alias("notification_id"), *NOTIFICATION_COLUMNS,
                       F.lit(None).cast("timestamp").alias("read_at"))


def new_inbox_rows(inbox: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Rows of ``inbox`` not yet stored, so a rerun on the same input appends nothing."""
    if existing is None:
        return inbox
    stored = existing.select(*[F.col(c).alias(f"__{c}") for c in NOTIFICATION_KEY])
    return inbox.join(stored, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in NOTIFICATION_KEY],
                      "left_anti")


def unread_counts(inbox: DataFrame) -> DataFrame:
    """Unread notifications per recipient."""
    return inbox.where(F.col("read_at").isNull()).groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("unread"))


def notification_feed(inbox: DataFrame, k: int = 20) -> DataFrame:
    """Each recipient's newest ``k`` notifications (ties by type, then source)."""
    top = top_k_per_group(inbox, ["profile_id"], _feed_order(), k)
    return top.select("profile_id", F.col("position").cast("int").alias("position"), "type",
                      "source_id", "title", "created_at")


def fanout_sizes(announcements: DataFrame, issues: DataFrame, profiles: DataFrame) -> DataFrame:
    """Recipients each announcement and issue will reach, from counts alone.

    Audiences are counted per estate (and once platform-wide for super admins)
    and joined to the events, so the size is known before any fan-out runs.
    """
    approved = profiles.where(F.col("approved"))
    per_estate = approved.where(F.col("estate_id").isNotNull()).groupBy("estate_id").agg(
        F.count_if(F.col("role") == "resident").alias("residents"),
        F.count_if(F.col("role").isin("admin", "security")).alias("staff"),
        F.count_if(F.col("role") == "admin").alias("admins"))
    supers = F.broadcast(approved.agg(F.count_if(F.col("role") == "super_admin").alias("supers")))
    author = approved.select(F.col("id").alias("author_id"), F.col("role").alias("author_role"),
                             F.col("estate_id").alias("author_estate"))
    a = (announcements.join(per_estate, "estate_id", "left").crossJoin(supers)
         .join(author, "author_id", "left"))
    emergency = F.col("severity") == "emergency"
    author_counted = F.coalesce(
        ((F.col("author_role").isin("admin", "security")) & (F.col("author_estate") == F.col("estate_id")))
        | (F.col("author_role") == "super_admin"), F.lit(False))
    a_size = (F.coalesce("residents", F.lit(0))
              + F.when(emergency, F.coalesce("staff", F.lit(0)) + F.col("supers")
                       - F.when(author_counted, 1).otherwise(0)).otherwise(0))
    i = issues.join(per_estate, "estate_id", "left").crossJoin(supers)
    i_size = F.coalesce("admins", F.lit(0)) + F.col("supers")
    return (a.select(F.lit("announcements").alias("source_table"), F.col("id").alias("source_id"),
                     a_size.cast("long").alias("recipients"))
            .unionByName(i.select(F.lit("issues").alias("source_table"),
                                  F.col("id").alias("source_id"),
                                  i_size.cast("long").alias("recipients"))))
