"""Entitlements: which rows each principal may read, and which writes it may make.

Read rules are disjunctions (owner OR estate staff OR super admin). Each branch
is planned as its own equi-join and leaves out what another branch grants, because
a join condition with ``OR`` would plan as a nested-loop join. Super
admins see every row of a table; that branch pairs them with the table.
Callers whose role or estate is unknown match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.joins import bounded_broadcast, pair_with_audience


def _by_role(viewers: DataFrame, roles: list[str]) -> DataFrame:
    return viewers.where(F.col("role").isin(roles))


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def entitled(viewers: DataFrame, rows: DataFrame, owner_col: str | None = None,
             estate_roles: list[str] | None = None, super_sees_all: bool = True,
             key: str = "id") -> DataFrame:
    """``(viewer_id, key)`` pairs: the viewer owns the row, or has one of
    ``estate_roles`` in the row's estate, or is a super admin.

    ``viewers`` has ``(viewer_id, role, estate_id)``; ``estate_roles=['*']``
    means any role in the same estate.
    """
    role, estate = F.col("role"), F.col("estate_id")
    is_super = F.coalesce(role == "super_admin", F.lit(False)) if super_sees_all else F.lit(False)
    is_staff = F.lit(True) if estate_roles == ["*"] else role.isin(estate_roles or [])
    others = viewers.groupBy("viewer_id").agg(
        F.max(is_super).alias("__super"),
        F.collect_set(F.when(is_staff, estate)).alias("__estates")).where(~F.col("__super")).drop("__super")
    staff = bounded_broadcast(others.select("viewer_id", F.explode("__estates").alias("estate_id")))
    owners = bounded_broadcast(others.withColumnRenamed("viewer_id", "__owner")) if owner_col else None
    # The pairs are far more than the rows, so rows are made distinct and not the pairs.
    owner = F.col(owner_col) if owner_col else F.lit(None).cast("string")
    r = rows.select(F.col(key).alias("__row"), "estate_id", owner.alias("__owner")).groupBy("__row").agg(
        F.collect_set(F.struct("estate_id", "__owner")).alias("__places"))

    def pairs(placed: DataFrame) -> DataFrame:
        by_estate = placed.join(staff, "estate_id").select("viewer_id", "__row")
        if owners is None:
            return by_estate
        own = placed.join(owners, "__owner").where(
            ~F.coalesce(F.array_contains("__estates", F.col("estate_id")), F.lit(False)))
        return by_estate.unionByName(own.select(F.col("__owner").alias("viewer_id"), "__row"))

    # Only a row stored with several estates or owners can reach a viewer twice.
    once = r.where(F.size("__places") == 1).select("__row", F.col("__places")[0].alias("p")).select("__row", "p.*")
    parts = [pairs(once), pairs(r.where(F.size("__places") > 1).select("__row", F.inline("__places"))).distinct()]
    if super_sees_all:
        supers = _by_role(viewers, ["super_admin"]).select("viewer_id").distinct()
        parts.append(pair_with_audience(r.select("__row"), supers).select("viewer_id", "__row"))
    return _union_all(parts).withColumnRenamed("__row", key)


def visible_estates(estates: DataFrame, viewers: DataFrame) -> DataFrame:
    """Every signed-in viewer reads the whole estate directory."""
    return pair_with_audience(estates.select("id"), viewers.select("viewer_id")) \
        .select("viewer_id", "id")


def visible_profiles(profiles: DataFrame, requests: DataFrame, viewers: DataFrame) -> DataFrame:
    """Self, super admins, estate staff, and admins of an estate a profile has a
    pending request to."""
    base = entitled(viewers, profiles, owner_col="id", estate_roles=["admin", "security"])
    pending = requests.where(F.col("status") == "pending").select("profile_id", "estate_id")
    admins = _by_role(viewers, ["admin"]).where(F.col("estate_id").isNotNull()) \
        .select("viewer_id", "estate_id")
    applicants = (pending.join(admins, "estate_id")
                  .join(profiles.select(F.col("id").alias("profile_id")), "profile_id")
                  .select("viewer_id", F.col("profile_id").alias("id")))
    return base.unionByName(applicants).distinct()


def visible_gate_records(tables: dict[str, DataFrame], viewers: DataFrame) -> DataFrame:
    """Passes, household cards and scheduled visits: owner, estate staff, super admins."""
    return _union_all([
        entitled(viewers, df, owner_col="resident_id", estate_roles=["admin", "security"])
        .select("viewer_id", F.lit(name).alias("source_table"), "id")
        for name, df in tables.items()])


def visible_visitor_logs(logs: DataFrame, passes: DataFrame, viewers: DataFrame) -> DataFrame:
    """Gate logs: estate staff, super admins, and the owner of the pass a log used.

    The pass owner is found by joining through the passes, so a log without a
    pass, or with a missing one, is visible to staff and super admins only.
    """
    entries = logs.select("id", "estate_id", "pass_id")
    # Logs without a pass skip the join, where they would all meet in one task.
    owned = entries.where(F.col("pass_id").isNotNull()).join(
        passes.select(F.col("id").alias("pass_id"), F.col("resident_id").alias("pass_owner")),
        "pass_id", "left").unionByName(entries.where(F.col("pass_id").isNull()).withColumn(
            "pass_owner", F.lit(None).cast("string")))
    return entitled(viewers, owned, owner_col="pass_owner", estate_roles=["admin", "security"])


def visible_cases(tables: dict[str, tuple[DataFrame, str]], viewers: DataFrame) -> DataFrame:
    """Issues and join requests: owner, estate admins and super admins."""
    return _union_all([
        entitled(viewers, df, owner_col=owner, estate_roles=["admin"])
        .select("viewer_id", F.lit(name).alias("source_table"), "id")
        for name, (df, owner) in tables.items()])


def visible_staff_invites(invites: DataFrame, viewers: DataFrame) -> DataFrame:
    """Staff invites: super admins and admins of the invite's estate."""
    return entitled(viewers, invites, estate_roles=["admin"])


def visible_announcements(announcements: DataFrame, viewers: DataFrame) -> DataFrame:
    """Announcements: anyone in the same estate, super admins everywhere."""
    return entitled(viewers, announcements, estate_roles=["*"])


def visible_own_rows(rows: DataFrame, viewers: DataFrame, owner_col: str = "profile_id",
                     keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """Rows a viewer owns, with no exception for any role (notifications, device tokens)."""
    v = viewers.select("viewer_id")
    return (rows.join(v, rows[owner_col] == v["viewer_id"])
            .select("viewer_id", *keys).distinct())


# ---------------------------------------------------------------- write rules

def _row(img: str):
    """Accessors of a change image: estate, owner, inviter."""
    return (F.col(f"{img}_estate"), F.col(f"{img}_owner"), F.col(f"{img}.invited_by"))


# Write rules: table -> operation -> who may write the row image. A missing
# operation means no client may make that write.
WRITE_RULES: dict[str, dict[str, str]] = {
    "estates": {"insert": "super", "update": "super", "delete": "super"},
    "profiles": {"insert": "self", "update": "self|super|estate_admin"},
    "visitor_passes": {"insert": "owner", "update": "owner|super|estate_staff",
                       "delete": "owner"},
    "visitor_logs": {"insert": "estate_guard_as_owner", "update": "estate_guard"},
    "issues": {"insert": "owner", "update": "owner|super|estate_admin", "delete": "owner"},
    "announcements": {"insert": "owner_as_staff_or_super", "delete": "super|estate_staff"},
    "estate_join_requests": {"insert": "owner"},
    "staff_invites": {"insert": "inviter_as_admin_or_super"},
    "household_members": {"insert": "owner", "update": "owner", "delete": "owner"},
    "scheduled_visits": {"insert": "owner", "update": "owner", "delete": "owner"},
    "push_tokens": {"insert": "owner", "update": "owner", "delete": "owner"},
    "notifications": {"update": "owner"},
}


def _grant(name: str, img: str) -> Column:
    """Whether the caller holds grant ``name`` over row image ``img``."""
    estate, owner, inviter = _row(img)
    me, role, my_estate = F.col("caller_id"), F.col("caller_role"), F.col("caller_estate_id")

    def in_estate(*roles: str) -> Column:
        return role.isin(list(roles)) & (estate == my_estate)

    grants = {
        "super": lambda: role == "super_admin",
        "self": lambda: F.col("row_id") == me,
        "owner": lambda: owner == me,
        "estate_admin": lambda: in_estate("admin"),
        "estate_staff": lambda: in_estate("security", "admin"),
        "estate_guard": lambda: in_estate("security"),
        "estate_guard_as_owner": lambda: in_estate("security") & (owner == me),
        "owner_as_staff_or_super": lambda: (owner == me) & (
            (role == "super_admin") | in_estate("admin", "security")),
        "inviter_as_admin_or_super": lambda: (inviter == me) & (
            (role == "super_admin") | in_estate("admin")),
    }
    return grants[name]()


def _policy(table: str, op: str, img: str) -> Column:
    """Whether the caller may write ``img`` ('before' or 'after') of ``table`` by ``op``.

    Only the rule of this table and operation is built.
    """
    rule = WRITE_RULES.get(table, {}).get(op)
    if rule is None:
        return F.lit(False)
    parts = [_grant(g, img) for g in rule.split("|")]
    allowed = parts[0]
    for p in parts[1:]:
        allowed = allowed | p
    return F.coalesce(allowed, F.lit(False))


# Tables whose change images carry the row's estate, and those whose images carry
# its owner. For other tables the stored row tells.
IMAGES_WITH_ESTATE = ["profiles", "visitor_passes"]
IMAGES_WITH_OWNER = ["visitor_passes", "issues", "estate_join_requests", "household_members"]

WRITE_TABLES = ["estates", "profiles", "visitor_passes", "visitor_logs", "issues",
                "announcements", "estate_join_requests", "staff_invites", "household_members",
                "scheduled_visits", "push_tokens", "notifications"]


def authorize_changes(changes: DataFrame, profiles: DataFrame,
                      tables: list[str] | None = None) -> DataFrame:
    """Mark each client write allowed or denied by the table's write rules.

    An insert is checked on the new row, a delete on the old row and an update
    on both. A caller without a profile, or a row whose estate or owner is
    unknown, is denied, and so is an insert or update without a new row. Rows may
    carry ``stored_estate`` / ``stored_owner`` for tables whose images never hold
    them; where images do, an empty field is a cleared one. Adds ``caller_role`` and ``allowed``.
    ``tables`` limits the rules evaluated to the tables the changes belong to.
    """
    c = changes
    for col in ("stored_estate", "stored_owner"):
        if col not in c.columns:
            c = c.withColumn(col, F.lit(None).cast("string"))
    for part, field, holders in (("estate", "estate_id", IMAGES_WITH_ESTATE),
                                 ("owner", "owner_id", IMAGES_WITH_OWNER)):
        held = F.col("source_table").isin(holders)
        before, after = F.col(f"before.{field}"), F.col(f"after.{field}")
        c = c.withColumn(f"before_{part}", F.when(held, before).otherwise(
            F.coalesce(before, f"stored_{part}")))
        c = c.withColumn(f"after_{part}", F.when(held, after).otherwise(
            F.coalesce(after, before, f"stored_{part}")))
    c = c.join(profiles.select(F.col("id").alias("caller_id"), F.col("role").alias("caller_role"),
                               F.col("estate_id").alias("caller_estate_id")), "caller_id", "left")
    branches = None
    for table in tables or WRITE_TABLES:
        for op in ("insert", "update", "delete"):
            if op not in WRITE_RULES.get(table, {}):
                continue
            if op == "insert":
                ok = _policy(table, op, "after")
            elif op == "delete":
                ok = _policy(table, op, "before")
            else:
                ok = _policy(table, op, "before") & _policy(table, op, "after")
            cond = (F.col("source_table") == table) & (F.col("op") == op)
            branches = F.when(cond, ok) if branches is None else branches.when(cond, ok)
    decided = F.lit(False) if branches is None else branches.otherwise(F.lit(False))
    allowed = (F.coalesce(decided, F.lit(False)) & F.col("caller_id").isNotNull()
               & ((F.col("op") == "delete") | F.col("after").isNotNull()))
    return c.withColumn("allowed", allowed).drop(
        "before_estate", "before_owner", "after_estate", "after_owner", "caller_estate_id")
