"""Audit jobs over all domain tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators import gate as G
from gatehouse.operators import quality as Q
from gatehouse.plans.common import Tables
from gatehouse.plans.runtime import output_folder
from gatehouse.schema import DOMAIN_TABLES


def _tables(spark, location) -> dict[str, DataFrame]:
    t = Tables(spark, location)
    return {n: getattr(t, n) for n in DOMAIN_TABLES}


def domain_check(spark: SparkSession, location: str) -> DataFrame:
    """Enumerated values outside their allowed sets, in every domain table."""
    return Q.check_domains(_tables(spark, location))


def uniqueness_check(spark: SparkSession, location: str) -> DataFrame:
    """Rows sharing a value of a key meant to be unique, in every domain table."""
    return Q.check_unique(_tables(spark, location))


def foreign_key_check(spark: SparkSession, location: str) -> DataFrame:
    """Non-null references with no parent row, in every domain table."""
    return Q.check_foreign_keys(_tables(spark, location))


def integrity_audit(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """All violations; in ``output``, each table is split into
    ``output/clean/<table>.parquet`` and ``output/quarantine/<table>.parquet``."""
    tables = _tables(spark, location)
    violations = Q.integrity_violations(tables)
    output = output_folder(spark, output, "integrity-audit")
    violations = violations.persist()
    root = output.rstrip("/")
    for name, df in tables.items():
        clean, bad = Q.split_table(df, name, violations)
        clean.write.mode("errorifexists").parquet(f"{root}/clean/{name}.parquet")
        bad.write.mode("errorifexists").parquet(f"{root}/quarantine/{name}.parquet")
    return violations


def gate_pass_audit(spark: SparkSession, location: str) -> DataFrame:
    """Gate entries whose visitor pass is unknown, of another estate, out of its time or used before."""
    t = Tables(spark, location)
    return G.audit_gate_passes(t.visitor_logs, t.visitor_passes)


def _domain_sql() -> str:
    from gatehouse.schema import DOMAINS
    parts = []
    for (t, col), (vals, nullable) in DOMAINS.items():
        allowed = ", ".join(f"'{v}'" for v in vals)
        null_rule = "false" if nullable else f"{col} is null"
        parts.append(f"select distinct '{t}' as table_name, id as row_id, '{col}' as rule, "
                     f"cast({col} as varchar) as value from {t} "
                     f"where {null_rule} or {col} not in ({allowed})")
    return "\nunion all\n".join(parts)


def _unique_sql() -> str:
    keys = [(t, "id", "id", "true") for t in DOMAIN_TABLES]
    keys += [("profiles", "resident_code", "resident_code", "true")]
    keys += [(t, "code", "code", "true")
             for t in ("visitor_passes", "household_members", "staff_invites")]
    keys += [("estate_join_requests", "pending_request", "profile_id", "status = 'pending'"),
             ("staff_invites", "pending_invite", "lower(email)", "status = 'pending'")]
    parts = []
    for t, rule, key, where in keys:
        parts.append(f"""
select distinct '{t}' as table_name, '{rule}' as rule, id as row_id, k as key_value from (
  select *, count(*) over (partition by k) as n from (
    select distinct *, cast({key} as varchar) as k from {t} where {where}) where k is not null)
where n > 1""")
    return "\nunion all\n".join(parts)


def _fk_sql() -> str:
    from gatehouse.schema import REFERENCES
    return "\nunion all\n".join(
        f"select distinct '{c}' as table_name, id as row_id, 'fk:{col}' as rule, "
        f"{col} as missing_value from {c} where {col} is not null "
        f"and {col} not in (select id from {p})"
        for c, col, p, _ in REFERENCES)


DOMAIN_CHECK_SQL = _domain_sql()
UNIQUENESS_CHECK_SQL = _unique_sql()
FOREIGN_KEY_CHECK_SQL = _fk_sql()
INTEGRITY_AUDIT_SQL = f"""
select distinct table_name, row_id, rule from (
  select table_name, row_id, rule from ({DOMAIN_CHECK_SQL})
  union all select table_name, row_id, rule from ({UNIQUENESS_CHECK_SQL})
  union all select table_name, row_id, rule from ({FOREIGN_KEY_CHECK_SQL}))
"""


GATE_PASS_AUDIT_SQL = """
with l as (select distinct on (id) * from visitor_logs where pass_id is not null),
j as (select l.*, p.id as known, p.estate_id as pass_estate, p.valid_from, p.valid_until,
        row_number() over (partition by l.pass_id order by l.checked_in_at, l.id) as use
      from l left join visitor_passes p on p.id = l.pass_id),
r as (select *, unnest(case when known is null then ['unknown_pass'] else [
        case when pass_estate <> estate_id then 'wrong_estate' end,
        case when checked_in_at < valid_from then 'too_early' end,
        case when checked_in_at > valid_until then 'too_late' end,
        case when use > 1 then 'reused' end] end) as rule from j)
select id as log_id, rule, estate_id, pass_id, security_id from r where rule is not null
"""
