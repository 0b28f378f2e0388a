"""Constraint audits: the checks the database would make on write, run over whole tables.

Each audit returns violations as rows so that a job can quarantine bad rows
instead of failing. Rules come from ``gatehouse.schema``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.joins import bounded_broadcast
from gatehouse.schema import DOMAINS, DOMAIN_TABLES, REFERENCES


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_id, rule, value)`` for enumerated values outside their set.

    Values compare exactly. A null fails unless the column may be null. One scan
    per table checks all of its enumerated columns.
    """
    parts = []
    for name, df in tables.items():
        rules = [(col, vals, nullable) for (t, col), (vals, nullable) in DOMAINS.items()
                 if t == name]
        if not rules:
            continue
        bad = [F.when(F.col(col).isNull() if not nullable else F.lit(False), F.struct(
                   F.lit(col).alias("rule"), F.col(col).cast("string").alias("value")))
               .when(F.col(col).isNotNull() & ~F.col(col).isin(vals), F.struct(
                   F.lit(col).alias("rule"), F.col(col).cast("string").alias("value")))
               for col, vals, nullable in rules]
        parts.append(df.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"),
                               F.explode(F.array_compact(F.array(*bad))).alias("v"))
                     .select("table_name", "row_id", "v.rule", "v.value"))
    return _union(parts).dropDuplicates(["table_name", "row_id", "rule"])


def _fingerprint(df: DataFrame):
    return F.xxhash64(*[F.col(c) for c in df.columns])


# Unique keys: table -> [(rule, key expression, row filter)].
def _unique_keys():
    keys: dict[str, list] = {t: [("id", F.col("id"), None)] for t in DOMAIN_TABLES}
    keys["profiles"].append(("resident_code", F.col("resident_code"), None))
    for t in ("visitor_passes", "household_members", "staff_invites"):
        keys[t].append(("code", F.col("code"), None))
    keys["estate_join_requests"].append(
        ("pending_request", F.col("profile_id"), F.col("status") == "pending"))
    keys["staff_invites"].append(
        ("pending_invite", F.lower("email"), F.col("status") == "pending"))
    return keys


def _key_values(tables: dict[str, DataFrame], of_id: bool) -> DataFrame:
    """``(table_name, row_id, fp, rule, key_value)`` of the ids, or of all other unique keys."""
    parts = []
    for name, df in tables.items():
        rules = [k for k in _unique_keys().get(name, []) if (k[0] == "id") == of_id]
        if not rules:
            continue
        pairs = F.array(*[F.struct(
            F.lit(rule).alias("rule"),
            (key if where is None else F.when(where, key)).cast("string").alias("key_value"))
            for rule, key, where in rules])
        parts.append(df.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"),
                               _fingerprint(df).alias("fp"), F.explode(pairs).alias("k"))
                     .select("table_name", "row_id", "fp", "k.rule", "k.key_value")
                     .where(F.col("key_value").isNotNull()))
    return _union(parts)


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, rule, row_id, key_value)`` for rows sharing a unique key value.

    Rows identical in every column count once: a value is shared if the least and
    the greatest fingerprint of its rows differ, so each row is shuffled once, already
    combined with others of its value. Nulls never collide. A shared id names its
    rows itself; only the few other keys are joined back to find theirs.
    """
    group = ["table_name", "rule", "key_value"]
    columns = ["table_name", "rule", "row_id", "key_value"]

    def shared(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*group).agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where(
            "low <> high").select(*group)

    ids = shared(_key_values(tables, of_id=True)).withColumn("row_id", F.col("key_value"))
    if not any(len(_unique_keys().get(name, [])) > 1 for name in tables):
        return ids.select(*columns)
    others = _key_values(tables, of_id=False)
    return ids.select(*columns).unionByName(
        others.join(shared(others), group, "left_semi").select(*columns)
        .dropDuplicates(["table_name", "rule", "row_id"]))


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_id, rule, missing_value)`` for non-null references
    with no parent row; ``rule`` is ``fk:<column>``.

    All references to one parent table are gathered and checked with a single
    anti join, so each parent's keys are shuffled once.
    """
    by_parent: dict[str, list[DataFrame]] = {}
    for child, col, parent, _ in REFERENCES:
        if child not in tables or parent not in tables:
            continue
        by_parent.setdefault(parent, []).append(
            tables[child].where(F.col(col).isNotNull()).select(
                F.lit(child).alias("table_name"), F.col("id").alias("row_id"),
                F.lit(f"fk:{col}").alias("rule"), F.col(col).alias("missing_value")))
    parts = []
    for parent, refs in by_parent.items():
        ids = tables[parent].select(F.col("id").alias("missing_value")).distinct()
        parts.append(_union(refs).join(ids, "missing_value", "left_anti"))
    return _union(parts).select("table_name", "row_id", "rule", "missing_value") \
        .dropDuplicates(["table_name", "row_id", "rule"])


def integrity_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """All domain, uniqueness and reference violations as ``(table_name, row_id, rule)``."""
    cols = ["table_name", "row_id", "rule"]
    return (check_domains(tables).select(*cols)
            .unionByName(check_unique(tables).select(*cols))
            .unionByName(check_foreign_keys(tables).select(*cols))
            .distinct())


def split_table(table: DataFrame, name: str, violations: DataFrame):
    """``(clean, quarantined)``: every row lands in exactly one; quarantined rows
    carry the sorted list of rules they break. The table's rows are shuffled only if
    very many are flagged."""
    flagged = (violations.where(F.col("table_name") == name)
               .groupBy(F.col("row_id").alias("id"))
               .agg(F.sort_array(F.collect_set("rule")).alias("rules")))
    marked = table.join(bounded_broadcast(flagged), "id", "left")
    return (marked.where(F.col("rules").isNull()).drop("rules"),
            marked.where(F.col("rules").isNotNull()))
