"""Ingest and change-feed jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators import changes as C
from gatehouse.operators import ingest as I
from gatehouse.plans.common import Tables
from gatehouse.plans.runtime import materialize, output_folder
from gatehouse.schema import DOMAIN_TABLES, TABLES
from gatehouse.sources.calls import calls_of_kind
from gatehouse.sources.changes import changes_of, distinct_changes
from gatehouse.sources.tables import load_table

# Salt of the resident code draws of the standing code assignment job.
CODE_SALT = "resident-code-assignment"


def typed_table_load(spark: SparkSession, location: str) -> DataFrame:
    """Load every stored table under its declared schema (a mismatch fails) and count it."""
    Tables(spark, location)
    parts = []
    for name, schema in TABLES.items():
        df = load_table(spark, location, name, strict=True)
        key = schema.fields[0].name
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                            F.countDistinct(key).alias("distinct_keys"))
                     .select(F.lit(name).alias("table_name"), "row_count", "distinct_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def gate_log_dedup(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Gate logs with replayed copies removed; in ``output``, written by check-in date."""
    logs = I.dedup_gate_logs(Tables(spark, location).visitor_logs)
    output = output_folder(spark, output, "gate-log-dedup")
    I.write_gate_logs_by_day(logs, output)
    return logs


def change_feed_dedup(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """The change feed, one row per seq, in commit order."""
    feed = I.dedup_change_feed(Tables(spark, location).row_changes)
    output = output_folder(spark, output, "change-feed-dedup")
    feed.write.mode("errorifexists").parquet(output)
    return feed.select("seq", "source_table", "op", "row_id", "caller_id", "event_at", "position")


def latest_change_state(spark: SparkSession, location: str) -> DataFrame:
    """The last change seen for every changed row, by commit order."""
    return I.latest_change_state(Tables(spark, location).row_changes)


def status_history(spark: SparkSession, location: str) -> DataFrame:
    """Which status every changed row had when, for looking up past states."""
    return C.status_history(Tables(spark, location).row_changes)


def signup_profiles(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Starting profiles of new accounts; in ``output`` the profiles table with them appended."""
    t = Tables(spark, location)
    new = I.profiles_from_signups(calls_of_kind(t.api_calls, "signup"), t.profiles)
    output = output_folder(spark, output, "signup-profiles")
    t.profiles.unionByName(new, allowMissingColumns=True) \
        .write.mode("errorifexists").parquet(output)
    return new


def code_assignment(spark: SparkSession, location: str, output: str | None = None,
                    salt: str = CODE_SALT) -> DataFrame:
    """A unique resident code for every profile that has none."""
    t = Tables(spark, location)
    codes = I.assign_resident_codes(t.profiles, salt)
    output = output_folder(spark, output, "code-assignment")
    p = t.profiles
    p.join(codes.withColumnRenamed("code", "new_code"), "id", "left").select(
        *[F.coalesce("new_code", "resident_code").alias(c) if c == "resident_code"
          else F.col(c) for c in p.columns]).write.mode("errorifexists").parquet(output)
    return codes


def profile_column_guard(spark: SparkSession, location: str) -> DataFrame:
    """Role, approval and estate each profile update may keep, by the caller's role."""
    t = Tables(spark, location)
    g = C.guard_profile_columns(changes_of(t.row_changes, "profiles"), t.profiles)
    return g.select("seq", "row_id", "role", "approved", "estate_id", "kept")


def client_change_apply(spark: SparkSession, location: str,
                        output: str | None = None) -> DataFrame:
    """Apply the permitted client writes of the change feed to every table.

    Returns, per table, how many changes were seen and permitted and how many
    rows the new snapshot has; in ``output`` the new snapshots are written.
    """
    t = Tables(spark, location)
    tables = {name: getattr(t, name) for name in DOMAIN_TABLES}
    # The summary and every table's merge read the judged feed: materialise it once.
    judged = materialize(C.judge_client_changes(tables, distinct_changes(t.row_changes),
                                                t.profiles), "judged-changes")
    last = materialize(C.last_permitted_changes(judged, t.profiles), "last-changes")
    output = output_folder(spark, output, "client-change-apply")
    sizes = []
    for name, table in tables.items():
        path = f"{output.rstrip('/')}/{name}.parquet"
        C.merge_changes(name, table, last).write.mode("errorifexists").parquet(path)
        sizes.append(spark.read.schema(table.schema).parquet(path)
                     .agg(F.count(F.lit(1)).alias("rows_after"))
                     .select(F.lit(name).alias("table_name"), "rows_after"))
    stats = judged.groupBy(F.col("source_table").alias("table_name")).agg(
        F.count(F.lit(1)).alias("changes"), F.count_if("allowed").alias("permitted"))
    return reduce(DataFrame.unionByName, sizes).join(stats, "table_name", "left").select(
        "table_name", F.coalesce("changes", F.lit(0)).alias("changes"),
        F.coalesce("permitted", F.lit(0)).alias("permitted"), "rows_after")


TYPED_TABLE_LOAD_SQL = "\nunion all\n".join(
    f"select '{n}' as table_name, count(*) as row_count, count(distinct {s.fields[0].name}) "
    f"as distinct_keys from {n}" for n, s in TABLES.items())

GATE_LOG_DEDUP_SQL = "select distinct on (id) * from visitor_logs"

CHANGE_FEED_DEDUP_SQL = """
select seq, source_table, op, row_id, caller_id, event_at,
  row_number() over (order by seq) as position
from (select distinct on (seq) * from row_changes)
"""

LATEST_CHANGE_STATE_SQL = """
with c as (select distinct on (seq) * from row_changes),
l as (select source_table, row_id, max(seq) as last_seq,
        arg_max({'op': op, 'status': "after".status}, seq) as last, count(distinct seq) as changes
      from c group by source_table, row_id)
select source_table, row_id, last_seq, last.op as last_op,
  case when last.op = 'delete' then null else last.status end as status,
  last.op = 'delete' as deleted, changes
from l
"""

STATUS_HISTORY_SQL = """
with c as (select distinct on (seq) * from row_changes),
s as (select source_table, row_id, seq, 1 as step, event_at,
        case when op <> 'delete' then "after".status end as status from c
      union all
      select source_table, row_id, min(seq), 0, null, arg_min({'s': "before".status}, seq).s
      from c group by source_table, row_id),
p as (select *, lag(status) over w as previous, row_number() over w as place from s
      window w as (partition by source_table, row_id order by seq, step)),
t as (select *, lead(event_at) over (partition by source_table, row_id order by seq, step) as valid_to
      from p where place = 1 or previous is distinct from status)
select source_table, row_id,
  row_number() over (partition by source_table, row_id order by seq, step) as stretch,
  status, event_at as valid_from, valid_to
from t where status is not null
"""

SIGNUP_PROFILES_SQL = """
with s as (select distinct on (call_id) * from api_calls where kind = 'signup'
           and target_id is not null),
f as (select target_id, arg_min(metadata, (event_at, call_id)) as metadata,
        arg_min(phone, (event_at, call_id)) as phone, min(event_at) as created_at
      from s group by target_id)
select target_id as id, null as estate_id, 'resident' as role,
  case when json_valid(metadata) then json_extract_string(metadata, '$.full_name') end
    as full_name, phone, false as approved, created_at
from f where target_id not in (select id from profiles)
"""

PROFILE_COLUMN_GUARD_SQL = """
with c as (select distinct on (seq) * from row_changes where source_table = 'profiles'
           and op = 'update'),
k as (select c.*, coalesce(p.role in ('admin', 'super_admin'), false) as kept
      from c left join profiles p on p.id = c.caller_id)
select seq, row_id,
  case when kept then "after".role else "before".role end as role,
  case when kept then "after".approved else "before".approved end as approved,
  case when kept then "after".estate_id else "before".estate_id end as estate_id, kept
from k
"""
