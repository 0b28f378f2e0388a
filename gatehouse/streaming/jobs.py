"""Structured Streaming jobs over the stored tables read as file streams.

Every job drains what is available (``availableNow``), keeps its progress in a
checkpoint under the run folder, and can be resumed by passing the same
``work`` folder again. The returned DataFrame is what the stream has written so
far, read back as a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.streaming.state import GroupStateTimeout

from gatehouse.operators import alerts as A
from gatehouse.operators import notifications as N
from gatehouse.operators import workflows as W
from gatehouse.operators.principals import with_caller
from gatehouse.operators.sweeps import SCHEDULED_VISIT_GRACE
from gatehouse.sources.calls import calls_of_kind
from gatehouse.sources.tables import NOTIFICATION_FILES, load_table
from gatehouse.streaming.common import (ARRIVAL, RunFolders, read_output, read_stream,
                                        run_available, write_batch)

NOTIFICATION_SCHEMA = ("source_id string, profile_id string, type string, title string, "
                       "body string, data map<string,string>, created_at timestamp")
CHANGE_DELAY = "1 hour"
GATE_LOG_DELAY = "14 days"
LAPSE_DELAY = "1 day"


def _distinct_calls(stream: DataFrame, *kinds: str) -> DataFrame:
    """Calls of the given kinds, each call id once across all micro-batches.

    The ids seen are kept in the streaming state (one small row per call), so a
    replayed call is dropped whichever batch it arrives in.
    """
    return stream.where(F.col("kind").isin(list(kinds))).dropDuplicates(["call_id"])


# ------------------------------------------------------------- notifications

def stream_insert_notifications(spark: SparkSession, location: str, work: str | None = None,
                                source: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    """Announcement and issue notifications as rows arrive.

    Profiles are read again for every micro-batch, so recipients are those
    eligible when the batch runs. Each batch is written under its batch id, so a
    restart from the checkpoint neither loses nor repeats notifications.
    """
    run = RunFolders(spark, "insert-notifications", work)
    src = source or location

    def announcements_batch(batch: DataFrame, batch_id: int) -> None:
        profiles = load_table(spark, location, "profiles")
        rows = N.notify_announcement(batch, profiles).unionByName(
            N.notify_emergency_staff(batch, profiles))
        write_batch(rows, run.output("announcements"), batch_id, NOTIFICATION_FILES)

    def issues_batch(batch: DataFrame, batch_id: int) -> None:
        profiles = load_table(spark, location, "profiles")
        write_batch(N.notify_issue_reported(batch, profiles), run.output("issues"), batch_id,
                    NOTIFICATION_FILES)

    for name, fn in (("announcements", announcements_batch), ("issues", issues_batch)):
        q = (read_stream(spark, src, name, max_files).drop(*ARRIVAL).writeStream
             .option("checkpointLocation", run.checkpoint(name))
             .foreachBatch(fn).trigger(availableNow=True).start())
        run_available(q)
    return (read_output(spark, run.output("announcements"), NOTIFICATION_SCHEMA)
            .unionByName(read_output(spark, run.output("issues"), NOTIFICATION_SCHEMA)))


def stream_change_notifications(spark: SparkSession, location: str, work: str | None = None,
                                source: str | None = None, delay: str = CHANGE_DELAY,
                                max_files: int | None = None) -> DataFrame:
    """The five change-driven notification types from the change feed.

    Redelivered changes are dropped within the watermark; a change arriving
    more than ``delay`` behind the newest event time already read may be dropped.
    Output is append-only through the exactly-once file sink.
    """
    run = RunFolders(spark, "change-notifications", work)
    changes = (read_stream(spark, source or location, "row_changes", max_files).drop(*ARRIVAL)
               .withWatermark("event_at", delay)
               .dropDuplicatesWithinWatermark(["seq"])
               .where((F.col("op") == "update")
                      & F.col("source_table").isin(list(N.CHANGE_NOTIFIERS))))
    q = (N.change_notifications(changes).writeStream.format("parquet")
         .option("path", run.output()).option("checkpointLocation", run.checkpoint())
         .outputMode("append").trigger(availableNow=True).start())
    run_available(q)
    return read_output(spark, run.output(), NOTIFICATION_SCHEMA)


# --------------------------------------------------------------- gate traffic

def stream_gate_traffic_hourly(spark: SparkSession, location: str, work: str | None = None,
                               source: str | None = None,
                               delay: str = GATE_LOG_DELAY,
                               max_files: int | None = None) -> DataFrame:
    """Hourly check-ins per estate from the gate-log stream, late uploads allowed.

    Each (estate, hour) keeps the set of log ids seen, so replayed copies count
    once; the state of an hour is dropped once the watermark passes it by
    ``delay``. Every micro-batch writes the hours it changed; the current count
    of an hour is its value from the latest batch. Final hours are also written,
    once each, to ``output/final``.
    """
    run = RunFolders(spark, "gate-traffic-hourly", work)
    logs = (read_stream(spark, source or location, "visitor_logs", max_files)
            .withWatermark("checked_in_at", delay))
    hourly = (logs.groupBy("estate_id", F.window("checked_in_at", "1 hour").alias("w"))
              .agg(F.size(F.collect_set("id")).cast("long").alias("check_ins"))
              .select("estate_id", F.col("w.start").alias("window_start"), "check_ins"))

    def save(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("written_in", F.lit(batch_id).cast("long")),
                    run.output(), batch_id)

    q = (hourly.writeStream.outputMode("update").foreachBatch(save)
         .option("checkpointLocation", run.checkpoint()).trigger(availableNow=True).start())
    run_available(q)
    # A second query emits each hour once, when the watermark has passed it (append
    # mode); hours still open at the end of the input are reported above only.
    final = (hourly.writeStream.format("parquet").outputMode("append")
             .option("path", run.output("final"))
             .option("checkpointLocation", run.checkpoint("final"))
             .trigger(availableNow=True).start())
    run_available(final)
    written = read_output(spark, run.output(), "estate_id string, window_start timestamp, "
                                               "check_ins long, written_in long")
    return (written.groupBy("estate_id", "window_start")
            .agg(F.max_by("check_ins", "written_in").alias("check_ins")))


def stream_on_site_count(spark: SparkSession, location: str, work: str | None = None,
                         source: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Visitors on site per estate, from check-ins and check-out changes as they arrive.

    Check-ins and check-outs are merged per log id by a streaming aggregation
    (update mode); each micro-batch writes the logs it changed, and the count
    per estate is taken over the latest state of every log.
    """
    run = RunFolders(spark, "on-site-count", work)
    src = source or location
    logs = read_stream(spark, src, "visitor_logs", max_files).select(
        F.col("id").alias("log_id"), "estate_id", F.lit(True).alias("is_log"),
        F.col("checked_out_at").isNotNull().alias("closed"))
    outs = (read_stream(spark, src, "row_changes", max_files)
            .where((F.col("source_table") == "visitor_logs") & (F.col("op") == "update")
                   & F.col("after.checked_out_at").isNotNull())
            .select(F.col("row_id").alias("log_id"), F.lit(None).cast("string").alias("estate_id"),
                    F.lit(False).alias("is_log"), F.lit(True).alias("closed")))
    per_log = logs.unionByName(outs).groupBy("log_id").agg(
        F.max("estate_id").alias("estate_id"), F.max("is_log").alias("is_log"),
        F.max("closed").alias("closed"))

    def save(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("written_in", F.lit(batch_id).cast("long")),
                    run.output(), batch_id)

    q = (per_log.writeStream.outputMode("update").foreachBatch(save)
         .option("checkpointLocation", run.checkpoint()).trigger(availableNow=True).start())
    run_available(q)
    state = read_output(spark, run.output(), "log_id string, estate_id string, is_log boolean, "
                                             "closed boolean, written_in long")
    latest = state.groupBy("log_id").agg(
        F.max_by(F.struct("estate_id", "is_log", "closed"), "written_in").alias("s"))
    return (latest.where(F.col("s.is_log")).groupBy(F.col("s.estate_id").alias("estate_id"))
            .agg(F.count_if(~F.col("s.closed")).alias("on_site")))


# --------------------------------------------------------------- call streams

def stream_alert_outbox(spark: SparkSession, location: str, work: str | None = None,
                        source: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Push batches for emergency-alert calls as they arrive.

    Each micro-batch resolves its new alerts against the stored profiles and
    the token registrations up to each alert, stored or delivered to ``source`` by
    then, and writes their batches under its batch id; a replayed alert is dropped by
    the de-duplication state.
    """
    run = RunFolders(spark, "alert-outbox", work)
    places = {location, source or location}

    def handle(alerts: DataFrame, batch_id: int) -> None:
        profiles = load_table(spark, location, "profiles")
        calls = [load_table(spark, place, "api_calls").where(F.col("kind") == "register_push_token")
                 for place in sorted(places)]
        tokens = A.upsert_push_tokens(calls_of_kind(reduce(DataFrame.unionByName, calls), "register_push_token"))
        resolved = A.resolve_alerts(alerts, profiles)
        batches = A.push_batches(A.alert_recipients(resolved, tokens, profiles)).persist()
        write_batch(batches, run.output("batches"), batch_id)
        write_batch(A.push_messages(batches, resolved), run.output("messages"), batch_id)
        batches.unpersist()

    calls = _distinct_calls(read_stream(spark, source or location, "api_calls", max_files)
                            .drop(*ARRIVAL), "broadcast_alert")
    q = (calls.writeStream
         .option("checkpointLocation", run.checkpoint()).foreachBatch(handle)
         .trigger(availableNow=True).start())
    run_available(q)
    return read_output(spark, run.output("batches"),
                       "call_id string, batch_no int, tokens array<string>, message_count int")


def stream_household_scans(spark: SparkSession, location: str, work: str | None = None,
                           source: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Household-card scans and their gate-access notifications as calls arrive.

    Each micro-batch decides its new scans against the stored cards and
    profiles, writes the decisions and one notification per ok scan of an
    active card. A card's latest scan time is taken over all decisions written.
    """
    run = RunFolders(spark, "household-scans", work)

    def handle(scans: DataFrame, batch_id: int) -> None:
        members = load_table(spark, location, "household_members")
        d = W.record_household_scans(scans, members, load_table(spark, location, "profiles"))
        d = d.select("call_id", F.col("target_id").alias("card_id"), "outcome", "event_at",
                     "stored_scan").persist()
        write_batch(d, run.output("decisions"), batch_id)
        cards = members.where(F.col("status") == "active").select(
            F.col("id").alias("card_id"), "resident_id", "full_name")
        ok = d.where(F.col("outcome") == "ok").join(cards, "card_id")
        note = ok.select(F.col("call_id").alias("source_id"), F.col("resident_id").alias("profile_id"),
                         F.lit("household_member_scanned").alias("type"),
                         F.lit(N.SCAN_TITLE).alias("title"),
                         F.concat(F.col("full_name"), F.lit(N.SCAN_SUFFIX)).alias("body"),
                         F.create_map(F.lit("household_member_id"), F.col("card_id")).alias("data"),
                         F.col("event_at").alias("created_at"))
        write_batch(note, run.output("notifications"), batch_id)
        d.unpersist()

    calls = _distinct_calls(read_stream(spark, source or location, "api_calls", max_files)
                            .drop(*ARRIVAL), "record_household_member_scan")
    q = (calls.writeStream
         .option("checkpointLocation", run.checkpoint()).foreachBatch(handle)
         .trigger(availableNow=True).start())
    run_available(q)
    d = read_output(spark, run.output("decisions"), "call_id string, card_id string, "
                    "outcome string, event_at timestamp, stored_scan timestamp")
    latest = d.where(F.col("outcome") == "ok").groupBy("card_id").agg(
        F.max("event_at").alias("latest_ok"))
    return (d.join(latest, "card_id", "left")
            .select("call_id", "card_id", "outcome",
                    F.when(F.col("outcome") == "ok", F.greatest("latest_ok", "stored_scan"))
                    .alias("last_scanned_at")))


_USED_STATE = "used array<string>"
_PASS_OUT = "call_id string, estate_id string, norm_code string, pass_id string"


def _admit_passes(key, pdfs, state):
    """One (estate, code): scans in arrival order each use the smallest-id valid
    pass not used by an earlier scan; used passes stay in the state."""
    used = list(state.get[0]) if state.exists else []
    used_set = set(used)
    frames = [p for p in pdfs]
    if not frames:
        return
    pdf = pd.concat(frames).sort_values(["arrival_time", "arrival_file", "arrival_row"])
    out = []
    for s in pdf.itertuples(index=False):
        pick = None
        for c in sorted(s.candidates, key=lambda c: c["pass_id"]):
            if c["pass_id"] not in used_set and c["valid_from"] <= s.event_at <= c["valid_until"]:
                pick = c["pass_id"]
                break
        if pick is not None:
            used_set.add(pick)
            used.append(pick)
        out.append((s.call_id, key[0], key[1], pick))
    state.update((used,))
    yield pd.DataFrame(out, columns=["call_id", "estate_id", "norm_code", "pass_id"])


def stream_gate_admission(spark: SparkSession, location: str, work: str | None = None,
                          source: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Gate scans decided as they arrive; a pass's single use is kept in the state.

    Scans are grouped by (estate, typed code) and carry their candidate passes
    from the stored table; the used passes of each group live in the streaming
    state, so a restart remembers them. Resident codes and household cards are
    then matched against the stored tables.
    """
    run = RunFolders(spark, "gate-admission", work)
    passes = load_table(spark, location, "visitor_passes")
    profiles = load_table(spark, location, "profiles")
    members = load_table(spark, location, "household_members")
    candidates = (passes.where(F.col("status") == "pending")
                  .groupBy("estate_id", F.col("code").alias("norm_code"))
                  .agg(F.collect_list(F.struct(F.col("id").alias("pass_id"), "valid_from",
                                               "valid_until")).alias("candidates")))
    scans = (_distinct_calls(read_stream(spark, source or location, "api_calls", max_files),
                             "gate_scan")
             .withColumn("norm_code", W.normalized_code(F.col("code")))
             .join(candidates, ["estate_id", "norm_code"], "left")
             .select("call_id", "estate_id", "norm_code", "event_at", "candidates", *ARRIVAL))
    # Only scans with a candidate pass need the single-use state.
    hopeful = scans.where(F.col("candidates").isNotNull()).groupBy(
        "estate_id", "norm_code").applyInPandasWithState(
        _admit_passes, _PASS_OUT, _USED_STATE, "append", GroupStateTimeout.NoTimeout)
    no_pass = scans.where(F.col("candidates").isNull()).select(
        "call_id", "estate_id", "norm_code", F.lit(None).cast("string").alias("pass_id"))
    by_pass = hopeful.unionByName(no_pass)

    def save(batch: DataFrame, batch_id: int) -> None:
        residents = (profiles.where(F.col("approved") & F.col("resident_code").isNotNull())
                     .groupBy("estate_id", F.col("resident_code").alias("norm_code"))
                     .agg(F.min("id").alias("resident_match")))
        cards = (members.where(F.col("status") == "active")
                 .groupBy("estate_id", F.col("code").alias("norm_code"))
                 .agg(F.min("id").alias("card_match")))
        d = (batch.join(residents, ["estate_id", "norm_code"], "left")
             .join(cards, ["estate_id", "norm_code"], "left"))
        outcome = (F.when(F.col("pass_id").isNotNull(), "pass")
                   .when(F.col("resident_match").isNotNull(), "resident")
                   .when(F.col("card_match").isNotNull(), "card").otherwise("denied"))
        write_batch(d.select("call_id", outcome.alias("outcome"),
                             F.coalesce("pass_id", "resident_match", "card_match")
                             .alias("credential_id")), run.output(), batch_id)

    q = (by_pass.writeStream.outputMode("append").foreachBatch(save)
         .option("checkpointLocation", run.checkpoint()).trigger(availableNow=True).start())
    run_available(q)
    return read_output(spark, run.output(), "call_id string, outcome string, credential_id string")


_DECIDED_STATE = "decided boolean"
_DECISION_OUT = ("call_id string, target_id string, caller_id string, event_at timestamp, "
                 "request_estate string, applicant_id string, outcome string")


def _decide_in_arrival_order(key, pdfs, state):
    """Calls on one pending join request: the first valid one to arrive decides it."""
    calls = pd.concat(list(pdfs)).sort_values(["arrival_time", "arrival_file", "arrival_row"])
    valid = calls["outcome"] != "wrong_estate"
    late = state.exists | (valid.cumsum() > valid)
    if state.exists or valid.any():
        state.update((True,))
    yield calls.assign(outcome=calls["outcome"].mask(late, "not_pending"))[
        [c.split()[0] for c in _DECISION_OUT.split(", ")]]


def stream_join_decisions(spark: SparkSession, location: str, work: str | None = None,
                          source: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Approve / reject calls applied as they arrive. Whether a request is already
    decided is kept in the streaming state, keyed by request. Each micro-batch
    writes its outcomes and one change row per approved request.

    Calls whose caller may not decide, or whose target is missing or no longer
    pending, need no state and go past it.
    """
    run = RunFolders(spark, "join-decisions", work)
    targets = load_table(spark, location, "estate_join_requests").select(
        F.col("id").alias("target_id"), F.col("status").alias("target_status"),
        F.col("estate_id").alias("request_estate"), F.col("profile_id").alias("applicant_id"))
    calls = _distinct_calls(read_stream(spark, source or location, "api_calls", max_files),
                            "approve_join_request", "reject_join_request")
    entitled = F.coalesce(F.col("caller_role").isin("admin", "super_admin"), F.lit(False))
    pending = F.coalesce(F.col("target_status") == "pending", F.lit(False))
    wrong = (F.col("caller_role") == "admin") & ~F.coalesce(
        F.col("caller_estate_id") == F.col("request_estate"), F.lit(False))
    judged = (with_caller(calls, load_table(spark, location, "profiles")).join(targets, "target_id", "left")
              .withColumn("outcome", F.when(~entitled, "forbidden").when(~pending, "not_pending")
                          .when(wrong, "wrong_estate")
                          .when(F.col("kind") == "approve_join_request", "approved").otherwise("rejected")))
    columns = [c.split()[0] for c in _DECISION_OUT.split(", ")]
    contested = judged.where(entitled & pending).select(*columns, *ARRIVAL)
    decided = contested.groupBy("target_id").applyInPandasWithState(
        _decide_in_arrival_order, _DECISION_OUT, _DECIDED_STATE, "append",
        GroupStateTimeout.NoTimeout).unionByName(judged.where(~(entitled & pending)).select(columns))

    def save(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch, run.output("outcomes"), batch_id)
        write_batch(join_decision_changes(batch), run.output("changes"), batch_id)
        batch.unpersist()

    q = (decided.writeStream.outputMode("append").foreachBatch(save)
         .option("checkpointLocation", run.checkpoint()).trigger(availableNow=True).start())
    run_available(q)
    return read_output(spark, run.output("outcomes"), _DECISION_OUT).select("call_id", "outcome")


def join_decision_changes(outcomes: DataFrame) -> DataFrame:
    """Change rows of the requests a decision stream approved, for the approval notices."""
    request = {"owner_id": F.col("applicant_id"), "estate_id": F.col("request_estate")}
    return outcomes.where(F.col("outcome") == "approved").select(
        "call_id", F.lit("estate_join_requests").alias("source_table"),
        F.lit("update").alias("op"), F.col("target_id").alias("row_id"), "caller_id", "event_at",
        W.image(status=F.lit("pending"), **request).alias("before"),
        W.image(status=F.lit("approved"), **request).alias("after"))


# --------------------------------------------------------------- lapse timers

# Deadlines are microseconds since 1970, so that no time zone is involved in Python.
_LAPSE_STATE = "deadline long, estate_id string, owner_id string, status string"
_LAPSE_OUT = ("table_name string, id string, estate_id string, owner_id string, "
              "old_status string, new_status string, deadline timestamp")
# New status of a lapsed row, per table.
LAPSED_STATUS = {"visitor_passes": "expired", "scheduled_visits": "expired",
                 "household_members": "pending_review"}
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class LapseTimer(StatefulProcessor):
    """The deadline of one row of one table, as a timer of its own.

    A newer version of the row moves its timer, or clears it if its status can't
    lapse any more. A deadline that event time has passed already lapses at once.
    """

    def init(self, handle) -> None:
        self.handle = handle
        self.row = handle.getValueState("row", _LAPSE_STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        newest = max(rows, key=lambda r: (r.event_micros, r.arrival_micros, r.arrival_file, r.arrival_row))
        if self.row.exists():
            self.handle.deleteTimer(self._due(self.row.get()[0]))
            self.row.clear()
        if newest.deadline is None:
            return
        held = (newest.deadline, newest.estate_id, newest.owner_id, newest.status)
        if self._due(newest.deadline) <= timerValues.getCurrentWatermarkInMs():
            yield self._lapse(key, held)
        else:
            self.row.update(held)
            self.handle.registerTimer(self._due(newest.deadline))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        if self.row.exists():
            yield self._lapse(key, self.row.get())
            self.row.clear()

    def close(self) -> None:
        pass

    @staticmethod
    def _due(deadline: int) -> int:
        """The first millisecond after the deadline's own."""
        return deadline // 1000 + 1

    @staticmethod
    def _lapse(key, held) -> Row:
        return Row(table_name=key[0], id=key[1], estate_id=held[1], owner_id=held[2],
                   old_status=held[3], new_status=LAPSED_STATUS[key[0]], deadline=held[0])


def _lapsable(spark, src, max_files=None):
    """The three tables as one stream of (table, id, deadline) rows; the deadline
    is null when the row's status cannot lapse."""
    passes = read_stream(spark, src, "visitor_passes", max_files).select(
        F.lit("visitor_passes").alias("table_name"), "id", "estate_id",
        F.col("resident_id").alias("owner_id"), "status",
        F.when(F.col("status") == "pending", F.col("valid_until")).alias("deadline"),
        F.col("created_at").alias("event_time"), *ARRIVAL)
    visits = read_stream(spark, src, "scheduled_visits", max_files).select(
        F.lit("scheduled_visits").alias("table_name"), "id", "estate_id",
        F.col("resident_id").alias("owner_id"), "status",
        F.when(F.col("status") == "pending",
               F.col("scheduled_for") + F.expr(
                   f"INTERVAL {int(SCHEDULED_VISIT_GRACE.total_seconds())} SECONDS"))
        .alias("deadline"),
        F.col("created_at").alias("event_time"), *ARRIVAL)
    cards = read_stream(spark, src, "household_members", max_files).select(
        F.lit("household_members").alias("table_name"), "id", "estate_id",
        F.col("resident_id").alias("owner_id"), "status",
        F.when(F.col("status") == "active", F.col("next_review_at")).alias("deadline"),
        F.col("created_at").alias("event_time"), *ARRIVAL)
    return passes.unionByName(visits).unionByName(cards)


def _lapse_events(spark: SparkSession, location: str, run: RunFolders, source: str | None,
                  delay: str, max_files: int | None = None) -> DataFrame:
    rows = (_lapsable(spark, source or location, max_files).withWatermark("event_time", delay)
            .withColumns({"deadline": F.unix_micros("deadline"), "event_micros": F.unix_micros("event_time"),
                          "arrival_micros": F.unix_micros("arrival_time")}).drop("arrival_time"))
    lapses = rows.groupBy("table_name", "id").transformWithState(
        LapseTimer(), _LAPSE_OUT.replace("timestamp", "long"), "Append", "EventTime")
    # Keyed timers live in RocksDB, whose state is on disk and not in the executors' memory.
    provider = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        q = (lapses.withColumn("deadline", F.timestamp_micros("deadline"))
             .writeStream.format("parquet").option("path", run.output())
             .option("checkpointLocation", run.checkpoint()).outputMode("append")
             .trigger(availableNow=True).start())
        run_available(q)
    finally:
        spark.conf.set(STATE_STORE, provider)
    return read_output(spark, run.output(), _LAPSE_OUT)


def stream_sweep_alerts(spark: SparkSession, location: str, work: str | None = None,
                        source: str | None = None, delay: str = LAPSE_DELAY,
                        max_files: int | None = None) -> DataFrame:
    """One event per visitor pass, scheduled visit or household card whose deadline
    event time has passed, without polling: each row's deadline is a timer in the
    streaming state. Event time is the rows' creation time, allowed ``delay`` late."""
    run = RunFolders(spark, "sweep-alerts", work)
    return _lapse_events(spark, location, run, source, delay, max_files)


def stream_expiries(spark: SparkSession, location: str, work: str | None = None,
                    source: str | None = None, delay: str = LAPSE_DELAY,
                    max_files: int | None = None) -> DataFrame:
    """The status moves of the periodic sweeps, made continuously as event time
    passes each deadline: ``(table_name, id, status, lapsed_at)``."""
    run = RunFolders(spark, "expiries", work)
    events = _lapse_events(spark, location, run, source, delay, max_files)
    return events.select("table_name", "id", F.col("new_status").alias("status"),
                         F.col("deadline").alias("lapsed_at"))
