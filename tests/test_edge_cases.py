"""Boundary rules on small rows built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from gatehouse.operators import changes as C
from gatehouse.operators import notifications as N
from gatehouse.operators import reports as R
from gatehouse.operators import sweeps as S
from gatehouse.operators.gate import audit_gate_passes
from gatehouse.schema import CHANGE_IMAGE, TABLES

T0 = dt.datetime(2025, 3, 1)


def _df(spark, table, rows):
    """Rows given as dicts; missing columns are null."""
    schema = TABLES[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows],
                                 schema)


def test_report_days_are_inclusive_utc_days(spark):
    base = {"estate_id": "e1", "security_id": "g", "visitor_name": "V", "method": "qr"}
    logs = _df(spark, "visitor_logs", [
        {**base, "id": "before", "checked_in_at": dt.datetime(2025, 2, 28, 23, 59, 59, 999999)},
        {**base, "id": "first", "checked_in_at": dt.datetime(2025, 3, 1)},
        {**base, "id": "last", "checked_in_at": dt.datetime(2025, 3, 7, 23, 59, 59, 999999)},
        {**base, "id": "after", "checked_in_at": dt.datetime(2025, 3, 8)},
        {**base, "id": "last", "checked_in_at": dt.datetime(2025, 3, 7, 23, 59, 59, 999999)},
        {**base, "id": "lost", "estate_id": "nowhere", "checked_in_at": dt.datetime(2025, 3, 2)},
    ])
    estates = _df(spark, "estates", [{"id": "e1", "name": "Amber  ", "created_at": T0}])
    got = {r.id: (r.rank, r.estate_name)
           for r in R.visitor_report(logs, estates, dt.date(2025, 3, 1),
                                     dt.date(2025, 3, 7)).collect()}
    assert got == {"last": (1, "Amber  "), "first": (2, "Amber  ")}


def test_plates_and_open_visits_print(spark):
    rows = spark.createDataFrame(
        [("a", 1, "x", None, "qr", T0, None), ("b", 2, "x", "", "qr", T0, T0),
         ("c", 3, "x", "  ", "qr", T0, T0), ("d", 4, "x", "ab-1", "qr", T0, T0)],
        "id string, rank long, visitor_name string, vehicle_plate string, method string, "
        "checked_in_at timestamp, checked_out_at timestamp")
    got = {r.id: (r.vehicle, r.checked_in, r.checked_out)
           for r in R.format_visitor_rows(rows).collect()}
    assert got == {"a": ("N/A", "01/03 00:00", "on-site"), "b": ("N/A", "01/03 00:00", "01/03 00:00"),
                   "c": ("  ", "01/03 00:00", "01/03 00:00"),
                   "d": ("ab-1", "01/03 00:00", "01/03 00:00")}


def test_sweep_deadlines_are_strict(spark):
    as_of = dt.datetime(2025, 10, 1)
    passes = _df(spark, "visitor_passes", [
        {"id": "at", "status": "pending", "valid_until": as_of},
        {"id": "past", "status": "pending", "valid_until": as_of - dt.timedelta(microseconds=1)},
        {"id": "case", "status": "Pending", "valid_until": T0},
    ])
    visits = _df(spark, "scheduled_visits", [
        {"id": "at", "status": "pending", "scheduled_for": as_of - dt.timedelta(hours=6)},
        {"id": "past", "status": "pending",
         "scheduled_for": as_of - dt.timedelta(hours=6, microseconds=1)},
    ])
    cards = _df(spark, "household_members", [
        {"id": "null", "status": "active", "next_review_at": None},
        {"id": "past", "status": "active", "next_review_at": T0, "review_frequency": None},
    ])

    def moved(df):
        return {r.id for r in df.where("changed").collect()}

    assert moved(S.expire_visitor_passes(passes, as_of)) == {"past"}
    assert moved(S.expire_scheduled_visits(visits, as_of)) == {"past"}
    assert moved(S.flag_household_reviews(cards, as_of)) == {"past"}


def test_review_dates_keep_time_and_clamp_to_month_end(spark):
    after = {"review_frequency": "monthly", "status": "active"}
    rows = [(1, "household_members", "insert", "c1", None, dt.datetime(2025, 1, 31, 10, 30),
             None, after),
            (2, "household_members", "update", "c1", None, dt.datetime(2025, 5, 1),
             {"review_frequency": "monthly", "status": "active"}, after),
            (3, "household_members", "update", "c1", None, dt.datetime(2025, 8, 31),
             {"review_frequency": "monthly", "status": "revoked"},
             {"review_frequency": "semiannual", "status": "active"})]
    schema = TABLES["row_changes"]
    img = [f.name for f in CHANGE_IMAGE.fields]
    data = [(s, t, o, r, c, e, None if b is None else tuple(b.get(k) for k in img),
             tuple(a.get(k) for k in img)) for s, t, o, r, c, e, b, a in rows]
    got = {r.seq: r.next_review_at
           for r in S.household_next_review(spark.createDataFrame(data, schema)).collect()}
    assert got == {1: dt.datetime(2025, 2, 28, 10, 30), 3: dt.datetime(2026, 2, 28)}


def test_change_notifications_need_a_transition(spark):
    img = [f.name for f in CHANGE_IMAGE.fields]

    def change(seq, table, op, before, after):
        return (seq, table, op, f"row{seq}", None, T0,
                None if before is None else tuple(before.get(k) for k in img),
                None if after is None else tuple(after.get(k) for k in img))

    rows = [
        change(1, "visitor_passes", "update", {"status": "pending"},
               {"status": "used", "name": "Ada", "owner_id": "r"}),
        change(2, "visitor_passes", "update", {"status": "used"},
               {"status": "used", "name": "Ada", "owner_id": "r"}),
        change(3, "visitor_passes", "update", None, {"status": "used", "name": "Bo", "owner_id": "r"}),
        change(4, "issues", "update", {"status": "open"},
               {"status": "on_hold", "category": "Noise", "owner_id": "r"}),
        change(5, "issues", "update", {"status": None},
               {"status": "in_progress", "category": "Noise", "owner_id": "r"}),
        change(6, "staff_invites", "update", {"status": "pending"},
               {"status": "accepted", "first_name": " ", "last_name": None,
                "email": "x@y.test", "invited_by": "a"}),
        change(7, "household_members", "update", {"status": "active", "last_scanned_at": T0},
               {"status": "revoked", "last_scanned_at": T0 + dt.timedelta(1), "name": "Kid",
                "owner_id": "r"}),
    ]
    df = spark.createDataFrame(rows, TABLES["row_changes"])
    got = {r.source_id: (r.type, r.body) for r in N.change_notifications(df).collect()}
    assert got == {
        "1": ("visitor_pass_used", "Ada's pass was used at the gate."),
        "3": ("visitor_pass_used", "Bo's pass was used at the gate."),
        "4": ("issue_status", "Your report status changed to on hold."),
        "5": ("issue_status", "Your report was marked in progress."),
        "6": ("staff_invite_accepted", "x@y.test accepted your staff invite."),
    }


def test_typed_load_refuses_a_changed_file(spark, scratch_dir):
    import pytest

    from gatehouse.sources.tables import load_table
    # A made-up estates file whose created_at is text instead of a timestamp.
    spark.createDataFrame([("e1", "E", None, "2025-01-01")],
                          "id string, name string, address string, created_at string") \
        .write.parquet(f"{scratch_dir}/estates.parquet")
    with pytest.raises(ValueError):
        load_table(spark, scratch_dir, "estates", strict=True)
    assert load_table(spark, scratch_dir, "estates").columns == ["id", "name", "address",
                                                                 "created_at"]


def test_write_rules_check_both_images_of_an_update(spark):
    from gatehouse.operators.access import authorize_changes
    img = [f.name for f in CHANGE_IMAGE.fields]

    def change(seq, table, op, caller, before, after):
        return (seq, table, op, f"row{seq}", caller, T0,
                None if before is None else tuple(before.get(k) for k in img),
                None if after is None else tuple(after.get(k) for k in img))

    profiles = _df(spark, "profiles", [
        {"id": "res", "role": "resident", "estate_id": "e1", "approved": True, "created_at": T0},
        {"id": "guard", "role": "security", "estate_id": "e1", "approved": True,
         "created_at": T0},
        {"id": "adm", "role": "admin", "estate_id": "e1", "approved": True, "created_at": T0}])
    rows = [
        change(1, "visitor_passes", "update", "guard", {"estate_id": "e1", "owner_id": "res"},
               {"estate_id": "e1", "owner_id": "res"}),
        change(2, "visitor_passes", "update", "guard", {"estate_id": "e1", "owner_id": "res"},
               {"estate_id": "e2", "owner_id": "res"}),
        change(3, "visitor_passes", "delete", "guard", {"estate_id": "e1", "owner_id": "res"},
               None),
        change(4, "issues", "insert", "res", None, {"estate_id": "e1", "owner_id": "res"}),
        change(5, "issues", "insert", None, None, {"estate_id": "e1", "owner_id": None}),
        change(6, "estate_join_requests", "update", "adm", {"estate_id": "e1", "owner_id": "x"},
               {"estate_id": "e1", "owner_id": "x"}),
        change(7, "profiles", "update", "adm", {"estate_id": "e1"}, {"estate_id": "e1"}),
        change(8, "visitor_logs", "update", "adm", {"estate_id": "e1"}, {"estate_id": "e1"}),
    ]
    df = spark.createDataFrame(rows, TABLES["row_changes"])
    got = {r.seq: r.allowed for r in authorize_changes(df, profiles).collect()}
    assert got == {1: True, 2: False, 3: False, 4: True, 5: False, 6: False, 7: True, 8: False}


def test_names_come_from_strict_json_strings(spark):
    from gatehouse.operators.ingest import json_string
    # Documents made up for this test; most are malformed on purpose.
    docs = {'{"full_name":"Bob"}': "Bob", '{"full_name":"12"}': "12", '{"full_name":"Bob"} junk': None,
            "{'full_name':'Bob'}": None, '{"full_name":5}': None, '{"full_name":"B"}] x': None,
            '{"full_name":"B"}} x': None, '{"full_name":"B"}, 1': None, '{"full_name":"B"': None, "": None, "[1]": None}
    df = spark.createDataFrame([(d,) for d in docs], "d string")
    assert {r.d: r.n for r in df.select("d", json_string(df.d, "full_name").alias("n")).collect()} == docs


def test_overlapping_and_repeated_report_requests_list_each_log_once(spark):
    log = {"estate_id": "e", "security_id": "g", "method": "qr"}
    logs = _df(spark, "visitor_logs", [
        {**log, "id": str(day), "visitor_name": f"V{day}", "checked_in_at": dt.datetime(2025, 3, day)} for day in (1, 2, 3)])
    estates = _df(spark, "estates", [{"id": "e", "name": "E"}])
    admins = _df(spark, "profiles", [{"id": "a", "role": "admin", "estate_id": "e"}])
    day = lambda d: dt.date(2025, 3, d)
    calls = _df(spark, "api_calls", [
        {"call_id": c, "kind": "visitor_report", "caller_id": "a", "estate_id": "e", "start_date": day(x), "end_date": day(y)}
        for c, x, y in (("1", 1, 2), ("2", 2, 3), ("3", 2, 3))])
    docs = R.report_documents(calls, admins, estates, logs)
    got = {}
    for r in R.report_document_lines(docs, logs).orderBy("file_name", "line_no").collect():
        got.setdefault(r.file_name, []).append((r.line_no, r.text.split("\t")[0]))
    names = [[(0, "E"), (2, "Visitor"), *enumerate(v, 3)] for v in (["V2", "V1"], ["V3", "V2"])]
    assert [[x for x in lines if x[0] != 1] for _, lines in sorted(got.items())] == names


def test_clearing_an_estate_is_denied_to_its_admin(spark):
    from gatehouse.operators.access import authorize_changes
    image = lambda **values: tuple(values.get(f.name) for f in CHANGE_IMAGE.fields)
    people = _df(spark, "profiles", [{"id": "a", "role": "admin", "estate_id": "e"}, {"id": "s", "role": "super_admin"}])
    old, new = image(estate_id="e", role="resident"), image(role="resident")
    rows = [(1, "profiles", "update", "p", "a", T0, old, new), (2, "profiles", "update", "p", "s", T0, old, new),
            (3, "profiles", "update", "p", "a", T0, old, old), (4, "profiles", "update", "p", "s", T0, old, None)]
    got = authorize_changes(spark.createDataFrame(rows, TABLES["row_changes"]), people)
    assert {r.seq: r.allowed for r in got.collect()} == {1: False, 2: True, 3: True, 4: False}


def test_uploaded_files_are_checked_against_the_rules(spark):
    from gatehouse.operators.storage import audit_avatar_objects
    from gatehouse.schema import SERVICE_TABLES
    day = lambda d: dt.datetime(2025, 3, d)
    files = [("own", "avatars", "p/a.png", "p", 10, "image/png", day(2)), ("own", "avatars", "p/a.png", "p", 10, "image/png", day(2)),
             ("bare", "avatars", "a.png", "p", 10, "image/png", day(2)), ("unknown", "avatars", "p/a.png", "p", None, "image/png", day(2)),
             ("large", "avatars", "p/a.png", "p", 5_242_881, None, day(2)), ("other", "files", "p/a.png", "p", 10, "image/png", day(2)),
             ("guest", "avatars", "pending/C1/a.png", None, 10, "image/png", day(2)), ("late", "avatars", "pending/C1/a.png", None, 10, "image/png", day(5)),
             ("case", "avatars", "pending/c1/a.png", None, 10, "image/png", day(2)), ("text", "avatars", "p/a.txt", "p", 10, "text/plain", day(2))]
    invites = _df(spark, "staff_invites", [{"code": "C1", "created_at": day(1), "expires_at": day(8), "reviewed_at": day(4)}])
    got = audit_avatar_objects(spark.createDataFrame(files, SERVICE_TABLES["storage_objects"]), invites).collect()
    assert sorted((r.id, r.allowed, r.rule) for r in got) == [
        ("bare", False, "folder"), ("case", False, "folder"), ("guest", True, None), ("large", False, "size"),
        ("late", False, "folder"), ("other", False, "bucket"), ("own", True, None), ("text", False, "type"), ("unknown", None, None)]


def test_status_history_follows_changes_in_order(spark):
    change = lambda seq, op, before, after, day, row="r": (seq, "issues", op, row, None, T0 + dt.timedelta(days=day),
                                                           before and {"status": before[0]}, after and {"status": after[0]})
    rows = [change(5, "update", ["open"], ["done"], 9), change(2, "update", ["open"], ["open"], 1), change(3, "update", ["open"], [None], 3),
            change(4, "update", [None], ["open"], 2), change(6, "delete", ["done"], None, 7), change(7, "insert", None, ["open"], 8),
            change(5, "update", ["open"], ["done"], 9), change(1, "insert", None, [None], 0, "none"), change(8, "insert", None, ["new"], 4, "one")]
    changes = spark.createDataFrame(rows, TABLES["row_changes"])
    got = {(r.row_id, r.stretch): (r.status, r.valid_from and (r.valid_from - T0).days, r.valid_to and (r.valid_to - T0).days)
           for r in C.status_history(changes).collect()}
    assert got == {("r", 1): ("open", None, 3), ("r", 2): ("open", 2, 9), ("r", 3): ("done", 9, 7), ("r", 4): ("open", 8, None),
                   ("one", 1): ("new", 4, None)}


def test_a_pass_admits_its_first_entry_only(spark):
    day = lambda n: T0 + dt.timedelta(days=n)
    log = lambda id_, at, pass_id="p", estate="e": {"id": id_, "estate_id": estate, "pass_id": pass_id, "security_id": "g",
                                                    "visitor_name": "V", "method": "qr", "checked_in_at": day(at)}
    logs = _df(spark, "visitor_logs", [log("b", 1), log("a", 1), log("a", 1), log("c", 3, estate="f"), log("d", 0, "q"), log("x", 1, "?"), log("w", 1, None)])
    passes = _df(spark, "visitor_passes", [{"id": "p", "estate_id": "e", "valid_from": day(1), "valid_until": day(2)},
                                           {"id": "q", "estate_id": "e", "valid_from": day(1), "valid_until": day(2)}])
    assert sorted((r.log_id, r.rule) for r in audit_gate_passes(logs, passes).collect()) == [
        ("b", "reused"), ("c", "reused"), ("c", "too_late"), ("c", "wrong_estate"), ("d", "too_early"), ("x", "unknown_pass")]
