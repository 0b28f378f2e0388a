"""Entitled pairs: each once, without comparing all pairs with one another."""

from __future__ import annotations

from gatehouse.operators.access import entitled


def test_each_viewer_sees_each_row_once(spark):
    viewers = [("g", "security", "a"), ("m", "admin", "a"), ("m", "admin", "b"), ("r", "resident", "a"),
               ("s", "super_admin", None), ("s", "admin", "a"), ("x", None, None)]
    # Row 3 is stored with two estates and owners, row 4 twice, row 6 without an estate.
    rows = [("1", "a", "r"), ("2", "b", "m"), ("3", "a", "g"), ("3", "b", "m"), ("4", "a", None),
            ("4", "a", None), ("5", "c", "x"), ("6", None, "g")]
    got = entitled(spark.createDataFrame(viewers, "viewer_id string, role string, estate_id string"),
                   spark.createDataFrame(rows, "id string, estate_id string, owner string"),
                   owner_col="owner", estate_roles=["admin", "security"])
    want = {(v, i) for v, role, at in viewers for i, estate, owner in rows
            if owner == v or role == "super_admin" or (role in ("admin", "security") and at and at == estate)}
    assert sorted(map(tuple, got.collect())) == sorted(want)
    # The pairs outnumber the rows by far, so no last step may gather them.
    assert got._jdf.queryExecution().optimizedPlan().nodeName() != "Aggregate"
