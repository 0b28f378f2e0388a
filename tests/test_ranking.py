"""Distributed positions agree with a plain sort, whatever the partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gatehouse.functions.ranking import global_rank, group_rank, top_k_per_group

# Made-up rows: a small group alphabet (with nulls) so that groups repeat.
ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(-5, 5)),
                max_size=40)


def _frame(spark, rows, parts):
    data = [(g, v, i) for i, (g, v) in enumerate(rows)]
    return spark.createDataFrame(data, "g string, v int, k int").repartition(parts)


@settings(max_examples=15, deadline=None)
@given(rows=ROWS, parts=st.integers(1, 5))
def test_global_rank_matches_sort(spark, rows, parts):
    df = _frame(spark, rows, parts)
    got = {r.k: r.rank for r in global_rank(df, [F.col("v").desc(), F.col("k")]).collect()}
    order = sorted(range(len(rows)), key=lambda i: (-rows[i][1], i))
    assert got == {k: pos + 1 for pos, k in enumerate(order)}


@settings(max_examples=15, deadline=None)
@given(rows=ROWS, parts=st.integers(1, 5))
def test_group_rank_matches_sort(spark, rows, parts):
    df = _frame(spark, rows, parts)
    got = {r.k: r.position for r in group_rank(df, ["g"], [F.col("v"), F.col("k")]).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((i for i, r in enumerate(rows) if r[0] == g), key=lambda i: (rows[i][1], i))
        want.update({k: pos + 1 for pos, k in enumerate(members)})
    assert got == want


@settings(max_examples=10, deadline=None)
@given(rows=ROWS, k=st.integers(1, 4))
def test_top_k_keeps_first_k(spark, rows, k):
    df = _frame(spark, rows, 3)
    got = {(r.g, r.position): r.k
           for r in top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("k")], k).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((i for i, r in enumerate(rows) if r[0] == g),
                         key=lambda i: (-rows[i][1], i))[:k]
        want.update({(g, pos + 1): i for pos, i in enumerate(members)})
    assert got == want


@settings(max_examples=10, deadline=None)
@given(rows=ROWS)
def test_previous_in_group_matches_lag(spark, rows):
    from gatehouse.functions.ranking import previous_in_group
    df = _frame(spark, rows, 3)
    got = {r.k: r.prev for r in previous_in_group(df, ["g"], [F.col("v"), F.col("k")], "k",
                                                   "prev").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((i for i, r in enumerate(rows) if r[0] == g), key=lambda i: (rows[i][1], i))
        for pos, k in enumerate(members):
            want[k] = members[pos - 1] if pos else None
    assert got == want
