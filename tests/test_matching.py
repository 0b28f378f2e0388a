"""First-come matching in rounds equals walking the claims one by one."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gatehouse.functions.matching import match_in_rounds

# Made-up claims (group, time) and items (group, preference, open interval).
CLAIMS = st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 20)), max_size=25)
ITEMS = st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 5), st.integers(0, 20),
                           st.integers(0, 20)), max_size=8)


def _walk(claims, items):
    taken, out = set(), {}
    for ci in sorted(range(len(claims)), key=lambda i: (claims[i][1], i)):
        g, t = claims[ci]
        options = sorted((it[1], ii) for ii, it in enumerate(items)
                         if it[0] == g and it[2] <= t <= it[3] and ii not in taken)
        if options:
            taken.add(options[0][1])
            out[ci] = options[0][1]
    return out


@settings(max_examples=25, deadline=None)
@given(claims=CLAIMS, items=ITEMS)
def test_rounds_equal_walk(spark, claims, items):
    pairs = [(ci, g, t, ii, pref, lo, hi)
             for ci, (g, t) in enumerate(claims)
             for ii, (g2, pref, lo, hi) in enumerate(items) if g == g2 and lo <= t <= hi]
    df = spark.createDataFrame(
        pairs, "claim int, g string, t int, item int, pref int, lo int, hi int")
    got = {r.claim: r.item for r in match_in_rounds(
        df, ["g"], "item", [F.col("pref"), F.col("item")], "claim",
        F.struct("t", "claim"), ("pref",)).collect()}
    assert got == _walk(claims, items)
