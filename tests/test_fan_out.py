"""Notifications sent to large audiences: spread over tasks, and cut to a feed before they are sent."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gatehouse.functions import joins
from gatehouse.operators import notifications as N

PROFILE = "id string, role string, estate_id string, approved boolean, full_name string"


def _counts(df):
    return sorted(map(tuple, df.groupBy(*df.columns).count().collect()))


def test_fan_out_equals_a_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "MEMBERS_TOGETHER", 3)
    events = spark.createDataFrame([("e1", "a"), ("e2", "a"), ("e2", "a"), ("e3", "b"), ("e4", None)],
                                   "event string, estate_id string")
    members = spark.createDataFrame([(f"p{i % 9}", "a") for i in range(10)] + [("q", "b"), ("r", None)],
                                    "profile_id string, estate_id string")
    got = joins.fan_out(events, members, "estate_id").select("event", "profile_id")
    assert _counts(got) == _counts(events.join(members, "estate_id").select("event", "profile_id"))


def test_events_of_one_file_are_paired_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "PAIRS_PER_TASK", 100)
    pairs = joins.pair_with_audience(spark.range(100).coalesce(1), spark.range(10).toDF("profile_id"))
    assert pairs.count() == 1000
    assert pairs.select(F.spark_partition_id()).distinct().count() == 10


def test_feed_from_the_newest_events_only(spark):
    """Authors miss their own emergencies and get older ones instead."""
    profiles = spark.createDataFrame(
        [(f"s{i}", "super_admin", None, True, None) for i in range(3)]
        + [(f"a{i}", "admin", "e", True, None) for i in range(3)] + [("r", "resident", "e", True, "R")], PROFILE)
    at = lambda i: dt.datetime(2025, 1, 1) + dt.timedelta(hours=i // 2)
    announcements = spark.createDataFrame(
        [(f"n{i:02}", "e", ("s0", "a0", "a0", "s1", None)[i // 8], "t", "b", "emergency" if i % 3 else "info", at(i))
         for i in range(40)],
        "id string, estate_id string, author_id string, title string, body string, severity string, created_at timestamp")
    issues = spark.createDataFrame([(f"i{i:02}", "e", "r", "c", "d", at(i)) for i in range(0, 40, 5)],
                                   "id string, estate_id string, resident_id string, category string, "
                                   "description string, created_at timestamp")
    whole = N.insert_notifications(announcements, issues, profiles)
    cut = N.insert_notifications(announcements, issues, profiles, newest=4)
    assert _counts(N.notification_feed(cut, 4)) == _counts(N.notification_feed(whole, 4))
    assert cut.count() < whole.count()
