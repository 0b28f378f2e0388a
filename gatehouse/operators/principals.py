"""Principals: a caller's role and estate always come from the stored profile.

What a caller claims is never trusted. A caller with no profile has no role and
no estate, and every role check fails for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def caller_profiles(profiles: DataFrame) -> DataFrame:
    """``(caller_id, caller_role, caller_estate_id)`` from the profiles table."""
    return profiles.select(F.col("id").alias("caller_id"), F.col("role").alias("caller_role"),
                           F.col("estate_id").alias("caller_estate_id"))


def with_caller(calls: DataFrame, profiles: DataFrame, key: str = "caller_id") -> DataFrame:
    """Attach the stored role and estate of each call's caller (null when unknown)."""
    cp = caller_profiles(profiles)
    if key != "caller_id":
        cp = cp.withColumnRenamed("caller_id", key)
    return calls.join(cp, key, "left")


def resolve_principals(callers: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per distinct non-null caller id: whether a profile exists, its role
    (as stored, odd spellings included) and estate. Approval is not consulted."""
    ids = callers.select(F.col("caller_id").alias("viewer_id")).where(
        F.col("viewer_id").isNotNull()).distinct()
    p = profiles.select(F.col("id").alias("viewer_id"), "role", "estate_id",
                        F.lit(True).alias("has_profile"))
    return (ids.join(p, "viewer_id", "left")
            .select("viewer_id", F.coalesce("has_profile", F.lit(False)).alias("has_profile"),
                    "role", "estate_id"))


def report_viewers(calls: DataFrame, profiles: DataFrame) -> DataFrame:
    """The viewer set of the entitlement views: callers of visitor reports, resolved."""
    viewers = calls.where(F.col("kind") == "visitor_report").select("caller_id")
    return resolve_principals(viewers, profiles)
