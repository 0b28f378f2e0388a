"""Avatar storage audit job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators import storage as S
from gatehouse.plans.common import Tables


def avatar_object_audit(spark: SparkSession, location: str) -> DataFrame:
    """Every uploaded file checked against the avatar bucket's upload rules."""
    t = Tables(spark, location)
    return S.audit_avatar_objects(t.storage_objects, t.staff_invites)
