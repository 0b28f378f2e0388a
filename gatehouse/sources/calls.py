"""The API call log: one row per stored-function or endpoint call.

The log is delivered at least once, so a call id may repeat; copies are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_calls(calls: DataFrame) -> DataFrame:
    """One row per call id (copies are identical, any one is kept)."""
    return calls.dropDuplicates(["call_id"])


def calls_of_kind(calls: DataFrame, *kinds: str) -> DataFrame:
    """Calls of the given kinds, one row per call id. The kind filter reaches the scan."""
    return distinct_calls(calls.where(F.col("kind").isin(list(kinds))))
