"""Shared pieces of the jobs: table access under a UTC session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.plans.runtime import size_shuffles, use_utc
from gatehouse.sources.tables import load_table


class Tables:
    """Lazy typed access to the tables stored under one location."""

    def __init__(self, spark: SparkSession, location: str):
        use_utc(spark)
        size_shuffles(spark, location)
        self.spark = spark
        self.location = location

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load_table(self.spark, self.location, name)
