"""Runnable jobs: each takes ``(spark, location)`` and returns its result DataFrame."""
