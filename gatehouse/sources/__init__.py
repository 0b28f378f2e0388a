"""Readers for the stored estate tables, the call log and the change feed."""

from gatehouse.sources.tables import load_table, load_tables, table_path, verify_schema
from gatehouse.sources.calls import calls_of_kind, distinct_calls

__all__ = [
    "load_table", "load_tables", "table_path", "verify_schema", "calls_of_kind",
    "distinct_calls",
]
