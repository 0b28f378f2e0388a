"""Typed scans of the stored tables.

Every table is read with its declared schema, so nothing is inferred and the
Parquet reader can prune columns and push filters down to the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gatehouse.schema import DERIVED_TABLES, PARTITIONS, SERVICE_TABLES, TABLES

# How notifications are stored. An event's texts repeat for each of its recipients: with room
# for them in a file's dictionary they are stored once, and not once for each recipient.
NOTIFICATION_FILES = {"compression": "zstd", "parquet.dictionary.page.size": str(16 * 1024 * 1024)}


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` under ``location`` (one Parquet dataset per table)."""
    return f"{location.rstrip('/')}/{name}.parquet"


def schema_of(name: str) -> T.StructType:
    """The declared schema of a stored or derived table."""
    return (TABLES | SERVICE_TABLES | DERIVED_TABLES)[name]


def _comparable(dt: T.DataType) -> str:
    # Stored timestamps may carry either timestamp flavour; both mean a UTC instant.
    return dt.simpleString().replace("timestamp_ntz", "timestamp")


def verify_schema(spark: SparkSession, location: str, name: str) -> None:
    """Fail unless the stored columns and types equal the declared schema.

    Only the file footers are read.
    """
    stored = spark.read.parquet(table_path(location, name)).schema
    declared = schema_of(name)
    partitions = {c for c, _ in PARTITIONS.get(name, [])}
    got = [(f.name, _comparable(f.dataType)) for f in stored.fields if f.name not in partitions]
    want = [(f.name, _comparable(f.dataType)) for f in declared.fields]
    if sorted(got) != sorted(want):
        raise ValueError(f"table {name}: stored schema {got} differs from declared {want}")


def _partitioned_by(spark: SparkSession, path: str, columns: list[str]) -> bool:
    """Whether the dataset at ``path`` is a folder split by the first of ``columns``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not columns or not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        return False
    return any(st.getPath().getName().startswith(f"{columns[0]}=")
               for st in fs.listStatus(hpath))


def load_table(spark: SparkSession, location: str, name: str, strict: bool = False) -> DataFrame:
    """Read table ``name`` under its declared schema.

    A table laid out in folder partitions (gate logs by check-in day) keeps its
    partition column, so filters on it prune whole folders. With ``strict`` the
    stored schema is checked first and a mismatch fails the load.
    """
    if strict:
        verify_schema(spark, location, name)
    path = table_path(location, name)
    schema = schema_of(name)
    parts = PARTITIONS.get(name, [])
    if _partitioned_by(spark, path, [c for c, _ in parts]):
        schema = T.StructType(schema.fields + [T.StructField(c, t, True) for c, t in parts])
    return spark.read.schema(schema).parquet(path)


def load_tables(spark: SparkSession, location: str, names: list[str]) -> dict[str, DataFrame]:
    """Several tables under their declared schemas."""
    return {n: load_table(spark, location, n) for n in names}
