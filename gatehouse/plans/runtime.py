"""Session settings the jobs rely on: UTC time and a shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """All business times are UTC instants; dates and formats are UTC days."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The folder for intermediate data that every executor reaches.

    It is named by ``spark.checkpoint.dir``; without that setting it lies in the
    session's warehouse folder, which executors share as well.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    for getter in (lambda: spark.conf.get(CHECKPOINT_CONF, None),
                   lambda: spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)):
        value = getter()
        if value:
            return value
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the configured shared folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet to a new folder under the shared checkpoint
    folder and read it back: the lineage is cut, every later use reads the same
    rows, and the files survive the loss of an executor."""
    spark = df.sparkSession
    path = scratch_location(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def scratch_location(spark: SparkSession, label: str) -> str:
    """A new folder name under the shared checkpoint folder for one run's outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/gatehouse-{label}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output: str | None, job: str) -> str:
    """Where a job writes: ``output``, or a new folder of its own for each run."""
    return output or scratch_location(spark, job)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


# Bytes of input per shuffle partition aimed for when sizing shuffles (adaptive
# execution merges small ones again).
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
_sized: set[tuple[int, str]] = set()


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under ``paths`` (missing paths count as empty)."""
    jvm = spark.sparkContext._jvm
    total = 0
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(hpath):
            total += int(fs.getContentSummary(hpath).getLength())
    return total


def size_shuffles(spark: SparkSession, location: str) -> int:
    """Raise ``spark.sql.shuffle.partitions`` to fit the estate tables under ``location``.

    About one shuffle partition per ``TARGET_PARTITION_BYTES`` of input, never
    fewer than the session already uses; adaptive execution coalesces the partitions a smaller shuffle does not need.
    Measured once per session and location.
    """
    current = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = (id(spark), location)
    if key in _sized:
        return current
    _sized.add(key)
    from gatehouse.schema import TABLES
    paths = [f"{location.rstrip('/')}/{name}.parquet" for name in TABLES]
    wanted = -(-input_bytes(spark, paths) // TARGET_PARTITION_BYTES)
    if wanted > current:
        spark.conf.set("spark.sql.shuffle.partitions", str(wanted))
        return wanted
    return current
