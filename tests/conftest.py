"""Shared fixtures: a local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import os
import tempfile
import zipfile

import pytest
from pyspark.sql import SparkSession

TABLE_NAMES = [
    "estates", "profiles", "visitor_passes", "visitor_logs", "issues", "announcements",
    "estate_join_requests", "staff_invites", "household_members", "scheduled_visits",
    "row_changes", "api_calls",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def _package_archive(folder: str) -> str:
    """Zip the package so that Python workers can import it whatever their directory."""
    import gatehouse
    pkg = os.path.dirname(os.path.abspath(gatehouse.__file__))
    archive = os.path.join(folder, "gatehouse.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    return archive


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="gatehouse-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("gatehouse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.addPyFile(_package_archive(scratch))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="gatehouse-run-")
