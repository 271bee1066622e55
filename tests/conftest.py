"""Shared fixtures: the Spark session, test datasets, and a fresh bucket and lake for each test."""

from __future__ import annotations

import os
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from siltline import Bucket, Lake
from siltline.session import configure_session
from tests.odd_tables import write_edge_case_tables
from tests.support import FileUploader, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone far from UTC with daylight saving, to expose time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(base_dir / "scratch"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return configure_session(session)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the test tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "the lake"), f"test_{uuid4().hex[:8]}_")


@pytest.fixture
def upload(tmp_path) -> FileUploader:
    return FileUploader(tmp_path / "the bucket")


@pytest.fixture
def bucket(spark, upload) -> Bucket:
    return Bucket(spark, str(upload.root))
