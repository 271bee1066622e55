"""Tests for table storage, catalog registration and scratch directories."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from siltline.session import configure_session, run_concurrently, settings
from siltline.storage.catalog import register, register_view
from siltline.storage.scratch import materialize, scratch_area, scratch_folder
from siltline.storage.table import Table
from tests.support import assert_rows_equal


@pytest.fixture
def table(lake) -> Table:
    return lake.table("raw", "shop", "t")


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_reads_are_snapshot_isolated(spark, lake, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert (ids(snapshot_df), ids(lake.table("raw", "shop", "t").read())) == (
        [0, 1],
        [10, 11],
    )


def test_failed_write_leaves_table_unchanged(spark, lake, table):
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('disk on fire'), id) AS id"
            )
        )
    assert ids(lake.table("raw", "shop", "t").read()) == [0, 1]


def test_conflicting_write_is_rejected(spark, lake, table):
    stale_writer = lake.table("raw", "shop", "t")
    table.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.replace(spark.range(5))


def test_register_syncs_catalog_with_table_changes(spark, table):
    changes = [
        lambda: table.ensure_columns(spark.range(0).schema),
        lambda: table.replace(spark.range(4), "id % 2"),
        lambda: table.replace(spark.range(10, 13), "id % 3 + 1"),
        lambda: table.append(spark.range(1).selectExpr("id", "'x' AS `odd name`")),
        lambda: table.replace(spark.range(20, 22)),
        lambda: table.replace(spark.range(30, 31)),
    ]
    for apply_change in changes:
        apply_change()
        register(table)
        assert_rows_equal(
            spark.table(table.name).drop("_partition"), table.read().collect()
        )
    register_view(table, "SELECT 7 AS id")
    assert ids(spark.table(table.name)) == [7]
    register(table)
    assert ids(spark.table(table.name)) == [30]


def test_register_rejects_table_name_conflict(spark, table, tmp_path):
    conflicting_table = Table(spark, table.name, str(tmp_path / "elsewhere"))
    table.replace(spark.range(1))
    conflicting_table.replace(spark.range(2))
    register(table)
    with pytest.raises(ValueError, match="is taken"):
        register(conflicting_table)


def test_adopts_unpartitioned_directory_in_place(spark, table, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "old"))
    table.adopt(str(tmp_path / "old"))
    register(table)
    assert (ids(spark.table(table.name)), table.written_folders()) == ([0, 1, 2], [])


def test_adopts_partitioned_directory_with_partition_column(spark, table, tmp_path):
    spark.range(3).selectExpr("id", "int(id % 2) AS half").write.partitionBy(
        "half"
    ).parquet(str(tmp_path / "old"))
    table.adopt(str(tmp_path / "old"))
    assert_rows_equal(table.read(), [(0, 0), (1, 1), (2, 0)])


def test_scratch_area_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(1), "outside")
    with scratch_area(spark):
        scoped_path = Path(
            urlparse(materialize(spark.range(1), "inside").inputFiles()[0]).path
        )
        assert (
            scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scoped_path.exists()
        )
    assert not scoped_path.exists()
    assert ids(unscoped_df) == [0]


def stub_session_without_shared_folder(master: str) -> SimpleNamespace:
    """Return a stub session without spark.checkpoint.dir, which cannot be unset in a running session."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_local_session_falls_back_to_temp_scratch_dir():
    session = stub_session_without_shared_folder("local[2]")
    first, second = (
        Path(urlparse(scratch_folder(session, "work")).path) for _ in range(2)
    )
    assert first != second and first.parent == second.parent and first.parent.is_dir()


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(stub_session_without_shared_folder("yarn"), "work")


def test_configure_session_preserves_user_settings(spark):
    with settings(spark, {"spark.sql.codegen.hugeMethodLimit": 1234}):
        assert (
            configure_session(spark).conf.get("spark.sql.codegen.hugeMethodLimit")
            == "1234"
        )


def test_run_concurrently_completes_other_steps_when_one_fails(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, lambda: completed.append(True)])
    assert completed
