"""Test the CLI end to end, from initial load to repair."""

from __future__ import annotations

from uuid import uuid4

import pytest
import yaml

from siltline.cli import main


@pytest.fixture
def dataset() -> dict:
    return {
        "namespace": "items",
        "schema": f"shop_{uuid4().hex[:8]}",
        "bucket_path": "items",
        "column_overrides": {"id": "bigint"},
        "staging": {"primary_keys": ["id"]},
    }


def options(tmp_path, *datasets: dict) -> list[str]:
    (tmp_path / "shop.yaml").write_text(yaml.safe_dump({"pipelines": list(datasets)}))
    return ["--config", str(tmp_path / "shop.yaml"), "--lake", str(tmp_path / "lake")]


def test_load_and_maintenance_commands_end_to_end(
    spark, upload, tmp_path, capsys, dataset
):
    lake_args = options(tmp_path, dataset)
    bucket_args = ["--bucket", str(upload.root)]
    upload("items/1.csv", "id", "1", "#2")
    upload("items/2.csv", "id", "3")
    main(["status", *lake_args, *bucket_args])
    assert "waiting" in capsys.readouterr().out
    main(["refresh", *lake_args, *bucket_args])
    main(
        ["repair", *lake_args, "--dataset", "items", "--fix", "id", "substr(value, 2)"]
    )
    main(
        [
            "retract",
            *lake_args,
            "--dataset",
            "items",
            "--where",
            "file_name = 'items/2.csv'",
        ]
    )
    main(["compact", *lake_args])
    main(["status", *lake_args, *bucket_args])
    assert "finished" in capsys.readouterr().out
    main(["unused", *lake_args])
    assert "/data-" in capsys.readouterr().out
    main(
        [
            "sql",
            *lake_args,
            f"SELECT id FROM staging_{dataset['schema']}.items",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert sorted(
        row.id for row in spark.read.parquet(str(tmp_path / "out")).collect()
    ) == [1, 2]


def test_invalid_dataset_config_aborts_run_before_any_write(
    upload, tmp_path, capsys, dataset
):
    upload("items/1.csv", "id", "1")
    dataset_without_keys = dataset | {"namespace": "keyless", "staging": {}}
    with pytest.raises(SystemExit):
        main(
            [
                "refresh",
                *options(tmp_path, dataset, dataset_without_keys),
                "--bucket",
                str(upload.root),
            ]
        )
    assert "keyless: primary_keys" in capsys.readouterr().err
    assert not (tmp_path / "lake").exists()


def test_lists_and_runs_built_in_jobs(spark, small_data, capsys):
    main(["jobs"])
    assert "load_status: " in capsys.readouterr().out
    main(["job", "load_status", "--data", small_data])
    assert "user_events" in capsys.readouterr().out
