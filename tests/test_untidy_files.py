"""Test that no file is silently skipped, blocks others or loads differently by batch size. Corrupt data is synthetic."""

from __future__ import annotations

import bz2
import gzip
from dataclasses import replace
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from siltline import Bucket, Dataset, Lake, Layers, refresh
from siltline.config import Staging
from siltline.layers.raw import RawLayer
from siltline.plans.status import (
    summarize_bucket_progress,
    failed_files,
    get_load_history,
)
from siltline.session import run_concurrently
from siltline.sources.tables import create_small_df
from tests.support import assert_rows_equal

ITEMS_DATASET = Dataset(
    "items",
    "shop",
    "items",
    Staging(("id",), ("ingested_timestamp DESC",)),
    sample_files=2,
)
BATCH_LIMITS = [{}, {"files_per_load": 1}, {"files_per_load": 2}, {"bytes_per_load": 1}]


def put_bytes(upload, name: str, content: bytes) -> None:
    upload(name)
    (upload.root / name).write_bytes(content)


def put_parquet(upload, name: str, **columns: list) -> None:
    upload(name)
    pq.write_table(pa.table(columns), upload.root / name)


def get_progress(raw: RawLayer, bucket: Bucket) -> tuple:
    return tuple(
        summarize_bucket_progress(raw, bucket)
        .select("state", "loaded_files", "failed_files", "pending_files")
        .first()
    )


def assert_batch_size_invariant(
    spark, bucket: Bucket, dataset: Dataset
) -> tuple[dict, list, list]:
    """Assert that RAW column types, RAW rows and quarantined rows match across batch limits, and return them."""

    def load_with_limits(limits: dict) -> tuple:
        raw = RawLayer(Lake.scratch(spark), replace(dataset, **limits))
        raw.load(bucket)
        dfs = [
            table.read().drop("ingested_timestamp")
            for table in (raw.table, raw.quarantine)
        ]
        return dfs[0].dtypes, *(
            df.orderBy("file_name", "file_row_number").collect() for df in dfs
        )

    baseline, *batched_results = run_concurrently(
        spark,
        [lambda limits=limits: load_with_limits(limits) for limits in BATCH_LIMITS],
    )
    assert all(result == baseline for result in batched_results)
    return dict(baseline[0]), *baseline[1:]


def test_csv_schema_is_resolved_across_all_pending_files(spark, bucket, upload):
    put_bytes(upload, "items/0.csv", gzip.compress(b"id,code,ghost\n" * 50)[:30])
    upload("items/1.csv", "id,code", "1,007")
    upload("items/2.csv", "code,id,second", "AB1,2,x")
    upload("items/3.csv", "id,late", "3,1")
    upload("items/4.csv", "id,late", "4,1.5")
    upload("items/5.csv", "id,late", "5,beyond the sample")
    dtypes, rows, rejected_rows = assert_batch_size_invariant(
        spark, bucket, ITEMS_DATASET
    )
    assert (dtypes["CODE"], dtypes["LATE"], "GHOST" in dtypes) == (
        "string",
        "decimal(38,1)",
        False,
    )
    assert ([row.CODE for row in rows], len(rejected_rows)) == (
        ["007", "AB1", None, None],
        1,
    )


def test_parquet_schema_is_resolved_across_all_pending_files(spark, bucket, upload):
    put_parquet(upload, "items/1.parquet", id=[1], s=[{"a": 1}])
    put_parquet(upload, "items/2.parquet", id=[2], s=[{"b": 2}], late=[1.5])
    put_parquet(upload, "items/_3.parquet", id=[3], s=[{"c": 3}])
    put_parquet(upload, "items/_temporary/unfinished.parquet", id=[9])
    put_bytes(upload, "items/broken.parquet", b"PAR1 and no more")
    dtypes, rows, _ = assert_batch_size_invariant(
        spark, bucket, replace(ITEMS_DATASET, source_format="parquet")
    )
    assert dtypes["LATE"] == "double"
    assert [(row.S.a, row.S.b, row.S.c) for row in rows] == [
        (1, None, None),
        (None, 2, None),
        (None, None, 3),
    ]


def test_every_file_loads_or_is_logged_as_failed_until_replaced(lake, bucket, upload):
    text = b"id\n1\n"
    names = [
        "ok.csv",
        "_late.csv",
        "_backfill/x.csv",
        ".sync/.x.csv",
        "e_2026-09-01T10:00:00.csv",
    ]
    valid_files = dict.fromkeys(names, text)
    valid_files |= {
        "plain.csv.gz": text,
        "packed.csv": gzip.compress(text),
        "bz.csv": bz2.compress(text),
    }
    valid_files["two members.csv"] = gzip.compress(b"id\n") + gzip.compress(b"1\n")
    gzipped = gzip.compress(
        b"id,ghost\n" + b"".join(b"%d,x\n" % i for i in range(50_000))
    )
    corrupt_files = {
        "cut.csv": gzipped[: len(gzipped) // 2],
        "no end.csv.gz": gzipped[:-1],
        "no body.csv": gzipped[:10],
    }
    corrupt_files |= {"noise.csv.gz": b"\xff\xfe\x00\x01", "zeros.csv": bytes(40)}
    for name, content in {
        **valid_files,
        **corrupt_files,
        "empty.csv": b"",
        "packed empty.csv": gzip.compress(b""),
    }.items():
        put_bytes(upload, f"items/{name}", content)
    raw = RawLayer(lake, replace(ITEMS_DATASET, file_endings=(".csv", ".gz")))
    assert get_progress(raw, bucket) == ("waiting", 0, 0, 16) and not raw.log.exists

    raw.load(bucket)
    assert_rows_equal(raw.file_values(), [(1,)] * len(valid_files))
    assert {row.file_name for row in raw.table.read().collect()} == {
        f"items/{name}" for name in valid_files
    }
    assert {row.file_name for row in failed_files(raw).collect() if row.error} == {
        f"items/{name}" for name in corrupt_files
    }
    assert get_progress(raw, bucket) == ("incomplete", 11, 5, 0)
    assert raw.load(bucket) == [] and len(raw.load(bucket, retry=True)) == 1

    upload("items/cut.csv", "id", "2")
    upload("items/ok.csv", "id", "3")
    assert get_progress(raw, bucket) == ("waiting", 11, 4, 1)
    raw.load(bucket)
    assert_rows_equal(raw.file_values().filter("id > 1"), [(2,)])


def test_file_is_reloaded_only_when_content_changes(lake, bucket, upload, monkeypatch):
    monkeypatch.setattr("siltline.sources.bucket.HASHED_STRETCH", 5)
    layers = Layers(lake, replace(ITEMS_DATASET, reload_changed=True))
    original = b"id,v\n1,a\n2,b\n"
    corrected = b"id,v\n1,a\n2,c\n"
    for content in (
        original,
        gzip.compress(original),
        corrected,
        gzip.compress(original)[:15],
        corrected,
    ):
        put_bytes(upload, "items/x.csv", content)
        layers.refresh(bucket)
    log_rows = layers.raw.logged_files().orderBy("load_number").collect()
    assert [row.status for row in log_rows] == [
        "loaded",
        "unchanged",
        "loaded",
        "failed",
        "unchanged",
    ]
    assert_rows_equal(
        get_load_history(layers.raw).select("load_number", "rows_loaded"),
        [(1, 2), (3, 2)],
    )
    assert_rows_equal(
        layers.staging.table.read().select("id", "v"), [(1, "a"), (2, "c")]
    )


def test_record_with_text_after_closing_quote_is_permanently_quarantined(
    lake, bucket, upload
):
    malformed_line = '1,"He said ""hi"", ok",z'
    upload(
        "items/x.csv",
        "id,said,last",
        malformed_line,
        r'2, "He said \"hi\", ok" ,5" nail',
        '3,"open',
    )
    raw = RawLayer(lake, ITEMS_DATASET)
    raw.load(bucket)
    assert raw.repair({"said": "value"}).count() == 0
    assert_rows_equal(
        raw.file_values(), [(2, 'He said "hi", ok', '5" nail'), (3, "open", None)]
    )
    assert_rows_equal(
        raw.quarantine.read().select("_rejection.bad_columns", "_rejection.bad_value"),
        [("(record)", malformed_line)],
    )


def test_warehouse_types_accept_large_ids_and_enforce_string_length(
    lake, bucket, upload
):
    upload(
        "items/x.csv",
        "id,code,at",
        f"{'9' * 25},é😀x,2026-01-01 00:00:00+02:00",
        "2,four,",
    )
    raw = RawLayer(
        lake,
        replace(
            ITEMS_DATASET,
            overrides={"id": "INTEGER", "code": "STRING(3)", "at": "TIMESTAMP_TZ(9)"},
        ),
    )
    raw.load(bucket)
    loaded_df = raw.file_values().selectExpr(
        "id", "code", "at = TIMESTAMP '2025-12-31 22:00:00Z'"
    )
    assert_rows_equal(loaded_df, [(Decimal("9" * 25), "é😀x", True)])
    assert_rows_equal(raw.quarantine.read().select("_rejection.bad_value"), [("four",)])


@pytest.mark.parametrize("folders_per_task", [0, 3])
def test_large_directory_trees_are_listed_in_parallel(
    bucket, upload, monkeypatch, folders_per_task
):
    monkeypatch.setattr("siltline.sources.bucket.FOLDERS_PER_TASK", folders_per_task)
    names = [
        f"items/{year}/{month}.csv/x.csv" for year in range(3) for month in range(4)
    ]
    for name in names:
        upload(name, "id")
    assert (
        sorted(row.file_name for row in bucket.files("items/", [".csv"]).collect())
        == names
    )


def test_inventory_replaces_bucket_listing(spark, lake, upload):
    upload("items/listed.csv", "id", "1")
    upload("items/not yet.csv", "id", "2")
    inventory_df = create_small_df(
        spark,
        [("items/listed.csv",), ("items/gone.csv",), ("other/x.csv",)],
        "file_name string",
    )
    (layers,) = refresh(
        lake, Bucket(spark, str(upload.root), inventory=inventory_df), [ITEMS_DATASET]
    )
    log_df = layers.raw.logged_files().select("file_name", "status")
    assert_rows_equal(
        log_df, [("items/listed.csv", "loaded"), ("items/gone.csv", "failed")]
    )
