"""End-to-end refresh tests, from file ingestion to curated subsets. All user and order data is synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
import yaml

from siltline import Dataset, Lake, Layers, parse_config, refresh
from siltline.config import JsonField, Staging, Subset
from siltline.layers.staging import StagingLayer, staged_rows
from siltline.plans import upkeep
from siltline.plans.status import summarize_bucket_progress, get_load_history
from siltline.session import settings
from siltline.storage.table import Table
from tests.support import assert_rows_equal

VISITS_YAML = """
global:
  bucket_name: landing
  databases: {raw: BRONZE, staging: SILVER}
  system_columns:
    - {name: __LOADED, type: TIMESTAMP_LTZ, expression: METADATA$START_SCAN_TIME}
    - {name: __FILE, type: STRING, expression: METADATA$FILENAME}
    - {name: __ROW, type: NUMBER, expression: METADATA$FILE_ROW_NUMBER}
    - {name: __FOLDER, type: STRING, expression: "split_part(file_name, '/', 2)"}
pipelines:
  - namespace: VISITS
    schema: SHOP
    bucket_path: visits
    column_overrides: {details: VARIANT, not_there: NUMBER}
    staging:
      primary_keys: [ID, KIND, AT]
      exclude_columns: [details]
      flatten_columns:
        - column: DETAILS
          fields: ["DETAILS:total::FLOAT AS TOTAL", "DETAILS:order.no::NUMBER AS PURCHASE_ID"]
    subsets:
      - {name: NORTHERN_JOINS, filters: ["REGION = 'north' OR REGION = 'far  north'", "KIND = 'join'"], secure: true}
      - {name: ORDERS, filters: ["KIND = 'order'"], secure: false}
"""
(VISITS,) = parse_config(yaml.safe_load(VISITS_YAML))
HEADER = "id,region,kind,at,details"
FIRST_VISITS = [
    r'1,north,join,2026-01-01 08:00:00,"{\"via\": \"ad\"}"',
    r'2,north,order,2026-01-02 09:00:00,"{\"total\": 12.5, \"order\": {\"no\": 70}}"',
    r',far  north,join,2026-01-03 10:00:00,"{\"via\": \"friend\"}"',
    r"3,south,order,2026-01-04 11:00:00,{}",
]

ITEMS = Dataset(
    "items",
    "shop",
    "items",
    Staging(("id",), ("version DESC",), partition_by="id % 2"),
    subsets=(Subset("recent", ("version > 1",), incremental=True),),
)


def run(lake, bucket, dataset=ITEMS, **options) -> Layers:
    return refresh(lake, bucket, [dataset], **options)[0]


def sizes(layers: Layers) -> dict[str, int]:
    return dict(layers.sizes().select("table_name", "row_count").collect())


def test_incremental_loads_and_idempotent_rerun(spark, lake, bucket, upload):
    upload("visits/jan/v.csv", HEADER, *FIRST_VISITS)
    layers = run(lake, bucket, VISITS, clock=datetime(2026, 3, 8, 2, 30))
    assert sizes(layers) == {"raw": 4, "staging": 3, "northern_joins": 2, "orders": 1}
    assert layers.raw.table.schema.simpleString() == (
        "struct<ID:bigint,REGION:string,KIND:string,AT:timestamp_ntz,DETAILS:variant,"
        "__LOADED:timestamp,__FILE:string,__ROW:decimal(38,0),__FOLDER:string>"
    )
    assert (
        layers.raw.table.read()
        .filter("__LOADED = TIMESTAMP '2026-03-08 02:30:00Z'")
        .count()
        == 4
    )

    correction = r'2,north,order,2026-01-02 09:00:00,"{\"total\": 99}"'
    upload(
        "visits/feb/v.csv",
        HEADER,
        correction,
        FIRST_VISITS[2],
        r'3,south,order,2026-01-04 11:00:00,"{\"total\": 1}"',
    )
    assert sizes(run(lake, bucket, VISITS)) == {
        "raw": 7,
        "staging": 4,
        "northern_joins": 2,
        "orders": 2,
    }

    upload(
        "visits/mar/v.csv",
        "App,Details,At,Kind,Region,Id",
        "ios,[1],2026-03-01 00:00:00,join,north,4",
    )
    layers = run(lake, bucket, VISITS)
    assert layers.staging.table.schema.names[-3:] == ["TOTAL", "PURCHASE_ID", "APP"]
    curated_db = f"{lake.prefix}curated_shop"
    assert_rows_equal(
        spark.sql(f"SELECT id, app FROM {curated_db}.northern_joins"),
        [(1, None), (None, None), (4, "ios")],
    )
    orders_df = spark.sql(
        f"SELECT id, total, purchase_id, __folder FROM {curated_db}.orders"
    )
    assert_rows_equal(orders_df, [(2, 12.5, Decimal(70), "jan"), (3, 1.0, None, "feb")])

    upload("visits/jan/v.csv", HEADER, *FIRST_VISITS, *FIRST_VISITS)
    rerun_layers = run(lake, bucket, VISITS)
    assert (rerun_layers.raw.table.current, rerun_layers.staging.table.current) == (
        layers.raw.table.current,
        layers.staging.table.current,
    )
    assert sizes(rerun_layers) == {
        "raw": 8,
        "staging": 5,
        "northern_joins": 3,
        "orders": 2,
    }

    keep_latest_dataset = VISITS.with_staging(sort_key=("__LOADED DESC",)).with_fields(
        "details", JsonField("via", "via")
    )
    staged_df = run(lake, bucket, keep_latest_dataset).staging.table.read()
    assert_rows_equal(
        staged_df.filter("id < 3").select("id", "total", "via"),
        [(1, None, "ad"), (2, 99.0, None)],
    )


def test_infers_types_from_sample_and_quarantines_mismatches(lake, bucket, upload):
    upload("items/0.csv", " ")
    upload("items/1.csv", "id,version,empty", "1,1,", "2,1,NULL")
    upload("items/2.csv", "id,version", "3,1")
    upload(
        "items/3.csv",
        "id,version,price,file_name",
        "4,1,1.50,mine",
        "five,1.5,2,",
        "6,1,3",
    )
    layers = run(lake, bucket, replace(ITEMS, sample_files=2))
    dtypes = layers.raw.table.read().dtypes
    assert dtypes[:3] == [("ID", "bigint"), ("VERSION", "bigint"), ("EMPTY", "string")]
    assert dtypes[-2:] == [("PRICE", "decimal(38,2)"), ("FILE_NAME__SOURCE", "string")]
    loaded_df = layers.raw.table.read().filter("file_name = 'items/3.csv'")
    assert_rows_equal(
        loaded_df.select("file_row_number", "file_name__source"),
        [(1, "mine"), (3, None)],
    )
    rejected_row = (
        layers.raw.quarantine.read().select("file_row_number", "_rejection.*").first()
    )
    assert (
        rejected_row[:3] == (2, "ID,VERSION", "five")
        and rejected_row.fields["PRICE"] == "2"
    )


def test_raw_table_creation_reads_only_sample_files(lake, bucket, upload):
    upload("items/1.csv", " ")
    upload("items/2.csv", "id", "1")
    (upload.root / "items/3.csv.gz").write_bytes(
        b"made up for the test: not gzip, so reading it would fail"
    )
    raw = Layers(lake, replace(ITEMS, sample_files=1, file_endings=(".csv", ".gz"))).raw
    assert [(column.name, column.type) for column in raw.create(bucket)] == [
        ("ID", "bigint")
    ]
    assert raw.create(bucket) == [] and raw.table.read().count() == 0
    assert all(column.nullable for column in raw.table.schema)


def test_backlog_is_loaded_in_bounded_batches(lake, bucket, upload):
    for i in range(4):
        upload(f"items/{i}.csv", "id,version", f"{i},1")
    upload("items/4.csv", "id,version")
    raw = Layers(lake, replace(ITEMS, files_per_load=2)).raw
    assert summarize_bucket_progress(raw, bucket).first()[1:5] == ("waiting", 0, 0, 5)
    assert len(raw.load(bucket)) == 3 and raw.load(bucket) == []
    assert summarize_bucket_progress(raw, bucket).first()[1:7] == (
        "finished",
        5,
        0,
        0,
        None,
        "items/4.csv",
    )
    assert_rows_equal(
        get_load_history(raw).select("load_number", "files", "rows_loaded"),
        [(1, 2, 2), (2, 2, 2), (3, 1, 0)],
    )


def test_deduplication_respects_load_order_despite_clock_skew(lake, bucket, upload):
    keep_earliest_dataset = ITEMS.with_staging(sort_key=())
    upload("items/b.csv", "id,version", "1,1")
    run(lake, bucket, keep_earliest_dataset, clock=datetime(2999, 1, 1))
    upload("items/a.csv", "id,version", "1,2")
    assert (
        run(lake, bucket, keep_earliest_dataset).staging.table.read().first().VERSION
        == 1
    )


@pytest.mark.parametrize("excluded, full_merges", [((), 0), (("VERSION",), 1)])
def test_full_merge_runs_only_when_sort_key_is_excluded(
    lake, bucket, upload, monkeypatch, excluded, full_merges
):
    dataset = replace(ITEMS, subsets=()).with_staging(exclude_columns=excluded)
    upload("items/1.csv", "id,version,v", "1,5,a", "2,5,b")
    run(lake, bucket, dataset)
    calls, original_merge = [], StagingLayer.merge
    monkeypatch.setattr(
        StagingLayer,
        "merge",
        lambda *args, **kwargs: calls.append(original_merge(*args, **kwargs)),
    )
    upload("items/2.csv", "id,version,v", "1,4,old", "2,6,new")
    assert_rows_equal(
        run(lake, bucket, dataset).staging.table.read().select("id", "v"),
        [(1, "a"), (2, "new")],
    )
    assert len(calls) == full_merges


def test_missing_expected_columns_default_to_null(lake, bucket, upload):
    subsets = (*ITEMS.subsets, Subset("unversioned", ("version IS NULL",), view=True))
    dataset = replace(ITEMS, expected_columns=("id", "version"), subsets=subsets)
    upload("items/1.csv", "v", "a", "b")
    assert sizes(run(lake, bucket, dataset)) == {
        "raw": 2,
        "staging": 1,
        "recent": 0,
        "unversioned": 1,
    }
    upload("items/2.csv", "v,id,version", "c,1,2", "d,,3")
    layers = run(lake, bucket, dataset)
    assert_rows_equal(
        layers.staging.table.read().select("id", "v"), [(1, "c"), (None, "d")]
    )
    assert sizes(layers) == {"raw": 4, "staging": 2, "recent": 2, "unversioned": 0}


@pytest.mark.parametrize("commits_before_stop", range(6))
def test_refresh_recovers_from_failure_at_any_commit(
    lake, bucket, upload, monkeypatch, commits_before_stop
):
    upload("items/1.csv", "id,version", "1,1", "2,1")
    run(lake, bucket)
    upload("items/2.csv", "id,version,colour", "2,2,red", "3,2,blue", "bad,2,")
    allowed_commits = iter(range(commits_before_stop))
    original_commit = Table.commit

    def commit_or_fail(*args, **kwargs):
        if next(allowed_commits, None) is None:
            raise InterruptedError
        original_commit(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "commit", commit_or_fail)
        run(lake, bucket)
    assert Layers(lake, ITEMS).staging.table.read().count() in (2, 3)
    upload("items/3.csv", "id,version", "4,1")
    layers = run(lake, bucket)
    assert sizes(layers) == {"raw": 5, "staging": 4, "recent": 2}
    assert (layers.raw.quarantine.read().count(), layers.raw.log.read().count()) == (
        1,
        3,
    )


def test_existing_tables_can_be_registered_under_new_prefix(
    spark, lake, bucket, upload
):
    upload("visits/jan/v.csv", HEADER, *FIRST_VISITS)
    run(lake, bucket, VISITS)
    prefix = f"{lake.prefix}again_"
    Layers(Lake(spark, lake.root, prefix), VISITS).register()
    names = (
        "bronze_shop.visits",
        "bronze_shop.visits_files",
        "silver_shop.visits",
        "curated_shop.northern_joins",
    )
    assert [spark.table(prefix + name).count() for name in names] == [4, 1, 3, 2]


def test_parquet_load_handles_schema_drift(spark, lake, bucket, upload):
    def write_parquet(name: str, query: str) -> None:
        spark.sql(query).coalesce(1).write.parquet(str(upload.root / "items" / name))

    dataset = replace(ITEMS, source_format="parquet", overrides={"tags": "variant"})
    write_parquet(
        "a", "SELECT 1L AS id, 1 AS version, ' NULL ' AS v, array('x') AS tags"
    )
    run(lake, bucket, dataset)
    write_parquet("b", "SELECT 2.0 AS VERSION, 2 AS ID, true AS extra")
    write_parquet("c", "SELECT * FROM VALUES ('x', 1), ('3', 1) AS t(id, version)")
    write_parquet(
        "d", "SELECT 1L AS id, 1 AS version, ' NULL ' AS v, array('x') AS tags"
    )
    raw = run(lake, bucket, dataset).raw
    first_row = (1, 1, " NULL ", '["x"]', None, 1)
    assert_rows_equal(
        raw.table.read().selectExpr(
            "id", "version", "v", "to_json(tags)", "extra", "file_row_number"
        ),
        [
            first_row,
            first_row,
            (2, 2, None, None, True, 1),
            (3, 1, None, None, None, 2),
        ],
    )
    assert raw.table.read().select("file_checksum").distinct().count() == 3
    assert_rows_equal(raw.quarantine.read().select("_rejection.bad_value"), [("x",)])


def test_repaired_records_move_from_quarantine_to_all_layers(
    lake, bucket, upload, monkeypatch
):
    upload("items/1.csv", "id,version", "1,1", "2,v2", "x,v3")
    dataset = replace(ITEMS, overrides={"id": "bigint", "version": "int"})
    failing_raw = run(lake, bucket, dataset).raw
    monkeypatch.setattr(failing_raw.quarantine, "commit", lambda *_, **__: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        failing_raw.repair({"version": "substr(value, 2)"})
    layers = Layers(lake, dataset)
    assert layers.raw.repair({"version": "substr(value, 2)"}).count() == 0
    layers.transform()
    assert sizes(layers) == {"raw": 2, "staging": 2, "recent": 1}
    assert_rows_equal(
        layers.raw.quarantine.read().select(
            "file_row_number", "_rejection.bad_columns"
        ),
        [(3, "ID")],
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_retraction_matches_full_rebuild(spark, lake, bucket, upload, broadcast_limit):
    upload("items/1.csv", "id,version", "2,1", "4,2")
    run(lake, bucket)
    upload("items/2.csv", "id,version", "2,9", "3,9")
    upload("items/3.csv", "id,version", "6,1")
    layers = run(lake, bucket)
    unaffected_folder = layers.raw.table.current.folders["load#0.000001"]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        upkeep.retract(layers, "file_name = 'items/2.csv'")
    layers = run(lake, bucket)
    assert unaffected_folder in layers.raw.table.current.folders.values()
    assert_rows_equal(
        layers.staging.table.read(),
        staged_rows(layers.raw.table.read(), ITEMS).collect(),
    )
    assert_rows_equal(
        layers.staging.table.read().select("id", "version"), [(2, 1), (4, 2), (6, 1)]
    )
    assert_rows_equal(layers.curated.read("recent").select("id"), [(4,)])


def test_compaction_drops_only_rows_loaded_twice_and_dereferences_old_folders(
    lake, bucket, upload
):
    upload("items/1.csv", "id,version", "1,2", "1,2", "x,2")
    layers = run(
        lake,
        bucket,
        replace(ITEMS, overrides={"id": "int"}),
        clock=datetime(2026, 5, 31),
    )
    raw_table = layers.raw.table
    raw_table.append(raw_table.read())
    old_folders = sorted(raw_table.current.folders.values())
    assert upkeep.find_unreferenced_folders(layers) == []
    upkeep.compact(layers.raw)
    assert (raw_table.read().count(), list(raw_table.current.folders)) == (
        2,
        ["2026-05"],
    )
    assert upkeep.find_unreferenced_folders(layers) == old_folders
    upload("items/2.csv", "id,version", "2,2")
    assert sizes(run(lake, bucket)) == {"raw": 3, "staging": 2, "recent": 2}


def test_parquet_struct_fields_match_by_name_and_timestamps_stay_in_utc(
    spark, lake, bucket, upload
):
    dataset = replace(ITEMS, source_format="parquet")
    projections = [
        "1 AS id, 1 AS version, struct('x' AS a, 'y' AS b) AS s, TIMESTAMP_NTZ '2026-03-08 02:30:00' AS t",
        "2 AS id, 1 AS version, struct('y' AS b, 'x' AS a) AS s, TIMESTAMP '2026-03-08 02:30:00Z' AS t",
    ]
    for i, columns in enumerate(projections):
        spark.sql(f"SELECT {columns}").write.parquet(str(upload.root / f"items/{i}"))
        staged_df = run(lake, bucket, dataset).staging.table.read()
    assert_rows_equal(
        staged_df.select("s.a", "s.b", "t"),
        [("x", "y", datetime(2026, 3, 8, 2, 30))] * 2,
    )


def test_quarantine_repair_does_not_restore_retracted_records(lake, bucket, upload):
    upload("items/1.csv", "id,version", "1,1", "2,bad")
    upload("items/2.csv", "id,version", "3,bad")
    layers = run(lake, bucket, replace(ITEMS, overrides={"version": "int"}))
    upkeep.retract(layers, "file_name = 'items/2.csv'")
    assert_rows_equal(layers.raw.repair({"version": "0"}).select("id"), [(2,)])


@pytest.fixture
def merged_files(monkeypatch) -> list[set[str]]:
    """Record the source file names of the RAW rows passed to each subsequent merge."""
    files_per_merge = []
    for method_name in ("merge", "merge_batch"):

        def spy(layer, df, original_merge=getattr(StagingLayer, method_name), **kwargs):
            files_per_merge.append(
                {row.file_name for row in df.select("file_name").collect()}
            )
            return original_merge(layer, df, **kwargs)

        monkeypatch.setattr(StagingLayer, method_name, spy)
    return files_per_merge


def test_adopted_table_merges_incrementally_and_keeps_rows_after_retraction(
    spark, lake, bucket, upload, tmp_path, merged_files
):
    values_sql = "VALUES (1L, 9L, 'one'), (2L, 9L, 'two'), (3L, 9L, 'three'), (NULL, 9L, 'a'), (NULL, 8L, 'b')"
    columns = (
        "ID, VERSION, 'expired.csv' AS file_name, 1L AS file_row_number, review_note"
    )
    spark.sql(
        f"SELECT {columns} FROM {values_sql} AS t(ID, VERSION, review_note)"
    ).write.parquet(str(tmp_path / "old"))
    Layers(lake, ITEMS).staging.adopt(str(tmp_path / "old"))
    upload("items/good.csv", "id,version", "1,1", ",1")
    run(lake, bucket)
    upload("items/bad.csv", "id,version", "1,2", "2,2", "4,2", ",2")
    layers = run(lake, bucket)

    def read_staging():
        return (
            Layers(lake, ITEMS)
            .staging.table.read()
            .select("id", "version", "review_note")
        )

    assert merged_files == [{"items/good.csv"}, {"items/bad.csv"}]
    assert_rows_equal(
        read_staging(),
        [
            (1, 2, "one"),
            (2, 2, "two"),
            (3, 9, "three"),
            (4, 2, None),
            (None, 2, "a"),
            (None, 2, "b"),
        ],
    )
    upkeep.retract(layers, "file_name = 'items/bad.csv'")
    assert_rows_equal(
        read_staging(),
        [(1, 1, "one"), (2, 9, "two"), (3, 9, "three"), (None, 1, "a"), (None, 1, "b")],
    )
    upload("items/later.csv", "id,version", "1,0", "2,0", "3,0")
    run(lake, bucket)
    assert_rows_equal(
        read_staging().filter("id > 0"), [(1, 1, "one"), (2, 0, "two"), (3, 0, "three")]
    )


def test_compaction_bounds_folder_count_without_reprocessing(
    lake, bucket, upload, monkeypatch, merged_files
):
    monkeypatch.setattr("siltline.storage.table.PARTS_PER_TIER", 2)
    for i in range(7):
        upload(f"items/{i}.csv", "id,version", f"{2 * i},2")
        layers = run(lake, bucket)
    tables = [
        layers.raw.table,
        layers.raw.log,
        layers.staging.table,
        *layers.curated.tables,
    ]
    assert all(len(table.current.folders) <= 5 for table in tables)
    upkeep.compact(layers.raw)
    upload("items/7.csv", "id,version", "0,3")
    assert sizes(run(lake, bucket)) == {"raw": 8, "staging": 7, "recent": 7}
    assert merged_files == [{f"items/{i}.csv"} for i in range(8)]
