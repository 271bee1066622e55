"""Test configuration parsing and validation."""

from __future__ import annotations

import pytest
import yaml

from siltline import ConfigError, load_config, parse_config
from siltline.config import JsonField, SqlField, Staging, spark_type
from siltline.functions.csv_fields import CsvDialect


def entry(**overrides) -> dict:
    return {
        "namespace": "Orders",
        "schema": "Shop",
        "bucket_path": "Shop/orders/",
        "staging": {"primary_keys": "id"},
    } | overrides


def parse_dataset(**overrides):
    return parse_config({"pipelines": [entry(**overrides)]})[0]


def test_applies_defaults():
    dataset = parse_dataset()
    assert (dataset.name, dataset.prefix, dataset.endings) == (
        "orders",
        "Shop/orders/",
        (".csv",),
    )
    assert (dataset.sample_files, dataset.infer_types, dataset.subsets) == (5, True, ())
    assert dataset.order == ["`ingested_timestamp`", "`file_name`", "`file_row_number`"]


@pytest.mark.parametrize(
    "written, expected",
    [
        (
            "DOC:id::NUMBER AS PURCHASE_ID",
            JsonField("PURCHASE_ID", "id", "NUMBER", "DOC"),
        ),
        (
            "doc:a.b[0]::number(10, 2) as price",
            JsonField("price", "a.b[0]", "number(10, 2)", "doc"),
        ),
        ("doc[0].sku::string AS sku", JsonField("sku", "[0].sku", "string", "doc")),
        (
            'doc:a:b."c:d.e"::string AS deep',
            JsonField("deep", "a.b['c:d.e']", "string", "doc"),
        ),
        (
            "doc:a::int + doc:b::int AS total",
            SqlField("total", "doc:a::int + doc:b::int"),
        ),
        ("CAST(x AS int) + 1 AS y", SqlField("y", "CAST(x AS int) + 1")),
        ({"path": "device"}, JsonField("device", "device")),
        ({"alias": "n", "expression": "length(name)"}, SqlField("n", "length(name)")),
    ],
)
def test_parses_field_syntax_variants(written, expected):
    dataset = parse_dataset(
        staging={
            "primary_keys": ["id"],
            "flatten_columns": [{"column": "doc", "fields": [written]}],
        }
    )
    assert dataset.staging.flatten[0].fields == (expected,)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("NUMBER", "decimal(38,0)"),
        ("Number(12, 1)", "decimal(12,1)"),
        ("FLOAT", "double"),
        ("VARCHAR(20)", "string"),
        ("TIMESTAMP_LTZ", "timestamp"),
        ("TIMESTAMP_TZ", "timestamp"),
        ("TIMESTAMP_NTZ(9)", "timestamp_ntz"),
        ("STRING(20)", "string"),
        ("INTEGER", "decimal(38,0)"),
        ("NUMERIC(5)", "decimal(5,0)"),
        ("Double Precision", "double"),
        ("map<string, decimal(10, 2)>", "map<string, decimal(10, 2)>"),
        ("ARRAY<struct<Sku:string>>", "array<struct<Sku:string>>"),
    ],
)
def test_maps_type_names_to_spark_types(name, expected):
    assert spark_type(name) == expected


def test_parses_dialect_and_subset_options():
    dataset = parse_dataset(
        csv={"delimiter": ";", "null_tokens": ["-"]},
        subsets=[{"name": "A", "secure": True}, {"name": "b"}],
    )
    assert dataset.dialect == CsvDialect(delimiter=";", null_tokens=("-",))
    assert [(subset.name, subset.view) for subset in dataset.subsets] == [
        ("a", True),
        ("b", False),
    ]


@pytest.mark.parametrize(
    "changes, complaint",
    [
        ({"staging": {}}, "primary_keys"),
        ({"namespace": "a-b"}, "cannot name a table"),
        ({"subsets": [{"name": "a"}, {"name": "A"}]}, "more than once"),
        ({"subsets": [{"filters": []}]}, "'name' is required"),
        ({"column_overrides": {"a": "numbr"}}, "unknown type 'numbr'"),
        ({"column_overrides": {"a": "array<numbr>"}}, "unknown type"),
        ({"column_overrides": {"a": "NUMBER(39)"}}, "1 to 38 digits"),
        (
            {
                "staging": {
                    "primary_keys": "id",
                    "flatten_columns": [{"column": "c", "fields": "c:a::txt AS a"}],
                }
            },
            "txt",
        ),
        ({"source_format": "xml"}, "csv or parquet"),
        ({"csv": {"delimiter": "||"}}, "one character"),
        (
            {
                "staging": {
                    "primary_keys": "id",
                    "flatten_columns": [{"column": "c", "fields": ["c:a"]}],
                }
            },
            "AS <name>",
        ),
        ({"staging": {"primary_keys": "id", "sort_keys": ["a"]}}, "sort_keys"),
        ({"subsets": [{"name": "a", "filter": "false"}]}, "filter"),
    ],
)
def test_rejects_invalid_entries(changes, complaint):
    with pytest.raises(ConfigError, match=complaint):
        parse_dataset(**changes)


def test_rejects_empty_primary_keys():
    with pytest.raises(ConfigError):
        Staging(primary_keys=())


def test_loads_all_config_files_in_directory(tmp_path):
    with pytest.raises(ConfigError, match="no datasets"):
        load_config(tmp_path)
    for name in "ab":
        (tmp_path / f"{name}.yaml").write_text(
            yaml.safe_dump({"pipelines": [entry(namespace=name)]})
        )
    assert [dataset.name for dataset in load_config(tmp_path)] == ["a", "b"]
    with pytest.raises(ConfigError, match="more than once"):
        load_config(tmp_path, tmp_path / "a.yaml")
