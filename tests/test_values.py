"""Tests for string casting, type inference, strict JSON parsing and JSON field extraction."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from siltline.config import Flatten, JsonField, SqlField
from siltline.functions.json_values import (
    is_non_empty,
    is_non_empty_text,
    json_type,
    parse_json,
)
from siltline.functions.typed_text import from_text
from siltline.operators.flatten import flatten, path_inventory
from siltline.operators.inference import inferred_type_expr, compute_type_stats
from siltline.sources.tables import create_small_df
from tests.support import assert_rows_equal, physical_plan

CONVERSIONS = {
    "boolean": {"TRUE": True, "fAlse": False, "1": None, "yes": None, "true\n": None},
    "bigint": {
        "-007": -7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "+1": None,
        " 1": None,
        "1.0": None,
        "\u0663": None,
    },
    "decimal(4,1)": {
        "1.25": Decimal("1.3"),
        "-1.25": Decimal("-1.3"),
        "999.95": None,
        "1e1": None,
        ".5": None,
    },
    "double": {
        "1e-3": 0.001,
        "-2": -2.0,
        "NaN": None,
        "Infinity": None,
        "1d": None,
        "0x1p3": None,
    },
    "date": {
        "2024-02-29": date(2024, 2, 29),
        "2025-02-29": None,
        "2025": None,
        "2025-1-1": None,
        "0000-01-01": None,
    },
    "timestamp_ntz": {
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-03-08 24:00:00": None,
        "2026-03-08 23:59:60": None,
        "2026-03-08T02:30:00": None,
        "2026-03-08": None,
    },
    "array<int>": {"[1, 2]": [1, 2], "[1": None},
}


def create_text_df(spark, values):
    return create_small_df(spark, [(value,) for value in values], "doc string")


@pytest.mark.parametrize("data_type", CONVERSIONS)
def test_from_text_requires_strict_format(spark, data_type):
    cases = CONVERSIONS[data_type]
    assert (
        dict(
            create_text_df(spark, cases)
            .selectExpr("doc", from_text("doc", data_type))
            .collect()
        )
        == cases
    )


def test_infers_first_type_matching_all_values(spark):
    samples = [
        ("boolean", ["true", "FALSE"]),
        ("bigint", ["1", "-02"]),
        ("decimal(38,0)", ["1", "9" * 25]),
        ("decimal(38,3)", ["1.5", "2.500", "3"]),
        ("double", ["1.5", "1e3"]),
        ("double", ["9" * 30, "0." + "1" * 9]),
        ("date", ["2026-01-01"]),
        ("timestamp_ntz", ["2026-01-01 00:00:00"]),
        ("string", ["2026-01-01", "2026-01-01 00:00:00"]),
        ("string", ["1", "true"]),
    ]
    rows = [
        (sample_id, value)
        for sample_id, (_, values) in enumerate(samples)
        for value in values
    ]
    stats_df = compute_type_stats(
        create_small_df(spark, rows, "sample int, value string"), ["sample"]
    )
    assert_rows_equal(
        stats_df.selectExpr("sample", inferred_type_expr()),
        enumerate(data_type for data_type, _ in samples),
    )


def test_parse_json_requires_single_well_formed_value(spark):
    valid = {
        ' {"a": "}"} ': "object",
        "{}": "object",
        "[ ]": "array",
        "[[]]": "array",
        "null": "null",
    }
    valid |= {'"]"': "string", "-1e3": "number", "true": "boolean"}
    # Synthetic test data: intentionally malformed JSON.
    invalid = [
        "",
        " ",
        "{} {}",
        '{"a": 1}}',
        "1 2",
        "1,2",
        "[1]]",
        "1]",
        "[1,]",
        "{'a': 1}",
        "NaN",
        "01",
    ]
    invalid += ['{"a": 1, "a": 1}', '[{"b": {"a": 1, "a": 2}}]', '"tab\t"']
    parsed_expr = parse_json("doc")
    df = create_text_df(spark, [*valid, *invalid]).selectExpr(
        "doc",
        json_type(parsed_expr),
        is_non_empty(parsed_expr),
        is_non_empty_text("doc"),
    )
    non_empty = {' {"a": "}"} ', "[[]]"}
    assert_rows_equal(
        df,
        [
            (text, valid.get(text), text in non_empty, text in non_empty)
            for text in [*valid, *invalid]
        ],
    )


def test_casts_numeric_json_fields(spark):
    cases = {
        "2.5": (3, 2.5),
        '"-2.5"': (-3, -2.5),
        "1e2": (100, 100.0),
        '"1e-9999999"': (0, 0.0),
        "12345678901234567890123": (12345678901234567890123, 1.2345678901234568e22),
        "1e40": (None, 1e40),
    } | dict.fromkeys(
        ["1e999", '"1e999"', "true", '" 1"', '""', "null", "[1]"], (None, None)
    )
    fields = (JsonField("whole", "n", "number"), JsonField("real", "n", "float"))
    df = flatten(
        create_text_df(spark, [f'{{"n": {value}}}' for value in cases]),
        [Flatten("doc", fields)],
    )
    assert {
        doc[6:-1]: (int_value, float_value)
        for doc, int_value, float_value in df.collect()
    } == cases


@pytest.mark.parametrize(
    "stored_as", ["doc", parse_json("doc")], ids=["text", "variant"]
)
def test_extracts_fields_by_json_path(spark, stored_as):
    document = '{"a": "x", "A": "y", "a.b": 1, "o": {"p": [{"q": true}]}, "at": "2026-01-02T03:04:05"}'
    expected_by_field = {
        JsonField("lower", "a"): "x",
        JsonField("upper", "A"): "y",
        JsonField("dotted", "['a.b']", "int"): 1,
        JsonField("wrong_shape", "a.b"): None,
        JsonField("deep", "o.p[0].q", "boolean"): True,
        JsonField("compact", "o"): '{"p":[{"q":true}]}',
        JsonField("typed", "o.p", "array<struct<q:boolean>>"): [(True,)],
        JsonField("moment", "at", "timestamp_ntz"): datetime(2026, 1, 2, 3, 4, 5),
    }
    df = flatten(
        create_text_df(spark, [document]).selectExpr(f"{stored_as} AS doc"),
        [Flatten("DOC", tuple(expected_by_field))],
    )
    assert list(df.drop("doc").first()) == list(expected_by_field.values())


def test_drops_rows_without_entries_unless_keep_empty(spark):
    df = create_text_df(spark, ['{"k": 1}', "[0]", "{}", "[]", "3", "{", None])
    fields = (JsonField("k", "k", "int"),)
    assert_rows_equal(
        flatten(df, [Flatten("doc", fields)]), [('{"k": 1}', 1), ("[0]", None)]
    )
    assert flatten(df, [Flatten("doc", fields, keep_empty=True)]).count() == 7


def test_explodes_entries_only_when_referenced_by_field(spark):
    df = create_text_df(spark, ['[{"v": 1}, {"v": 2}]', '{"k": {"v": 3}}', "[]"])
    fields = (
        SqlField("i", "doc_flat.index"),
        SqlField("k", "doc_flat.key"),
        JsonField("v", "v", "int", "doc_flat.value"),
    )

    def entries(**options):
        return flatten(df, [Flatten("doc", fields, **options)]).drop("doc")

    assert_rows_equal(entries(), [(0, None, 1), (1, None, 2), (None, "k", 3)])
    assert_rows_equal(entries(mode="array"), [(0, None, 1), (1, None, 2)])
    assert_rows_equal(
        entries(mode="object", keep_empty=True),
        [(None, "k", 3), (None, None, None), (None, None, None)],
    )


def test_parses_json_once_regardless_of_field_count(spark):
    df = spark.range(3).selectExpr("to_json(struct(id)) AS doc")

    def count_parse_calls(field_count: int) -> int:
        fields = tuple(
            JsonField(f"f{index}", f"k{index}") for index in range(field_count)
        )
        return physical_plan(
            flatten(df, [Flatten("doc", fields)]).filter("f0 IS NULL")
        ).count("parseJson")

    assert count_parse_calls(8) == count_parse_calls(1) == 1


def test_path_inventory_lists_deeply_nested_paths(spark):
    paths_df = path_inventory(
        create_text_df(
            spark, ["[" * 300 + "1" + "]" * 300, '{"a.b": 1, "a": {"b": 2}}', "[1"]
        ),
        ["doc"],
    )
    numeric_paths_df = paths_df.filter("value_kind = 'number'").select(
        "json_path", "depth", "occurrences", "row_count"
    )
    assert_rows_equal(
        numeric_paths_df, [("$" + "[]" * 300, 300, 1, 1), ("$.a.b", 1, 2, 1)]
    )
    assert "Python" not in physical_plan(paths_df) and "Arrow" not in physical_plan(
        paths_df
    )


def test_path_inventory_raises_when_valid_json_exceeds_max_depth(spark):
    # Synthetic test data: intentionally malformed or excessively nested JSON.
    assert (
        path_inventory(
            create_text_df(spark, ["[" * 2000, '["' + "[" * 2000, "[1] x"]), ["doc"]
        ).count()
        == 0
    )
    with pytest.raises(Exception, match="nested more than 999 deep"):
        path_inventory(
            create_text_df(spark, ["[" * 1000 + "]" * 1000]), ["doc"]
        ).collect()
