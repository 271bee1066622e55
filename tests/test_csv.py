"""Tests for CSV file listing and scanning, checked against a character-by-character reference parser."""

from __future__ import annotations

import gzip
import os
from datetime import UTC, datetime
from random import Random

import pyarrow as pa
import pytest

from siltline.functions.csv_fields import CsvDialect
from siltline.session import settings
from siltline.sources.archive import BucketArchive
from siltline.sources.csv_scan import read_csv
from siltline.sources.restore import CHUNK_COLUMNS, RestoredBucket
from siltline.tasks import write_file_pieces
from tests.support import (
    build_archive_rows,
    assert_rows_equal,
    physical_plan,
    write_tables,
)

TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 700,
    "spark.sql.files.openCostInBytes": 1,
}


def scan_all(bucket, dialect=CsvDialect()):
    return read_csv(bucket.first_files(bucket.files("", [".csv", ".gz"]), 100), dialect)


def reference_parse_csv(text: str, dialect: CsvDialect) -> list[list[str | None]]:
    records = []
    fields = []
    value = ""
    state = "before"
    pos = 0
    text += "\n"
    while pos < len(text):
        char = text[pos]
        next_char = text[pos + 1 : pos + 2]
        pos += 1
        ends_record = char == "\n" and not (
            state == "quoted" and dialect.multiline and next_char
        )
        if ends_record and state == "before" and not fields:
            continue
        if ends_record or (char == dialect.delimiter and state != "quoted"):
            value = value.rstrip(" ") if state == "plain" else value
            fields.append(None if value in dialect.null_tokens else value)
            value, state = "", "before"
            if ends_record:
                records.append(fields)
                fields = []
        elif (
            state == "quoted"
            and char == dialect.escape
            and next_char in (dialect.quote, dialect.escape)
        ):
            value, pos = value + next_char, pos + 1
        elif char == dialect.quote and state in ("before", "quoted"):
            state = "quoted" if state == "before" else "closed"
        elif state in ("plain", "quoted"):
            value += char
        elif state == "before" and char != " ":
            value, state = char, "plain"
    return records


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize(
    "marks",
    [{}, {"escape": '"'}, {"delimiter": "|", "quote": "'", "null_tokens": ("a",)}],
)
def test_random_input_matches_reference_parser_across_splits(
    spark, bucket, upload, marks, multiline
):
    # Synthetic input, intentionally malformed.
    dialect = CsvDialect(multiline=multiline, **marks)
    rng = Random(3)
    tokens = [*',,,"""\\\\  |\'ab\té\U0001f600 ', "NULL", "null", "Null"]
    lines = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(1500)]
    upload("f.csv", "header", *lines)
    expected = [
        ("f.csv", row_number, position, value)
        for row_number, fields in enumerate(
            reference_parse_csv("\n".join(lines), dialect), start=1
        )
        for position, value in enumerate(fields, start=1)
    ]
    with settings(spark, TINY_SPLITS_CONF):
        assert_rows_equal(scan_all(bucket, dialect).fields(), expected)


def test_quoted_field_can_span_multiple_splits(spark, bucket, upload):
    message = "\n".join(["no quotes, just text"] * 300)
    upload("f.csv", "id,message", f'1,"{message}"', "2,end")
    with settings(spark, TINY_SPLITS_CONF):
        df = scan_all(bucket, CsvDialect(multiline=True)).by_name(["id", "message"])
        assert_rows_equal(df, [("f.csv", 1, "1", message), ("f.csv", 2, "2", "end")])


def test_long_fields_are_not_truncated(bucket, upload):
    upload("f.csv", "a,b", '"' + 'x\\"' * 300_000 + '",' + "y" * 500_000)
    assert_rows_equal(
        scan_all(bucket).by_name(["a", "b"]),
        [("f.csv", 1, 'x"' * 300_000, "y" * 500_000)],
    )


def test_columns_are_resolved_from_each_file_header(bucket, upload):
    upload("1.csv", "\ufeffa,b\r", "1,2\r", "", "3\r", "4,5,6\r")
    upload("2.csv", "  ", ' "B" , NULL , c , A , b', "7,8,9,10,11")
    upload("3.csv", "b", "x\ry")
    expected = [
        ("1.csv", 1, "1", "2"),
        ("1.csv", 2, "3", None),
        ("1.csv", 3, "4", "5"),
        ("2.csv", 1, "10", "7"),
    ]
    assert_rows_equal(
        scan_all(bucket).by_name(["a", "b"]), [*expected, ("3.csv", 1, None, "x\ry")]
    )


def test_records_are_not_shuffled(bucket, upload):
    upload("1.csv", "a", "1")
    assert "hashpartitioning" not in physical_plan(scan_all(bucket).by_name(["a"]))


def test_checksums_depend_on_content_and_order_but_not_splits(spark, bucket, upload):
    lines = [f"{i},value" for i in range(400)]
    upload("a.csv", "k,v", *lines)
    upload("b.csv.gz", "k,v", *lines)
    upload("c.csv", "k,v", lines[1], lines[0], *lines[2:])
    upload("d.csv", "v,k", *lines)
    upload("e.csv", "k,v", *lines[:-1], "399,other")
    checksums = dict(
        scan_all(bucket).files.select("file_name", "file_checksum").collect()
    )
    with settings(spark, TINY_SPLITS_CONF):
        assert (
            dict(scan_all(bucket).files.select("file_name", "file_checksum").collect())
            == checksums
        )
    assert checksums["a.csv"] == checksums["b.csv.gz"]
    assert len(set(checksums.values())) == 4


def test_read_fails_if_rows_are_added_between_scans(bucket, upload):
    upload("f.csv", "a", "1234")
    scan = scan_all(bucket)
    upload("f.csv", "a", "1", "23")
    with pytest.raises(Exception, match="changed while it was being read"):
        scan.by_name(["a"]).collect()


def test_lists_files_by_prefix_and_extension(bucket, upload):
    for name in (
        "d/a/x.csv",
        "d/B/x.csv",
        "d/x.txt",
        "d/x.CSV",
        "d/y.csv.gz",
        "d/_draft.csv",
        "d_old/x.csv",
    ):
        upload(name, "ab")
    os.utime(
        upload.root / "d/a/x.csv",
        (0, datetime(2026, 3, 8, 2, 30, tzinfo=UTC).timestamp()),
    )
    files_by_name = {
        row.file_name: row for row in bucket.files("d/", [".csv"]).collect()
    }
    assert sorted(files_by_name) == ["d/B/x.csv", "d/_draft.csv", "d/a/x.csv"]
    assert files_by_name["d/a/x.csv"][1:3] == (3, datetime(2026, 3, 8, 2, 30))
    assert bucket.files("d/", [".csv", ".csv.gz"]).count() == 4
    assert bucket.files("missing/", [".csv"]).count() == 0


@pytest.mark.parametrize("size", [1, 4, 11, 12])
def test_batches_cover_every_file_once_in_order(bucket, upload, size):
    names = [f"{i:02d}.csv" for i in range(11)]
    for name in names:
        upload(name, "a")
    batches = [
        batch.names for batch in bucket.batches(bucket.files("", [".csv"]), size)
    ]
    assert [name for batch in batches for name in batch] == names
    assert batches[0] == names[:size] and all(
        0 < len(batch) <= size for batch in batches
    )


def test_batch_is_split_by_byte_size(bucket, upload):
    for name, size in {"a": 30, "b": 4, "c": 6, "d": 1}.items():
        upload(f"{name}.csv", "x" * (size - 1))
    parts = bucket.first_files(bucket.files("", [".csv"]), 9).parts(10)
    assert [part.names for part in parts] == [["a.csv"], ["b.csv", "c.csv"], ["d.csv"]]


def create_restored_bucket(spark, tmp_path, files) -> RestoredBucket:
    data_dir = write_tables(
        tmp_path / "data",
        **build_archive_rows(
            (path, 1, datetime(2026, 1, 1), lines) for path, lines in files
        ),
    )
    return RestoredBucket(
        BucketArchive.open(spark, data_dir), str(tmp_path / "restored"), [""]
    )


def test_restore_is_byte_exact_and_idempotent(spark, tmp_path):
    lines = [f"zeile {i} ä\r" for i in range(60)]
    bucket = create_restored_bucket(
        spark, tmp_path, [("d/a.csv", lines), ("d/b.csv.gz", lines), ("none.csv", [])]
    )
    bucket.receive().receive()
    content = "".join(f"{line}\n" for line in lines).encode()
    assert (tmp_path / "restored/d/a.csv").read_bytes() == content
    assert gzip.decompress((tmp_path / "restored/d/b.csv.gz").read_bytes()) == content
    assert (tmp_path / "restored/none.csv").read_bytes() == b""


def test_writes_one_stream_per_file_without_offset_support(tmp_path):
    def make_batch(names: list[str], contents: list[bytes]) -> pa.RecordBatch:
        zeros = [0] * len(names)
        codecs = ["gzip" if name.endswith(".gz") else "plain" for name in names]
        return pa.record_batch(
            [names, zeros, zeros, codecs, contents], [*CHUNK_COLUMNS, "content"]
        )

    batches = [
        make_batch(["a.csv", "b.gz"], [b"1\n", b"2\n"]),
        make_batch(["b.gz"], [b"3\n"]),
    ]
    assert list(write_file_pieces(iter(batches), str(tmp_path))) == []
    assert (tmp_path / "a.csv").read_bytes() == b"1\n"
    assert gzip.decompress((tmp_path / "b.gz").read_bytes()) == b"2\n3\n"


def test_restore_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not a path inside the bucket"):
        create_restored_bucket(spark, tmp_path, [("../escaped.csv", ["a"])]).receive()
    assert not (tmp_path / "escaped.csv").exists()
