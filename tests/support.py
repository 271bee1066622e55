"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import gzip
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

TEXT = pa.string()
WHOLE = pa.int64()
TIME = pa.timestamp("us")
NUMBER = pa.decimal128(38, 0)
EVENT_FIELDS = {
    "id": WHOLE,
    "name": TEXT,
    "country": TEXT,
    "event_type": TEXT,
    "event_date": TIME,
}
LINEAGE_FIELDS = {
    "ingested_timestamp": TIME,
    "file_name": TEXT,
    "file_row_number": WHOLE,
    "file_checksum": TEXT,
    "file_last_modified": TIME,
}
PAYLOAD_FIELDS = {
    "user_id": NUMBER,
    "session_duration": NUMBER,
    "device": TEXT,
    "referrer": TEXT,
    "amount": pa.float64(),
    "currency": TEXT,
    "items": NUMBER,
    "payment_method": TEXT,
}
CHECKOUT_FIELDS = {
    "checkout_id": WHOLE,
    "id": WHOLE,
    "status": TEXT,
    "updated_at": TIME,
    "basket": TEXT,
    "context": TEXT,
}
ATTEMPT_FIELDS = {
    "attempt_id": WHOLE,
    "file_id": WHOLE,
    "started_at": TIME,
    "finished_at": TIME,
    "status": TEXT,
}
UPLOAD_FIELDS = {"file_path": TEXT, "modified_at": TIME, "wave": pa.int32()}
SCHEMAS = {
    "landing_files": {"file_id": WHOLE, **UPLOAD_FIELDS},
    "landing_lines": {"file_id": WHOLE, "line_no": WHOLE, "line_text": TEXT},
    "bucket_uploads": {"upload_id": WHOLE, **UPLOAD_FIELDS, "stored_as": TEXT},
    "upload_lines": {"upload_id": WHOLE, "line_no": WHOLE, "line_text": TEXT},
    "load_attempts": {**ATTEMPT_FIELDS, "error_text": TEXT},
    "raw_user_events": {
        **EVENT_FIELDS,
        "event_metadata": TEXT,
        **LINEAGE_FIELDS,
        "source_platform": TEXT,
    },
    "staged_user_events": {
        **EVENT_FIELDS,
        **LINEAGE_FIELDS,
        **PAYLOAD_FIELDS,
        "review_note": TEXT,
    },
    "raw_checkouts": {**CHECKOUT_FIELDS, **LINEAGE_FIELDS},
    "events": {
        "event_id": WHOLE,
        "ts": TIME,
        "user_id": WHOLE,
        "event_type": TEXT,
        "value": pa.float64(),
        "props": TEXT,
    },
}


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write each table to `folder` as Parquet. Omitted tables are empty and missing columns are null."""
    folder.mkdir(exist_ok=True)
    for name, columns in SCHEMAS.items():
        table = pa.Table.from_pylist(rows_by_table.get(name, []), pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=200)
    return str(folder)


def build_archive_rows(
    files: Iterable[tuple[str, int, object, Sequence[str]]],
) -> dict[str, list[dict]]:
    """Build `landing_files` and `landing_lines` rows from (path, wave, modification time, lines) tuples."""
    file_rows, line_rows = [], []
    for file_id, (path, wave, modified_at, lines) in enumerate(files):
        file_rows.append(
            {
                "file_id": file_id,
                "file_path": path,
                "modified_at": modified_at,
                "wave": wave,
            }
        )
        line_rows += [
            {
                "file_id": file_id,
                "line_no": line_index * 9000 - 20_000,
                "line_text": text,
            }
            for line_index, text in enumerate(lines)
        ]
    return {"landing_files": file_rows, "landing_lines": line_rows[::-1]}


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a statement in DuckDB on the Parquet tables in `data_dir` and return the column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def _row_sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_row_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    mismatches = [
        pair
        for pair in zip(actual, expected)
        if len(pair[0]) != len(pair[1]) or not all(map(_values_equal, *pair))
    ]
    assert not mismatches, f"got {mismatches[0][0]}, expected {mismatches[0][1]}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@dataclass(frozen=True)
class FileUploader:
    """Callable that simulates an upload by writing lines to a file in a local bucket directory."""

    root: Path

    def __call__(self, name: str, *lines: str) -> None:
        path = self.root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        content = "".join(f"{line}\n" for line in lines).encode()
        path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
