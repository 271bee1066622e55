"""Dataset configuration: what to load, how to stage it and which subsets to publish.

Configurations are YAML files (see the README for the keys) or these dataclasses built directly.
They are validated on construction, so an invalid configuration fails before anything is written.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Any

import yaml

from siltline.functions.csv_fields import CsvDialect
from siltline.functions.sql_text import contains_identifier, quoted

# Spark types and their aliases in Spark and SQL warehouses. Following warehouse semantics, INTEGER and
# its synonyms have 38 digits of precision and FLOAT is 64-bit. Sized aliases select narrower types.
TYPE_ALIASES = {
    "decimal(38,0)": "number numeric decimal dec integer int smallint tinyint byteint",
    "bigint": "bigint long int64",
    "int": "int32",
    "double": "double doubleprecision float float4 float8 real",
    "string": "string text varchar nvarchar char nchar character charactervarying time",
    "binary": "binary varbinary",
    "boolean": "boolean bool",
    "date": "date",
    "timestamp_ntz": "timestamp_ntz timestampntz datetime timestampwithouttimezone",
    "timestamp": "timestamp timestamp_ltz timestamp_tz timestamptz timestampwithtimezone timestampwithlocaltimezone",
    "variant": "variant json object array",
}
TYPE_BY_ALIAS = {
    name: data_type
    for data_type, names in TYPE_ALIASES.items()
    for name in names.split()
}
MAX_PRECISION = 38

# Type names allowed inside array<>, map<> and struct<>, which use Spark's DDL syntax.
NESTED_TYPE_NAMES = {
    *TYPE_ALIASES,
    *"array map struct decimal integer long smallint tinyint float".split(),
}

# Per-record ingestion metadata fields and their types. Lineage columns are expressions over these.
LINEAGE_FIELD_TYPES = {
    "ingested_timestamp": "timestamp_ntz",
    "file_name": "string",
    "file_row_number": "bigint",
    "file_checksum": "string",
    "file_last_modified": "timestamp_ntz",
}

# Warehouse aliases for the lineage fields.
LINEAGE_ALIASES = {
    "METADATA$START_SCAN_TIME": "ingested_timestamp",
    "METADATA$FILENAME": "file_name",
    "METADATA$FILE_ROW_NUMBER": "file_row_number",
    "METADATA$FILE_CONTENT_KEY": "file_checksum",
    "METADATA$FILE_LAST_MODIFIED": "file_last_modified",
}

_ALIASED = re.compile(
    r"\s*(?P<expression>.+)\s+AS\s+(?P<alias>\w+)\s*", re.IGNORECASE | re.DOTALL
)
_JSON_ACCESS = re.compile(
    r"(?P<source>[\w.]+)(?::|(?=\[))(?P<path>(?:(?!::).)+)::(?P<type>\w+(?:\([\d, ]+\))?)\s*"
)
_QUOTED_KEY_OR_COLON = re.compile(r'(\[[^\]]*\])|[.:]?"([^"]*)"|:')
_SIZED_TYPE = re.compile(r"(?P<family>\w+)(?:\((?P<size>\d+)(?:,(?P<scale>\d+))?\))?")
_NESTED_TYPE_NAME = re.compile(r"(?:`[^`]*`|\w+)(?:\s*:|\s+(?=\w))|([a-z]\w*)")


class ConfigError(ValueError):
    """Raised when a configuration is invalid."""


def normalize_type(name: str) -> str:
    """Convert a configured type name to a Spark SQL type. Length-limited strings become ``varchar(n)``."""
    if "<" in name:
        outer_type, bracket, inner_types = name.strip().partition("<")
        type_names = _NESTED_TYPE_NAME.findall(name.lower())
        if (
            name.count("<") != name.count(">")
            or not set(filter(None, type_names)) <= NESTED_TYPE_NAMES
        ):
            raise ConfigError(f"unknown type {name!r}")
        return outer_type.lower() + bracket + inner_types
    parts = _SIZED_TYPE.fullmatch(name.replace(" ", "").lower())
    data_type = TYPE_BY_ALIAS.get(parts["family"]) if parts else None
    if data_type is None:
        raise ConfigError(f"unknown type {name!r}")
    if parts["size"] and data_type.startswith("decimal"):
        precision = int(parts["size"])
        scale = int(parts["scale"] or 0)
        if not max(scale, 1) <= precision <= MAX_PRECISION:
            raise ConfigError(
                f"{name!r} must have 1 to {MAX_PRECISION} digits, and no more behind the point"
            )
        return f"decimal({precision},{scale})"
    is_varchar = parts["size"] and data_type == "string" and parts["family"] != "time"
    return f"varchar({parts['size']})" if is_varchar else data_type


def spark_type(name: str) -> str:
    """Return the Spark storage type for a configured type name."""
    data_type = normalize_type(name)
    return "string" if data_type.startswith("varchar(") else data_type


def _check_unique_names(label: str, names: Iterable[str]) -> None:
    duplicates = sorted(
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    )
    if duplicates:
        raise ConfigError(f"{label} named more than once: {', '.join(duplicates)}")


@dataclass(frozen=True)
class JsonField:
    """A typed column extracted from a JSON path such as ``client.build`` or ``[0].sku``.

    The path is relative to the flattened column unless ``source`` names another value, such as an
    exploded entry: ``basket_flat.value``.
    """

    alias: str
    path: str
    type: str = "string"
    source: str | None = None


@dataclass(frozen=True)
class SqlField:
    """A column computed by any Spark SQL expression."""

    alias: str
    expression: str


@dataclass(frozen=True)
class Flatten:
    """A JSON column and the fields to extract from it.

    Rows whose JSON is not a non-empty object or array are dropped, unless ``keep_empty`` is set.
    If a field references ``<column>_flat`` (with ``index``, ``key`` and ``value``), each row is exploded
    into one row per top-level entry; ``mode`` can then restrict the entries to those of arrays or objects.
    """

    column: str
    fields: tuple[JsonField | SqlField, ...] = ()
    keep_empty: bool = False
    mode: str = "both"

    def __post_init__(self) -> None:
        if self.mode not in ("both", "array", "object"):
            raise ConfigError(
                f"flatten mode must be both, array or object, not {self.mode!r}"
            )

    @property
    def entry_column(self) -> str:
        return f"{self.column.lower()}_flat"

    @property
    def per_entry(self) -> bool:
        expressions = (
            item.expression if isinstance(item, SqlField) else item.source or ""
            for item in self.fields
        )
        return any(
            contains_identifier(expression, self.entry_column)
            for expression in expressions
        )


@dataclass(frozen=True)
class Staging:
    """Settings for flattening RAW rows and deduplicating them by primary key.

    The first row by ``sort_key`` is kept; without one, the earliest ingested. ``partition_by`` is a
    Spark SQL expression over the primary keys. A merge rewrites only the partitions in which it
    changes a row. The partition value is exposed in SQL as ``partition_column``, for partition pruning.
    """

    primary_keys: tuple[str, ...]
    sort_key: tuple[str, ...] = ()
    exclude_columns: tuple[str, ...] = ()
    flatten: tuple[Flatten, ...] = ()
    partition_by: str | None = None
    partition_column: str | None = None

    def __post_init__(self) -> None:
        if not self.primary_keys:
            raise ConfigError("primary_keys must name at least one column")
        _check_unique_names("fields", self.field_names)

    @property
    def field_names(self) -> list[str]:
        return [item.alias for spec in self.flatten for item in spec.fields]


@dataclass(frozen=True)
class Subset:
    """The STAGING rows that pass all filters, published as a live view or a snapshot table.

    An ``incremental`` table rebuilds only the partitions that changed in STAGING. This is correct only
    if the filters depend solely on the row itself, not on the current time or other tables.
    """

    name: str
    filters: tuple[str, ...] = ()
    view: bool = False
    incremental: bool = False


@dataclass(frozen=True)
class LineageColumn:
    """A RAW column that records a row's origin, defined as a Spark SQL expression over the lineage fields."""

    name: str
    type: str
    expression: str


@dataclass(frozen=True)
class Databases:
    """The name of each layer. A dataset's tables live in the database ``<layer>_<schema>``."""

    raw: str = "raw"
    staging: str = "staging"
    curated: str = "curated"


STANDARD_LINEAGE = tuple(
    LineageColumn(name, data_type, name)
    for name, data_type in LINEAGE_FIELD_TYPES.items()
)


@dataclass(frozen=True)
class Dataset:
    """Configuration for one source folder and the tables built from it.

    A column's type is its override, if any; otherwise it is inferred from ``sample_files`` files, or is
    string when ``infer_types`` is off. Keys, sort keys and filters may reference ``expected_columns`` before
    they appear in any file; until then they are null. A backlog is ingested in batches of at most
    ``files_per_load`` files and ``bytes_per_load`` bytes, each committed separately. Each path is loaded
    once, unless ``reload_changed`` is set and its content has changed since it was last loaded.
    """

    name: str
    schema: str
    folder: str
    staging: Staging
    subsets: tuple[Subset, ...] = ()
    overrides: Mapping[str, str] = field(default_factory=dict)
    expected_columns: tuple[str, ...] = ()
    infer_types: bool = True
    sample_files: int = 5
    files_per_load: int = 100_000
    bytes_per_load: int = 4 * 2**40
    reload_changed: bool = False
    source_format: str = "csv"
    file_endings: tuple[str, ...] = ()
    dialect: CsvDialect = CsvDialect()
    lineage: tuple[LineageColumn, ...] = STANDARD_LINEAGE
    databases: Databases = Databases()

    def __post_init__(self) -> None:
        subset_names = [subset.name for subset in self.subsets]
        for name in (
            self.name,
            self.schema,
            *vars(self.databases).values(),
            *subset_names,
        ):
            if not re.fullmatch(r"\w+", name, re.ASCII):
                raise ConfigError(
                    f"{name!r} cannot name a table: use letters, digits and underscores"
                )
        if self.source_format not in ("csv", "parquet"):
            raise ConfigError(
                f"source_format must be csv or parquet, not {self.source_format!r}"
            )
        if min(self.sample_files, self.files_per_load) < 1:
            raise ConfigError("max_file_count and files_per_load must be at least 1")
        if not self.order:
            raise ConfigError(
                "rows cannot be ranked: give a sort_key or lineage columns"
            )
        json_fields = (
            item
            for spec in self.staging.flatten
            for item in spec.fields
            if isinstance(item, JsonField)
        )
        for data_type in (
            *self.overrides.values(),
            *(item.type for item in (*self.lineage, *json_fields)),
        ):
            normalize_type(data_type)
        _check_unique_names("layers", vars(self.databases).values())
        _check_unique_names("subsets", subset_names)
        _check_unique_names("lineage columns", (column.name for column in self.lineage))

    @property
    def prefix(self) -> str:
        """The path prefix of the dataset's files."""
        folder = self.folder.strip("/")
        return f"{folder}/" if folder else ""

    @property
    def endings(self) -> tuple[str, ...]:
        """The case-sensitive path suffixes of the dataset's files."""
        return self.file_endings or (f".{self.source_format}",)

    @property
    def declared_types(self) -> dict[str, str]:
        """The types used to validate overridden columns, keyed by upper-cased column name."""
        return {
            name.upper(): normalize_type(data_type)
            for name, data_type in self.overrides.items()
        }

    @property
    def stored_types(self) -> dict[str, str]:
        """The storage types of overridden columns, keyed by upper-cased column name."""
        return {
            name.upper(): spark_type(data_type)
            for name, data_type in self.overrides.items()
        }

    @property
    def order(self) -> list[str]:
        """The deduplication order: the sort key, with file name and row number as tiebreakers."""
        sort_key = self.staging.sort_key or map(
            quoted, self.lineage_names("ingested_timestamp")
        )
        return [
            *sort_key,
            *map(quoted, self.lineage_names("file_name", "file_row_number")),
        ]

    def lineage_names(self, *lineage_fields: str) -> list[str]:
        """Return the RAW column names for the given lineage fields, skipping any that are not configured."""
        column_by_expression = {
            column.expression: column.name for column in self.lineage
        }
        return [
            column_by_expression[name]
            for name in lineage_fields
            if name in column_by_expression
        ]

    def with_staging(self, **changes: Any) -> Dataset:
        """Return a copy with the given STAGING settings replaced."""
        return replace(self, staging=replace(self.staging, **changes))

    def with_fields(self, column: str, *fields: JsonField | SqlField) -> Dataset:
        """Return a copy that extracts additional fields from one of its flattened columns."""
        if column.lower() not in (spec.column.lower() for spec in self.staging.flatten):
            raise ConfigError(f"{self.name} does not flatten {column}")
        flatten_specs = (
            (
                replace(spec, fields=spec.fields + fields)
                if spec.column.lower() == column.lower()
                else spec
            )
            for spec in self.staging.flatten
        )
        return self.with_staging(flatten=tuple(flatten_specs))


def _get_tuple(entry: Mapping[str, Any], key: str) -> tuple:
    value = entry.get(key) or ()
    return (value,) if isinstance(value, str) else tuple(value)


def _check_known_keys(entry: Mapping[str, Any], known_keys: str) -> None:
    """Reject unknown keys, so that a misspelled setting does not silently fall back to its default."""
    if unknown_keys := sorted(entry.keys() - {*known_keys.split(), "description"}):
        raise ConfigError(f"unknown settings: {', '.join(unknown_keys)}")


def _parse_field(entry: str | Mapping[str, str]) -> JsonField | SqlField:
    if not isinstance(entry, str):
        return (
            SqlField(**entry)
            if "expression" in entry
            else JsonField(**{"alias": entry["path"], **entry})
        )
    alias_match = _ALIASED.fullmatch(entry)
    if not alias_match:
        raise ConfigError(f"field {entry!r} must end in 'AS <name>'")
    json_match = _JSON_ACCESS.fullmatch(alias_match["expression"])
    if not json_match:
        return SqlField(**alias_match.groupdict())
    # In this syntax a key may follow a colon or be double-quoted: a:"b.c" means a['b.c'].
    path = _QUOTED_KEY_OR_COLON.sub(
        lambda m: m[1] or (f"['{m[2]}']" if m[2] else "."), json_match["path"]
    )
    return JsonField(
        alias_match["alias"], path, json_match["type"], json_match["source"]
    )


def _parse_staging(entry: Mapping[str, Any]) -> Staging:
    _check_known_keys(
        entry,
        "primary_keys sort_key exclude_columns flatten_columns partition_by partition_column",
    )
    flatten_specs = (
        Flatten(
            **{**spec, "fields": tuple(map(_parse_field, _get_tuple(spec, "fields")))}
        )
        for spec in _get_tuple(entry, "flatten_columns")
    )
    return Staging(
        primary_keys=_get_tuple(entry, "primary_keys"),
        sort_key=_get_tuple(entry, "sort_key"),
        exclude_columns=_get_tuple(entry, "exclude_columns"),
        flatten=tuple(flatten_specs),
        partition_by=entry.get("partition_by"),
        partition_column=entry.get("partition_column"),
    )


def _parse_subset(entry: Mapping[str, Any]) -> Subset:
    _check_known_keys(entry, "name filters view secure incremental")
    is_view = entry.get("view", entry.get("secure", False))
    return Subset(
        entry["name"].lower(),
        _get_tuple(entry, "filters"),
        is_view,
        entry.get("incremental", False),
    )


def _parse_lineage_column(entry: Mapping[str, str]) -> LineageColumn:
    tokens = re.split(r"([\w$]+)", str(entry["expression"]).strip())
    expression = "".join(LINEAGE_ALIASES.get(token.upper(), token) for token in tokens)
    return LineageColumn(entry["name"], entry["type"], expression)


def _parse_dialect(entry: Mapping[str, Any]) -> CsvDialect:
    return CsvDialect(
        **{
            key: tuple(value) if isinstance(value, list) else value
            for key, value in entry.items()
        }
    )


def _parse_dataset(
    entry: Mapping[str, Any], global_config: Mapping[str, Any]
) -> Dataset:
    _check_known_keys(
        entry,
        "namespace schema bucket_path staging subsets column_overrides expected_columns infer_types"
        " max_file_count files_per_load bytes_per_load reload_changed source_format file_endings csv",
    )
    return Dataset(
        name=entry["namespace"].lower(),
        schema=entry["schema"].lower(),
        folder=(
            entry["bucket_path"]
            if "bucket_path" in entry
            else global_config["bucket_path"]
        ),
        staging=_parse_staging(entry.get("staging") or {}),
        subsets=tuple(map(_parse_subset, _get_tuple(entry, "subsets"))),
        overrides=entry.get("column_overrides") or {},
        expected_columns=_get_tuple(entry, "expected_columns"),
        infer_types=entry.get("infer_types", Dataset.infer_types),
        sample_files=entry.get("max_file_count", Dataset.sample_files),
        files_per_load=entry.get("files_per_load", Dataset.files_per_load),
        bytes_per_load=entry.get("bytes_per_load", Dataset.bytes_per_load),
        reload_changed=entry.get("reload_changed", Dataset.reload_changed),
        source_format=entry.get("source_format", Dataset.source_format),
        file_endings=_get_tuple(entry, "file_endings"),
        dialect=_parse_dialect(entry.get("csv") or {}),
        lineage=tuple(
            map(_parse_lineage_column, _get_tuple(global_config, "system_columns"))
        )
        or STANDARD_LINEAGE,
        databases=Databases(**global_config.get("databases") or {}),
    )


def parse_config(document: Mapping[str, Any]) -> list[Dataset]:
    """Build the datasets defined in a parsed YAML document."""
    datasets = []
    for entry in _get_tuple(document, "pipelines"):
        name = entry.get("namespace", "unnamed dataset")
        try:
            datasets.append(_parse_dataset(entry, document.get("global") or {}))
        except KeyError as missing_key:
            raise ConfigError(f"{name}: {missing_key} is required") from None
        except (TypeError, ValueError) as error:
            raise ConfigError(f"{name}: {error}") from None
    return datasets


def load_config(*paths: str | Path) -> list[Dataset]:
    """Load dataset configurations from YAML files. A directory expands to the ``*.yaml`` files in it."""
    files = [
        file
        for path in map(Path, paths)
        for file in (sorted(path.glob("*.yaml")) if path.is_dir() else [path])
    ]
    datasets = [
        item
        for file in files
        for item in parse_config(yaml.safe_load(file.read_text("utf-8")) or {})
    ]
    if not datasets:
        raise ConfigError(f"no datasets are configured in {', '.join(map(str, paths))}")
    _check_unique_names(
        "datasets",
        (f"{item.databases.raw}_{item.schema}.{item.name}" for item in datasets),
    )
    _check_unique_names(
        "subsets",
        (
            f"{item.databases.curated}_{item.schema}.{subset.name}"
            for item in datasets
            for subset in item.subsets
        ),
    )
    return datasets
