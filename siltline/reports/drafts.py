"""Generate a draft dataset configuration by profiling all of the dataset's files.

Spark aggregates the files into summary statistics per column, candidate key and JSON path. Proposals
are derived from those statistics and include supporting evidence for manual review.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc, expr

from siltline.config import Dataset
from siltline.datasets import USER_ACTIVITY
from siltline.functions.json_values import as_text, is_valid_json, json_type
from siltline.functions.sql_text import all_of, literal, quoted
from siltline.operators.flatten import with_json_nodes
from siltline.operators.inference import inferred_type_expr, compute_type_stats
from siltline.session import run_concurrently
from siltline.sources.archive import BucketArchive
from siltline.sources.csv_scan import CsvScan
from siltline.sources.tables import create_small_df

# Minimum fraction of a column's values that must match a proposed type; the rest are treated as invalid.
MIN_MATCH_RATIO = 0.95
# Columns with at least this fraction of zero-padded integers hold codes and must remain strings.
CODE_RATIO_THRESHOLD = 0.01
# Candidate key columns must have one of these types and meet the minimum fill rate.
KEY_TYPES = ("bigint", "string", "date", "timestamp_ntz")
MIN_KEY_FILL_RATE = 0.8
# A column with at most this many distinct values per identifier is an attribute; differing values are corrections.
ATTRIBUTE_CARDINALITY_THRESHOLD = 1.5
# Matches timestamp columns that order the versions of a record rather than identify an event.
VERSION_COLUMN_PATTERN = re.compile("UPDATED|MODIFIED|CHANGED")

DRAFT_SCHEMA = "dataset string, setting string, column_name string, proposal string, support double, evidence string"


@dataclass(frozen=True)
class Proposal:
    """A proposed config setting. ``support`` is the fraction of values or records consistent with it."""

    dataset: str
    setting: str
    column_name: str
    proposal: str
    support: float
    evidence: str


def _collect_column_stats(scan: CsvScan) -> list[Row]:
    is_json_expr = f"substr(value, 1, 1) IN ('[', '{{') AND {is_valid_json('value')}"
    stats_df = compute_type_stats(
        scan.cells(),
        ["dataset", "column_name"],
        traits=[
            f"{is_json_expr} AS is_json",
            "family = 'bigint' AND startswith(value, '0') AND value != '0' AS padded",
        ],
        figures=[
            "sum(if(is_json, count, 0)) AS fit_variant",
            "sum(count) AS fit_string",
            "sum(if(padded, count, 0)) AS zero_padded",
        ],
    )
    data_type_expr = f"""CASE
        WHEN fit_variant >= {MIN_MATCH_RATIO} * non_null_values THEN 'variant'
        WHEN zero_padded >= {CODE_RATIO_THRESHOLD} * non_null_values THEN 'string'
        ELSE {inferred_type_expr(MIN_MATCH_RATIO)}
    END"""
    return sorted(stats_df.selectExpr("*", f"{data_type_expr} AS data_type").collect())


def _propose_type_override(column: Row) -> Proposal:
    match_count = column[f"fit_{column.data_type.partition('(')[0]}"]
    value_count = column.non_null_values
    evidence = f"{value_count - match_count} of {value_count} values would be rejected"
    if column.data_type == "string":
        evidence = (
            f"{column.zero_padded} numbers have leading zeros"
            if column.zero_padded
            else "no narrower type fits"
        )
    return Proposal(
        column.dataset,
        "override",
        column.column_name,
        column.data_type,
        match_count / value_count,
        evidence,
    )


def _is_identifier(name: str) -> bool:
    return name == "ID" or name.endswith("_ID")


@dataclass
class _KeySearch:
    """State of a greedy primary key search for one dataset.

    The optional ``version`` timestamp counts toward uniqueness but is not part of the key.
    """

    dataset: str
    choices: list[str]
    version: tuple[str, ...]
    key: tuple[str, ...] = ()
    told_apart: int = 0
    coverage: float = 0.0

    @property
    def unused(self) -> list[str]:
        return [name for name in self.choices if name not in self.key]

    @property
    def is_open(self) -> bool:
        return bool(self.unused) and self.coverage < 1

    def questions(self) -> set[tuple[str, ...]]:
        """Return the column combinations whose distinct counts are needed for the next step."""
        single_columns = () if self.key else ((name,) for name in self.choices)
        return {
            (*self.choices, *self.version),
            *((*self.key, name, *self.version) for name in self.unused),
            *single_columns,
        }

    def extend(self, distinct_counts: Mapping[tuple[str, ...], int]) -> None:
        """Add the best remaining candidate column to the key.

        Start with the highest-cardinality identifier, since a timestamp alone is unique only by chance.
        Later calls add the non-attribute column that increases the distinct count the most, if any does.
        """
        cardinalities = {
            name: distinct_counts[*self.key, name, *self.version]
            for name in self.unused
        }
        record_count = distinct_counts[*self.choices, *self.version]
        if not self.key:
            best_column = max(
                cardinalities,
                key=lambda name: (_is_identifier(name), distinct_counts[name,]),
            )
        else:
            threshold = self.told_apart * (
                ATTRIBUTE_CARDINALITY_THRESHOLD if len(self.key) == 1 else 1
            )
            self.choices = [
                name
                for name in self.choices
                if name in self.key or cardinalities[name] > threshold
            ]
            if not self.unused:
                return
            best_column = max(self.unused, key=cardinalities.get)
        self.key, self.told_apart = (*self.key, best_column), cardinalities[best_column]
        self.coverage = self.told_apart / max(1, record_count)

    def proposals(self) -> Iterator[Proposal]:
        evidence = f"{' + '.join(self.key + self.version)} tell apart {self.coverage:.1%} of the distinct records"
        for name in self.key:
            yield Proposal(
                self.dataset, "primary_key", name, name, self.coverage, evidence
            )
        if self.version:
            name = self.version[0]
            sort_expr = f"{quoted(self.version[0])} DESC"
            reason = "the newest version should win"
        else:
            name = "INGESTED_TIMESTAMP"
            sort_expr = "ingested_timestamp"
            reason = "without versions, the first row wins"
        yield Proposal(self.dataset, "sort_key", name, sort_expr, self.coverage, reason)


def _count_distinct_keys(
    scan: CsvScan, searches: Sequence[_KeySearch]
) -> dict[str, dict[tuple[str, ...], int]]:
    """Count the distinct values of every search's candidate keys in a single scan.

    Counts are exact because a few records can change the result. Records with a null in any candidate
    column are excluded so that missing values do not count against a key.
    """
    column_names = sorted(
        {name for search in searches for name in (*search.choices, *search.version)}
    )
    aliases = {name: f"value_{index}" for index, name in enumerate(column_names)}
    candidate_keys = {search.dataset: sorted(search.questions()) for search in searches}

    def build_when_clause(search: _KeySearch) -> str:
        not_null_expr = all_of(
            f"{aliases[name]} IS NOT NULL"
            for name in (*search.choices, *search.version)
        )
        hash_exprs = ", ".join(
            f"xxhash64({', '.join(map(aliases.get, key))})"
            for key in candidate_keys[search.dataset]
        )
        return f"WHEN dataset = {literal(search.dataset)} AND {not_null_expr} THEN array({hash_exprs})"

    counts_df = (
        scan.bind(column_names)
        .selectExpr(
            "dataset",
            f"posexplode(CASE {' '.join(map(build_when_clause, searches))} END) AS (place, hash)",
        )
        .distinct()
        .groupBy("dataset", "place")
        .count()
    )
    distinct_counts = {
        dataset: dict.fromkeys(keys, 0) for dataset, keys in candidate_keys.items()
    }
    for dataset, index, count in counts_df.collect():
        distinct_counts[dataset][candidate_keys[dataset][index]] = count
    return distinct_counts


def _propose_keys_and_ordering(
    scan: CsvScan, column_stats: Sequence[Row]
) -> list[Proposal]:
    searches = []
    for dataset, record_count in sorted(
        scan.files.filter("records > 0").groupBy("dataset").sum("records").collect()
    ):
        dtypes = {
            column.column_name: column.data_type
            for column in column_stats
            if column.dataset == dataset
            and column.non_null_values >= MIN_KEY_FILL_RATE * record_count
        }
        version = tuple(
            name
            for name in dtypes
            if dtypes[name] == "timestamp_ntz" and VERSION_COLUMN_PATTERN.search(name)
        )[:1]
        candidates = [
            name for name in dtypes if dtypes[name] in KEY_TYPES and name not in version
        ]
        if version and any(map(_is_identifier, candidates)):
            # Non-identifier columns can change between versions of a record, so exclude them from the key.
            candidates = list(filter(_is_identifier, candidates))
        searches.append(_KeySearch(dataset, candidates, version))
    while active_searches := [search for search in searches if search.is_open]:
        distinct_counts = _count_distinct_keys(scan, active_searches)
        for search in active_searches:
            search.extend(distinct_counts[search.dataset])
    return [proposal for search in searches for proposal in search.proposals()]


def _propose_json_fields(scan: CsvScan, column_stats: Sequence[Row]) -> list[Proposal]:
    """Propose a field for every scalar JSON path, regardless of depth or frequency, most frequent first.

    For arrays, the field and its support use the first element, but the type is inferred from all elements.
    """
    doc_counts = [
        (row.dataset, row.column_name, row.fit_variant)
        for row in column_stats
        if row.data_type == "variant"
    ]
    cells_df = scan.cells()
    join_keys = ["dataset", "column_name"]
    cells_df = cells_df.join(
        create_small_df(
            cells_df.sparkSession,
            doc_counts,
            "dataset string, column_name string, documents bigint",
        ),
        join_keys,
    )
    key_segment_expr = r"""CASE
        WHEN entry.key RLIKE r'\A\w+\z' THEN '.' || entry.key
        WHEN contains(entry.key, "'") THEN '["' || entry.key || '"]'
        ELSE "['" || entry.key || "']"
    END"""
    leaves_df = (
        with_json_nodes(cells_df, "value", key_segment_expr, "'[0]'")
        .selectExpr(*join_keys, "documents", "inline(nodes)")
        .filter(
            f"{json_type('value')} IN ('string', 'number', 'boolean') AND depth > 0"
        )
        .withColumn("value", expr(as_text("value")))
    )
    agg_exprs = ["sum(if(leading, count, 0)) AS uses"]
    stats_df = compute_type_stats(
        leaves_df, [*join_keys, "path", "documents"], ["leading"], agg_exprs
    )
    fields_df = stats_df.selectExpr(
        *join_keys, "path", inferred_type_expr(MIN_MATCH_RATIO), "uses", "documents"
    )
    used_names = {(row.dataset, row.column_name) for row in column_stats}
    proposals = []
    for dataset, name, path, data_type, count, total in fields_df.orderBy(
        desc("uses"), "path", *join_keys
    ).collect():
        path_expr = name + re.sub(r"^\.", ":", path.removeprefix("$"))
        alias_parts = re.findall(
            "[A-Z0-9]+", path_expr.removeprefix(f"{name}:").replace("[0]", "").upper()
        )
        alias = "_".join(alias_parts) or "FIELD"
        while (dataset, alias) in used_names:
            alias += "_"
        used_names.add((dataset, alias))
        field_expr = f"{path_expr}::{data_type} AS {alias}"
        reason = f"set in {count} of {total} documents"
        proposals.append(
            Proposal(dataset, "json_field", name, field_expr, count / total, reason)
        )
    return proposals


def draft(scan: CsvScan) -> list[Proposal]:
    """Propose type overrides, primary keys, a sort key and JSON fields for each ``dataset`` in a scan."""
    column_stats = _collect_column_stats(scan)
    key_proposals, field_proposals = run_concurrently(
        scan.files.sparkSession,
        [
            lambda: _propose_keys_and_ordering(scan, column_stats),
            lambda: _propose_json_fields(scan, column_stats),
        ],
    )
    return [
        *map(_propose_type_override, column_stats),
        *key_proposals,
        *field_proposals,
    ]


def proposals_to_config(
    proposals: Iterable[Proposal], dataset: Dataset, min_support: float = 0.02
) -> dict[str, Any]:
    """Convert a dataset's proposals to a YAML-serializable ``pipelines`` entry.

    JSON fields with support below ``min_support`` are omitted.
    """
    by_setting: dict[str, list[Proposal]] = {
        "override": [],
        "primary_key": [],
        "sort_key": [],
        "json_field": [],
    }
    for item in proposals:
        if item.dataset == dataset.name:
            by_setting[item.setting].append(item)
    fields_by_column: dict[str, list[str]] = {}
    for item in by_setting["json_field"]:
        if item.support >= min_support:
            fields_by_column.setdefault(item.column_name, []).append(item.proposal)
    return {
        "namespace": dataset.name,
        "schema": dataset.schema,
        "bucket_path": dataset.folder,
        "column_overrides": {
            item.column_name: item.proposal for item in by_setting["override"]
        },
        "staging": {
            "primary_keys": [item.proposal for item in by_setting["primary_key"]],
            "sort_key": [item.proposal for item in by_setting["sort_key"]],
            "flatten_columns": [
                {"column": name, "keep_empty": True, "fields": fields}
                for name, fields in fields_by_column.items()
            ],
        },
    }


def draft_dataset_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft a configuration for each archived dataset using only the files in its folder."""
    proposals = draft(BucketArchive.open(spark, data_dir).scan(USER_ACTIVITY))
    return create_small_df(spark, map(astuple, proposals), DRAFT_SCHEMA)
