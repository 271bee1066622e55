"""STAGING layer: flattened records, deduplicated to one row per primary key."""

from __future__ import annotations

from hashlib import sha256
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from siltline.config import Dataset
from siltline.functions.sql_text import contains_identifier, quoted
from siltline.layers.keyed import ADOPTED_ROW, KeyedTable
from siltline.operators.dedup import first_per_key
from siltline.operators.flatten import flatten
from siltline.operators.lookup import fits_broadcast, null_safe_join
from siltline.sources.tables import missing_columns, with_missing_columns
from siltline.storage.lake import Lake
from siltline.storage.scratch import materialize, scratch_area
from siltline.storage.table import ADOPTED, Table, read_folders


def candidate_rows(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Flatten RAW rows into STAGING candidates, keeping all columns alongside the extracted fields."""
    return flatten(
        with_missing_columns(raw, dataset.expected_columns), dataset.staging.flatten
    )


def staged_rows(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Build the STAGING rows from the given RAW rows only.

    Rows with empty JSON are dropped before deduplication. Column exclusions are case-insensitive and
    applied last, so an excluded column can still be used for field extraction and ordering.
    """
    rules = dataset.staging
    return first_per_key(
        candidate_rows(raw, dataset), rules.primary_keys, dataset.order
    ).drop(*rules.exclude_columns)


class StagingLayer:
    """The STAGING table of one dataset."""

    def __init__(self, lake: Lake, dataset: Dataset):
        self.dataset = dataset
        self.table = lake.table(dataset.databases.staging, dataset.schema, dataset.name)
        self._rules = rules = dataset.staging
        lineage_columns = dataset.lineage_names(
            "ingested_timestamp", "file_name", "file_row_number"
        )
        self._keyed = KeyedTable(
            self.table,
            rules.primary_keys,
            rules.partition_by,
            rules.partition_column,
            lineage_columns,
        )

    def adopt(self, path: str) -> None:
        """Adopt existing STAGING data, whose source RAW rows may have expired."""
        self.table.adopt(path, adopted=True)

    @property
    def adopted_folder(self) -> str | None:
        """The folder holding the originally adopted data, or ``None`` if the table was not adopted."""
        return (
            self.table.version(1).folders[ADOPTED]
            if self.table.current.notes.get("adopted")
            else None
        )

    def with_actions(self, actions_df: DataFrame) -> DataFrame:
        """Return all rows joined to the ``_action`` from a merge result, defaulting to ``kept``."""
        return self._keyed.with_actions(actions_df)

    def merge(self, raw: DataFrame, **notes: Any) -> DataFrame:
        """Deduplicate and upsert all of RAW, overwriting existing rows regardless of their age.

        Creates the table or evolves its schema first. Returns the merged keys with the ``_action`` taken.
        """
        return self._upsert(raw, stored_competes=False, **notes)

    def merge_batch(self, batch: DataFrame, **notes: Any) -> DataFrame:
        """Like :meth:`merge`, but incremental: a row replaces an existing one only if it ranks higher.

        Batches can be applied in any order and replayed; the result matches a full rebuild.
        """
        if not self._can_rank_stored_rows:
            raise ValueError(
                f"{self.dataset.name} excludes a column that it sorts by, so it needs all of RAW"
            )
        return self._upsert(batch, stored_competes=True, **notes)

    def catch_up(self, raw: Table) -> bool:
        """Sync STAGING with a RAW table and return whether a merge was needed.

        Reads only the loads since the last call when that is equivalent to a full merge: the rules are
        unchanged and stored rows retain their sort columns. Adopted rows always have the lowest precedence.
        """
        notes = self.table.current.notes
        checkpoint = {"raw_version": raw.current.number, "rules": self._rules_digest}
        rules_unchanged = notes.get("rules") == self._rules_digest
        last_merged_version = notes["raw_version"] if rules_unchanged else 0
        new_loads = raw.changed_since(last_merged_version)
        if not new_loads and raw.version(last_merged_version).schema == raw.schema:
            return False
        with scratch_area(self.table.spark):
            if rules_unchanged and self._can_rank_stored_rows:
                self.merge_batch(raw.read(new_loads), **checkpoint)
            else:
                self.merge(raw.read(), **checkpoint)
        return True

    def backfill(self, raw: DataFrame) -> list[str]:
        """Backfill newly configured fields by joining each row to its RAW row on the lineage columns.

        Other values are unchanged, and rows whose RAW row has expired get nulls. Returns the new column names.
        """
        target_df = self._keyed.read()
        new_columns = missing_columns(target_df, self._rules.field_names)
        if not new_columns:
            return []
        join_keys = self.dataset.lineage_names(
            "ingested_timestamp", "file_name", "file_row_number"
        )
        if len(join_keys) < 3:
            raise ValueError(
                "a backfill needs the ingestion time, file name and row number as lineage"
            )
        if any(block.per_entry for block in self._rules.flatten):
            join_keys += self._rules.primary_keys
        source_df = first_per_key(
            candidate_rows(raw, self.dataset), join_keys, self.dataset.order
        )
        # Force a sort-merge join: Spark greatly underestimates the size of rows parsed from JSON and would broadcast them.
        source_df = source_df.selectExpr(*map(quoted, join_keys + new_columns)).hint(
            "merge"
        )
        backfilled_df = null_safe_join(target_df, source_df, join_keys, "left")
        self._keyed.rewrite(self.table.partitions, backfilled_df)
        return new_columns

    def withdraw(self, condition: str, remaining_raw: Table) -> None:
        """Roll back the rows that match ``condition``, as if they had never been merged.

        Each key falls back to its top-ranked remaining RAW row, then to the adopted row it overwrote, and is
        deleted if neither exists. Columns not sourced from RAW, such as manual annotations, keep their values.
        """
        keys = self._rules.primary_keys
        raw = remaining_raw.read()
        affected_keys_df = materialize(
            self.table.read().filter(condition).selectExpr(*map(quoted, keys)),
            "lost-keys",
        )
        affected_partitions = self._keyed.partitions_of(affected_keys_df)
        if fits_broadcast(affected_keys_df) and not self._is_keyed_by_field:
            replacements_df = staged_rows(
                null_safe_join(raw, broadcast(affected_keys_df), keys, "semi"),
                self.dataset,
            )
        else:
            candidates_df = candidate_rows(raw, self.dataset)
            replacements_df = self._keyed.winners_for(
                affected_keys_df,
                candidates_df,
                self.dataset.order,
                self._with_keys(raw),
            )
            replacements_df = replacements_df.drop(*self._rules.exclude_columns)
        manual_columns = missing_columns(replacements_df, self.table.schema.names)
        if self.adopted_folder:
            adopted_df = read_folders(
                self.table.spark, self.table.schema, [self.adopted_folder]
            )
            adopted_df = null_safe_join(
                adopted_df.filter(f"({condition}) IS NOT TRUE"),
                affected_keys_df,
                keys,
                "semi",
            ).drop(*manual_columns)
            combined_df = replacements_df.unionByName(
                adopted_df.withColumn(ADOPTED_ROW, lit(True)), allowMissingColumns=True
            )
            replacements_df = first_per_key(
                combined_df, keys, [f"{ADOPTED_ROW} NULLS FIRST"]
            )
        target_df = self._keyed.read(affected_partitions)
        manual_values_df = target_df.filter(condition).selectExpr(
            *map(quoted, [*keys, *manual_columns])
        )
        retained_df = target_df.filter(f"({condition}) IS NOT TRUE")
        restored_df = null_safe_join(
            manual_values_df, replacements_df.hint("merge"), keys, "inner"
        )
        self._keyed.amend(
            affected_partitions,
            retained_df,
            restored_df,
            raw_version=remaining_raw.current.number,
        )

    def _upsert(
        self, raw: DataFrame, *, stored_competes: bool, **notes: Any
    ) -> DataFrame:
        rules = self._rules
        return self._keyed.upsert(
            candidate_rows(raw, self.dataset),
            self.dataset.order,
            stored_competes=stored_competes,
            ignore=rules.exclude_columns,
            located_by=self._with_keys(raw),
            **notes,
        )

    def _with_keys(self, raw: DataFrame) -> DataFrame:
        """Return rows containing the candidates' keys, parsing JSON only if a key is an extracted field."""
        if self._is_keyed_by_field:
            return candidate_rows(raw, self.dataset)
        return with_missing_columns(raw, self.dataset.expected_columns)

    @property
    def _is_keyed_by_field(self) -> bool:
        return bool(
            set(map(str.lower, self._rules.primary_keys))
            & set(map(str.lower, self._rules.field_names))
        )

    @property
    def _can_rank_stored_rows(self) -> bool:
        return not any(
            contains_identifier(sort_expr, name)
            for sort_expr in self.dataset.order
            for name in self._rules.exclude_columns
        )

    @property
    def _rules_digest(self) -> str:
        return sha256(repr((self._rules, self.dataset.order)).encode()).hexdigest()
