"""Keyed tables that store one row per primary key."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import BooleanType, StructField

from siltline.functions.sql_text import quoted
from siltline.operators.lookup import estimate_size_bytes
from siltline.operators.merge import (
    ACTION_COLUMN,
    HAS_CHANGES_COLUMN,
    apply_matches,
    insert_rows,
    match_rows,
    cast_to_stored_types,
    prune_unchanged_values,
)
from siltline.operators.placement import PartitionStats, PartitionPlacement, Placement
from siltline.sources.tables import with_missing_columns
from siltline.storage.scratch import materialize
from siltline.storage.table import (
    ADOPTED,
    PARTITION,
    UNPARTITIONED,
    Table,
    evolve_schema,
    partition_name_expr,
)

WELL_SIZED_FILE = 32 * 2**20

# Marker column in the data files of an adopted (externally created) table. True until an upsert updates the row.
ADOPTED_ROW = "_adopted"


class KeyedTable:
    """Upserts into a table whose partitions are derived from its key columns.

    The cost of an upsert scales with the data it changes. It reads only partitions with incoming
    rows, appends new keys, and rewrites only the partitions in which an existing row is updated.
    Changing ``partition_by`` is safe: the next write repartitions the table.

    Each partition is sorted on write by the ``stored_order`` columns that are present. Clustering
    similar rows reduces both file size and the size of later shuffles.
    """

    def __init__(
        self,
        table: Table,
        keys: Sequence[str],
        partition_by: str | None = None,
        partition_column: str | None = None,
        stored_order: Sequence[str] = (),
    ):
        self._key_names = sorted(name.lower() for name in keys)
        if table.current.notes.get("keys", self._key_names) != self._key_names:
            raise ValueError(
                f"{table.name} is keyed by {table.current.notes['keys']}; other keys need a new table"
            )
        self.table = table
        self.keys = keys
        self.partition_by = partition_by
        self.partition_column = partition_column
        self.stored_order = stored_order

    @property
    def _is_laid_out(self) -> bool:
        notes = self.table.current.notes
        has_layout = bool(self.partition_by) or self.table.partitions == {UNPARTITIONED}
        return has_layout and notes.get("partition_by") == self.partition_by

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read stored rows with the columns needed to write them back: all keys and the adopted-row marker."""
        is_adopted = self.table.current.notes.get("adopted")
        df = self.table.read(
            partitions, *[StructField(ADOPTED_ROW, BooleanType())] if is_adopted else ()
        )
        if is_adopted and ADOPTED in self.table.current.folders:
            df = df.withColumn(ADOPTED_ROW, lit(True))
        return with_missing_columns(df, self.keys)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the existing partitions that may contain the keys in ``df``."""
        partitions = self.table.partitions
        if not (partitions and self.partition_by and self._is_laid_out):
            return partitions
        return partitions & {
            row[0]
            for row in df.selectExpr(partition_name_expr(self.partition_by))
            .distinct()
            .collect()
        }

    def winners_for(
        self,
        keys: DataFrame,
        df: DataFrame,
        order: Sequence[str],
        located_by: DataFrame,
    ) -> DataFrame:
        """Return the top-ranked row of ``df`` for each given stored key. See :meth:`upsert` for ``located_by``."""
        placement = self._placement(self._census(located_by), self._census(keys))
        deduplicated_df = placement.winners(cast_to_stored_types(keys, df), order)
        return placement.join(deduplicated_df, keys, "semi").drop(*placement.on)

    def _census(self, df: DataFrame) -> PartitionStats | None:
        return (
            PartitionStats.of(df, self.keys, partition_name_expr(self.partition_by))
            if self.partition_by
            else None
        )

    def _placement(
        self, stats: PartitionStats | None, *other_stats: PartitionStats | None
    ) -> Placement:
        if not self.partition_by:
            return Placement(self.keys)
        parallelism = self.table.spark.sparkContext.defaultParallelism
        return PartitionPlacement(
            self.keys,
            partition_name_expr(self.partition_by),
            sum(other_stats, stats),
            parallelism,
        )

    def rewrite(
        self,
        partitions: Collection[str],
        df: DataFrame,
        *,
        beside: Collection[str] = (),
        gather: bool = True,
        **notes: Any,
    ) -> dict[str, str]:
        """Write ``df`` in one commit: overwrite ``partitions``, append to those in ``beside`` and add new columns."""
        notes |= {
            "keys": self._key_names,
            "partition_by": self.partition_by,
            "partition_column": None,
        }
        if self.partition_by:
            # Intentionally fails if the partition expression references a non-key column.
            ((_, data_type),) = (
                df.selectExpr(*map(quoted, self.keys))
                .selectExpr(self.partition_by)
                .dtypes
            )
            if self.partition_column and data_type != "void":
                notes["partition_column"] = [self.partition_column, data_type]
        typed_columns = {
            name.lower() for name, data_type in df.dtypes if data_type != "void"
        }
        sort_by = [name for name in self.stored_order if name.lower() in typed_columns]
        folders = self.table.write(
            df, self.partition_by, gather=gather, sort_by=sort_by
        )
        if unexpected_partitions := (folders.keys() & self.table.partitions) - {
            *partitions,
            *beside,
        }:
            raise ValueError(
                f"{self.partition_by} gave other partitions on a second look: {sorted(unexpected_partitions)}"
            )
        schema = evolve_schema(self.table.schema, df.drop(ADOPTED_ROW).schema)
        self.table.extend(folders, replacing=partitions, schema=schema, **notes)
        return folders

    def amend(
        self,
        partitions: Collection[str],
        retained_df: DataFrame,
        new_df: DataFrame,
        **notes: Any,
    ) -> None:
        """Overwrite partitions with ``new_df`` plus ``retained_df``, which is already co-located and needs no shuffle."""
        gather = not (self.partition_by and self._is_laid_out) or _fits_one_file(
            self.read(partitions)
        )
        if not gather:
            new_df = new_df.withColumn(
                PARTITION, expr(partition_name_expr(self.partition_by))
            )
            new_df = new_df.hint("rebalance", PARTITION).drop(PARTITION)
        self.rewrite(
            partitions,
            retained_df.unionByName(new_df, allowMissingColumns=True),
            gather=gather,
            **notes,
        )

    def upsert(
        self,
        source_df: DataFrame,
        order: Sequence[str] = (),
        *,
        stored_competes: bool = False,
        ignore: Collection[str] = (),
        located_by: DataFrame | None = None,
        **notes: Any,
    ) -> DataFrame:
        """Upsert ``source_df`` (see ``match_rows``), first creating the table or adding missing columns.

        An adopted row never takes precedence over a source row. ``located_by`` is an optional DataFrame
        with the same keys that is cheaper to compute. Returns the source keys with their ``_action``.
        """
        table = self.table
        keys = list(map(quoted, self.keys))
        table.gather()
        table.ensure_columns(source_df.drop(*ignore).schema)
        source_stats = self._census(source_df if located_by is None else located_by)
        affected_partitions = table.partitions
        if source_stats and self._is_laid_out:
            affected_partitions &= source_stats.rows.keys()
        target_df = self.read(affected_partitions)
        if not affected_partitions:
            inserts_df = insert_rows(
                target_df, source_df, self._placement(source_stats), order, ignore
            )
            folders = self.rewrite((), inserts_df, gather=False, **notes)
            return self.read(folders).selectExpr(
                *keys, f"'inserted' AS {ACTION_COLUMN}"
            )
        if ADOPTED_ROW in target_df.columns:
            source_df = source_df.selectExpr("*", f"boolean(NULL) AS {ADOPTED_ROW}")
            order = [f"{ADOPTED_ROW} NULLS FIRST", *order]
        placement = self._placement(source_stats, self._census(target_df))
        matches_df = match_rows(
            target_df,
            source_df,
            self.keys,
            order,
            stored_competes=stored_competes,
            ignore=ignore,
            placement=placement,
        )
        matches_df = prune_unchanged_values(matches_df, self.keys)
        void_columns = [
            name for name, data_type in matches_df.dtypes if data_type == "void"
        ]
        matches_df = with_missing_columns(
            materialize(matches_df.drop(*void_columns), "matches"), void_columns
        )
        self._apply(
            matches_df.filter(HAS_CHANGES_COLUMN), affected_partitions, placement, notes
        )
        return matches_df.selectExpr(*keys, ACTION_COLUMN)

    def with_actions(self, actions_df: DataFrame) -> DataFrame:
        """Return all table rows joined to the ``_action`` from an upsert result, defaulting to ``kept``."""
        target_df = self.read()
        placement = self._placement(self._census(target_df))
        df = placement.join(
            placement.place(target_df),
            cast_to_stored_types(target_df, actions_df),
            "left",
        )
        return df.selectExpr(
            *map(quoted, self.table.schema.names),
            f"coalesce({ACTION_COLUMN}, 'kept') AS {ACTION_COLUMN}",
        )

    def _apply(
        self,
        changes_df: DataFrame,
        partitions: set[str],
        placement: Placement,
        notes: dict[str, Any],
    ) -> None:
        partition_expr = (
            partition_name_expr(self.partition_by)
            if self.partition_by
            else f"'{UNPARTITIONED}'"
        )
        partition_actions = (
            changes_df.selectExpr(partition_expr, ACTION_COLUMN).distinct().collect()
        )
        if not partition_actions:
            if notes:
                self.table.commit(**notes)
            return
        updated = (
            {name for name, action in partition_actions if action == "updated"}
            if self._is_laid_out
            else partitions
        )
        target_df = self.read(updated)
        df = apply_matches(target_df, changes_df, self.keys, placement).drop(
            ACTION_COLUMN
        )
        self.rewrite(
            updated,
            df,
            beside=partitions,
            gather=bool(updated) and _fits_one_file(target_df, changes_df),
            **notes,
        )


def _fits_one_file(*dfs: DataFrame) -> bool:
    """Return whether the DataFrames fit in one file, making a shuffle worthwhile to avoid separate small files."""
    sizes = [estimate_size_bytes(df) for df in dfs]
    return None not in sizes and sum(sizes) < WELL_SIZED_FILE
