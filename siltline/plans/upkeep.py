"""Corrections and maintenance for stored layers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from siltline.functions.sql_text import quoted
from siltline.functions.times import month_label
from siltline.layers.raw import RawLayer
from siltline.operators.dedup import first_per_key
from siltline.plans.refresh import Layers
from siltline.storage.scratch import scratch_area


def compact(raw: RawLayer, source_df: DataFrame | None = None) -> None:
    """Compact RAW into one well-sized partition per ingestion month, removing duplicate appends.

    Rows are deduplicated on ingestion time, file and row number, so repeated keys and redelivered
    files are preserved. The quarantine and the log are compacted into one folder each.
    A STAGING table in sync with RAW stays in sync. Pass ``source_df`` to compact a RAW table stored elsewhere.
    """
    lineage_columns = raw.dataset.lineage_names(
        "ingested_timestamp", "file_name", "file_row_number"
    )
    if len(lineage_columns) < 3:
        raise ValueError(
            "compaction needs the ingestion time, file name and row number as lineage"
        )
    if source_df is not None and raw.table.exists:
        raise FileExistsError(f"{raw.table.name} has rows of its own")
    raw.recover()
    deduplicated_df = first_per_key(
        raw.table.read() if source_df is None else source_df,
        lineage_columns,
        [quoted(lineage_columns[0])],
    )
    month_expr = month_label(quoted(lineage_columns[0]))
    if source_df is None:
        raw.table.rearrange(
            raw.table.write(deduplicated_df, month_expr), raw.table.current.folders
        )
    else:
        raw.table.replace(deduplicated_df, month_expr)
    for table in (raw.quarantine, raw.log):
        if len(table.current.folders) > 1:
            table.replace(table.read().hint("rebalance"))


def retract(layers: Layers, condition: str) -> None:
    """Delete the loads matching a condition on lineage columns, and repair the downstream tables.

    Only the RAW and quarantine folders containing matching rows are rewritten. The files stay in
    the log, so they are not reloaded. An interrupted run can be completed by rerunning it.
    """
    raw, staging = layers.raw, layers.staging
    raw.recover()
    staging.catch_up(raw.table)
    # Fail before deleting anything if the condition references a column missing from STAGING.
    staging.table.read().filter(condition)
    raw.quarantine.delete(condition)
    raw.table.delete(condition)
    with scratch_area(layers.spark):
        staging.withdraw(condition, raw.table)
    layers.curated.publish(staging.table)
    layers.register()


def find_unreferenced_folders(layers: Layers) -> list[str]:
    """Return the folders left over from earlier versions and interrupted runs.

    The library never deletes them, since a reader may still be using one. Expire them after
    a successful refresh, while no other run is active. Adopted STAGING rows count as in use, since a
    retraction may need to restore one.
    """
    tables = [*layers.raw.tables, layers.staging.table, *layers.curated.tables]
    referenced_folders = {
        folder for table in tables for folder in table.current.folders.values()
    }
    referenced_folders.add(layers.staging.adopted_folder)
    return sorted(
        {folder for table in tables for folder in table.written_folders()}
        - referenced_folders
    )
