"""Reassemble CSV records whose quoted fields span multiple lines.

Spark's ``multiLine`` option reads each file in a single task. This module keeps files splittable.
A block's initial quote state is unknown, so record boundaries are computed for starting both inside
and outside quotes. One summary row per block is then used to resolve the actual state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from siltline.functions.csv_fields import CsvDialect, ends_inside_quotes, has_content
from siltline.storage.scratch import materialize

RECORDS_PER_BLOCK = 65_536


def _with_quote_start_states(segments_df: DataFrame, window_spec: str) -> DataFrame:
    """Flag whether each segment (a line or a block) starts inside quotes, for both possible initial states.

    ``ends_if_out`` and ``ends_if_in`` indicate whether a segment ends inside quotes, given its start
    state. A segment either sets, toggles or preserves the state, so its start state is the most
    recently set state with all subsequent toggles applied.
    """
    toggles_state = "(ends_if_out AND NOT ends_if_in)"
    preceding_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        segments_df.selectExpr(
            "*", f"count_if({toggles_state}) {preceding_window} % 2 = 1 AS flipped"
        )
        .selectExpr(
            "*",
            f"last(if(ends_if_out = ends_if_in, ends_if_in != flipped, NULL), true) {preceding_window} AS fixed",
        )
        .selectExpr(
            *segments_df.columns,
            "coalesce(fixed, false) != flipped AS inside_if_out",
            "coalesce(fixed, true) != flipped AS inside_if_in",
        )
    )


def join_quoted_lines(lines_df: DataFrame, dialect: CsvDialect) -> DataFrame:
    """Combine all lines (``source``, ``block``, ``position``, ``text``) into records with the same schema."""
    block_window = "PARTITION BY source, block ORDER BY position"
    file_window = "PARTITION BY source ORDER BY block"
    lines_df = lines_df.selectExpr(
        "*",
        f"{ends_inside_quotes('text', dialect, starts_inside=False)} AS ends_if_out",
        f"{ends_inside_quotes('text', dialect, starts_inside=True)} AS ends_if_in",
    )
    lines_df = _with_quote_start_states(lines_df, block_window).selectExpr(
        "*",
        f"count_if(NOT inside_if_out AND {has_content('text')}) OVER ({block_window}) AS records_if_out",
        f"count_if(NOT inside_if_in AND {has_content('text')}) OVER ({block_window}) AS records_if_in",
    )
    lines_df = materialize(lines_df, "lines")

    blocks_df = lines_df.groupBy("source", "block").agg(
        expr(
            "max_by(if(inside_if_out, ends_if_in, ends_if_out), position) AS ends_if_out"
        ),
        expr(
            "max_by(if(inside_if_in, ends_if_in, ends_if_out), position) AS ends_if_in"
        ),
        expr("max(records_if_out) AS records_if_out"),
        expr("max(records_if_in) AS records_if_in"),
    )
    record_count_expr = "if(begins_inside, records_if_in, records_if_out)"
    blocks_df = (
        _with_quote_start_states(blocks_df, file_window)
        .withColumnRenamed("inside_if_out", "begins_inside")
        .selectExpr(
            "source",
            "block",
            "begins_inside",
            f"sum({record_count_expr}) OVER ({file_window}) - {record_count_expr} AS before",
        )
    )

    records_df = (
        lines_df.join(blocks_df, ["source", "block"])
        .filter(
            f"if(begins_inside, inside_if_in, inside_if_out) OR {has_content('text')}"
        )
        .groupBy("source", expr(f"before + {record_count_expr} AS record"))
        .agg(
            expr(
                r"array_join(sort_array(collect_list(struct(block, position, text))).text, '\n') AS text"
            )
        )
        .selectExpr(
            "source",
            f"record div {RECORDS_PER_BLOCK} AS block",
            "record AS position",
            "text",
        )
    )
    return materialize(records_df, "records")
