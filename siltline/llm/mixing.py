"""Mix sources to target weights with exact token budgets, using only built-in DataFrame functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    spark_partition_id,
    try_divide,
    when,
)

from siltline.llm.prefix_sums import with_prefix_sum
from siltline.llm.steps import store
from siltline.llm.text import truncate_to_words, unique_column_names
from siltline.operators.lookup import null_safe_join


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last.

    ``source`` can have high cardinality (e.g. one per host), so sources are numbered within range
    partitions. Only the per-partition counts pass through a single task.
    """
    sort_order = asc_nulls_last("source")
    partitioned_df = (
        docs.select("source")
        .distinct()
        .repartitionByRange(sort_order)
        .withColumn("range", spark_partition_id())
    )
    partitioned_df = store(partitioned_df, "source-ranges")
    partition_offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets_df = (
        partitioned_df.groupBy("range")
        .count()
        .select("range", partition_offset.alias("before"))
    )
    source_index = (
        col("before")
        + row_number().over(Window.partitionBy("range").orderBy(sort_order))
        - 1
    )
    weight = lit([float(value) for value in pattern])[source_index % len(pattern)]
    return partitioned_df.join(offsets_df, "range").select(
        "source", weight.alias("weight")
    )


def compute_source_targets(
    docs: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return ``source_size`` and ``target`` per ``source``, allocating ``share`` times the total size by weight.

    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight
    until none exceeds its cap. Each pass saturates at least one more source and collects one row.
    """
    sizes_df = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted_df = null_safe_join(
        sizes_df,
        weights.groupBy("source").agg(F.sum("weight").alias("weight")),
        ["source"],
        "left",
    )
    sources_df = store(
        weighted_df.withColumn(
            "weight", greatest(col("weight").cast("double"), lit(0.0))
        ),
        "sources",
    )
    weight = col("weight")
    max_target = col("source_size") * max_epochs

    scale = 0.0
    while True:
        is_capped = weight * scale >= max_target
        remaining_budget = F.sum("source_size") * float(share) - F.sum(
            when(is_capped, max_target).otherwise(0)
        )
        next_scale = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources_df.select(
                "source",
                "source_size",
                least(weight * scale, max_target).alias("target"),
            )
        scale = next_scale


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many tokens to sample from each row, given its ``doc_id``, ``source`` and ``size``.

    Adds or replaces ``source_size``, ``target`` and ``taken``. A source's budget is its rounded target.
    It is allocated to full epochs first, then to documents in seeded hash order, truncating the last
    one to meet the budget exactly. The result is deterministic regardless of partitioning.

    Null or negative sizes are treated as 0. Null is a valid source, and sources missing from ``weights``
    (``source``, ``weight``) get no tokens. Rows with null or duplicate IDs are counted individually.
    A document larger than the entire budget is truncated as usual. Other columns are preserved
    regardless of their names, and empty input returns an empty DataFrame.
    """
    docs = docs.withColumn("size", greatest(col("size").cast("long"), lit(0)))
    docs = docs.drop("source_size", "target", "taken")
    offset_col, source_col = unique_column_names(docs, "before", "source")
    targets_df = compute_source_targets(
        docs, weights, share, max_epochs
    ).withColumnRenamed("source", source_col)
    cumulative_df = with_prefix_sum(
        docs,
        offset_col,
        group="source",
        amount="size",
        identity=["doc_id", "size"],
        seed=seed,
    )

    budget_expr = "CAST(round(target) AS BIGINT)"
    epochs_expr = f"{budget_expr} div source_size"
    remainder_expr = f"{budget_expr} % source_size"
    tokens_taken = expr(
        f"if(size = 0, 0, size * ({epochs_expr}) + least(size, greatest(0, {remainder_expr} - {offset_col})))"
    )
    plan_df = cumulative_df.join(targets_df, col("source").eqNullSafe(col(source_col)))
    return plan_df.withColumn("taken", tokens_taken).drop(offset_col, source_col)


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Expand a mix plan into one row per sampled document and ``epoch``. Sizes must be word counts.

    For each source, the ``text`` that exhausts the budget is truncated after its last sampled word.
    Documents that are not sampled or contain no words are dropped.
    """
    epochs = expr("sequence(0, (taken - 1) div size)")
    exploded_df = plan.filter("taken > 0").withColumn("epoch", explode(epochs))
    remaining_words = col("taken") - col("epoch") * col("size")
    text = when(
        remaining_words < col("size"), truncate_to_words(col("text"), remaining_words)
    ).otherwise(col("text"))
    return exploded_df.withColumn("text", text)
