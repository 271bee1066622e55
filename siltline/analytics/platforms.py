"""Backfill the platform for events loaded before that column existed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from siltline.config import JsonField
from siltline.datasets import LOAD_ORDER, PAYLOAD
from siltline.operators.dedup import top_n_per_key
from siltline.operators.flatten import extract_fields, with_parsed_json
from siltline.operators.lookup import lookup_join
from siltline.sources.tables import read_table
from siltline.storage.scratch import materialize

TRAINING_CUTOFF = "TIMESTAMP_NTZ '2026-08-01'"

# Each rule predicts the most frequent label among training rows that match on its columns. The last
# two are fallbacks; the others are used only if they beat the device-only accuracy by at least MIN_GAIN.
FEATURES = ("id", "device", "country")
RULES = (("id", "device"), ("id",), ("device", "country"), ("device",), ())
MIN_GAIN = 0.02


def _context_key(columns: Sequence[str]) -> str:
    """Return a SQL expression that encodes the columns as a single null-safe join key."""
    return f"to_json(array({', '.join(f'string({name})' for name in columns) or 'string(NULL)'}))"


def _explode_rule_contexts(rule_ids: Sequence[int]) -> str:
    contexts = ", ".join(
        f"struct({rule_id} AS rule, {_context_key(RULES[rule_id])} AS context)"
        for rule_id in rule_ids
    )
    return f"inline(array({contexts}))"


def _fit(examples: DataFrame) -> DataFrame:
    """Compute the most frequent ``label`` and leave-one-out validation counts for each rule and context."""
    label_counts = (
        examples.groupBy(*FEATURES, "label")
        .count()
        .selectExpr(_explode_rule_contexts(range(len(RULES))), "label", "count")
        .groupBy("rule", "context", "label")
        .agg(expr("sum(count) AS votes"))
        .selectExpr("*", "sum(votes) OVER (PARTITION BY rule, context) AS total")
    )
    margin_sql = "best - 1 - second"
    return (
        top_n_per_key(
            label_counts, ["rule", "context"], ["votes DESC", "label"], 2, "rank"
        )
        .groupBy("rule", "context", "total")
        .agg(
            expr("min_by(label, rank) AS label"),
            expr("max(votes) AS best"),
            expr("sum(votes) - max(votes) AS second"),
        )
        .selectExpr(
            "rule",
            "context",
            "label",
            "if(total > 1, total, 0) AS trials",
            f"if(total > 1, best * (sign({margin_sql}) + 1) / 2, 0) AS hits",
        )
    )


def _select_rules(model: DataFrame) -> list[int]:
    """Return the indices of the rules that meet ``MIN_GAIN``, most accurate first, followed by the fallbacks."""
    accuracy = dict(
        model.filter("trials > 0")
        .groupBy("rule")
        .agg(expr("sum(hits) / sum(trials)"))
        .collect()
    )
    *candidates, device_rule, global_rule = range(len(RULES))
    selected = [
        rule_id
        for rule_id in candidates
        if accuracy.get(rule_id, 0) >= accuracy.get(device_rule, 0) + MIN_GAIN
    ]
    return [*sorted(selected, key=accuracy.get, reverse=True), device_rule, global_rule]


def learned_platform_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the platform of every RAW event from its account, device and country.

    Labelled rows loaded before ``TRAINING_CUTOFF`` form the training set; the rest are held out for testing.
    Each prediction comes from the highest-ranked rule that saw the row's context in training.
    """
    events = with_parsed_json(
        read_table(spark, data_dir, "raw_user_events"), PAYLOAD, "payload"
    )
    split_sql = f"""CASE
        WHEN source_platform IS NULL THEN 'unlabelled'
        WHEN ingested_timestamp < {TRAINING_CUTOFF} THEN 'train'
        ELSE 'test'
    END"""
    events = extract_fields(events, "payload", [JsonField("device", "device")])
    events = events.selectExpr(
        *LOAD_ORDER, *FEATURES, f"{split_sql} AS row_role", "source_platform AS label"
    ).distinct()
    events = materialize(events, "examples")
    model = materialize(_fit(events.filter("row_role = 'train'")), "model")
    rule_ids = _select_rules(model)
    feature_key_sql = f"{_context_key(FEATURES)} AS situation"
    rule_contexts = (
        events.select(*FEATURES)
        .distinct()
        .selectExpr(feature_key_sql, _explode_rule_contexts(rule_ids))
    )
    predictions = (
        lookup_join(rule_contexts, model, ["rule", "context"], is_stored=True)
        .groupBy("situation")
        .agg(
            expr(
                f"min_by(label, array_position(array{tuple(rule_ids)}, rule)) AS predicted_platform"
            )
        )
    )
    return lookup_join(
        events.selectExpr("*", feature_key_sql), predictions, ["situation"], "left"
    ).select(*LOAD_ORDER, "row_role", "predicted_platform")
