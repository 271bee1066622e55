"""Tests for model output against held-out data, simple baselines and synthetic ground truth."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from siltline import parse_config, refresh
from siltline.analytics.load_volume import learned_load_volume_anomalies
from siltline.analytics.platforms import learned_platform_backfill
from siltline.analytics.propensity import learned_purchase_propensity
from siltline.datasets import USER_ACTIVITY
from siltline.plain_sql import with_ctes
from siltline.plans.trial import Sandbox
from siltline.reports.drafts import proposals_to_config, draft, draft_dataset_config
from siltline.reports.renames import learned_renamed_columns
from siltline.sources.archive import BucketArchive
from tests.support import build_archive_rows, assert_rows_equal, run_sql, write_tables

APRIL = datetime(2026, 4, 1)
AUGUST = datetime(2026, 8, 1)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def platform_accuracies(spark, data_dir: str) -> tuple[float, float]:
    """Return test-set accuracy for the model and for a baseline of the most frequent platform per device."""
    query = """SELECT DISTINCT ingested_timestamp, file_name, file_row_number, device, source_platform
                   FROM event_payloads"""
    ground_truth = {row[:3]: row[3:] for row in run_sql(data_dir, with_ctes(query))[1]}
    rows = learned_platform_backfill(spark, data_dir).collect()
    expected_roles = [
        (
            *key,
            "unlabelled" if label is None else "train" if key[0] < AUGUST else "test",
        )
        for key, (_, label) in ground_truth.items()
    ]
    assert_rows_equal([row[:4] for row in rows], expected_roles)
    by_device = defaultdict(Counter)
    overall = Counter()
    for device, label in (
        ground_truth[row[:3]] for row in rows if row.row_role == "train"
    ):
        by_device[device][label] += 1
        overall[label] += 1
    assert {row.predicted_platform for row in rows} <= set(overall)
    test_rows = [
        (row.predicted_platform, *ground_truth[row[:3]])
        for row in rows
        if row.row_role == "test"
    ]
    return (
        np.mean([predicted == label for predicted, _, label in test_rows]),
        np.mean(
            [
                by_device.get(device, overall).most_common(1)[0][0] == label
                for _, device, label in test_rows
            ]
        ),
    )


def test_platform_model_outperforms_device_baseline(spark, medium_data):
    model_accuracy, baseline_accuracy = platform_accuracies(spark, medium_data)
    assert model_accuracy > baseline_accuracy + 0.2


def test_platform_model_ignores_uninformative_account_ids(spark, tmp_path):
    rng, rows = Random(1), []
    for i in range(6000):
        device = rng.choice("ab")
        rows.append(
            {
                "id": rng.randrange(1000),
                "event_metadata": f'{{"device": "{device}"}}',
                "file_name": "f",
            }
            | {"source_platform": rng.choice([device, "a", "b"]), "file_row_number": i}
            | {"ingested_timestamp": APRIL if i < 4000 else AUGUST}
        )
    model_accuracy, baseline_accuracy = platform_accuracies(
        spark, write_tables(tmp_path, raw_user_events=rows)
    )
    assert model_accuracy >= baseline_accuracy - 0.005


def test_platform_model_has_no_test_label_leakage(spark, odd_data, tmp_path):
    rows = [
        (
            row | {"source_platform": "leak"}
            if row["source_platform"] is not None
            and row["ingested_timestamp"] >= AUGUST
            else row
        )
        for row in read_rows(odd_data, "raw_user_events")
    ]
    platform_accuracies(spark, odd_data)
    predictions_df = learned_platform_backfill(
        spark, write_tables(tmp_path, raw_user_events=rows)
    )
    assert_rows_equal(
        predictions_df, learned_platform_backfill(spark, odd_data).collect()
    )


def roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_propensity_ranks_april_buyers(spark, data_root, scale):
    data_dir = str(data_root / scale)
    buyers_query = """SELECT id FROM staged_user_events
                  WHERE event_type = 'purchase' AND strftime(event_date, '%Y-%m') = '2026-04'"""
    buyers = {row[0] for row in run_sql(data_dir, buyers_query)[1]}
    ids, _, purchases, scores = map(
        np.array, zip(*learned_purchase_propensity(spark, data_dir).collect())
    )
    labels = np.array([account in buyers for account in ids])
    assert roc_auc(scores, labels) >= roc_auc(purchases, labels) - 0.01
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.1)


def test_propensity_uses_only_events_before_cutoff(spark, medium_data, tmp_path):
    history = [
        row
        for row in read_rows(medium_data, "staged_user_events")
        if row["event_date"] and row["event_date"] < APRIL
    ]
    scored = learned_purchase_propensity(spark, medium_data).collect()
    assert_rows_equal(
        learned_purchase_propensity(
            spark, write_tables(tmp_path, staged_user_events=history[::-1])
        ),
        scored,
    )
    event_counts = Counter(row["id"] for row in history if row["id"] is not None)
    purchase_counts = Counter(
        row["id"] for row in history if row["event_type"] == "purchase"
    )
    assert_rows_equal(
        [row[:3] for row in scored],
        [
            (account, count, purchase_counts[account])
            for account, count in event_counts.items()
        ],
    )


def test_propensity_scores_are_probabilities_on_edge_case_data(spark, odd_data):
    scores = [
        row.score for row in learned_purchase_propensity(spark, odd_data).collect()
    ]
    assert scores and all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize("days", [1, 5, 9, 60])
def test_expected_load_volume_matches_least_squares_fit(spark, tmp_path, days):
    counts = np.array(
        [
            0 if day == 40 else 30 + day + 10 * (day % 7 == 5) + day % 3
            for day in range(days)
        ]
    )
    rows = [
        {"ingested_timestamp": datetime(2026, 2, 20, 2, 30) + timedelta(day)}
        for day in range(days)
        for _ in range(counts[day])
    ]
    design_matrix = np.column_stack([np.eye(7)[np.arange(days) % 7], np.arange(days)])
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, counts)[0]
    result = sorted(
        learned_load_volume_anomalies(
            spark, write_tables(tmp_path, raw_user_events=rows)
        ).collect()
    )
    assert [row.row_count for row in result] == list(counts)
    assert [row.expected_rows for row in result] == pytest.approx(fitted)
    assert [day for day, row in enumerate(result) if row.is_anomaly] == (
        [40] if days > 40 else []
    )


def test_detects_synthetic_renames_without_false_positives(spark, tmp_path):
    rng = Random(2)
    # The email addresses are synthetic.
    generators = {
        "country": lambda: rng.choice(["DE", "FR", "SE"]),
        "email": lambda: f"user{rng.randrange(10**9)}@mail.example",
        "plan": lambda: rng.choice(["XL", "SM"]),
    }
    schemas = [
        {"country": "country", "email": "email"},
        {"land": "country", "contact": "email", "size": "plan"},
        {"country": "country", "land": "country", "ship_to": "country"},
    ]
    files = [
        (
            f"user_activity/user_profiles/{day}.csv",
            1,
            datetime(2026, 9, day),
            [
                ",".join(schema),
                *(
                    ",".join(generators[kind]() for kind in schema.values())
                    for _ in range(100)
                ),
            ],
        )
        for day, schema in enumerate(schemas, start=1)
    ]
    candidates = learned_renamed_columns(
        spark, write_tables(tmp_path, **build_archive_rows(files))
    ).collect()
    renames = {row.new_column: row.is_rename and row.old_column for row in candidates}
    assert renames == {
        "LAND": "COUNTRY",
        "CONTACT": "EMAIL",
        "SIZE": False,
        "SHIP_TO": False,
    }


def test_detects_only_known_column_rename(spark, medium_data):
    renames_df = (
        learned_renamed_columns(spark, medium_data)
        .filter("is_rename")
        .select("new_column", "old_column")
    )
    assert_rows_equal(renames_df, [("COUNTRY_CODE", "COUNTRY")])


def test_draft_configs_match_reference_and_are_runnable(spark, medium_data):
    proposals = draft(BucketArchive.open(spark, medium_data).scan(USER_ACTIVITY))
    drafts = events, checkouts, profiles = parse_config(
        {
            "pipelines": [
                proposals_to_config(proposals, dataset) for dataset in USER_ACTIVITY
            ]
        }
    )
    for draft_config, expected_config in zip(drafts, USER_ACTIVITY):
        assert (
            expected_config.declared_types.items()
            <= draft_config.declared_types.items()
        )
    assert profiles.declared_types["POSTCODE"] == "string"
    assert sorted(events.staging.primary_keys) == ["EVENT_DATE", "EVENT_TYPE", "ID"]
    paths = {
        (field.source, field.path)
        for block in checkouts.staging.flatten
        for field in block.fields
    }
    assert {
        ("CONTEXT", "shipping.address.country"),
        ("CONTEXT", "coupons[0]"),
        ("BASKET", "[0].sku"),
    } <= paths
    assert any(
        item.support < 0.02 and item.proposal.count(".bundle[0]") > 1
        for item in proposals
    )
    assert (checkouts.staging.primary_keys, profiles.staging.primary_keys) == (
        ("CHECKOUT_ID",),
        ("ID",),
    )
    assert (
        checkouts.staging.sort_key
        == profiles.staging.sort_key
        == ("`UPDATED_AT` DESC",)
    )
    assert set(map(str.upper, USER_ACTIVITY[0].staging.field_names)) <= set(
        events.staging.field_names
    )
    sandbox = Sandbox(spark, medium_data, *drafts)
    for layers in refresh(sandbox.lake, sandbox.bucket.receive(), drafts):
        assert (
            layers.raw.quarantine.read().count() < 0.1 * layers.raw.table.read().count()
        )


def test_config_drafts_and_rename_detection_handle_edge_case_files(spark, odd_data):
    assert all(
        0 <= row.support <= 1 for row in draft_dataset_config(spark, odd_data).collect()
    )
    assert all(
        0 <= row.score <= 1
        for row in learned_renamed_columns(spark, odd_data).collect()
    )
