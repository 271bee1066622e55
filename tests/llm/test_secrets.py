"""Test random forest secret detection and redaction. All credentials are randomly generated test data."""

from __future__ import annotations

from hashlib import sha256
from random import Random
from string import ascii_letters, digits

import pytest

from siltline.llm.language import load_language_model
from siltline.llm.model_files import save_model
from siltline.llm.secrets import (
    SecretModel,
    common_words,
    find_candidates,
    load_secret_model,
    redact_secrets,
    scan_secrets,
    train_secret_model,
)
from siltline.sources.tables import create_small_df
from tests.llm.corpora import generate_words, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal

pytestmark = pytest.mark.usefixtures("without_python")

FILES_SCHEMA = "doc_id bigint, path string, text string"


def generate_labelled_files(spark, rng: Random, num_files: int):
    """Generate labelled files where each negative differs from a secret in only its context, path or characters."""
    rows = []
    for doc_id in range(num_files):
        api_key = "".join(rng.choices(ascii_letters + digits, k=24))
        hex_token = rng.randbytes(20).hex()
        path, line, is_real = rng.choice(
            [
                ("app/main.py", f'token = "{hex_token}"', True),
                ("deploy/prod.env", f"API_KEY={api_key}", True),
                ("app/main.py", f'commit = "{hex_token}"', False),
                ("tests/example.env", f"API_KEY={api_key}", False),
                (
                    "deploy/prod.env",
                    f"API_KEY={''.join(generate_words(rng, 9))[:24]}",
                    False,
                ),
            ]
        )
        rows.append(
            (
                doc_id,
                path,
                f"{generate_text(rng, 5)} {line} {generate_text(rng, 5)}",
                is_real,
            )
        )
    return create_small_df(spark, rows, f"{FILES_SCHEMA}, is_real boolean")


@pytest.fixture(scope="module")
def model(spark) -> SecretModel:
    files_df = generate_labelled_files(spark, Random(1), 600)
    labels_df = files_df.selectExpr(
        "doc_id", "if(doc_id = 0, NULL, is_real) AS is_secret"
    )
    return train_secret_model(
        with_conflicting_columns(find_candidates(files_df).join(labels_df, "doc_id")),
        common_words(files_df),
    )


def test_classifies_held_out_findings_accurately(spark, model):
    files_df = generate_labelled_files(spark, Random(2), 300)
    assert (
        scan_secrets(files_df, model)
        .join(files_df, "doc_id")
        .filter("is_secret = is_real")
        .count()
        >= 294
    )


def test_saved_model_round_trips_and_fails_to_load_as_wrong_type(
    spark, model, tmp_path
):
    path = str(tmp_path / "secrets.json")
    save_model(spark, model, path)
    assert load_secret_model(spark, path) == model
    with pytest.raises(ValueError, match="holds no ByteConvNet"):
        load_language_model(spark, path)


def test_scan_reports_document_offsets_and_handles_edge_cases(spark, model):
    rng = Random(3)
    token = rng.randbytes(20).hex()
    line = f'token = "{token}"'
    long_text = f'é😀 commit = "{token}" {generate_text(rng, 100_000)} {line}'
    rows = [(1, "app/main.py", long_text), *[(None, "app/main.py", line)] * 2]
    rows += [(2, None, None), (3, None, ""), (4, None, line)]
    findings = scan_secrets(
        with_conflicting_columns(create_small_df(spark, rows, FILES_SCHEMA)), model
    ).collect()
    assert_rows_equal(
        [(row.doc_id, row.start) for row in findings],
        [(1, 13), (1, long_text.rindex(token)), (None, 9), (4, 9)],
    )
    assert {(row.length, row.fingerprint) for row in findings} == {
        (40, sha256(token.encode()).hexdigest())
    }
    assert all(row.is_secret == (row.start != 13) for row in findings if row.path)
    assert scan_secrets(create_small_df(spark, [], FILES_SCHEMA), model).count() == 0


def test_redaction_masks_only_secrets(spark, model):
    token = Random(5).randbytes(20).hex()
    templates = [
        (1, 'é😀 token = "{0}" ka lo mi commit = "{1}" tu sa ne token = "{0}"'),
        (1, 'commit = "{1}"'),
    ]
    templates += [*[(None, 'token = "{0}"')] * 2, (2, None), (3, "")]

    def build_rows(secret: str) -> list[tuple]:
        return [
            (doc_id, "app/main.py", template and template.format(secret, token))
            for doc_id, template in templates
        ]

    files_df = with_conflicting_columns(
        create_small_df(spark, build_rows(token), FILES_SCHEMA)
    )
    redacted_df = redact_secrets(files_df, scan_secrets(files_df, model), mask="***")
    assert redacted_df.columns == files_df.columns
    assert_rows_equal(redacted_df.select("doc_id", "path", "text"), build_rows("***"))


def test_model_trained_without_labels_flags_all_candidates(spark):
    files_df = generate_labelled_files(spark, Random(4), 5)
    model = train_secret_model(
        find_candidates(files_df).selectExpr("*", "true AS is_secret").limit(0), []
    )
    assert scan_secrets(files_df, model).filter("is_secret").count() == 5
