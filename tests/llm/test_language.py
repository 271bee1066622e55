"""Test training and full-document inference for the byte-level language identification CNN."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from siltline.llm.kernels.convnet import WINDOW_BYTES, ByteConvNet
from siltline.llm.language import (
    identify_languages,
    keep_languages,
    load_language_model,
    train_language_model,
)
from siltline.llm.model_files import save_model
from siltline.llm.sampling import balanced_sample
from siltline.sources.tables import create_small_df
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark) -> ByteConvNet:
    rng = Random(1)
    rows = [
        (lang, generate_text(rng, 40, lang)) for lang in SYLLABLES for _ in range(40)
    ]
    rows += [(None, "no label"), ("dd", None), ("ee", "12 34"), rows[0]]
    return train_language_model(
        with_conflicting_columns(create_small_df(spark, rows, LABELLED_SCHEMA)),
        steps=100,
    )


def test_classifies_held_out_three_word_texts(spark, model):
    rng = Random(2)
    held_out = create_small_df(
        spark,
        [(lang, generate_text(rng, 3, lang)) for lang in SYLLABLES for _ in range(100)],
        LABELLED_SCHEMA,
    )
    assert model.labels == tuple(SYLLABLES)
    assert (
        identify_languages(held_out, model)
        .filter("lang_pred = lang AND score BETWEEN 0 AND 1")
        .count()
        >= 297
    )


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, model, tmp_path):
    rng = Random(4)
    path = str(tmp_path / "the models" / "languages.json")
    save_model(spark, model, path)
    with pytest.raises(FileExistsError):
        save_model(spark, model, path)
    loaded_model = load_language_model(spark, path)
    windows = np.frombuffer(rng.randbytes(50 * WINDOW_BYTES), np.uint8).reshape(
        -1, WINDOW_BYTES
    )
    assert loaded_model.labels == model.labels
    assert (loaded_model.probabilities(windows) == model.probabilities(windows)).all()


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    rng = Random(3)
    mostly_bb_text = (
        f"{generate_text(rng, 20_000, 'aa')} {generate_text(rng, 60_000, 'bb')}"
    )
    mixed_text = " ".join(generate_text(rng, 300, lang)[:1500] for lang in SYLLABLES)
    docs = documents(
        spark,
        [
            (1, mostly_bb_text),
            *[(None, "kalomi")] * 2,
            (2, None),
            (3, ""),
            (4, "12 ?"),
            (5, mixed_text),
        ],
    )
    predictions = (
        identify_languages(docs, model)
        .filter("NOT doc_id <=> 5")
        .selectExpr("doc_id", "lang_pred", "score > 0")
    )
    assert_rows_equal(
        predictions,
        [
            (1, "bb", True),
            *[(None, "aa", True)] * 2,
            *((doc_id, "und", False) for doc_id in (2, 3, 4)),
        ],
    )
    filtered_df = keep_languages(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "score"),
        [(1, "mine"), (None, "mine"), (None, "mine")],
    )
    assert keep_languages(docs, model, languages=["bb"]).count() == 1
    assert identify_languages(documents(spark, []), model).count() == 0


def test_language_is_undetermined_without_training_data(spark):
    assert train_language_model(create_small_df(spark, [], LABELLED_SCHEMA)) is None
    assert_rows_equal(
        identify_languages(documents(spark, [(1, "text")]), None).select(
            "lang_pred", "score"
        ),
        [("und", 0.0)],
    )


def test_samples_are_bounded_balanced_and_deterministic(spark):
    df = spark.range(20_000).selectExpr("id", "if(id < 200, 'rare', 'common') AS lang")
    sample = balanced_sample(df, "lang", 200, seed=0).collect()
    assert 160 < len(sample) <= 200 and sum(row.lang == "rare" for row in sample) > 75
    assert_rows_equal(balanced_sample(df.repartition(3), "lang", 200, seed=0), sample)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filter_banks = tuple(rng.normal(size=(width, 256, 3)) for width in (2, 4))
    net = ByteConvNet(
        ("a", "b"), filter_banks, rng.normal(size=(6, 2)) / 10, np.zeros(2)
    )
    windows = rng.integers(256, size=(5, WINDOW_BYTES))
    labels = rng.integers(2, size=5)

    def compute_loss() -> float:
        return -np.log(net.probabilities(windows)[np.arange(5), labels]).mean()

    for weight, gradient in zip(
        [*net.banks, net.dense, net.bias], net.gradients(windows, labels)
    ):
        base_loss = compute_loss()
        perturbation = rng.normal(size=weight.shape) * 1e-7
        weight += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
