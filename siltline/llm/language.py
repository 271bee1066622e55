"""Language identification with a byte-level convolutional network trained on labelled documents."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, struct, when

from siltline.llm.kernels.convnet import FILTERS_PER_WIDTH, WINDOW_BYTES, ByteConvNet
from siltline.llm.model_files import load_model_fields
from siltline.llm.sampling import balanced_sample
from siltline.llm.steps import repartition_if_small
from siltline.llm.text import unique_column_names

UNDETERMINED = "und"
LETTER = r"\p{L}"


def train_language_model(
    labelled_docs: DataFrame,
    *,
    max_documents: int = 8000,
    windows_per_document: int = 8,
    steps: int = 500,
    filters: int = FILTERS_PER_WIDTH,
    seed: int = 0,
) -> ByteConvNet | None:
    """Train a model to predict ``lang`` from ``text``. Return None if no labelled text contains a letter.

    Training samples at most ``max_documents`` rows, balanced across languages, and takes
    ``windows_per_document`` windows at pseudo-random offsets in each. It is deterministic for the same input.
    For more than a dozen languages, increase ``filters`` (per kernel width) and ``steps``.
    """
    non_null_df = labelled_docs.filter("lang IS NOT NULL").select("lang", "text")
    sample_df = balanced_sample(
        non_null_df.filter(col("text").rlike(LETTER)), "lang", max_documents, seed
    )
    start_expr = f"1 + pmod(xxhash64(length(content), draw), greatest(1, length(content) - {WINDOW_BYTES - 1}))"
    windows_expr = f"transform(sequence(1, {windows_per_document}), draw -> substring(content, {start_expr}, {WINDOW_BYTES}))"
    windows_df = sample_df.selectExpr(
        "lang", "binary(' ' || text) AS content"
    ).selectExpr("lang", f"explode({windows_expr})")
    examples = sorted(
        (lang, bytes(window).ljust(WINDOW_BYTES))
        for lang, window in windows_df.collect()
    )
    if not examples:
        return None
    languages, contents = zip(*examples)
    matrix = np.frombuffer(b"".join(contents), np.uint8).reshape(-1, WINDOW_BYTES)
    return ByteConvNet.train(matrix, languages, steps=steps, filters=filters, seed=seed)


def load_language_model(spark: SparkSession, path: str) -> ByteConvNet:
    """Load a model written by ``save_model``, so later batches can be scored with identical weights."""
    fields = load_model_fields(spark, path, ByteConvNet)
    *filter_banks, dense, bias = (
        np.array(weights, np.float32)
        for weights in (*fields["banks"], fields["dense"], fields["bias"])
    )
    return ByteConvNet(tuple(fields["labels"]), tuple(filter_banks), dense, bias)


def identify_languages(docs: DataFrame, model: ByteConvNet | None) -> DataFrame:
    """Add or replace ``lang_pred`` and its ``score`` (0 to 1), using the full ``text`` as the only input.

    The score approximates the fraction of the text in the predicted language. The result is ``und``
    with score 0 if the text is null or has no letters, or if ``model`` is None. Ties are broken
    alphabetically. Rows are classified independently, regardless of length or duplicates. Other columns
    are preserved, and empty input returns an empty DataFrame.
    """
    if model is None:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})

    @arrow_udf("label string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        return model.classify(texts)

    (prediction_col,) = unique_column_names(docs, "best")
    has_letter = col("text").rlike(LETTER)
    output_columns = {
        "lang_pred": when(has_letter, col(prediction_col)["label"]).otherwise(
            UNDETERMINED
        ),
        "score": when(has_letter, col(prediction_col)["score"]).otherwise(0.0),
    }
    # Mark the UDF as nondeterministic so that a filter on its result does not run inference twice.
    return (
        repartition_if_small(docs)
        .withColumn(prediction_col, classify.asNondeterministic()("text"))
        .withColumns(output_columns)
        .drop(prediction_col)
    )


def keep_languages(
    docs: DataFrame,
    model: ByteConvNet | None,
    *,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the original rows scoring at least ``min_score`` in one of ``languages`` (default: any in the model)."""
    predictions_df = identify_languages(
        docs.select("text", struct("*").alias("row")), model
    )
    is_target_language = (
        col("lang_pred") != UNDETERMINED
        if languages is None
        else col("lang_pred").isin(list(languages))
    )
    return predictions_df.filter(
        is_target_language & (col("score") >= min_score)
    ).select("row.*")
