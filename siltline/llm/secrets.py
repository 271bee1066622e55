"""Detect secrets in text, using a random forest to filter out false positives.

Broad regexes extract candidates. The forest classifies them by length, character transitions,
dictionary coverage, path and context words. It is trained with Spark ML and compiled to a single
SQL expression, so scanning uses only DataFrame functions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    get,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_count,
    regexp_extract_all,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from siltline.llm.model_files import load_model_fields
from siltline.llm.sampling import balanced_sample
from siltline.llm.steps import repartition_if_small, store
from siltline.llm.text import unique_column_names
from siltline.storage.scratch import scratch_area

# Candidate secrets: a quoted value in an assignment, an unquoted value after "=", or any long token.
CANDIDATE_PATTERN = "|".join(
    (
        r"""(?<=["'])(?<=[=:]\x20?.)[^\s"']{6,}+(?=["'])""",
        r"""(?<==)[^\s"'=&;,]{8,}+={0,2}""",
        r"(?<![\w+/-])[\w+/-]{16,}+(?:={1,2}(?![\w\"']))?",
    )
)
CONTEXT_CHARACTERS = 48
NEIGHBOURS = 3
MAX_WEIGHTED_WORDS = 256
FINDING_COLUMNS = ("candidate", "before", "after", "path")


def _words(column: str) -> Column:
    return regexp_extract_all(lower(column), lit("[a-z]+"), 0)


def common_words(docs: DataFrame, count: int = 2000) -> list[str]:
    """Return the most frequent words in the corpus, for use when no dictionary is available."""
    words = repartition_if_small(docs).select(
        explode(regexp_extract_all("text", lit("[a-z]{3,32}"), 0)).alias("word")
    )
    return [
        row.word
        for row in words.groupBy("word")
        .count()
        .orderBy(desc("count"), "word")
        .take(count)
    ]


def find_candidates(docs: DataFrame) -> DataFrame:
    """Extract each ``candidate`` with its ``start`` offset and its ``before`` and ``after`` context.

    Requires ``doc_id``, ``path`` and ``text``. Offsets are zero-based and measured in characters.
    Label the resulting rows to train a model.
    """
    key_columns = ["doc_id", "path", "text_hash"]
    split_docs = repartition_if_small(docs).select(
        "doc_id",
        "path",
        xxhash64("text").alias("text_hash"),
        regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0).alias("candidate"),
        split("text", CANDIDATE_PATTERN).alias("before"),
    )
    with_context = arrays_zip(
        "candidate", "before", F.slice("before", 2, size("before")).alias("after")
    )
    candidates = split_docs.select(
        *key_columns, posexplode(with_context).alias("place", "found")
    ).selectExpr(
        *key_columns,
        "place",
        "found.candidate",
        f"right(found.before, {CONTEXT_CHARACTERS}) AS before",
        f"left(found.after, {CONTEXT_CHARACTERS}) AS after",
        "length(found.before) + length(found.candidate) AS advance",
    )
    candidates = (
        candidates.filter("candidate IS NOT NULL").repartition(*key_columns).distinct()
    )
    start = F.sum("advance").over(
        Window.partitionBy(*key_columns).orderBy("place")
    ) - F.length("candidate")
    return candidates.select(
        "doc_id", "text_hash", start.alias("start"), *FINDING_COLUMNS
    )


def _words_before() -> Column:
    return F.slice(reverse(_words("before")), 1, NEIGHBOURS)


def _neighbours() -> Column:
    return concat(_words_before(), F.slice(_words("after"), 1, NEIGHBOURS))


def _log_odds(sample: DataFrame, words: Column) -> dict[str, float]:
    """Return the log-odds of a secret for each of the most frequent words, smoothed towards 0."""
    by_word = sample.select(
        "is_secret", explode(array_distinct(words)).alias("word")
    ).groupBy("word")
    log_odds = expr("ln((count_if(is_secret) + 5) / (count_if(NOT is_secret) + 5))")
    word_stats = by_word.agg(log_odds.alias("odds"), F.count("*").alias("n"))
    return {
        row.word: row.odds
        for row in word_stats.orderBy(desc("n"), "word").take(MAX_WEIGHTED_WORDS)
    }


@dataclass(frozen=True)
class FeatureExtractor:
    """Computes numeric features for a finding from dictionary character trigrams and per-word log-odds."""

    trigrams: tuple[str, ...]
    neighbour_odds: Mapping[str, float]
    path_odds: Mapping[str, float]

    def of_finding(self) -> dict[str, Column]:
        """Return the feature expressions by name. Feature values are never null."""
        candidate = col("candidate")
        length = F.length("candidate")

        def match_rate(pattern: str) -> Column:
            return try_divide(regexp_count(candidate, lit(pattern)), length)

        def lookup_log_odds(words: Column, log_odds: Mapping[str, float]) -> Column:
            lookup = map_from_arrays(
                lit(["", *log_odds]), lit([0.0, *log_odds.values()])
            )
            return transform(words, lambda word: coalesce(lookup[word], lit(0.0)))

        trigrams = regexp_extract_all(lower(candidate), lit("(?=([a-z]{3}))"), 1)
        known_count = size(
            F.filter(trigrams, lambda trigram: trigram.isin(list(self.trigrams)))
        )
        neighbour_odds = lookup_log_odds(_neighbours(), self.neighbour_odds)
        path_odds = lookup_log_odds(_words("path"), self.path_odds)
        features = {
            "length": length,
            "class_changes": match_rate("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
            "letter_digit_changes": match_rate("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
            "repeated_characters": match_rate(r"(.)(?=\1)"),
            "digits": match_rate("[0-9]"),
            "separators": match_rate("[-_./]"),
            "dictionary_coverage": try_divide(known_count, length - 2),
            "is_assigned": col("before").rlike(r"""[=:]\s*["']?$"""),
            "nearest_word": get(
                lookup_log_odds(_words_before(), self.neighbour_odds), 0
            ),
            "most_secret_neighbour": array_max(neighbour_odds),
            "least_secret_neighbour": array_min(neighbour_odds),
            "most_secret_folder": array_max(path_odds),
            "least_secret_folder": array_min(path_odds),
        }
        return {
            name: coalesce(value.cast("double"), lit(0.0))
            for name, value in features.items()
        }


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Convert a Spark ML decision tree's debug string to a SQL expression for its prediction."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return f"{line.removeprefix('Predict: ')}D"
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left = _tree_to_sql(lines, feature_names)
    _ = next(lines)
    right = _tree_to_sql(lines, feature_names)
    return f"if({feature_names[int(feature_index)]} <= {threshold}D, {left}, {right})"


@dataclass(frozen=True)
class SecretModel:
    """A serializable random forest. Each tree is a SQL expression over the features that predicts 0 or 1."""

    features: FeatureExtractor
    trees: tuple[str, ...]


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str],
    *,
    max_findings: int = 20_000,
    trees: int = 25,
    depth: int = 8,
    seed: int = 0,
) -> SecretModel:
    """Train a model on at most ``max_findings`` rows from ``find_candidates``, labelled with ``is_secret``.

    Unlabelled rows are ignored. Unless both classes are present, the model classifies every
    candidate as a secret.
    """
    trigrams = sorted(
        {
            trigram
            for word in dictionary
            for trigram in re.findall("(?=([a-z]{3}))", word.lower())
        }
    )
    with scratch_area(findings.sparkSession):
        labelled = findings.select(*FINDING_COLUMNS, "is_secret").fillna(
            "", list(FINDING_COLUMNS)
        )
        sample = store(
            balanced_sample(labelled, "is_secret", max_findings, seed), "findings"
        )
        extractor = FeatureExtractor(
            tuple(trigrams),
            _log_odds(sample, _neighbours()),
            _log_odds(sample, _words("path")),
        )
        if sample.select("is_secret").distinct().count() < 2:
            return SecretModel(extractor, ("1D",))
        feature_columns = extractor.of_finding()
        vector = array_to_vector(array(*feature_columns.values())).alias("features")
        training_df = store(
            sample.select(vector, col("is_secret").cast("double").alias("label")),
            "examples",
        )
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(
            training_df.coalesce(1)
        )
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees)
    return SecretModel(
        extractor,
        tuple(_tree_to_sql(lines, list(feature_columns)) for lines in tree_dumps),
    )


def load_secret_model(spark: SparkSession, path: str) -> SecretModel:
    """Load a model written by ``save_model``. Its trees are executed as SQL, so only load trusted files."""
    fields = load_model_fields(spark, path, SecretModel)
    extractor_fields = fields["features"] | {
        "trigrams": tuple(fields["features"]["trigrams"])
    }
    return SecretModel(FeatureExtractor(**extractor_fields), tuple(fields["trees"]))


def score_findings(findings: DataFrame, model: SecretModel) -> DataFrame:
    """Add or replace ``score``, the fraction of trees that classify a finding as a secret."""
    features = (
        value.alias(name) for name, value in model.features.of_finding().items()
    )
    features_df = findings.drop("score").select(struct("*").alias("finding"), *features)
    votes = (
        f"aggregate(array({', '.join(model.trees)}), 0D, (total, vote) -> total + vote)"
    )
    return features_df.selectExpr("finding.*", f"{votes} / {len(model.trees)} AS score")


def scan_secrets(
    docs: DataFrame, model: SecretModel, *, min_score: float = 0.5
) -> DataFrame:
    """Find and classify all candidate secrets in documents with ``doc_id``, ``path`` and ``text``.

    Returns one row per candidate: ``doc_id``, ``path``, ``text_hash``, ``start`` and ``length`` in
    characters, a SHA-256 ``fingerprint`` instead of the raw value, ``score``, and ``is_secret``, which
    is true when the score is at least ``min_score``.

    Null or empty text has no candidates, and long text is scanned in full. A null path contributes no
    words, and null ids are preserved. Documents are deduplicated by id, path and text. Other columns
    are ignored. Empty input returns an empty result.
    """
    return score_findings(find_candidates(docs), model).select(
        "doc_id",
        "path",
        "text_hash",
        "start",
        F.length("candidate").alias("length"),
        sha2("candidate", 256).alias("fingerprint"),
        "score",
        (col("score") >= min_score).alias("is_secret"),
    )


def redact_secrets(
    docs: DataFrame, findings: DataFrame, *, mask: str = "[SECRET]"
) -> DataFrame:
    """Return all rows, replacing each secret that ``scan_secrets`` found in ``text`` with ``mask``.

    Non-secret candidates, texts without secrets (including nulls) and all other columns are unchanged.
    """
    key_col, spans_col = unique_column_names(docs, "key", "spans")
    span = struct("start", expr("start + length AS end"))
    secrets = findings.filter("is_secret").groupBy(
        struct("doc_id", "path", "text_hash").alias(key_col)
    )
    secrets = secrets.agg(sort_array(collect_list(span)).alias(spans_col))
    joined = docs.join(
        secrets,
        struct("doc_id", "path", xxhash64("text").alias("text_hash")) == col(key_col),
        "left",
    )
    unmasked_segments = zip_with(
        array_prepend(col(spans_col)["end"], 0),
        array_append(col(spans_col)["start"], F.length("text")),
        lambda start, end: substring(
            "text", (start + 1).cast("int"), (end - start).cast("int")
        ),
    )
    return joined.withColumn(
        "text", coalesce(array_join(unmasked_segments, mask), "text")
    ).drop(key_col, spans_col)
