"""Match URLs against allowlists and blocklists by hash prefix, using only DataFrame functions.

Each URL is expanded into the host-suffix and path-prefix expressions that a rule could match. This
turns host and path matching into an equi-join that scales to lists of any size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    least,
    left,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from siltline.llm.steps import store
from siltline.llm.text import ascii_lower

VERDICTS = ("allow", "block")
URL_PARTS = r"://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (host, path, verdict). Read long lists from a table instead."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(
        inline(
            rules_array.cast("array<struct<host:string,path:string,verdict:string>>")
        )
    )


def _with_digest(
    df: DataFrame, host_col: str, path_col: str, prefix_bytes: int
) -> DataFrame:
    digest = unhex(sha2(concat(host_col, path_col), 256))
    return df.withColumn("digest", digest).withColumn(
        "prefix", substring("digest", 1, prefix_bytes)
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    verdict_error = raise_error(lit("a rule's verdict must be allow or block"))
    normalized = rules.filter("host != ''").select(
        ascii_lower(col("host")).alias("host"),
        regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/").alias("path"),
        when(col("verdict").isin(*VERDICTS), col("verdict"))
        .otherwise(verdict_error)
        .alias("verdict"),
    )
    return store(
        _with_digest(normalized.distinct(), "host", "path", prefix_bytes), "url-rules"
    )


def _expand_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into ``host_suffix`` and ``path_prefix`` pairs, up to the longest rule host and path.

    Prefixes end after each slash and at the length of every rule path that has no trailing slash.
    """
    max_labels, max_path_length, extra_lengths = rules.selectExpr(
        "coalesce(max(size(split(host, '[.]'))), 1)",
        "coalesce(max(length(path)), 0)",
        "collect_set(length(path)) FILTER (WHERE NOT endswith(path, '/'))",
    ).first()
    path = col("path")

    def is_prefix_boundary(length: Column) -> Column:
        return (path.substr(length, lit(1)) == "/") & (length > 0) | length.isin(
            extra_lengths
        )

    prefix_lengths = F.filter(
        sequence(lit(0), least(F.length(path), lit(max_path_length))),
        is_prefix_boundary,
    )
    label_counts = f"sequence(1, least(size(split(host, '[.]')), {max_labels}))"
    suffixes = expr(
        f"transform({label_counts}, labels -> substring_index(host, '.', -labels))"
    )
    prefixes = transform(prefix_lengths, lambda length: left(path, length))
    return urls.withColumn("path_prefix", explode(prefixes)).withColumn(
        "host_suffix", explode(suffixes)
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, *, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Add or replace ``host``, ``path``, the best matching ``rule`` and its ``verdict`` for each ``url``.

    A rule (``host``, ``path``, ``verdict``) matches URLs on its host or any subdomain whose path starts
    with the rule's path. The longest rule takes precedence; ties go to block rules, then the longer host.
    Expressions are joined to rules on the first ``prefix_bytes`` bytes of their SHA-256, and matches
    are verified against the full digest.

    Unmatched URLs get a null rule and the ``default`` verdict. URLs that are null or lack ``://`` get an
    empty host and path. Ports and user names remain part of the host. Duplicate URLs are classified once
    and all their rows are returned. The number of expressions per URL is bounded regardless of its
    length. Other columns pass through, and empty input returns an empty result. Rules without a host
    are ignored, and rules without a path cover the whole host.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    url = coalesce("url", lit(""))
    parts = {
        "host": ascii_lower(regexp_extract(url, URL_PARTS, 1)),
        "path": regexp_extract(url, URL_PARTS, 2),
    }
    parsed = pages.drop("rule", "verdict").withColumns(parts)

    rules = _hash_rules(rules, prefix_bytes)
    expressions = _expand_url_expressions(
        parsed.select("host", "path").distinct(), rules
    )
    ranked_rules = rules.selectExpr(
        "prefix",
        "digest AS rule_digest",
        "struct(length(host || path), verdict, length(host), host || path AS rule) AS precedence",
    )
    candidates = _with_digest(
        expressions, "host_suffix", "path_prefix", prefix_bytes
    ).join(ranked_rules, "prefix")
    match_precedence = when(col("digest") == col("rule_digest"), col("precedence"))
    best_matches = candidates.groupBy("host", "path").agg(
        F.max(match_precedence).alias("winner")
    )
    classified = parsed.join(
        best_matches.select("host", "path", "winner.rule", "winner.verdict"),
        ["host", "path"],
        "left",
    )
    return classified.withColumn("verdict", coalesce("verdict", lit(default)))
