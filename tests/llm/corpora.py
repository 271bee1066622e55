"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from siltline.sources.tables import create_small_df

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key _key __key row best size start end words content digest bucket shard slot score rule verdict host removed kept"
    " text_hash set_id class_id spans taken target epoch rest lang_pred document candidate"
).split()

SYLLABLES = {
    "aa": "ka lo mi tu sa ne pi vo".split(),
    "bb": "sch ung ber ö keit zu ach pf".split(),
    "cc": "ção lhe nh ão que rr es í".split(),
}


def generate_words(rng: Random, num_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(generate_words(rng, num_words, lang))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name that could collide with an operator's own columns."""
    return df.withColumns(
        {
            name: lit("mine")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows and add the conflicting columns."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string")
    )
