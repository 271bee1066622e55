"""Purchase propensity model: each account's probability of making a purchase next month."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr

from siltline.functions.sql_text import literal
from siltline.sources.tables import read_table
from siltline.storage.scratch import materialize

# Training labels come from the last month of history, and features from the period before it.
LAST_MONTH_START = datetime(2026, 3, 1)
HISTORY_CUTOFF = datetime(2026, 4, 1)
REGULARISATION = 0.01


def _feature_expressions(event_count: str, purchase_count: str) -> list[str]:
    """Return SQL expressions for the log-scaled purchase count, event count and smoothed purchase rate."""
    return [
        f"log1p({purchase_count})",
        f"log1p({event_count})",
        f"log(({purchase_count} + 1) / ({event_count} + 5))",
    ]


def _fit_log_odds_sql(examples: DataFrame, features: list[str]) -> str:
    """Fit a logistic regression to weighted examples and return its log-odds as SQL over ``features``."""
    model = LogisticRegression(weightCol="accounts", regParam=REGULARISATION).fit(
        examples
    )
    terms = (
        f"{float(weight)!r}D * {feature}"
        for weight, feature in zip(model.coefficients, features)
    )
    return " + ".join([f"{model.intercept!r}D", *terms])


def learned_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each account's probability of a purchase in April from its prior activity."""
    in_feature_period = f"event_date < {literal(LAST_MONTH_START)}"
    accounts = (
        read_table(spark, data_dir, "staged_user_events")
        .filter(f"id IS NOT NULL AND event_date < {literal(HISTORY_CUTOFF)}")
        .groupBy("id")
        .agg(
            expr("count(*) AS past_events"),
            expr("count_if(event_type = 'purchase') AS past_purchases"),
            expr(f"count_if({in_feature_period}) AS early_events"),
            expr(
                f"count_if({in_feature_period} AND event_type = 'purchase') AS early_purchases"
            ),
        )
    )
    accounts = materialize(accounts, "accounts").selectExpr(
        "*", "past_purchases > early_purchases AS bought"
    )
    training_accounts = accounts.filter("early_events > 0")
    num_accounts, num_buyers, scale_factor = training_accounts.selectExpr(
        "count(*)",
        "count_if(bought)",
        "try_divide(sum(early_events), sum(past_events))",
    ).first()
    if 0 < num_buyers < num_accounts:
        # Collapse accounts with the same counts and label into one weighted example to keep the training set small.
        feature_vector = array_to_vector(
            array(*map(expr, _feature_expressions("early_events", "early_purchases")))
        )
        examples = (
            training_accounts.groupBy("early_events", "early_purchases", "bought")
            .agg(expr("double(count(*)) AS accounts"))
            .select(
                feature_vector.alias("features"),
                expr("double(bought) AS label"),
                "accounts",
            )
        )
        # Scoring uses one more month of history than the training features, so scale its counts down to match.
        features = _feature_expressions(
            f"past_events * {scale_factor!r}D", f"past_purchases * {scale_factor!r}D"
        )
        score_sql = f"1 / (1 + exp(-({_fit_log_odds_sql(examples, features)})))"
    else:
        score_sql = f"{(num_buyers + 1) / (num_accounts + 2)!r}D"
    return accounts.selectExpr(
        "id", "past_events", "past_purchases", f"{score_sql} AS score"
    )
