"""Predict each customer's probability of a repeat purchase."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.models.holdout import TRAIN, split_by_id
from tillbook.operators.filters import filter_dated_lines, filter_known_customers
from tillbook.schema import CUSTOMER_KEY
from tillbook.workspace import checkpoint

# Aggregates over a customer's purchase dates; age is the number of days before the outcome period.
_FEATURES = (
    "min(age) / 365",
    "ln(min(age))",
    "ln(max(age))",
    "ln(count(age))",
    "ln(1 + count_if(age <= 30))",
    "ln(1 + count_if(age <= 90))",
    "ln(1 + min(age) * (count(age) - 1) / (max(age) - min(age) + 7))",
)


def build_customer_features(
    lines: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build each customer's pre-period features (``habits``) and in-period label (``returned``)."""
    purchase_days = (
        filter_known_customers(filter_dated_lines(lines))
        .groupBy(CUSTOMER_KEY, F.to_date("date").alias("day"))
        .agg(F.min("row_id").alias("first_row"))
    )
    in_history = F.col("day") < start_date
    return (
        purchase_days.withColumn(
            "age", F.when(in_history, F.datediff(F.lit(start_date), "day"))
        )
        .groupBy(CUSTOMER_KEY)
        .agg(
            split_by_id(F.min(F.when(in_history, F.col("first_row")))).alias("split"),
            F.bool_or(F.col("day").between(start_date, end_date)).alias("returned"),
            F.array(*map(F.expr, _FEATURES)).alias("habits"),
            F.bool_or(in_history).alias("has_history"),
        )
        .filter("has_history")
        .drop("has_history")
    )


def predict_repeat_purchase(
    lines: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Predict the ``probability`` that each customer buys again from ``start_date`` to ``end_date``.

    The model is a logistic regression on recency and frequency, fitted on the training split.
    """
    customers = checkpoint(build_customer_features(lines, start_date, end_date))
    probability = _fit_probability_expr(customers.filter(F.col("split") == TRAIN))
    return customers.select(
        CUSTOMER_KEY, "split", "returned", probability.alias("probability")
    )


def _fit_probability_expr(train_df: DataFrame) -> Column:
    """Fit the model and return it as a column expression on ``habits``, so scoring needs no UDF."""
    n_examples, n_positive = train_df.agg(F.count("*"), F.count_if("returned")).first()
    if not 0 < n_positive < n_examples:
        # With fewer than two classes, fall back to the Laplace-smoothed base rate.
        return F.lit((n_positive + 1) / (n_examples + 2))
    labelled = train_df.select(
        array_to_vector(F.col("habits")).alias("features"),
        F.expr("double(returned) AS label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(labelled)
    weights = enumerate(model.coefficients.toArray().tolist())
    log_odds = model.intercept + sum(
        F.col("habits")[index] * weight for index, weight in weights
    )
    return 1 / (1 + F.exp(-log_odds))
