"""Brand rankings, RFM scores, cohorts and repurchase rates of known customers, from clean lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import safe_divide, total
from tillbook.functions.times import truncate_to_month, format_month
from tillbook.operators.filters import filter_dated_lines, filter_known_customers
from tillbook.operators.running import with_running_totals
from tillbook.reports.consumers import (
    RANKING_COLUMNS,
    aggregate_customer_totals,
    build_leaderboards,
    unpivot_rankings,
)
from tillbook.schema import BRAND_KEYS, CUSTOMER_KEY, TOTAL_TYPE
from tillbook.settings import Settings
from tillbook.workspace import checkpoint

SCORE_LEVELS = 5

# Input expression for each score, signed so that higher is better.
_RFM_SCORE_INPUTS = {
    "recency_score": "-recency_days",
    "frequency_score": "bills",
    "value_score": "total_value",
}


def top_consumers_per_brand(lines: DataFrame, settings: Settings) -> DataFrame:
    """Return each brand's top customers, ranked separately by value and by volume."""
    metrics = unpivot_rankings(aggregate_customer_totals(lines, BRAND_KEYS))
    ranked = build_leaderboards(metrics, BRAND_KEYS, settings.top_customers)
    return ranked.select(
        *BRAND_KEYS, "ranked_by", "position", CUSTOMER_KEY, *RANKING_COLUMNS.values()
    )


def customer_rfm(lines: DataFrame, report_day: date) -> DataFrame:
    """Score each customer's recency, frequency and value before ``report_day`` from 1 to 5.

    Scores are quintiles based on the fraction of customers with a strictly worse value, so ties
    get the same score. The exact thresholds, at most five per score, are computed first to avoid
    sorting the customer rows.
    """
    day = F.to_date("date")
    customers = checkpoint(
        filter_known_customers(
            filter_dated_lines(lines).filter(day < F.lit(report_day))
        )
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.datediff(F.lit(report_day), F.max(day))
            .cast("long")
            .alias("recency_days"),
            F.count_distinct("number").alias("bills"),
            total("totalAmount").alias("total_value"),
        )
    )
    metrics = customers.selectExpr(
        *[f"CAST({e} AS {TOTAL_TYPE}) AS {s}" for s, e in _RFM_SCORE_INPUTS.items()]
    )
    histogram = (
        metrics.unpivot([], list(_RFM_SCORE_INPUTS), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    cumulative = with_running_totals(
        histogram, ["merit"], {"count": "count"}, by=["score"]
    )
    quintile = F.expr(f"1 + {SCORE_LEVELS} * (running_count - count) DIV overall_count")
    thresholds = (
        cumulative.groupBy("score", quintile.alias("level"))
        .agg(F.min("merit"))
        .collect()
    )

    scores = dict.fromkeys(_RFM_SCORE_INPUTS, F.lit(1).cast("long"))
    for score, level, threshold in sorted(thresholds):
        scores[score] = F.when(
            F.expr(_RFM_SCORE_INPUTS[score]) >= threshold, level
        ).otherwise(scores[score])
    return customers.withColumns(scores)


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts by first purchase month.

    Both windows have one row per month, so large customers or cohorts cannot skew them.
    """
    monthly_activity = (
        filter_known_customers(filter_dated_lines(lines))
        .groupBy(CUSTOMER_KEY, truncate_to_month("date").alias("month"))
        .agg(total("totalAmount").alias("sales"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy(CUSTOMER_KEY)))
    )
    cohorts = monthly_activity.groupBy(
        format_month(F.col("cohort")).alias("cohort_month"),
        F.months_between("month", "cohort").cast("long").alias("months_since"),
    ).agg(F.count("*").alias("active_customers"), F.sum("sales").alias("total_sales"))
    # Every member is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        safe_divide("active_customers", cohort_size).alias("retention"),
        "total_sales",
    )


def repurchase_curve(lines: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Estimate the cumulative repurchase rate per category by ``days`` since purchase.

    Uses the Kaplan-Meier estimator. Purchases with no repurchase by ``end_date`` are right-censored
    and count as at risk (``waiting``) only while observed, so they do not bias the curve downwards.
    """
    partition_keys = [CUSTOMER_KEY, "category"]
    visits = (
        filter_known_customers(filter_dated_lines(lines.filter("totalAmount > 0")))
        .select(*partition_keys, F.to_date("date").alias("day"))
        .filter(F.col("day").between(start_date, end_date))
        .distinct()
        .withColumn(
            "next_day",
            F.lead("day").over(Window.partitionBy(*partition_keys).orderBy("day")),
        )
    )
    duration = F.datediff(F.coalesce("next_day", F.lit(end_date)), "day").cast("long")
    duration_counts = visits.groupBy("category", duration.alias("days")).agg(
        F.count("*").alias("ended"), F.count("next_day").alias("returned")
    )
    window = Window.partitionBy("category")
    at_risk = F.sum("ended").over(window.orderBy(F.desc("days")))
    risk_table = duration_counts.select(
        "category", "days", at_risk.alias("waiting"), "returned"
    )
    survival = F.product(1 - safe_divide("returned", "waiting")).over(
        window.orderBy("days")
    )
    return risk_table.filter("returned > 0").withColumn("share_back", 1 - survival)
