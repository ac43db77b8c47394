"""Demand forecasting and price elasticity."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import total
from tillbook.operators.filters import filter_dated_lines
from tillbook.schema import PRODUCT_KEYS


def forecast_category_units(
    lines: DataFrame,
    start_date: date,
    end_date: date,
    horizon: int = 28,
    half_life: int = 56,
) -> DataFrame:
    """Forecast each category's daily units for the ``horizon`` days after ``end_date``.

    The model multiplies a weekly seasonal profile by a level. The profile is the mean for each
    weekday from ``start_date`` to ``end_date``. The level is the ratio of observed sales to the
    profile, exponentially weighted with a half-life of ``half_life`` days. ``actual_units`` and the
    constant ``baseline_units`` are returned alongside ``forecast_units`` for evaluation.
    """
    training_days = (end_date - start_date).days + 1
    if training_days < 7:
        raise ValueError("a weekly profile needs at least seven training days")
    forecast_range = (end_date + timedelta(days=1), end_date + timedelta(days=horizon))

    day, units = F.col("day"), F.col("units")
    daily = (
        filter_dated_lines(lines)
        .groupBy("category", F.to_date("date").alias("day"))
        .agg(total("quantity").alias("units"))
        .filter(day.between(start_date, forecast_range[1]))
    )

    # Days without sales have no row but count as zero, so the denominators use calendar days.
    ages_by_weekday = [range(weekday, training_days, 7) for weekday in range(7)]
    age = F.datediff(F.lit(end_date), day)
    is_train = day <= end_date
    profile = [
        F.greatest(
            total(units, is_train & (age % 7 == ages.start)).cast("double"), F.lit(0.0)
        )
        / len(ages)
        for ages in ages_by_weekday
    ]
    weights = [
        sum(0.5 ** (days / half_life) for days in ages) for ages in ages_by_weekday
    ]
    expected = sum(mean * weight for mean, weight in zip(profile, weights))
    observed = total(units * F.pow(0.5, age / half_life), is_train)
    fitted = daily.groupBy("category").agg(
        F.count_if(is_train).alias("selling_days"),
        (total(units, is_train).cast("double") / training_days).alias("baseline_units"),
        F.array(*profile).alias("profile"),
        F.greatest(F.try_divide(observed, expected), F.lit(0.0)).alias("level"),
        F.map_from_entries(
            F.collect_list(F.when(~is_train, F.struct(day, units)))
        ).alias("sold"),
    )

    forecast_dates = F.sequence(*map(F.lit, forecast_range))
    forecast_df = fitted.filter("selling_days > 0").withColumn(
        "day", F.explode(forecast_dates)
    )
    return forecast_df.select(
        "category",
        day.alias("sale_date"),
        F.coalesce(F.try_element_at("sold", day), F.lit(0)).alias("actual_units"),
        "baseline_units",
        (F.get("profile", F.pmod(age, F.lit(7))) * F.col("level")).alias(
            "forecast_units"
        ),
    )


def price_elasticity(lines: DataFrame) -> DataFrame:
    """Estimate each category's elasticity as the within-product slope of log quantity on log price.

    Only variation in a product's own price is used, so expensive and cheap products are never
    compared. The slope is null if no product in the category has two distinct prices.
    """
    log_price = F.ln("saleUnitPrice")
    log_units = F.ln("quantity")
    price_varies = F.min("saleUnitPrice") < F.max("saleUnitPrice")
    products = (
        lines.filter("saleUnitPrice > 0 AND quantity > 0")
        .groupBy(*PRODUCT_KEYS)
        .agg(
            F.count("*").alias("lines"),
            F.when(price_varies, F.regr_sxy(log_units, log_price)).alias("covariation"),
            F.when(price_varies, F.regr_sxx(log_units, log_price)).alias("variation"),
        )
    )
    return products.groupBy("category").agg(
        F.sum("lines").alias("lines"),
        F.count("*").alias("products"),
        F.try_divide(F.sum("covariation"), F.sum("variation")).alias("elasticity"),
    )
