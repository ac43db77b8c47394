"""Entity resolution for customers and products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import total
from tillbook.operators.filters import filter_known_customers
from tillbook.operators.graph import linked_components
from tillbook.operators.joins import salted_join
from tillbook.schema import ARTICLE_KEYS, CUSTOMER_KEY
from tillbook.workspace import checkpoint

MIN_PHONE_DIGITS = 7

# Placeholder values that indicate a missing product name.
PLACEHOLDER_NAMES = ("nan", "NaN", "None")


def customer_identity(lines: DataFrame) -> DataFrame:
    """Resolve each customer label to a ``person``, with that person's label count and sales.

    Labels are linked if their phone digits match or they appear on the same bill on the same day.
    Labels without a full phone number are too ambiguous to link.
    """
    digits = F.regexp_replace("phone", "[^0-9]+", "")
    visits = checkpoint(
        filter_known_customers(lines)
        .groupBy(CUSTOMER_KEY, "phone", "number", F.to_date("date").alias("day"))
        .agg(total("totalAmount").alias("sales"))
        .withColumn("phone", F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits))
    )
    bill_phones = visits.select("phone", "number", "day").dropna()
    components = linked_components(bill_phones, "phone", ["number", "day"])

    labels = checkpoint(
        visits.groupBy(CUSTOMER_KEY, "phone")
        .agg(F.sum("sales").alias("sales"))
        .join(components, "phone", "left")
        .select(CUSTOMER_KEY, "sales", _group_key("phone", CUSTOMER_KEY))
    )
    person_totals = checkpoint(
        labels.groupBy("group").agg(
            F.min(CUSTOMER_KEY).alias("person"),
            F.count("*").alias("labels"),
            F.sum("sales").alias("person_sales"),
        )
    )
    resolved = salted_join(
        labels, person_totals, ["group"], weight="labels", spread_by=[CUSTOMER_KEY]
    )
    return resolved.select(CUSTOMER_KEY, "person", "labels", "person_sales")


def product_identity(sales: DataFrame) -> DataFrame:
    """Group products into families, the connected components formed by shared SKUs.

    A family is named after its product with the most lines. ``sales`` needs a normalised ``sku``.
    """
    can_link = (F.col("sku") != "") & ~F.col("name").isin(*PLACEHOLDER_NAMES)
    sku_totals = checkpoint(
        sales.groupBy(*ARTICLE_KEYS, "sku")
        .agg(F.count("*").alias("lines"), total("totalAmount").alias("sales"))
        .withColumn("sku", F.when(can_link, F.col("sku")))
    )
    components = linked_components(
        sku_totals.select("sku", *ARTICLE_KEYS).dropna(), "sku", ARTICLE_KEYS
    )

    products = checkpoint(
        sku_totals.groupBy(*ARTICLE_KEYS)
        .agg(
            F.min("sku").alias("sku"),
            *[F.sum(name).alias(name) for name in ("lines", "sales")],
        )
        .join(components, "sku", "left")
        .select(*ARTICLE_KEYS, "lines", "sales", _group_key("sku", *ARTICLE_KEYS))
    )
    canonical_product = F.min(F.struct(-F.col("lines"), *ARTICLE_KEYS))
    families = checkpoint(
        products.groupBy("group").agg(
            canonical_product["brand"].alias("family_brand"),
            canonical_product["name"].alias("family_name"),
            F.count("*").alias("products"),
            F.sum("sales").alias("family_sales"),
        )
    )
    resolved = salted_join(
        products, families, ["group"], weight="products", spread_by=ARTICLE_KEYS
    )
    return resolved.select(
        *ARTICLE_KEYS, "family_brand", "family_name", "products", "family_sales"
    )


def _group_key(link_col: str, *fallback_keys: str) -> Column:
    """Build a group key from the component of ``link_col``, or ``fallback_keys`` for null links."""
    fallback = F.when(F.isnull(link_col), F.struct(*fallback_keys))
    return F.struct(F.coalesce("component", link_col), fallback).alias("group")
