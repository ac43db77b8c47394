"""Market basket analysis. A basket is the clean lines sharing a bill number and local date."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.cooccurrence import frequent_pairs
from tillbook.operators.filters import filter_dated_lines
from tillbook.operators.joins import count_and_salt_join, salted_join
from tillbook.operators.sessions import sessionize
from tillbook.schema import ARTICLE_KEYS
from tillbook.session import get_shuffle_partitions
from tillbook.workspace import cached, checkpoint, stage

PURCHASE_GAP = timedelta(hours=6)
_BASKET_KEYS = ("number", "day")


def split_reused_bills(lines: DataFrame, gap: timedelta = PURCHASE_GAP) -> DataFrame:
    """Sessionize each bill number into purchases, splitting on inactivity longer than ``gap``."""
    sessions = sessionize(_filter_billed_lines(lines), ["number"], gap)
    return sessions.select(
        "number",
        F.col("session").alias("purchase_no"),
        F.max("session").over(Window.partitionBy("number")).alias("purchases"),
        "first_time",
        "last_time",
        "lines",
        "total_sales",
    )


def basket_pairs(lines: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with their ``lift``.

    A lift above 1 means the products co-occur more often than expected under independence.
    """
    basket_items = _get_basket_items(lines, ARTICLE_KEYS)
    # Count pairs on surrogate ids instead of names. Checkpointing keeps the ids stable.
    baskets = checkpoint(
        basket_items.groupBy(*_BASKET_KEYS)
        .agg(F.count("*").alias("size"))
        .withColumn("basket", F.monotonically_increasing_id())
    )
    products = checkpoint(
        _frequent_items(basket_items, ARTICLE_KEYS, min_baskets).withColumn(
            "item", F.monotonically_increasing_id()
        )
    )
    multi_item = baskets.filter("size > 1")
    encoded = salted_join(
        basket_items, multi_item, _BASKET_KEYS, weight="size", spread_by=ARTICLE_KEYS
    )
    encoded = salted_join(
        encoded, products, ARTICLE_KEYS, weight="baskets", spread_by=["basket"]
    )
    pair_counts = stage(
        frequent_pairs(
            checkpoint(encoded.select("basket", "item", "size")), min_baskets
        )
    )

    pairs = pair_counts
    for side, other_col in (("a", "item_b"), ("b", "item_a")):
        lookup = products.select("item", F.struct(*ARTICLE_KEYS, "baskets")).toDF(
            f"item_{side}", side
        )
        pairs = count_and_salt_join(
            pairs, lookup, [f"item_{side}"], spread_by=[other_col], counted=pair_counts
        )
    ordered = pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "baskets")
    return ordered.selectExpr(
        "a.brand AS brand_a",
        "a.name AS name_a",
        "b.brand AS brand_b",
        "b.name AS name_b",
        "baskets",
        "a.baskets AS baskets_a",
        "b.baskets AS baskets_b",
        f"double(baskets) * {baskets.count()} / (double(a.baskets) * b.baskets) AS lift",
    )


def frequent_brand_sets(
    lines: DataFrame, min_baskets: int = 5, min_support: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Return the frequent brand itemsets that meet both ``min_baskets`` and ``min_support``.

    Infrequent brands are filtered out before baskets are collected into arrays. This limits array
    size to the number of frequent brands, at most the mean basket size divided by ``min_support``.
    """
    basket_items = _get_basket_items(lines, ["brand"])
    basket_count = basket_items.select(*_BASKET_KEYS).distinct().count()
    min_count = max(min_baskets, math.ceil(basket_count * min_support))

    brands = stage(_frequent_items(basket_items, ["brand"], min_count))
    frequent = salted_join(
        basket_items, brands, ["brand"], weight="baskets", spread_by=_BASKET_KEYS
    )
    baskets = checkpoint(
        frequent.groupBy(*_BASKET_KEYS).agg(F.array_agg("brand").alias("items"))
    )
    with cached(baskets.select("items")) as transactions:
        # FPGrowth rounds minSupport up to a count; subtracting 0.5 makes that exactly min_count.
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / max(transactions.count(), min_count),
            numPartitions=get_shuffle_partitions(lines.sparkSession),
        )
        itemsets = fp_growth.fit(transactions).freqItemsets
    return itemsets.select(
        F.sort_array("items").alias("brands"),
        F.size("items").cast("long").alias("size"),
        F.col("freq").alias("baskets"),
        F.try_divide("freq", F.lit(basket_count)).alias("support"),
    )


def _filter_billed_lines(lines: DataFrame) -> DataFrame:
    return filter_dated_lines(lines.filter(F.isnotnull("number")))


def _get_basket_items(lines: DataFrame, item_keys: Sequence[str]) -> DataFrame:
    with_day = _filter_billed_lines(lines).withColumn("day", F.to_date("date"))
    return checkpoint(with_day.select(*_BASKET_KEYS, *item_keys).distinct())


def _frequent_items(
    basket_items: DataFrame, item_keys: Sequence[str], min_count: int
) -> DataFrame:
    item_counts = basket_items.groupBy(*item_keys).agg(F.count("*").alias("baskets"))
    return item_counts.filter(F.col("baskets") >= min_count)
