"""Approximate analytics using sketches and sampling, trading bounded error for lower cost."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.identifiers import UNKNOWN_CUSTOMER
from tillbook.functions.text import null_if_any
from tillbook.functions.times import truncate_to_month, format_month, format_timestamp
from tillbook.operators.columns import with_customer_label, with_first_name
from tillbook.operators.filters import filter_dated_lines
from tillbook.schema import CUSTOMER_KEY, PRODUCT_KEYS
from tillbook.workspace import checkpoint

ALL = "ALL"
BILL_PERCENTS = (10, 25, 50, 75, 90, 99)

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# The error in a product count is at most 3.5 * total lines / this sketch size.
_TRACKED_PRODUCTS = 6_000
# Product sketches are merged in this many groups first, so that no task has to merge them all.
_MERGE_GROUPS = 256
# Number of leading hash bits that define the sampling buckets, which are ranked independently.
_SAMPLE_BUCKET_BITS = 10


def reach_sketches(lines: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of customers and bills per category and month."""
    labelled = with_customer_label(with_first_name(filter_dated_lines(lines)))
    customer = null_if_any(F.col(CUSTOMER_KEY), UNKNOWN_CUSTOMER)
    sketches = labelled.groupBy(
        "category", truncate_to_month("date").alias("month")
    ).agg(
        F.count("*").alias("lines"),
        F.hll_sketch_agg(customer, _HLL_BITS).alias("customers"),
        F.hll_sketch_agg("number", _HLL_BITS).alias("bills"),
    )
    return sketches.withColumn("month", format_month(F.col("month")))


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and bills by category and month, with ``ALL`` for cube totals."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("customers", "bills")
    ]
    combined = sketches.cube("category", "month").agg(
        F.sum("lines").alias("lines"), *estimates
    )
    return combined.fillna(ALL, ["category", "month"])


def bill_quantiles(
    bills: DataFrame, percentiles: Sequence[int] = BILL_PERCENTS
) -> DataFrame:
    """Return approximate bill value percentiles per time segment. Each is an observed value."""
    fractions = [percentile / 100 for percentile in percentiles]
    amount = F.col("totalAmount").cast("double")
    segments = bills.groupBy("time_segment").agg(
        F.count("*").alias("transactions"),
        F.lit(list(percentiles)).cast("array<long>").alias("percent"),
        F.percentile_approx(amount, fractions, _QUANTILE_ACCURACY).alias("bill_value"),
    )
    quantiles = F.inline(F.arrays_zip("percent", "bill_value"))
    exploded = segments.select("time_segment", "transactions", quantiles)
    return exploded.select("time_segment", "percent", "transactions", "bill_value")


def frequent_products(lines: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Find products with an estimated ``min_share`` or more of each daypart's lines, in one scan.

    Only fixed-size frequent-item sketches are shuffled, regardless of product cardinality.
    The error in ``lines`` is at most 0.1% of ``daypart_lines``.
    """
    product_key = F.to_json(F.array(*PRODUCT_KEYS))
    merge_group = F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
    sketches = (
        lines.select(
            "day_night", product_key.alias("product"), merge_group.alias("group")
        )
        .groupBy("day_night", "group")
        .agg(
            F.count("*").alias("lines"),
            F.expr(f"approx_top_k_accumulate(product, {_TRACKED_PRODUCTS})").alias(
                "sketch"
            ),
        )
        .groupBy("day_night")
        .agg(
            F.sum("lines").alias("daypart_lines"),
            F.expr(f"approx_top_k_combine(sketch, {_TRACKED_PRODUCTS})").alias(
                "sketch"
            ),
        )
    )
    top_k_expr = (
        f"inline(approx_top_k_estimate(sketch, {2 * math.ceil(1 / min_share)}))"
    )
    product_counts = sketches.selectExpr("day_night", "daypart_lines", top_k_expr)
    key_values = F.from_json("item", "array<string>")
    return product_counts.filter(
        F.col("count") >= F.col("daypart_lines") * min_share
    ).select(
        "day_night",
        *[key_values[index].alias(name) for index, name in enumerate(PRODUCT_KEYS)],
        F.col("count").alias("lines"),
        "daypart_lines",
    )


def sample_bills(
    bills: DataFrame, downsample_factor: int = 50, seed: int = 0
) -> DataFrame:
    """Sample exactly 1 in ``downsample_factor`` bills, rounded up, per month and time segment.

    Selects the bills with the lowest hashes of seed and bill number, so the sample is independent
    of partitioning and row order. ``weight`` is the number of bills each sampled bill represents.
    Bills are first counted per hash bucket, so only buckets needed for the sample are sorted.
    """
    bill_hash = F.xxhash64(F.lit(seed), "number")
    bucket = F.shiftright(bill_hash, 64 - _SAMPLE_BUCKET_BITS)
    hashed = checkpoint(
        bills.withColumns(
            {"month": truncate_to_month("date"), "ticket": bill_hash, "lot": bucket}
        )
    )
    stratum_window = Window.partitionBy("time_segment", "month")
    bucket_keys = ["time_segment", "month", "lot"]
    buckets = (
        hashed.groupBy(*bucket_keys)
        .count()
        .withColumn("bills", F.sum("count").over(stratum_window))
        .withColumn(
            "ahead", F.sum("count").over(stratum_window.orderBy("lot")) - F.col("count")
        )
        .withColumn(
            "quota",
            F.expr(f"(bills + {downsample_factor - 1}) DIV {downsample_factor}"),
        )
        .filter("ahead < quota")
    )
    rank = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("ticket", "number")
    )
    selected = (
        hashed.join(buckets, bucket_keys)
        .withColumn("place", rank)
        .filter("ahead + place <= quota")
    )
    sample = selected.select(
        *bills.columns, (F.col("bills") / F.col("quota")).alias("weight")
    )
    return sample.withColumn("date", format_timestamp(F.col("date")))
