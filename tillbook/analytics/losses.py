"""Loss prevention: detect unmatched refunds and cashiers who deviate from chain-wide rates."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.sales import MIN_DISCOUNT
from tillbook.functions.identifiers import UNKNOWN_CUSTOMER
from tillbook.functions.numbers import safe_divide
from tillbook.operators.cleaning import clean_lines
from tillbook.operators.columns import with_customer_label, with_first_name
from tillbook.operators.edits import is_delete, get_latest_edits
from tillbook.operators.filters import (
    filter_dated_lines,
    drop_incomplete,
    filter_known_customers,
)
from tillbook.operators.joins import join_lookup
from tillbook.operators.running import with_previous, with_running_totals
from tillbook.schema import ARTICLE_KEYS, CUSTOMER_KEY, NUMERIC_COLUMNS
from tillbook.settings import Settings
from tillbook.workspace import checkpoint, stage


def match_returns(lines: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of the product as of the return time.

    The ``verdict`` is ``untraceable`` if the customer or timestamp is missing, ``no_purchase`` if
    there is no match, ``overpaid`` if the refund price exceeds the purchase price,
    ``over_returned`` if cumulative units returned exceed units bought, and ``matched`` otherwise.
    ``units_left`` is the running balance of units since the customer's first purchase.
    """
    match_keys = [CUSTOMER_KEY, *ARTICLE_KEYS]
    columns = [*match_keys, "row_id", "date", *NUMERIC_COLUMNS]
    is_return = F.col("quantity") < 0
    returns = stage(
        with_customer_label(with_first_name(lines.filter(is_return))).select(*columns)
    )
    purchases = filter_known_customers(
        filter_dated_lines(lines.filter("quantity > 0"))
    ).select(*columns)
    return_lookup = returns.select(*match_keys).distinct()
    candidates = stage(
        join_lookup(purchases, return_lookup, match_keys, spread_by=["row_id"])
    )
    events = returns.unionByName(candidates)

    sale = F.when(~is_return, F.struct("row_id", "date", "saleUnitPrice"))
    event_order = ["date", is_return, "row_id"]
    enriched = with_previous(events, event_order, sale, "sale", by=match_keys)
    units = F.when(~is_return | F.isnotnull("sale"), F.col("quantity"))
    enriched = with_running_totals(
        enriched, event_order, {"units": units}, by=match_keys
    )
    status = (
        F.when(
            F.isnull("date") | (F.col(CUSTOMER_KEY) == UNKNOWN_CUSTOMER), "untraceable"
        )
        .when(F.isnull("sale"), "no_purchase")
        .when(F.col("saleUnitPrice") > F.col("sale.saleUnitPrice"), "overpaid")
        .when(F.col("running_units") < 0, "over_returned")
        .otherwise("matched")
    )
    return enriched.filter(is_return).select(
        "row_id",
        *match_keys,
        "saleUnitPrice",
        "totalAmount",
        F.col("sale.row_id").alias("sale_row_id"),
        F.col("sale.saleUnitPrice").alias("price_paid"),
        F.datediff(F.to_date("date"), F.to_date("sale.date"))
        .cast("long")
        .alias("days_held"),
        F.when(F.isnotnull("sale"), F.col("running_units")).alias("units_left"),
        status.alias("verdict"),
    )


def cashier_audit(raw: DataFrame, edits: DataFrame, settings: Settings) -> DataFrame:
    """Compute each login's rates of returned, discounted, free and voided lines.

    Returns one row per login and ``signal``. ``z_score`` is the number of standard deviations by
    which ``cases`` exceeds the count expected at the chain-wide rate, which avoids false positives
    for low-volume tills.
    """
    signals = {
        "returned": F.col("quantity") < 0,
        "discounted": F.expr(
            f"quantity > 0 AND revenue - totalAmount >= {MIN_DISCOUNT}"
        ),
        "free": F.col("saleUnitPrice") == 0,
        "voided": F.isnotnull("edit_id"),
    }
    lines = drop_incomplete(
        clean_lines(raw, replace(settings, cashier=None)), ["billed_by"]
    )
    deleted = get_latest_edits(edits).filter(is_delete()).select("row_id", "edit_id")
    counts = [F.count_if(condition).alias(name) for name, condition in signals.items()]
    till_stats = checkpoint(
        lines.join(deleted, "row_id", "left")
        .groupBy("billed_by")
        .agg(F.count("*").alias("lines"), *counts)
        .unpivot(["billed_by", "lines"], list(signals), "signal", "cases")
    )
    chain_rates = till_stats.groupBy("signal").agg(
        safe_divide(F.sum("cases"), F.sum("lines")).alias("chain_rate")
    )
    expected = F.col("lines") * F.col("chain_rate")
    stddev = F.sqrt(expected * (1 - F.col("chain_rate")))
    # Safe to broadcast: chain_rates has only one row per signal.
    return till_stats.join(F.broadcast(chain_rates), "signal").select(
        "billed_by",
        "signal",
        "lines",
        "cases",
        safe_divide("cases", "lines").alias("rate"),
        "chain_rate",
        safe_divide(F.col("cases") - expected, stddev).alias("z_score"),
    )
