"""Top-customer reports, ranked by spend or units purchased."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import total
from tillbook.operators.filters import keep_values, filter_known_customers
from tillbook.operators.ranking import top_k
from tillbook.schema import CUSTOMER_KEY
from tillbook.settings import Settings

# Maps each ranking type to the column it ranks by.
RANKING_COLUMNS = {"value": "total_value", "volume": "total_units"}


def aggregate_customer_totals(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate spend and units per known customer in each group, net of returns."""
    return (
        filter_known_customers(lines)
        .groupBy(*keys, CUSTOMER_KEY)
        .agg(
            total("totalAmount").alias("total_value"),
            total("quantity").alias("total_units"),
        )
    )


def aggregate_focus_customers(
    lines: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate customer totals for each focus category."""
    focus_lines = keep_values(lines, "category", settings.focus_categories)
    return aggregate_customer_totals(focus_lines, [*by, "category"])


def get_top_consumers(
    totals: DataFrame,
    category: str,
    ranking: str,
    settings: Settings,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return a category's top customers by descending ``value`` or ``volume``, then by label."""
    measure = RANKING_COLUMNS[ranking]
    limit = settings.top_customers
    category_totals = keep_values(totals, "category", [category])
    customers = category_totals.select(*by, "category", CUSTOMER_KEY, measure)
    if not by:
        return customers.orderBy(F.desc(measure), CUSTOMER_KEY).limit(limit)
    top_customers = top_k(customers, by, measure, limit, [CUSTOMER_KEY])
    return top_customers.orderBy(*by, "position").drop("position")


def unpivot_rankings(totals: DataFrame) -> DataFrame:
    """Unpivot customer totals to one row per ranking type, adding ``ranked_by`` and ``total``."""
    ranking_structs = [
        F.struct(F.lit(ranking).alias("ranked_by"), F.col(measure).alias("total"))
        for ranking, measure in RANKING_COLUMNS.items()
    ]
    return totals.select("*", F.inline(F.array(*ranking_structs)))


def build_leaderboards(
    entries: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` entries per group and ranking type, with their ``position``."""
    return top_k(entries, [*keys, "ranked_by"], "total", limit, [CUSTOMER_KEY])
