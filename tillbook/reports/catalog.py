"""Catalog of the tables published by the daily run and their input requirements."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillbook.reports import bills, consumers, price_bands
from tillbook.reports.summaries import Summaries
from tillbook.schema import REQUIRED_COLUMNS, TEXT_COLUMNS
from tillbook.settings import Settings

EMPTY = "empty"
NO_CLEAN_LINES = "no_clean_lines"
NO_FOCUS_LINES = "no_focus_lines"


def missing_column_issue(column: str) -> str:
    """Return the issue code for a sheet that is missing ``column``."""
    return f"missing:{column}"


# Sheet issues that block a report, in the order they are reported.
_ANY_BLOCKERS = (
    EMPTY,
    *map(missing_column_issue, REQUIRED_COLUMNS),
    NO_CLEAN_LINES,
    missing_column_issue("totalAmount"),
)
_SALES_BLOCKERS = (*_ANY_BLOCKERS, missing_column_issue("quantity"))
_BILL_BLOCKERS = (*_ANY_BLOCKERS, missing_column_issue("number"))
_FOCUS_BLOCKERS = (*_SALES_BLOCKERS, NO_FOCUS_LINES)
_CUSTOMER_BLOCKERS = (
    *_FOCUS_BLOCKERS,
    missing_column_issue("customerName"),
    missing_column_issue("customerMobile"),
)


@dataclass(frozen=True)
class Report:
    """Definition of a published report table.

    Attributes:
        name: Table name in the output directory.
        build: Builds the table in its published row order.
        blockers: Sheet issues that block the report, most fundamental first.
        measure: Column summed to produce the table's control total.
    """

    name: str
    build: Callable[[Summaries], DataFrame]
    blockers: tuple[str, ...] = _SALES_BLOCKERS
    measure: str = "total_sales"

    @property
    def needed_columns(self) -> list[str]:
        """The input columns required to build the report."""
        return [
            name for name in TEXT_COLUMNS if missing_column_issue(name) in self.blockers
        ]


def build_daily_reports(settings: Settings, by: Sequence[str] = ()) -> list[Report]:
    """Return the daily report definitions in manifest order."""

    def make_product_builder(
        report_fn: Callable[..., DataFrame],
    ) -> Callable[[Summaries], DataFrame]:
        return lambda summaries: report_fn(summaries.products, settings, by)

    def make_bill_builder(
        report_fn: Callable[..., DataFrame],
    ) -> Callable[[Summaries], DataFrame]:
        return lambda summaries: report_fn(summaries.bills, by)

    def make_top_consumers_report(category: str, ranking: str) -> Report:
        return Report(
            get_top_list_name(category, ranking, settings),
            lambda summaries: consumers.get_top_consumers(
                summaries.customers, category, ranking, settings, by
            ),
            _CUSTOMER_BLOCKERS,
            consumers.RANKING_COLUMNS[ranking],
        )

    return [
        Report(
            "Product_PriceRange", make_product_builder(price_bands.product_price_range)
        ),
        Report(
            "Category_PriceRange",
            make_product_builder(price_bands.category_price_range),
        ),
        Report("Brand_PriceRange", make_product_builder(price_bands.brand_price_range)),
        Report(
            "Cat_DayNight_PriceRange",
            make_product_builder(price_bands.category_day_night),
            measure="total_sales_combined",
        ),
        Report(
            "Brand_DayNight_PriceRange",
            make_product_builder(price_bands.brand_day_night),
            measure="total_sales_combined",
        ),
        *[
            make_top_consumers_report(category, ranking)
            for category in settings.focus_categories
            for ranking in consumers.RANKING_COLUMNS
        ],
        Report(
            "Time_Analysis_Summary",
            make_bill_builder(bills.summarize_time_segments),
            _BILL_BLOCKERS,
        ),
        Report(
            "Time_Analysis_Bill_Level",
            make_bill_builder(bills.format_bill_level),
            _BILL_BLOCKERS,
            measure="totalAmount",
        ),
        Report(
            "Cosmetics_PriceBands",
            make_product_builder(price_bands.beauty_price_bands),
            _FOCUS_BLOCKERS,
        ),
    ]


def get_top_list_name(category: str, ranking: str, settings: Settings) -> str:
    """Return the table name for a top-customer list, such as ``Top5_Skincare_Value``."""
    return f"Top{settings.top_customers}_{category}_{ranking.title()}"
