"""Row-level cleaning steps. They compose with ``DataFrame.transform`` and never shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from tillbook.functions import bands, categories, identifiers, times
from tillbook.functions.numbers import parse_number
from tillbook.functions.text import empty_as_null
from tillbook.schema import CUSTOMER_KEY, NUMERIC_COLUMNS
from tillbook.settings import CategoryRule, Daypart, Settings


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip whitespace from column names. If names collide, keep the leftmost column."""
    names = [name.strip() for name in df.columns]
    if len(set(names)) == len(names):
        return df if names == df.columns else df.toDF(*names)
    alias_by_name = {name: f"_{names.index(name)}" for name in names}
    aliased = df.toDF(*[f"_{index}" for index in range(len(names))])
    return aliased.select(*alias_by_name.values()).toDF(*alias_by_name)


def blank_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: empty_as_null(name) for name in string_cols})


def localize_time(
    df: DataFrame, column: str, zone: str, formats: Iterable[str] = ()
) -> DataFrame:
    """Parse timestamp strings into local time in ``zone``. Unparseable values become null."""
    return df.withColumn(
        column, times.to_local_time(times.parse_instant(column, tuple(formats)), zone)
    )


def coerce_numeric(
    df: DataFrame, columns: Iterable[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Parse the given columns as decimals, if present. Unparseable values become null."""
    return df.withColumns(
        {name: parse_number(name) for name in columns if name in df.columns}
    )


def with_revenue(
    df: DataFrame, price: str = "saleUnitPrice", units: str = "quantity"
) -> DataFrame:
    """Add ``revenue``, price times quantity before discounts, if both columns exist."""
    if price not in df.columns or units not in df.columns:
        return df
    return df.withColumn("revenue", F.col(price) * F.col(units))


def classify_category(
    df: DataFrame, column: str, rules: Iterable[CategoryRule]
) -> DataFrame:
    """Replace category text with its label. Unmatched text is only trimmed and lower-cased."""
    with_search_text = df.withColumn(
        "_searched", categories.extract_search_text(column)
    )
    label = categories.label_search_text("_searched", tuple(rules))
    labelled = with_search_text.withColumn(
        column, F.coalesce(label, categories.normalise_category_text(column))
    )
    return labelled.drop("_searched")


def with_price_band(
    df: DataFrame, price: str, width: int, out: str = "price_range"
) -> DataFrame:
    """Add the lower bound of the price band, or null for a negative price."""
    return df.withColumn(out, bands.band_start(price, width))


def label_bands(df: DataFrame, columns: Iterable[str], width: int) -> DataFrame:
    """Replace band lower bounds with labels. Apply last, as labels do not sort numerically."""
    return df.withColumns({name: bands.band_label(name, width) for name in columns})


def fallback_column(
    df: DataFrame, target: str, source: str, in_use: bool | None = None
) -> DataFrame:
    """Fill ``target`` from ``source`` if ``target`` is missing or entirely null.

    The fallback applies to the whole table to avoid mixing two ID schemes. ``in_use`` indicates
    whether ``target`` has any non-null value; if omitted, a subquery checks this. Spark prunes the
    subquery from plans that do not read ``target``.
    """
    if source not in df.columns:
        return df
    if target not in df.columns:
        return df.withColumn(target, F.col(source))
    use_target = (
        df.filter(F.isnotnull(target)).exists() if in_use is None else F.lit(in_use)
    )
    return df.withColumn(
        target, F.when(use_target, F.col(target)).otherwise(F.col(source))
    )


def normalize_sku(df: DataFrame, column: str = "sku") -> DataFrame:
    """Remove spreadsheet artefacts from the SKU column, if present. Nulls become empty strings."""
    return (
        df.withColumn(column, identifiers.normalise_stock_code(column))
        if column in df.columns
        else df
    )


def with_daypart(
    df: DataFrame,
    time: str,
    dayparts: Mapping[str, Daypart],
    default: str | None,
    out: str,
) -> DataFrame:
    """Add each row's daypart label, or ``default`` if no daypart matches."""
    return df.withColumn(out, times.hour_label(time, dayparts, default))


def with_day_night(df: DataFrame, time: str, settings: Settings) -> DataFrame:
    """Add ``day_night``: DAY, NIGHT, or OTHER for the remaining hours and null timestamps."""
    dayparts = {times.DAY: settings.day, times.NIGHT: settings.night}
    return with_daypart(df, time, dayparts, times.OTHER, "day_night")


def with_first_name(df: DataFrame, column: str = "customerName") -> DataFrame:
    """Add ``first_name``, the part of a manually entered name that is stable across visits."""
    return df.withColumn("first_name", identifiers.extract_first_name(column))


def with_customer_label(
    df: DataFrame, first_name: str = "first_name", phone: str = "customerMobile"
) -> DataFrame:
    """Add the trimmed ``phone`` and ``customer_display``, the label that identifies a customer."""
    with_phone = df.withColumn("phone", identifiers.clean_phone_number(phone))
    return with_phone.withColumn(
        CUSTOMER_KEY, identifiers.customer_label(first_name, "phone")
    )


def add_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on these columns so downstream filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expression, without
    subexpression elimination. For parsed columns, that multiplies the cost of the scan. A filter
    cannot be pushed below the generator that produces its column; other filters still push down.
    """
    for name in columns:
        df = df.withColumn(name, F.explode(F.array(name)))
    return df


def decimals_as_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for consumers that expect floating point."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
