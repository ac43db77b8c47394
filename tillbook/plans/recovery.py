"""Impute a missing brand, name, category or price from clean lines with the same product code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.identifiers import normalise_stock_code
from tillbook.functions.numbers import parse_number
from tillbook.operators import columns
from tillbook.operators.cleaning import (
    clean_lines,
    parse_line_details,
    with_rejection_reason,
)
from tillbook.operators.filters import filter_cashier, keep_values
from tillbook.operators.joins import count_and_salt_join, join_lookup
from tillbook.operators.running import with_previous
from tillbook.schema import ARTICLE_KEYS, ESSENTIAL_COLUMNS, PRODUCT_KEYS
from tillbook.settings import Settings
from tillbook.sources.sinks import store
from tillbook.workspace import stage

SALES_WITH_RECOVERED = "SalesWithRecovered"
UNRECOVERED_LINES = "UnrecoveredLines"
RECOVERABLE_REASONS = ("no_brand", "no_category", "bad_price", "no_name")

# An empty string is never a valid value elsewhere, so it serves as a wildcard for brand or name.
_MATCH_KEY = ["code", *ARTICLE_KEYS]


def recover_lines(raw: DataFrame, root: str, settings: Settings) -> DataFrame:
    """Impute missing values from donor lines and write the fact table, including recovered rows.

    A row's donor is the clean line nearest in time that matches its code, and its brand and name
    where present. Ties are broken by the lowest ``row_id``. Existing values are never overwritten.
    Rows that cannot be recovered are written to ``UnrecoveredLines`` with their raw values.

    Returns:
        One row per incomplete row, with its ``reason``, ``donor_row_id``, values after imputation
        and a ``recovered`` flag.
    """
    cashier_rows = filter_cashier(columns.trim_headers(raw), settings.cashier)
    clean = stage(clean_lines(cashier_rows, settings))
    incomplete = stage(
        keep_values(
            with_rejection_reason(cashier_rows, settings), "reason", RECOVERABLE_REASONS
        )
    )

    fill_exprs = {name: F.coalesce(name, f"donor.{name}") for name in PRODUCT_KEYS}
    fill_exprs["saleUnitPrice"] = F.coalesce(
        parse_number("saleUnitPrice"), "donor.saleUnitPrice"
    )
    allowed_category = F.when(
        F.col("category").isin(*settings.categories), F.col("category")
    )
    imputed = stage(
        incomplete.transform(columns.blank_to_null)
        .transform(columns.classify_category, "category", settings.category_rules)
        .join(_find_donors(incomplete, clean, settings), "row_id", "left")
        .withColumns({**fill_exprs, "donor_row_id": F.col("donor.row_id")})
        .withColumn("category", allowed_category)
        .withColumn(
            "recovered",
            F.expr(" AND ".join(f"isnotnull({c})" for c in ESSENTIAL_COLUMNS)),
        )
        .transform(parse_line_details, settings)
        .drop("donor")
    )

    recovered = imputed.filter("recovered").drop("reason", "recovered")
    store(
        clean.unionByName(recovered, allowMissingColumns=True),
        root,
        SALES_WITH_RECOVERED,
    )
    store(incomplete.join(recovered, "row_id", "left_anti"), root, UNRECOVERED_LINES)
    output_columns = [
        "donor_row_id",
        *PRODUCT_KEYS,
        "saleUnitPrice",
        "totalAmount",
        "recovered",
    ]
    return imputed.select("row_id", "reason", *output_columns)


def _find_donors(
    incomplete: DataFrame, clean: DataFrame, settings: Settings
) -> DataFrame:
    """Return the ``donor`` struct for each incomplete row, keyed by ``row_id``.

    The search uses only timestamps, because selecting full rows would make Spark sort every line
    in a task. The other columns are looked up afterwards, for the nearest timestamps only.
    """
    localized = columns.localize_time(
        incomplete, "date", settings.time_zone, settings.date_formats
    )
    recipients = (
        _filter_matchable_lines(localized)
        .select("row_id", "date", *_MATCH_KEY)
        .fillna("", list(ARTICLE_KEYS))
    )
    lines = _filter_matchable_lines(clean).select(
        "code", "row_id", "date", *ESSENTIAL_COLUMNS
    )

    nearest_times = stage(
        _join_nearest_times(recipients, _candidate_donor_times(lines, recipients))
    )
    donor_lines = _lookup_donor_lines(lines, nearest_times)
    joined = count_and_salt_join(
        nearest_times,
        donor_lines,
        [*_MATCH_KEY, "date"],
        spread_by=["want"],
        how="left",
    )
    return (
        joined.groupBy("row_id", "want").agg(F.min("line").alias("donor")).drop("want")
    )


def _candidate_donor_times(lines: DataFrame, recipients: DataFrame) -> DataFrame:
    """Return, per match key, the timestamps in ``lines`` that could be nearest to a recipient.

    Every timestamp is a candidate on days when the code has a recipient. In an interval between
    such days, only the first and last timestamps can be nearest, so the rest are pruned.
    """
    matched = _with_days(lines, recipients, *_missing_field_flags())
    is_recipient_day = F.array_contains("days", F.col("day"))
    interval_index = F.when(
        ~is_recipient_day, F.size(F.filter("days", lambda day: day < F.col("day")))
    )
    exact_time = F.when(is_recipient_day, F.col("date"))
    keyed = matched.select(
        *_match_key_columns(),
        "date",
        interval_index.alias("stretch"),
        exact_time.alias("moment"),
    )
    endpoints = F.array_distinct(F.array(F.min("date"), F.max("date")))
    intervals = keyed.groupBy(*_MATCH_KEY, "stretch", "moment").agg(
        endpoints.alias("ends")
    )
    return intervals.select(*_MATCH_KEY, F.explode("ends").alias("date"))


def _join_nearest_times(recipients: DataFrame, candidates: DataFrame) -> DataFrame:
    """Match each recipient to the nearest candidate ``date`` using a bidirectional as-of join.

    A row equidistant from two candidates matches both. The ``want`` column is a surrogate key that
    distinguishes rows with the same ``row_id``.
    """
    events = recipients.unionByName(
        candidates.withColumn("offer", F.lit(True)), allowMissingColumns=True
    )
    candidate_time = F.when(F.col("offer"), F.col("date"))
    for side, sort_order in (("before", F.asc("date")), ("after", F.desc("date"))):
        events = with_previous(
            events, [sort_order, "row_id"], candidate_time, side, by=_MATCH_KEY
        )
    distances = {"before": F.expr("date - before"), "after": F.expr("after - date")}
    nearest_exprs = [
        F.when(distances[side] == F.least(*distances.values()), F.col(side))
        for side in distances
    ]
    nearest_time = F.explode_outer(
        F.array_distinct(F.array_compact(F.array(*nearest_exprs)))
    )
    recipient_rows = events.filter(F.isnull("offer")).withColumn(
        "want", F.monotonically_increasing_id()
    )
    return recipient_rows.select(
        "row_id", "want", *_MATCH_KEY, nearest_time.alias("date")
    )


def _lookup_donor_lines(lines: DataFrame, nearest_times: DataFrame) -> DataFrame:
    """Return the ``line`` with the lowest ``row_id`` for each match key and nearest ``date``."""
    lookup_keys = nearest_times.select(
        "code", "date", *_missing_field_flags()
    ).distinct()
    same_day_lines = _with_days(lines, nearest_times).filter(
        F.array_contains("days", F.col("day"))
    )
    # Materialize the join before aggregating so that Spark can split a skewed key across tasks.
    matched = stage(
        same_day_lines.select(lines.columns).join(lookup_keys, ["code", "date"])
    )
    donor_line = F.min(F.struct("row_id", "date", *ESSENTIAL_COLUMNS))
    return matched.groupBy(*_match_key_columns(), "date").agg(donor_line.alias("line"))


def _with_days(
    lines: DataFrame, lookup_rows: DataFrame, *group_columns: Column
) -> DataFrame:
    """Inner join ``lines`` to each code's ``days`` in ``lookup_rows`` and add the line's ``day``."""
    day = F.unix_date(F.col("date").cast("date"))
    days_by_code = stage(
        lookup_rows.groupBy("code", *group_columns).agg(
            F.collect_set(day).alias("days")
        )
    )
    return join_lookup(
        lines, days_by_code, ["code"], spread_by=["row_id", "date"]
    ).withColumn("day", day)


def _missing_field_flags() -> list[Column]:
    """Return the ``any_brand`` and ``any_name`` flags, which mark missing fields as wildcards."""
    return [(F.col(name) == "").alias(f"any_{name}") for name in ARTICLE_KEYS]


def _match_key_columns() -> list[Column]:
    """Return a line's match key columns, with wildcards where ``_missing_field_flags`` are set."""
    key_exprs = [
        F.when(F.col(f"any_{name}"), "").otherwise(F.col(name)) for name in ARTICLE_KEYS
    ]
    return [
        F.col("code"),
        *[expr.alias(name) for expr, name in zip(key_exprs, ARTICLE_KEYS)],
    ]


def _filter_matchable_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumn("code", normalise_stock_code("code")).filter(
        "code <> '' AND date IS NOT NULL"
    )
