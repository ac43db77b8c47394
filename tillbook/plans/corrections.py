"""Apply edits incrementally to the stored sales sheet and the stored brand report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.cleaning import clean_lines
from tillbook.operators.columns import label_bands, with_price_band
from tillbook.operators.edits import aggregate_deltas, apply_edits
from tillbook.operators.filters import drop_incomplete
from tillbook.operators.ranking import attach_top_band
from tillbook.reports.price_bands import format_band_report
from tillbook.schema import BRAND_KEYS, TEXT_COLUMNS, TEXT_SCHEMA, TOTAL_TYPE
from tillbook.settings import Settings
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.ledger import EditLedger
from tillbook.sources.sinks import read_report, write_report
from tillbook.workspace import checkpoint

_BAND_KEY = [*BRAND_KEYS, "price_range"]
_BAND_SCHEMA = f"""
    category string, brand string, price_range long,
    totalAmount {TOTAL_TYPE}, quantity {TOTAL_TYPE}, top_price_range long, lines long
"""
_REPORT_VALUE_COLUMNS = ["totalAmount", "quantity", "top_price_range"]
_PUBLISHED_NAMES = {"totalAmount": "total_sales", "quantity": "units_sold"}


class StoredSheet:
    """The sales sheet as a table whose rows are upserted and deleted by ``row_id``.

    The initial load is written once. Each edit adds a ledger row instead of rewriting the sheet.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self.ledger = EditLedger(spark, folder)

    def load(self, sheet: DataFrame) -> None:
        """Write the initial snapshot of the sheet."""
        write_report(sheet.select("row_id", *TEXT_COLUMNS), self._folder, "loaded_rows")

    def apply(self, edits: DataFrame) -> None:
        """Merge edits idempotently. Arrival order and duplicates do not affect the result."""
        self.ledger.record(edits, self.ledger.standing.next_version())

    def read(self) -> DataFrame:
        """Return the current rows, each with the ``edit_id`` that last modified it."""
        schema = f"row_id long, {TEXT_SCHEMA}"
        snapshot = read_report(self._spark, self._folder, "loaded_rows", schema=schema)
        return apply_edits(snapshot, self.ledger.standing.read())


class StoredBrandReport:
    """The brand price-band report as a table that is updated incrementally from edits.

    A refresh cleans only the edited rows and writes only the affected bands. Each band stores its
    line count to distinguish a band whose sales net to zero from one with no lines left.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Settings) -> None:
        self._table = KeyedTable(
            spark, f"{folder}/brand_price_range", _BAND_SCHEMA, _BAND_KEY
        )
        self._settings = settings
        self.ledger = EditLedger(spark, folder)

    def build(self, sheet: DataFrame) -> None:
        """Rebuild the full report from a sheet, discarding any previously applied edits."""
        version = self._table.next_version()
        if version > 0:
            self.ledger.standing.replace(self.ledger.standing.read().limit(0), version)
        lines = clean_lines(sheet, self._settings).withColumn("lines", F.lit(1))
        self._table.replace(_with_top_band(self._band_sums(lines)), version)

    def read(self) -> DataFrame:
        """Return the report in its published format."""
        bands = self._table.read().drop("lines").withColumnsRenamed(_PUBLISHED_NAMES)
        return format_band_report(bands, BRAND_KEYS, self._settings.band_width)

    def refresh(self, sheet: DataFrame, edits: DataFrame) -> DataFrame:
        """Apply edits to the report that was built from ``sheet``. No edit is applied twice.

        Returns:
            Every row of the old or the new report, with its new values and its ``change``: added,
            changed, removed or same.
        """
        version = self._table.next_version()
        self.ledger.record(edits, version)
        line_deltas = self.ledger.postings(
            version, clean_lines(sheet, self._settings), self._settings
        )
        band_deltas = checkpoint(self._band_sums(line_deltas))

        stored = self._table.read(before=version)
        old_bands = stored.join(band_deltas, list(BRAND_KEYS), "left_semi")
        new_bands = aggregate_deltas(
            old_bands.drop("top_price_range").unionByName(band_deltas), _BAND_KEY
        )
        diff = checkpoint(
            _diff_bands(old_bands, _with_top_band(new_bands.filter("lines > 0")))
        )
        self._table.merge(
            diff.filter("outdated"), version, F.col("change") == "removed"
        )

        unaffected_bands = stored.join(band_deltas, list(BRAND_KEYS), "left_anti")
        all_bands = diff.select(*_BAND_KEY, *_REPORT_VALUE_COLUMNS, "change").union(
            unaffected_bands.select(*_BAND_KEY, *_REPORT_VALUE_COLUMNS, F.lit("same"))
        )
        labelled_bands = label_bands(
            all_bands, ["price_range", "top_price_range"], self._settings.band_width
        )
        return labelled_bands.withColumnsRenamed(_PUBLISHED_NAMES)

    def _band_sums(self, line_deltas: DataFrame) -> DataFrame:
        banded = with_price_band(
            line_deltas, "saleUnitPrice", self._settings.band_width
        )
        return aggregate_deltas(drop_incomplete(banded, _BAND_KEY), _BAND_KEY)


def _with_top_band(bands: DataFrame) -> DataFrame:
    return attach_top_band(bands, BRAND_KEYS, "price_range", "totalAmount")


def _diff_bands(old_bands: DataFrame, new_bands: DataFrame) -> DataFrame:
    before = old_bands.select(
        *_BAND_KEY,
        F.struct(*_REPORT_VALUE_COLUMNS).alias("was"),
        F.col("lines").alias("had_lines"),
    )
    after = new_bands.select(
        *_BAND_KEY, F.struct(*_REPORT_VALUE_COLUMNS).alias("now"), "lines"
    )
    change_type = (
        F.when(F.isnull("was"), "added")
        .when(F.isnull("now"), "removed")
        .when(F.col("was") != F.col("now"), "changed")
        .otherwise("same")
    )
    is_outdated = (change_type != "same") | (F.col("lines") != F.col("had_lines"))
    return before.join(after, _BAND_KEY, "full").select(
        *_BAND_KEY,
        "now.*",
        "lines",
        change_type.alias("change"),
        is_outdated.alias("outdated"),
    )
