"""The fact table, partitioned by local sale date so a load rewrites only affected partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.operators.aggregates import sales_measures
from tillbook.schema import NUMERIC_TYPE
from tillbook.session import temporary_conf_defaults
from tillbook.sources.files import list_paths
from tillbook.sources.keyed_table import KeyedTable
from tillbook.workspace import scratch_scope, stage

_LINE_TYPES = {
    "row_id": "long",
    "date": "timestamp_ntz",
    "number": "string",
    "category": "string",
    "brand": "string",
    "name": "string",
    "saleUnitPrice": NUMERIC_TYPE,
    "quantity": NUMERIC_TYPE,
    "totalAmount": NUMERIC_TYPE,
    "customerName": "string",
    "customerMobile": "string",
    "price_range": "long",
    "day_night": "string",
    "load": "long",
}
_LINE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _LINE_TYPES.items())
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class DailyFacts:
    """Clean lines partitioned by ``sale_date``. Lines without a timestamp are stored separately."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.path = f"{folder}/sales_by_day"
        self.undated = KeyedTable(
            spark, f"{folder}/undated_sales", _LINE_SCHEMA, ["row_id"]
        )

    def read(self) -> DataFrame:
        """Return the stored lines, each with the number of the ``load`` it came from."""
        paths = list_paths(self._spark, self.path)
        # By default, partition discovery runs one task per partition.
        listing_conf = {
            _LISTING_PARALLELISM_KEY: str(self._spark.sparkContext.defaultParallelism)
        }
        with temporary_conf_defaults(self._spark, listing_conf):
            lines = self._spark.read.schema(f"{_LINE_SCHEMA}, sale_date date").parquet(
                *paths
            )
        return lines if paths else lines.limit(0)

    def merge(self, lines: DataFrame, load: int) -> None:
        """Upsert clean lines into their date partitions, reading them once. Loads are idempotent.

        Lines are matched by ``row_id`` only within the affected partitions, as no others are read.
        This does not move a line whose date was corrected; use ``StoredSheet`` for such edits.
        """
        batch = lines.withColumn("load", F.lit(load).cast("long")).select(*_LINE_TYPES)
        with scratch_scope(self._spark):
            incoming = stage(batch)
            self.undated.merge(
                incoming.filter(F.isnull("date")), self.undated.next_version()
            )
            self._replace_days(incoming.filter(F.isnotnull("date")))

    def daily_sales(self) -> DataFrame:
        """Aggregate lines, sales and units by day and category, with each day's latest load."""
        daily_totals = (
            self.read()
            .groupBy("sale_date", "category")
            .agg(
                F.count("*").alias("lines"),
                *sales_measures(),
                F.max("load").alias("last_load"),
            )
        )
        day_window = Window.partitionBy("sale_date")
        return daily_totals.withColumn("last_load", F.max("last_load").over(day_window))

    def _replace_days(self, incoming: DataFrame) -> None:
        lines = incoming.withColumn("sale_date", F.to_date("date"))
        if list_paths(self._spark, self.path):
            lines = lines.unionByName(self._rest_of_days(lines))
        # Rebalance so that small partitions get one file and large ones are split across tasks.
        writer = lines.hint("rebalance", "sale_date").write.partitionBy("sale_date")
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.path
        )

    def _rest_of_days(self, incoming: DataFrame) -> DataFrame:
        """Return the stored lines in the affected partitions that no incoming line replaces."""
        # Distinct dates are few enough to collect, and as literals they enable partition pruning.
        # Keep them as epoch days, because a local date can exceed Python's maximum year.
        epoch_day = F.unix_date("sale_date")
        affected_days = [
            day for (day,) in incoming.select(epoch_day).distinct().collect()
        ]
        return (
            self.read()
            .filter(epoch_day.isin(affected_days))
            .join(incoming, "row_id", "left_anti")
        )
