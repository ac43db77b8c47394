"""A sales star schema whose product and customer surrogate keys are stable across loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.columns import with_customer_label, with_first_name
from tillbook.operators.joins import count_and_salt_join
from tillbook.operators.running import with_position
from tillbook.schema import CUSTOMER_KEY, NUMERIC_TYPE, PRODUCT_KEYS
from tillbook.sources.keyed_table import KeyedTable
from tillbook.workspace import stage

# Maps each dimension to its natural key columns.
DIMENSIONS = {"product": PRODUCT_KEYS, "customer": (CUSTOMER_KEY,)}

_FACT_SCHEMA = f"""
    row_id long, sale_date date, product_key long, customer_key long,
    quantity {NUMERIC_TYPE}, totalAmount {NUMERIC_TYPE}
"""


class BrokenReferenceError(RuntimeError):
    """A foreign key in the fact table does not match exactly one dimension row."""


class SalesMart:
    """A fact table and its dimensions. Dimension rows have ``<name>_key`` and ``<name>_load``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.facts = KeyedTable(spark, f"{folder}/sales", _FACT_SCHEMA, ["row_id"])
        self.dimensions = {}
        for name, key_columns in DIMENSIONS.items():
            fields = [
                f"{name}_key long",
                f"{name}_load long",
                *(f"{c} string" for c in key_columns),
            ]
            path = f"{folder}/{name}s"
            self.dimensions[name] = KeyedTable(
                spark, path, ", ".join(fields), key_columns
            )

    def load(self, lines: DataFrame, load_id: int) -> None:
        """Upsert clean lines and new dimension members under ``load_id``, which must not decrease.

        Dimensions are written before facts, and new surrogate keys are assigned in sorted order
        above all earlier keys. Rerunning the last load is thus idempotent, even after a failure.

        Raises:
            BrokenReferenceError: The referential integrity check fails after the load.
        """
        if load_id + 1 < self.facts.next_version():
            raise ValueError(f"load {load_id} is older than the last one")
        labelled = with_customer_label(with_first_name(lines)).withColumn(
            "date", F.to_date("date")
        )
        select_exprs = [
            "row_id",
            "date AS sale_date",
            *PRODUCT_KEYS,
            CUSTOMER_KEY,
            "quantity",
            "totalAmount",
        ]
        facts = incoming = stage(labelled.selectExpr(*select_exprs))
        for name, table in self.dimensions.items():
            existing_members = table.read(before=load_id)
            [max_key] = existing_members.agg(F.max(f"{name}_key")).first()
            new_members = (
                incoming.select(*table.keys)
                .distinct()
                .join(existing_members, list(table.keys), "left_anti")
            )
            surrogate_key = F.col("position") + (max_key or 0)
            generated_columns = {
                f"{name}_key": surrogate_key,
                f"{name}_load": F.lit(load_id),
            }
            table.merge(
                with_position(new_members, table.keys).withColumns(generated_columns),
                load_id,
            )
            members = table.read()
            facts = count_and_salt_join(
                facts, members, table.keys, spread_by=["row_id"], counted=incoming
            )
        self.facts.merge(facts, load_id)
        self.check()

    def check(self) -> None:
        """Raise ``BrokenReferenceError`` unless every foreign key matches exactly one member."""
        for name, table in self.dimensions.items():
            key = f"{name}_key"
            unique_keys = table.read().groupBy(key).count().filter("count = 1")
            invalid_count = (
                self.facts.read()
                .select(key)
                .distinct()
                .join(unique_keys, key, "left_anti")
                .count()
            )
            if invalid_count:
                raise BrokenReferenceError(
                    f"{invalid_count} keys lead to no {name} or to several"
                )

    def read(self) -> DataFrame:
        """Return the fact table joined to the product and customer dimensions."""
        joined = facts = self.facts.read()
        for name, table in self.dimensions.items():
            join_keys = [f"{name}_key"]
            joined = count_and_salt_join(
                joined, table.read(), join_keys, spread_by=["row_id"], counted=facts
            )
        return joined
