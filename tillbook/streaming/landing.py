"""Append-only tables: the clean fact table and the deduplicated raw lines."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillbook.functions.text import fingerprint
from tillbook.operators.cleaning import clean_lines
from tillbook.operators.columns import blank_to_null
from tillbook.schema import NUMERIC_COLUMNS, PRODUCT_KEYS, TEXT_COLUMNS, TEXT_SCHEMA
from tillbook.sources.files import list_paths
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.tables import TABLE_SCHEMAS, create_literal_table
from tillbook.streaming.live_table import LiveTable
from tillbook.workspace import cached, scratch_scope, stage

MAX_BROADCAST_HASHES = 2_000_000


class CleanSales(LiveTable):
    """The sales fact table. Omits ``sku`` because choosing its source requires the whole sheet."""

    @property
    def path(self) -> str:
        return f"{self.folder}/clean_sales"

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        writer = (
            self._facts(stream_df)
            .writeStream.format("parquet")
            .option("path", self.path)
        )
        return {"clean_sales": writer}

    def read(self) -> DataFrame:
        if list_paths(self.spark, f"{self.path}/_spark_metadata/*"):
            return self.spark.read.parquet(self.path)
        return self._facts(
            create_literal_table(self.spark, [], TABLE_SCHEMAS[self.source])
        )

    def _facts(self, raw_df: DataFrame) -> DataFrame:
        derived_cols = ("revenue", "price_range", "day_night")
        df = clean_lines(raw_df, self.settings)
        return df.select(
            "row_id", "date", "number", *PRODUCT_KEYS, *NUMERIC_COLUMNS, *derived_cols
        )


class DistinctLines(LiveTable):
    """Raw lines, deduplicated no matter how often or how late they are redelivered.

    The target table is the only deduplication state, and each batch scans it once. A line with a
    unique short hash is new and is written without a shuffle. The remaining candidates are compared
    by full fingerprint; if there are too many to broadcast, the whole batch is. Duplicates within a
    batch are dropped map-side before the shuffle, so a heavily repeated line does not cause skew.
    """

    @cached_property
    def table(self) -> KeyedTable:
        schema = f"content binary, row_id long, {TEXT_SCHEMA}"
        return replace(
            self.keyed_table("distinct_lines", schema, ["content"]), insert_only=True
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        lines_df = blank_to_null(stream_df.select("row_id", *TEXT_COLUMNS))
        fingerprinted_df = lines_df.withColumn("content", fingerprint(*TEXT_COLUMNS))
        return {
            "distinct_lines": fingerprinted_df.writeStream.foreachBatch(
                self.merge_batch
            )
        }

    def merge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), scratch_scope(batch_df.sparkSession):
            existing_df = self.table.read(before=batch_id, near=batch_df).select(
                "content"
            )
            self.table.merge(_deduplicate_new_lines(batch_df, existing_df), batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("content")


def _deduplicate_new_lines(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Deduplicate ``batch_df`` by ``content`` and drop lines already in ``existing_df``."""
    short_hash = F.xxhash64("content")
    observation = Observation()
    batch_df = batch_df.withColumn("hash", short_hash)
    # Use the batch's hashes as the build side of the join and stream the ever-growing history.
    hash_counts_df = batch_df.groupBy("hash").count().hint("shuffle_hash")
    joined_df = hash_counts_df.join(existing_df, F.col("hash") == short_hash, "left")
    candidates_df = joined_df.filter("count > 1 OR content IS NOT NULL").select(
        "hash", "content"
    )
    candidates_df = stage(
        candidates_df.observe(observation, F.count("*").alias("rows"))
    )

    def deduplicate_by_fingerprint(df: DataFrame) -> DataFrame:
        return df.dropDuplicates(["content"]).join(
            candidates_df, "content", "left_anti"
        )

    if observation.get["rows"] > MAX_BROADCAST_HASHES:
        return deduplicate_by_fingerprint(batch_df).drop("hash")

    hashes_df = F.broadcast(candidates_df.select("hash"))
    deduplicated_df = deduplicate_by_fingerprint(
        batch_df.join(hashes_df, "hash", "left_semi")
    )
    return (
        batch_df.join(hashes_df, "hash", "left_anti")
        .unionByName(deduplicated_df)
        .drop("hash")
    )
