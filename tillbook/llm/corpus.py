"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import salted_join
from tillbook.operators.running import with_running_totals
from tillbook.session import temporary_conf_defaults
from tillbook.workspace import stage

MAX_BROADCAST_NUMBERS = 2_000_000

# Per-row overhead added to the text size, so that shards of empty documents are also bounded.
_ROW_BYTES = 64
_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # HotSpot does not JIT-compile larger methods, so skip whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
_NARROW_AGGREGATION_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19",
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
    "spark.sql.codegen.aggregate.splitAggregateFunc.enabled": "false",
}


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_columns
    )


def split_words(text: Column) -> Column:
    """Lowercase A-Z and split the text on ASCII whitespace."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(r"[^\x20\x09-\x0D]+"), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even inside an array function."""
    return F.transform(F.array(value), func)[0]


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping a row with the greatest ``text``.

    The initial check for duplicates shuffles only the ids.
    """
    valid_rows = df.filter(F.col(key).isNotNull())
    if valid_rows.groupBy(key).count().filter("count > 1").count() == 0:
        return valid_rows
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    packed = valid_rows.select(key, text.alias("text"), F.struct("*").alias("row"))
    return packed.groupBy(key).agg(F.max_by("row", "text").alias("row")).select("row.*")


def materialise(df: DataFrame) -> DataFrame:
    """Stage ``df`` in shared storage and let Spark clean up the upstream shuffle files."""
    with temporary_conf_defaults(df.sparkSession, _STEP_SPARK_CONF):
        return stage(df)


def narrow_aggregation(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune Spark's first-level hash map for high-cardinality aggregation of narrow rows."""
    return temporary_conf_defaults(spark, _NARROW_AGGREGATION_CONF)


def broadcast_if_small(
    df: DataFrame, values_per_row: Column | None = None
) -> DataFrame:
    """Mark a stored table of numbers for broadcast if it has at most ``MAX_BROADCAST_NUMBERS``.

    That spares the texts a shuffle. A larger table is returned as it is, for a shuffled join.
    """
    return F.broadcast(df) if _is_broadcastable(df, values_per_row) else df


def join_group_stats(
    df: DataFrame, group_stats: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join numeric group statistics, which have one row per key and its row count in ``size``.

    The statistics are materialised, then broadcast if small enough. Otherwise hot keys are salted.
    """
    group_stats = materialise(group_stats)
    if _is_broadcastable(group_stats):
        return df.join(F.broadcast(group_stats), list(keys), how)
    return salted_join(
        df, group_stats, keys, weight="size", spread_by=df.columns, how=how
    )


def join_duplicate_stats(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, how: str = "inner"
) -> DataFrame:
    """Join the group ``size`` and the given aggregates onto rows with duplicate keys."""
    group_stats = df.groupBy(*keys).agg(F.count("*").alias("size"), *aggregates)
    return join_group_stats(df, group_stats.filter("size > 1"), keys, how)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``doc_id``, preserving all columns of ``docs``."""
    rejected_ids = broadcast_if_small(materialise(rejected.select("doc_id")))
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def corpus_offsets(texts: DataFrame) -> DataFrame:
    """Compute each document's byte ``offset`` in ``doc_id`` order, including per-row overhead.

    Ids must be unique and non-null. The result is ready to be joined back to the texts.
    """
    size = F.octet_length("text").cast("long") + _ROW_BYTES
    sizes = materialise(texts.select("doc_id", size.alias("size")))
    running_totals = with_running_totals(sizes, ["doc_id"], {"size": "size"})
    return broadcast_if_small(
        materialise(
            running_totals.selectExpr("doc_id", "running_size - size AS offset")
        )
    )


def assign_shards(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Add a ``shard`` column that groups consecutive documents.

    A shard holds at most ``shard_bytes`` plus one document. The assignment is independent of
    input partitioning and of gaps between ids.
    """
    with_offsets = texts.join(corpus_offsets(texts), "doc_id")
    return with_offsets.withColumn("shard", F.expr(f"offset div {shard_bytes}")).drop(
        "offset"
    )


def _is_broadcastable(df: DataFrame, values_per_row: Column | None = None) -> bool:
    row_width = F.lit(len(df.columns)) if values_per_row is None else values_per_row
    [num_values] = df.agg(F.sum(row_width)).first()
    return (num_values or 0) <= MAX_BROADCAST_NUMBERS
