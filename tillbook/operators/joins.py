"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import total
from tillbook.session import get_shuffle_partitions

HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 1_000
MAX_BROADCAST_BYTES = 64 << 20

# Salt buckets are hash-partitioned, so several small ones balance better than one per task.
_SALT_BUCKETS_PER_TASK = 4


def salted_join(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    *,
    weight: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``per_key`` (many-to-one), salting hot keys.

    A hot key's rows are split into salt buckets according to its weight, and the matching
    ``per_key`` row is replicated to each bucket. Other keys are joined as usual: any key outside
    the top ``MAX_HOT_KEYS`` holds less than 0.1% of the rows. Spark may still broadcast ``per_key``
    if it is small.

    Args:
        rows: The many side of the join.
        per_key: One row per key. It is read twice, so it should be checkpointed.
        keys: The join columns.
        weight: The ``per_key`` column holding the key's approximate row count in ``rows``.
        spread_by: Columns of ``rows`` that vary within a key. The salt is their hash, so it is
            deterministic across task retries.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    return _salted_join(
        rows, per_key, keys, per_key.select(*keys, weight), spread_by, how
    )


def count_and_salt_join(
    rows: DataFrame,
    partners: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Like ``salted_join``, but ``partners`` has no weight column and may have a few rows per key.

    Key counts are computed first from ``rows``, which should be materialised, or from ``counted``,
    a materialised table with the same keys. Hot keys with no match in ``partners`` are also salted.
    """
    weights = (rows if counted is None else counted).groupBy(*keys).count()
    return _salted_join(rows, partners, keys, weights, spread_by, how)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], *, spread_by: Sequence[str]
) -> DataFrame:
    """Inner join ``rows`` to a lookup table.

    The lookup table is broadcast if its estimated size is within ``MAX_BROADCAST_BYTES``. Otherwise
    rows are first counted per key so that the join can be salted as in ``salted_join``.
    """
    [size_bytes] = lookup.agg(total(F.octet_length(F.to_json(F.struct("*"))))).first()
    if size_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(keys))
    return count_and_salt_join(rows, lookup, keys, spread_by=spread_by)


def _salted_join(
    rows: DataFrame,
    partners: DataFrame,
    keys: Sequence[str],
    weights: DataFrame,
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    key_hash = F.xxhash64(*keys)
    weight = weights.columns[-1]
    hot_keys = weights.filter(F.col(weight) > HOT_KEY_ROWS).orderBy(F.desc(weight))
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    bucket_counts = {
        hash_value: _SALT_BUCKETS_PER_TASK
        * min(math.ceil(row_count / HOT_KEY_ROWS), num_partitions)
        for hash_value, row_count in hot_keys.select(key_hash, weight).take(
            MAX_HOT_KEYS
        )
    }
    if not bucket_counts:
        return rows.join(partners, list(keys), how)

    bucket_count_map = F.map_from_arrays(
        F.lit(list(bucket_counts)), F.lit(list(bucket_counts.values()))
    )
    num_buckets = (
        F.when(key_hash.isin(*bucket_counts), bucket_count_map[key_hash])
        .otherwise(1)
        .cast("long")
    )
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), num_buckets))
    replicated = partners.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
