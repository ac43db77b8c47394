"""Distributed row numbers, running totals and lag values over a table or groups of any size.

A regular window would send an entire group to one task. Instead, rows are range-partitioned by sort
order and each partition is processed independently, carrying state forward for groups that span
partitions. Only a partition's first and last group can cross its boundaries, so the carry-over is
at most two rows per partition and is broadcast.

In all functions, ``order`` must be unique within a group and the ``by`` columns must be non-null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.workspace import checkpoint

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    values: Mapping[str, Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running and overall totals per group.

    Args:
        df: The input DataFrame.
        order: The sort order within a group.
        values: Columns to sum, keyed by name. Each produces ``running_<name>``, the sum up to and
            including the current row, and ``overall_<name>``, the group total.
        by: The grouping columns. If empty, the whole table is one group.
    """
    partitioned, group_keys = _checkpoint_slices(df.repartitionByRange(*by, *order), by)
    slice_keys = ["_slice", *group_keys]
    slice_window = Window.partitionBy(*group_keys).orderBy("_slice")
    row_window = Window.partitionBy(*slice_keys).orderBy(*order)

    partial_sums, carry_sums, output_sums = [], [], []
    for name, value in values.items():
        partial_col = f"_own_{name}"
        offset_col = f"_before_{name}"
        total_col = f"_whole_{name}"
        partial_sums.append(F.sum(value).alias(partial_col))
        carry_sums.append(
            F.sum(partial_col)
            .over(slice_window.rowsBetween(*_PRECEDING_FRAME))
            .alias(offset_col)
        )
        carry_sums.append(
            F.sum(partial_col)
            .over(slice_window.rowsBetween(*_UNBOUNDED_FRAME))
            .alias(total_col)
        )
        running = F.coalesce(offset_col, F.lit(0)) + F.sum(value).over(
            row_window.rowsBetween(*_CUMULATIVE_FRAME)
        )
        overall = F.coalesce(
            total_col, F.sum(value).over(row_window.rowsBetween(*_UNBOUNDED_FRAME))
        )
        output_sums += [
            running.alias(f"running_{name}"),
            overall.alias(f"overall_{name}"),
        ]

    slice_count = F.count("*").over(slice_window.rowsBetween(*_UNBOUNDED_FRAME))
    carry_over = (
        partitioned.groupBy(*slice_keys)
        .agg(*partial_sums)
        .select(*slice_keys, *carry_sums, slice_count.alias("_pieces"))
        .filter("_pieces > 1")
    )
    return partitioned.join(F.broadcast(carry_over), slice_keys, "left").select(
        *df.columns, *output_sums
    )


def with_position(
    df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group."""
    numbered = with_running_totals(df, order, {"rows": F.lit(1)}, by)
    return numbered.withColumnRenamed("running_rows", "position").drop("overall_rows")


def with_previous(
    df: DataFrame,
    order: Sequence[Column | str],
    value: Column,
    out: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the last non-null ``value`` from the group's preceding rows as ``out``.

    On a union of two tables where only one populates ``value``, this is an as-of join.
    """
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    partitioned, group_keys = _checkpoint_slices(
        sorted_df.withColumn("_row", F.monotonically_increasing_id()), by
    )
    slice_keys = ["_slice", *group_keys]
    preceding_slices = (
        Window.partitionBy(*group_keys).orderBy("_slice").rowsBetween(*_PRECEDING_FRAME)
    )
    preceding_rows = (
        Window.partitionBy(*slice_keys).orderBy("_row").rowsBetween(*_PRECEDING_FRAME)
    )

    carry_over = (
        partitioned.groupBy(*slice_keys)
        .agg(F.max_by(value, F.when(value.isNotNull(), F.col("_row"))).alias("_last"))
        .select(
            *slice_keys,
            F.last("_last", ignorenulls=True).over(preceding_slices).alias("_carried"),
        )
        .filter(F.isnotnull("_carried"))
    )
    previous = F.coalesce(
        F.last(value, ignorenulls=True).over(preceding_rows), "_carried"
    )
    return partitioned.join(F.broadcast(carry_over), slice_keys, "left").select(
        *df.columns, previous.alias(out)
    )


def value_at_rank(value: str, rank: Column, count_col: str) -> Column:
    """Return an aggregate expression for a histogram's value at a 1-based ascending rank.

    The histogram must include running totals of ``count_col``, ordered by ``value``.
    """
    return F.min(F.when(F.col(f"running_{count_col}") >= rank, F.col(value)))


def _checkpoint_slices(
    partitioned: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the checkpointed rows with their partition ID as ``_slice``, and the grouping keys.

    Range boundaries are sampled. Checkpointing keeps them consistent across reads, even after an
    executor is lost.
    """
    with_slice_id = partitioned.withColumns(
        {"_slice": F.spark_partition_id(), "_table": F.lit(0)}
    )
    return checkpoint(with_slice_id), list(by) or ["_table"]
