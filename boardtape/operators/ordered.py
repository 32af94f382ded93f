"""Window functions for groups that are too large for one task.

A regular window sorts each group in a single task. Here each group is split into consecutive blocks,
numbered in ``BLOCK_COLUMN``. One window runs within each block, and a second over one summary row
per block propagates the result across block boundaries. Keys must not be null. Both windows read
the input, so it should be materialized or wrapped in ``share_shuffle``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from boardtape.sources.scratch import materialize

BLOCK_COLUMN = "_block"


def range_partition_into_blocks(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition the rows into similarly sized blocks. List group keys first in ``order_by``.

    Range boundaries are sampled, so the result is materialized to give all readers the same blocks.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(BLOCK_COLUMN, spark_partition_id())
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: str, value_columns: Sequence[str]
) -> DataFrame:
    """Add each value column's group total as ``<name>_total`` and its sum over preceding rows as ``<name>_ahead``."""
    block_keys = [*keys, BLOCK_COLUMN]
    group_window = Window.partitionBy(*keys)
    preceding_blocks = group_window.orderBy(BLOCK_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(*block_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        df.groupBy(*block_keys)
        .agg(*(F.sum(name).alias(name) for name in value_columns))
        .select(
            *block_keys,
            *(
                zeroifnull(F.sum(name).over(preceding_blocks)).alias(f"{name}_ahead")
                for name in value_columns
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in value_columns
            ),
        )
    )
    local_sums = {
        f"{name}_ahead": zeroifnull(F.sum(name).over(preceding_rows))
        for name in value_columns
    }
    return df.join(block_offsets, block_keys).withColumns(
        {name: col(name) + local_sum for name, local_sum in local_sums.items()}
    )


def with_adjacent_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    following: bool = False,
) -> DataFrame:
    """Add ``neighbour``, a struct of ``columns`` from the previous (or ``following``) row, or null if none."""
    block_keys = [*keys, BLOCK_COLUMN]
    shift_fn, boundary_agg = (lead, min_by) if following else (lag, max_by)
    value_struct = struct(*columns)
    cross_block_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    boundary_values = (
        df.groupBy(*block_keys)
        .agg(boundary_agg(value_struct, struct(*order_by)).alias("_edge"))
        .select(
            *block_keys, shift_fn("_edge").over(cross_block_window).alias("_handover")
        )
    )
    block_window = Window.partitionBy(*block_keys).orderBy(*order_by)
    return (
        df.join(boundary_values, block_keys)
        .withColumn(
            "neighbour",
            coalesce(shift_fn(value_struct).over(block_window), "_handover"),
        )
        .drop("_handover")
    )


def with_blockwise_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: str, value_columns: Sequence[str]
) -> DataFrame:
    """Apply ``with_running_totals`` over range-partitioned blocks. Without keys, the whole table is one group."""
    partitioned = range_partition_into_blocks(
        df.withColumn("_table", lit(0)), *keys, order_by
    )
    return with_running_totals(
        partitioned, keys or ["_table"], order_by, value_columns
    ).drop(BLOCK_COLUMN, "_table")
