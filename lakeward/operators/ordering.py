"""Lag, running totals and exact quantiles over arbitrarily large groups.

A window function processes each group in a single task. To avoid that, rows are first range-partitioned
evenly by the group and order columns. Windows then run within each partition, and a summary of at most
two rows per partition carries values across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lag,
    max_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from lakeward.workspace import materialize

_RANGE_PARTITION_COLUMN = "_slice"


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize to ensure both consumers see the same partitions.
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _RANGE_PARTITION_COLUMN, spark_partition_id()
        )
    )


def _join_partition_carry(
    df: DataFrame, carry_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Only a partition's first and last groups can cross a boundary, which limits the broadcast size.
    join_key = struct(_RANGE_PARTITION_COLUMN, *keys)
    carry_df = carry_df.withColumn("_part", join_key).drop(
        _RANGE_PARTITION_COLUMN, *keys
    )
    return df.join(broadcast(carry_df), join_key == col("_part"), "left").drop(
        "_part", _RANGE_PARTITION_COLUMN
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row in the group, or null for the first row.

    ``order_by`` must be unique within a group.
    """
    partitioned_df = _range_partition(df, keys, order_by)
    row_struct = struct(*columns)
    carry_df = (
        partitioned_df.groupBy(_RANGE_PARTITION_COLUMN, *keys)
        .agg(max_by(row_struct, struct(*order_by)).alias("_last"))
        .withColumn(
            "_carried",
            lag("_last").over(
                Window.partitionBy(*keys).orderBy(_RANGE_PARTITION_COLUMN)
            ),
        )
        .filter(col("_carried").isNotNull())
        .drop("_last")
    )
    lagged_df = partitioned_df.withColumn(
        "previous",
        lag(row_struct).over(
            Window.partitionBy(_RANGE_PARTITION_COLUMN, *keys).orderBy(*order_by)
        ),
    )
    return (
        _join_partition_carry(lagged_df, carry_df, keys)
        .withColumn("previous", coalesce("previous", "_carried"))
        .drop("_carried")
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], amount_col: str
) -> DataFrame:
    """Add ``total_before``, the sum of ``amount_col`` over the group's preceding rows, and the group's ``total``.

    ``order_by`` must be unique within a group, and the amounts must be non-null integers.
    """
    partitioned_df = _range_partition(df, keys, order_by)
    group_window = Window.partitionBy(*keys)
    carry_df = (
        partitioned_df.groupBy(_RANGE_PARTITION_COLUMN, *keys)
        .agg(F.sum(amount_col).alias("_own"))
        .select(
            _RANGE_PARTITION_COLUMN,
            *keys,
            (
                F.sum("_own").over(group_window.orderBy(_RANGE_PARTITION_COLUMN))
                - col("_own")
            ).alias("_earlier"),
            (F.sum("_own").over(group_window) - col("_own")).alias("_elsewhere"),
        )
        .filter((col("_earlier") != 0) | (col("_elsewhere") != 0))
    )
    partition_window = Window.partitionBy(_RANGE_PARTITION_COLUMN, *keys).orderBy(
        *order_by
    )
    local_totals_df = partitioned_df.withColumns(
        {
            "total_before": F.sum(amount_col).over(
                partition_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            - col(amount_col),
            "total": F.sum(amount_col).over(
                partition_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    group_totals = {
        "total_before": col("total_before") + zeroifnull("_earlier"),
        "total": col("total") + zeroifnull("_elsewhere"),
    }
    return (
        _join_partition_carry(local_totals_df, carry_df, keys)
        .withColumns(group_totals)
        .drop("_earlier", "_elsewhere")
    )


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute ``value_count`` and the named quantiles of the non-null values in each group.

    Uses the same linear interpolation as ``percentile``, without holding a group's values in memory.
    """
    value_counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_copies"))
    )
    ranked_df = with_running_total(value_counts_df, keys, [value_col], "_copies")
    first_rank = col("total_before")

    def value_at_rank(rank: Column) -> Column:
        return F.max(
            when(
                rank.between(first_rank, first_rank + col("_copies") - 1),
                col(value_col),
            )
        )

    quantiles = []
    for name, probability in probabilities.items():
        position = (col("total") - 1) * float(probability)
        low = value_at_rank(floor(position))
        high = value_at_rank(ceil(position))
        quantiles.append(
            (low + (high - low) * F.max(position - floor(position))).alias(name)
        )
    return ranked_df.groupBy(*keys).agg(
        F.sum("_copies").alias("value_count"), *quantiles
    )
