"""Compute global row numbers and running totals without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardcast.sources.workspace import materialize


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based global row number. Ties are broken arbitrarily.

    Rows are range-partitioned and sorted, and offsets are derived from the partition sizes. A
    unique ID is the last sort key, so even heavily duplicated keys spread across partitions. Both
    generated ID columns are materialized before use so that they are stable under task retries.
    """
    df_with_id = materialize(
        df.withColumn("_tie", F.monotonically_increasing_id()), "unsorted"
    )
    sorted_df = df_with_id.repartitionByRange(*order_by, "_tie").sortWithinPartitions(
        *order_by, "_tie"
    )
    sorted_df = sorted_df.select(
        *df.columns,
        F.spark_partition_id().alias("_range"),
        F.monotonically_increasing_id().alias("_id"),
    )
    sorted_df = materialize(sorted_df, "sorted")

    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.count("*"), F.max("_id")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    last_row_number = 0
    for partition_id, row_count, max_id in partition_stats:
        last_row_number += row_count
        offsets[partition_id] = last_row_number - max_id
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
    return sorted_df.select((F.col("_id") + offset).alias(output_col), *df.columns)


def with_running_totals(
    histogram: DataFrame, group_col: str, value_col: str, weight_cols: Sequence[str]
) -> DataFrame:
    """Add ``WEIGHT_to_here`` and ``WEIGHT_in_all`` to a histogram of non-null, distinct values.

    These are each weight's inclusive running total and group total. Sums are computed within blocks
    of values with the same floor, then across block totals. For values rounded to six decimals, a
    block has at most a million rows regardless of the input size.
    """
    group_window = Window.partitionBy(group_col)
    group_totals = [
        F.sum(w).over(group_window).alias(f"{w}_in_all") for w in weight_cols
    ]
    block_keys = [group_col, "_block"]
    blocks = histogram.withColumn("_block", F.floor(value_col))
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_totals = blocks.groupBy(*block_keys).agg(
        *[F.sum(w).alias(w) for w in weight_cols]
    )
    offsets = [
        F.zeroifnull(F.sum(w).over(preceding_window)).alias(f"_{w}_before")
        for w in weight_cols
    ]
    running_window = _cumulative_window(block_keys, value_col)
    return blocks.join(
        block_totals.select(*block_keys, *offsets, *group_totals).hint("merge"),
        block_keys,
    ).select(
        *histogram.columns,
        *[
            (F.col(f"_{w}_before") + F.sum(w).over(running_window)).alias(
                f"{w}_to_here"
            )
            for w in weight_cols
        ],
        *[f"{w}_in_all" for w in weight_cols],
    )


def _cumulative_window(keys: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
