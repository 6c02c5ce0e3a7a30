"""Row numbers and running aggregates for groups of any size.

A window function processes each group in a single task. These operators instead range-partition the rows into slices
of roughly equal size, so a large group can span many slices. Each slice is processed independently and then adjusted
for the preceding slices, which needs one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.sizing import get_shuffle_partitions
from keyloom.workspace import materialize

SLICE_COL = "_slice"
ROW_ID_COL = "_row_id"


def with_row_number(
    df: DataFrame, output_col: str, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers ordered by ``order_by``, restarting for each ``within`` group."""
    position_cols = {
        SLICE_COL: F.spark_partition_id(),
        ROW_ID_COL: F.monotonically_increasing_id(),
    }
    # Materialize first, because recomputing the sort would sample different partition boundaries.
    sliced = materialize(df.orderBy(*within, *order_by).withColumns(position_cols))
    return _add_row_numbers(sliced, output_col, [SLICE_COL], within).drop(SLICE_COL)


def number_presorted_rows(
    df: DataFrame, output_col: str, run_cols: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add row numbers to already sorted data without shuffling or materializing it.

    A run is a contiguous range of rows in one partition, such as a file block. ``run_cols`` identify and order the
    runs. The input is scanned twice and must have the same partitioning and row order both times.
    """
    return _add_row_numbers(
        df.withColumn(ROW_ID_COL, F.monotonically_increasing_id()),
        output_col,
        run_cols,
        within,
    )


def _add_row_numbers(
    df: DataFrame, output_col: str, run_cols: Sequence[str], within: Sequence[str]
) -> DataFrame:
    run_stats = df.groupBy(*within, *run_cols).agg(
        F.count("*").alias("_rows"), F.max(ROW_ID_COL).alias("_last_id")
    )
    # The window and the broadcast handle one row per run, which is no more than Spark tracks when planning the tasks.
    last_row_number = F.sum("_rows").over(
        Window.partitionBy(*within).orderBy(*run_cols)
    )
    offsets = run_stats.select(
        *within, *run_cols, (last_row_number - F.col("_last_id")).alias("_shift")
    )
    numbered = df.join(F.broadcast(offsets), [*within, *run_cols]).withColumn(
        output_col, F.col(ROW_ID_COL) + F.col("_shift")
    )
    return numbered.drop(ROW_ID_COL, "_shift")


def with_running_sum(
    df: DataFrame,
    output_col: str,
    input_col: str,
    order_by: Sequence[str],
    within: Sequence[str],
) -> DataFrame:
    """Add the running sum of ``input_col`` for each group. The ``within`` columns must not contain nulls."""
    return _with_running_aggregate(
        df,
        output_col,
        input_col,
        order_by,
        within,
        F.sum,
        lambda prefix, local: F.zeroifnull(prefix) + local,
    )


def with_forward_fill(
    df: DataFrame,
    output_col: str,
    input_col: str,
    order_by: Sequence[str],
    within: Sequence[str],
) -> DataFrame:
    """Forward-fill ``input_col`` into ``output_col`` for each group. The ``within`` columns must not contain nulls.

    The non-null values of ``input_col`` must be non-decreasing when sorted by ``order_by``.
    """
    return _with_running_aggregate(
        df,
        output_col,
        input_col,
        order_by,
        within,
        F.max,
        lambda prefix, local: F.coalesce(local, prefix),
    )


def _with_running_aggregate(
    df: DataFrame,
    output_col: str,
    input_col: str,
    order_by: Sequence[str],
    within: Sequence[str],
    agg_func: Callable[[str], Column],
    merge_func: Callable[[Column, Column], Column],
) -> DataFrame:
    partition_cols = [SLICE_COL, *within]
    sliced = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            SLICE_COL, F.spark_partition_id()
        )
    )

    # Only the first and last group of a slice can cross its boundaries, so this yields at most two rows per slice.
    group_key = F.struct(*within)
    boundary_groups = (
        sliced.groupBy(SLICE_COL)
        .agg(F.array(F.min(group_key), F.max(group_key)).alias("ends"))
        .select(SLICE_COL, F.inline("ends"))
    )
    totals = (
        sliced.join(F.broadcast(boundary_groups), partition_cols, "left_semi")
        .groupBy(*partition_cols)
        .agg(agg_func(input_col).alias("_total"))
    )
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = totals.select(
        *partition_cols, agg_func("_total").over(preceding_window).alias("_before")
    )

    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Repartition by id, because hash partitioning would put several slices in the same task.
    repartitioned = sliced.repartitionById(
        get_shuffle_partitions(df.sparkSession), F.col(SLICE_COL)
    )
    local_aggregates = repartitioned.withColumn(
        "_here", agg_func(input_col).over(running_window)
    )
    joined = local_aggregates.join(F.broadcast(prefix_totals), partition_cols, "left")
    return joined.withColumn(
        output_col, merge_func(F.col("_before"), F.col("_here"))
    ).drop(SLICE_COL, "_before", "_here")
