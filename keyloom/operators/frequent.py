"""Frequent item (heavy hitter) detection with a fixed-size sketch."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 64
# Counters per item that could reach the frequency threshold. With 10, the error is at most 0.35 times the threshold.
COUNTERS_PER_ITEM = 10


def find_frequent_items(df: DataFrame, item: Column, min_support: float) -> DataFrame:
    """Return ``item`` and its count ``estimate`` for values making up at least ``min_support`` of the non-null values.

    The Misra-Gries bounds hold for any row order: no value at or above the threshold is missed, none below half the
    threshold is reported, and the estimation error is at most half the threshold.
    """
    max_items = math.ceil(2 / min_support)
    num_counters = math.ceil(COUNTERS_PER_ITEM / min_support)
    items = df.select(item.alias("item")).filter("item IS NOT NULL")
    partial_sketches = items.groupBy(F.spark_partition_id() % MERGE_GROUPS).agg(
        F.expr(f"approx_top_k_accumulate(item, {num_counters}) AS summary"),
        F.count("*").alias("seen"),
    )
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(summary, {num_counters}) AS summary"),
        F.sum("seen").alias("seen"),
    )
    candidates = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(summary, {max_items})) AS (item, estimate)",
        "seen",
    )
    return candidates.filter(F.col("estimate") / F.col("seen") >= min_support).drop(
        "seen"
    )
