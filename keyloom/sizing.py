"""Optimizations based on Spark's DataFrame size estimates. These affect performance only, not results."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Size estimates are based on compressed files, so leave headroom for the larger in-memory size.
BROADCAST_SAFETY_FACTOR = 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive query execution coalesces small ones."""
    return _get_sql_conf(spark).numShufflePartitions()


def fits_broadcast(df: DataFrame, safety_factor: int = 1) -> bool:
    """Return whether the estimated size of ``df`` times ``safety_factor`` is within the broadcast threshold."""
    return (
        _estimate_size_bytes(df) * safety_factor
        <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def prefilter_by_keys(
    large_df: DataFrame, small_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Filter ``large_df`` to the join keys in ``small_df`` if those keys can be broadcast and ``large_df`` cannot.

    An outer join cannot broadcast its preserved side, so it would shuffle all of ``large_df`` to match a few rows.
    """
    keys_df = small_df.select(*join_keys)
    if fits_broadcast(large_df) or not fits_broadcast(keys_df, BROADCAST_SAFETY_FACTOR):
        return large_df
    return large_df.join(F.broadcast(keys_df.distinct()), list(join_keys))


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_sql_conf(spark: SparkSession) -> JavaObject:
    return spark._jsparkSession.sessionState().conf()
