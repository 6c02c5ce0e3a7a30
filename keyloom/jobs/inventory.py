"""Size and per-segment distribution statistics for a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.json_text import format_as_text
from keyloom.sources.table import KeyedTable


def summarise_size(entries: DataFrame) -> DataFrame:
    """Return one row with the ``entries`` count, ``is_empty``, and the ``total_bytes`` of the values as UTF-8 text."""
    value_bytes = F.octet_length(
        format_as_text(F.col("value"), entries.schema["value"].dataType)
    )
    return entries.select(
        F.count("*").alias("entries"),
        (F.count("*") == 0).alias("is_empty"),
        F.zeroifnull(F.sum(value_bytes)).alias("total_bytes"),
    )


def compute_segment_stats(table: KeyedTable) -> DataFrame:
    """Return the ``entries`` count, ``min_key`` and ``max_key`` for each ``segment``, including empty segments."""
    version = table.version()
    keys = table.scan(version=version).select("segment", "key")
    all_segments = table.spark.range(version.segments, numPartitions=1).selectExpr(
        "int(id) AS segment"
    )
    return (
        keys.unionByName(all_segments, allowMissingColumns=True)
        .groupBy("segment")
        .agg(
            F.count("key").alias("entries"),
            F.min("key").alias("min_key"),
            F.max("key").alias("max_key"),
        )
    )
