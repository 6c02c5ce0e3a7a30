"""Helpers for entries: the rows with ``key`` and ``value`` columns that all sources produce and all sinks consume.

An optional third column holds a ``metadata`` struct. Keyed tables store the value and its metadata in a single struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.json_text import format_as_text

# Typed null placeholder for entries that have no metadata.
NULL_METADATA_SQL = "CAST(NULL AS struct<written_at:timestamp,entry_version:bigint>)"


def key_value(key: Column | str, value: Column | str) -> list[Column]:
    """Alias two columns as ``key`` and ``value``, for use in ``select``."""
    return [_to_column(key).alias("key"), _to_column(value).alias("value")]


def format_entry_columns(entries_df: DataFrame) -> list[Column]:
    """Format the key and value columns as human-readable strings."""
    return [
        format_as_text(F.col(name), entries_df.schema[name].dataType)
        for name in ("key", "value")
    ]


def format_entry_line(entries_df: DataFrame) -> Column:
    """Format an entry as ``key<TAB>value``, without quoting or escaping."""
    return F.concat_ws("\t", *format_entry_columns(entries_df))


def pack_metadata(entries_df: DataFrame) -> DataFrame:
    """Select ``key`` and ``value`` for storage, nesting the ``metadata`` column inside ``value`` if present."""
    return entries_df.select(
        key_value(
            "key",
            (
                F.struct("value", "metadata")
                if "metadata" in entries_df.columns
                else "value"
            ),
        )
    )


def unpack_metadata(stored_df: DataFrame) -> DataFrame:
    """Flatten a packed value into ``value`` and ``metadata`` columns. Inverse of :func:`pack_metadata`."""
    is_packed = getattr(stored_df.schema["value"].dataType, "names", None) == [
        "value",
        "metadata",
    ]
    return stored_df.select("key", "value.*" if is_packed else "value")


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
