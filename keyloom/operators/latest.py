"""Last-write-wins deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, breaking ties on the remaining columns.

    This uses an aggregate instead of a window, so each task shuffles only one row per key regardless of the number of
    duplicates. It also works on streaming DataFrames.
    """
    row_struct = F.struct(
        *order_by, *(name for name in df.columns if name not in (*keys, *order_by))
    )
    latest = F.max(row_struct)
    if any(type_name in df.schema.simpleString() for type_name in ("map<", "variant")):
        # Maps and variants are not orderable, so break ties on the row's JSON representation.
        latest = F.max_by(row_struct, F.struct(*order_by, F.to_json(row_struct)))
    return df.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")
