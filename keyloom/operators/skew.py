"""Skew-aware joins using hot key detection and salting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.operators.frequent import find_frequent_items
from keyloom.sizing import (
    BROADCAST_SAFETY_FACTOR,
    fits_broadcast,
    prefilter_by_keys,
    get_shuffle_partitions,
)
from keyloom.workspace import checkpoint_with_metrics

SALT = "_salt"
MAX_BROADCAST_ROWS = 1_500_000
# Keys below this fraction of the rows are never hot, which keeps the number of hot keys under 2,000.
SMALLEST_HOT_SHARE = 0.001
# Minimum row count for a hot key. A single task can handle smaller keys, whatever their fraction of the rows.
HOT_ROWS_SETTING = "spark.keyloom.hotKeyRows"
DEFAULT_HOT_ROWS = "20000"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the few keys in the ``on`` columns that would overload a task, and the number of salt buckets."""

    on: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    salts: int = 1

    @classmethod
    def detect(cls, rows: DataFrame, on: Sequence[str]) -> HotKeys:
        """Find keys that would each fill at least half a shuffle partition, in one pass over the key columns."""
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        min_rows = int(rows.sparkSession.conf.get(HOT_ROWS_SETTING, DEFAULT_HOT_ROWS))
        frequent_keys = find_frequent_items(
            rows, F.xxhash64(*on), max(0.5 / num_partitions, SMALLEST_HOT_SHARE)
        )
        hot_keys = frequent_keys.filter(F.col("estimate") >= min_rows).collect()
        return cls(tuple(on), tuple(row.item for row in hot_keys), 4 * num_partitions)

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def is_hot(self) -> Column:
        return F.xxhash64(*self.on).isin(list(self.hashes))

    @property
    def join_keys(self) -> list[str]:
        """The join key columns, including the salt if there are hot keys."""
        return [*self.on, SALT] if self else list(self.on)

    def spread(self, rows: DataFrame, salt_by: Sequence[str] = ()) -> DataFrame:
        """Salt hot-key ``rows`` with a content hash, so that task retries partition them deterministically.

        If ``salt_by`` is given, only those columns are hashed.
        """
        if not self:
            return rows
        salt = F.pmod(F.xxhash64(*(salt_by or rows.columns)), F.lit(self.salts)).cast(
            "int"
        )
        return rows.withColumn(SALT, F.when(self.is_hot, salt).otherwise(0))

    def repeat(self, lookup: DataFrame) -> DataFrame:
        """Replicate the ``lookup`` row of each hot key once per salt value."""
        if not self:
            return lookup
        max_salt = F.when(self.is_hot, self.salts - 1).otherwise(0)
        return lookup.withColumn(SALT, F.explode(F.sequence(F.lit(0), max_salt)))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with at most one row per key, using an inner, left, semi or anti join.

    A small lookup is broadcast to avoid shuffling ``rows``. Otherwise both sides are shuffled and the hot keys of
    ``rows`` are salted. If ``rows`` is expensive to compute, pass a cheaper DataFrame as ``skewed_like`` for hot key
    detection. The choice of salted keys never affects the result.

    With ``salt_by``, hot-key rows with equal values in those columns are co-located and keep their :data:`SALT` column.
    Grouping by ``on``, ``salt_by`` and the salt column, if present, then reuses the join's shuffle.
    """
    if fits_broadcast(lookup, BROADCAST_SAFETY_FACTOR):
        return rows.join(lookup, list(on), how)
    if fits_broadcast(lookup):
        # A lookup with a size estimate near the threshold can still have millions of rows, so check the row count.
        lookup, metrics = checkpoint_with_metrics(lookup, {"rows": F.count("*")})
        if (metrics["rows"] or 0) <= MAX_BROADCAST_ROWS:
            return rows.join(F.broadcast(lookup), list(on), how)
        lookup = lookup.hint("merge")

    # Hashes depend on the data type, so cast the join keys to a common type on all sides.
    key_schema = rows.select(*on).union(lookup.select(*on)).schema
    key_casts = {name: F.col(name).cast(key_schema[name].dataType) for name in on}
    hot_keys = HotKeys.detect(
        (rows if skewed_like is None else skewed_like).withColumns(key_casts), on
    )
    rows = rows.withColumns(key_casts)
    lookup = lookup.withColumns(key_casts)
    joined = hot_keys.spread(rows, salt_by).join(
        hot_keys.repeat(prefilter_by_keys(lookup, rows, on)), hot_keys.join_keys, how
    )
    return joined if salt_by else joined.drop(SALT)
