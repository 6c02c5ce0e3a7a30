"""User-defined map, combine and reduce rules.

A mapper transforms entries into rows, which must have ``key`` and ``value`` columns if a reducer follows. A reducer
aggregates the pairs of each key into one entry. Prefer column-based rules, which run as generated JVM code. Use
Python rules for logic that cannot be written as column expressions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, islice, starmap
from operator import itemgetter
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from keyloom.functions.sums import WIDE_DECIMAL_TYPE, exact_sum
from keyloom.operators.ordering import with_running_sum
from keyloom.operators.python_rows import map_partition_rows
from keyloom.operators.skew import lookup_join
from keyloom.workspace import materialize

# Maximum number of pairs a Python combiner buffers at a time.
COMBINE_BATCH_ROWS = 200_000

Mapper = Callable[[DataFrame], DataFrame]


class Combiner(Protocol):
    def combine(self, pairs: DataFrame) -> DataFrame:
        """Pre-aggregate ``pairs`` without changing the result of the reduce step."""


class Reducer(Protocol):
    def reduce(self, pairs: DataFrame) -> DataFrame:
        """Aggregate ``pairs`` into one entry per key."""


@dataclass(frozen=True)
class ColumnMapper:
    """A mapper whose ``rule(key, value)`` returns an array of structs, one per row of ``schema``. Null emits no rows."""

    rule: Callable[[Column, Column], Column]
    schema: str

    def __call__(self, entries: DataFrame) -> DataFrame:
        emitted = self.rule(F.col("key"), F.col("value"))
        return entries.select(
            F.inline(emitted.cast(ArrayType(StructType.fromDDL(self.schema))))
        )


@dataclass(frozen=True)
class PythonMapper:
    """A mapper whose ``rule(key, value)`` yields zero or more tuples, one per row of ``schema``."""

    rule: Callable[[Any, Any], Iterable[tuple]]
    schema: str

    def __call__(self, entries: DataFrame) -> DataFrame:
        return map_partition_rows(
            entries.select("key", "value"), self._emit, StructType.fromDDL(self.schema)
        )

    def with_combiner(self, entries: DataFrame, combiner: PythonReducer) -> DataFrame:
        """Map and combine in a single Python pass to avoid serializing the uncombined pairs back to the JVM."""
        schema = combiner.pair_schema(StructType.fromDDL(self.schema))
        return map_partition_rows(
            entries.select("key", "value"),
            lambda rows: combiner.fold(self._emit(rows)),
            schema,
        )

    def _emit(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        return chain.from_iterable(starmap(self.rule, rows))


@dataclass(frozen=True)
class ArrowMapper:
    """A vectorized mapper whose ``rule(keys, values)`` maps a batch's Arrow arrays to one array per ``schema`` column.

    It avoids creating a Python object per row and can pre-aggregate within each batch.
    """

    rule: Callable[[pa.Array, pa.Array], Sequence[pa.Array]]
    schema: str

    def __call__(self, entries: DataFrame) -> DataFrame:
        rule = self.rule
        arrow_schema = to_arrow_schema(StructType.fromDDL(self.schema))

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(list(rule(*batch.columns)), schema=arrow_schema)
                for batch in batches
            )

        return entries.select("key", "value").mapInArrow(map_batches, self.schema)


@dataclass(frozen=True)
class ColumnReducer:
    """A reducer whose ``rule(value)`` is an aggregate expression with the SQL result type ``value_type``.

    As a combiner it aggregates each input partition separately, so its output must be valid input to the reduce step.
    """

    rule: Callable[[Column], Column]
    value_type: str

    def reduce(self, pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("key").agg(self._value())

    def combine(self, pairs: DataFrame) -> DataFrame:
        return (
            pairs.groupBy("key", F.spark_partition_id())
            .agg(self._value())
            .select("key", "value")
        )

    def _value(self) -> Column:
        return self.rule(F.col("value")).cast(self.value_type).alias("value")


class RankedValues:
    """Aggregate expressions over the values of one key in ascending order. The values stay distributed."""

    def count(self) -> Column:
        return F.sum("repeats")

    def sum(
        self, transform: Callable[[Column], Column] = lambda value: value
    ) -> Column:
        """Return the exact integer sum of ``transform(value)`` over all values."""
        return exact_sum(
            transform(F.col("value")).cast(WIDE_DECIMAL_TYPE) * F.col("repeats")
        )

    def at(self, rank_func: Callable[[Column], Column]) -> Column:
        """Return the value at the 1-based rank ``rank_func(n)``, where ``n`` is the number of values."""
        return F.min(
            F.when(F.col("last_place") >= rank_func(F.col("n")), F.col("value"))
        )


@dataclass(frozen=True)
class RankedReducer:
    """A reducer for exact medians and other order statistics.

    ``rule(values)`` computes a ``value_type`` from :class:`RankedValues`. Such rules cannot use a combiner, but no
    single task has to process all the values of a key. Keys and values must not be null.
    """

    rule: Callable[[RankedValues], Column]
    value_type: str

    def reduce(self, pairs: DataFrame) -> DataFrame:
        value_counts = materialize(
            pairs.groupBy("key", "value").agg(F.count("*").alias("repeats"))
        )
        with_key_totals = lookup_join(
            value_counts,
            value_counts.groupBy("key").agg(F.sum("repeats").alias("n")),
            ["key"],
        )
        ranked = with_running_sum(
            with_key_totals, "last_place", "repeats", order_by=["value"], within=["key"]
        )
        return ranked.groupBy("key").agg(
            self.rule(RankedValues()).cast(self.value_type).alias("value")
        )


@dataclass(frozen=True)
class PythonReducer:
    """A reducer whose ``rule(key, values)`` folds an unordered iterator of values into one ``value_type``.

    The reduce step streams all values of a key through a single task, so use a combiner if keys can be large.
    """

    rule: Callable[[Any, Iterator[Any]], Any]
    value_type: str

    def reduce(self, pairs: DataFrame) -> DataFrame:
        rule = self.rule

        def reduce_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            for key, group in groupby(rows, itemgetter(0)):
                yield key, rule(key, map(itemgetter(1), group))

        by_key = (
            pairs.select("key", "value").repartition("key").sortWithinPartitions("key")
        )
        return map_partition_rows(
            by_key, reduce_partition, self.pair_schema(pairs.schema)
        )

    def combine(self, pairs: DataFrame) -> DataFrame:
        return map_partition_rows(
            pairs.select("key", "value"), self.fold, self.pair_schema(pairs.schema)
        )

    def fold(self, pairs: Iterator[tuple]) -> Iterator[tuple]:
        """Aggregate unsorted ``pairs`` in chunks, yielding one pair per key for each chunk."""
        while chunk := list(islice(pairs, COMBINE_BATCH_ROWS)):
            original_keys, values_by_key = {}, defaultdict(list)
            for key, value in chunk:
                hashable_key = tuple(key.values()) if isinstance(key, dict) else key
                original_keys[hashable_key] = key
                values_by_key[hashable_key].append(value)
            yield from (
                (key, self.rule(key, iter(values_by_key[hashable_key])))
                for hashable_key, key in original_keys.items()
            )

    def pair_schema(self, input_schema: StructType) -> StructType:
        return StructType(
            [
                input_schema["key"],
                StructField("value", DataType.fromDDL(self.value_type)),
            ]
        ).toNullable()
