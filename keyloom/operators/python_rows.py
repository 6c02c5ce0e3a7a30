"""Apply Python functions to the rows of each partition, using Arrow batches for data transfer."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

OUTPUT_BATCH_ROWS = 10_000


def map_partition_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    """Stream each partition through ``func`` as tuples, without loading it all into memory. Structs become dicts."""
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*map(_to_python_list, batch.columns))
        )
        results = iter(func(rows))
        while chunk := list(islice(results, OUTPUT_BATCH_ROWS)):
            columns = zip(zip(*chunk, strict=True), arrow_schema.types, strict=True)
            yield pa.record_batch(
                [pa.array(values, arrow_type) for values, arrow_type in columns],
                schema=arrow_schema,
            )

    return df.mapInArrow(map_batches, schema)


def _to_python_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list, using NumPy where it matches ``to_pylist`` and is much faster."""
    if column.null_count:
        return column.to_pylist()
    if pa.types.is_integer(column.type) or pa.types.is_string(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_list(column.type):
        items = iter(_to_python_list(column.flatten()))
        return [
            list(islice(items, length))
            for length in _to_python_list(column.value_lengths())
        ]
    return column.to_pylist()
