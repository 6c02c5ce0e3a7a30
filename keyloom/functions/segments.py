"""Hash partitioning of keys: an integer key, or the CRC-32 of any other key's text, modulo the number of segments."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, LongType, StringType, StructType

from keyloom.errors import SchemaMismatch

FIELD_SEPARATOR = "\x1f"


def validate_key_type(key_type: DataType) -> None:
    field_types = (
        [field.dataType for field in key_type]
        if isinstance(key_type, StructType)
        else [key_type]
    )
    if not all(
        isinstance(field_type, IntegralType) or field_type == StringType()
        for field_type in field_types
    ):
        raise SchemaMismatch(
            f"keys are integers, strings or structs of those, not {key_type.simpleString()}"
        )


def segment_for_key(key: Column, key_type: DataType, num_segments: int) -> Column:
    """Return the segment id for ``key``, from 0 to ``num_segments`` - 1."""
    if isinstance(key_type, StructType):
        key_fields = [
            F.coalesce(key[name].cast("string"), F.lit("")) for name in key_type.names
        ]
        key = F.concat_ws(FIELD_SEPARATOR, *key_fields)
    key_hash = (
        key if isinstance(key_type, IntegralType) else F.crc32(key.cast("binary"))
    )
    return F.pmod(key_hash, F.lit(num_segments)).cast("int")


def segment_for_integer_key(key: Column, num_segments: int) -> Column:
    return segment_for_key(key, LongType(), num_segments)


def segments_for_keys_arrow(keys: pa.Array, num_segments: int) -> np.ndarray:
    """Arrow equivalent of :func:`segment_for_key`, for use in Python workers."""
    if pa.types.is_integer(keys.type):
        return keys.to_numpy().astype(np.int64) % num_segments
    if pa.types.is_struct(keys.type):
        key_fields = [field.cast(pa.string()).fill_null("") for field in keys.flatten()]
        keys = pc.binary_join_element_wise(*key_fields, FIELD_SEPARATOR)
    return (
        np.fromiter(map(zlib.crc32, keys.cast(pa.large_binary()).to_pylist()), np.int64)
        % num_segments
    )
