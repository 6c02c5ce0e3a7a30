"""Overflow-checked sums that are exact or raise an error, regardless of row order and the session's ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

WIDE_DECIMAL_TYPE = "decimal(38,0)"


def exact_sum(amount: Column) -> Column:
    """Sum ``amount`` as a bigint, treating nulls as 0. Partial sums may exceed 64 bits, but the final sum must fit."""
    total = F.zeroifnull(F.sum(amount.cast(WIDE_DECIMAL_TYPE))).try_cast("bigint")
    return F.coalesce(total, F.raise_error("the sum does not fit in 64 bits"))


def sum_fields(value: Column, value_type: DataType) -> Column:
    """Apply :func:`exact_sum` to a numeric column, or recursively to every field of a struct."""
    if isinstance(value_type, StructType):
        return F.struct(
            *(
                sum_fields(value[field.name], field.dataType).alias(field.name)
                for field in value_type
            )
        )
    return exact_sum(value).cast(value_type)
