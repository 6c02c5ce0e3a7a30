"""Strict JSON record parsing and lossless single-line serialisation for values of any type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType, MapType, StructType

NESTED_TYPES = (StructType, ArrayType, MapType)
LOSSLESS_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
    "mode": "FAILFAST",
}


def with_json_object(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Parse ``text`` into the variant column ``name``, which is null unless the entire text is one valid JSON object."""
    # Spark's parser ignores trailing content after the first value. Parsing ``[text, sentinel]`` forces it to consume
    # the whole text. The sentinel is the hash of the text, so the text cannot spoof it.
    sentinel = F.xxhash64(text)
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    is_object = (F.try_variant_get(name, "$[1]", "bigint") == sentinel) & text.rlike(
        r"\A[ \t\n\r]*\{"
    )
    return df.withColumn(name, parsed_array).withColumn(
        name, F.when(is_object, F.variant_get(name, "$[0]", "variant"))
    )


def string_member(record: Column, name: str) -> Column:
    """Return the top-level field ``name`` of a parsed object if it is a JSON string, otherwise null."""
    return _get_typed_field(record, name, "STRING")


def integer_member(record: Column, name: str) -> Column:
    """Return the top-level field ``name`` if it is a 64-bit integer with no fraction or exponent, otherwise null."""
    return _get_typed_field(record, name, "BIGINT")


def format_as_text(value: Column, value_type: DataType) -> Column:
    """Format a value as human-readable text: scalars are cast to string and nested types are rendered as JSON."""
    return (
        F.to_json(value)
        if isinstance(value_type, NESTED_TYPES)
        else value.cast("string")
    )


def encode(value: Column, value_type: DataType) -> Column:
    """Serialise a non-null ``value`` as JSON with no raw tabs or line breaks. Round-trips through :func:`decode`."""
    if isinstance(value_type, IntegralType):
        return value.cast("string")
    if isinstance(value_type, NESTED_TYPES):
        return F.to_json(value, LOSSLESS_OPTIONS)
    # to_json rejects scalars, so wrap in an array. No JSON scalar starts or ends with a bracket, so trimming is safe.
    return F.btrim(F.to_json(F.array(value), LOSSLESS_OPTIONS), F.lit("[]"))


def decode(text: Column, value_type: DataType) -> Column:
    """Deserialise ``text`` written by :func:`encode`. Malformed input yields null or fails the job."""
    if isinstance(value_type, IntegralType):
        return text.try_cast(value_type)
    if isinstance(value_type, NESTED_TYPES):
        return F.from_json(text, value_type, LOSSLESS_OPTIONS)
    return F.get(
        decode(F.concat(F.lit("["), text, F.lit("]")), ArrayType(value_type)), 0
    )


def _get_typed_field(record: Column, name: str, sql_type: str) -> Column:
    field = F.variant_get(record, f'$["{name}"]', "variant")
    return F.when(F.schema_of_variant(field) == sql_type, field.cast(sql_type))
