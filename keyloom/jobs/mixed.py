"""Jobs for tables of mixed record types, where each value is a struct of ``value_type`` and a JSON ``payload``."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.errors import BadInput
from keyloom.functions.entries import key_value
from keyloom.functions.json_text import integer_member, string_member, with_json_object
from keyloom.plans.tally import Tally
from keyloom.sources.endpoints import Source
from keyloom.sources.table import KeyedTable
from keyloom.workspace import new_folder_path, scratch_copy, write_if_absent

REJECTED_TYPE = "rejected"
# The JSON field that holds the label for each record type.
LABEL_FIELD_BY_TYPE = {"webpage": "category", "simple": "value"}
# Schema of each record type: output field -> (JSON field, extractor function).
RECORD_FIELDS = {
    "webpage": {
        "address": ("address", string_member),
        "category": ("category", string_member),
        "access_count": ("accessCount", integer_member),
    },
    "simple": {"value": ("value", string_member)},
    "stats": {"count": ("count", integer_member)},
}
# Maximum number of disallowed types listed in the error message.
MAX_TYPES_IN_MESSAGE = 20


class TypesNotAllowed(BadInput):
    """Raised when the input has record types outside the allowlist. ``census`` is the full :func:`count_record_types` result."""

    def __init__(self, type_counts: DataFrame, folder: str):
        disallowed = type_counts.filter("NOT allowed")
        most_common = disallowed.orderBy(F.desc("entry_count"), "value_type").take(
            MAX_TYPES_IN_MESSAGE
        )
        summary = ", ".join(
            f"{row.value_type!r} ({row.entry_count})" for row in most_common
        )
        super().__init__(
            f"{disallowed.count()} record types are not allowed, all of them listed in {folder};"
            f" the {len(most_common)} commonest: {summary}"
        )
        self.census = type_counts


def with_label(entries: DataFrame) -> DataFrame:
    """Add a ``label`` column, which is null for unlabelled types, malformed payloads and non-string label fields."""
    label_exprs = [
        F.when(
            F.col("value.value_type") == type_name,
            string_member(F.col("record"), json_field),
        )
        for type_name, json_field in LABEL_FIELD_BY_TYPE.items()
    ]
    return (
        _parse_payloads(entries)
        .withColumn("label", F.coalesce(*label_exprs))
        .drop("record")
    )


LABEL_COUNT = Tally("label count", with_label, "no label")


def count_record_types(entries: DataFrame, allowed_types: Collection[str]) -> DataFrame:
    """Return ``entry_count`` and an ``allowed`` flag per ``value_type``, including null. Does not read payloads."""
    counts = entries.groupBy("value.value_type").agg(F.count("*").alias("entry_count"))
    return counts.withColumn(
        "allowed",
        F.coalesce(F.col("value_type").isin(list(allowed_types)), F.lit(False)),
    )


@dataclass(frozen=True)
class TypeAllowlistSource:
    """A source that validates record types against ``allowed`` on read, so a job with invalid input writes nothing.

    An empty allowlist rejects every type. The validation and the job read the same version of the input.
    """

    source: Source
    allowed: Collection[str]

    def read(self) -> DataFrame:
        entries = self.source.read()
        folder = new_folder_path(entries.sparkSession, "type-census")
        type_counts = write_if_absent(count_record_types(entries, self.allowed), folder)
        if not type_counts.filter("NOT allowed").isEmpty():
            raise TypesNotAllowed(type_counts, folder)
        return entries


def split_by_type(
    entries: DataFrame, targets: Mapping[str, KeyedTable], quarantine: KeyedTable
) -> None:
    """Upsert each record into its type's table as a typed struct, and unroutable records unchanged into quarantine.

    Payloads are parsed once; each table then reads only its own column of the parsed copy.
    """
    is_routable = F.col("record").isNotNull() & F.col("value.value_type").isin(
        list(targets)
    )
    target_type = F.when(is_routable, F.col("value.value_type")).otherwise(
        REJECTED_TYPE
    )
    values_by_type = {
        name: _to_typed_struct(F.col("record"), name) for name in targets
    } | {REJECTED_TYPE: F.col("value")}
    columns = [
        F.when(target_type == name, value).alias(name)
        for name, value in values_by_type.items()
    ]
    with scratch_copy(_parse_payloads(entries).select("key", *columns)) as routed:
        for name, table in {**targets, REJECTED_TYPE: quarantine}.items():
            table.upsert(
                routed.select(key_value("key", name)).filter("value IS NOT NULL"),
                distinct=True,
            )


def _parse_payloads(entries: DataFrame) -> DataFrame:
    return with_json_object(entries, "record", F.col("value.payload"))


def _to_typed_struct(record: Column, type_name: str) -> Column:
    return F.struct(
        *(
            extract(record, json_field).alias(field)
            for field, (json_field, extract) in RECORD_FIELDS[type_name].items()
        )
    )
