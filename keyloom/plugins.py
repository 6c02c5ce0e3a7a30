"""Named filters and converters, applied when reading from or writing to a keyed table."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.errors import KeyloomError
from keyloom.functions.entries import NULL_METADATA_SQL
from keyloom.functions.hosts import (
    is_government_arrow,
    extract_host,
    extract_hosts_arrow,
    is_government,
)
from keyloom.functions.text import PAGE_DELIMITER, page_line
from keyloom.registry import Registry


@dataclass(frozen=True)
class Rule:
    """A predicate or transform used by a filter or converter.

    ``on_columns`` builds a Spark expression, which the optimizer can push down into the scan. It works for every job,
    with any splitter and batch size. The Arrow implementation ``on_arrays`` is required only for rules referenced in
    an option of the ``keyloom`` format, which runs in Python workers.
    """

    on_columns: Callable[..., Column]
    on_arrays: Callable[..., pa.Array] | None = None

    def compute(self, *arrays: pa.Array) -> pa.Array:
        if self.on_arrays is None:
            raise KeyloomError(
                "the keyloom format can only apply rules that have an on_arrays form"
            )
        return self.on_arrays(*arrays)


@dataclass(frozen=True)
class EntryFilter:
    """Filters and optionally transforms entries at the source, based on their key and value.

    ``keep`` is the filter predicate. ``replace`` then computes the new value; a null result drops the entry. A rule
    with a third required parameter also receives the entry's metadata, which is null if the table stores none.
    """

    keep: Rule | None = None
    replace: Rule | None = None

    def apply(self, entries: DataFrame) -> DataFrame:
        def build_expr(rule: Rule) -> Column:
            required = [
                p
                for p in inspect.signature(rule.on_columns).parameters.values()
                if p.default is p.empty
            ]
            if len(required) < 3:
                return rule.on_columns(F.col("key"), F.col("value"))
            metadata = F.expr(
                "metadata" if "metadata" in entries.columns else NULL_METADATA_SQL
            )
            return rule.on_columns(F.col("key"), F.col("value"), metadata)

        if self.keep:
            entries = entries.filter(build_expr(self.keep))
        if self.replace:
            entries = entries.withColumn("value", build_expr(self.replace)).filter(
                "value IS NOT NULL"
            )
        return entries

    def apply_to_batch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        if self.keep:
            batch = batch.filter(self.keep.compute(batch["key"], batch["value"]))
        if self.replace:
            values = self.replace.compute(batch["key"], batch["value"])
            batch = pa.record_batch({"key": batch["key"], "value": values}).filter(
                values.is_valid()
            )
        return batch


@dataclass(frozen=True)
class Converter:
    """Converts keys and values independently. Each rule receives only its own column."""

    key: Rule | None = None
    value: Rule | None = None

    def apply(self, entries: DataFrame) -> DataFrame:
        converted_cols = {
            name: rule.on_columns(F.col(name))
            for name, rule in self._rules().items()
            if rule
        }
        return entries.withColumns(converted_cols) if converted_cols else entries

    def apply_to_batch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        rules = self._rules().items()
        return pa.record_batch(
            {
                name: rule.compute(batch[name]) if rule else batch[name]
                for name, rule in rules
            }
        )

    def _rules(self) -> dict[str, Rule | None]:
        return {"key": self.key, "value": self.value}


FILTERS: Registry[EntryFilter] = Registry("filter")
CONVERTERS: Registry[Converter] = Registry("converter")


def get_filter(name: str | None) -> EntryFilter:
    """Return the filter registered as ``name``, or a no-op filter if ``name`` is None."""
    return EntryFilter() if name is None else FILTERS.get(name)


def get_converter(name: str | None) -> Converter:
    """Return the converter registered as ``name``, or a no-op converter if ``name`` is None."""
    return Converter() if name is None else CONVERTERS.get(name)


_TO_BIGINT = Rule(
    lambda column: column.cast("bigint"), lambda array: array.cast(pa.int64())
)
_TO_STRING = Rule(
    lambda column: column.cast("string"), lambda array: array.cast(pa.string())
)
_IS_GOVERNMENT = Rule(
    lambda _, page: is_government(page["address"]),
    lambda _, pages: is_government_arrow(pc.struct_field(pages, "address")),
)
_PAGE_HOST = Rule(
    lambda _, page: extract_host(page["address"]),
    lambda _, pages: extract_hosts_arrow(pc.struct_field(pages, "address")),
)
_PAGE_TO_LINE = Rule(
    page_line,
    lambda pages: pc.binary_join_element_wise(
        pc.struct_field(pages, "address"),
        pc.struct_field(pages, "category"),
        PAGE_DELIMITER,
    ),
)
_HOST_AND_CATEGORY = Rule(
    lambda page: F.struct(
        extract_host(page["address"]).alias("host"), page["category"].alias("category")
    ),
    lambda pages: pc.make_struct(
        extract_hosts_arrow(pc.struct_field(pages, "address")),
        pc.struct_field(pages, "category"),
        field_names=["host", "category"],
    ),
)
_COUNT_TO_RECORD = Rule(
    lambda count: F.struct(count.cast("bigint").alias("count")),
    lambda counts: pc.make_struct(counts.cast(pa.int64()), field_names=["count"]),
)
_RECORD_TO_COUNT = Rule(
    lambda record: record["count"], lambda records: pc.struct_field(records, "count")
)

FILTERS.register("government_pages", EntryFilter(keep=_IS_GOVERNMENT))
FILTERS.register(
    "government_hosts", EntryFilter(keep=_IS_GOVERNMENT, replace=_PAGE_HOST)
)

CONVERTERS.register("text_line", Converter(key=_TO_BIGINT, value=_TO_STRING))
CONVERTERS.register("page_to_line", Converter(key=_TO_BIGINT, value=_PAGE_TO_LINE))
CONVERTERS.register("page_to_host", Converter(value=_HOST_AND_CATEGORY))
CONVERTERS.register("plain_count", Converter(value=_TO_BIGINT))
CONVERTERS.register("count_to_record", Converter(value=_COUNT_TO_RECORD))
CONVERTERS.register("record_to_count", Converter(value=_RECORD_TO_COUNT))
