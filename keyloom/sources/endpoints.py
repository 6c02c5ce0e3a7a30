"""Job sources and sinks. All use entries (DataFrames of ``key`` and ``value``), so any source works with any sink."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.errors import KeyloomError
from keyloom.functions.entries import (
    format_entry_line,
    key_value,
    pack_metadata,
    unpack_metadata,
)
from keyloom.functions.text import has_line_break
from keyloom.operators.latest import get_latest_per_key
from keyloom.operators.splitters import SPLITTERS, plan_table_splits
from keyloom.plugins import get_converter, get_filter
from keyloom.sources import text
from keyloom.sources.connector import FORMAT_NAME, register_format
from keyloom.sources.table import KeyedTable, prepare_for_write
from keyloom.sources.versions import Version


class Source(Protocol):
    def read(self) -> DataFrame:
        """Return each entry exactly once. Fail fast if the input is missing."""


class Sink(Protocol):
    def check(self) -> None:
        """Validate the sink before the job runs, raising if the write cannot succeed."""

    def accepts(self, content: Column) -> Column:
        """Return a boolean column indicating whether the non-null key or entry text can be written to this sink."""

    def write(self, entries: DataFrame, distinct: bool = False) -> None:
        """Write the entries. Set ``distinct`` only if the keys are guaranteed to be unique."""


@dataclass(frozen=True)
class FrameSource:
    """Source that wraps an existing DataFrame of entries."""

    entries: DataFrame

    def read(self) -> DataFrame:
        return self.entries


@dataclass(frozen=True)
class TextSource:
    """Source that reads lines from a file or folder, with the source file as the key and the line as the value.

    If ``positions`` is set, a third column, ``position``, gives the line order.
    """

    spark: SparkSession
    path: str
    positions: bool = False

    def read(self) -> DataFrame:
        if self.positions:
            return text.read_positioned_lines(self.spark, self.path).toDF(
                "key", "value", "position"
            )
        return text.read_lines(self.spark, self.path).select(key_value("file", "line"))


@dataclass(frozen=True)
class TableSource:
    """Source that reads a keyed table or selected ``segments``, applying the named filter and then the converter.

    Uses Spark's native Parquet scan with ``read_batch`` entries per batch. Each split from ``splitter`` is a separate
    scan with its own tasks. Attached data is not partitioned by segment, so a single scan covers all of its splits.
    Any ``metadata`` stored with the entries is also returned.
    """

    table: KeyedTable
    filter: str | None = None
    converter: str | None = None
    segments: Sequence[int] | None = None
    splitter: str | None = None
    read_batch: int | None = None

    def read(self) -> DataFrame:
        entry_filter = get_filter(self.filter)
        converter = get_converter(self.converter)
        if self.read_batch is not None and self.read_batch < 1:
            raise KeyloomError("read_batch must be at least 1")
        version = self.table.version()
        scans = (
            self.table.scan(split, version, self.read_batch)
            for split in self._splits(version)
        )
        return converter.apply(
            entry_filter.apply(unpack_metadata(reduce(DataFrame.union, scans)))
        )

    def _splits(self, version: Version) -> Sequence[Sequence[int] | None]:
        if self.splitter is None:
            return [self.segments]
        splitter = SPLITTERS.get(self.splitter)
        all_segments = range(version.segments)
        sizes = self.table.segment_sizes(version) if splitter.needs_sizes else {}
        selected = (
            all_segments
            if self.segments is None
            else [s for s in self.segments if s in all_segments]
        )
        splits = plan_table_splits(
            splitter,
            self.table.path,
            {segment: sizes.get(segment, 0) for segment in selected},
        )
        return (
            [self.segments]
            if not splits or any(batch.attached for batch in version.batches)
            else splits
        )


@dataclass(frozen=True)
class TextSink:
    """Sink that writes unescaped ``key<TAB>value`` lines to a new folder, with each file sorted by key.

    ``files=1`` produces one globally sorted file from a single task; use it for aggregated results.
    """

    spark: SparkSession
    folder: str
    files: int | None = None

    def check(self) -> None:
        text.require_new_folder(self.spark, self.folder)

    def accepts(self, content: Column) -> Column:
        return ~has_line_break(content)

    def write(self, entries: DataFrame, distinct: bool = False) -> None:
        text.write_sorted_parts(
            entries, format_entry_line(entries), self.folder, "key", self.files
        )


@dataclass(frozen=True)
class TableSink:
    """Sink that applies the named converter and upserts into a keyed table, creating the table if needed.

    Uses Spark's native Parquet writer, or the ``keyloom`` format if ``write_batch`` is set. A ``metadata`` column, if
    present, is stored with the entries.
    """

    table: KeyedTable
    converter: str | None = None
    write_batch: int | None = None

    def check(self) -> None:
        get_converter(self.converter)

    def accepts(self, content: Column) -> Column:
        return F.lit(True)

    def write(self, entries: DataFrame, distinct: bool = False) -> None:
        converter = get_converter(self.converter)
        entries = pack_metadata(converter.apply(entries))
        # Key conversion can introduce duplicates, so deduplicate even if the input keys were unique.
        if converter.key or not distinct:
            entries = get_latest_per_key(entries, ["key"], order_by=[])
        if self.write_batch is None:
            self.table.upsert(entries, distinct=True)
            return
        register_format(self.table.spark)
        num_segments = (
            self.table.version().segments
            if self.table.exists()
            else self.table.initial_segments
        )
        writer = (
            prepare_for_write(entries, num_segments)
            .write.format(FORMAT_NAME)
            .mode("append")
        )
        writer.options(
            write_batch=self.write_batch, distinct=True, num_segments=num_segments
        ).save(self.table.path)
        self.table.keep_scans_cheap()
