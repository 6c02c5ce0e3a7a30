"""Keyed tables: one ``value`` per ``key``, stored as Parquet and partitioned by ``segment``."""

from __future__ import annotations

import threading
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import replace
from itertools import pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from keyloom.errors import OutputExists
from keyloom.files import ArrowFileSystemClient, HadoopFileSystemClient
from keyloom.functions.entries import key_value
from keyloom.functions.segments import segment_for_key, segments_for_keys_arrow
from keyloom.functions.sums import sum_fields
from keyloom.operators.latest import get_latest_per_key
from keyloom.operators.skew import lookup_join
from keyloom.session import read_with_conf
from keyloom.sizing import fits_broadcast, prefilter_by_keys
from keyloom.sources.versions import (
    DEFAULT_SEGMENTS,
    Batch,
    Mark,
    Version,
    VersionLog,
    batch_folder,
)
from keyloom.workspace import scratch_copy

# A write that leaves more batches than this triggers compaction of the newest ones.
MAX_BATCHES = 16
# Up to this many segments, each task writes one file per segment; above it, entries are first shuffled by segment.
MAX_FILES_PER_TASK = 16
# Scans broadcast the keys of the overlay batches (all batches after the first). A write that pushes the in-memory size
# of those keys above this many bytes triggers a full compaction.
OVERLAY_BYTES_SETTING = "spark.keyloom.maxOverlayBytes"
DEFAULT_OVERLAY_BYTES = 256 << 20
# Memory overhead per broadcast key. Key sizes are measured unless the files are this many times smaller than the limit.
BYTES_PER_HELD_KEY, UNMEASURED_MARGIN = 48, 32
READ_BATCH_SETTING = "spark.sql.parquet.columnarReaderBatchSize"

# Batch folders created by this process, mapped to their writer threads. No other folders are ever deleted.
_written_folders: dict[str, threading.Thread] = {}


class KeyedTable:
    """A key-value table stored at ``path``; ``segments`` applies only when a write creates the table.

    Keys are integers, strings or structs of those; values can be of any type. Neither may be null.

    An upsert appends one batch, and scans merge on read without shuffling the older batches. Once the newer keys are
    too large to broadcast, the writer compacts the batches, so the table is shuffled once rather than on every scan.
    Writes are atomic, and any number of jobs may read and write concurrently.
    """

    def __init__(
        self, spark: SparkSession, path: str, segments: int = DEFAULT_SEGMENTS
    ):
        self.spark = spark
        self.initial_segments = segments
        self._files = HadoopFileSystemClient(spark, path)
        self.path = self._files.qualify(path)
        # Use Arrow on local or mounted file systems, where Hadoop forks a process for every file and folder it creates.
        local_fs = (
            ArrowFileSystemClient(self.path) if self.path.startswith("file:") else None
        )
        self._log = (
            VersionLog(local_fs, local_fs.root)
            if local_fs
            else VersionLog(self._files, self.path)
        )

    def exists(self) -> bool:
        return self._log.exists()

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, or the latest version by default."""
        return self._log.latest() if number is None else self._log.read(number)

    def has_applied(self, mark: Mark) -> bool:
        return self.exists() and self.version().has(mark)

    def create(self, key_type: str, value_type: str) -> KeyedTable:
        """Create an empty table if none exists, and check that the table has the given SQL types."""
        empty_df = self.spark.range(0).select(
            key_value(F.lit(None).cast(key_type), F.lit(None).cast(value_type))
        )
        self._log.open_for(empty_df.schema, self.initial_segments)
        return self

    def attach(
        self,
        parquet_path: str,
        key: str,
        value: str,
        schema: str | None = None,
        where: str | None = None,
    ) -> KeyedTable:
        """Create the table from existing Parquet data without copying it, optionally filtered by ``where``.

        ``key``, ``value`` and ``where`` are SQL expressions over the source columns. The data must have unique keys and
        must not change afterwards. It is not partitioned by segment until :meth:`compact` rewrites it into the table.
        """
        source_df = (
            self.spark.read.schema(schema) if schema else self.spark.read
        ).parquet(parquet_path)
        fs = HadoopFileSystemClient(self.spark, parquet_path)
        attached = {
            "key": key,
            "value": value,
            "schema": schema or source_df.schema.toDDL(),
            "where": where,
        }
        batch = Batch(
            fs.qualify(parquet_path), fs.size(parquet_path), attached=attached
        )
        entries = source_df.select(key_value(F.expr(key), F.expr(value)))
        if not self._log.create(entries.schema, self.initial_segments, (batch,)):
            raise OutputExists(f"there already is a keyed table at {self.path}")
        return self

    def scan(
        self,
        segments: Iterable[int] | None = None,
        version: Version | None = None,
        read_batch: int | None = None,
    ) -> DataFrame:
        """Return the ``key``, ``value`` and ``segment`` of every entry, optionally restricted to ``segments``.

        The result is a snapshot as of this call and is unaffected by concurrent writes. ``read_batch`` is the Parquet
        reader batch size: the number of entries a task decodes at a time.
        """
        version = version or self.version()
        return self._merged(
            version,
            version.batches,
            None if segments is None else list(segments),
            read_batch,
        )

    def segment_sizes(self, version: Version) -> Counter[int]:
        """Return the stored size of each segment in bytes, excluding attached data."""
        sizes: Counter[int] = Counter()
        for folder in (
            batch_folder(self.path, batch.name)
            for batch in version.batches
            if not batch.attached
        ):
            for name in self._files.names(folder):
                if name.startswith("segment="):
                    sizes[int(name.removeprefix("segment="))] += self._files.size(
                        f"{folder}/{name}"
                    )
        return sizes

    def scan_around(self, keys: DataFrame, version: Version | None = None) -> DataFrame:
        """Return a superset of the entries whose ``key`` is in ``keys``, pruning segments if ``keys`` is small."""
        version = version or self.version()
        if version.segments == 1 or not fits_broadcast(keys.select("key")):
            return self.scan(version=version)
        key_type = version.schema["key"].dataType
        segments = keys.select(
            segment_for_key(
                F.col("key").try_cast(key_type), key_type, version.segments
            ).alias("number")
        )
        return self.scan(
            [row.number for row in segments.dropna().distinct().collect()], version
        )

    def size(self) -> int:
        return self.scan().count()

    def is_empty(self) -> bool:
        return self.scan().isEmpty()

    def get(self, key: Any) -> Any:
        """Return the value for ``key`` (a tuple for struct keys), or ``None``. Only the key's segment is read."""
        if key is None:
            return None
        version = self.version()
        key_type = version.schema["key"].dataType
        segments = segments_for_keys_arrow(
            pa.array([key], to_arrow_type(key_type)), version.segments
        ).tolist()
        key_literal = (
            F.struct(*map(F.lit, key)) if isinstance(key, tuple) else F.lit(key)
        ).cast(key_type)
        matches = (
            self.scan(segments, version)
            .where(F.col("key") == key_literal)
            .select("value")
            .collect()
        )
        return matches[0].value if matches else None

    def get_all(self, requests: DataFrame) -> DataFrame:
        """Left join the distinct ``requests`` to the table on ``key``; ``value`` is null for missing keys."""
        stored_df = self.scan_around(requests).drop("segment")
        return lookup_join(
            requests.distinct(), stored_df, ["key"], "left", skewed_like=requests
        )

    def put(self, key: Any, value: Any) -> None:
        """Upsert a single entry into an existing table."""
        entry_df = self.spark.createDataFrame([(key, value)], self.version().schema)
        self.upsert(entry_df.coalesce(1), distinct=True)

    def upsert(
        self,
        entries: DataFrame,
        *,
        order_by: Sequence[str] = (),
        distinct: bool = False,
        mark: Mark | None = None,
    ) -> bool:
        """Insert or replace ``entries``, leaving other keys unchanged. Return False if ``mark`` was already applied.

        Duplicate keys resolve to the entry with the greatest ``order_by`` columns, then the greatest value, so the
        result never depends on row order. Set ``distinct`` if the keys are known to be unique, to avoid a shuffle.
        """
        if not distinct:
            entries = get_latest_per_key(
                entries.select("key", *order_by, "value"), ["key"], order_by
            )
        entries = entries.select("key", "value")
        while True:
            snapshot = self._log.open_for(entries.schema, self.initial_segments)
            if snapshot.has(mark):
                return False
            if self._append(entries, snapshot, [mark], read_table=False):
                return True

    def add(self, increments: DataFrame, *marks: Mark) -> bool:
        """Increment the stored values (bigints or structs of them). Return False if any mark was already applied.

        Missing keys start at 0. Only entries whose keys appear in ``increments`` are rewritten.
        """
        with scratch_copy(increments.select("key", "value")) as deltas_df:
            total = sum_fields(
                F.col("value"), deltas_df.schema["value"].dataType
            ).alias("value")
            while True:
                snapshot = self._log.open_for(deltas_df.schema, self.initial_segments)
                if any(map(snapshot.has, marks)):
                    return False
                stored_df = (
                    self.scan_around(deltas_df, snapshot)
                    .drop("segment")
                    .join(deltas_df, "key", "left_semi")
                )
                totals_df = stored_df.unionByName(deltas_df).groupBy("key").agg(total)
                if self._append(totals_df, snapshot, marks, read_table=True):
                    return True

    def replace_all(self, entries: DataFrame, mark: Mark | None = None) -> None:
        """Atomically overwrite the table with ``entries``, whose keys must be unique."""
        entries = entries.select("key", "value")
        snapshot = self._log.open_for(entries.schema, self.initial_segments)
        batch = self._write(entries, snapshot.segments)
        self._log.commit(lambda _: snapshot.cleared().appended(batch, mark))

    def clear(self) -> None:
        """Truncate the table, keeping its schema and segment count. In-progress scans are unaffected."""
        self._log.commit(Version.cleared)

    def compact(self) -> None:
        """Rewrite the table as one sorted batch, so scans need no merge and lookups skip most of each file."""
        self.resegment(self.version().segments)

    def resegment(self, segments: int) -> None:
        """Repartition the table into ``segments`` segments. The old layout stays in use until the rewrite commits."""
        if segments < 1:
            raise ValueError("a table needs at least one segment")
        while not self._fold(self.version(), 0, segments):
            continue

    def keep_scans_cheap(self, version: Version | None = None) -> None:
        """Compact if scans would have to shuffle the table or open too many batches. Runs after every upsert."""
        version = version or self.version()
        if not self._keys_fit(version, version.batches[1:]):
            self._fold(version, 0, version.segments)
        elif len(version.batches) > MAX_BATCHES:
            self._fold(
                version, _find_compaction_start(version.batches), version.segments
            )

    def purge(self) -> list[str]:
        """Delete the data of replaced and cleared entries. Scans of earlier versions fail afterwards.

        Current entries that share files with replaced ones are compacted first, so a purge can safely be interrupted
        and rerun. Only folders written by this process are deleted; obsolete folders left by other runs are returned
        for their owner to delete. Attached data is never modified.
        """
        batches = self.version().batches
        if len(batches) > 1 or not all(batch.distinct for batch in batches):
            self.compact()
        # Check writers before reading the version: another live thread may be about to commit the folder it wrote.
        this_thread = threading.current_thread()
        folder_writers = dict(_written_folders)
        finished = {
            folder
            for folder, writer in folder_writers.items()
            if writer is this_thread or not writer.is_alive()
        }
        version = self.version()
        retired = set(self.retired_folders(version.number))
        unreferenced = (retired | finished) - {
            batch_folder(self.path, batch.name) for batch in version.batches
        }
        for folder in folder_writers:
            if folder in unreferenced and folder.startswith(
                batch_folder(self.path, "")
            ):
                self._files.remove(folder)
                _written_folders.pop(folder, None)
        return sorted(filter(self._files.exists, retired))

    def stored_records(self) -> int:
        """Count the physical records in the table's data folder, including obsolete ones."""
        folder = f"{self.path}/data"
        reader = self.spark.read.schema(self.version().schema)
        return (
            reader.parquet(folder, recursiveFileLookup=True).count()
            if self._files.exists(folder)
            else 0
        )

    def retired_folders(self, min_retained_version: int) -> list[str]:
        """Return the data folders referenced only by versions before ``min_retained_version``."""
        old_batches = (
            batch
            for number in range(min_retained_version)
            for batch in self.version(number).batches
        )
        old_names = {batch.name for batch in old_batches if not batch.attached}
        retained_names = {
            batch.name for batch in self.version(min_retained_version).batches
        }
        return sorted(
            batch_folder(self.path, name) for name in old_names - retained_names
        )

    def _merged(
        self,
        version: Version,
        batches: Sequence[Batch],
        segments: list[int] | None = None,
        read_batch: int | None = None,
    ) -> DataFrame:
        """Merge ``batches`` into one row per key, dropping each layer's entries that a later batch replaces."""

        def read_segments(subset: Sequence[Batch]) -> DataFrame:
            df = self._read(version, subset, read_batch)
            return df if segments is None else df.where(F.col("segment").isin(segments))

        def read_deduplicated(subset: Sequence[Batch]) -> DataFrame:
            df = read_segments(subset)
            if len(subset) > 1 or not all(batch.distinct for batch in subset):
                df = df.groupBy("key", "segment").agg(
                    F.max_by("value", _write_order(subset)).alias("value")
                )
            return df.select("key", "value", "segment")

        layer_starts = _find_layer_starts(batches)
        merged = newest_layer = read_deduplicated(batches[layer_starts[-1] :])
        for start, end in pairwise(layer_starts):
            layer, newer = read_deduplicated(batches[start:end]), batches[end:]
            if len(newer) == 1:
                updates = newest_layer
            else:
                updates = (
                    read_segments(newer)
                    if all(batch.distinct for batch in newer)
                    else read_deduplicated(newer)
                )
            replaced = updates.selectExpr("key", "true AS replaced")
            can_broadcast = self._keys_fit(version, newer)
            replaced = (
                F.broadcast(replaced)
                if can_broadcast
                else prefilter_by_keys(replaced, layer, ["key"])
            )
            # Equivalent to an anti join, but Spark does not prune nested struct fields through an anti join.
            merged = merged.unionByName(
                layer.join(replaced, "key", "left")
                .where("replaced IS NULL")
                .drop("replaced")
            )
        return merged

    def _keys_fit(self, version: Version, batches: Sequence[Batch]) -> bool:
        """Return whether the keys of ``batches`` can be broadcast. Reads only batches with no recorded key size."""
        limit = int(
            self.spark.conf.get(OVERLAY_BYTES_SETTING, str(DEFAULT_OVERLAY_BYTES))
        )
        if sum(batch.size for batch in batches) * UNMEASURED_MARGIN <= limit:
            return True
        key_bytes = sum(batch.key_bytes or 0 for batch in batches)
        if unmeasured := [batch for batch in batches if batch.key_bytes is None]:
            key_bytes += (
                self._read(version, unmeasured).agg(_broadcast_key_bytes()).first()[0]
                or 0
            )
        return key_bytes <= limit

    def _read(
        self, version: Version, batches: Sequence[Batch], read_batch: int | None = None
    ) -> DataFrame:
        schema = version.schema.add("segment", "integer")
        if not batches:
            return (
                self.spark.range(0)
                .limit(0)
                .select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
            )
        conf = {READ_BATCH_SETTING: read_batch} if read_batch else {}
        if attached := batches[0].attached:
            df = read_with_conf(
                self.spark,
                conf,
                lambda r: r.schema(attached["schema"]).parquet(batches[0].name),
            )
            df = df.where(attached["where"]) if attached.get("where") else df
            key = F.expr(attached["key"])
            segment = segment_for_key(key, schema["key"].dataType, version.segments)
            return df.select(
                *key_value(key, F.expr(attached["value"])), segment.alias("segment")
            )
        folders = [batch_folder(self.path, batch.name) for batch in batches]
        base_path = f"{self.path}/data"
        schema.add("batch", "string")
        return read_with_conf(
            self.spark,
            conf,
            lambda r: r.schema(schema).option("basePath", base_path).parquet(*folders),
        )

    def _write(
        self, entries: DataFrame, segments: int, sort_keys: bool = False
    ) -> Batch:
        df = prepare_for_write(entries, segments)
        if sort_keys:
            df = df.sortWithinPartitions("segment", "key")
        name = uuid.uuid4().hex
        folder = batch_folder(self.path, name)
        _written_folders[folder] = threading.current_thread()
        # No _SUCCESS file is needed: committing the batch to the version log marks it as complete.
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.partitionBy("segment").parquet(folder)
        return Batch(name, self._files.size(folder))

    def _write_overlay(
        self, entries: DataFrame, segments: int, sort_keys: bool = False
    ) -> Batch:
        """Write an overlay batch, measuring the size of its keys in the same pass to avoid reading them back."""
        observation = Observation()
        batch = self._write(
            entries.observe(observation, _broadcast_key_bytes().alias("bytes")),
            segments,
            sort_keys,
        )
        # Spark may prune an empty node from the plan, which also drops its observed metrics.
        return (
            replace(batch, key_bytes=observation.get["bytes"]) if batch.size else batch
        )

    def _append(
        self,
        entries: DataFrame,
        snapshot: Version,
        marks: Sequence[Mark | None],
        read_table: bool,
    ) -> bool:
        """Write and commit one batch. Return False if a conflicting commit since ``snapshot`` requires a retry."""
        write_batch = self._write_overlay if snapshot.batches else self._write
        batch = write_batch(entries, snapshot.segments)

        def build_next_version(current: Version) -> Version | None:
            has_conflict = current.segments != snapshot.segments or (
                read_table and current.batches != snapshot.batches
            )
            return (
                None
                if has_conflict or any(map(current.has, marks))
                else current.appended(batch, *marks)
            )

        version = self._log.commit(build_next_version)
        if version:
            self.keep_scans_cheap(version)
        return version is not None

    def _fold(self, snapshot: Version, start: int, segments: int) -> bool:
        """Compact ``snapshot.batches[start:]`` into one batch. Return False if another writer replaced them first.

        Batches committed during compaction stay on top of the result. If their segment count differs, they are
        rewritten too. Each pass is shorter than the last, so concurrent appends never force a full restart.
        """
        done, pending = snapshot.batches[:start], snapshot.batches[start:]

        def build_next_version(current: Version) -> Version | None:
            new_batches = current.batches_since(snapshot, start)
            if new_batches is None or (new_batches and current.segments != segments):
                return None
            return replace(current, segments=segments, batches=(*done, *new_batches))

        while pending is not None:
            write_batch = self._write_overlay if done else self._write
            done += (
                write_batch(self._merged(snapshot, pending), segments, sort_keys=True),
            )
            if self._log.commit(build_next_version):
                return True
            current = self.version()
            snapshot, pending = current, current.batches_since(snapshot, start)
        return False


def prepare_for_write(entries: DataFrame, segments: int) -> DataFrame:
    """Add the ``segment`` column, reject null keys and values, and partition to limit the number of output files."""
    is_valid = F.col("key").isNotNull() & F.col("value").isNotNull()
    key = F.when(is_valid, F.col("key")).otherwise(
        F.raise_error("a keyed table takes no null key or value")
    )
    segment = segment_for_key(F.col("key"), entries.schema["key"].dataType, segments)
    df = entries.select(*key_value(key, "value"), segment.alias("segment"))
    # Unlike a repartition, a rebalance splits a skewed segment across several tasks.
    return df.hint("rebalance", "segment") if segments > MAX_FILES_PER_TASK else df


def _broadcast_key_bytes() -> Column:
    """Return an aggregate that estimates the memory needed to broadcast all keys, in bytes."""
    return F.sum(F.octet_length(F.col("key").cast("string")) + BYTES_PER_HELD_KEY)


def _find_layer_starts(batches: Sequence[Batch]) -> list[int]:
    """Return the start index of each layer of ``batches``. Multi-batch layers need a shuffle to deduplicate by key.

    The first batch gets its own layer, as does any later batch that is larger than all other later batches combined.
    """
    overlay_bytes = sum(batch.size for batch in batches[1:])
    large_indices = [
        i for i, batch in enumerate(batches) if i == 0 or 2 * batch.size > overlay_bytes
    ]
    return sorted(
        {0, *large_indices, *(i + 1 for i in large_indices if i + 1 < len(batches))}
    )


def _write_order(batches: Sequence[Batch]) -> Column:
    """Return a sort key that orders rows by batch, then by file and row index if a batch may have duplicate keys."""
    batch_position = F.array_position(
        F.lit([batch.name for batch in batches]), F.col("batch")
    )
    if all(batch.distinct for batch in batches):
        return batch_position
    return F.struct(batch_position, "_metadata.file_name", "_metadata.row_index")


def _find_compaction_start(batches: Sequence[Batch]) -> int:
    """Find the oldest batch no larger than all newer ones combined, limiting write amplification to O(log n)."""
    sizes = [batch.size for batch in batches]
    return next(
        (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
        len(sizes) - 2,
    )
