"""The ``keyloom`` data source: access keyed tables via ``spark.read`` and ``DataFrame.write`` using only options.

Rows have the columns ``key`` and ``value``. Specify the table with the ``table`` option or the standard path argument.

Read options: ``segments`` (comma-separated), ``filter``, ``converter``, ``splitter``, ``read_batch`` and ``version``.
Each split is read by one task; the default is one split per segment.

Write modes: ``append`` upserts and ``overwrite`` replaces the table contents. Both create the table with
``num_segments`` segments if it does not exist. For duplicate keys the last row wins, ordered by partition and then by
position within the partition. Set ``distinct=true`` if keys are guaranteed to be unique, which makes later scans
cheaper. Other write options: ``converter`` and ``write_batch``.
"""

from __future__ import annotations

import posixpath
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from keyloom.errors import BadInput, KeyloomError
from keyloom.files import ArrowFileSystemClient, HadoopFileSystemClient
from keyloom.functions.segments import segments_for_keys_arrow
from keyloom.operators.splitters import SPLITTERS, plan_table_splits
from keyloom.plugins import get_converter, get_filter
from keyloom.sources.versions import (
    DEFAULT_SEGMENTS,
    Batch,
    Version,
    VersionLog,
    batch_folder,
)

FORMAT_NAME = "keyloom"
# Default number of entries per record batch for reads and writes.
DEFAULT_READ_BATCH = 5000
DEFAULT_WRITE_BATCH = 500
# Per-column buffer size for read tasks.
READ_BUFFER_BYTES = 1 << 20
# A write task flushes its buffer at this size, counting a fixed overhead for each buffered batch.
WRITE_BUFFER_BYTES = 8 << 20
BYTES_PER_HELD_BATCH = 2048
# Maximum segment files a write task keeps open; additional segments get a new file on every flush.
MAX_OPEN_FILES = 128


def register_format(spark: SparkSession) -> None:
    """Register the data source with the session, capturing the currently registered plugins."""

    class SessionDataSource(KeyloomDataSource):
        working_folder = HadoopFileSystemClient(spark, ".").qualify(".")

    spark.dataSource.register(SessionDataSource)
    # Writers resolve formats through the calling thread's active session, which is unset in a new thread.
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )


class KeyloomDataSource(DataSource):
    """Data source for keyed tables. Pins the table version when a read is defined, like :meth:`KeyedTable.scan`."""

    working_folder: str
    _reader: TableReader | None = None

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def schema(self) -> StructType:
        self._reader = TableReader(self._table(), self.options)
        return self._reader.schema()

    def reader(self, schema: StructType) -> TableReader:
        return self._reader or TableReader(self._table(), self.options)

    def writer(self, schema: StructType, overwrite: bool) -> TableWriter:
        return TableWriter(self._table(), self.options, schema, overwrite)

    def _table(self) -> str:
        """Return the table URI, resolving a path without a scheme against the session's working directory."""
        path = self.options.get("table") or self.options.get("path")
        if not path:
            raise KeyloomError("name the keyed table with the option 'table'")
        base = urlsplit(self.working_folder)
        return (
            path
            if urlsplit(path).scheme
            else base._replace(path=posixpath.join(base.path, path)).geturl()
        )


@dataclass
class SegmentFiles:
    """The data files of one segment, oldest first, and the batches they belong to."""

    paths: list[str] = field(default_factory=list)
    batches: set[Batch] = field(default_factory=set)
    size: int = 0


class TableReader(DataSourceReader):
    """Scans each segment once. Attached data is not partitioned by segment, so it is read with one task per file."""

    def __init__(self, table: str, options: Mapping[str, str]):
        self._files = ArrowFileSystemClient(table)
        self._filter = get_filter(options.get("filter"))
        self._converter = get_converter(options.get("converter"))
        self._splitter = SPLITTERS.get(options.get("splitter", "each_segment"))
        self._read_batch = _get_positive_option(
            options, "read_batch", DEFAULT_READ_BATCH
        )
        log = VersionLog(self._files, self._files.root)
        self._version = (
            log.read(int(options["version"])) if "version" in options else log.latest()
        )
        self._stored_schema = to_arrow_schema(self._version.schema)
        segments_option = options.get("segments")
        self._wanted = (
            None
            if segments_option is None
            else {int(n) for n in segments_option.split(",") if n}
        )
        self._attached = next(
            (batch for batch in self._version.batches if batch.attached), None
        )
        if spec := self._attached and self._attached.attached:
            if spec.get("where") or not (
                spec["key"].isidentifier() and spec["value"].isidentifier()
            ):
                raise KeyloomError(
                    "only Spark can compute these attached entries; use TableSource, or compact first"
                )

    def schema(self) -> StructType:
        return from_arrow_schema(
            self._present(pa.RecordBatch.from_pylist([], self._stored_schema)).schema
        )

    def partitions(self) -> list[InputPartition]:
        segments = self._segments()
        splits = plan_table_splits(
            self._splitter,
            self._files.root,
            {n: files.size for n, files in segments.items()},
        )
        tasks: list = [
            [segments[segment_id] for segment_id in split] for split in splits
        ]
        if self._attached:
            external_fs = ArrowFileSystemClient(self._attached.name)
            newer_paths = [path for s in segments.values() for path in s.paths]
            tasks += [
                (info.path, newer_paths)
                for info in external_fs.data_files(external_fs.root)
            ]
        return [InputPartition(task) for task in tasks or [[]]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        task = partition.value
        streams = (
            [self._attached_entries(*task)]
            if isinstance(task, tuple)
            else map(self._current_entries, task)
        )
        return map(self._present, chain.from_iterable(streams))

    def _present(self, entries: pa.RecordBatch) -> pa.RecordBatch:
        return self._converter.apply_to_batch(
            self._filter.apply_to_batch(entries.cast(self._stored_schema))
        )

    def _segments(self) -> dict[int, SegmentFiles]:
        segments: dict[int, SegmentFiles] = defaultdict(SegmentFiles)
        for batch in (batch for batch in self._version.batches if not batch.attached):
            for info in self._files.data_files(
                batch_folder(self._files.root, batch.name)
            ):
                segment = segments[int(posixpath.dirname(info.path).rpartition("=")[2])]
                segment.paths.append(info.path)
                segment.batches.add(batch)
                segment.size += info.size
        return {
            n: files
            for n, files in segments.items()
            if self._wanted is None or n in self._wanted
        }

    def _current_entries(self, segment: SegmentFiles) -> Iterator[pa.RecordBatch]:
        """Return the latest row per key. If duplicates are possible, scan the key column once to find those rows."""
        batches = self._stream(self._files, segment.paths, ["key", "value"])
        if len(segment.batches) == 1 and all(
            batch.distinct for batch in segment.batches
        ):
            return batches
        keys = self._stored_keys(segment.paths).flatten()
        latest = (
            keys.append_column("row", [np.arange(len(keys))])
            .group_by(keys.column_names)
            .aggregate([("row", "max")])
        )
        is_latest = np.zeros(len(keys), bool)
        is_latest[latest["row_max"].to_numpy()] = True
        return _filter_batches(is_latest, batches)

    def _attached_entries(
        self, path: str, newer_paths: list[str]
    ) -> Iterator[pa.RecordBatch]:
        external_fs = ArrowFileSystemClient(self._attached.name)
        columns = [self._attached.attached[name] for name in ("key", "value")]
        batches = self._stream(external_fs, [path], columns)
        if newer_paths:
            keys = ds.dataset(
                path, format="parquet", filesystem=external_fs.fs
            ).to_table(columns[:1])[0]
            batches = _filter_batches(
                ~pc.is_in(keys, self._stored_keys(newer_paths)["key"]).to_numpy(),
                batches,
            )
        for entries in batches:
            if self._wanted is not None:
                segment_ids = segments_for_keys_arrow(
                    entries["key"], self._version.segments
                )
                entries = entries.filter(np.isin(segment_ids, list(self._wanted)))
            yield entries

    def _stream(
        self, files: ArrowFileSystemClient, paths: list[str], columns: list[str]
    ) -> Iterator[pa.RecordBatch]:
        """Lazily read two ``columns`` as key and value. An Arrow dataset scan would prefetch ahead of Spark."""
        for path in paths:
            with files.fs.open_input_file(path) as file:
                parquet_file = pq.ParquetFile(
                    file,
                    buffer_size=READ_BUFFER_BYTES,
                    pre_buffer=False,
                    coerce_int96_timestamp_unit="us",
                )
                for batch in parquet_file.iter_batches(
                    self._read_batch, columns=sorted(set(columns)), use_threads=False
                ):
                    yield pa.record_batch(
                        [batch[name] for name in columns], ["key", "value"]
                    )

    def _stored_keys(self, paths: list[str]) -> pa.Table:
        return ds.dataset(
            paths, self._stored_schema, "parquet", self._files.fs
        ).to_table(["key"])


@dataclass
class WriteCommitMessage(WriterCommitMessage):
    size: int


class TableWriter(DataSourceArrowWriter):
    """Writes to a new batch folder that is invisible to readers until the commit adds it to a table version.

    Output file names are derived from the partition ID, so a retried task overwrites the previous attempt's files.
    """

    def __init__(
        self,
        table: str,
        options: Mapping[str, str],
        schema: StructType,
        overwrite: bool,
    ):
        self._files = ArrowFileSystemClient(table)
        self._log = VersionLog(self._files, self._files.root)
        self._converter = get_converter(options.get("converter"))
        self._write_batch = _get_positive_option(
            options, "write_batch", DEFAULT_WRITE_BATCH
        )
        self._distinct = options.get("distinct", "false").lower() == "true"
        self._overwrite = overwrite
        self._batch_name = uuid.uuid4().hex
        converted = self._converter.apply_to_batch(
            pa.RecordBatch.from_pylist([], to_arrow_schema(schema))
        )
        initial_segments = _get_positive_option(
            options, "num_segments", DEFAULT_SEGMENTS
        )
        self._segments = self._log.open_for(
            from_arrow_schema(converted.schema), initial_segments
        ).segments

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriteCommitMessage:
        batches = map(
            self._converter.apply_to_batch, rebatch(self._write_batch, iterator)
        )
        temp_paths: dict[int, list[str]] = defaultdict(list)
        writers: dict[int, pq.ParquetWriter] = {}
        try:
            for segment, entries in chain.from_iterable(
                map(self._by_segment, _buffer_row_groups(batches))
            ):
                if segment not in writers:
                    temp_paths[segment].append(self._new_draft(segment))
                    writers[segment] = pq.ParquetWriter(
                        temp_paths[segment][-1], entries.schema, self._files.fs
                    )
                writers[segment].write_batch(entries)
                if len(writers) > MAX_OPEN_FILES:
                    writers.pop(segment).close()
        finally:
            for writer in writers.values():
                writer.close()
        return WriteCommitMessage(sum(map(self._publish, temp_paths.values())))

    def commit(self, messages: Sequence[WriteCommitMessage]) -> None:
        batch = Batch(
            self._batch_name, sum(message.size for message in messages), self._distinct
        )

        def build_next_version(current: Version) -> Version:
            if current.segments != self._segments:
                raise KeyloomError(
                    "the table was resegmented during the write; write again"
                )
            return (current.cleared() if self._overwrite else current).appended(batch)

        self._log.commit(build_next_version)

    def _by_segment(
        self, entries: pa.RecordBatch
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        if entries["key"].null_count or entries["value"].null_count:
            raise BadInput("a keyed table takes no null key or value")
        segment_ids = segments_for_keys_arrow(entries["key"], self._segments)
        sort_indices = np.argsort(segment_ids, kind="stable")
        unique_ids, start_offsets = np.unique(
            segment_ids[sort_indices], return_index=True
        )
        return zip(
            unique_ids.tolist(),
            map(entries.take, np.split(sort_indices, start_offsets[1:])),
        )

    def _new_draft(self, segment: int) -> str:
        folder = f"{batch_folder(self._files.root, self._batch_name)}/segment={segment}"
        self._files.fs.create_dir(folder)
        return f"{folder}/_{uuid.uuid4().hex}"

    def _publish(self, temp_paths: list[str]) -> int:
        """Rename a segment's temporary files. Final names sort in write order, which last-write-wins depends on."""
        size = 0
        for file_index, temp_path in enumerate(temp_paths):
            name = (
                f"part-{TaskContext.get().partitionId():09d}-{file_index:09d}.parquet"
            )
            size += self._files.fs.get_file_info(temp_path).size
            self._files.fs.move(temp_path, f"{posixpath.dirname(temp_path)}/{name}")
        return size


def rebatch(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of exactly ``size`` rows, followed by a final smaller batch if any rows remain."""
    buffer, num_rows = [], 0
    for batch in batches:
        while num_rows + len(batch) >= size:
            yield pa.concat_batches([*buffer, batch[: size - num_rows]])
            buffer, num_rows, batch = [], 0, batch[size - num_rows :]
        buffer.append(batch)
        num_rows += len(batch)
    if num_rows:
        yield pa.concat_batches(buffer)


def _buffer_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate batches of any size into batches large enough for a Parquet row group."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes + BYTES_PER_HELD_BATCH
        if buffered_bytes >= WRITE_BUFFER_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _filter_batches(
    mask: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(mask[: len(batch)])
        mask = mask[len(batch) :]


def _get_positive_option(options: Mapping[str, str], name: str, default: int) -> int:
    value = int(options.get(name, default))
    if value < 1:
        raise KeyloomError(f"the option {name!r} must be at least 1")
    return value
