"""Helpers for running streaming queries that apply micro-batches to keyed tables."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from keyloom.files import HadoopFileSystemClient
from keyloom.functions.entries import key_value
from keyloom.sources.versions import Mark

# Rows may be arbitrarily late, so state is never evicted. It is kept on disk in RocksDB unless the session overrides it.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class Runner:
    """Starts streaming queries with a given checkpoint location and trigger interval.

    Without an ``interval`` such as ``"30 seconds"``, the query processes all available data and then stops.
    ``state_partitions`` is fixed on the first run and defaults to the session's number of shuffle partitions.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, Mark], None]
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with the updated rows of each micro-batch.

        For stateful queries, ``process_batch`` must evaluate those rows exactly once. After a restart, the last
        micro-batch is replayed with the same rows and the same mark.
        """
        spark = stream_df.sparkSession
        fs = HadoopFileSystemClient(spark, self.checkpoint)

        def apply_batch(batch: DataFrame, batch_id: int) -> None:
            # Batch IDs restart with a new checkpoint, so scope them by the query ID, which is unique per checkpoint.
            stream_id = json.loads(fs.read_text(f"{self.checkpoint}/metadata"))["id"]
            process_batch(batch, Mark(f"stream:{stream_id}", batch_id))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(apply_batch)
            .trigger(**trigger)
        )
        with _temporary_stream_conf(spark, self.state_partitions):
            return writer.option("checkpointLocation", self.checkpoint).start()


def read_text_stream(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream the text files under ``folder``, with the file path as ``key`` and each line as ``value``."""
    lines = _reader(spark, "value string", max_files).text(folder)
    return lines.select(key_value("_metadata.file_path", "value"))


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``folder``, reading at most ``max_files`` files per micro-batch."""
    return _reader(spark, schema, max_files).parquet(folder)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it, however late its duplicates arrive.

    ``dropDuplicates`` would shuffle all copies of a row to one task, whereas an aggregate combines them map-side.
    An updated row is new if its minimum and maximum batch timestamps are equal.
    """
    grouped = df.withColumn("_batch_time", F.current_timestamp()).groupBy(*df.columns)
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return grouped.agg(is_new.alias("_is_new")).filter("_is_new").drop("_is_new")


def _reader(
    spark: SparkSession, schema: str, max_files: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


@contextmanager
def _temporary_stream_conf(
    spark: SparkSession, state_partitions: int | None
) -> Iterator[None]:
    """Temporarily set the streaming config on the session. A query copies it on start, so restoring it is safe."""
    with _stream_start_lock:
        overrides = {
            name: value
            for name, value in STATE_STORE_CONF.items()
            if spark.conf.get(name, None) is None
        }
        if state_partitions:
            overrides["spark.sql.shuffle.partitions"] = str(state_partitions)
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        try:
            _apply_conf(spark, overrides)
            yield
        finally:
            _apply_conf(spark, original_conf)


def _apply_conf(spark: SparkSession, conf: Mapping[str, str | None]) -> None:
    for name, value in conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
