"""Streaming jobs that process writes (puts) and lookups (gets) for a page table. Late data is never dropped."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom.files import HadoopFileSystemClient
from keyloom.functions.entries import key_value
from keyloom.functions.segments import segment_for_integer_key
from keyloom.functions.times import hour_start, utc_day, utc_hour
from keyloom.jobs.categories import PAGE_CATEGORY_COUNT, upsert_pages_and_update_counts
from keyloom.jobs.puts import (
    PUT_ORDER,
    quarantine_invalid,
    filter_valid_puts,
    get_latest_puts,
)
from keyloom.plugins import get_converter, get_filter
from keyloom.sizing import prefilter_by_keys
from keyloom.sources.endpoints import TableSink, TableSource
from keyloom.sources.table import KeyedTable
from keyloom.sources.versions import DEFAULT_SEGMENTS, Mark
from keyloom.streaming.runner import Runner, deduplicate_stream
from keyloom.workspace import scratch_copy, write_if_absent


def apply_puts(
    puts: DataFrame, pages: KeyedTable, quarantine: KeyedTable, runner: Runner
) -> StreamingQuery:
    """Upsert puts as they arrive. A late put never overwrites a newer one."""

    def process_batch(batch: DataFrame, mark: Mark) -> None:
        quarantine_invalid(batch, quarantine)
        with _filter_stale_puts(batch, pages, runner, mark) as latest_puts:
            pages.upsert(latest_puts, distinct=True, mark=mark)

    return runner.start(puts, process_batch)


def count_live_categories(
    puts: DataFrame, pages: KeyedTable, counts: KeyedTable, runner: Runner
) -> StreamingQuery:
    """Upsert puts into ``pages`` and keep ``counts`` in sync, backfilling it first if it has not been populated."""
    if not counts.exists() or counts.version().number == 0:
        PAGE_CATEGORY_COUNT.run(
            TableSource(pages), TableSink(counts, "count_to_record")
        )

    def process_batch(batch: DataFrame, mark: Mark) -> None:
        with _filter_stale_puts(batch, pages, runner, mark) as latest_puts:
            upsert_pages_and_update_counts(latest_puts, pages, counts, mark)

    return runner.start(puts, process_batch)


@contextmanager
def _filter_stale_puts(
    batch: DataFrame, pages: KeyedTable, runner: Runner, mark: Mark
) -> Iterator[DataFrame]:
    """Yield the latest put per key in ``batch``, excluding any that is not newer than the last applied put.

    The only state per key is the timestamp and ID of its last put, stored in a keyed table in the checkpoint folder.
    That table is updated only after the ``with`` block completes, so a replayed micro-batch yields the same puts.
    """
    segments = pages.version().segments if pages.exists() else pages.initial_segments
    last_writes = KeyedTable(pages.spark, f"{runner.checkpoint}/last-writes", segments)
    put_order = F.struct(*PUT_ORDER)
    latest_puts = get_latest_puts(batch)
    if last_writes.exists():
        keys = filter_valid_puts(batch).select("key")
        previous = prefilter_by_keys(
            last_writes.scan_around(keys).selectExpr("key", "value AS stamp"),
            keys,
            ["key"],
        )
        latest_puts = latest_puts.join(previous, "key", "left").filter(
            F.col("stamp").isNull() | (put_order > F.col("stamp"))
        )
    with scratch_copy(latest_puts.drop("stamp")) as materialized_puts:
        yield materialized_puts
        last_writes.upsert(
            materialized_puts.select(key_value("key", put_order)),
            distinct=True,
            mark=mark,
        )


def write_change_feed(
    puts: DataFrame,
    folder: str,
    runner: Runner,
    filter: str | None = None,
    converter: str | None = None,
) -> StreamingQuery:
    """Apply the named filter and converter to valid puts, and append the results to a Parquet folder exactly once.

    The output columns are ``put_id``, ``key`` and ``value``; each micro-batch adds one subfolder.
    """
    changes_df = get_converter(converter).apply(
        get_filter(filter).apply(filter_valid_puts(puts))
    )
    fs = HadoopFileSystemClient(puts.sparkSession, folder)
    fs.make_folder(folder)

    def process_batch(batch: DataFrame, mark: Mark) -> None:
        output_path = f"{folder}/{mark.writer.replace(':', '-')}-{mark.sequence:09d}"
        if fs.exists(output_path):
            # Force evaluation on replay: the state store is only updated when the micro-batch is computed.
            batch.write.format("noop").mode("append").save()
        write_if_absent(batch, output_path)

    return runner.start(
        deduplicate_stream(changes_df.select("put_id", "key", "value")), process_batch
    )


def count_lookup_outcomes(
    gets: DataFrame, pages: KeyedTable, daily_counts: KeyedTable, runner: Runner
) -> StreamingQuery:
    """Count hits, misses and null-key lookups per UTC day in ``daily_counts``; see :func:`read_lookup_outcomes`."""
    daily_counts.create("int", "struct<hits:bigint,misses:bigint,invalid:bigint>")
    day = F.unix_date(utc_day(F.col("asked_at")))
    lookups = gets.select("get_id", F.col("entry_key").alias("key"), day.alias("day"))
    conditions = {
        "hits": "found",
        "misses": "found IS NULL AND key IS NOT NULL",
        "invalid": "key IS NULL",
    }
    totals = F.struct(
        *(
            F.expr(f"sum(if({condition}, count, 0))").alias(name)
            for name, condition in conditions.items()
        )
    )

    def process_batch(batch: DataFrame, mark: Mark) -> None:
        # Pre-aggregate before the join so that a hot key is looked up only once per day.
        with scratch_copy(batch.groupBy("day", "key").count()) as key_counts:
            found_keys = (
                pages.scan_around(key_counts)
                .join(key_counts, "key", "left_semi")
                .selectExpr("key", "true AS found")
            )
            outcomes_df = key_counts.join(found_keys, "key", "left")
            daily_counts.add(
                outcomes_df.groupBy("day").agg(totals).toDF("key", "value"), mark
            )

    return runner.start(deduplicate_stream(lookups), process_batch)


def read_lookup_outcomes(daily_counts: KeyedTable) -> DataFrame:
    """Return the daily lookup counts as ``asked_day``, ``hits``, ``misses`` and ``invalid``."""
    return daily_counts.scan().selectExpr(
        "date_from_unix_date(key) AS asked_day", "value.*"
    )


def count_hourly_writes(
    puts: DataFrame,
    hourly_counts: KeyedTable,
    runner: Runner,
    segments: int = DEFAULT_SEGMENTS,
) -> StreamingQuery:
    """Count distinct puts and distinct keys per UTC hour and segment; see :func:`read_hourly_writes`.

    Each put is unpivoted into two rows, one for its ID and one for its key, so one deduplication covers both counts.
    New rows increment ``hourly_counts``, which lets late puts correct hours that are already published.
    """
    hourly_counts.create(
        "struct<hour:bigint,segment:int>", "struct<put_count:bigint,key_count:bigint>"
    )
    group_cols = {
        "hour": utc_hour(F.col("put_at")),
        "segment": segment_for_integer_key(F.col("key"), segments),
    }
    unpivot_expr = F.expr("stack(2, true, put_id, false, key) AS (is_put, id)")
    unpivoted_df = (
        filter_valid_puts(puts)
        .withColumns(group_cols)
        .select(*group_cols, unpivot_expr)
    )

    def process_batch(batch: DataFrame, mark: Mark) -> None:
        counts = F.struct(
            F.count_if("is_put").alias("put_count"),
            F.count_if(~F.col("is_put")).alias("key_count"),
        )
        hourly_counts.add(
            batch.groupBy(*group_cols)
            .agg(counts.alias("counts"))
            .select(key_value(F.struct(*group_cols), "counts")),
            mark,
        )

    return runner.start(deduplicate_stream(unpivoted_df), process_batch)


def read_hourly_writes(hourly_counts: KeyedTable) -> DataFrame:
    """Return the hourly write counts as ``hour_start``, ``segment``, ``put_count`` and ``key_count``."""
    return hourly_counts.scan().select(
        hour_start(F.col("key.hour")).alias("hour_start"), "key.segment", "value.*"
    )
