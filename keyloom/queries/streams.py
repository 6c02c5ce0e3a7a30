"""Streaming queries that replay a table in batches, restarting the job from its checkpoint for each batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom.files import HadoopFileSystemClient
from keyloom.jobs.phrases import with_total_phrases
from keyloom.queries import sql
from keyloom.queries.dataset import (
    ENTRY_COLUMNS,
    SCHEMAS,
    Dataset,
    read_table_counts,
    read_table_records,
)
from keyloom.queries.phrases import PHRASE_LENGTH_HISTOGRAM_SQL
from keyloom.sizing import get_shuffle_partitions
from keyloom.streaming import counts, pages
from keyloom.streaming.runner import Runner, read_parquet_stream

DELIVERIES = 2
# Target minimum input size per state store partition, since each partition writes files in every micro-batch.
STATE_PARTITION_BYTES = 512 << 10


def replay_as_stream(
    data: Dataset, name: str, start_job: Callable[[DataFrame, Runner], StreamingQuery]
) -> None:
    """Split the table's rows round-robin into batches and run the streaming job to completion after each arrives.

    Adjacent rows go to different batches, so retried and late records span both micro-batches and restarts.
    """
    staging_dir = data.path("staged")
    input_dir = data.path("inbox")
    batched_df = data.read(name).withColumn(
        "delivery", F.monotonically_increasing_id() % DELIVERIES
    )
    batched_df.write.partitionBy("delivery").parquet(staging_dir)

    fs = HadoopFileSystemClient(data.spark, input_dir)
    fs.make_folder(input_dir)
    stream = read_parquet_stream(data.spark, input_dir, SCHEMAS[name])
    if name in ENTRY_COLUMNS:
        stream = stream.selectExpr(*ENTRY_COLUMNS[name]).toDF("key", "value")
    num_partitions = min(
        data.size(name) // STATE_PARTITION_BYTES + 2, get_shuffle_partitions(data.spark)
    )
    runner = Runner(data.path("checkpoint"), state_partitions=num_partitions)
    for batch_index in range(DELIVERIES):
        if fs.exists(f"{staging_dir}/delivery={batch_index}"):
            fs.rename(
                f"{staging_dir}/delivery={batch_index}",
                f"{input_dir}/delivery-{batch_index}",
            )
        start_job(stream, runner).awaitTermination()


STREAM_WORD_COUNT_SQL = sql.LINE_WORD_COUNTS_SQL


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain word counts over a stream of lines and return the final counts."""
    data = Dataset(spark, folder)
    table = data.new_table("counts", "text_lines")
    replay_as_stream(
        data,
        "text_lines",
        lambda lines, runner: counts.count_words(lines, table, runner),
    )
    return read_table_counts(table, "word", "word_count")


STREAM_CATEGORY_COUNT_SQL = sql.category_counts_sql(sql.PARSED_PAGE_LINES_SQL)


def stream_category_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count categories in a stream of delimited lines, quarantining malformed ones, and return the final counts."""
    data = Dataset(spark, folder)
    table = data.new_table("counts")
    quarantine = data.new_table("quarantine")
    replay_as_stream(
        data,
        "page_lines",
        lambda lines, runner: counts.count_categories(lines, table, quarantine, runner),
    )
    return read_table_counts(table, "category", "page_count")


STREAM_PHRASE_HISTOGRAM_SQL = PHRASE_LENGTH_HISTOGRAM_SQL


def stream_phrase_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a phrase length histogram over a stream of entries and return the final histogram."""
    data = Dataset(spark, folder)
    table = data.new_table("histogram")
    replay_as_stream(
        data,
        "phrases",
        lambda phrases, runner: counts.count_phrase_lengths(phrases, table, runner),
    )
    return with_total_phrases(table.scan())


STREAM_UPSERT_PAGES_SQL = sql.PAGES_AFTER_PUTS_SQL


def stream_upsert_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a stream of puts into the pages table, handling late and duplicate puts, and return the final table."""
    data = Dataset(spark, folder)
    table = data.keyed("web_pages")
    quarantine = data.new_table("quarantine")
    replay_as_stream(
        data,
        "page_puts",
        lambda puts, runner: pages.apply_puts(puts, table, quarantine, runner),
    )
    return read_table_records(table)


STREAM_LIVE_CATEGORY_COUNT_SQL = sql.category_counts_sql(sql.PAGES_AFTER_PUTS_SQL)


def stream_live_category_count(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain category counts as puts insert and recategorize pages, and return the final non-zero counts."""
    data = Dataset(spark, folder)
    totals = data.new_table("counts")
    table = data.keyed("web_pages")
    replay_as_stream(
        data,
        "page_puts",
        lambda puts, runner: pages.count_live_categories(puts, table, totals, runner),
    )
    return read_table_counts(totals, "category", "page_count").filter("page_count > 0")


STREAM_FILTERED_FEED_SQL = f"""
    SELECT put_id, entry_key, host, category
    FROM ({sql.government_pages_sql(f"SELECT put_id, entry_key, page.* FROM ({sql.VALID_PUTS_SQL})")})
"""


def stream_filtered_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write each government page put to a change feed directory exactly once and return the feed's contents."""
    data = Dataset(spark, folder)
    feed_dir = data.path("feed")
    replay_as_stream(
        data,
        "page_puts",
        lambda puts, runner: pages.write_change_feed(
            puts, feed_dir, runner, "government_pages", "page_to_host"
        ),
    )
    reader = spark.read.schema(
        "put_id bigint, key bigint, value struct<host:string,category:string>"
    )
    return reader.parquet(feed_dir, recursiveFileLookup=True).selectExpr(
        "put_id", "key AS entry_key", "value.*"
    )


STREAM_LOOKUP_HITS_SQL = """
    SELECT make_timestamp(epoch_us(asked_at))::DATE AS asked_day, count(stored.entry_key) AS hits,
           count(asked.entry_key) - hits AS misses, count(*) - count(asked.entry_key) AS invalid
    FROM (SELECT DISTINCT * FROM page_gets) AS asked LEFT JOIN web_pages AS stored ON stored.entry_key = asked.entry_key
    GROUP BY asked_day
"""


def stream_lookup_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Match a stream of lookups against the pages table and return daily counts of hits, misses and null keys."""
    data = Dataset(spark, folder)
    stats = data.new_table("daily")
    table = data.keyed("web_pages")
    replay_as_stream(
        data,
        "page_gets",
        lambda gets, runner: pages.count_lookup_outcomes(gets, table, stats, runner),
    )
    return pages.read_lookup_outcomes(stats)


STREAM_HOURLY_WRITES_SQL = f"""
    SELECT date_trunc('hour', make_timestamp(epoch_us(put_at))) AS hour_start,
           ((entry_key % 8 + 8) % 8)::INT AS segment, count(*) AS put_count, count(DISTINCT entry_key) AS key_count
    FROM ({sql.VALID_PUTS_SQL}) GROUP BY ALL
"""


def stream_hourly_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Count puts and distinct keys per hour and segment to detect hot segments, and return the final counts."""
    data = Dataset(spark, folder)
    stats = data.new_table("load")
    replay_as_stream(
        data,
        "page_puts",
        lambda puts, runner: pages.count_hourly_writes(puts, stats, runner),
    )
    return pages.read_hourly_writes(stats)
