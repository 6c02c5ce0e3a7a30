"""Upsert and lookup queries for the pages table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.times import utc_day
from keyloom.jobs import lookups, puts
from keyloom.jobs.categories import PAGE_CATEGORY_COUNT, upsert_pages_and_update_counts
from keyloom.queries import sql
from keyloom.queries.categories import COUNT_RECORDS
from keyloom.queries.dataset import Dataset, read_table_counts, read_table_records
from keyloom.queries.drills import run_until_injected_failure, write_in_flight
from keyloom.sources.endpoints import TableSink, TableSource
from keyloom.sources.versions import Mark
from keyloom.workspace import materialize

UPSERT_PAGES_SQL = sql.PAGES_AFTER_PUTS_SQL


def upsert_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest put for each key into the pages table and return the updated table."""
    data = Dataset(spark, folder)
    pages = data.keyed("web_pages")
    puts.apply_puts(data.read("page_puts"), pages, data.new_table("quarantine"))
    return read_table_records(pages)


CONNECTOR_UPSERT_REPLAYED_SQL = sql.PAGES_AFTER_PUTS_SQL


def connector_upsert_replayed(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest puts twice via the ``keyloom`` format, with different batch sizes, and return the table."""
    data = Dataset(spark, folder)
    latest_puts = materialize(puts.get_latest_puts(data.read("page_puts")))
    pages = data.keyed("web_pages")
    for write_batch in (500, 5000):
        TableSink(pages, write_batch=write_batch).write(
            latest_puts.select("key", "value"), distinct=True
        )
    return read_table_records(pages)


UPSERT_BATCHES_WITH_RESTART_SQL = f"""
    SELECT put_day, count_if(is_new)::BIGINT AS inserted, count_if(NOT is_new)::BIGINT AS replaced,
           ((SELECT count(*) FROM web_pages) + sum(count_if(is_new)) OVER (ORDER BY put_day))::BIGINT AS entries_after
    FROM (SELECT put_day, put_day = min(put_day) OVER (PARTITION BY entry_key)
                          AND entry_key NOT IN (SELECT entry_key FROM web_pages) AS is_new
          FROM (SELECT DISTINCT make_timestamp(epoch_us(put_at))::DATE AS put_day, entry_key FROM ({sql.VALID_PUTS_SQL})))
    GROUP BY put_day
"""


def upsert_batches_with_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the put log in daily batches and return upsert statistics for each day.

    A failure is injected during the middle batch, after which the job is restarted.
    """
    data = Dataset(spark, folder)
    put_log = data.read("page_puts")
    pages = data.keyed("web_pages")
    quarantine = data.new_table("quarantine")
    job = partial(
        puts.apply_daily_batches,
        put_log,
        work_folder=data.path("daily"),
        quarantine=quarantine,
    )
    if (
        num_days := puts.filter_valid_puts(put_log)
        .select(utc_day(F.col("put_at")))
        .distinct()
        .count()
    ):
        run_until_injected_failure(pages, job, during_write=num_days // 2 + 1)
    return job(pages)


UPSERT_CHANGE_REPORT_SQL = f"""
    SELECT entry_key, put_count, put_id AS winning_put_id,
           CASE WHEN stored.entry_key IS NULL THEN 'inserted'
                WHEN stored.page IS NOT DISTINCT FROM winner.page THEN 'unchanged' ELSE 'changed' END AS outcome
    FROM ({sql.LATEST_PUTS_SQL}) AS winner
    JOIN (SELECT entry_key, count(*) AS put_count FROM ({sql.VALID_PUTS_SQL}) GROUP BY entry_key) USING (entry_key)
    LEFT JOIN web_pages AS stored USING (entry_key)
"""


def upsert_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how the put log would affect each key, without applying it."""
    data = Dataset(spark, folder)
    return puts.build_change_report(
        data.read("page_puts"), data.keyed("web_pages").scan()
    )


RECOUNT_AFTER_UPSERT_SQL = f"""
    SELECT category, coalesce(earlier.page_count, 0) AS count_before, coalesce(later.page_count, 0) AS count_after
    FROM ({sql.category_counts_sql(sql.PAGES_SQL)}) AS earlier
    FULL JOIN ({sql.category_counts_sql(sql.PAGES_AFTER_PUTS_SQL)}) AS later USING (category)
"""


def recount_after_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a batch of puts, update the stored category counts, and return the counts before and after."""
    data = Dataset(spark, folder)
    counts = data.new_table("counts")
    pages = data.keyed("web_pages")
    PAGE_CATEGORY_COUNT.run(TableSource(pages), TableSink(counts, COUNT_RECORDS))
    before_df = read_table_counts(counts, "category", "count_before")
    upsert_pages_and_update_counts(
        puts.get_latest_puts(data.read("page_puts")), pages, counts, Mark("page_puts")
    )
    return before_df.join(
        read_table_counts(counts, "category", "count_after"), "category", "full"
    ).fillna(0)


SCAN_DURING_UPSERT_SQL = f"""
    SELECT seen.*, (seen.address, seen.category, seen.access_count)
                   IS DISTINCT FROM (later.address, later.category, later.access_count) AS changed_since
    FROM ({sql.PAGES_SQL}) AS seen JOIN ({sql.PAGES_AFTER_PUTS_SQL}) AS later USING (entry_key)
"""


def scan_during_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the pages while a concurrent upsert is in flight, and let the upsert commit during the scan.

    The scan reads a snapshot containing every key once and no uncommitted data. Return the snapshot rows, with
    ``changed_since`` flagging the pages that the upsert has since modified.
    """
    data = Dataset(spark, folder)
    put_log = data.read("page_puts")
    pages = data.keyed("web_pages")
    with write_in_flight(
        pages, lambda table: puts.apply_puts(put_log, table)
    ) as finish_write:
        scan_df = pages.scan()
        finish_write()
        snapshot_df = materialize(scan_df)
    joined_df = snapshot_df.join(
        pages.scan().selectExpr("key", "value AS current"), "key"
    )
    return joined_df.selectExpr(
        "key AS entry_key", "value.*", "value != current AS changed_since"
    )


BULK_GET_SQL = """
    SELECT get_id, asked.entry_key, stored.entry_key IS NOT NULL AS found, page.*
    FROM (SELECT DISTINCT get_id, entry_key FROM page_gets) AS asked
    LEFT JOIN web_pages AS stored ON stored.entry_key = asked.entry_key
"""


def bulk_get(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each requested key in the pages table, reporting missing and null keys as not found."""
    data = Dataset(spark, folder)
    return lookups.lookup_pages(data.read("page_gets"), data.keyed("web_pages"))


LOOKUP_AS_OF_SQL = f"""
    SELECT get_id, origin, put_id, page.*
    FROM (SELECT get_id, put_id, CASE WHEN put_id IS NULL THEN stored.page ELSE written.page END AS page,
                 CASE WHEN put_id IS NOT NULL THEN 'put' WHEN stored.entry_key IS NOT NULL THEN 'stored'
                      ELSE 'absent' END AS origin
          FROM (SELECT DISTINCT * FROM page_gets) AS asked
          ASOF LEFT JOIN (FROM ({sql.VALID_PUTS_SQL}) QUALIFY put_id = max(put_id) OVER (PARTITION BY entry_key, put_at))
               AS written ON written.entry_key = asked.entry_key AND put_at <= asked_at
          LEFT JOIN web_pages AS stored ON stored.entry_key = asked.entry_key)
"""


def lookup_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Replay lookups against the put log and return each key's page as of the lookup timestamp."""
    data = Dataset(spark, folder)
    return lookups.lookup_pages_as_of(
        data.read("page_gets"), data.read("page_puts"), data.entries("web_pages")
    )
