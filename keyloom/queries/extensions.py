"""Queries that customize jobs with user-defined plugins and SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.entries import NULL_METADATA_SQL, key_value
from keyloom.jobs import puts
from keyloom.jobs.statements import run_statement
from keyloom.operators.splitters import SPLITTERS, Split, Splitter, Topology, take_turns
from keyloom.plans.job import Job
from keyloom.plugins import CONVERTERS, FILTERS, Converter, EntryFilter, Rule
from keyloom.queries import sql
from keyloom.queries.dataset import Dataset, read_table_records
from keyloom.sources.endpoints import TableSink, TableSource

EXPORT_CHANGED_ENTRIES_SQL = f"""
    SELECT entry_key, put_at AS written_at, put_id AS entry_version, page.*
    FROM ({sql.LATEST_PUTS_SQL}) WHERE epoch_us(put_at) >= epoch_us(TIMESTAMP '2024-03-08')
"""


def export_changed_entries(
    spark: SparkSession,
    folder: str,
    since: datetime = datetime(2024, 3, 8, tzinfo=timezone.utc),
) -> DataFrame:
    """Apply puts to a table with metadata, then export and return the entries written at or after ``since``."""
    dataset = Dataset(spark, folder)
    pages = dataset.keyed(
        "web_pages", value=f"struct(page AS value, {NULL_METADATA_SQL} AS metadata)"
    )
    puts.apply_puts(dataset.read("page_puts"), pages, keep_metadata=True)

    is_recent = Rule(lambda key, page, metadata: metadata["written_at"] >= since)
    FILTERS.register(
        filter_name := f"written_since_{since.timestamp()}", EntryFilter(keep=is_recent)
    )
    export_table = dataset.new_table("changed", "web_pages")
    TableSink(export_table).write(
        TableSource(pages, filter=filter_name).read(), distinct=True
    )
    return (
        TableSource(export_table)
        .read()
        .selectExpr("key AS entry_key", "metadata.*", "value.*")
    )


REKEY_WITH_USER_PLUGINS_SQL = f"""
    SELECT 'url:' || address AS page_key, entry_key AS source_key, category, coalesce(access_count, 0) AS access_count
    FROM ({sql.PAGES_SQL}) WHERE address <> '' QUALIFY entry_key = max(entry_key) OVER (PARTITION BY address)
"""


def rekey_with_user_plugins(spark: SparkSession, folder: str) -> DataFrame:
    """Rekey pages by address with a user-defined filter, converters and splitter, and return the new table's rows."""

    def split_even_odd(topology: Topology, sizes: Mapping[int, int]) -> Iterable[Split]:
        return (
            (server, segments[start::2])
            for server, segments in take_turns(topology, sizes)
            for start in (0, 1)
        )

    def key_by_address(pages_df: DataFrame) -> DataFrame:
        """Key pages by address. ``source_key`` is the first field, so the sink deduplicates to the highest one."""
        record = F.struct(
            F.col("key").alias("source_key"), "value.category", "value.access_count"
        )
        return pages_df.select(key_value("value.address", record))

    fill_null_count = Rule(
        lambda page: page.withField("access_count", F.zeroifnull(page["access_count"]))
    )
    SPLITTERS.register("even_and_odd", Splitter(split_even_odd))
    FILTERS.register(
        "has_address", EntryFilter(keep=Rule(lambda key, page: page["address"] != ""))
    )
    CONVERTERS.register("missing_visits_as_zero", Converter(value=fill_null_count))
    CONVERTERS.register(
        "url_key", Converter(key=Rule(lambda address: F.concat(F.lit("url:"), address)))
    )

    dataset = Dataset(spark, folder)
    pages = dataset.segmented("web_pages")
    rekeyed = dataset.new_table("rekeyed", "web_pages")
    source = TableSource(
        pages,
        "has_address",
        "missing_visits_as_zero",
        splitter="even_and_odd",
        read_batch=2000,
    )
    Job("rekey", key_by_address).run(source, TableSink(rekeyed, "url_key"))
    return rekeyed.scan().selectExpr("key AS page_key", "value.*")


USER_SQL_PAGE_DEMAND_SQL = """
    SELECT entry_key, page.address, count(DISTINCT get_id) AS lookups, max(asked_at) AS last_asked_at
    FROM web_pages LEFT JOIN page_gets USING (entry_key) GROUP BY ALL
"""
PAGE_DEMAND_STATEMENT = """
    WITH demand AS (
        SELECT entry_key AS key, count(DISTINCT get_id) AS lookups, max(asked_at) AS last_asked_at
        FROM gets GROUP BY entry_key
    )
    SELECT key AS entry_key, value.address, coalesce(lookups, 0) AS lookups, last_asked_at
    FROM pages LEFT JOIN demand USING (key)
"""


def user_sql_page_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Run user SQL over the stored pages and lookups and return each page's lookup count and last lookup time."""
    dataset = Dataset(spark, folder)
    inputs = {
        "pages": dataset.keyed("web_pages").path,
        "gets": dataset.parquet("page_gets"),
    }
    demand_table = dataset.new_table("demand", "web_pages")
    run_statement(PAGE_DEMAND_STATEMENT, inputs, demand_table, key="entry_key")
    return read_table_records(demand_table)
