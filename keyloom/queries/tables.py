"""Queries that load, scan, export and maintain keyed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.sums import exact_sum
from keyloom.jobs import puts, transfer
from keyloom.jobs.inventory import compute_segment_stats, summarise_size
from keyloom.operators.ordering import with_row_number
from keyloom.queries import sql
from keyloom.queries.dataset import Dataset, read_table_records
from keyloom.sources import text
from keyloom.sources.connector import FORMAT_NAME, register_format
from keyloom.sources.endpoints import TableSource
from keyloom.workspace import checkpoint

LOAD_NUMBERED_LINES_SQL = """
    SELECT row_number() OVER (ORDER BY file_id, byte_offset) AS entry_key, line AS phrase FROM text_lines
"""


def load_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load text files into a table keyed by line number and return the stored entries."""
    data = Dataset(spark, folder)
    input_dir = data.text_folder("text_lines", in_order=True)
    table = data.new_table("lines", "text_lines")
    transfer.load_lines(input_dir, table)
    return table.scan().selectExpr("key AS entry_key", "value AS phrase")


LOAD_FILES_IN_TURN_SQL = """
    FROM (SELECT row_number() OVER (PARTITION BY file_id ORDER BY byte_offset) AS entry_key, line AS phrase, file_id
          FROM text_lines)
    QUALIFY file_id = max(file_id) OVER (PARTITION BY entry_key)
"""


def load_files_in_turn(spark: SparkSession, folder: str) -> DataFrame:
    """Load files into one table keyed by 1-based per-file line number, so later files overwrite earlier ones."""
    data = Dataset(spark, folder)
    lines = data.read("text_lines").withColumnRenamed("file_id", "file")
    table = data.new_table("lines", "text_lines")
    transfer.load_files_in_order(
        with_row_number(lines, "line_no", ["byte_offset"], within=["file"]), table
    )
    return table.scan().selectExpr(
        "key AS entry_key", "value.line AS phrase", "value.file AS file_id"
    )


DUMP_KEYED_TABLE_SQL = (
    "SELECT entry_key, entry_key || chr(9) || phrase AS dump_text FROM phrases"
)


def dump_keyed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Dump the phrases as unescaped tab-separated key-value text and return one row per record written."""
    data = Dataset(spark, folder)
    return transfer.dump(data.keyed("phrases"), data.path("dump")).toDF(
        "entry_key", "dump_text"
    )


CLEAR_AND_RELOAD_SQL = """
    SELECT stage, entries, entries = 0 AS is_empty, coalesce(total_bytes, 0)::BIGINT AS total_bytes,
           (SELECT count(*) FROM web_pages) AS neighbour_entries
    FROM (SELECT 'loaded' AS stage, count(*) AS entries, sum(strlen(phrase)) AS total_bytes FROM phrases
          UNION ALL SELECT 'cleared', 0, 0
          UNION ALL SELECT 'reloaded', count(*), sum(strlen(line)) FROM text_lines)
"""


def clear_and_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Load, clear and reload a table, returning its size and a sibling table's row count after each stage."""
    data = Dataset(spark, folder)
    table = data.segmented("phrases")
    sibling_table = data.segmented("web_pages")

    def compute_stats(stage: str) -> DataFrame:
        sibling_count = (
            sibling_table.scan()
            .select(F.count("*"))
            .scalar()
            .alias("neighbour_entries")
        )
        return summarise_size(table.scan()).select(
            F.lit(stage).alias("stage"), "*", sibling_count
        )

    stage_stats = [compute_stats("loaded")]
    table.clear()
    stage_stats.append(compute_stats("cleared"))
    transfer.load_lines(data.text_folder("text_lines"), table)
    stage_stats.append(compute_stats("reloaded"))
    return reduce(DataFrame.unionByName, stage_stats)


PURGE_RETIRED_ENTRIES_SQL = f"""
    SELECT stage, entries, coalesce(total_access, 0)::BIGINT AS total_access, entries AS stored_records
    FROM (SELECT 'loaded' AS stage, count(*) AS entries, sum(access_count) AS total_access FROM ({sql.PAGES_SQL})
          UNION ALL SELECT 'upserted', count(*), sum(access_count) FROM ({sql.PAGES_AFTER_PUTS_SQL})
          UNION ALL SELECT 'cleared', 0, 0)
"""


def purge_retired_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Load, upsert and clear a table, purging after each stage, and return live totals and on-disk record counts."""
    data = Dataset(spark, folder)
    table = data.segmented("web_pages")

    def purge_and_compute_stats(stage: str) -> DataFrame:
        table.purge()
        visits = F.zeroifnull(exact_sum(F.col("value.access_count"))).alias(
            "total_access"
        )
        stored = F.lit(table.stored_records()).cast("bigint").alias("stored_records")
        # Materialize eagerly, because the next purge deletes the underlying files.
        return checkpoint(
            table.scan().agg(
                F.lit(stage).alias("stage"),
                F.count("*").alias("entries"),
                visits,
                stored,
            )
        )

    stage_stats = [purge_and_compute_stats("loaded")]
    puts.apply_puts(data.read("page_puts"), table)
    stage_stats.append(purge_and_compute_stats("upserted"))
    table.clear()
    stage_stats.append(purge_and_compute_stats("cleared"))
    return reduce(DataFrame.unionByName, stage_stats)


SCAN_SEGMENTS_SQL = """
    SELECT entry_key, ((entry_key % 8 + 8) % 8)::INT AS segment, page.* FROM web_pages WHERE segment IN (1, 3)
"""


def scan_segments(
    spark: SparkSession, folder: str, segments: tuple[int, ...] = (1, 3)
) -> DataFrame:
    """Partition the pages into eight segments and scan only the requested ones."""
    table = Dataset(spark, folder).segmented("web_pages", 8)
    return table.scan(segments).selectExpr("key AS entry_key", "segment", "value.*")


NAMED_FILTER_SCAN_SQL = (
    f"SELECT * EXCLUDE (host) FROM ({sql.government_pages_sql(sql.PAGES_SQL)})"
)


def named_filter_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the pages with a named filter that selects government pages and leaves their values unchanged."""
    filtered_df = TableSource(
        Dataset(spark, folder).keyed("web_pages"), filter="government_pages"
    ).read()
    return filtered_df.selectExpr("key AS entry_key", "value.*")


FILTER_CONVERT_SCAN_SQL = (
    f"SELECT entry_key, host FROM ({sql.government_pages_sql(sql.PAGES_SQL)})"
)


def filter_convert_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the pages with a named filter that selects government pages and converts each to its host."""
    hosts_df = TableSource(
        Dataset(spark, folder).keyed("web_pages"), filter="government_hosts"
    ).read()
    return hosts_df.toDF("entry_key", "host")


CONVERTED_SCAN_SQL = (
    "SELECT entry_key, page.address || '|' || page.category AS line FROM web_pages"
)


def converted_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the pages with a named input converter that formats each as the delimited line a text job expects."""
    lines = TableSource(
        Dataset(spark, folder).keyed("web_pages"), converter="page_to_line"
    ).read()
    return lines.toDF("entry_key", "line")


CONNECTOR_COPY_SQL = sql.PAGES_SQL


def connector_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the pages to a new table, reading and writing via the ``keyloom`` format, and return the copied entries."""
    data = Dataset(spark, folder)
    source = data.segmented("web_pages")
    target = data.new_table("copy")
    transfer.copy_table(
        spark,
        source.path,
        target.path,
        write_options={"num_segments": source.initial_segments},
    )
    return read_table_records(target)


CONNECTOR_SCAN_SQL = f"SELECT entry_key, address || '|' || category AS line FROM ({sql.government_pages_sql(sql.PAGES_SQL)})"


def connector_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pages via the ``keyloom`` format with a filter, a converter, a splitter and a batch size."""
    table = Dataset(spark, folder).segmented("web_pages")
    register_format(spark)
    plugins = {
        "filter": "government_pages",
        "converter": "page_to_line",
        "splitter": "each_segment",
    }
    return (
        spark.read.format(FORMAT_NAME)
        .options(read_batch=2000, **plugins)
        .load(table.path)
        .toDF("entry_key", "line")
    )


RESEGMENT_TABLE_SQL = """
    SELECT segment::INT AS segment, count(entry_key) AS entries, min(entry_key) AS min_key, max(entry_key) AS max_key
    FROM range(60) AS segments(segment) LEFT JOIN web_pages ON segment = (entry_key % 60 + 60) % 60 GROUP BY segment
"""


def resegment_table(spark: SparkSession, folder: str) -> DataFrame:
    """Repartition the pages from 8 to 60 segments and return per-segment statistics."""
    table = Dataset(spark, folder).segmented("web_pages", 8)
    table.resegment(60)
    return compute_segment_stats(table)


BACKUP_AND_RESTORE_SQL = sql.PAGES_SQL


def backup_and_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Back up the pages table as text, clear it, restore it from the backup, and return the restored entries."""
    data = Dataset(spark, folder)
    table = data.segmented("web_pages")
    transfer.backup(table, data.path("backup"))
    table.clear()
    transfer.restore(data.path("backup"), table)
    return read_table_records(table)


SORTED_PHRASE_EXPORT_SQL = (
    "SELECT *, row_number() OVER (ORDER BY phrase, entry_key) AS sort_no FROM phrases"
)


def sorted_phrase_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the phrases globally sorted across files and return each entry with its position in the output."""
    data = Dataset(spark, folder)
    table = data.keyed("phrases")
    transfer.export_sorted(table, data.path("export"))
    exported = text.read_numbered_lines(spark, data.path("export"))
    return exported.select(
        *transfer.decode_entry(table.version().schema), "line_no"
    ).toDF("entry_key", "phrase", "sort_no")
