"""Page counts by category for each source and sink type, and queries over ``address|category`` text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.jobs import page_lines
from keyloom.jobs.categories import LINE_CATEGORY_COUNT, PAGE_CATEGORY_COUNT
from keyloom.queries import sql
from keyloom.queries.dataset import Dataset, read_table_counts, read_sink_counts
from keyloom.queries.drills import run_until_injected_failure
from keyloom.sources import text
from keyloom.sources.endpoints import TableSink, TableSource, TextSink

COUNT_RECORDS = "count_to_record"

_LINE_COUNTS = sql.category_counts_sql(sql.PARSED_PAGE_LINES_SQL)
_PAGE_COUNTS = sql.category_counts_sql(sql.PAGES_SQL)


def _read_category_counts(output: TextSink) -> DataFrame:
    return read_sink_counts(output, "category", "page_count").select(
        "category", "page_count", "line_no"
    )


CATEGORY_COUNT_TEXT_TO_TEXT_SQL = sql.sorted_file_sql(_LINE_COUNTS, "category")


def category_count_text_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Count delimited lines by category into one sorted file, quarantine invalid lines, and return the counts."""
    dataset = Dataset(spark, folder)
    output = dataset.text_sink(files=1)
    LINE_CATEGORY_COUNT.run(
        dataset.text_source("page_lines"), output, dataset.new_table("quarantine")
    )
    return _read_category_counts(output)


CATEGORY_COUNT_TEXT_TO_KEYED_SQL = sql.upsert_counts_sql(
    _LINE_COUNTS, "categories", "category", "page_count"
)


def category_count_text_to_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Count delimited lines by category, upsert into an existing table of count records, and return its rows."""
    dataset = Dataset(spark, folder)
    counts = dataset.stored_counts("categories", as_records=True)
    lines = dataset.text_source("page_lines")
    LINE_CATEGORY_COUNT.run(
        lines, TableSink(counts, COUNT_RECORDS), dataset.new_table("quarantine")
    )
    return read_table_counts(counts, "category", "page_count")


CATEGORY_COUNT_KEYED_TO_TEXT_SQL = sql.sorted_file_sql(_PAGE_COUNTS, "category")


def category_count_keyed_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored pages by category into one sorted file and return the counts."""
    dataset = Dataset(spark, folder)
    output = dataset.text_sink(files=1)
    PAGE_CATEGORY_COUNT.run(TableSource(dataset.keyed("web_pages")), output)
    return _read_category_counts(output)


CATEGORY_COUNT_KEYED_TO_KEYED_SQL = sql.upsert_counts_sql(
    _PAGE_COUNTS, "categories", "category", "page_count"
)


def category_count_keyed_to_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored pages by category, upsert into an existing table of count records, and return its rows."""
    dataset = Dataset(spark, folder)
    counts = dataset.stored_counts("categories", as_records=True)
    PAGE_CATEGORY_COUNT.run(
        TableSource(dataset.keyed("web_pages")), TableSink(counts, COUNT_RECORDS)
    )
    return read_table_counts(counts, "category", "page_count")


COUNT_RESUMED_AFTER_WRITE_STOP_SQL = CATEGORY_COUNT_KEYED_TO_KEYED_SQL


def count_resumed_after_write_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Inject a mid-write failure into the keyed category count, rerun the job, and return the output rows."""
    dataset = Dataset(spark, folder)
    counts = dataset.stored_counts("categories", as_records=True)
    pages = TableSource(dataset.keyed("web_pages"))
    run_until_injected_failure(
        counts,
        lambda table: PAGE_CATEGORY_COUNT.run(pages, TableSink(table, COUNT_RECORDS)),
    )
    PAGE_CATEGORY_COUNT.run(pages, TableSink(counts, COUNT_RECORDS))
    return read_table_counts(counts, "category", "page_count")


CATEGORY_COUNT_WITH_CONVERTERS_SQL = sql.upsert_counts_sql(
    sql.category_counts_sql("""
        SELECT string_split(line, '|')[2] AS category
        FROM (SELECT page.address || '|' || page.category AS line FROM web_pages) WHERE contains(rtrim(line, '|'), '|')
    """),
    "categories",
    "category",
    "page_count",
)


def category_count_with_converters(spark: SparkSession, folder: str) -> DataFrame:
    """Run the text-based category count between two keyed tables, using source and sink converters."""
    dataset = Dataset(spark, folder)
    counts = dataset.stored_counts("categories", as_records=True)
    pages_as_lines = TableSource(dataset.keyed("web_pages"), converter="page_to_line")
    LINE_CATEGORY_COUNT.run(pages_as_lines, TableSink(counts, COUNT_RECORDS))
    return read_table_counts(counts, "category", "page_count")


FILTERED_COUNT_TO_KEYED_SQL = sql.category_counts_sql(
    sql.government_pages_sql(sql.PAGES_SQL)
)


def filtered_count_to_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Count government pages by category into a new table and return its rows."""
    dataset = Dataset(spark, folder)
    counts = dataset.new_table("counts")
    pages = TableSource(dataset.keyed("web_pages"), filter="government_pages")
    PAGE_CATEGORY_COUNT.run(pages, TableSink(counts, COUNT_RECORDS))
    return read_table_counts(counts, "category", "page_count")


FILTERED_COUNT_TO_TEXT_SQL = sql.sorted_file_sql(
    FILTERED_COUNT_TO_KEYED_SQL, "category"
)


def filtered_count_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Count government pages by category into one sorted file and return the counts."""
    dataset = Dataset(spark, folder)
    output = dataset.text_sink(files=1)
    PAGE_CATEGORY_COUNT.run(
        TableSource(dataset.keyed("web_pages"), filter="government_pages"), output
    )
    return _read_category_counts(output)


VALIDATE_PAGE_LINES_SQL = sql.PARSED_PAGE_LINES_SQL


def validate_page_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every delimited line and quarantine the invalid ones, keyed by file and offset."""
    dataset = Dataset(spark, folder)
    return page_lines.validate_lines(
        dataset.read("page_lines"), dataset.new_table("quarantine")
    )


EXPORT_PAGE_LINES_SQL = r"""
    SELECT page.address || '|' || page.category AS line FROM web_pages WHERE NOT regexp_matches(line, '[\r\n]')
"""


def export_page_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored pages as delimited text for text-only jobs and return the lines written."""
    dataset = Dataset(spark, folder)
    page_lines.export_lines(dataset.keyed("web_pages").scan(), dataset.path("export"))
    return text.read_lines(spark, dataset.path("export")).select("line")


RECONCILE_TEXT_WITH_KEYED_SQL = f"""
    SELECT address, category, coalesce(stored, 0) AS table_count, coalesce(exported, 0) AS text_count
    FROM (SELECT address, category, count(*) AS stored FROM ({sql.PAGES_SQL})
          WHERE address IS NOT NULL AND category IS NOT NULL GROUP BY ALL)
    FULL JOIN (SELECT address, category, count(*) AS exported FROM ({sql.PARSED_PAGE_LINES_SQL})
               WHERE NOT is_bad GROUP BY ALL) USING (address, category)
    WHERE table_count <> text_count
"""


def reconcile_text_with_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the (address, category) pairs whose row counts differ between the delimited export and the table."""
    dataset = Dataset(spark, folder)
    mismatches_df, _ = page_lines.reconcile(
        dataset.entries("web_pages"), dataset.entries("page_lines")
    )
    return mismatches_df
