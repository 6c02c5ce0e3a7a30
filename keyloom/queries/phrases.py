"""Queries for phrase length histograms, histogram reports and random phrase generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.jobs import phrases, transfer
from keyloom.queries.dataset import Dataset
from keyloom.sources import text
from keyloom.workspace import checkpoint


def _histogram_sql(table: str, column: str) -> str:
    return f"""
        SELECT (CASE WHEN {column} = '' THEN 1 WHEN rtrim({column}, ' ') = '' THEN 0
                     ELSE len(string_split(rtrim({column}, ' '), ' ')) END)::INT AS n_words,
               count(*) AS phrase_count, (SELECT count(*) FROM {table}) AS total_phrases
        FROM {table} GROUP BY n_words
    """


PHRASE_LENGTH_HISTOGRAM_SQL = _histogram_sql("phrases", "phrase")


def phrase_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count the phrases in the keyed table by length in words, along with the overall total."""
    return phrases.build_length_histogram(
        Dataset(spark, folder).keyed("phrases").scan()
    )


LOAD_AND_REPORT_PHRASES_SQL = f"""
    SELECT 1 AS line_no, 'TOTAL PHRASES ANALYZED: ' || count(*) || '. HISTOGRAM:' AS line FROM text_lines
    UNION ALL
    SELECT (1 + row_number() OVER (ORDER BY n_words))::INT,
           printf('%-3d', n_words) || ' word phrases:' || repeat('*', phrase_count - 1) || '(' || phrase_count || ')'
    FROM ({_histogram_sql("text_lines", "line")})
"""


def load_and_report_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Load phrase files into a keyed table, write a text histogram of phrase lengths, and return the report lines."""
    dataset = Dataset(spark, folder)
    input_folder = dataset.text_folder("text_lines")
    table = dataset.new_table("phrases", "text_lines")
    transfer.load_lines(input_folder, table)
    report_df = phrases.format_histogram_report(table.scan())
    phrases.write_report(report_df, dataset.path("report"))
    return report_df


def generate_phrases(
    spark: SparkSession, folder: str, count: int | None = None, seed: int = 0
) -> DataFrame:
    """Write ``count`` random phrases built from the stored vocabulary, defaulting to the number of stored phrases."""
    dataset = Dataset(spark, folder)
    stored_df = dataset.entries("phrases")
    num_phrases = stored_df.count() if count is None else count
    generated_df = checkpoint(
        phrases.generate_random_phrases(
            phrases.get_distinct_words(stored_df), num_phrases, seed
        )
    )
    text.write_lines(generated_df, F.col("value"), dataset.path("generated"))
    return generated_df.toDF("entry_key", "phrase")
