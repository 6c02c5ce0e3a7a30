"""Parse, sum and import the ``word<TAB>count`` files written by counting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.functions.text import parse_line_count, parse_line_word
from keyloom.plans.tally import JobReport, Tally
from keyloom.sources.endpoints import TableSink, TextSource
from keyloom.sources.table import KeyedTable

BAD_COUNT_LINE = "bad count line"


def _parse_count_lines(lines: DataFrame) -> DataFrame:
    parsed_df = lines.withColumn("count", parse_line_count(F.col("value")))
    return parsed_df.withColumn(
        "label", F.when(F.col("count").isNotNull(), parse_line_word(F.col("value")))
    )


COUNT_LINE_SUM = Tally(
    "count file sum", _parse_count_lines, BAD_COUNT_LINE, "sum(count)"
)
_LAST_COUNT_LINE = Tally(
    "count file import", _parse_count_lines, BAD_COUNT_LINE, "max_by(count, position)"
)


def import_counts(
    spark: SparkSession,
    path: str,
    table: KeyedTable,
    quarantine: KeyedTable | None = None,
) -> JobReport:
    """Upsert the counts from the files under ``path``, keeping the last line for each word in file name order."""
    return _LAST_COUNT_LINE.run(
        TextSource(spark, path, positions=True), TableSink(table), quarantine
    )


def parse_count_output(lines: DataFrame, label_col: str, count_col: str) -> DataFrame:
    """Split text sink output into label and count columns on the last tab, since the label may itself contain tabs."""
    count_text = F.substring_index("line", "\t", -1)
    label_text = F.left("line", F.length("line") - F.length(count_text) - 1)
    return lines.withColumns(
        {label_col: label_text, count_col: count_text.cast("bigint")}
    )
