"""Validate and export ``address|category`` text lines, and reconcile them against a table of pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from keyloom.errors import BadInput
from keyloom.functions.entries import key_value
from keyloom.functions.text import (
    has_line_break,
    is_valid_page_line,
    parse_line_address,
    line_category,
    page_line,
)
from keyloom.plans.tally import JobReport
from keyloom.sources import text
from keyloom.sources.table import KeyedTable
from keyloom.workspace import checkpoint_with_metrics

UNWRITABLE_PAGE = "page does not fit on one line"


def validate_lines(
    lines: DataFrame, quarantine: KeyedTable | None = None, strict: bool = False
) -> DataFrame:
    """Replace the ``line`` column with ``is_bad``, ``address`` and ``category``.

    The other columns must uniquely identify each line, for example by file and offset; invalid lines are upserted into
    ``quarantine`` keyed by those columns. With ``strict``, any invalid line fails the job.
    """
    line = F.col("line")
    location_cols = [name for name in lines.columns if name != "line"]
    invalid_lines = lines.filter(~is_valid_page_line(line))
    if quarantine is not None:
        quarantine.upsert(
            invalid_lines.select(key_value(F.struct(*location_cols), line)),
            distinct=True,
        )
    if strict and (example := invalid_lines.select(location_cols).first()):
        raise BadInput(
            f"bad page lines: {invalid_lines.count()}, one of them at {example.asDict()}"
        )
    return lines.select(
        *location_cols,
        (~is_valid_page_line(line)).alias("is_bad"),
        parse_line_address(line).alias("address"),
        line_category(line).alias("category"),
    )


def export_lines(pages: DataFrame, output_dir: str) -> JobReport:
    """Write one unescaped line per page, skipping and counting pages with a null field or a line break in a field."""
    line = page_line(F.col("value"))
    is_writable = F.coalesce(~has_line_break(line), F.lit(False))
    observation = Observation()
    observed = pages.select(line.alias("line"), is_writable.alias("writable")).observe(
        observation,
        F.count_if("writable").alias("counted"),
        F.count_if(~F.col("writable")).alias(UNWRITABLE_PAGE),
    )
    text.write_lines(observed.filter("writable"), F.col("line"), output_dir)
    return JobReport.logged("page export", **observation.get)


def reconcile(pages: DataFrame, lines: DataFrame) -> tuple[DataFrame, JobReport]:
    """Return the ``address``, ``category`` pairs whose ``table_count`` and ``text_count`` differ, and a job report.

    ``pages`` and ``lines`` are unioned and aggregated instead of joined, so frequent pairs do not cause skew.
    """
    value = F.col("value")
    table_pair = F.when(
        page_line(value).isNotNull(), F.struct("value.address", "value.category")
    )
    text_pair = F.when(
        is_valid_page_line(value),
        F.struct(parse_line_address(value), line_category(value)),
    )
    all_pairs = pages.select(
        table_pair.alias("pair"), F.lit(True).alias("stored")
    ).union(
        lines.select(
            text_pair.cast("struct<address:string,category:string>"), F.lit(False)
        )
    )
    counts = all_pairs.groupBy("pair").agg(
        F.count_if("stored").alias("table_count"),
        F.count_if(~F.col("stored")).alias("text_count"),
    )
    mismatches, metrics = checkpoint_with_metrics(
        counts,
        {
            "counted": F.expr("sum(if(pair IS NULL, 0, table_count + text_count))"),
            "incomplete page": F.expr("sum(if(pair IS NULL, table_count, 0))"),
            "bad page line": F.expr("sum(if(pair IS NULL, text_count, 0))"),
        },
        keep=F.expr("pair IS NOT NULL AND table_count != text_count"),
    )
    return mismatches.select("pair.*", "table_count", "text_count"), JobReport.logged(
        "reconciliation", **metrics
    )
