"""Queries that count, validate and split a table of mixed record types."""

from __future__ import annotations

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.jobs import mixed
from keyloom.queries import sql
from keyloom.queries.categories import COUNT_RECORDS
from keyloom.queries.dataset import Dataset, read_table_counts, read_sink_counts
from keyloom.sources.endpoints import TableSink, TableSource


def _json_string_sql(target: str, field: str) -> str:
    return f"CASE WHEN target = '{target}' AND json_type(record, '{field}') = 'VARCHAR' THEN record ->> '{field}' END"


def _json_integer_sql(target: str, field: str) -> str:
    return f"""CASE WHEN target = '{target}' AND json_type(record, '{field}') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(record ->> '{field}' AS BIGINT) END"""


SPLIT_MIXED_BY_TYPE_SQL = f"""
    SELECT entry_key, target,
           {_json_string_sql("webpage", "address")} AS address,
           {_json_string_sql("webpage", "category")} AS category,
           {_json_integer_sql("webpage", "accessCount")} AS access_count,
           {_json_string_sql("simple", "value")} AS simple_value,
           {_json_integer_sql("stats", "count")} AS stats_count
    FROM (SELECT entry_key, CASE WHEN json_valid(payload) THEN payload END AS record,
                 CASE WHEN value_type IN ('webpage', 'simple', 'stats') AND json_type(record) = 'OBJECT'
                      THEN value_type ELSE 'rejected' END AS target
          FROM mixed_entries)
"""


def split_mixed_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Split mixed records into one typed table per record type plus a quarantine table, and return their union."""
    dataset = Dataset(spark, folder)
    entries = dataset.entries("mixed_entries")
    typed_tables = {
        name: dataset.new_table(name, "mixed_entries") for name in mixed.RECORD_FIELDS
    }
    quarantine = dataset.new_table(mixed.REJECTED_TYPE)
    mixed.split_by_type(entries, typed_tables, quarantine)

    projections = {
        "webpage": ["value.*"],
        "simple": ["value.value AS simple_value"],
        "stats": ["value.count AS stats_count"],
    }
    output_dfs = [
        table.scan().selectExpr(
            "key AS entry_key", f"'{name}' AS target", *projections.get(name, [])
        )
        for name, table in {**typed_tables, mixed.REJECTED_TYPE: quarantine}.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), output_dfs
    )


LABEL_MIXED_ENTRIES_SQL = f"""
    SELECT entry_key, coalesce(category, simple_value) AS label FROM ({SPLIT_MIXED_BY_TYPE_SQL})
"""


def label_mixed_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Return each mixed record's label (null if it has none), to trace a count back to its source entries."""
    return mixed.with_label(Dataset(spark, folder).entries("mixed_entries")).selectExpr(
        "key AS entry_key", "label"
    )


_LABEL_COUNTS = f"""
    SELECT label, count(*) AS entry_count FROM ({LABEL_MIXED_ENTRIES_SQL}) WHERE label IS NOT NULL GROUP BY label
"""
MIXED_COUNT_TO_KEYED_SQL = sql.upsert_counts_sql(
    _LABEL_COUNTS, "categories", "label", "entry_count"
)


def mixed_count_to_keyed(spark: SparkSession, folder: str) -> DataFrame:
    """Count labels across record types, upsert into an existing table of count records, and return its rows."""
    dataset = Dataset(spark, folder)
    counts = dataset.stored_counts("categories", as_records=True)
    mixed.LABEL_COUNT.run(
        TableSource(dataset.keyed("mixed_entries")), TableSink(counts, COUNT_RECORDS)
    )
    return read_table_counts(counts, "label", "entry_count")


MIXED_COUNT_TO_TEXT_SQL = sql.sorted_file_sql(_LABEL_COUNTS, "label")


def mixed_count_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Count labels across record types into one sorted file and return the counts."""
    dataset = Dataset(spark, folder)
    output = dataset.text_sink(files=1)
    mixed.LABEL_COUNT.run(TableSource(dataset.keyed("mixed_entries")), output)
    return read_sink_counts(output, "label", "entry_count").select(
        "label", "entry_count", "line_no"
    )


ALLOW_LISTED_COUNT_SQL = f"""
    SELECT *, CASE WHEN bool_and(allowed) OVER () THEN (SELECT count(*) FROM ({_LABEL_COUNTS})) ELSE 0 END
              AS output_entries
    FROM (SELECT value_type, count(*) AS entry_count, value_type IS NOT DISTINCT FROM 'simple' AS allowed
          FROM mixed_entries GROUP BY value_type)
"""


def allow_listed_count(
    spark: SparkSession, folder: str, allowed: tuple[str, ...] = ("simple",)
) -> DataFrame:
    """Run the label count with a type allowlist check and return per-type counts and the output row count."""
    dataset = Dataset(spark, folder)
    counts = dataset.new_table("counts").create("string", "struct<count:bigint>")
    source = TableSource(dataset.keyed("mixed_entries"))
    with suppress(mixed.TypesNotAllowed):
        mixed.LABEL_COUNT.run(
            mixed.TypeAllowlistSource(source, allowed), TableSink(counts, COUNT_RECORDS)
        )
    type_counts_df = mixed.count_record_types(source.read(), allowed)
    return type_counts_df.withColumn(
        "output_entries", F.lit(counts.size()).cast("bigint")
    )
