"""Bulk table import and export: load, dump, backup, restore, sorted export and copy."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.functions.entries import format_entry_line, key_value
from keyloom.functions.json_text import decode, encode
from keyloom.sources import text
from keyloom.sources.connector import FORMAT_NAME, register_format
from keyloom.sources.table import KeyedTable


def load_lines(path: str, table: KeyedTable) -> None:
    """Upsert every line under ``path``, keyed by its 1-based line number across all files in name order."""
    lines = text.read_numbered_lines(table.spark, path)
    table.upsert(lines.select(key_value("line_no", "line")), distinct=True)


def load_files_in_order(numbered_lines: DataFrame, table: KeyedTable) -> None:
    """Upsert lines as if the files were loaded sequentially, with line numbers restarting at 1 in each file.

    ``numbered_lines`` has ``file``, ``line_no`` and ``line``; each stored value includes its file name. Lines that a
    later file would overwrite are never written, so a single upsert handles any number of files.
    """
    entries = numbered_lines.select(
        *key_value("line_no", F.struct("line", "file")), "file"
    )
    table.upsert(entries, order_by=["file"])


def format_dump_records(table: KeyedTable) -> DataFrame:
    """Return each entry's ``key`` and unescaped ``key<TAB>value`` ``line``. Line breaks in values are preserved."""
    entries = table.scan()
    return entries.select("key", format_entry_line(entries).alias("line"))


def dump(table: KeyedTable, output_dir: str) -> DataFrame:
    """Write :func:`format_dump_records` to a new directory and return them. For a restorable copy, use backup."""
    records = format_dump_records(table)
    text.write_lines(records, F.col("line"), output_dir)
    return records


def backup(table: KeyedTable, output_dir: str) -> None:
    """Write exactly one line per entry: the JSON-encoded key and value, separated by a tab."""
    entries = table.scan()
    text.write_lines(entries, _encode_entry(entries), output_dir)


def restore(backup_dir: str, table: KeyedTable) -> None:
    """Upsert the entries of a single backup or sorted export, parsed with the schema of ``table``.

    Identical lines are deduplicated. If a key has conflicting values, as can happen when a directory holds several
    backups, the job fails and nothing is restored.
    """
    key, value = decode_entry(table.version().schema)
    conflict_error = F.raise_error(
        F.concat(
            F.lit("the backup has several values for the key of the line "),
            F.min("line"),
        )
    )
    unique_line = F.when(F.min("line") == F.max("line"), F.min("line")).otherwise(
        conflict_error
    )
    lines = (
        text.read_lines(table.spark, backup_dir)
        .groupBy(key)
        .agg(unique_line.alias("line"))
    )
    table.upsert(lines.select("key", value), distinct=True)


def export_sorted(
    table: KeyedTable, output_dir: str, num_files: int | None = None
) -> None:
    """Write a backup that is globally sorted by value and then by key when its files are read in name order."""
    entries = table.scan()
    text.write_globally_sorted(
        entries, _encode_entry(entries), output_dir, ["value", "key"], num_files
    )


def decode_entry(schema: StructType) -> list[Column]:
    """Parse the ``line`` column of a backup into ``key`` and ``value`` columns."""
    key, value = (F.substring_index("line", "\t", count) for count in (1, -1))
    return key_value(
        decode(key, schema["key"].dataType), decode(value, schema["value"].dataType)
    )


def copy_table(
    spark: SparkSession,
    source: str,
    target: str,
    read_options: Mapping[str, object] | None = None,
    write_options: Mapping[str, object] | None = None,
) -> None:
    """Upsert ``source`` into ``target`` using the ``keyloom`` data source with the given read and write options."""
    reader_options = dict(read_options or {})
    writer_options = dict(write_options or {})
    if "converter" not in reader_options and "converter" not in writer_options:
        writer_options.setdefault("distinct", True)
    register_format(spark)
    entries = (
        spark.read.format(FORMAT_NAME).options(table=source, **reader_options).load()
    )
    entries.write.format(FORMAT_NAME).options(table=target, **writer_options).mode(
        "append"
    ).save()


def _encode_entry(entries: DataFrame) -> Column:
    return F.concat_ws(
        "\t",
        *(
            encode(F.col(name), entries.schema[name].dataType)
            for name in ("key", "value")
        ),
    )
