"""Load a folder of Parquet tables in the formats that jobs read, without adding, modifying or dropping rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.files import HadoopFileSystemClient
from keyloom.jobs.count_files import parse_count_output
from keyloom.sources import text
from keyloom.sources.endpoints import TextSink, TextSource
from keyloom.sources.table import KeyedTable
from keyloom.sources.versions import DEFAULT_SEGMENTS
from keyloom.workspace import new_folder_path

PAGE_STRUCT = "struct<address:string,category:string,access_count:bigint>"
LINES_SCHEMA = "file_id bigint, byte_offset bigint, line string"
SCHEMAS = {
    "web_pages": f"entry_key bigint, page {PAGE_STRUCT}",
    "page_puts": f"put_id bigint, put_at timestamp, entry_key bigint, page {PAGE_STRUCT}",
    "page_gets": "get_id bigint, asked_at timestamp, entry_key bigint",
    "phrases": "entry_key bigint, phrase string",
    "text_lines": LINES_SCHEMA,
    "page_lines": LINES_SCHEMA,
    "count_lines": LINES_SCHEMA,
    "stored_counts": "cache_name string, entry_key string, amount bigint",
    "mixed_entries": "entry_key bigint, value_type string, payload string",
    "caches": "cache_id bigint, cache_name string, num_segments int, stopped_servers array<string>",
    "segment_owners": "cache_id bigint, server string, segment int",
    "replica_entries": (
        f"cache_id bigint, server string, segment int, entry_key bigint, entry_version bigint, page {PAGE_STRUCT}"
    ),
}
# Key and value expressions for the tables that can be read as key-value entries.
ENTRY_COLUMNS = {
    "web_pages": ("entry_key", "page"),
    "phrases": ("entry_key", "phrase"),
    "mixed_entries": ("entry_key", "struct(value_type, payload)"),
    "text_lines": ("file_id", "line"),
    "page_lines": ("file_id", "line"),
}
# Target input bytes per segment for tables that scale with their input. They get at least DEFAULT_SEGMENTS.
SEGMENT_BYTES = 1 << 30


class Dataset:
    """The ``NAME.parquet`` input tables in ``folder``, plus a new workspace for derived output."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder
        self._workspace = new_folder_path(spark, "run")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.parquet(name))

    def entries(self, name: str) -> DataFrame:
        return self.read(name).selectExpr(*ENTRY_COLUMNS[name]).toDF("key", "value")

    def size(self, name: str) -> int:
        return HadoopFileSystemClient(self.spark, self._folder).size(self.parquet(name))

    def path(self, name: str) -> str:
        return f"{self._workspace}/{name}"

    def new_table(self, name: str, input_name: str | None = None) -> KeyedTable:
        """Return a handle to a keyed table not yet created, with a segment count based on the size of ``input_name``.

        The default is one segment, for summary and quarantine tables that are always read in full. This does not
        limit read or write parallelism.
        """
        return KeyedTable(
            self.spark,
            self.path(name),
            self.segments_for(input_name) if input_name else 1,
        )

    def segments_for(self, name: str) -> int:
        return max(self.size(name) // SEGMENT_BYTES + 1, DEFAULT_SEGMENTS)

    def keyed(self, name: str, value: str | None = None) -> KeyedTable:
        """Return a keyed table backed by the input's Parquet files, without copying them."""
        key, default_value = ENTRY_COLUMNS[name]
        return self.new_table(name, name).attach(
            self.parquet(name), key, value or default_value, SCHEMAS[name]
        )

    def segmented(self, name: str, num_segments: int | None = None) -> KeyedTable:
        """Copy the input into a new keyed table partitioned into segments."""
        table = KeyedTable(
            self.spark, self.path(name), num_segments or self.segments_for(name)
        )
        table.upsert(self.entries(name), distinct=True)
        return table

    def stored_counts(self, cache_name: str, as_records: bool = False) -> KeyedTable:
        """Return an output table seeded with the ``stored_counts`` rows for ``cache_name``."""
        table = self.new_table(
            cache_name, "stored_counts" if cache_name == "words" else None
        )
        value = "struct(amount AS count)" if as_records else "amount"
        predicate = f"cache_name = '{cache_name}'"
        return table.attach(
            self.parquet("stored_counts"),
            "entry_key",
            value,
            SCHEMAS["stored_counts"],
            predicate,
        )

    def text_folder(self, name: str, in_order: bool = False) -> str:
        """Write the lines as text files and return the folder. ``in_order`` sorts them globally by file and offset."""
        lines_df = self.read(name)
        folder = self.path(name)
        if in_order:
            text.write_globally_sorted(
                lines_df, F.col("line"), folder, ["file_id", "byte_offset"]
            )
        else:
            text.write_lines(lines_df, F.col("line"), folder)
        return folder

    def text_source(self, name: str) -> TextSource:
        return TextSource(self.spark, self.text_folder(name))

    def text_sink(self, files: int | None = None) -> TextSink:
        return TextSink(self.spark, self.path("output"), files)

    def parquet(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"


def read_table_records(table: KeyedTable) -> DataFrame:
    """Read ``table`` as ``entry_key`` plus one column per field of the value struct."""
    return table.scan().selectExpr("key AS entry_key", "value.*")


def read_table_counts(table: KeyedTable, label_col: str, count_col: str) -> DataFrame:
    """Read a table of plain counts or count records, using the given column names."""
    df = table.scan()
    return df.select(
        "key", "value" if df.dtypes[1][1] == "bigint" else "value.count"
    ).toDF(label_col, count_col)


def read_sink_counts(sink: TextSink, label_col: str, count_col: str) -> DataFrame:
    """Read back the counts written by ``sink``, with the ``file`` and ``line_no`` of each row."""
    return parse_count_output(
        text.read_numbered_lines(sink.spark, sink.folder, per_file=True),
        label_col,
        count_col,
    )
