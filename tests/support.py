"""Helpers for building small test inputs and inspecting results."""

from contextlib import suppress
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom.queries.dataset import PAGE_STRUCT

PAGE_TYPES = ("bigint", PAGE_STRUCT)
COUNT_TYPES = ("string", "bigint")

# The hostnames are synthetic test data.
SIX_PAGES = {
    1: ("http://www.compilers.example.org", "software", 1000),
    2: ("http://www.films.example.com", "streaming", 100),
    3: ("http://www.agency.example.gov", "government", 1000),
    4: ("http://www.example.gov.uk", "government", 1),
    5: ("http://www.bureau.example.gov", "government", 1000),
    6: ("http://www.language.example.org", "software", 1000),
}
SIX_PAGE_COUNTS = {"government": 3, "software": 2, "streaming": 1}


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.table(
        [
            pa.array([row[i] for row in rows], field.type)
            for i, field in enumerate(arrow_schema)
        ],
        schema=arrow_schema,
    )


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(list(rows), schema))


def make_entries_df(spark, entries, types=("bigint", "string")):
    pairs = entries.items() if isinstance(entries, dict) else entries
    return make_df(spark, pairs, f"key {types[0]}, value {types[1]}")


def collect_as_dict(df):
    """Collect a key-value DataFrame into a dict, asserting that its keys are unique."""
    rows = df.select("key", "value").collect()
    entries = dict(rows)
    assert len(entries) == len(rows)
    return entries


def scan_as_dict(table):
    return collect_as_dict(table.scan())


def write_files(folder, files):
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def read_part_files(folder):
    """Return the contents of each part file, sorted by file name."""
    return [path.read_bytes().decode() for path in sorted(Path(folder).glob("part-*"))]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_file_sizes(spark):
    """Return the size in bytes of each shuffle file in a local Spark session, keyed by path."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    sizes = {}
    for path in (
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    ):
        with suppress(FileNotFoundError):
            sizes[path] = path.stat().st_size
    return sizes


def split_words(text):
    for separator in "\t\n\r\f":
        text = text.replace(separator, " ")
    return [word for word in text.split(" ") if word]


def compute_pages_after_puts(pages, puts):
    """Return ``pages`` with the puts upserted in timestamp order, skipping those with a null key or page."""
    sorted_puts = sorted(puts, key=lambda put: (put[1], put[0]))
    return pages | {
        key: page
        for _, _, key, page in sorted_puts
        if key is not None and page is not None
    }
