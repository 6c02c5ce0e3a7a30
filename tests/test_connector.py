import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow.fs import FSSpecHandler, PyFileSystem
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom import CONVERTERS, FILTERS, Converter, EntryFilter, Rule, register_format
from keyloom.errors import KeyloomError, TableNotFound, UnknownPlugin
from keyloom.files import ArrowFileSystemClient
from keyloom.jobs.transfer import copy_table
from keyloom.sources import connector
from keyloom.sources.connector import TableReader, TableWriter
from tests.odd_data import PAGES
from tests.support import (
    COUNT_TYPES,
    PAGE_TYPES,
    SIX_PAGES,
    collect_as_dict,
    scan_as_dict,
    make_entries_df,
)

EDGE_CASE_PAGES = dict(enumerate(PAGES))


@pytest.fixture(autouse=True)
def registered(spark):
    register_format(spark)


def write(df, table, mode="append", **options):
    df.write.format("keyloom").options(**options).mode(mode).save(table.path)


def read(table, **options):
    return (
        table.spark.read.format("keyloom").options(table=table.path, **options).load()
    )


@pytest.mark.parametrize(("read_batch", "write_batch"), [(1, 1), (5000, 4)])
def test_copy_is_independent_of_batch_size(spark, new_table, read_batch, write_batch):
    source = new_table(EDGE_CASE_PAGES, PAGE_TYPES)
    target = new_table()
    copy_table(
        spark,
        source.path,
        target.path,
        {"read_batch": read_batch},
        {"write_batch": write_batch},
    )
    assert scan_as_dict(target) == EDGE_CASE_PAGES


@pytest.mark.parametrize(
    ("key_type", "keys"),
    [
        ("bigint", [-1, 2, 3]),
        ("string", ["", "a", "b"]),
        ("struct<a:string,b:string>", [("", None), (None, ""), ("", "")]),
    ],
)
def test_connector_and_table_api_are_consistent(spark, new_table, key_type, keys):
    types, (unchanged_key, updated_key, duplicate_key) = (key_type, "string"), keys
    table = new_table({unchanged_key: "old", updated_key: "old"}, types, segments=3)
    writes = [
        (duplicate_key, "z"),
        (updated_key, "new"),
        (duplicate_key, "y"),
        (duplicate_key, "x"),
        (duplicate_key, "last"),
    ]
    write(make_entries_df(spark, writes, types).coalesce(2), table)

    expected = {unchanged_key: "old", updated_key: "new", duplicate_key: "last"}
    assert scan_as_dict(table) == collect_as_dict(read(table, read_batch=1)) == expected
    assert table.get(duplicate_key) == "last"
    assert collect_as_dict(read(table, version=1)) == {
        unchanged_key: "old",
        updated_key: "old",
    }


def test_overwrite_replaces_data_without_affecting_existing_snapshot(spark, new_table):
    table = new_table({1: "a"})
    snapshot_df = read(table)
    write(make_entries_df(spark, {2: "b"}), table, "overwrite")
    assert (collect_as_dict(snapshot_df), scan_as_dict(table)) == ({1: "a"}, {2: "b"})


def test_failed_write_leaves_table_unchanged(spark, new_table):
    table = new_table({1: "a"})
    with pytest.raises(PySparkException, match="no null key or value"):
        write(make_entries_df(spark, [(1, "b"), (None, "c")]), table)
    assert scan_as_dict(table) == {1: "a"}


def test_ignores_files_from_incomplete_task_attempts(spark, new_table):
    table = new_table()
    write(make_entries_df(spark, {1: "a"}), table, distinct=True)
    (file,) = Path(ArrowFileSystemClient(table.path).root).glob("data/*/*/*.parquet")
    file.with_name(f"_{file.name}").write_bytes(file.read_bytes())
    assert scan_as_dict(table) == collect_as_dict(read(table)) == {1: "a"}


@pytest.mark.parametrize(
    ("options", "tasks", "keys"),
    [
        ({}, 8, range(32)),
        ({"splitter": "take_turns"}, 1, range(32)),
        ({"splitter": "halves"}, 2, range(32)),
        ({"splitter": "balance_sizes"}, 1, range(32)),
        ({"segments": "1,5"}, 2, range(1, 32, 4)),
        ({"segments": ""}, 1, []),
    ],
)
def test_splits_cover_each_segment_once(spark, new_table, options, tasks, keys):
    table = new_table(segments=8)
    table.upsert(
        spark.range(32, numPartitions=1).selectExpr("id AS key", "'v' AS value"),
        distinct=True,
    )
    reader = TableReader(table.path, {"read_batch": "3", **options})
    partitions = reader.partitions()
    batches = [batch for partition in partitions for batch in reader.read(partition)]
    assert len(partitions) == tasks and all(len(batch) <= 3 for batch in batches)
    assert sorted(key for batch in batches for key in batch["key"].to_pylist()) == list(
        keys
    )


def test_invalid_options_fail_before_reading(spark, new_table):
    path = new_table().create("bigint", "string").path
    for table_path, options, expected_error in [
        (f"{path}-absent", {}, TableNotFound),
        (path, {"read_batch": "0"}, KeyloomError),
        *(
            (path, {plugin_type: "unheard_of"}, UnknownPlugin)
            for plugin_type in ("filter", "converter", "splitter")
        ),
    ]:
        with pytest.raises(expected_error):
            TableReader(table_path, options)
    with pytest.raises(PySparkException, match="option 'table'"):
        spark.read.format("keyloom").load()


def test_paths_without_scheme_resolve_against_session_filesystem(spark, new_table):
    table_dir = ArrowFileSystemClient(new_table({1: "a"}).path).root
    for path in (table_dir, os.path.relpath(table_dir)):
        assert collect_as_dict(spark.read.format("keyloom").load(path)) == {1: "a"}


def test_custom_filter_is_available_on_executors(spark, new_table):
    FILTERS.register(
        "low_keys",
        EntryFilter(
            Rule(lambda key, _: key < 3, lambda key, _: pa.compute.less(key, 3))
        ),
    )
    register_format(spark)
    assert sorted(
        collect_as_dict(read(new_table(SIX_PAGES, PAGE_TYPES), filter="low_keys"))
    ) == [1, 2]


def test_writer_converts_in_batches_and_writes_single_row_group(new_table, monkeypatch):
    batch_sizes, table = [], new_table()
    CONVERTERS.register(
        "watched",
        Converter(
            value=Rule(
                F.upper, lambda values: batch_sizes.append(len(values)) or values
            )
        ),
    )
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    options = {"converter": "watched", "write_batch": "2", "num_segments": "1"}
    writer = TableWriter(
        table.path,
        options,
        StructType.fromDDL("key bigint, value string"),
        overwrite=False,
    )
    batch_sizes.clear()

    entries = pa.record_batch({"key": range(5), "value": list("abcde")})
    writer.commit([writer.write(iter([entries[:1], entries[1:4], entries[4:]]))])
    (file,) = Path(ArrowFileSystemClient(table.path).root).glob("data/*/*/*")
    assert (
        batch_sizes,
        pq.read_metadata(file).num_row_groups,
        scan_as_dict(table),
    ) == ([2, 2, 1], 1, dict(enumerate("abcde")))


def write_in_one_task(table, batches, monkeypatch, **options):
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    writer = TableWriter(
        table.path,
        options,
        StructType.fromDDL("key bigint, value string"),
        overwrite=False,
    )
    writer.commit([writer.write(iter(batches))])
    return list(Path(ArrowFileSystemClient(table.path).root).glob("data/*/*/*"))


def generate_megabyte_batches(num_batches):
    for start in range(0, num_batches * 1000, 1000):
        keys = range(start, start + 1000)
        yield pa.record_batch(
            {"key": keys, "value": [os.urandom(500).hex() for _ in keys]}
        )


def track_arrow_memory(batches, memory_samples):
    """Yield each batch, appending the bytes Arrow has allocated above the initial baseline to ``memory_samples``."""
    baseline_bytes = pa.total_allocated_bytes()
    for batch in batches:
        memory_samples.append(pa.total_allocated_bytes() - baseline_bytes)
        yield batch


def test_write_task_uses_bounded_memory_and_writes_one_file_per_segment(
    new_table, monkeypatch
):
    table, memory_samples = new_table(), []
    batches = track_arrow_memory(generate_megabyte_batches(96), memory_samples)
    files = write_in_one_task(
        table, batches, monkeypatch, num_segments="3", distinct="true"
    )
    assert max(memory_samples) < 32 << 20 and (len(files), table.size()) == (3, 96_000)


@pytest.mark.parametrize("attached", [False, True])
def test_read_task_uses_bounded_memory_for_large_file(new_table, tmp_path, attached):
    pq.write_table(
        pa.Table.from_batches(generate_megabyte_batches(96)), tmp_path / "large.parquet"
    )
    table = new_table(segments=1).attach(f"{tmp_path}/large.parquet", "key", "value")
    memory_samples = []
    if not attached:
        table.compact()
    reader = TableReader(table.path, {"read_batch": "1000"})
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    assert (
        sum(map(len, track_arrow_memory(batches, memory_samples))) == 96_000
        and max(memory_samples) < 16 << 20
    )


def test_last_write_wins_across_row_groups_when_segments_exceed_open_file_limit(
    new_table, monkeypatch
):
    monkeypatch.setattr(connector, "WRITE_BUFFER_BYTES", 1)
    monkeypatch.setattr(connector, "MAX_OPEN_FILES", 2)
    table = new_table()
    batches = (
        pa.record_batch({"key": range(4), "value": [value] * 4}) for value in "zab"
    )
    assert (
        len(
            write_in_one_task(
                table, batches, monkeypatch, num_segments="4", write_batch="4"
            )
        )
        == 2 + 2 * 3
    )
    assert (
        scan_as_dict(table)
        == collect_as_dict(read(table))
        == dict.fromkeys(range(4), "b")
    )


def test_file_opens_scale_linearly_with_file_count(spark, new_table):
    class OpenTrackingHandler(FSSpecHandler):
        """Local file system handler that records the path of each opened file."""

        def get_type_name(self):
            return "counting"

        def get_file_info(self, paths):
            return self.fs.get_file_info(paths)

        def open_input_file(self, path):
            opened_paths.append(path)
            return self.fs.open_input_file(path)

    opened_paths, table = [], new_table()
    write(
        spark.range(64, numPartitions=16).selectExpr("id % 6 AS key", "id AS value"),
        table,
        num_segments=1,
    )
    reader = TableReader(table.path, {})
    (partition,) = reader.partitions()
    reader._files.fs = PyFileSystem(OpenTrackingHandler(reader._files.fs))
    assert sorted(
        value
        for batch in reader.read(partition)
        for value in batch["value"].to_pylist()
    ) == [*range(58, 64)]
    assert len(set(opened_paths)) == 16 and len(opened_paths) <= 2 * 16


def test_read_options_apply_to_attached_tables(spark, new_table, tmp_path):
    make_entries_df(spark, SIX_PAGES, PAGE_TYPES).toDF("id", "page").write.parquet(
        f"{tmp_path}/export"
    )
    table = new_table().attach(f"{tmp_path}/export", "id", "page")
    table.upsert(make_entries_df(spark, {1: SIX_PAGES[4], 5: SIX_PAGES[2]}, PAGE_TYPES))
    result_df = read(
        table, filter="government_pages", splitter="halves", read_batch=1, segments="1"
    )
    assert collect_as_dict(result_df) == {1: SIX_PAGES[4], 3: SIX_PAGES[3]}
    with pytest.raises(KeyloomError, match="only Spark"):
        TableReader(new_table().attach(f"{tmp_path}/export", "id + 1", "page").path, {})


@pytest.mark.parametrize(
    ("plugin", "entries", "types"),
    [
        (FILTERS.get("government_pages"), EDGE_CASE_PAGES, PAGE_TYPES),
        (FILTERS.get("government_hosts"), EDGE_CASE_PAGES, PAGE_TYPES),
        (CONVERTERS.get("page_to_line"), EDGE_CASE_PAGES, PAGE_TYPES),
        (CONVERTERS.get("page_to_host"), EDGE_CASE_PAGES, PAGE_TYPES),
        (CONVERTERS.get("text_line"), {1: 2}, ("int", "int")),
        (CONVERTERS.get("plain_count"), {"a": 2}, ("string", "int")),
        (CONVERTERS.get("count_to_record"), {"a": 2}, COUNT_TYPES),
        (
            CONVERTERS.get("record_to_count"),
            {"a": (2,)},
            ("string", "struct<count:bigint>"),
        ),
    ],
)
def test_builtin_plugins_match_between_spark_and_arrow(spark, plugin, entries, types):
    input_df = make_entries_df(spark, entries, types)
    (batch,) = input_df.toArrow().combine_chunks().to_batches()
    arrow_result_df = spark.createDataFrame(
        pa.Table.from_batches([plugin.apply_to_batch(batch)])
    )
    assert arrow_result_df.dtypes == plugin.apply(input_df).dtypes
    assert collect_as_dict(arrow_result_df) == collect_as_dict(plugin.apply(input_df))


def test_rule_without_arrow_implementation_raises():
    with pytest.raises(KeyloomError, match="on_arrays"):
        Rule(F.upper).compute(pa.array(["a"]))
