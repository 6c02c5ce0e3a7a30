from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from keyloom import key_value
from keyloom.errors import OutputExists, SchemaMismatch, TableNotFound
from keyloom.files import ArrowFileSystemClient
from keyloom.queries.drills import (
    InterceptedTable,
    InjectedFailure,
    with_write_failure,
    write_in_flight,
)
from keyloom.sources import table as table_module
from tests.support import (
    COUNT_TYPES,
    collect_as_dict,
    scan_as_dict,
    make_df,
    make_entries_df,
)


def with_concurrent_write(table, concurrent_write):
    """Wrap ``table`` so that ``concurrent_write`` runs during its first write and commits first."""
    pending = [concurrent_write]
    return InterceptedTable(table, lambda: pending and pending.pop()())


def test_upsert_updates_inserts_and_preserves_other_keys(spark, new_table):
    table = new_table({1: "a", 2: "b"})
    for _ in range(2):
        table.upsert(make_entries_df(spark, {2: "B", -3: ""}))
        assert scan_as_dict(table) == {1: "a", 2: "B", -3: ""}
    assert (table.size(), table.is_empty()) == (3, False)


@pytest.mark.parametrize("partitions", [1, 7])
def test_last_write_wins_regardless_of_partitioning(spark, new_table, partitions):
    writes = [
        (1, "z", 1),
        (1, "last", 3),
        (1, "y", 2),
        (2, "tie a", 1),
        (2, "tie b", 1),
    ]
    table = new_table()
    table.upsert(
        make_df(spark, writes, "key bigint, value string, at int").repartition(
            partitions
        ),
        order_by=["at"],
    )
    assert scan_as_dict(table) == {1: "last", 2: "tie b"}


@pytest.mark.parametrize(
    ("key_type", "present", "absent"),
    [
        ("int", -5, 5),
        ("string", "", "x"),
        ("struct<a:string,b:bigint>", ("x", None), ("x", 0)),
    ],
)
def test_put_and_get_single_entries(new_table, key_type, present, absent):
    table = new_table(segments=5).create(key_type, "struct<count:bigint>")
    table.put(present, (1,))
    table.put(present, (2,))
    assert (table.get(present), table.get(absent), table.get(None)) == (
        (2,),
        None,
        None,
    )


def test_segment_scans_partition_table_and_prune_other_segments(spark, new_table):
    table = new_table({key: "old" for key in range(-8, 8)}, segments=4)
    table.upsert(make_entries_df(spark, {-7: "new", 2: "new"}))
    assert collect_as_dict(table.scan([0, 2])) | collect_as_dict(
        table.scan([1, 3])
    ) == scan_as_dict(table)
    assert collect_as_dict(table.scan([])) == {}

    for file in Path(ArrowFileSystemClient(table.path).root).glob(
        "data/*/segment=[023]/*.parquet"
    ):
        file.write_bytes(b"damaged for the test")
    assert collect_as_dict(table.scan([1])) == {
        -7: "new",
        -3: "old",
        1: "old",
        5: "old",
    }
    assert table.get(5) == "old"
    keys_df = make_df(spark, [(-7,), (-7,), (9,), (None,)], "key int")
    assert collect_as_dict(table.get_all(keys_df)) == {-7: "new", 9: None, None: None}


@pytest.mark.parametrize(
    "sizes", [(5, 9, 7, 4000, 8, 6), (9, 5, 4000), (4000, 7, 5, 6)]
)
def test_later_batches_take_precedence_regardless_of_largest_batch_position(
    spark, new_table, sizes
):
    table, expected = new_table(segments=1), {}
    for batch_index, size in enumerate(sizes):
        table.upsert(
            spark.range(size, numPartitions=1).select(
                key_value("id", F.lit(batch_index))
            ),
            distinct=True,
        )
        expected |= dict.fromkeys(range(size), batch_index)
    assert scan_as_dict(table) == expected


def test_cleared_table_remains_usable(spark, new_table):
    table = new_table({1: "a"})
    snapshot_df = table.scan()
    table.clear()
    table.clear()
    assert table.is_empty() and table.scan().dtypes == snapshot_df.dtypes
    assert collect_as_dict(snapshot_df) == {1: "a"}
    table.upsert(make_entries_df(spark, {2: "b"}))
    assert scan_as_dict(table) == {2: "b"}


def test_missing_table_raises(new_table):
    table = new_table()
    for action in (table.scan, table.clear, table.compact):
        with pytest.raises(TableNotFound):
            action()


def test_invalid_types_raise_schema_mismatch(spark, new_table):
    with pytest.raises(SchemaMismatch):
        new_table({1: "a"}).upsert(make_entries_df(spark, {"a": 1}, COUNT_TYPES))
    with pytest.raises(SchemaMismatch):
        new_table().create("double", "string")


@pytest.mark.parametrize("entry", [(None, "a"), (2, None)])
@pytest.mark.parametrize("segments", [1, 3])
def test_null_key_or_value_aborts_entire_write(spark, new_table, entry, segments):
    table = new_table({1: "a"}, segments=segments)
    with pytest.raises(PySparkException, match="no null key or value"):
        table.upsert(make_entries_df(spark, [(1, "b"), entry]))
    assert scan_as_dict(table) == {1: "a"}


def test_task_failure_during_write_preserves_existing_entries(spark, new_table):
    table = new_table({0: "old"})
    failing_value = F.when(F.col("id") < 999, "new").otherwise(F.raise_error("lost"))
    with pytest.raises(Exception, match="lost|TASK_WRITE_FAILED"):
        table.upsert(
            spark.range(1000, numPartitions=4).select(key_value("id", failing_value)),
            distinct=True,
        )
    assert scan_as_dict(table) == {0: "old"}


def test_concurrent_upserts_do_not_lose_updates(spark, new_table):
    table = new_table({1: "old", 2: "old"})
    slow_writer = with_concurrent_write(
        table, lambda: table.upsert(make_entries_df(spark, {2: "fast", 3: "fast"}))
    )
    slow_writer.upsert(make_entries_df(spark, {3: "slow", 4: "slow"}))
    assert scan_as_dict(table) == {1: "old", 2: "fast", 3: "slow", 4: "slow"}


def test_resegment_preserves_entries_and_applies_to_later_reads_and_writes(
    spark, new_table
):
    entries = {key: str(key) for key in range(-6, 30)}
    table = new_table(entries, segments=8)
    with pytest.raises(InjectedFailure):
        with_write_failure(table).resegment(3)
    assert (table.version().segments, scan_as_dict(table)) == (8, entries)

    table.resegment(20)
    table.upsert(make_entries_df(spark, {29: "new"}))
    assert scan_as_dict(table) == entries | {29: "new"}
    assert all(row.segment == row.key % 20 for row in table.scan().collect())
    assert table.get(-6) == "-6"


@pytest.mark.parametrize("segments", [2, 3])
@pytest.mark.parametrize("upsert_is_slower", [False, True])
def test_upsert_is_preserved_by_concurrent_rewrite(
    spark, new_table, segments, upsert_is_slower
):
    table = new_table({4: "old", 5: "old"}, segments=2)
    updates_df = make_entries_df(spark, {5: "new"})
    if upsert_is_slower:
        with_concurrent_write(table, lambda: table.resegment(segments)).upsert(
            updates_df
        )
    else:
        with_concurrent_write(table, lambda: table.upsert(updates_df)).resegment(
            segments
        )
    assert sorted(table.scan().collect()) == [
        (4, "old", 4 % segments),
        (5, "new", 5 % segments),
    ]


@pytest.mark.parametrize("segments", [1, 3])
def test_rewrite_does_not_restart_on_concurrent_writes(
    spark, new_table, monkeypatch, segments
):
    monkeypatch.setattr(table_module, "MAX_BATCHES", 2)
    entries = {key: f"value {key}" for key in range(3000)}
    table = new_table(entries, segments=1)
    table.put(0, "before")
    contended_table = with_concurrent_write(
        table, lambda: [table.put(key, "during") for key in (0, 1)]
    )
    contended_table.resegment(segments)

    base_batch, delta_batch = table.version().batches
    assert delta_batch.size < base_batch.size / 4
    assert (table.version().segments, scan_as_dict(table)) == (
        segments,
        entries | {0: "during", 1: "during"},
    )


def test_upsert_supports_non_orderable_values(spark, new_table):
    table = new_table()
    table.upsert(
        spark.range(3).selectExpr("0L AS key", "map('at', id) AS value", "-id AS at"),
        order_by=["at"],
    )
    assert scan_as_dict(table) == {0: {"at": 0}}


def test_compaction_does_not_restore_concurrently_cleared_entries(new_table):
    table = new_table({1: "a"})
    with_concurrent_write(table, table.clear).compact()
    assert table.is_empty()


def test_small_upserts_are_compacted_without_rewriting_base_batch(
    spark, new_table, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_BATCHES", 3)
    expected = {key: f"value {key}" for key in range(3000)}
    table = new_table(expected, segments=1)
    base_batch = table.version().batches[0]
    for step in range(6):
        updates = {step % 2: f"step {step}", 5000 + step: "new"}
        table.upsert(make_entries_df(spark, updates), distinct=True)
        expected |= updates
    version = table.version()
    assert len(version.batches) <= 3 and version.batches[0] == base_batch
    assert scan_as_dict(table) == expected

    obsolete_folders = table.retired_folders(version.number)
    assert obsolete_folders and not any(
        batch.name in folder for batch in version.batches for folder in obsolete_folders
    )


def test_attached_parquet_acts_as_table_without_modifying_source_files(
    spark, new_table, tmp_path
):
    export_path = str(tmp_path / "export")
    make_df(spark, [(1, "a"), (2, "b")], "id bigint, text string").write.parquet(
        export_path
    )
    table = new_table().attach(export_path, "id", "upper(text)")
    with pytest.raises(OutputExists):
        table.attach(export_path, "id", "text")

    table.upsert(make_entries_df(spark, {2: "new"}))
    assert (scan_as_dict(table), collect_as_dict(table.scan([1]))) == (
        {1: "A", 2: "new"},
        {1: "A"},
    )
    table.compact()
    assert scan_as_dict(table) == {1: "A", 2: "new"}
    assert not any(
        "export" in folder for folder in table.retired_folders(table.version().number)
    )
    assert sorted(spark.read.parquet(export_path).collect()) == [(1, "a"), (2, "b")]


def test_purge_keeps_only_current_entries_and_recovers_from_failure(spark, new_table):
    table = new_table({1: "a", 2: "b"})
    other_table = new_table({1: "a"})
    table.upsert(make_entries_df(spark, {2: "new"}))
    other_table.clear()
    with pytest.raises(InjectedFailure):
        with_write_failure(table).purge()
    assert table.stored_records() == 5
    for _ in range(2):
        assert (table.purge(), table.stored_records(), scan_as_dict(table)) == (
            [],
            2,
            {1: "a", 2: "new"},
        )

    table.clear()
    assert (table.purge(), table.stored_records(), other_table.stored_records()) == (
        [],
        0,
        1,
    )
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        table.scan(version=table.version(1)).collect()
    table.put(3, "c")
    assert scan_as_dict(table) == {3: "c"}


def test_purge_skips_attached_data_in_flight_writes_and_files_from_other_runs(
    spark, new_table, tmp_path, monkeypatch
):
    make_entries_df(spark, {1: "a"}).write.parquet(export_path := f"{tmp_path}/export")
    table = new_table().attach(export_path, "key", "value")
    table.put(1, "from another run")
    monkeypatch.setattr(table_module, "_written_folders", {})
    with write_in_flight(table, lambda handle: handle.put(2, "late")):
        (skipped_folder,) = table.purge()
    assert scan_as_dict(table) == {1: "from another run", 2: "late"}
    assert (
        spark.read.parquet(skipped_folder).count(),
        spark.read.parquet(export_path).count(),
    ) == (1, 1)
