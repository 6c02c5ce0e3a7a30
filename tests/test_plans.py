"""Check the physical plan properties that jobs need in order to scale."""

import re
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from keyloom import (
    FILTERS,
    EntryFilter,
    KeyedTable,
    KeyloomError,
    Rule,
    TableSink,
    TableSource,
)
from keyloom.jobs import mixed, phrases, replicas, traffic, words
from keyloom.operators import skew
from keyloom.queries.dataset import SCHEMAS, Dataset
from keyloom.session import clone_session
from keyloom.sources.table import BYTES_PER_HELD_KEY, OVERLAY_BYTES_SETTING
from keyloom.sources.text import read_numbered_lines
from keyloom.workspace import new_folder_path, get_shared_folder
from tests.support import (
    PAGE_TYPES,
    SIX_PAGES,
    scan_as_dict,
    make_df,
    make_entries_df,
    get_physical_plan,
    write_files,
)


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_segment_and_entry_filters_are_pushed_down(new_table):
    entries_df = TableSource(
        new_table(SIX_PAGES, PAGE_TYPES, 4), "government_pages", segments=[1, 3]
    ).read()
    plan = get_physical_plan(entries_df)
    assert re.search(r"PartitionFilters: \[segment#\d+ IN \(1,3\)\]", plan)
    assert "StringContains(value.address,gov)" in plan
    assert count_shuffles(entries_df) == 0


def test_scan_after_small_upsert_does_not_shuffle(spark, new_table):
    table = new_table(SIX_PAGES, PAGE_TYPES)
    table.upsert(make_entries_df(spark, {1: SIX_PAGES[2]}, PAGE_TYPES))
    categories_df = table.scan().select("value.category")
    assert count_shuffles(categories_df) == 0 and "address" not in get_physical_plan(
        categories_df
    )


def test_large_batch_between_small_batches_is_not_shuffled(spark, new_table):
    table = new_table({-1: "first", 0: "first"}, segments=1)
    large_batch = {key: f"value {key}" for key in range(5000)}
    for entries in (large_batch, {1: "last"}):
        table.upsert(make_entries_df(spark, entries), distinct=True)
    assert count_shuffles(table.scan()) == 0
    assert scan_as_dict(table) == {-1: "first"} | large_batch | {1: "last"}


@pytest.mark.parametrize(
    ("overlay_bytes", "batches"), [(1 << 30, 2), (6000, 2), (4000, 1)]
)
def test_scan_after_upsert_of_any_size_does_not_shuffle(
    strained, tmp_path, overlay_bytes, batches
):
    session = clone_session(strained)
    session.conf.set(OVERLAY_BYTES_SETTING, str(overlay_bytes))
    table = KeyedTable(session, f"{tmp_path}/table", segments=2)
    table.upsert(
        session.range(1000).selectExpr("id AS key", "'old' AS value"), distinct=True
    )
    table.upsert(session.range(950, 1050).selectExpr("id AS key", "'new' AS value"))
    assert (len(table.version().batches), count_shuffles(table.scan())) == (batches, 0)
    assert scan_as_dict(table) == dict.fromkeys(range(1000), "old") | dict.fromkeys(
        range(950, 1050), "new"
    )


def make_table_with_merge_threshold(max_overlay_keys, spark, folder, segments=2):
    """Create a single-batch table that merges once its overlay exceeds ``max_overlay_keys`` three-digit keys."""
    session = clone_session(
        spark, {OVERLAY_BYTES_SETTING: max_overlay_keys * (BYTES_PER_HELD_KEY + 3)}
    )
    table = KeyedTable(session, f"{folder}/table", segments)
    table.upsert(session.range(1).selectExpr("id AS key", "id AS value"), distinct=True)
    return table


@pytest.mark.parametrize("segments", [2, 17])
def test_upserts_do_not_read_batches_below_merge_threshold(spark, tmp_path, segments):
    table = make_table_with_merge_threshold(30, spark, tmp_path, segments)
    with patch.object(table, "_read", wraps=table._read) as read_spy:
        for keys in (range(100, 110), [*range(105, 115)] * 2, [], range(115, 125)):
            table.upsert(
                make_entries_df(table.spark, zip(keys, keys), ("bigint", "bigint"))
            )
    assert (read_spy.call_count, len(table.version().batches)) == (0, 4)

    KeyedTable(table.spark, table.path).put(125, 125)
    assert len(table.version().batches) == 1
    assert scan_as_dict(table) == {key: key for key in (0, *range(100, 126))}


def test_keys_written_through_connector_count_towards_merge_threshold(spark, tmp_path):
    table = make_table_with_merge_threshold(11, spark, tmp_path)
    entries_df = table.spark.range(100, 110).selectExpr("id AS key", "id AS value")
    TableSink(table, write_batch=5).write(entries_df, distinct=True)
    table.put(110, 110)
    assert len(table.version().batches) == 3
    table.put(111, 111)
    assert len(table.version().batches) == 1


@pytest.mark.parametrize("entry", [(None, "a"), (2, None)])
def test_upsert_into_populated_table_rejects_nulls(spark, new_table, entry):
    table = new_table({1: "a"})
    with pytest.raises(Exception, match="no null key or value"):
        table.upsert(make_entries_df(spark, [entry]))
    assert scan_as_dict(table) == {1: "a"}


@pytest.mark.parametrize(("attached", "scans"), [(False, 2), (True, 1)])
def test_column_filter_works_with_splitter_and_read_batch_size(
    spark, new_table, tmp_path, attached, scans
):
    entries_df = spark.range(40, numPartitions=1).selectExpr("id AS key", "id AS value")
    table = new_table(segments=4)
    if attached:
        entries_df.write.parquet(f"{tmp_path}/export")
        table.attach(f"{tmp_path}/export", "key", "value")
    else:
        table.upsert(entries_df, distinct=True)
    FILTERS.register(
        "sevens", EntryFilter(keep=Rule(lambda key, value: value % 7 == 0))
    )
    filtered_df = TableSource(table, "sevens", splitter="halves", read_batch=5).read()
    assert sorted(filtered_df.collect()) == [(n, n) for n in range(0, 40, 7)]
    assert get_physical_plan(filtered_df).count(
        "FileScan"
    ) == scans and "Python" not in get_physical_plan(filtered_df)
    assert (
        count_decoded_batches(filtered_df._jdf.queryExecution().executedPlan())
        == 40 / 5
    )


def count_decoded_batches(plan):
    node_batches = (
        plan.metrics().apply("numInputBatches").value()
        if plan.nodeName() == "ColumnarToRow"
        else 0
    )
    return node_batches + sum(
        count_decoded_batches(plan.children().apply(n))
        for n in range(plan.children().size())
    )


def test_line_numbering_does_not_copy_or_shuffle_text(strained, tmp_path):
    numbered_df = read_numbered_lines(
        strained, write_files(tmp_path / "in", {"file": "a\nb\n"})
    )
    assert [file.rpartition("/")[2] for file in numbered_df.inputFiles()] == ["file"]
    assert re.search(
        r"BroadcastHashJoin.*(\n.*(Project|Filter).*)+\n.*FileScan text",
        get_physical_plan(numbered_df),
    )


def test_histogram_bars_are_rendered_after_repartitioning(spark):
    plan = get_physical_plan(
        phrases.format_histogram_report(make_entries_df(spark, {1: "a b"}))
    )
    assert re.search(r"repeat\(.*\n.*Exchange hashpartitioning\(line_no", plan)


@pytest.mark.parametrize(
    ("most_rows", "join"), [(1000, "BroadcastHashJoin"), (999, "SortMergeJoin")]
)
def test_lookup_near_size_threshold_is_broadcast_only_within_row_limit(
    spark, monkeypatch, most_rows, join
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", most_rows)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    assert join in get_physical_plan(
        skew.lookup_join(session.range(5000), session.range(1000), ["id"], "left")
    )


def test_small_key_set_filters_large_table_before_shuffle(spark):
    large_df = spark.range(5_000_000).withColumn("value", -F.col("id"))
    joined_df = skew.lookup_join(spark.range(-1, 2), large_df, ["id"], "left")
    assert re.search(
        r"BroadcastHashJoin.*Inner(.*\n){1,3}.*Range \(0, 5000000",
        get_physical_plan(joined_df),
    )
    assert dict(joined_df.collect()) == {-1: None, 0: 0, 1: -1}


@pytest.mark.parametrize(("hot_rows", "salted"), [(1000, False), (2, True)])
def test_audit_shuffles_replicas_once(strained, hot_rows, salted):
    session = clone_session(strained, {skew.HOT_ROWS_SETTING: hot_rows})
    replica_rows = [(1, "a", 0, key, 1, SIX_PAGES[1]) for key in range(50)]
    replica_rows += [
        (1, "b", 0, key, 1, SIX_PAGES[2 if key == 7 else 1]) for key in range(49)
    ]
    owners_df = make_df(session, [(1, "a", 0), (1, "b", 0)], SCHEMAS["segment_owners"])
    findings_df = replicas.audit_replicas(
        make_df(session, replica_rows, SCHEMAS["replica_entries"]), owners_df
    )
    plan_after_join, _ = get_physical_plan(findings_df).split("SortMergeJoin")
    assert (
        "Exchange" not in plan_after_join and (skew.SALT in plan_after_join) == salted
    )
    assert sorted(findings_df.collect()) == [
        (1, 0, 7, 1, 0, 0, 0, True),
        (1, 0, 49, 1, 1, 0, 0, False),
    ]


def test_word_count_shuffles_partial_sums_once(spark, sample_folder):
    counts_df = words.WORD_COUNT.transform(
        Dataset(spark, sample_folder).entries("phrases")
    )
    assert count_shuffles(counts_df) == 1 and "partial_sum" in get_physical_plan(
        counts_df
    )


def test_top_words_scans_phrases_once(spark, sample_folder):
    top_words_df = words.get_most_frequent_words(
        Dataset(spark, sample_folder).entries("phrases")
    )
    top_words_df.collect()
    assert "ReusedExchange" in get_physical_plan(top_words_df)


def test_top_pages_applies_group_limit_before_shuffle(spark, sample_folder):
    plan = get_physical_plan(
        traffic.get_most_visited_pages(
            Dataset(spark, sample_folder).entries("web_pages")
        )
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_record_type_count_prunes_payload_columns(spark, sample_folder):
    type_counts_df = mixed.count_record_types(
        Dataset(spark, sample_folder).keyed("mixed_entries").scan(), []
    )
    assert "ReadSchema: struct<value_type:string>" in get_physical_plan(type_counts_df)


def test_work_folder_is_under_session_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_folder_path(spark, "rows").startswith(checkpoint_dir)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(KeyloomError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
