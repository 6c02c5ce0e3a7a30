"""Check that jobs restarted after a failure at any write produce the same result as an uninterrupted run."""

import pytest
from pyspark import TaskContext

from keyloom import TableSink, TableSource, TextSource
from keyloom.errors import BadInput, KeyloomError
from keyloom.jobs import puts, words
from keyloom.jobs.categories import PAGE_CATEGORY_COUNT
from keyloom.jobs.word_rank import rank_words
from keyloom.operators.ordering import number_presorted_rows
from keyloom.queries.dataset import SCHEMAS
from keyloom.queries.drills import (
    InterceptedTable,
    InjectedFailure,
    run_until_injected_failure,
    with_write_failure,
)
from keyloom.sources import connector
from tests.odd_data import PHRASES, make_edge_case_tables
from tests.support import (
    COUNT_TYPES,
    PAGE_TYPES,
    SIX_PAGE_COUNTS,
    SIX_PAGES,
    compute_pages_after_puts,
    scan_as_dict,
    make_df,
    make_entries_df,
    write_files,
)

PUTS = make_edge_case_tables()["page_puts"]


def fail_first_task_attempts(df):
    """Wrap ``df`` so that the first attempt of every task fails after emitting all of its rows."""

    def emit_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    return df.mapInArrow(emit_then_fail, df.schema)


@pytest.mark.parametrize("write_batch", [None, 500])
def test_retried_tasks_write_each_entry_once(
    spark, new_table, monkeypatch, write_batch
):
    monkeypatch.setattr(connector, "WRITE_BUFFER_BYTES", 1)
    table = new_table()
    entries_df = spark.range(90_000, numPartitions=3).selectExpr(
        "id AS key", "id AS value"
    )
    TableSink(table, write_batch=write_batch).write(
        fail_first_task_attempts(entries_df), distinct=True
    )
    assert table.scan().selectExpr("count(*)", "count(DISTINCT key)").first() == (
        90_000,
        90_000,
    )


def test_retried_tasks_leave_no_gaps_in_line_numbers(strained):
    df = strained.range(1, 61, numPartitions=3).selectExpr(
        "id", "spark_partition_id() AS block"
    )
    numbered_df = number_presorted_rows(
        fail_first_task_attempts(df), "number", ["block"]
    )
    assert sorted(numbered_df.select("id", "number").collect()) == [
        (n, n) for n in range(1, 61)
    ]


def test_failed_write_preserves_previous_counts(new_table):
    pages = TableSource(new_table(SIX_PAGES, PAGE_TYPES))
    previous_counts = {"software": 99, "gone": 1}
    counts = new_table(previous_counts, COUNT_TYPES)
    with pytest.raises(InjectedFailure):
        PAGE_CATEGORY_COUNT.run(pages, TableSink(with_write_failure(counts)))
    assert scan_as_dict(counts) == previous_counts
    PAGE_CATEGORY_COUNT.run(pages, TableSink(counts))
    assert scan_as_dict(counts) == previous_counts | SIX_PAGE_COUNTS


def test_incremental_word_count_is_idempotent(spark, new_table, tmp_path):
    totals = new_table({"a": 2**31 - 1, "kept": 1}, COUNT_TYPES)
    source = TextSource(spark, write_files(tmp_path / "in", {"file": "a b a"}))
    with pytest.raises(InjectedFailure):
        words.add_incremental_word_counts(source, with_write_failure(totals), "monday")
    added = [
        words.add_incremental_word_counts(source, totals, name)
        for name in ("monday", "tuesday", "monday")
    ]
    assert added == [True, True, False]
    assert scan_as_dict(totals) == {"a": 2**31 + 3, "b": 2, "kept": 1}


def test_incremental_load_is_identified_by_files_not_input_path(
    spark, new_table, tmp_path
):
    totals = new_table()
    folder = write_files(tmp_path / "in", {"first file": "a b", "empty": ""})

    def add_counts(path):
        return words.add_incremental_word_counts(TextSource(spark, path), totals)

    equivalent_paths = [
        folder,
        f"{folder}/",
        f"file://{folder}",
        f"{folder}/../in",
        f"{folder}/first file",
    ]
    assert list(map(add_counts, equivalent_paths)) == [True, False, False, False, False]
    write_files(tmp_path / "in" / "later", {"second": "a c"})
    assert (add_counts(folder), add_counts(folder), scan_as_dict(totals)) == (
        True,
        False,
        {"a": 2, "b": 1, "c": 1},
    )

    write_files(tmp_path / "in", {"first file": "a b and more", "third": "d"})
    with pytest.raises(BadInput, match="1 files have changed"):
        add_counts(folder)
    assert scan_as_dict(totals) == {"a": 2, "b": 1, "c": 1}


def test_concurrent_incremental_loads_count_shared_file_once(
    spark, new_table, tmp_path
):
    totals = new_table()
    folder = write_files(tmp_path / "in", {"common": "a", "other": "b"})
    contended_table = InterceptedTable(
        totals,
        lambda: words.add_incremental_word_counts(
            TextSource(spark, f"{folder}/common"), totals
        ),
    )
    assert words.add_incremental_word_counts(TextSource(spark, folder), contended_table)
    assert scan_as_dict(totals) == {"a": 1, "b": 1}


def test_reusing_work_folder_after_log_grows_is_rejected(spark, new_table, tmp_path):
    pages = new_table(SIX_PAGES, PAGE_TYPES)
    puts.apply_daily_batches(
        make_df(spark, PUTS[:4], SCHEMAS["page_puts"]), pages, f"{tmp_path}/work"
    )
    with pytest.raises(BadInput, match="another log"):
        puts.apply_daily_batches(
            make_df(spark, PUTS, SCHEMAS["page_puts"]), pages, f"{tmp_path}/work/"
        )


def test_fault_injection_raises_if_failure_is_never_triggered(new_table):
    with pytest.raises(KeyloomError, match="never stopped"):
        run_until_injected_failure(
            new_table({1: "a"}), lambda table: table.put(1, "b"), during_write=2
        )


@pytest.mark.parametrize("stopped_day", [1, 3])
def test_daily_batches_resume_at_first_unfinished_day(
    spark, new_table, tmp_path, stopped_day
):
    log_df = make_df(spark, PUTS, SCHEMAS["page_puts"])
    pages = new_table(SIX_PAGES, PAGE_TYPES)
    quarantine = new_table()
    initial_version = pages.version().number
    with pytest.raises(InjectedFailure):
        puts.apply_daily_batches(
            log_df,
            with_write_failure(pages, stopped_day),
            f"{tmp_path}/work",
            quarantine,
        )
    daily_stats_df = puts.apply_daily_batches(
        log_df, pages, f"{tmp_path}/work", quarantine
    )

    assert [row[1:] for row in sorted(daily_stats_df.collect())] == [
        (2, 1, 8),
        (0, 3, 8),
        (0, 1, 8),
    ]
    assert pages.version().number == initial_version + 3
    assert scan_as_dict(pages) == compute_pages_after_puts(SIX_PAGES, PUTS)
    assert sorted(scan_as_dict(quarantine)) == [4, 5, 6]


def test_word_rank_resumes_from_last_completed_iteration(spark, new_table):
    entries_df = make_entries_df(spark, enumerate(PHRASES))
    scores = new_table(segments=1)
    expected = dict(
        rank_words(entries_df, new_table(segments=1), iterations=3).collect()
    )
    with pytest.raises(InjectedFailure):
        rank_words(entries_df, with_write_failure(scores, during_write=3), iterations=3)
    assert dict(
        rank_words(entries_df, scores, iterations=3).collect()
    ) == pytest.approx(expected)
    assert scores.version().number == 4
    assert sum(expected.values()) == pytest.approx(1)
    assert dict(
        rank_words(make_entries_df(spark, {1: "other"}), scores, iterations=3).collect()
    ) == {"other": 1}
