"""Check that streams match batch results despite late data, duplicates, mid-batch failures and replays."""

from collections import Counter
from contextlib import suppress

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from keyloom.queries.dataset import SCHEMAS
from keyloom.queries.drills import InjectedFailure, with_write_failure
from keyloom.streaming import counts, pages
from keyloom.streaming.runner import (
    STATE_STORE_CONF,
    Runner,
    read_text_stream,
    read_parquet_stream,
)
from tests.odd_data import make_edge_case_tables
from tests.support import (
    PAGE_TYPES,
    SIX_PAGES,
    compute_pages_after_puts,
    make_arrow_table,
    scan_as_dict,
    write_files,
)

PUTS = make_edge_case_tables()["page_puts"]
GETS = make_edge_case_tables()["page_gets"]
VALID_PUTS = {put for put in PUTS if None not in put}


class FailBeforeCommitRunner(Runner):
    """Runner that fully applies a micro-batch, then fails before the checkpoint commit to force a replay."""

    def start(self, changes_df, apply_batch):
        def apply_then_fail(batch_df, batch_marker):
            apply_batch(batch_df, batch_marker)
            raise InjectedFailure("before the commit")

        return super().start(changes_df, apply_then_fail)


@pytest.fixture
def deliver_badly(spark, tmp_path):
    """Stream the newest rows first, force a replay of that batch, then send the late rows along with duplicates."""

    def deliver(table_name, rows, start_query):
        input_dir = tmp_path / "inbox"
        checkpoint = str(tmp_path / "checkpoint")
        input_dir.mkdir()
        stream_df = read_parquet_stream(spark, str(input_dir), SCHEMAS[table_name])
        newest_first = sorted(rows, key=lambda row: row[1], reverse=True)
        pq.write_table(
            make_arrow_table(newest_first[: len(rows) * 2 // 3], SCHEMAS[table_name]),
            input_dir / "first.parquet",
        )
        with pytest.raises(StreamingQueryException, match="before the commit"):
            start_query(
                stream_df, FailBeforeCommitRunner(checkpoint)
            ).awaitTermination()
        pq.write_table(
            make_arrow_table(newest_first[len(rows) // 3 :], SCHEMAS[table_name]),
            input_dir / "second.parquet",
        )
        start_query(stream_df, Runner(checkpoint)).awaitTermination()

    return deliver


def test_word_counts_recover_from_write_failure(spark, new_table, tmp_path):
    table = new_table()
    runner = Runner(f"{tmp_path}/checkpoint")
    lines_df = read_text_stream(
        spark, write_files(tmp_path / "inbox", {"1": "a b\na", "2": "a c"}), max_files=1
    )
    with pytest.raises(StreamingQueryException, match="stopped during write 2"):
        counts.count_words(
            lines_df, with_write_failure(table, during_write=2), runner
        ).awaitTermination()
    assert scan_as_dict(table) in ({"a": 2, "b": 1}, {"a": 1, "c": 1})
    counts.count_words(lines_df, table, runner).awaitTermination()
    assert scan_as_dict(table) == {"a": 3, "b": 1, "c": 1}
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_CONF)


def test_running_stream_publishes_after_each_micro_batch(spark, new_table, tmp_path):
    histogram = new_table()
    input_dir = write_files(tmp_path / "inbox", {})
    runner = Runner(f"{tmp_path}/checkpoint", interval="100 milliseconds")
    query = counts.count_phrase_lengths(
        read_text_stream(spark, input_dir), histogram, runner
    )
    try:
        for name, expected in [("first", {1: 1, 2: 1}), ("second", {1: 2, 2: 2})]:
            write_files(tmp_path, {name: "a\nb c\n"})
            (tmp_path / name).rename(f"{input_dir}/{name}")
            query.processAllAvailable()
            assert scan_as_dict(histogram) == expected
    finally:
        query.stop()


def test_malformed_lines_are_quarantined_once(spark, new_table, tmp_path):
    table = new_table()
    quarantine = new_table()
    checkpoint = f"{tmp_path}/checkpoint"
    lines_df = read_text_stream(
        spark, write_files(tmp_path / "inbox", {"1": "a|x\nbad\nbad\n"})
    )
    with suppress(StreamingQueryException):
        counts.count_categories(
            lines_df, table, quarantine, FailBeforeCommitRunner(checkpoint)
        ).awaitTermination()
    write_files(tmp_path / "inbox", {"2": "a|x\nbad\n"})
    counts.count_categories(
        lines_df, table, quarantine, Runner(checkpoint)
    ).awaitTermination()
    assert scan_as_dict(table) == {"x": (2,)}
    assert {
        key.origin[-1]: count for key, count in scan_as_dict(quarantine).items()
    } == {"1": 2, "2": 1}


def test_late_puts_do_not_overwrite_newer_values(new_table, deliver_badly):
    table = new_table(SIX_PAGES, PAGE_TYPES)
    quarantine = new_table()
    deliver_badly(
        "page_puts",
        PUTS,
        lambda puts_df, runner: pages.apply_puts(puts_df, table, quarantine, runner),
    )
    assert scan_as_dict(table) == compute_pages_after_puts(SIX_PAGES, PUTS)
    assert sorted(scan_as_dict(quarantine)) == [4, 5, 6]


def test_live_counts_track_page_category_changes(new_table, deliver_badly):
    table = new_table(SIX_PAGES, PAGE_TYPES)
    live_counts = new_table()
    deliver_badly(
        "page_puts",
        PUTS,
        lambda puts_df, runner: pages.count_live_categories(
            puts_df, table, live_counts, runner
        ),
    )
    expected = Counter(
        page[1]
        for page in compute_pages_after_puts(SIX_PAGES, PUTS).values()
        if page[1] is not None
    )
    assert {
        category: record[0]
        for category, record in scan_as_dict(live_counts).items()
        if record[0]
    } == expected


def test_change_feed_emits_each_put_exactly_once(spark, tmp_path, deliver_badly):
    deliver_badly(
        "page_puts",
        PUTS,
        lambda puts_df, runner: pages.write_change_feed(
            puts_df, f"{tmp_path}/feed", runner
        ),
    )
    feed_rows = spark.read.parquet(
        f"{tmp_path}/feed", recursiveFileLookup=True
    ).collect()
    assert sorted(row.put_id for row in feed_rows) == sorted(
        put[0] for put in VALID_PUTS
    )


def test_each_lookup_is_counted_once(new_table, deliver_badly):
    table = new_table(SIX_PAGES, PAGE_TYPES)
    daily_counts = new_table()
    deliver_badly(
        "page_gets",
        GETS,
        lambda gets_df, runner: pages.count_lookup_outcomes(
            gets_df, table, daily_counts, runner
        ),
    )
    expected = {}
    for _, requested_at, key in set(GETS):
        expected.setdefault(requested_at.date(), [0, 0, 0])[
            2 if key is None else key not in SIX_PAGES
        ] += 1
    assert {
        row.asked_day: list(row[1:])
        for row in pages.read_lookup_outcomes(daily_counts).collect()
    } == expected


def test_late_puts_update_published_hourly_counts(new_table, deliver_badly):
    hourly_counts = new_table()
    deliver_badly(
        "page_puts",
        PUTS,
        lambda puts_df, runner: pages.count_hourly_writes(
            puts_df, hourly_counts, runner
        ),
    )
    keys_by_bucket = {}
    for _, put_at, key, _ in VALID_PUTS:
        keys_by_bucket.setdefault((put_at.timestamp() // 3600, key % 8), []).append(key)
    assert scan_as_dict(hourly_counts) == {
        bucket: (len(keys), len(set(keys))) for bucket, keys in keys_by_bucket.items()
    }
