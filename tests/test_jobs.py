import json
import logging
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from keyloom import (
    FILTERS,
    SPLITTERS,
    ColumnMapper,
    EntryFilter,
    Job,
    PythonMapper,
    PythonReducer,
    RankedReducer,
    Rule,
    Splitter,
    TableSink,
    TableSource,
    TextSink,
    TextSource,
)
from keyloom.errors import (
    BadInput,
    JobFailed,
    KeyloomError,
    OutputExists,
    UnknownPlugin,
)
from keyloom.jobs import mixed, page_lines, phrases, words
from keyloom.jobs.categories import LINE_CATEGORY_COUNT, PAGE_CATEGORY_COUNT
from keyloom.jobs.statements import run_statement
from keyloom.jobs.traffic import HOST_TRAFFIC
from keyloom.plans.job import UNWRITABLE_ENTRY_REASON
from keyloom.plans.tally import UNWRITABLE_LABEL_REASON, JobReport
from keyloom.queries.dataset import LINES_SCHEMA
from keyloom.sources.endpoints import FrameSource
from tests.odd_data import PAGES
from tests.support import (
    PAGE_TYPES,
    SIX_PAGE_COUNTS,
    SIX_PAGES,
    collect_as_dict,
    scan_as_dict,
    make_df,
    make_entries_df,
    read_part_files,
    get_physical_plan,
    write_files,
)

SIX_LINES = "".join(
    f"{address}|{category}\n" for address, category, _ in SIX_PAGES.values()
)
MIXED_TYPES = ("bigint", "struct<value_type:string,payload:string>")
NINE_RECORDS = {
    key: ("webpage", json.dumps({"category": page[1]}))
    for key, page in SIX_PAGES.items()
} | {
    1000 + n: ("simple", json.dumps({"value": label}))
    for n, label in enumerate(SIX_PAGE_COUNTS)
}


@pytest.mark.parametrize(
    "source_kind", ["text", "table", "converted table", "split table"]
)
def test_category_counts_match_across_sources_and_sinks(
    spark, new_table, tmp_path, source_kind
):
    pages_table = new_table(SIX_PAGES, PAGE_TYPES)
    job, source = {
        "text": (
            LINE_CATEGORY_COUNT,
            TextSource(spark, write_files(tmp_path / "in", {"pages": SIX_LINES})),
        ),
        "table": (PAGE_CATEGORY_COUNT, TableSource(pages_table)),
        "converted table": (
            LINE_CATEGORY_COUNT,
            TableSource(pages_table, converter="page_to_line"),
        ),
        "split table": (
            PAGE_CATEGORY_COUNT,
            TableSource(pages_table, splitter="halves", read_batch=1),
        ),
    }[source_kind]

    assert job.run(
        source, TextSink(spark, str(tmp_path / "out"), files=1)
    ) == JobReport(6, {})
    assert read_part_files(tmp_path / "out") == [
        "government\t3\nsoftware\t2\nstreaming\t1\n"
    ]
    for write_batch in (None, 2):
        counts_table = new_table()
        job.run(source, TableSink(counts_table, "count_to_record", write_batch))
        assert scan_as_dict(counts_table) == {
            category: (count,) for category, count in SIX_PAGE_COUNTS.items()
        }


def test_filter_runs_before_conversion_and_aggregation(new_table):
    pages_table = new_table(SIX_PAGES, PAGE_TYPES)
    counts_table = new_table()
    report = LINE_CATEGORY_COUNT.run(
        TableSource(pages_table, "government_pages", "page_to_line"),
        TableSink(counts_table),
    )
    assert (report.counted, scan_as_dict(counts_table)) == (3, {"government": 3})


def test_unknown_plugins_fail_before_anything_is_written(new_table):
    pages_table = new_table(SIX_PAGES, PAGE_TYPES)
    counts_table = new_table()
    for source, sink in [
        (TableSource(pages_table, filter="unheard_of"), TableSink(counts_table)),
        (
            TableSource(pages_table, converter="no.such.module:CONVERTER"),
            TableSink(counts_table),
        ),
        (TableSource(pages_table), TableSink(counts_table, "unheard_of")),
    ]:
        with pytest.raises(UnknownPlugin):
            PAGE_CATEGORY_COUNT.run(source, sink)
    assert not counts_table.exists()


def test_job_logs_success_and_failure(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "keyloom")
    source = TextSource(spark, write_files(tmp_path / "in", {"a": "b a\rb"}))
    sink = TextSink(spark, f"{tmp_path}/out")
    with pytest.raises(JobFailed, match="nowhere"):
        words.WORD_COUNT.run(TextSource(spark, f"{tmp_path}/nowhere"), sink)
    words.WORD_COUNT.run(source, sink)
    with pytest.raises(OutputExists):
        words.WORD_COUNT.run(source, sink)
    assert read_part_files(sink.folder) == ["a\t1\nb\t2\n"]
    statuses = [
        record.getMessage().split()[2]
        for record in caplog.records
        if record.name.startswith("keyloom")
    ]
    assert statuses == ["failed", "succeeded", "failed"]


def test_malformed_lines_are_deduplicated_in_quarantine_and_fail_strict_mode(
    spark, new_table, tmp_path
):
    source = TextSource(
        spark, write_files(tmp_path / "in", {"pages": "a|x\na|\na|\n\na||b\n"})
    )
    counts_table = new_table()
    quarantine = new_table()
    with pytest.raises(BadInput):
        LINE_CATEGORY_COUNT.run(
            source, TableSink(counts_table), quarantine, strict=True
        )
    assert not counts_table.exists()

    assert LINE_CATEGORY_COUNT.run(
        source, TableSink(counts_table), quarantine
    ) == JobReport(2, {"bad page line": 3})
    assert scan_as_dict(counts_table) == {"x": 1, "": 1}
    quarantined_counts = {
        (key.origin.rpartition("/")[2], key.content): value.copies
        for key, value in scan_as_dict(quarantine).items()
    }
    assert quarantined_counts == {("pages", "a|"): 2, ("pages", ""): 1}


def test_only_text_sink_rejects_labels_with_line_breaks(spark, new_table, tmp_path):
    pages = {1: ("a", "x", 1), 2: ("a", "x\n", 1), 3: ("a", None, 1)}
    source = FrameSource(make_entries_df(spark, pages, PAGE_TYPES))
    assert PAGE_CATEGORY_COUNT.run(source, TableSink(new_table())) == JobReport(
        2, {"no category": 1}
    )
    text_report = PAGE_CATEGORY_COUNT.run(source, TextSink(spark, f"{tmp_path}/out"))
    assert text_report == JobReport(1, {"no category": 1, UNWRITABLE_LABEL_REASON: 1})


def test_mixed_records_are_counted_only_if_all_types_are_allowed(new_table):
    source = TableSource(new_table(NINE_RECORDS, MIXED_TYPES))
    counts_table = new_table()
    for allowed_types, error_pattern in [
        (["simple"], r"'webpage' \(6\)$"),
        ([], r"'webpage' \(6\), 'simple' \(3\)$"),
    ]:
        with pytest.raises(mixed.TypesNotAllowed, match=error_pattern):
            mixed.LABEL_COUNT.run(
                mixed.TypeAllowlistSource(source, allowed_types),
                TableSink(counts_table),
            )
    assert not counts_table.exists()

    mixed.LABEL_COUNT.run(
        mixed.TypeAllowlistSource(source, ["simple", "webpage"]),
        TableSink(counts_table),
    )
    assert scan_as_dict(counts_table) == {
        "streaming": 2,
        "software": 3,
        "government": 4,
    }


def test_allowlist_error_reports_disallowed_total_and_all_type_counts(spark):
    source = FrameSource(
        make_entries_df(spark, {n: (f"type{n}", "{}") for n in range(30)}, MIXED_TYPES)
    )
    with pytest.raises(mixed.TypesNotAllowed, match="^29 record types") as exc_info:
        mixed.TypeAllowlistSource(source, ["type0"]).read()
    assert exc_info.value.census.count() == 30


def test_job_quarantines_entries_with_line_breaks_for_text_sink(
    spark, new_table, tmp_path
):
    multiline_entries = {
        "line\nfeed": "a",
        "carriage\rreturn": "b",
        "value": "two\nlines",
    }
    source = FrameSource(
        make_entries_df(spark, multiline_entries | {"good": "c"}, ("string", "string"))
    )
    job = Job("copy")
    sink = TextSink(spark, f"{tmp_path}/out", files=1)
    quarantine = new_table()
    with pytest.raises(BadInput):
        job.run(source, sink, quarantine, strict=True)
    assert scan_as_dict(quarantine) == multiline_entries
    assert job.run(source, sink) == JobReport(
        1, {UNWRITABLE_ENTRY_REASON: 3}
    ) and read_part_files(sink.folder) == ["good\tc\n"]
    assert job.run(source, TableSink(new_table())) == JobReport(4, {})
    assert job.run(
        TableSource(quarantine), replace(sink, folder=f"{tmp_path}/no")
    ) == JobReport(0, {UNWRITABLE_ENTRY_REASON: 3})


def test_filter_receives_metadata_when_table_stores_it(spark, new_table):
    FILTERS.register(
        "revised",
        EntryFilter(
            keep=Rule(lambda key, value, metadata: metadata["entry_version"] > 1)
        ),
    )
    schema = "key int, value string, metadata struct<entry_version:int>"
    entries_df = make_df(spark, [(1, "a", (1,)), (2, "b", (2,))], schema)
    TableSink(table := new_table()).write(entries_df)
    assert TableSource(table, "revised").read().collect() == [(2, "b", (2,))]
    assert TableSource(new_table({2: "b"}), "revised").read().collect() == []


def test_splitter_that_omits_a_segment_is_rejected(new_table):
    SPLITTERS.register(
        "forgetful",
        Splitter(lambda topology, _: [(server, [0]) for server in topology]),
    )
    with pytest.raises(KeyloomError, match="exactly once"):
        TableSource(new_table({1: "a"}), splitter="forgetful").read()


@pytest.mark.parametrize(
    "statement",
    ["SELECT * FROM nowhere", "SELECT nothing FROM words", "SELECT value FROM words"],
)
def test_invalid_sql_statement_fails_before_writing(spark, new_table, statement):
    output_table = new_table()
    with pytest.raises(JobFailed):
        run_statement(
            statement, {"words": new_table({1: "a"}).path}, output_table, "key"
        )
    assert not output_table.exists() and not spark.catalog.tableExists("words")


def test_rejected_records_keep_their_payload(spark, new_table):
    # The malformed record is synthetic test data.
    invalid_records = {
        2: ("stats", '{"count": 1'),
        3: (None, "{}"),
        4: ("simple", "{}"),
    }
    stats_table, quarantine = new_table(), new_table()
    records_df = make_entries_df(
        spark, {1: ("stats", '{"count": 7}')} | invalid_records, MIXED_TYPES
    )
    mixed.split_by_type(records_df, {"stats": stats_table}, quarantine)
    assert (scan_as_dict(stats_table), scan_as_dict(quarantine)) == (
        {1: (7,)},
        invalid_records,
    )


def test_validation_reports_byte_offset_of_malformed_lines(spark, new_table):
    lines_df = make_df(spark, [(1, 0, "a|b"), (1, 4, "a|")], LINES_SCHEMA)
    quarantine = new_table()
    with pytest.raises(BadInput, match="'byte_offset': 4"):
        page_lines.validate_lines(lines_df, quarantine, strict=True)
    assert scan_as_dict(quarantine) == {(1, 4): "a|"}
    assert page_lines.validate_lines(lines_df.limit(1), strict=True).collect() == [
        (1, 0, False, "a", "b")
    ]


def test_reconcile_reports_differences_between_export_and_source_table(spark, tmp_path):
    pages_df = make_entries_df(
        spark, SIX_PAGES | {7: (None, "x", 1), 8: ("a", "", 1)}, PAGE_TYPES
    )
    assert page_lines.export_lines(pages_df, f"{tmp_path}/out") == JobReport(
        7, {"page does not fit on one line": 1}
    )
    diff_df, report = page_lines.reconcile(
        pages_df, TextSource(spark, f"{tmp_path}/out").read()
    )
    assert diff_df.collect() == [("a", "", 1, 0)]
    assert report == JobReport(13, {"incomplete page": 1, "bad page line": 1})


def test_combiner_does_not_change_result(spark):
    pages_df = make_entries_df(spark, enumerate(PAGES), PAGE_TYPES)
    assert collect_as_dict(HOST_TRAFFIC.transform(pages_df)) == collect_as_dict(
        replace(HOST_TRAFFIC, combiner=None).transform(pages_df)
    )


@pytest.mark.parametrize("combined", [False, True])
def test_python_mapper_and_reducer_handle_multiple_batches_and_struct_keys(
    strained, combined
):
    def emit_access_count(key, page):
        if page["category"] is not None:
            yield {"category": page["category"], "odd": key % 2}, page[
                "access_count"
            ] or 0

    max_reducer = PythonReducer(lambda _, values: max(values), "bigint")
    mapper = PythonMapper(
        emit_access_count, "key struct<category:string,odd:int>, value bigint"
    )
    job = Job("largest", mapper, max_reducer if combined else None, max_reducer)
    expected = {}
    for key, (_, category, access_count) in enumerate(PAGES):
        if category is not None:
            expected[category, key % 2] = max(
                access_count or 0, expected.get((category, key % 2), -9)
            )
    assert (
        collect_as_dict(
            job.transform(make_entries_df(strained, enumerate(PAGES), PAGE_TYPES))
        )
        == expected
    )


def test_ranked_reducer_computes_order_statistics(strained):
    values = [n * n % 41 for n in range(200)]
    pairs_df = make_df(
        strained,
        [("hot", value) for value in values] + [("cold", 3)],
        "key string, value bigint",
    )

    def compute_stats(ranked):
        return F.array(
            ranked.at(lambda n: F.ceil(n * 0.9)),
            ranked.at(lambda n: n),
            ranked.sum(lambda v: v * v),
        )

    expected = {
        "hot": [sorted(values)[179], max(values), sum(v * v for v in values)],
        "cold": [3, 3, 9],
    }
    assert (
        collect_as_dict(RankedReducer(compute_stats, "array<bigint>").reduce(pairs_df))
        == expected
    )


def test_job_without_reducer_deduplicates_by_key(spark, new_table):
    category_mapper = ColumnMapper(
        lambda key, page: F.array(F.struct(page["category"], key)),
        "key string, value bigint",
    )
    table = new_table()
    Job("regroup", category_mapper).run(
        FrameSource(make_entries_df(spark, SIX_PAGES, PAGE_TYPES)), TableSink(table)
    )
    assert scan_as_dict(table) == {"software": 6, "streaming": 2, "government": 5}


def test_posting_list_of_frequent_word_is_stored_in_chunks(spark, new_table):
    index_table = new_table()
    entries_df = make_entries_df(
        spark, {key: f"common common w{key}" for key in range(200)}
    )
    words.build_inverted_index(entries_df, index_table, segments=2, keys_per_list=20)
    assert (
        max(len(value.entry_keys) for value in scan_as_dict(index_table).values()) <= 20
    )
    postings = {
        (row.word, row.segment): row[2:]
        for row in words.merge_posting_lists(index_table.scan()).collect()
    }
    assert len(postings) == 202
    assert (postings["common", 1], postings["w7", 1]) == (
        (list(range(1, 200, 2)), 200),
        ([7], 1),
    )


def test_histogram_report_format(spark):
    entries_df = make_entries_df(
        spark, enumerate(["a"] + ["a b"] * 7 + ["a " * 1000] * 3)
    )
    assert [
        row.line
        for row in sorted(phrases.format_histogram_report(entries_df).collect())
    ] == [
        "TOTAL PHRASES ANALYZED: 11. HISTOGRAM:",
        "1   word phrases:(1)",
        "2   word phrases:******(7)",
        "1000 word phrases:**(3)",
    ]
    assert (
        dict(phrases.format_histogram_report(entries_df, phrases_per_star=3).collect())[
            3
        ]
        == "2   word phrases:**(7)"
    )


def test_random_phrases_are_uniform_and_deterministic_per_seed(
    spark, strained, monkeypatch
):
    def generate(session, seed, listed="abcdefg"):
        return collect_as_dict(
            phrases.generate_random_phrases(
                make_df(session, [(w,) for w in listed], "word string"), 3600, seed
            )
        )

    generated = generate(spark, 1)
    length_counts = Counter(len(phrase.split(" ")) for phrase in generated.values())
    word_counts = Counter(
        word for phrase in generated.values() for word in phrase.split(" ")
    )
    assert sorted(generated) == list(range(1, 3601))
    assert sorted(length_counts) == list(range(5, 17)) and all(
        abs(count - 300) <= 120 for count in length_counts.values()
    )
    assert sorted(word_counts) == list("abcdefg") and max(
        word_counts.values()
    ) < 1.1 * min(word_counts.values())

    monkeypatch.setattr(phrases, "BROADCAST_VOCABULARY_BYTES", 0)
    assert generate(strained, 1) == generated != generate(spark, 2)
    assert generate(spark, 1, listed="") == {}


def test_random_phrases_join_vocabulary_once_without_shuffling_by_key(spark):
    plan = get_physical_plan(
        phrases.generate_random_phrases(
            make_df(spark, [("a",), ("b",)], "word string"), 100
        )
    )
    lookup_joins = [
        line for line in plan.splitlines() if "Join" in line and "_slice" not in line
    ]
    assert len(lookup_joins) == 1 and "hashpartitioning(key" not in plan


@pytest.mark.parametrize("broadcast_bytes", [0, phrases.BROADCAST_VOCABULARY_BYTES])
def test_partition_count_scales_with_random_phrase_count(
    strained, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(phrases, "BROADCAST_VOCABULARY_BYTES", broadcast_bytes)
    monkeypatch.setattr(phrases, "PHRASES_PER_TASK", 100)
    phrases_df = phrases.generate_random_phrases(
        make_df(strained, [("a",), ("b",)], "word string"), 3000
    )
    rows_per_partition = Counter(
        partition_id
        for partition_id, _ in phrases_df.select(
            F.spark_partition_id(), "value"
        ).collect()
    )
    assert (
        rows_per_partition.total() == 3000 and max(rows_per_partition.values()) <= 150
    )
