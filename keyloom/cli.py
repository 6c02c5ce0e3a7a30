"""Command-line interface: ``python -m keyloom COMMAND``. Exits with 0 on success, 1 on failure and 2 on usage errors."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from keyloom.errors import KeyloomError
from keyloom.jobs import (
    categories,
    count_files,
    inventory,
    lookups,
    mixed,
    page_lines,
    phrases,
    puts,
    replicas,
    statements,
    topology,
    traffic,
    transfer,
    words,
)
from keyloom.operators.splitters import DEFAULT_SPLITTER
from keyloom.plans.job import Job
from keyloom.plans.tally import Tally
from keyloom.queries.catalog import build_query_registry
from keyloom.registry import Registry
from keyloom.session import build_session
from keyloom.sources import text
from keyloom.sources.endpoints import (
    Sink,
    Source,
    TableSink,
    TableSource,
    TextSink,
    TextSource,
)
from keyloom.sources.table import KeyedTable
from keyloom.sources.versions import DEFAULT_SEGMENTS
from keyloom.streaming import counts
from keyloom.streaming.runner import Runner, read_text_stream
from keyloom.workspace import scratch_scope

Command = Callable[[SparkSession, Namespace], None]
Argument = tuple[str, dict[str, Any]]

JOBS: Registry[Job | Tally] = Registry("job")
JOBS.register("word-count", words.WORD_COUNT)
JOBS.register("word-pair-count", words.WORD_PAIR_COUNT)
JOBS.register("value-count", words.VALUE_COUNT)
JOBS.register("line-category-count", categories.LINE_CATEGORY_COUNT)
JOBS.register("page-category-count", categories.PAGE_CATEGORY_COUNT)
JOBS.register("label-count", mixed.LABEL_COUNT)
JOBS.register("count-file-sum", count_files.COUNT_LINE_SUM)
JOBS.register("host-traffic", traffic.HOST_TRAFFIC)
JOBS.register("category-visits", traffic.CATEGORY_VISITS)

PARSER = argparse.ArgumentParser(
    prog="keyloom", description="Spark jobs over keyed tables and text files."
)
_COMMANDS = PARSER.add_subparsers(required=True, metavar="COMMAND")


def make_argument(name: str, help: str, **kwargs: Any) -> Argument:
    return name, {"help": help, **kwargs}


def command(*arguments: Argument | list[Argument]) -> Callable[[Command], Command]:
    """Register a function as a subcommand named after it. A list of arguments is a required, mutually exclusive group."""

    def register(handler: Command) -> Command:
        name = handler.__name__.replace("_", "-")
        parser = _COMMANDS.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parser.set_defaults(command=handler)
        for arg_spec in arguments:
            group = (
                parser.add_mutually_exclusive_group(required=True)
                if isinstance(arg_spec, list)
                else parser
            )
            for flag, kwargs in arg_spec if isinstance(arg_spec, list) else [arg_spec]:
                group.add_argument(flag, **kwargs)
        return handler

    return register


TABLE_ARG = make_argument("table", "path of the keyed table")
TEXT_INPUT_ARG = make_argument("input", "a text file or a folder of them")
OUTPUT_FOLDER_ARG = make_argument("folder", "a folder that does not exist yet")
NUM_FILES_ARG = make_argument("--files", "number of text files to write", type=int)
QUARANTINE_ARG = make_argument(
    "--quarantine", "keyed table that receives what is set aside"
)
STRICT_ARG = make_argument(
    "--strict", "fail rather than set anything aside", action="store_true"
)
NUM_SEGMENTS_ARG = make_argument(
    "--num-segments",
    "segments of a table that is created",
    type=int,
    default=DEFAULT_SEGMENTS,
)
KEY_ARG = make_argument(
    "key", "the key as JSON; a list for a struct key", type=json.loads
)
STREAM_ARGS = (
    make_argument("input", "folder in which text files keep arriving"),
    TABLE_ARG,
    make_argument("checkpoint", "folder that keeps the stream's progress"),
    make_argument(
        "--interval", "keep running, with a batch this often, such as '30 seconds'"
    ),
    NUM_SEGMENTS_ARG,
)


@command(
    make_argument(
        "job", f"one of {', '.join(JOBS.names())}, or your own as package.module:NAME"
    ),
    [
        make_argument("--input-text", "read the lines of a file or folder"),
        make_argument("--input-table", "read a keyed table"),
    ],
    [
        make_argument("--output-text", "write a new text folder"),
        make_argument("--output-table", "upsert into a keyed table"),
    ],
    make_argument("--filter", "named filter for the input table"),
    make_argument("--input-converter", "named converter for the input table"),
    make_argument("--output-converter", "named converter for the output table"),
    make_argument("--segments", "read only these segments", type=int, nargs="+"),
    make_argument("--splitter", "named splitter for the input table"),
    make_argument("--read-batch", "entries read at a time", type=int),
    make_argument("--write-batch", "entries written at a time", type=int),
    make_argument(
        "--allow-types",
        "with label-count: write nothing unless all records have these types",
        nargs="*",
    ),
    NUM_FILES_ARG,
    NUM_SEGMENTS_ARG,
    QUARANTINE_ARG,
    STRICT_ARG,
)
def run(spark: SparkSession, options: Namespace) -> None:
    """Run a job from text or a keyed table to text or a keyed table."""
    job = JOBS.get(options.job)
    source = _build_source(spark, options)
    sink = _build_sink(spark, options)
    if options.allow_types is not None:
        source = mixed.TypeAllowlistSource(source, options.allow_types)
    print(job.run(source, sink, _get_quarantine_table(spark, options), options.strict))


@command(
    TEXT_INPUT_ARG,
    TABLE_ARG,
    make_argument("--in-turn", "number each file's lines from 1", action="store_true"),
    NUM_SEGMENTS_ARG,
)
def load(spark: SparkSession, options: Namespace) -> None:
    """Load text into a keyed table, keyed by line number."""
    if options.in_turn:
        transfer.load_files_in_order(
            text.read_numbered_lines(spark, options.input, per_file=True),
            _table(spark, options),
        )
    else:
        transfer.load_lines(options.input, _table(spark, options))


@command(
    make_argument("parquet", "Parquet data with one row per key"),
    TABLE_ARG,
    make_argument("--key", "SQL expression for the key", default="key"),
    make_argument("--value", "SQL expression for the value", default="value"),
    NUM_SEGMENTS_ARG,
)
def attach(spark: SparkSession, options: Namespace) -> None:
    """Create a keyed table from Parquet data without copying it."""
    _table(spark, options).attach(options.parquet, options.key, options.value)


@command(TABLE_ARG, OUTPUT_FOLDER_ARG)
def dump(spark: SparkSession, options: Namespace) -> None:
    """Write every entry as an unescaped, tab-separated key and value."""
    transfer.dump(_table(spark, options), options.folder)


@command(TABLE_ARG)
def clear(spark: SparkSession, options: Namespace) -> None:
    """Truncate a keyed table without dropping it."""
    _table(spark, options).clear()


@command(TABLE_ARG, KEY_ARG)
def get(spark: SparkSession, options: Namespace) -> None:
    """Print the value for a key as JSON, or null if the key is missing."""
    value = _table(spark, options).get(_parse_key(options))
    print(
        json.dumps(
            value.asDict(recursive=True) if isinstance(value, Row) else value,
            default=str,
        )
    )


@command(
    TABLE_ARG, KEY_ARG, make_argument("value", "the value as JSON", type=json.loads)
)
def put(spark: SparkSession, options: Namespace) -> None:
    """Insert or replace a single entry."""
    _table(spark, options).put(_parse_key(options), options.value)


@command(
    TABLE_ARG,
    make_argument("--per-segment", "one line for each segment", action="store_true"),
)
def size(spark: SparkSession, options: Namespace) -> None:
    """Print size statistics for a keyed table."""
    table = _table(spark, options)
    _print_json(
        inventory.compute_segment_stats(table)
        if options.per_segment
        else inventory.summarise_size(table.scan())
    )


@command(
    TABLE_ARG,
    OUTPUT_FOLDER_ARG,
    make_argument("--sorted", "order by value across all files", action="store_true"),
    NUM_FILES_ARG,
)
def backup(spark: SparkSession, options: Namespace) -> None:
    """Write a lossless text backup of a keyed table, one line per entry."""
    if options.sorted:
        transfer.export_sorted(_table(spark, options), options.folder, options.files)
    else:
        _reject_unused_options(options, "an unsorted backup", "files")
        transfer.backup(_table(spark, options), options.folder)


@command(make_argument("folder", "a backup"), TABLE_ARG)
def restore(spark: SparkSession, options: Namespace) -> None:
    """Upsert a backup into an existing keyed table."""
    transfer.restore(options.folder, _table(spark, options))


@command(
    TABLE_ARG, make_argument("--segments", "also move to this many segments", type=int)
)
def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a keyed table into one batch, and list the folders referenced only by older versions."""
    table = _table(spark, options)
    table.resegment(options.segments or table.version().segments)
    print(*table.retired_folders(table.version().number), sep="\n")


@command(TABLE_ARG)
def purge(spark: SparkSession, options: Namespace) -> None:
    """Separate live entries from overwritten and truncated ones, and list the folders that can then be deleted."""
    print(*_table(spark, options).purge(), sep="\n")


@command(
    make_argument("statement", "a query in Spark SQL"),
    TABLE_ARG,
    make_argument(
        "--key", "the column of the result that holds the key", default="key"
    ),
    make_argument(
        "--input",
        "a name and the keyed table or Parquet data behind it",
        nargs=2,
        action="append",
        default=[],
    ),
    NUM_SEGMENTS_ARG,
)
def sql(spark: SparkSession, options: Namespace) -> None:
    """Upsert the result of a SQL statement into a keyed table."""
    statements.run_statement(
        options.statement, dict(options.input), _table(spark, options), options.key
    )


@command(
    TABLE_ARG,
    make_argument("--phrases-per-star", "scale of the bars", type=int, default=1),
    make_argument("--json", "print counts rather than bars", action="store_true"),
    make_argument(
        "--output", "write the bars into this new folder rather than print them"
    ),
)
def histogram(spark: SparkSession, options: Namespace) -> None:
    """Print a histogram of the phrase lengths in a keyed table."""
    entries_df = _table(spark, options).scan()
    if options.json:
        _reject_unused_options(options, "counts", "output")
        _print_json(phrases.build_length_histogram(entries_df))
    elif options.output:
        phrases.write_report(
            phrases.format_histogram_report(entries_df, options.phrases_per_star),
            options.output,
        )
    else:
        for row in (
            phrases.format_histogram_report(entries_df, options.phrases_per_star)
            .orderBy("line_no")
            .toLocalIterator()
        ):
            print(row.line)


@command(
    make_argument("words", "text whose distinct words are drawn from"),
    OUTPUT_FOLDER_ARG,
    make_argument("count", "number of phrases", type=int),
    make_argument(
        "--seed", "the same seed gives the same phrases", type=int, default=0
    ),
)
def generate(spark: SparkSession, options: Namespace) -> None:
    """Write random phrases as text, one per line."""
    vocabulary_df = phrases.get_distinct_words(TextSource(spark, options.words).read())
    text.write_lines(
        phrases.generate_random_phrases(vocabulary_df, options.count, options.seed),
        F.col("value"),
        options.folder,
    )


@command(TEXT_INPUT_ARG, TABLE_ARG, QUARANTINE_ARG, NUM_SEGMENTS_ARG)
def import_counts(spark: SparkSession, options: Namespace) -> None:
    """Upsert tab-separated word counts into a keyed table, keeping the last line for each word."""
    print(
        count_files.import_counts(
            spark,
            options.input,
            _table(spark, options),
            _get_quarantine_table(spark, options),
        )
    )


@command(
    TEXT_INPUT_ARG,
    TABLE_ARG,
    make_argument(
        "--series", "in another series the same files count anew", default=""
    ),
    NUM_SEGMENTS_ARG,
)
def add_counts(spark: SparkSession, options: Namespace) -> None:
    """Add word counts from text files to the stored totals, counting each file only once."""
    added = words.add_incremental_word_counts(
        TextSource(spark, options.input), _table(spark, options), options.series
    )
    print("added" if added else "already added")


@command(TEXT_INPUT_ARG, QUARANTINE_ARG, STRICT_ARG)
def validate(spark: SparkSession, options: Namespace) -> None:
    """Count the valid and invalid lines in address|category files, and locate the invalid ones."""
    lines_df = text.read_numbered_lines(spark, options.input, per_file=True)
    validated_df = page_lines.validate_lines(
        lines_df, _get_quarantine_table(spark, options), options.strict
    )
    _print_json(validated_df.groupBy("is_bad").count())


@command(TABLE_ARG, OUTPUT_FOLDER_ARG)
def export_pages(spark: SparkSession, options: Namespace) -> None:
    """Write a keyed table of pages as address|category lines."""
    print(page_lines.export_lines(_table(spark, options).scan(), options.folder))


@command(
    make_argument("log", "Parquet data with put_id, put_at, entry_key and page"),
    TABLE_ARG,
    make_argument(
        "--daily", "apply one UTC day at a time, keeping progress in this folder"
    ),
    QUARANTINE_ARG,
)
def apply_puts(spark: SparkSession, options: Namespace) -> None:
    """Merge a log of writes into a keyed table of pages."""
    puts_df = spark.read.parquet(options.log)
    table = _table(spark, options)
    quarantine = _get_quarantine_table(spark, options)
    if options.daily:
        _print_json(puts.apply_daily_batches(puts_df, table, options.daily, quarantine))
    else:
        puts.apply_puts(puts_df, table, quarantine)


@command(
    make_argument("log", "Parquet data with get_id, asked_at and entry_key"),
    TABLE_ARG,
    OUTPUT_FOLDER_ARG,
    make_argument(
        "--as-of",
        "answer for the moment of each lookup, given this Parquet log of later writes",
    ),
)
def look_up(spark: SparkSession, options: Namespace) -> None:
    """Run a log of lookups against a keyed table of pages and write the results as Parquet."""
    gets_df = spark.read.parquet(options.log)
    table = _table(spark, options)
    if options.as_of:
        results_df = lookups.lookup_pages_as_of(
            gets_df, spark.read.parquet(options.as_of), table.scan()
        )
    else:
        results_df = lookups.lookup_pages(gets_df, table)
    results_df.write.parquet(options.folder)


@command(
    make_argument("caches", "Parquet data with a cache_id for every replicated table"),
    make_argument("owners", "Parquet data with cache_id, server and segment"),
    OUTPUT_FOLDER_ARG,
    make_argument("--splitter", "named splitter", default=DEFAULT_SPLITTER),
    make_argument(
        "--copies",
        "Parquet data with cache_id, segment and entry_key, for splitters that need sizes",
    ),
    QUARANTINE_ARG,
    STRICT_ARG,
)
def plan_reads(spark: SparkSession, options: Namespace) -> None:
    """Write the input splits of replicated tables as Parquet. Tables without servers are quarantined."""
    caches_df = spark.read.parquet(options.caches)
    owners_df = spark.read.parquet(options.owners)
    sizes_df = (
        replicas.segment_sizes(spark.read.parquet(options.copies))
        if options.copies
        else None
    )
    splits_df = topology.plan_reads(
        caches_df,
        owners_df,
        options.splitter,
        sizes_df,
        _get_quarantine_table(spark, options),
        options.strict,
    )
    splits_df.write.parquet(options.folder)


@command(*STREAM_ARGS)
def stream_words(spark: SparkSession, options: Namespace) -> None:
    """Update word counts incrementally as text files arrive."""
    runner = Runner(options.checkpoint, options.interval)
    counts.count_words(
        read_text_stream(spark, options.input), _table(spark, options), runner
    ).awaitTermination()


@command(
    *STREAM_ARGS, make_argument("quarantine", "keyed table that receives the bad lines")
)
def stream_categories(spark: SparkSession, options: Namespace) -> None:
    """Update category counts incrementally as address|category files arrive."""
    lines_df = read_text_stream(spark, options.input)
    runner = Runner(options.checkpoint, options.interval)
    counts.count_categories(
        lines_df, _table(spark, options), _get_quarantine_table(spark, options), runner
    ).awaitTermination()


@command(
    make_argument("name", "which query; a wrong name lists them all"),
    make_argument("data", "folder with one NAME.parquet for each table"),
    make_argument(
        "--output", "write all rows here as Parquet rather than show the first"
    ),
)
def query(spark: SparkSession, options: Namespace) -> None:
    """Run one of the built-in queries over a data folder."""
    result_df = build_query_registry().get(options.name)(spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = PARSER.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("keyloom").setLevel(logging.INFO)
    try:
        with scratch_scope():
            options.command(spark or build_session(), options)
    except (KeyloomError, PySparkException) as error:
        print(f"keyloom: {error}", file=sys.stderr)
        return 1
    return 0


def _table(spark: SparkSession, options: Namespace) -> KeyedTable:
    return KeyedTable(
        spark, options.table, getattr(options, "num_segments", DEFAULT_SEGMENTS)
    )


def _get_quarantine_table(spark: SparkSession, options: Namespace) -> KeyedTable | None:
    return (
        KeyedTable(spark, options.quarantine, segments=1)
        if options.quarantine
        else None
    )


def _parse_key(options: Namespace) -> Any:
    return tuple(options.key) if isinstance(options.key, list) else options.key


def _build_source(spark: SparkSession, options: Namespace) -> Source:
    table_options = ("filter", "input_converter", "segments", "splitter", "read_batch")
    if options.input_table:
        return TableSource(
            KeyedTable(spark, options.input_table),
            *(getattr(options, name) for name in table_options),
        )
    _reject_unused_options(options, "text input", *table_options)
    return TextSource(spark, options.input_text)


def _build_sink(spark: SparkSession, options: Namespace) -> Sink:
    if options.output_text:
        _reject_unused_options(
            options, "text output", "output_converter", "write_batch"
        )
        return TextSink(spark, options.output_text, options.files)
    _reject_unused_options(options, "an output table", "files")
    table = KeyedTable(spark, options.output_table, options.num_segments)
    return TableSink(table, options.output_converter, options.write_batch)


def _reject_unused_options(
    options: Namespace, context: str, *option_names: str
) -> None:
    """Exit with a usage error if any of the named options is set, since it would have no effect."""
    for name in option_names:
        if getattr(options, name):
            PARSER.error(f"--{name.replace('_', '-')} does not apply to {context}")


def _print_json(summary_df: DataFrame) -> None:
    for row in (
        summary_df.orderBy(summary_df.columns[0])
        .select(F.to_json(F.struct("*")))
        .toLocalIterator()
    ):
        print(row[0])
