"""Running counts over streams of entries.

Counts are kept in the streaming state store. Each micro-batch upserts the new totals for the keys it updated, so
replaying a micro-batch after a restart is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyloom.functions.entries import key_value
from keyloom.functions.text import is_valid_page_line, line_category
from keyloom.jobs.phrases import count_lengths
from keyloom.jobs.words import WORD_COUNT
from keyloom.sources.table import KeyedTable
from keyloom.sources.versions import Mark
from keyloom.streaming.runner import Runner
from keyloom.workspace import scratch_copy


def sync_aggregate_to_table(
    aggregate_df: DataFrame, table: KeyedTable, runner: Runner
) -> StreamingQuery:
    """Upsert the updates of a streaming aggregate with ``key`` and ``value`` columns into ``table``."""
    return runner.start(
        aggregate_df, lambda updates_df, _: table.upsert(updates_df, distinct=True)
    )


def count_words(lines: DataFrame, counts: KeyedTable, runner: Runner) -> StreamingQuery:
    return sync_aggregate_to_table(
        WORD_COUNT.transform(lines), counts.create("string", "bigint"), runner
    )


def count_phrase_lengths(
    phrases: DataFrame, histogram: KeyedTable, runner: Runner
) -> StreamingQuery:
    return sync_aggregate_to_table(
        count_lengths(phrases), histogram.create("int", "bigint"), runner
    )


def count_categories(
    lines: DataFrame, counts: KeyedTable, quarantine: KeyedTable, runner: Runner
) -> StreamingQuery:
    """Maintain a count record per category from ``address|category`` lines.

    Malformed lines never fail the stream: they are counted in ``quarantine``, keyed by source file and line content.
    """
    counts.create("string", "struct<count:bigint>")
    line = F.col("value")
    quarantine_key = F.when(
        ~is_valid_page_line(line),
        F.struct(F.col("key").alias("origin"), line.alias("content")),
    )

    def process_batch(batch: DataFrame, _: Mark) -> None:
        with scratch_copy(batch) as updates_df:
            quarantine.upsert(
                updates_df.filter("bad IS NOT NULL").select(key_value("bad", "count")),
                distinct=True,
            )
            counts.upsert(
                updates_df.filter("bad IS NULL").select(
                    key_value("category", F.struct("count"))
                ),
                distinct=True,
            )

    return runner.start(
        lines.groupBy(
            line_category(line).alias("category"), quarantine_key.alias("bad")
        ).count(),
        process_batch,
    )
