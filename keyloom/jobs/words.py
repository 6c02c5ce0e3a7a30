"""Word count and inverted index jobs over text values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.errors import BadInput
from keyloom.functions.entries import key_value
from keyloom.functions.segments import segment_for_integer_key
from keyloom.functions.text import words
from keyloom.operators.skew import lookup_join
from keyloom.plans.job import Job
from keyloom.plans.rules import ColumnReducer
from keyloom.sources import text
from keyloom.sources.endpoints import TextSource
from keyloom.sources.table import KeyedTable
from keyloom.sources.versions import Mark
from keyloom.workspace import materialize

# Approximate maximum number of keys in one stored posting list of an inverted index.
KEYS_PER_POSTING_LIST = 500_000

SUM_REDUCER = ColumnReducer(F.sum, "bigint")


def _emit_unit_counts(key: Column | str, df: DataFrame) -> DataFrame:
    return df.select(key_value(key, F.lit(1).cast("bigint")))


def emit_words(entries: DataFrame) -> DataFrame:
    """Emit a (word, 1) pair for every word in every value."""
    return _emit_unit_counts(F.explode(words(F.col("value"))), entries)


def extract_bigrams(entries: DataFrame) -> DataFrame:
    """Return each word as ``first_word`` and the next as ``second_word``, which is null at the end of a value."""
    tokenised = entries.select(words(F.col("value")).alias("first_word"))
    shifted = tokenised.withColumn(
        "second_word", F.slice("first_word", 2, F.size("first_word"))
    )
    return shifted.select(F.inline(F.arrays_zip("first_word", "second_word")))


def emit_word_pairs(entries: DataFrame) -> DataFrame:
    return _emit_unit_counts(
        F.struct("first_word", "second_word"),
        extract_bigrams(entries).filter("second_word IS NOT NULL"),
    )


def emit_values(entries: DataFrame) -> DataFrame:
    """Emit a (value, 1) pair for every entry."""
    return _emit_unit_counts("value", entries)


WORD_COUNT = Job("word count", mapper=emit_words, reducer=SUM_REDUCER)
WORD_PAIR_COUNT = Job("word pair count", mapper=emit_word_pairs, reducer=SUM_REDUCER)
VALUE_COUNT = Job("value count", mapper=emit_values, reducer=SUM_REDUCER)


def get_most_frequent_words(entries: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` most frequent words, breaking ties by byte order.

    The columns are ``word``, ``place`` (its rank), ``word_count`` and ``share`` (its fraction of all occurrences).
    """
    counts = WORD_COUNT.transform(entries).toDF("word", "word_count")
    sort_order = [F.desc("word_count"), F.asc("word")]
    rank = F.row_number().over(Window.orderBy(*sort_order))
    share = F.col("word_count") / counts.select(F.sum("word_count")).scalar()
    return (
        counts.orderBy(*sort_order)
        .limit(top_n)
        .select("word", rank.alias("place"), "word_count", share.alias("share"))
    )


def add_incremental_word_counts(
    source: TextSource, totals: KeyedTable, namespace: str = ""
) -> bool:
    """Add the word counts of unprocessed files in ``source`` to ``totals``. Return False if there are no new files.

    Files are identified by their fully qualified name, however the input path is written, and are recorded in the same
    commit as their counts. The job fails if a processed file has changed size. Files are tracked per ``namespace``, so
    the same files are counted again under a different one.
    """
    files = (
        text.list_file_sizes(source.spark, source.path)
        .withColumn("id", F.xxhash64("file"))
        .collect()
    )
    marks = {
        row.id: Mark(f"delivery:{namespace}:{row.file}", row.size) for row in files
    }
    while True:
        committed_sizes = totals.version().marks if totals.exists() else {}
        if changed_files := [
            row.file
            for row in files
            if committed_sizes.get(marks[row.id].writer, row.size) != row.size
        ]:
            raise BadInput(
                f"{len(changed_files)} files have changed since they were added, such as {changed_files[0]}"
            )
        pending_marks = {
            file_id: mark
            for file_id, mark in marks.items()
            if mark.writer not in committed_sizes
        }
        if not pending_marks:
            return False
        lines = source.read().filter(
            f"xxhash64(key) IN ({', '.join(map(str, pending_marks))})"
        )
        if totals.add(WORD_COUNT.transform(lines), *pending_marks.values()):
            return True


def build_inverted_index(
    entries: DataFrame,
    index: KeyedTable,
    segments: int,
    keys_per_list: int = KEYS_PER_POSTING_LIST,
) -> None:
    """Build an inverted index from each word to the integer keys whose values contain it, grouped by key segment.

    Frequent words occur in much of the table, so words are counted first and their posting lists are sharded by key
    hash into enough ``part``s to keep each near ``keys_per_list``. Part 0 denotes an unsharded list.
    The index is overwritten because words may have been removed since the last build.
    """
    num_parts = F.ceil(F.col("value") / keys_per_list).alias("parts")
    frequent_words = (
        WORD_COUNT.transform(entries)
        .select(F.col("key").alias("word"), num_parts)
        .filter("parts > 1")
    )
    occurrences = entries.select("key", F.explode(words(F.col("value"))).alias("word"))
    part = F.zeroifnull(F.pmod(F.xxhash64("key"), F.col("parts")) + 1)
    posting_lists = (
        lookup_join(occurrences, materialize(frequent_words), ["word"], "left")
        .groupBy(
            "word",
            segment_for_integer_key(F.col("key"), segments).alias("segment"),
            part.alias("part"),
        )
        .agg(
            F.sort_array(F.collect_set("key")).alias("entry_keys"),
            F.count("*").alias("occurrences"),
        )
    )
    key = F.struct("word", "segment", "part")
    value = F.struct("entry_keys", "occurrences")
    index.replace_all(posting_lists.select(key_value(key, value)))


def merge_posting_lists(index_entries: DataFrame) -> DataFrame:
    """Return sorted ``entry_keys`` and ``occurrences`` per ``word`` and ``segment``, shuffling only sharded lists."""
    posting_lists = index_entries.select("key.*", "value.*")
    entry_keys = F.sort_array(F.flatten(F.collect_list("entry_keys")))
    merged = (
        posting_lists.filter("part > 0")
        .groupBy("word", "segment")
        .agg(entry_keys, F.sum("occurrences"))
    )
    return posting_lists.filter("part = 0").drop("part").union(merged)
