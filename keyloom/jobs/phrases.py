"""Build phrase length histograms, format them as text reports, and generate random phrases as test data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions.text import phrase_length, words
from keyloom.operators.ordering import with_row_number
from keyloom.sizing import get_shuffle_partitions
from keyloom.sources import text
from keyloom.workspace import checkpoint_with_metrics

# Format strings for the histogram report.
REPORT_HEADER = "TOTAL PHRASES ANALYZED: %d. HISTOGRAM:"
REPORT_BAR = "%-3d word phrases:%s(%d)"
# Minimum and maximum number of words in a generated phrase.
MIN_WORDS, MAX_WORDS = 5, 16
# Vocabularies up to this in-memory size are broadcast; larger ones use a shuffle join.
BROADCAST_VOCABULARY_BYTES = 128 << 20
BYTES_PER_HELD_ROW = 48
# Limits the phrases aggregated per task, regardless of how many are requested.
PHRASES_PER_TASK = 100_000


def count_lengths(entries: DataFrame) -> DataFrame:
    """Return the number of phrases (``value``) for each phrase length (``key``). Supports streaming DataFrames."""
    return entries.groupBy(phrase_length(F.col("value")).alias("key")).agg(
        F.count("*").alias("value")
    )


def with_total_phrases(length_counts: DataFrame) -> DataFrame:
    """Return ``n_words``, ``phrase_count`` and ``total_phrases``, summing the counts to avoid a second scan."""
    counts, total = _materialise_with_total(length_counts)
    return counts.withColumn("total_phrases", F.lit(total).cast("bigint"))


def build_length_histogram(entries: DataFrame) -> DataFrame:
    return with_total_phrases(count_lengths(entries))


def format_histogram_report(entries: DataFrame, phrases_per_star: int = 1) -> DataFrame:
    """Return the report as ``line_no`` and ``line``: a header, then one bar per phrase length in ascending order.

    A bar has one star for every ``phrases_per_star`` phrases after the first. Increase it for large tables.
    """
    counts, total = _materialise_with_total(count_lengths(entries))
    stars = F.repeat(
        F.lit("*"), F.expr(f"int((phrase_count - 1) div {phrases_per_star:d})")
    )
    # A single-partition window is safe here: n distinct lengths require at least n * n / 2 bytes of phrases.
    numbered = counts.withColumn(
        "line_no", F.row_number().over(Window.orderBy("n_words")) + 1
    )
    # Bar length grows with table size, so repartition before rendering the bars.
    repartitioned = numbered.repartition(
        get_shuffle_partitions(entries.sparkSession), "line_no"
    )
    bars = repartitioned.select(
        "line_no", F.format_string(REPORT_BAR, "n_words", stars, "phrase_count")
    )
    header = entries.sparkSession.range(1, numPartitions=1).select(
        F.lit(1), F.lit(REPORT_HEADER % total)
    )
    return header.union(bars).toDF("line_no", "line")


def write_report(report: DataFrame, folder: str) -> None:
    """Write a :func:`format_histogram_report` result as one text file, or several in name order for very long bars."""
    text.write_globally_sorted(report, F.col("line"), folder, ["line_no"])


def get_distinct_words(entries: DataFrame) -> DataFrame:
    return entries.select(F.explode(words(F.col("value"))).alias("word")).distinct()


def generate_random_phrases(
    vocabulary: DataFrame, count: int, seed: int = 0
) -> DataFrame:
    """Generate entries keyed 1 to ``count``, each of 5 to 16 words sampled uniformly from ``vocabulary``.

    ``vocabulary`` holds distinct values in its ``word`` column. Each word is chosen by hashing the seed, key and
    position, so the output does not depend on partitioning or task retries.
    """
    indexed_vocab = with_row_number(vocabulary, "word_no", ["word"])
    vocab_size, vocab_bytes = indexed_vocab.select(
        F.count("*"), F.sum(F.octet_length("word") + BYTES_PER_HELD_ROW)
    ).first()
    spark = vocabulary.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(count / PHRASES_PER_TASK)
    )
    keys = spark.range(
        1, count + 1 if vocab_size else 1, numPartitions=num_partitions
    ).toDF("key")
    num_words = (
        F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(MAX_WORDS - MIN_WORDS + 1))
        + MIN_WORDS
    )
    positions = keys.withColumn(
        "place", F.explode(F.sequence(F.lit(0), num_words.cast("int") - 1))
    )
    samples = positions.withColumn(
        "word_no",
        F.pmod(F.xxhash64(F.lit(seed), "key", "place"), F.lit(vocab_size or 1)) + 1,
    )
    if vocab_size and vocab_bytes <= BROADCAST_VOCABULARY_BYTES:
        # The broadcast join preserves partitioning by key, so the aggregation below needs no shuffle.
        sampled_words = samples.join(F.broadcast(indexed_vocab), "word_no")
    else:
        join_partitions = max(num_partitions, get_shuffle_partitions(spark))
        sampled_words = (
            samples.repartition(join_partitions, "word_no")
            .join(indexed_vocab, "word_no")
            .repartition(num_partitions, "key")
        )
    ordered_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return sampled_words.groupBy("key").agg(
        F.array_join(ordered_words, " ").alias("value")
    )


def _materialise_with_total(length_counts: DataFrame) -> tuple[DataFrame, int]:
    renamed = length_counts.selectExpr("key AS n_words", "value AS phrase_count")
    counts, metrics = checkpoint_with_metrics(
        renamed, {"phrases": F.sum("phrase_count")}
    )
    return counts, metrics["phrases"] or 0
