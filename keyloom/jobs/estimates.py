"""Approximate queries using compact, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.text import words
from keyloom.jobs.traffic import filter_complete_pages
from keyloom.operators.frequent import find_frequent_items
from keyloom.operators.sketches import BloomFilter, CountMin
from keyloom.sources.table import KeyedTable

# HyperLogLog with 2 ** 14 registers: a standard error of 0.8%.
VOCABULARY_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
WORD_SKETCH = CountMin()


def estimate_vocabulary_sizes(entries_df: DataFrame) -> DataFrame:
    """Estimate distinct word counts per ``key`` (e.g. source file) as ``key_words``, and overall as ``all_words``."""
    words_df = entries_df.select(
        "key", F.explode_outer(words(F.col("value"))).alias("word")
    )
    sketches_df = words_df.groupBy("key").agg(
        F.hll_sketch_agg("word", VOCABULARY_PRECISION).alias("sketch")
    )
    overall_estimate = sketches_df.select(
        _estimate_distinct_count(F.hll_union_agg("sketch"))
    ).scalar()
    return sketches_df.select(
        "key",
        _estimate_distinct_count(F.col("sketch")).alias("key_words"),
        overall_estimate.alias("all_words"),
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    # An unmerged sketch's estimate depends on update order. After a self-union it depends only on the set of items.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def build_word_sketch(entries_df: DataFrame, sketch_table: KeyedTable) -> None:
    """Store a count-min sketch of all word occurrences. Its size is independent of the vocabulary size."""
    words_df = entries_df.select(F.explode(words(F.col("value"))).alias("word"))
    sketch_table.replace_all(WORD_SKETCH.summarise(words_df, "word"))


def estimate_word_counts(sketch_table: KeyedTable, query_df: DataFrame) -> DataFrame:
    """Add an ``estimate`` of each ``word``'s frequency to ``query_df``. The sketch never underestimates."""
    return WORD_SKETCH.estimate(sketch_table.scan(), query_df, "word")


def build_key_bloom_filter(entries_df: DataFrame, filter_table: KeyedTable) -> None:
    """Store a Bloom filter of the keys, using 12 bits per key."""
    filter_table.replace_all(
        BloomFilter.sized_for(entries_df.count()).summarise(entries_df, "key")
    )


def probe_key_bloom_filter(filter_table: KeyedTable, query_df: DataFrame) -> DataFrame:
    """Add a ``maybe_present`` flag for each ``key`` in ``query_df``. False positives are possible; false negatives are not."""
    blocks_df = filter_table.scan()
    return BloomFilter.of(blocks_df).test(blocks_df, query_df, "key")


def find_hot_keys(puts_df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return each ``entry_key`` with at least ``min_share`` of all submitted writes, and an ``estimate`` of its count."""
    return find_frequent_items(puts_df, F.col("entry_key"), min_share).toDF(
        "entry_key", "estimate"
    )


def estimate_visit_quantiles(pages_df: DataFrame) -> DataFrame:
    """Return the exact ``page_count`` and approximate ``p50``, ``p90`` and ``p99`` visit counts per category."""
    percentiles = F.percentile_approx(
        "access_count", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    per_category_df = (
        filter_complete_pages(pages_df)
        .groupBy("category")
        .agg(F.count("*").alias("page_count"), percentiles.alias("found"))
    )
    quantile_cols = [
        F.col("found")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return per_category_df.select("category", "page_count", *quantile_cols)
