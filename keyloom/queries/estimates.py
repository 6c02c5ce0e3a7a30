"""Sketch and ML queries. Results are approximate, so tests check error bounds instead of reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.jobs import estimates, learning
from keyloom.jobs.topics import fit_topic_model
from keyloom.queries.dataset import Dataset, read_table_records


def approx_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct word counts per file and overall, to size a word count's output in advance."""
    sizes_df = estimates.estimate_vocabulary_sizes(
        Dataset(spark, folder).entries("text_lines")
    )
    return sizes_df.toDF("file_id", "file_words", "all_words")


def approx_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Store a fixed-size sketch of the phrases and estimate each stored word's frequency from the sketch alone."""
    dataset = Dataset(spark, folder)
    sketch_table = dataset.new_table("summary")
    estimates.build_word_sketch(dataset.entries("phrases"), sketch_table)
    words_df = (
        dataset.read("stored_counts")
        .filter("cache_name = 'words'")
        .selectExpr("entry_key AS word")
    )
    return estimates.estimate_word_counts(sketch_table, words_df)


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot keys that receive at least 0.1% of all writes, without counting every key."""
    return estimates.find_hot_keys(Dataset(spark, folder).read("page_puts"))


def approx_access_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of visit counts per category."""
    return estimates.estimate_visit_quantiles(
        Dataset(spark, folder).entries("web_pages")
    )


def approx_key_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Store a Bloom filter of the page keys and test each distinct lookup key against the filter alone."""
    dataset = Dataset(spark, folder)
    bloom_table = dataset.new_table("summary", "web_pages")
    estimates.build_key_bloom_filter(dataset.entries("web_pages"), bloom_table)
    lookup_keys_df = (
        dataset.read("page_gets")
        .selectExpr("entry_key AS key")
        .filter("key IS NOT NULL")
        .distinct()
    )
    return estimates.probe_key_bloom_filter(bloom_table, lookup_keys_df).toDF(
        "entry_key", "maybe_present"
    )


def learn_page_category(spark: SparkSession, folder: str) -> DataFrame:
    """Train a category classifier on addresses and return the stored predictions for holdout and unlabeled pages."""
    dataset = Dataset(spark, folder)
    pages_df = dataset.entries("web_pages")
    predictions = dataset.new_table("predictions", "web_pages")
    learning.learn_categories(pages_df, predictions)
    return read_table_records(predictions)


def learn_access_count(spark: SparkSession, folder: str) -> DataFrame:
    """Model visit counts from address and category and return stored predictions for holdout and unlabeled pages."""
    dataset = Dataset(spark, folder)
    pages_df = dataset.entries("web_pages")
    predictions = dataset.new_table("predictions", "web_pages")
    learning.learn_visits(pages_df, predictions)
    return read_table_records(predictions)


def learn_phrase_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a topic model on the phrases and return each phrase's stored dominant topic and its weight."""
    dataset = Dataset(spark, folder)
    phrases_df = dataset.entries("phrases")
    topics = dataset.new_table("topics", "phrases")
    fit_topic_model(phrases_df, topics)
    return read_table_records(topics)
