"""Pipeline that turns raw documents into training token ids: filter, deduplicate, decontaminate, tokenise.

Every stage takes the session, the previous stage's output, and the directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input schema and pass extra columns through unchanged.
Each accepts empty input; see the underlying operator for how it handles nulls, duplicate rows and very long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.bpe import BytePairCodec, Vocabulary, tokenise
from keyloom.llm.corpus import (
    apply_text_operator,
    materialise_and_clean_up,
    text_or_empty,
)
from keyloom.llm.decontamination import mark_contaminated
from keyloom.llm.jaccard import one_of_each_class
from keyloom.llm.line_dedup import remove_repeated_lines
from keyloom.llm.quality import score_quality
from keyloom.llm.queries import train_quality_model, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality classifier. If no document is labelled, keep them all."""
    model = train_quality_model(docs, sf_dir)
    return apply_text_operator(
        docs, lambda texts_df: score_quality(texts_df, model).filter("predicted = 1")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and recompute ``n_chars``. Documents that become blank as a result are dropped."""
    has_content = (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    cleaned_df = apply_text_operator(
        docs, lambda texts_df: remove_repeated_lines(texts_df).filter(has_content)
    )
    return cleaned_df.withColumn("n_chars", F.length(text_or_empty()).cast("bigint"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. A text with no words forms its own cluster."""
    return apply_text_operator(docs, one_of_each_class)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return apply_text_operator(
        docs,
        lambda texts_df: mark_contaminated(texts_df, benchmark_df).filter(
            "NOT contaminated"
        ),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with ``token_ids``, ``n_tokens`` and a flag for whether the ids decode to the original text."""
    return tokenise(docs, BytePairCodec(spark, Vocabulary.read())).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage reads the previous stage's Parquet output.

    Once a stage is materialised, its intermediate results and the previous stage's output are deleted.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream_stages, (_, stage_fn) = stages
        return materialise_and_clean_up(
            spark, lambda: stage_fn(spark, run_stages(upstream_stages), sf_dir)
        )

    return run_stages(STAGES)
