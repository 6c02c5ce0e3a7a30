"""Predefined queries that run the corpus operators with production parameters on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.bpe import BytePairCodec, Vocabulary
from keyloom.llm.corpus import text_or_empty
from keyloom.llm.decontamination import mark_contaminated
from keyloom.llm.exact_dedup import mark_exact_duplicates
from keyloom.llm.html_extraction import extract_main_text
from keyloom.llm.jaccard import mark_near_duplicates
from keyloom.llm.licenses import scan_licenses
from keyloom.llm.line_dedup import remove_repeated_lines
from keyloom.llm.pii import PATTERNS, sanitise
from keyloom.llm.quality import QualityModel, fit_quality, score_quality
from keyloom.llm.toxicity import fit_toxicity, score_toxicity


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def pii_sanitisation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII counts, the spans of its PII and disclosive terms, and its sanitised text."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return sanitise(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        "sanitised_text",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    round_trip = BytePairCodec(spark, Vocabulary.read()).round_trip(text_or_empty())
    digest_udf = F.arrow_udf(
        _compute_digests, "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    ).asNondeterministic()
    return (
        read_table(spark, sf_dir, "documents")
        .withColumn("of", digest_udf(round_trip))
        .select("doc_id", "of.*")
    )


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with different numbers, names and units."""
    marked = mark_contaminated(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return marked.select("doc_id", "contaminated", "item_ids", "reparameterised")


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with lines removed if they are within edit distance 2 of an earlier line."""
    cleaned = remove_repeated_lines(read_table(spark, sf_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and Jaccard similarity >= 0.8."""
    return mark_near_duplicates(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    scanned = scan_licenses(read_table(spark, sf_dir, "documents"))
    return scanned.select("doc_id", "licenses", "license_category", "license_sentences")


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. One third of the labels are held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    train_labels = (
        read_table(spark, sf_dir, "labels")
        .filter(~is_held_out)
        .selectExpr("doc_id", "toxic AS label")
    )
    scored = score_toxicity(docs, fit_toxicity(docs, train_labels))
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "toxic_spans"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score. One fifth of the labels are held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    scored = score_quality(docs, train_quality_model(docs, sf_dir))
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def train_quality_model(docs: DataFrame, sf_dir: str) -> QualityModel:
    """Train a quality model on ``docs`` using the labels in ``sf_dir``, excluding the held-out fold (one of five)."""
    train_labels = read_table(docs.sparkSession, sf_dir, "labels").filter(
        ~_in_fold(0, of=5)
    )
    return fit_quality(docs, train_labels.selectExpr("doc_id", "quality AS label"))


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with the id of the document retained from its group of exact duplicates."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "text_sha256", F.sha2(text_or_empty(), 256)
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, where ``of`` is the number of folds. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for token_ids, decoded in map(pa.StructArray.flatten, batches):
        id_digests = [
            sha256(ids.values.to_numpy().astype("<u4")).hexdigest() for ids in token_ids
        ]
        decoded_digests = [sha256(data.as_buffer()).hexdigest() for data in decoded]
        token_counts = token_ids.value_lengths().cast(pa.int64())
        yield pa.StructArray.from_arrays(
            [token_counts, id_digests, decoded_digests],
            ["n_tokens", "ids_sha256", "decoded_sha256"],
        )
