"""Shared helpers for corpus operators: text digests, row keys and materialised intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.operators.skew import SALT, HotKeys
from keyloom.session import with_session_conf
from keyloom.workspace import new_scratch_folder, scratch_scope

# Composite key that identifies a row even if ids are null or duplicated. Rows with the same id and text share a key.
ROW_KEY = ["doc_id", "variant"]
RELEASE_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A lookup table is broadcast only if its measured size is within this limit.
MAX_BROADCAST_BYTES = 64 << 20


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def digest(text: Column) -> Column:
    """Return a 16-byte hash to use in place of the text in joins and shuffles."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the row key and ``text``, replacing null text with an empty string."""
    return docs.select(
        "doc_id",
        F.xxhash64(text_or_empty()).alias("variant"),
        text_or_empty().alias("text"),
    )


def join_row_results(
    docs: DataFrame,
    results: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add ``columns`` derived from each row's result struct (null if unmatched).

    ``results`` must have at most one row per row key. New columns replace existing columns of the same name.
    """
    result_col = unique_column_name(docs, "finding")
    variant_col = unique_column_name(docs, "variant")
    # Results grow with the corpus, so force a sort-merge join: they are never broadcast and the plan is stable.
    result_structs = results.select(F.struct(*results.columns).alias(result_col)).hint(
        "merge"
    )
    result = F.col(result_col)
    # Compute the join key before the join so the text is shuffled only if the output needs it.
    keyed_docs = docs.withColumn(variant_col, F.xxhash64(text_or_empty()))
    join_condition = F.col("doc_id").eqNullSafe(result["doc_id"]) & (
        F.col(variant_col) == result["variant"]
    )
    return (
        keyed_docs.join(result_structs, join_condition, "left")
        .withColumns(dict(columns(result)))
        .drop(result_col, variant_col)
    )


def apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator`` and keep only the columns of ``docs``, avoiding name collisions with any columns it adds."""
    temp_names = [
        name if name in ("doc_id", "text") else f"_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return operator(docs.toDF(*temp_names)).select(temp_names).toDF(*docs.columns)


def unique_column_name(rows: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def stored(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` to shared scratch storage so the result survives executor loss."""
    return _write_and_release_shuffle(
        rows, new_scratch_folder(rows.sparkSession, "corpus")
    )


def materialise_and_clean_up(
    spark: SparkSession, step: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``step`` like :func:`stored`, then delete the step's intermediate scratch data."""
    folder = new_scratch_folder(spark, "corpus")
    with scratch_scope():
        return _write_and_release_shuffle(step(), folder)


def _write_and_release_shuffle(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. Shuffle files are never reused, so request immediate cleanup."""
    with_session_conf(rows, {RELEASE_SHUFFLES_SETTING: "true"}).write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def join_materialised(
    rows: DataFrame, lookup: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join a materialised ``lookup``: broadcast it if it measures small enough, else sort-merge with salted hot keys."""
    lookup_bytes = (
        lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if lookup_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), on, how)
    hot_keys = HotKeys.detect(rows, [on])
    return (
        hot_keys.spread(rows)
        .join(hot_keys.repeat(lookup).hint("merge"), hot_keys.join_keys, how)
        .drop(SALT)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, value: Column
) -> DataFrame:
    """Return ``label``, ``value`` and ``draw`` for up to ``max_rows`` labelled documents with the lowest ``draw``.

    ``draw`` is a hash, so the sample is deterministic regardless of row order or partitioning. Null labels, labels with
    a null id and conflicting labels are ignored.
    """
    labels_by_doc = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    ).groupBy("doc_id")
    labels_by_doc = labels_by_doc.agg(
        F.min("label").cast("int").alias("label"), F.max("label").alias("highest")
    )
    sampled_labels = (
        labels_by_doc.filter("label = highest")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return (
        labelled_docs.select("label", value, F.xxhash64("doc_id", "text").alias("draw"))
        .orderBy("draw")
        .limit(max_rows)
    )
