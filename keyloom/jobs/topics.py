"""Topic modelling for short phrases: a mixture of unigrams, fitted by expectation maximisation (Nigam et al., 2000).

Phrases are only about a dozen words long, so each is assumed to come from a single topic. The model is a table with a
row for every word in the corpus, holding the *evidence* (log-likelihood ratio) that one occurrence gives for each
topic. Words that are equally likely in all topics contribute no evidence, so no stop-word list is needed.

Phrases are partitioned into blocks once and are not shuffled again. In each iteration, every block computes its word
counts per topic and receives the totals across all blocks. The shuffle is therefore one row per block and distinct
word, regardless of word frequency.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom.functions.entries import key_value
from keyloom.functions.text import words
from keyloom.sources.table import KeyedTable
from keyloom.workspace import scratch_copy, materialize_to_parquet

# Initialise topics to be nearly identical, so that the data separates them instead of the random initialisation.
INITIAL_SPREAD = 0.5
# Fewer blocks reduce shuffle volume and more blocks increase parallelism, so between these block sizes both the
# number of blocks and their size grow with the square root of the input size.
SMALL_BLOCK_BYTES = 24 << 20
LARGE_BLOCK_BYTES = 192 << 20
# Start a new block once the vocabulary reaches this size, which bounds the model held in memory by each task.
WORDS_PER_BLOCK = 1_000_000
# Checkpoint the counts at this interval to limit recomputation after an executor failure.
ITERATIONS_PER_CHECKPOINT = 4
# Sentinel word whose counts hold the per-topic totals; real words are never empty. It has index 0 in every block.
ALL_WORDS_KEY = ""


def fit_topic_model(
    entries: DataFrame,
    output_table: KeyedTable,
    topics: int = 20,
    iterations: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Fit the model and store each phrase's most probable ``topic`` (zero-based) and its probability as ``weight``.

    Results are stored under the phrase's key, and both fields are null for a phrase without words. Returns the model as
    ``word``, ``topic`` and ``weight``, the expected number of the word's occurrences in that topic.
    """
    topic_cols = [f"topic{topic}" for topic in range(topics)]
    num_tasks = _choose_num_tasks(entries)
    with scratch_copy(
        _build_block_chunks(entries, num_tasks)
    ) as chunks, _cache_for_cogroup(
        chunks.drop("first_place", "words"), num_tasks
    ) as cached_chunks:

        def apply_per_block(
            func: Callable,
            blocks: DataFrame,
            model: DataFrame,
            evidence: Callable,
            schema: StructType,
        ):
            cogrouped = blocks.groupBy("block").cogroup(
                model.repartitionById(num_tasks, F.col("block")).groupBy("block")
            )
            return cogrouped.applyInArrow(
                lambda block, model_rows: func(
                    block, model_rows, evidence(model_rows, topic_cols)
                ),
                schema,
            )

        block_vocab = chunks.select(
            "block", "first_place", F.posexplode("words").alias("number", "word")
        )
        init_exprs = (
            f"{INITIAL_SPREAD}D * hash({seed}, '{name}', word) / {2**31}D AS {name}"
            for name in topic_cols
        )
        model, evidence = (
            block_vocab.selectExpr(
                "block", "first_place + number AS place", "word", *init_exprs
            ),
            _to_topic_word_matrix,
        )
        token_chunks, schema = (
            cached_chunks.drop("phrases").toDF("block", "lengths", "places"),
            model.schema.toNullable(),
        )
        global_sums = {
            name: F.sum(name).over(Window.partitionBy("word")) for name in topic_cols
        }
        for remaining_iterations in reversed(range(max(iterations, 1))):
            counts = apply_per_block(
                _count_words_by_topic, token_chunks, model, evidence, schema
            )
            counts = (
                counts
                if remaining_iterations % ITERATIONS_PER_CHECKPOINT
                else materialize_to_parquet(counts)
            )
            model, evidence = counts.withColumns(global_sums), _compute_log_ratios

        schema = StructType().add(
            "phrase", cached_chunks.schema["phrases"].dataType.elementType
        )
        predictions = apply_per_block(
            _predict_topics,
            cached_chunks,
            model,
            evidence,
            schema.add("topic", "integer").add("weight", "double"),
        )
        predictions = predictions.withColumn(
            "entry", F.explode(F.sequence(F.lit(1), "phrase.entries"))
        )
        output_table.replace_all(
            predictions.select(key_value("phrase.key", F.struct("topic", "weight")))
        )
    counts = (
        counts.filter(F.col("word") != ALL_WORDS_KEY)
        .groupBy("word")
        .sum(*topic_cols)
        .toDF("word", *topic_cols)
    )
    return counts.select(
        "word", F.posexplode(F.array(*topic_cols)).alias("topic", "weight")
    )


def _choose_num_tasks(entries: DataFrame) -> int:
    total_bytes = entries.select(F.sum(F.octet_length("value"))).first()[0] or 1
    return math.ceil(
        max(math.sqrt(total_bytes / SMALL_BLOCK_BYTES), total_bytes / LARGE_BLOCK_BYTES)
    )


def _build_block_chunks(entries: DataFrame, tasks: int) -> DataFrame:
    """Partition the phrases into blocks, encoded as chunks of a few thousand phrases each.

    Entries that share a key are concatenated into one phrase. Each chunk holds the ``lengths`` of its ``phrases`` and
    the indices of their words in the block vocabulary (``places``), both as packed 32-bit integers, plus the ``words``
    it appends to that vocabulary starting at index ``first_place``.
    """
    text = F.concat_ws(" ", F.collect_list(F.col("value").cast("string")))
    phrases = entries.groupBy("key").agg(
        F.count("*").alias("entries"), text.alias("text")
    )
    partitioned = phrases.repartitionById(tasks, F.hash("key"))
    partitioned = partitioned.select(
        F.struct("key", "entries").alias("phrase"), words(F.col("text")).alias("words")
    )
    schema = partitioned.select(F.array("phrase").alias("phrases")).schema.toNullable()
    for field in StructType.fromDDL(
        "block int, lengths binary, places binary, first_place int, words array<string>"
    ):
        schema.add(field)
    return partitioned.mapInArrow(_encode_chunks, schema).withColumn(
        "block", F.col("block") * tasks + F.spark_partition_id()
    )


def _encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block_id, word_to_index = 0, {}
    for batch in batches:
        tokens = batch["words"].flatten().dictionary_encode()
        batch_vocab, first_index = tokens.dictionary.to_numpy(
            zero_copy_only=False
        ), len(word_to_index)
        new_words = [
            word for word in (ALL_WORDS_KEY, *batch_vocab) if word not in word_to_index
        ]
        word_to_index.update(
            (word, index) for index, word in enumerate(new_words, first_index)
        )
        word_indices = np.fromiter(map(word_to_index.get, batch_vocab), "<i4")[
            tokens.indices.to_numpy()
        ]
        yield pa.record_batch(
            {
                "phrases": pa.ListArray.from_arrays([0, len(batch)], batch["phrase"]),
                "block": pa.array([block_id], pa.int32()),
                "lengths": [
                    batch["words"].value_lengths().to_numpy().astype("<i4").tobytes()
                ],
                "places": [word_indices.tobytes()],
                "first_place": pa.array([first_index], pa.int32()),
                "words": pa.array([new_words], pa.list_(pa.string())),
            }
        )
        if len(word_to_index) >= WORDS_PER_BLOCK:
            block_id, word_to_index = block_id + 1, {}


@contextmanager
def _cache_for_cogroup(pieces: DataFrame, tasks: int) -> Iterator[DataFrame]:
    """Cache ``pieces`` partitioned and sorted by block, so that later cogroups do not shuffle or sort them again."""
    cached = (
        pieces.repartitionById(tasks, F.col("block"))
        .sortWithinPartitions("block")
        .persist()
    )
    try:
        # Spark only uses a cache's partitioning and ordering once the cache is materialised.
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def _to_topic_word_matrix(model: pa.Table, names: list[str]) -> np.ndarray:
    """Convert a block's model rows to a matrix with one row per topic and one column per vocabulary index."""
    order = np.argsort(model["place"].to_numpy())
    matrix = np.empty((len(names), len(model)))
    for topic, name in enumerate(names):
        matrix[topic] = model[name].to_numpy()[order]
    return matrix


def _compute_log_ratios(counts: pa.Table, names: list[str]) -> np.ndarray:
    """Return the log ratio of each word's per-topic to overall probability, smoothed towards 0 for rare words."""
    ratios = _to_topic_word_matrix(counts, names)
    num_topics = len(names)
    word_totals = ratios.sum(axis=0)
    topic_totals = ratios[:, :1]
    ratios *= (topic_totals.sum() + num_topics) / (topic_totals + 1)
    ratios += num_topics
    ratios /= word_totals + num_topics
    return np.log(ratios, out=ratios)


def _iter_topic_posteriors(
    block: pa.Table, evidence: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each chunk's phrase lengths, word indices and per-phrase posterior topic probabilities."""
    for chunk in zip(block["lengths"], block["places"]):
        lengths, word_indices = (
            np.frombuffer(packed.as_buffer(), "<i4").astype(np.intp) for packed in chunk
        )
        phrase_indices = np.repeat(np.arange(len(lengths)), lengths)
        scores = np.array(
            [
                np.bincount(
                    phrase_indices, topic_evidence.take(word_indices), len(lengths)
                )
                for topic_evidence in evidence
            ],
            float,
        )
        exp_scores = np.exp(scores - scores.max(axis=0))
        yield lengths, word_indices, exp_scores / exp_scores.sum(axis=0)


def _count_words_by_topic(
    block: pa.Table, model: pa.Table, evidence: np.ndarray
) -> pa.Table:
    """Return the expected count of each word per topic within the block."""
    counts = np.zeros_like(evidence)
    for lengths, word_indices, posteriors in _iter_topic_posteriors(block, evidence):
        for topic_counts, topic_posteriors in zip(counts, posteriors):
            np.add.at(topic_counts, word_indices, np.repeat(topic_posteriors, lengths))
    counts[:, 0] = counts.sum(axis=1)
    return pa.table(
        [*model.select(["block", "place", "word"]).sort_by("place").columns, *counts],
        model.column_names,
    )


def _predict_topics(block: pa.Table, _: pa.Table, evidence: np.ndarray) -> pa.Table:
    topics, weights = [], []
    for lengths, _, posteriors in _iter_topic_posteriors(block, evidence):
        topics.append(
            pa.array(posteriors.argmax(axis=0), pa.int32(), mask=lengths == 0)
        )
        weights.append(pa.array(posteriors.max(axis=0), mask=lengths == 0))
    columns = [
        pc.list_flatten(block["phrases"]),
        pa.chunked_array(topics),
        pa.chunked_array(weights),
    ]
    return pa.table(columns, ["phrase", "topic", "weight"])
