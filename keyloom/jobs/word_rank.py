"""PageRank over the graph in which each word links to the words that follow it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.entries import key_value
from keyloom.jobs.words import extract_bigrams
from keyloom.operators.skew import HotKeys
from keyloom.sizing import fits_broadcast
from keyloom.sources.table import KeyedTable
from keyloom.sources.versions import Mark
from keyloom.workspace import compute_fingerprint, scratch_copy

DAMPING = 0.85


def rank_words(
    entries: DataFrame, scores: KeyedTable, iterations: int = 10
) -> DataFrame:
    """Return each ``word`` and its PageRank ``score`` after ``iterations`` iterations. The scores sum to 1.

    Each iteration overwrites ``scores`` and commits its iteration number with it. This truncates the lineage and lets
    an interrupted job resume from the last completed iteration. Scores from a different input are reinitialised.
    """
    run_id = f"word-rank:{compute_fingerprint(entries.select('value'))}"
    last_iteration = scores.version().marks.get(run_id) if scores.exists() else None
    if last_iteration != iterations:
        bigram_counts = (
            extract_bigrams(entries)
            .toDF("key", "target")
            .groupBy("key", "target")
            .agg(F.count("*").alias("weight"))
        )
        with scratch_copy(bigram_counts) as edges:
            if last_iteration is None or last_iteration > iterations:
                scores.replace_all(
                    _initialise_scores(edges), Mark(run_id, last_iteration := 0)
                )
            iteration_marks = [
                Mark(run_id, iteration)
                for iteration in range(last_iteration + 1, iterations + 1)
            ]
            _run_iterations(edges.filter("target IS NOT NULL"), scores, iteration_marks)
    return scores.scan().selectExpr("key AS word", "value.score")


def _initialise_scores(edges: DataFrame) -> DataFrame:
    out_weight = F.sum(
        F.when(F.col("target").isNotNull(), F.col("weight")).otherwise(0)
    )
    vocabulary = edges.groupBy("key").agg(out_weight.alias("out_weight"))
    score = F.try_divide(F.lit(1.0), vocabulary.select(F.count("out_weight")).scalar())
    return vocabulary.select(
        key_value("key", F.struct(score.alias("score"), "out_weight"))
    )


def _run_iterations(
    edges: DataFrame, scores: KeyedTable, iteration_marks: list[Mark]
) -> None:
    hot_keys = HotKeys(("key",))
    if not fits_broadcast(scores.scan()):
        # The edges outnumber the scores and never change, so salt, partition and sort them once for all joins.
        hot_keys = HotKeys.detect(edges, ["key"])
        edges = (
            hot_keys.spread(edges)
            .repartition(*hot_keys.join_keys)
            .sortWithinPartitions(*hot_keys.join_keys)
            .persist()
        )
    try:
        for mark in iteration_marks:
            previous_scores = scores.scan().select("key", "value.*")
            scores.replace_all(
                _compute_next_scores(edges, hot_keys, previous_scores), mark
            )
    finally:
        edges.unpersist()


def _compute_next_scores(
    edges: DataFrame, hot_keys: HotKeys, previous_scores: DataFrame
) -> DataFrame:
    contributions = edges.join(
        hot_keys.repeat(previous_scores), hot_keys.join_keys
    ).selectExpr(
        "target AS key", "score * weight / out_weight AS received", "0L AS out_weight"
    )
    all_words = previous_scores.selectExpr("key", "0D AS received", "out_weight")
    dangling_mass = F.sum(F.expr("if(out_weight = 0, score, 0D)"))
    base_score = previous_scores.select(
        F.try_divide(1 - DAMPING + DAMPING * dangling_mass, F.count("*"))
    ).scalar()
    totals = (
        contributions.unionByName(all_words)
        .groupBy("key")
        .sum("received", "out_weight")
    )
    score = (base_score + DAMPING * F.col("received")).alias("score")
    return totals.toDF("key", "received", "out_weight").select(
        key_value("key", F.struct(score, "out_weight"))
    )
