"""Text quality classifier using a sparse set of weighted rules (RuleFit, Friedman and Popescu).

Shallow boosted trees are trained on text statistics, and each tree path becomes a candidate rule. L1-regularised
logistic regression selects a small subset, which is compiled into a single Spark column expression.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.batches import (
    WordSpans,
    make_byte_mask,
    mix64,
    owners,
    make_sliced_udf,
    reduce_runs,
    get_utf8_buffer,
)
from keyloom.llm.corpus import sample_labelled_docs, unique_column_name, text_or_empty
from keyloom.llm.logistic import fit_logistic
from keyloom.llm.trees import Condition, fit_forest

MAX_TRAINING_ROWS = 15_000
DEFAULT_THRESHOLD = 0.3

_BYTE_CLASSES = {
    "capital_share": make_byte_mask(string.ascii_uppercase.encode()),
    "digit_share": make_byte_mask(string.digits.encode()),
    "stop_share": make_byte_mask(b".,;:"),
    "shout_share": make_byte_mask(b"!?"),
    "symbol_share": make_byte_mask(b"#$%&*+/<=>@[\\]^_`{|}~"),
    "line_end_share": make_byte_mask(b"\n"),
}
_LETTER_MASK = make_byte_mask(string.ascii_letters.encode() + bytes(range(128, 256)))
_HASH_BITS = np.uint64(40)
STATISTICS = [
    *_BYTE_CLASSES,
    "letter_share",
    "log_words",
    "mean_word_bytes",
    "short_word_share",
    "letterless_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_trigram_share",
]


@dataclass(frozen=True)
class QualityRule:
    """A rule that adds ``weight`` to a text's log odds when all ``conditions`` are met."""

    weight: float
    conditions: tuple[Condition, ...]

    def sql(self, prefix: str = "") -> str:
        predicates = (
            f"{prefix}{STATISTICS[i]} {'>' if above else '<='} {threshold!r}D"
            for i, threshold, above in self.conditions
        )
        return f"IF({' AND '.join(predicates)}, {self.weight!r}D, 0D)"


@dataclass(frozen=True)
class QualityModel:
    intercept: float
    rules: tuple[QualityRule, ...]

    def score(self, stats_col: str) -> Column:
        """Return the probability of good quality, given the name of a :func:`text_statistics` struct column."""
        margin = " + ".join(
            [
                f"{self.intercept!r}D",
                *(rule.sql(f"{stats_col}.") for rule in self.rules),
            ]
        )
        return F.expr(f"1 / (1 + exp(-({margin})))")


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    l1_penalty: float = 5e-4,
) -> QualityModel:
    """Train on up to ``max_rows`` documents labelled good (1) or bad (0) in ``labels`` (``doc_id``, ``label``).

    A higher ``l1_penalty`` yields fewer rules. With a single class or no labels, the model has no rules and scores
    every text with the smoothed positive rate, which is 0.5 when there are no labels.
    """
    sample = sample_labelled_docs(
        docs, labels, max_rows, text_statistics(text_or_empty()).alias("statistics")
    )
    table = sample.select("label", "statistics.*").toArrow()
    features = np.column_stack([table[name].to_numpy() for name in STATISTICS])
    targets = table["label"].to_numpy()

    forest = fit_forest(
        features, targets, trees=30, depth=3, rate=0.2, feature_share=0.4
    )
    # Deduplicate rules that match identical or complementary rows, preferring the shortest, then the widest margin.
    paths = {_drop_redundant_conditions(path) for path in forest.paths()}
    candidates = sorted(
        paths,
        key=lambda rule: (len(rule), -_min_threshold_margin(rule, features), rule),
    )
    unique_rules: dict[bytes, tuple[tuple[Condition, ...], np.ndarray]] = {}
    for rule in candidates:
        mask = np.all(
            [
                (features[:, feature] > threshold) == above
                for feature, threshold, above in rule
            ],
            axis=0,
        )
        unique_rules.setdefault((mask ^ mask[0]).tobytes(), (rule, mask))
    design_matrix = (
        np.array([mask for _, mask in unique_rules.values()], np.int8)
        .reshape(len(unique_rules), len(features))
        .T
    )
    intercept, weights = fit_logistic(
        design_matrix, targets.astype(np.int8), l1=l1_penalty
    )
    rules = (
        QualityRule(weight, rule)
        for weight, (rule, _) in zip(weights.tolist(), unique_rules.values())
        if weight
    )
    return QualityModel(intercept, tuple(rules))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``docs`` with ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``) added, without a shuffle.

    The score depends only on the full, untruncated text, so identical texts get the same score regardless of id. Null
    or empty text is scored normally, with all statistics equal to 0. Other columns are preserved unless their names
    collide with the two output columns. Empty input produces an empty result.
    """
    stats_col = unique_column_name(docs, "statistics")
    scored = (
        docs.withColumn(stats_col, text_statistics(text_or_empty()))
        .withColumn("score", model.score(stats_col))
        .drop(stats_col)
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def text_statistics(text: Column) -> Column:
    """Compute a struct of the language-agnostic :data:`STATISTICS`. ``text`` must not be null."""
    return make_sliced_udf(
        lambda: _compute_statistics_arrow,
        ", ".join(f"{name} double" for name in STATISTICS),
    )(text)


def _compute_statistics_arrow(texts: pa.Array) -> pa.Array:
    data, offsets = get_utf8_buffer(texts)
    words = WordSpans.between_spaces(texts)
    text_indices = owners(words.bounds)
    word_lengths = words.ends - words.starts
    hashes = words.hashes()
    word_counts = np.maximum(np.diff(words.bounds), 1)
    trigrams = mix64(mix64(mix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:])
    # Pack the text index into the high bits so that hashes sort by text and never collide across texts.
    text_prefixes = text_indices.astype(np.uint64) << _HASH_BITS
    shift = np.uint64(64) - _HASH_BITS
    hashes = text_prefixes | hashes >> shift
    trigrams = text_prefixes[2:] | trigrams >> shift

    def compute_byte_ratio(byte_mask: np.ndarray) -> np.ndarray:
        return reduce_runs(np.add, byte_mask[data], offsets, np.int64) / np.maximum(
            np.diff(offsets), 1
        )

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return reduce_runs(np.add, values, words.bounds) / word_counts

    def compute_adjacent_duplicate_ratio(values: np.ndarray) -> np.ndarray:
        duplicate_text_indices = values[1:][values[1:] == values[:-1]] >> _HASH_BITS
        return (
            np.bincount(duplicate_text_indices.astype(np.int64), minlength=len(texts))
            / word_counts
        )

    columns = [
        *map(compute_byte_ratio, [*_BYTE_CLASSES.values(), _LETTER_MASK]),
        np.log1p(np.diff(words.bounds)),
        average_over_words(word_lengths),
        average_over_words(word_lengths <= 3),
        average_over_words(
            ~_LETTER_MASK[data[words.starts]]
            & ~_LETTER_MASK[data[words.starts + word_lengths // 2]]
        ),
        compute_adjacent_duplicate_ratio(hashes),
        compute_adjacent_duplicate_ratio(np.sort(hashes)),
        compute_adjacent_duplicate_ratio(
            np.sort(trigrams[text_indices[2:] == text_indices[:-2]])
        ),
    ]
    return pa.StructArray.from_arrays(columns, STATISTICS)


def _drop_redundant_conditions(path: list[Condition]) -> tuple[Condition, ...]:
    """Keep only the last condition for each feature and direction, since it implies the earlier ones."""
    thresholds = {(feature, above): threshold for feature, threshold, above in path}
    return tuple(
        sorted(
            (feature, threshold, above)
            for (feature, above), threshold in thresholds.items()
        )
    )


def _min_threshold_margin(rule: tuple[Condition, ...], features: np.ndarray) -> float:
    """Return the minimum distance, in standard deviations, between any row and any of the rule's thresholds."""
    return min(
        np.abs(features[:, feature] - threshold).min() / features[:, feature].std()
        for feature, threshold, _ in rule
    )
