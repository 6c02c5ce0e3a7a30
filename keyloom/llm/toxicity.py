"""Toxic span detection with a conditional random field (CRF), and document scoring from its marginals.

The CRF is trained on token-level tags. When only document labels are available, tags are derived by weak supervision:
a token is tagged if it is in a toxic document and matches one of a small set of words or prefixes (cues) selected as
predictive of those documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.llm.batches import (
    WordSpans,
    sizes_to_offsets,
    make_byte_mask,
    owners,
    make_sliced_udf,
    reduce_runs,
    iter_slices,
    get_utf8_buffer,
)
from keyloom.llm.corpus import sample_labelled_docs, unique_column_name, text_or_empty
from keyloom.llm.crf import FEATURE_BITS, ChainCrf, SequenceBatch, fit_crf
from keyloom.llm.logistic import fit_logistic, sigmoid

MAX_TRAINING_ROWS = 6_000
MAX_TRAINING_BYTES = 20 << 20
DEFAULT_THRESHOLD = 0.7
# Byte lengths of the prefixes used as features alongside the full word, to generalise to unseen word forms.
PREFIX_BYTES = (4, 5, 6, 7)
# Size of the sliding window over which marginals are also summed, so a long text cannot dilute a short toxic passage.
WINDOW_WORDS = 100
# A feature that occurs less than once per this many words in a text is down-weighted as weak evidence.
TELLING_WORDS = 400
# Minimum number of toxic texts that must contain a cue, and the penalty weight for its evidence in clean texts.
CUE_TEXTS, CLEAN_PENALTY = 2, 0.5
# Factor applied to a text's weight for each selected cue it contains, and the minimum gain to continue selecting cues.
UNEXPLAINED_SHARE, LEAST_GAIN = 0.6, 1.5

_WORD_BYTE_MASK = make_byte_mask(
    b"abcdefghijklmnopqrstuvwxyz0123456789" + bytes(range(128, 256))
)
# Non-ASCII punctuation and whitespace. Each match is replaced by one space, which preserves code point offsets.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and a logistic regression that predicts the document label from its aggregated marginals."""

    crf: ChainCrf
    intercept: float
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Train on documents labelled toxic (1) or clean (0) in ``labels`` (``doc_id``, ``label``).

    The sample is limited to ``max_rows`` untruncated texts and ``max_bytes`` in total. With a single class, no tokens
    are tagged and all scores are biased towards that class. With no labels, all scores are 0.5.
    """
    sample = _limit_sample_bytes(
        max_bytes,
        sample_labelled_docs(docs, labels, max_rows, text_or_empty().alias("text")),
    )
    table = sample.group_by(["text", "label"], use_threads=False).aggregate([])
    doc_labels = table["label"].to_numpy() == 1
    batches = [
        (words.bounds, sequences)
        for words, sequences in map(
            _tokenize, iter_slices(table["text"].combine_chunks())
        )
    ]
    is_cue = _select_toxic_features(batches, doc_labels)
    labels_by_batch = np.split(
        doc_labels,
        np.cumsum([len(bounds) - 1 for bounds, _ in batches], dtype=np.int64),
    )
    tags = [
        is_cue[sequences.features].any(axis=0) & is_toxic[owners(bounds)]
        for (bounds, sequences), is_toxic in zip(batches, labels_by_batch)
    ]
    return _fit_model(batches, tags, doc_labels)


def fit_toxicity_from_spans(
    annotated_docs: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Train on rows with ``text`` and ``toxic_spans`` columns, using the same sample limits as :func:`fit_toxicity`.

    A word is tagged if it starts inside a span (``start``, ``end``), and a text is toxic if it has any tagged word.
    """
    with_sample_key = annotated_docs.select(
        text_or_empty().alias("text"), "toxic_spans", F.xxhash64("text").alias("draw")
    )
    table = _limit_sample_bytes(
        max_bytes, with_sample_key.orderBy("draw").limit(max_rows)
    )
    spans_iter = iter(table["toxic_spans"].to_pylist())
    batches = []
    tags = []
    for texts in iter_slices(table["text"].combine_chunks()):
        char_masks = [
            np.zeros(length, bool) for length in pc.utf8_length(texts).to_pylist()
        ]
        for char_mask, text_spans in zip(char_masks, spans_iter):
            for span in text_spans or []:
                char_mask[span["start"] : span["end"]] = True
        words, sequences = _tokenize(texts)
        batches.append((words.bounds, sequences))
        tags.append(
            np.concatenate(char_masks)[_to_code_point_offsets(words, words.starts)]
        )
    labels_by_batch = [
        reduce_runs(np.maximum, batch_tags, bounds, bool)
        for (bounds, _), batch_tags in zip(batches, tags)
    ]
    return _fit_model(
        batches, tags, np.concatenate([np.zeros(0, bool), *labels_by_batch])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``docs`` with ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``) and ``toxic_spans`` added.

    A span (``start``, ``end``) covers consecutive words that each have a toxicity probability above 0.5. Offsets are
    in code points and end-exclusive. Results depend only on the full, untruncated text, so identical texts get the
    same result regardless of id. Null or empty text gets no spans and the minimum score. Other columns are preserved
    unless their names collide with the three output columns. Empty input produces an empty result. No shuffle is
    required.
    """
    tag_udf = make_sliced_udf(
        lambda: lambda texts: _tag_toxicity(texts, model),
        "score double, spans array<struct<start:int,end:int>>",
    )
    temp_col = unique_column_name(docs, "tagged")
    score = F.col(temp_col)["score"]
    spans = F.col(temp_col)["spans"]
    output_columns = {
        "score": score,
        "predicted": (score >= threshold).cast("int"),
        "toxic_spans": spans,
    }
    return (
        docs.withColumn(temp_col, tag_udf(text_or_empty()))
        .withColumns(output_columns)
        .drop(temp_col)
    )


def _limit_sample_bytes(max_bytes: int, sample: DataFrame) -> pa.Table:
    """Collect rows in ``draw`` order up to ``max_bytes`` of text in total. ``sample`` must already be row-limited."""
    text_bytes = F.octet_length("text")
    cumulative_window = (
        Window.partitionBy(text_bytes > max_bytes)
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    limited = sample.withColumn(
        "bytes", F.sum(text_bytes).over(cumulative_window)
    ).filter(F.col("bytes") <= max_bytes)
    return limited.toArrow().sort_by("draw")


def _fit_model(
    batches: list[tuple[np.ndarray, SequenceBatch]],
    tags: list[np.ndarray],
    doc_labels: np.ndarray,
) -> ToxicityModel:
    crf = fit_crf(
        [(sequences, batch_tags) for (_, sequences), batch_tags in zip(batches, tags)]
    )
    doc_features = [
        _aggregate_word_scores(crf.marginals(sequences)[0], bounds)
        for bounds, sequences in batches
    ]
    return ToxicityModel(
        crf,
        *fit_logistic(
            np.vstack([np.zeros((0, 3)), *doc_features]),
            doc_labels,
            l2=1e-4,
            lowest=0.0,
        ),
    )


def _to_code_point_offsets(words: WordSpans, byte_offsets: np.ndarray) -> np.ndarray:
    return byte_offsets - np.searchsorted(
        np.flatnonzero(words.data & 0xC0 == 0x80), byte_offsets
    )


def _tokenize(texts: pa.Array) -> tuple[WordSpans, SequenceBatch]:
    data, offsets = get_utf8_buffer(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION_PATTERN, " "
        )
    )
    words = WordSpans.marked(data, offsets, _WORD_BYTE_MASK[data])
    features = np.empty((1 + len(PREFIX_BYTES), len(words.starts)), np.int32)
    for row, hashes in zip(
        features, [words.hashes(), *words.prefix_hashes(PREFIX_BYTES)]
    ):
        row[:] = hashes >> np.uint64(64 - FEATURE_BITS)
    is_first = np.zeros(len(words.starts) + 1, bool)
    is_first[words.bounds] = True
    return words, SequenceBatch(features, is_first[:-1])


def _select_toxic_features(
    batches: list[tuple[np.ndarray, SequenceBatch]], doc_labels: np.ndarray
) -> np.ndarray:
    """Select cue features by greedy set cover over the toxic texts, and return them as a boolean mask.

    Texts already covered by a selected cue are down-weighted, so their incidental rare words are not selected.
    """
    n_features = 1 << FEATURE_BITS
    is_cue = np.zeros(n_features, bool)
    clean_evidence = np.zeros(n_features)
    text_offset = 0
    toxic_entries = []
    if doc_labels.all() or not doc_labels.any():
        return is_cue
    for bounds, sequences in batches:
        pair_keys, counts = np.unique(
            owners(bounds) * n_features + sequences.features, return_counts=True
        )
        text_idx, feature_idx = np.divmod(pair_keys, n_features)
        evidence = np.minimum(counts * TELLING_WORDS / np.diff(bounds)[text_idx], 1)
        is_toxic = doc_labels[text_idx + text_offset]
        clean_evidence += np.bincount(
            feature_idx[~is_toxic], evidence[~is_toxic], n_features
        )
        toxic_entries.append(
            (
                text_idx[is_toxic] + text_offset,
                feature_idx[is_toxic],
                evidence[is_toxic],
            )
        )
        text_offset += len(bounds) - 1

    text_idx, feature_idx, evidence = map(np.concatenate, zip(*toxic_entries))
    is_candidate = (np.bincount(feature_idx, minlength=n_features) >= CUE_TEXTS) & (
        np.bincount(feature_idx, evidence, n_features) > clean_evidence
    )
    text_idx, feature_idx, evidence = (
        values[is_candidate[feature_idx]]
        for values in (text_idx, feature_idx, evidence)
    )
    candidates, candidate_idx = np.unique(feature_idx, return_inverse=True)
    text_weights = np.ones(len(doc_labels))
    penalty = CLEAN_PENALTY * clean_evidence[candidates]
    for _ in candidates:
        gains = np.bincount(candidate_idx, evidence * text_weights[text_idx]) - penalty
        best = gains.argmax()
        if gains[best] < LEAST_GAIN:
            break
        is_cue[candidates[best]], penalty[best] = True, np.inf
        text_weights[text_idx[candidate_idx == best]] *= UNEXPLAINED_SHARE
    return is_cue


def _aggregate_word_scores(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return three features per text, scaled and clipped to [0, 1]: maximum word score, maximum window sum and total.

    Marginals are squared so that small probabilities on thousands of non-toxic words do not accumulate.
    """
    prefix_sums = np.concatenate(
        [[0], np.cumsum(np.round(marginals**2 * 2**20).astype(np.int64))]
    )
    window_ends = np.minimum(
        np.arange(len(marginals)) + WINDOW_WORDS, bounds[owners(bounds) + 1]
    )
    max_window_sum = (
        reduce_runs(np.maximum, prefix_sums[window_ends] - prefix_sums[:-1], bounds)
        / 2**20
    )
    total = np.diff(prefix_sums[bounds]) / 2**20
    max_word_score = reduce_runs(np.maximum, np.diff(prefix_sums), bounds) / 2**20
    return np.column_stack(
        [max_word_score, np.minimum(max_window_sum / 2, 1), np.minimum(total / 3, 1)]
    )


def _tag_toxicity(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    words, sequences = _tokenize(texts)
    marginals = model.crf.marginals(sequences)[0]
    scores = sigmoid(
        model.intercept
        + (_aggregate_word_scores(marginals, words.bounds) * model.weights).sum(axis=1)
    )

    is_toxic = marginals > 0.5
    continues_span = is_toxic & np.roll(is_toxic, 1) & ~sequences.is_first
    first_words = np.flatnonzero(is_toxic & ~continues_span)
    last_words = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
    span_bounds = np.searchsorted(first_words, words.bounds)
    text_starts = sizes_to_offsets(pc.utf8_length(texts).to_numpy())[
        owners(span_bounds)
    ]
    span_offsets = (
        _to_code_point_offsets(
            words, np.stack([words.starts[first_words], words.ends[last_words]])
        )
        - text_starts
    )
    spans = pa.StructArray.from_arrays(
        list(span_offsets.astype(np.int32)), ["start", "end"]
    )
    return pc.make_struct(
        scores,
        pa.ListArray.from_arrays(span_bounds, spans),
        field_names=["score", "spans"],
    )
