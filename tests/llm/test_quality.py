"""The low-quality texts in these tests are deliberately corrupted."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyloom.llm.logistic import fit_logistic, sigmoid
from keyloom.llm.quality import fit_quality, score_quality, text_statistics
from keyloom.llm.trees import fit_forest
from tests.llm.support import make_documents_df, make_filler_text, collect_sorted_rows
from tests.support import make_df, get_physical_plan

TEXT_CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: "!! ".join(words).upper(),
    lambda words: " ".join(words[:4] * 20),
    lambda words: " ".join(f"{word} {len(word) * 9173}" for word in words),
]


def make_labeled_texts(doc_ids):
    texts, labels = {}, {}
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        text, labels[doc_id] = make_filler_text(doc_id, rng.randint(15, 200)), int(
            doc_id % 5 > 0
        )
        texts[doc_id] = (
            f"{text.capitalize()}."
            if labels[doc_id]
            else rng.choice(TEXT_CORRUPTIONS)(text.split())
        )
    return texts, labels


def fit_model(spark, texts, labels):
    return fit_quality(
        make_documents_df(spark, texts),
        make_df(spark, labels.items(), "doc_id bigint, label int"),
    )


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labeled_texts(range(600))
    return fit_model(
        spark, texts | {-1: None, -2: ""}, labels | {-1: 0, -2: None, -3: 1, None: 1}
    )


def test_forest_learns_feature_interaction_and_paths_match_leaves():
    features = np.random.default_rng(1).random((2000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    forest = fit_forest(
        features[:1500], labels[:1500], trees=30, depth=3, rate=0.5, feature_share=1
    )
    assert np.mean((forest.margins(features[1500:]) > 0) == labels[1500:]) > 0.93

    tree = fit_forest(features, labels, trees=1, depth=2, rate=1, feature_share=1)
    leaf_masks = [
        np.all(
            [(features[:, f] > threshold) == above for f, threshold, above in p], axis=0
        )
        for p in tree.paths()
        if len(p) == 2
    ]
    assert np.all(sum(leaf_masks) == 1) and all(
        len(set(tree.margins(features[mask]))) == 1 for mask in leaf_masks
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(2)
    features = rng.integers(0, 2, (800, 12))
    labels = rng.random(800) < sigmoid(3 * features[:, 0] - 2 * features[:, 1])
    intercept, weights = fit_logistic(features, labels, l1=0.02)
    residuals = labels - sigmoid(intercept + features @ weights)
    gradient = residuals @ features / len(features)
    assert np.flatnonzero(weights).tolist() == [
        0,
        1,
    ] and residuals.mean() == pytest.approx(0, abs=1e-5)
    assert gradient[:2] == pytest.approx([0.02, -0.02], abs=1e-4) and np.all(
        np.abs(gradient[2:]) <= 0.02
    )


def test_text_statistics_match_hand_computed_values(spark):
    docs_df = make_documents_df(
        spark, {1: "to to to to | B4!", 2: "to", 3: ""}
    ).coalesce(1)
    first, second, empty = (
        row[0].asDict()
        for row in docs_df.select(text_statistics(F.col("text"))).collect()
    )
    expected = {
        "stutter": 3 / 6,
        "repeated_word": 3 / 6,
        "repeated_trigram": 1 / 6,
        "letterless_word": 1 / 6,
        "stop": 0,
    }
    expected |= {
        "capital": 1 / 17,
        "digit": 1 / 17,
        "shout": 1 / 17,
        "symbol": 1 / 17,
        "letter": 9 / 17,
        "short_word": 1,
    }
    assert {name: first[f"{name}_share"] for name in expected} == pytest.approx(
        expected
    )
    assert (
        first["mean_word_bytes"],
        second["repeated_word_share"],
        set(empty.values()),
    ) == (2, 0, {0})


def test_small_rule_set_is_accurate_on_held_out_data(spark, model):
    texts, labels = make_labeled_texts(range(1000, 1400))
    predictions = dict(
        collect_sorted_rows(
            score_quality(make_documents_df(spark, texts), model), "doc_id", "predicted"
        )
    )
    assert sum(predictions[doc_id] != label for doc_id, label in labels.items()) <= 2
    assert 0 < len(model.rules) <= 25


def test_compiled_expression_matches_rule_evaluation(spark, model):
    scored_df = score_quality(
        make_documents_df(spark, make_labeled_texts(range(30))[0]), model
    )
    assert (
        get_physical_plan(scored_df.filter("predicted = 1")).count("ArrowEvalPython")
        == 1
    )
    for score, features in scored_df.select(
        "score", text_statistics(F.col("text"))
    ).collect():
        matched_rules = (
            rule
            for rule in model.rules
            if all(
                (features[f] > threshold) == above
                for f, threshold, above in rule.conditions
            )
        )
        assert score == pytest.approx(
            sigmoid(model.intercept + sum(rule.weight for rule in matched_rules))
        )


def test_handles_edge_case_rows_and_column_name_collisions(strained, model):
    clean_text = f"{make_filler_text(1, 80)}."
    rows = [
        (1, None),
        (2, ""),
        (3, clean_text + " | x" * 400_000),
        (None, clean_text),
        (None, clean_text),
    ]
    scored_rows = score_quality(
        make_documents_df(strained, rows, extra="score statistics"), model
    ).collect()
    by_id = {row.doc_id: row for row in scored_rows}
    assert len(scored_rows) == 5 and all(
        0 <= row.score <= 1 and row.statistics == "mine" for row in scored_rows
    )
    assert by_id[1].score == by_id[2].score and (
        by_id[3].predicted,
        by_id[None].predicted,
    ) == (0, 1)


@pytest.mark.parametrize(
    ("labels", "score"), [({}, 1 / 2), ({0: 1, 1: 1}, 5 / 6), ({0: 0}, 1 / 4)]
)
def test_score_falls_back_to_smoothed_prior_without_both_classes(spark, labels, score):
    texts = {0: "one text", 1: "ANOTHER!!"}
    scored_df = score_quality(
        make_documents_df(spark, texts), fit_model(spark, texts, labels)
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score, score])


def test_empty_input_returns_no_rows(spark, model):
    assert score_quality(make_documents_df(spark, []), model).collect() == []
