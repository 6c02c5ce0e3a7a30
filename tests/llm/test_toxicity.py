"""The insults in these tests are synthetic nonsense words."""

import math
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from keyloom.llm.crf import ChainCrf, SequenceBatch, fit_crf
from keyloom.llm.toxicity import fit_toxicity, fit_toxicity_from_spans, score_toxicity
from tests.llm.support import (
    make_documents_df,
    make_filler_text,
    sort_rows,
    collect_sorted_rows,
)
from tests.support import make_df

INSULTS = ["zorblat", "grümple", "snarkwit", "snarkwits", "snarkface"]


def make_labeled_texts(doc_ids):
    texts, labels = {}, {}
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        words, labels[doc_id] = make_filler_text(
            doc_id, rng.randint(20, 200)
        ).split(), int(doc_id % 6 == 0)
        for _ in range(labels[doc_id] * rng.randint(2, 4)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts[doc_id] = " ".join(words)
    return texts, labels


def fit_model(spark, texts, labels, **bounds):
    return fit_toxicity(
        make_documents_df(spark, texts),
        make_df(spark, labels.items(), "doc_id bigint, label int"),
        **bounds,
    )


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labeled_texts(range(600))
    return fit_model(
        spark, texts | {-1: None, -2: ""}, labels | {-1: 0, -2: 1, -3: 1, None: 1}
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = [1, 9, 2, 7, 11]
    starts = np.cumsum([0, *lengths])
    crf = ChainCrf(rng.normal(0, 2, 20), bias=-0.5, coupling=1.3)
    batch = SequenceBatch(
        rng.integers(0, 20, (2, starts[-1])), np.isin(np.arange(starts[-1]), starts)
    )
    token_marginals, pair_marginals = crf.marginals(batch)
    for start, stop in pairwise(starts):
        tags = np.array(list(product([0, 1], repeat=stop - start)))
        pairs = tags[:, 1:] * tags[:, :-1]
        scores = crf.weights[batch.features[:, start:stop]].sum(axis=0) + crf.bias
        potentials = np.exp(tags @ scores + crf.coupling * pairs.sum(axis=1))
        assert token_marginals[start:stop] == pytest.approx(
            potentials @ tags / potentials.sum()
        )
        assert pair_marginals[start:stop] == pytest.approx(
            [0, *(potentials @ pairs / potentials.sum())]
        )


def test_crf_learns_tag_that_depends_on_previous_word():
    rng = np.random.default_rng(2)
    words = rng.integers(0, 8, 6000)
    words[1:][words[:-1] == 0] = 1
    tags = (words == 0) | (np.roll(words, 1) == 0)
    crf = fit_crf([(SequenceBatch(words[None], np.arange(6000) == 0), tags)], steps=300)
    token_marginals, _ = crf.marginals(
        SequenceBatch(np.array([[5, 0, 1, 6, 1, 7]]), np.arange(6) == 0)
    )
    assert (token_marginals > 0.5).tolist() == [False, True, True, False, False, False]


def test_held_out_accuracy(spark, model):
    texts, labels = make_labeled_texts(range(1000, 1400))
    predictions = dict(
        collect_sorted_rows(
            score_toxicity(make_documents_df(spark, texts), model),
            "doc_id",
            "predicted",
        )
    )
    assert sum(predictions[doc_id] != label for doc_id, label in labels.items()) <= 2


def test_model_learns_from_annotated_spans(spark):
    texts, _ = make_labeled_texts(range(400))
    spans = {
        n: [match.span() for match in re.finditer("zorblat(?: zorblat)*", text)]
        for n, text in texts.items()
    }
    rows = [(texts[n], spans[n]) for n in range(300)] + [(None, None)]
    model = fit_toxicity_from_spans(
        make_df(
            spark, rows, "text string, toxic_spans array<struct<start:int,end:int>>"
        )
    )
    assert (
        dict(
            collect_sorted_rows(
                score_toxicity(make_documents_df(spark, texts), model),
                "doc_id",
                "toxic_spans",
            )
        )
        == spans
    )


def test_handles_edge_case_rows_column_name_collisions_and_unicode_offsets(
    strained, model
):
    long_text = make_filler_text(3, 150_000)
    toxic_text = "😀İ “GRÜMPLE, zorblat” said the snarkwit"
    cases = [
        ((1, None), 0, []),
        ((2, ""), 0, []),
        ((3, "... !!"), 0, []),
        ((4, long_text), 0, []),
        (
            (5, f"{long_text} zorblat snarkwit"),
            1,
            [(len(long_text) + 1, len(long_text) + 17)],
        ),
        ((None, toxic_text), 1, [(4, 20), (31, 39)]),
        ((None, toxic_text), 1, [(4, 20), (31, 39)]),
    ]
    scored_df = score_toxicity(
        make_documents_df(
            strained, [case[0] for case in cases], extra="score tagged"
        ).coalesce(2),
        model,
    )
    rows = scored_df.collect()
    actual = [
        (
            r.doc_id,
            r.predicted,
            list(map(tuple, r.toxic_spans)),
            r.tagged,
            0 < r.score < 1,
        )
        for r in rows
    ]
    assert sort_rows(actual) == sort_rows(
        (row[0], *rest, "mine", True) for row, *rest in cases
    )


@pytest.mark.parametrize(
    ("labels", "bounds", "odds"),
    [
        ({}, {}, 1),
        ({0: 0, 1: 0}, {}, 1 / 5),
        ({0: 1, 1: 1}, {"max_rows": 1}, 3),
        ({0: 0, 1: 0}, {"max_bytes": 9}, 1 / 3),
    ],
)
def test_score_falls_back_to_smoothed_prior_without_both_classes(
    spark, labels, bounds, odds
):
    texts = {0: "one text", 1: "another"}
    (score,) = set(
        collect_sorted_rows(
            score_toxicity(
                make_documents_df(spark, texts),
                fit_model(spark, texts, labels, **bounds),
            ),
            "score",
        )
    )
    assert math.isclose(score[0], odds / (1 + odds))


def test_empty_input_returns_no_rows(spark, model):
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []
