import random
import re
from itertools import combinations

import pytest

from keyloom.llm import jaccard
from keyloom.llm.jaccard import (
    SimilarityConfig,
    mark_near_duplicates,
    one_of_each_class,
    similarity_join,
)
from tests.llm.support import (
    make_documents_df,
    make_filler_text,
    sort_rows,
    collect_sorted_rows,
)

RESULT_COLUMNS = ("doc_id", "text", "n_shingles", "component_id")


def make_shingles(text, similarity):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    width = similarity.shingle_words
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_components(rows, similarity):
    shingle_sets, components = [make_shingles(text, similarity) for _, text in rows], [
        {i} for i in range(len(rows))
    ]
    for i, j in combinations(range(len(rows)), 2):
        if shingle_sets[i] and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= similarity.percent * len(shingle_sets[i] | shingle_sets[j]):
            merged = components[i] | components[j]
            components = [
                merged if k in merged else members
                for k, members in enumerate(components)
            ]
    component_ids = [
        min((rows[k][0] for k in members if rows[k][0] is not None), default=None)
        for members in components
    ]
    return sort_rows(
        (*row, len(shingles), component_id)
        for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.choice(
            [[], ["the"], [f"new{rng.random()}"]]
        )
    return " ".join(words)


def test_matches_brute_force_on_skewed_clusters_and_transitive_chains(
    strained, monkeypatch
):
    monkeypatch.setattr(jaccard, "TILE_ROWS", 8)
    rng = random.Random(2)
    common_prefix = make_filler_text(0, 12)
    texts = [
        apply_random_edits(rng, make_filler_text(1, 120), rng.randint(0, 5))
        for _ in range(150)
    ]
    texts += [
        f"{common_prefix} {apply_random_edits(rng, make_filler_text(seed // 4, 70), seed % 4)}"
        for seed in range(8, 120)
    ]
    texts.append(make_filler_text(99, 100))
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert collect_sorted_rows(
        mark_near_duplicates(make_documents_df(strained, rows)), *RESULT_COLUMNS
    ) == brute_force_components(rows, SimilarityConfig())


def test_cluster_not_matching_first_centre_selects_new_centre(spark, monkeypatch):
    def compare_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_compare(pairs_df, *args)

    pair_counts = []
    original_compare = jaccard._compared
    monkeypatch.setattr(jaccard, "_compared", compare_spy)
    monkeypatch.setattr(jaccard, "CROWD", 10)
    short_prefix = " ".join(f"w{n}" for n in range(81))
    long_prefix = " ".join(f"w{n}" for n in range(100))
    texts = [f"{short_prefix} a{n}" for n in range(200)] + [
        f"{long_prefix} b{n}" for n in range(100)
    ]
    marked_df = mark_near_duplicates(
        make_documents_df(spark, enumerate(texts)), SimilarityConfig(1, 80)
    )
    assert dict(marked_df.groupBy("component_id").count().collect()) == {
        0: 200,
        200: 100,
    }
    assert pair_counts == [299, 99, 0]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(1, 80),
        SimilarityConfig(1, 67),
        SimilarityConfig(2, 34),
        SimilarityConfig(1, 100),
    ],
)
def test_small_sets_match_brute_force_at_threshold_boundaries(spark, similarity):
    rng = random.Random(similarity.percent)
    rows = [
        (n, " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 10))))
        for n in range(260)
    ]
    marked_df = mark_near_duplicates(make_documents_df(spark, rows), similarity)
    assert collect_sorted_rows(marked_df, *RESULT_COLUMNS) == brute_force_components(
        rows, similarity
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = make_filler_text(5, 200_000, vocabulary=40)
    texts = [
        None,
        "",
        "",
        " \t\n",
        "a",
        "A\x0b",
        "É b",
        "é b",
        "a b",
        "a b",
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    rows = [*enumerate([*texts, long_text, f"{long_text} end", "x" * 100_000])]
    rows += [
        (None, "a"),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
        (50, "same id"),
        (-1, "TWICE"),
    ]
    marked_df = mark_near_duplicates(
        make_documents_df(spark, rows, extra="component_id node size variant")
    )
    assert collect_sorted_rows(marked_df, *RESULT_COLUMNS) == brute_force_components(
        rows, SimilarityConfig()
    )
    assert set(collect_sorted_rows(marked_df, "node", "size", "variant")) == {
        ("mine",) * 3
    }


def test_keeps_exactly_one_row_per_component(spark):
    rows = [
        (3, "a b"),
        (2, "A b"),
        (2, "A b"),
        (None, "a  b"),
        (4, "c"),
        (4, "C"),
        (5, None),
        (6, None),
        (None, "d"),
    ]
    deduplicated_df = one_of_each_class(make_documents_df(spark, rows, extra="copies"))
    assert deduplicated_df.columns == ["doc_id", "text", "copies"]
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        [(2,), (4,), (5,), (6,), (None,)]
    )


def test_similarity_join_returns_and_counts_all_links(strained, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_ROWS", 4)
    rng = random.Random(3)
    similarity = SimilarityConfig(1, 67)
    texts = [" ".join(rng.sample("abcdefghij", rng.randint(1, 8))) for _ in range(200)]
    rows = [*enumerate([*texts, None, "", " ", "A", "a b " * 50_000, "alone"])]
    rows += [(None, "x y"), (7, "y x"), (7, "y x"), (300, "y x")]
    shingle_sets = {text: make_shingles(text, similarity) for _, text in rows}
    min_doc_ids = {
        text: min(
            (n for n, row_text in rows if row_text == text and n is not None),
            default=None,
        )
        for text in shingle_sets
    }

    def is_linked(a, b):
        return bool(shingle_sets[a]) and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= similarity.percent * len(shingle_sets[a] | shingle_sets[b])

    result = similarity_join(
        make_documents_df(strained, rows, extra="n_links node links"), similarity
    )
    members = result.members.collect()
    expected_counts = [
        (
            n,
            text,
            sum(is_linked(text, other) for _, other in rows) - is_linked(text, text),
        )
        for n, text in rows
    ]
    assert sort_rows(
        (row.doc_id, row.text, row.n_links) for row in members
    ) == sort_rows(expected_counts)
    assert {(row.node, row.links) for row in members} == {("mine", "mine")}

    id_text_pairs = sorted({row.text_id: row.text for row in members}.items())
    assert sort_rows(map(tuple, result.links.collect())) == sort_rows(
        (
            text_id_a,
            text_id_b,
            min_doc_ids[a],
            min_doc_ids[b],
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for (text_id_a, a), (text_id_b, b) in combinations(id_text_pairs, 2)
        if is_linked(a, b)
    )


def test_similarity_join_handles_empty_input(spark):
    result = similarity_join(make_documents_df(spark, []))
    assert result.links.collect() == result.members.collect() == []


def test_handles_empty_input(spark):
    assert mark_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("settings", [(0, 80), (5, 0), (5, 101)])
def test_rejects_invalid_similarity_config(settings):
    with pytest.raises(ValueError):
        SimilarityConfig(*settings)
