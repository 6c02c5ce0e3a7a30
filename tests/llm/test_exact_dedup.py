import random
from collections import defaultdict

import pytest

from keyloom.llm import exact_dedup
from keyloom.llm.exact_dedup import mark_exact_duplicates
from tests.llm.support import make_documents_df, sort_rows, collect_sorted_rows

RESULT_COLUMNS = ("doc_id", "text", "keep_id", "group_size", "kept")


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    keep_ids = {
        text: max((i for i in ids if i is not None), default=None)
        for text, ids in groups.items()
    }
    return sort_rows(
        (i, t, keep_ids[t or ""], len(groups[t or ""]), i == keep_ids[t or ""])
        for i, t in rows
    )


def test_matches_brute_force_with_small_blocks_and_hot_symbols(strained, monkeypatch):
    # Use few buckets so that different symbols collide, as they do in a large corpus.
    monkeypatch.setattr(exact_dedup, "SORT_BUCKETS", 3)
    monkeypatch.setattr(exact_dedup, "HOT_OCCURRENCES", 40)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aé", [5, 1], k=rng.randint(0, 8))) for _ in range(300)
    ] + ["hot text"] * 150
    rows = list(enumerate(texts))
    assert collect_sorted_rows(
        mark_exact_duplicates(make_documents_df(strained, rows), block_bytes=2),
        *RESULT_COLUMNS,
    ) == brute_force_dedup(rows)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = "0123456789" * 30_000
    rows = [
        *enumerate(
            [
                None,
                "",
                " ",
                "a",
                "A",
                "a ",
                "a\0",
                "é",
                "é",
                long_text,
                long_text,
                long_text + "x",
                long_text[:-1] + "x",
            ]
        ),
        *[
            (None, "a"),
            (None, "no id"),
            (None, None),
            (20, "twice"),
            (20, "twice"),
            (20, "same id"),
            (-1, "twice"),
        ],
    ]
    docs_df = make_documents_df(
        spark, rows, extra="kept variant name level finding odd.name"
    )
    marked_df = mark_exact_duplicates(docs_df, block_bytes=1 << 16)
    assert collect_sorted_rows(marked_df, *RESULT_COLUMNS) == brute_force_dedup(rows)
    assert sorted(marked_df.columns) == sorted({*docs_df.columns, *RESULT_COLUMNS})
    assert set(
        collect_sorted_rows(marked_df, "variant", "name", "level", "finding")
    ) == {("mine",) * 4}


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_rejects_zero_block_size(spark):
    with pytest.raises(ValueError):
        mark_exact_duplicates(make_documents_df(spark, []), block_bytes=0)
