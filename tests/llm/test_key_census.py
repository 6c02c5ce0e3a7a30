from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyloom.llm import corpus, key_census
from keyloom.llm.jaccard import mark_near_duplicates
from keyloom.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    make_documents_df,
    make_filler_text,
    sort_rows,
    collect_sorted_rows,
)

FLOOD = make_filler_text(1, 60)
OTHER = make_filler_text(2, 60)
TEXTS = [FLOOD] * 40 + [f"{FLOOD}!", OTHER, OTHER, ""]


@pytest.fixture(autouse=True)
def small_floods(monkeypatch):
    monkeypatch.setattr(key_census, "FLOOD_BYTES", 10 * len(FLOOD))


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_deduplicates_hot_text_and_preserves_other_rows(
    strained, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", broadcast_bytes)
    docs_df = make_documents_df(strained, enumerate(TEXTS)).repartition(3)
    grouped_by_digest = docs_df.groupBy(corpus.digest(F.col("text")).alias("digest"))
    deduplicated_df = key_census.deduplicate_hot_texts(
        docs_df, grouped_by_digest.agg(F.sum(F.octet_length("text")).alias("bytes"))
    )
    assert Counter(row.text for row in deduplicated_df.collect()) == {
        **Counter(TEXTS),
        FLOOD: 1,
    }


def test_hot_text_still_matches_its_near_duplicate(spark):
    marked_df = mark_near_duplicates(make_documents_df(spark, enumerate(TEXTS)))
    assert collect_sorted_rows(marked_df, "doc_id", "component_id") == sort_rows(
        enumerate([0] * 41 + [41, 41, 43])
    )


def test_near_duplicate_of_hot_line_is_still_removed(spark):
    cleaned_df = remove_repeated_lines(make_documents_df(spark, enumerate(TEXTS)))
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == sort_rows(
        enumerate([FLOOD] + [""] * 40 + [OTHER, "", ""])
    )
