from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyloom.llm import corpus, key_census
from keyloom.llm.batches import WordSpans, iter_slices
from tests.llm.support import make_documents_df, make_filler_text, collect_sorted_rows
from tests.support import make_df, get_physical_plan

TEXTS_STRATEGY = st.lists(st.text("ab \n\0é😀", max_size=30), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 40))
def test_slices_preserve_texts_and_order(texts, max_bytes):
    slices = [
        part.to_pylist()
        for part in iter_slices(pa.array(["skipped", *texts]).slice(1), max_bytes)
    ]
    assert sum(slices, []) == texts
    assert all(
        len(part) == 1 or len("".join(part).encode()) <= max_bytes for part in slices
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_match_iff_words_match(texts):
    words = WordSpans.between_spaces(pa.array(texts, pa.large_string()))
    expected = [text.encode().split() for text in texts]
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes().tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_key_counts_count_distinct_texts_across_blocks(strained, monkeypatch):
    def extract_keys(texts):
        words = WordSpans.between_spaces(texts)
        return words.hashes(), np.diff(words.bounds)

    def build_columns(block):
        return [
            block.texts,
            pa.ListArray.from_arrays(block.bounds, block.holders.astype(np.int32)),
        ]

    monkeypatch.setattr(key_census, "BLOCK_BYTES", 50)
    texts = [
        "",
        *(" ".join(set(make_filler_text(seed, 12).split())) for seed in range(40)),
    ]
    docs_df = make_documents_df(strained, enumerate(texts + texts[:9] * 3))
    actual = key_census.map_with_key_counts(
        docs_df, 1000, extract_keys, build_columns, "text string, holders array<int>"
    ).collect()
    doc_frequencies = Counter(" ".join(texts).split())
    assert sorted(actual) == sorted(
        (text, [doc_frequencies[word] for word in text.split()]) for text in texts
    )


def test_broadcasts_lookup_only_when_measured_size_is_small(strained, monkeypatch):
    df = strained.range(50)
    lookup_df = strained.range(10)
    assert "BroadcastHashJoin" in get_physical_plan(
        corpus.join_materialised(df, lookup_df, "id")
    )
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 10)
    assert "Broadcast" not in get_physical_plan(
        corpus.join_materialised(df, lookup_df, "id")
    )


def test_stored_writes_to_checkpoint_dir_and_preserves_config(spark):
    original_setting = spark.conf.get(corpus.RELEASE_SHUFFLES_SETTING)
    (file,) = corpus.stored(spark.range(3, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.rpartition(":")[2].lstrip("/") in file
    assert spark.conf.get(corpus.RELEASE_SHUFFLES_SETTING) == original_setting


def test_labelled_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs_df = make_documents_df(
        spark, [(n, str(n)) for n in range(30)] + [(None, "no id")]
    )
    labels = [(n, n % 2) for n in range(3, 30)] + [
        (0, None),
        (1, 0),
        (1, 1),
        (2, 7),
        (None, 1),
        (3, 1),
    ]
    labels = make_df(spark, labels, "doc_id bigint, label int")

    def collect_sample(df, max_docs):
        return collect_sorted_rows(
            corpus.sample_labelled_docs(df, labels, max_docs, F.col("text")),
            "text",
            "label",
        )

    assert sorted(collect_sample(docs_df, 99)) == sorted(
        (str(n), n % 2) for n in range(3, 30)
    )
    assert len(collect_sample(docs_df, 5)) == 5 and collect_sample(
        docs_df, 5
    ) == collect_sample(docs_df.repartition(7), 5)
