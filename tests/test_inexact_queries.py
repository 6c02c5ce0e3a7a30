"""Test queries that have no reference SQL against brute-force results, error bounds or holdout metrics."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timezone
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest

from keyloom.jobs import learning
from keyloom.jobs import estimates as estimate_jobs
from keyloom.jobs.topics import fit_topic_model
from keyloom.queries import estimates, phrases, words
from keyloom.queries.catalog import build_query_registry, get_reference_sql
from tests.odd_data import make_edge_case_tables, write_data_folder
from tests.support import PAGE_TYPES, scan_as_dict, make_entries_df, split_words

QUERIES = build_query_registry()


def make_high_cardinality_tables():
    """Return the edge-case tables with enough synthetic rows added to exceed the capacity of every sketch."""
    rng = random.Random(4)
    tables = make_edge_case_tables()
    now = datetime(2024, 3, 1, tzinfo=timezone.utc)

    def sample_log_uniform(limit):
        return int(limit ** rng.random())

    texts = [
        " ".join(f"w{sample_log_uniform(200_000)}" for _ in range(20))
        for _ in range(8000)
    ]
    tables["phrases"] += list(enumerate(texts, 1000))
    tables["text_lines"] += [(99, 0, " ")] + [
        (100 + sample_log_uniform(9), offset, text) for offset, text in enumerate(texts)
    ]
    tables["page_puts"] += [
        (1000 + n, now, sample_log_uniform(10**7), None) for n in range(120_000)
    ]
    tables["page_gets"] += [(1000 + n, now, 3 * n) for n in range(20_000)]
    for key in range(1000, 31_000):
        host_id = sample_log_uniform(300)
        category = f"c{host_id % 9 if rng.random() < 0.8 else sample_log_uniform(9)}"
        visits = int(math.exp(rng.gauss(3 + host_id % 4, 1)))
        tables["web_pages"].append(
            (
                key,
                (
                    f"http://s{host_id}.example/p{sample_log_uniform(50)}",
                    category,
                    visits,
                ),
            )
        )
    return tables


@pytest.fixture(scope="module", params=["sample", "crowded"])
def folder(request, sample_folder, tmp_path_factory):
    return (
        sample_folder
        if request.param == "sample"
        else write_data_folder(
            tmp_path_factory.mktemp("d"), make_high_cardinality_tables()
        )
    )


def read_column(folder, table, column):
    return pq.read_table(f"{folder}/{table}.parquet")[column].to_pylist()


def exact_word_counts(folder, table, column):
    return Counter(
        word
        for text in read_column(folder, table, column)
        for word in split_words(text)
    )


def read_pages(folder):
    return dict(
        zip(
            read_column(folder, "web_pages", "entry_key"),
            read_column(folder, "web_pages", "page"),
        )
    )


@pytest.mark.parametrize(
    "name",
    [name for name in QUERIES.names() if not get_reference_sql(QUERIES.get(name))],
)
def test_empty_tables_return_no_rows(spark, tmp_path, name):
    assert QUERIES.get(name)(spark, write_data_folder(tmp_path, {})).collect() == []


def test_part_files_are_sorted_and_balanced(spark, folder):
    rows = words.shuffle_to_sorted_parts(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        exact_word_counts(folder, "phrases", "phrase").items()
    )
    for file_no in range(4):
        file_rows = sorted(
            (row.word.encode(), row.line_no) for row in rows if row.file_no == file_no
        )
        assert [line_no for _, line_no in file_rows] == list(
            range(1, len(file_rows) + 1)
        )
        assert 0.15 <= len(file_rows) / len(rows) <= 0.35


def test_concurrent_upserts(spark, folder):
    phrase_counts = exact_word_counts(folder, "phrases", "phrase")
    line_counts = exact_word_counts(folder, "text_lines", "line")
    stored_rows = pq.read_table(f"{folder}/stored_counts.parquet").to_pylist()
    initial_counts = {
        row["entry_key"]: row["amount"]
        for row in stored_rows
        if row["cache_name"] == "words"
    }
    actual = sorted(words.concurrent_upserts(spark, folder).collect())
    assert actual in (
        sorted({**initial_counts, **phrase_counts, **line_counts}.items()),
        sorted({**initial_counts, **line_counts, **phrase_counts}.items()),
    )


def test_generated_phrases(spark, folder):
    generated = dict(phrases.generate_phrases(spark, folder).collect())
    assert sorted(generated) == list(
        range(1, len(read_column(folder, "phrases", "phrase")) + 1)
    )
    assert set(" ".join(generated.values()).split(" ")) <= set(
        exact_word_counts(folder, "phrases", "phrase")
    )


def test_vocabulary_estimates(spark, folder):
    words_by_file = defaultdict(set)
    for file_id, line in zip(
        read_column(folder, "text_lines", "file_id"),
        read_column(folder, "text_lines", "line"),
    ):
        words_by_file[file_id].update(split_words(line))
    rows = estimates.approx_vocabulary(spark, folder).collect()
    assert {row.file_id: row.file_words for row in rows} == {
        file_id: pytest.approx(len(vocabulary), rel=0.1, abs=2) if vocabulary else 0
        for file_id, vocabulary in words_by_file.items()
    }
    assert list({row.all_words for row in rows}) == [
        pytest.approx(len(set().union(*words_by_file.values())), rel=0.05)
    ]


def test_vocabulary_estimates_ignore_order_and_duplicates(spark):
    def estimate(ids_df):
        return estimate_jobs.estimate_vocabulary_sizes(
            ids_df.selectExpr("1 AS key", "concat('w', id) AS value")
        ).collect()

    ascending_df = spark.range(50_000, numPartitions=1)
    descending_df = spark.range(49_999, -1, -1, numPartitions=1)
    assert (
        estimate(ascending_df)
        == estimate(descending_df)
        == estimate(ascending_df.union(descending_df).repartition(7))
    )


def test_word_count_estimates(spark, folder, new_table):
    exact_counts = exact_word_counts(folder, "phrases", "phrase")
    sketch_table = new_table()
    estimate_jobs.build_word_sketch(
        spark.read.parquet(f"{folder}/phrases.parquet").toDF("key", "value"),
        sketch_table,
    )
    all_words_df = make_entries_df(spark, enumerate(exact_counts)).selectExpr(
        "value AS word"
    )
    stored_word_estimates_df = estimates.approx_word_counts(spark, folder)
    for estimates_df in (
        estimate_jobs.estimate_word_counts(sketch_table, all_words_df),
        stored_word_estimates_df,
    ):
        errors = [
            estimate - exact_counts[word] for word, estimate in estimates_df.collect()
        ]
        tolerance = exact_counts.total() / 10_000
        assert min(errors) >= 0 and sum(
            error > tolerance for error in errors
        ) <= math.ceil(len(errors) / 100)


def test_hot_key_estimates(spark, folder):
    put_counts = Counter(
        key for key in read_column(folder, "page_puts", "entry_key") if key is not None
    )
    error_bound = put_counts.total() / 2000
    hot_keys = dict(estimates.approx_hot_keys(spark, folder).collect())
    assert {
        key for key, count in put_counts.items() if count >= 2 * error_bound
    } <= set(hot_keys)
    assert all(
        put_counts[key] >= error_bound
        and abs(estimate - put_counts[key]) <= error_bound
        for key, estimate in hot_keys.items()
    )


def test_quantile_estimates(spark, folder):
    visits_by_category = defaultdict(list)
    for page in read_pages(folder).values():
        if page["category"] is not None and page["access_count"] is not None:
            visits_by_category[page["category"]].append(page["access_count"])
    rows = estimates.approx_access_quantiles(spark, folder).collect()
    assert {row.category: row.page_count for row in rows} == {
        category: len(v) for category, v in visits_by_category.items()
    }
    for row in rows:
        values = sorted(visits_by_category[row.category])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:]):
            lower_rank = bisect_left(values, estimate)
            upper_rank = bisect_right(values, estimate)
            assert (
                lower_rank < upper_rank
                and lower_rank / len(values) - 0.005
                <= quantile
                <= upper_rank / len(values) + 0.005
            )


def test_membership_estimates(spark, folder):
    stored_keys = set(read_pages(folder))
    lookup_keys = set(read_column(folder, "page_gets", "entry_key")) - {None}
    membership = dict(estimates.approx_key_membership(spark, folder).collect())
    assert set(membership) == lookup_keys and all(
        membership[key] for key in lookup_keys & stored_keys
    )
    assert (
        sum(membership[key] for key in lookup_keys - stored_keys)
        <= 0.02 * len(lookup_keys - stored_keys) + 5
    )


def test_category_model_is_comparable_to_host_baseline(spark, folder):
    def get_host(page):
        return tuple((page["address"] or "").split("/")[2:3])

    pages = read_pages(folder)
    train_keys = {
        key for key, page in pages.items() if key % 5 and page["category"] is not None
    }
    counts_by_host = defaultdict(Counter)
    overall_counts = Counter(pages[key]["category"] for key in train_keys)
    for key in train_keys:
        counts_by_host[get_host(pages[key])][pages[key]["category"]] += 1

    predicted = dict(estimates.learn_page_category(spark, folder).collect())
    baseline = {
        key: (counts_by_host[get_host(pages[key])] or overall_counts).most_common(1)[0][
            0
        ]
        for key in predicted
    }
    model_correct, baseline_correct = (
        sum(label == pages[key]["category"] for key, label in labels.items())
        for labels in (predicted, baseline)
    )
    assert set(predicted) == set(pages) - train_keys and set(predicted.values()) <= set(
        overall_counts
    )
    assert model_correct >= 0.95 * baseline_correct


def test_visit_model_is_no_worse_than_category_baseline(spark, folder):
    pages = read_pages(folder)
    counts = {
        key: page["access_count"]
        for key, page in pages.items()
        if page["access_count"] is not None
    }
    targets = {key: math.log1p(count) for key, count in counts.items() if count >= 0}
    train_targets = {key: target for key, target in targets.items() if key % 5}
    targets_by_category = defaultdict(list)
    for key, target in train_targets.items():
        targets_by_category[pages[key]["category"]].append(target)
    category_means = {
        category: fmean(values)
        for category, values in targets_by_category.items()
        if category is not None
    }
    global_mean = fmean(train_targets.values())

    def holdout_mse(predict):
        return fmean(
            (predict(key) - target) ** 2
            for key, target in targets.items()
            if key not in train_targets
        )

    predicted = dict(estimates.learn_access_count(spark, folder).collect())
    assert set(predicted) == set(pages) - set(train_targets) and all(
        map(math.isfinite, predicted.values())
    )
    assert holdout_mse(predicted.get) <= holdout_mse(
        lambda key: category_means.get(pages[key]["category"], global_mean)
    )


@pytest.mark.parametrize(
    ("learn", "prediction", "quality"),
    [
        (learning.learn_categories, "seen", 0.0),
        (learning.learn_visits, 0.0, math.log1p(99)),
    ],
)
def test_holdout_pages_are_excluded_from_training(
    strained, new_table, learn, prediction, quality
):
    pages = {key: ("http://a.example/x", "secret", 99) for key in range(-50, 50, 5)} | {
        1: (None, "seen", 0)
    }
    predictions = new_table()
    assert learn(
        make_entries_df(strained, pages, PAGE_TYPES), predictions
    ) == pytest.approx(quality)
    assert scan_as_dict(predictions) == {
        key: (prediction,) for key in pages if key != 1
    }

    del pages[1]
    assert learn(make_entries_df(strained, pages, PAGE_TYPES), predictions) is None
    assert scan_as_dict(predictions) == {key: (None,) for key in pages}


def test_topic_model_recovers_synthetic_topics(spark, new_table):
    rng = random.Random(5)
    texts = {
        key: " ".join(
            rng.choice(["the", f"t{key % 4}w{rng.randrange(30)}"]) for _ in range(14)
        )
        for key in range(1200)
    }
    result = new_table()
    fit_topic_model(make_entries_df(spark, texts | {-1: " \t"}), result, topics=6)
    assignments = scan_as_dict(result)
    assert assignments.pop(-1) == (None, None) and set(assignments) == set(texts)

    label_counts_by_topic = defaultdict(Counter)
    for key, (topic, _) in assignments.items():
        label_counts_by_topic[topic][key % 4] += 1
    assert sum(
        max(label_counts.values()) for label_counts in label_counts_by_topic.values()
    ) >= 0.9 * len(texts)


def test_topic_model_uses_term_frequency(spark, new_table):
    texts = {key: "a " * 30 + "b" if key % 2 else "a " + "b " * 30 for key in range(20)}
    result = new_table()
    model = fit_topic_model(
        make_entries_df(spark, texts), result, topics=2, iterations=4
    )
    topics = {(key % 2, topic) for key, (topic, _) in scan_as_dict(result).items()}
    assert topics in ({(0, 0), (1, 1)}, {(0, 1), (1, 0)})
    assert dict(model.groupBy("word").sum("weight").collect()) == pytest.approx(
        {"a": 310, "b": 310}
    )


@pytest.mark.parametrize(
    ("key_type", "key_of"), [("bigint", int), ("struct<a:string>", lambda n: (str(n),))]
)
def test_multi_block_topic_model_matches_numpy_reference(
    strained, new_table, monkeypatch, key_type, key_of
):
    rng = random.Random(4)
    texts = [
        " ".join(f"w{rng.randrange(40)}" for _ in range(rng.randrange(1, 9)))
        for _ in range(60)
    ]
    entries = [(key_of(i % 50), text) for i, text in enumerate([*texts, None])]
    blank_entries = [
        (key_of(-i), text) for i, text in enumerate([None, "", " \t"] * 9, 1)
    ]
    vocabulary = sorted(set(split_words(" ".join(texts))))
    doc_term_matrix = np.zeros((50, len(vocabulary)))
    for i, text in enumerate(texts):
        np.add.at(
            doc_term_matrix[i % 50],
            [vocabulary.index(word) for word in split_words(text)],
            1,
        )
    hash_exprs = (f"hash(7, 'topic{topic}', value)" for topic in range(3))
    log_weights = (
        np.array(
            make_entries_df(strained, enumerate(vocabulary))
            .selectExpr(*hash_exprs)
            .collect()
        )
        / 2**32
    )

    def compute_topic_probabilities():
        odds = np.exp(doc_term_matrix @ log_weights)
        return odds / odds.sum(axis=1, keepdims=True)

    for _ in range(5):
        word_topic_counts = doc_term_matrix.T @ compute_topic_probabilities()
        inverse_topic_freq = (word_topic_counts.sum() + 3) / (
            word_topic_counts.sum(axis=0) + 1
        )
        log_weights = np.log(
            (word_topic_counts * inverse_topic_freq + 3)
            / (word_topic_counts.sum(axis=1, keepdims=True) + 3)
        )
    expected = {
        key_of(i): (row.argmax(), pytest.approx(row.max()))
        for i, row in enumerate(compute_topic_probabilities())
    }
    expected |= {key: (None, None) for key, _ in blank_entries}

    monkeypatch.setattr("keyloom.jobs.topics.LARGE_BLOCK_BYTES", 400)
    monkeypatch.setattr("keyloom.jobs.topics.WORDS_PER_BLOCK", 20)
    result = new_table()
    model = fit_topic_model(
        make_entries_df(strained, entries + blank_entries, (key_type, "string")),
        result,
        3,
        5,
        seed=7,
    )
    actual = sorted(
        result.scan().select("key", "value").collect(), key=lambda row: row.key
    )
    assert actual == [
        (key, expected[key])
        for key in sorted(key for key, _ in entries + blank_entries)
    ]
    assert [row.weight for row in sorted(model.collect())] == pytest.approx(
        word_topic_counts.ravel()
    )


@pytest.mark.parametrize("texts", [{}, {1: " ", 2: ""}])
def test_empty_vocabulary_produces_no_topics(spark, new_table, texts):
    result = new_table()
    assert fit_topic_model(
        make_entries_df(spark, texts), result, topics=2, iterations=2
    ).isEmpty()
    assert scan_as_dict(result) == dict.fromkeys(texts, (None, None))
