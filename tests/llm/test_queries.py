"""Tests for the built-in queries, run against the sample tables."""

import hashlib
import html
import re
import struct
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from keyloom.llm import queries
from keyloom.llm.__main__ import main
from keyloom.llm.bpe import Vocabulary
from keyloom.llm.jaccard import SimilarityConfig
from tests.llm import test_bpe, test_jaccard, test_pii
from tests.support import get_physical_plan


def read_column_by_id(folder, table_name, column_name):
    """Return a dict mapping the table's ID (its first column) to the value of the given column."""
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_folder):
    return read_column_by_id(sample_folder, "documents", "text")


@pytest.fixture
def natively(spark, sample_folder, monkeypatch):
    """Return a function that collects a query's rows and asserts that no Python runs on the executors.

    The check covers the final plan and every intermediate result the query materialises.
    """
    plans = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    def collect(query):
        result_df = query(spark, sample_folder)
        assert not re.search(
            "Python|Pandas|Arrow|RDD", "".join([*plans, get_physical_plan(result_df)])
        )
        return result_df.collect()

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    return collect


def test_pii_sanitisation(natively, texts):
    rows = natively(queries.pii_sanitisation)
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = test_pii.brute_force_pii_spans(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in test_pii.REFERENCE_PATTERNS
        )
        assert row.base_sha256 == sha256(",".join(span_strings).encode()) and set(
            span_strings
        ) <= set(row.spans.split(","))


def test_bpe_round_trip(spark, sample_folder, tokenizer_folder, texts):
    encode = test_bpe.make_tiktoken_encoding(Vocabulary.read()).encode_ordinary
    expected = []
    for doc_id, text in texts.items():
        token_ids = encode(text)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)),
                sha256(text.encode()),
            )
        )
    result_df = queries.bpe_round_trip(spark, sample_folder)
    assert (
        sorted(result_df.collect()) == sorted(expected)
        and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    )


def test_benchmark_decontamination(natively, sample_folder, texts):
    items = sorted(read_column_by_id(sample_folder, "benchmark", "text").items())
    expected = {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.item_ids for row in natively(queries.benchmark_decontamination)
    } == expected


def test_line_dedup(spark, sample_folder, texts):
    rows = queries.line_dedup(spark, sample_folder).collect()
    retained_lines = [
        line for row in rows for line in row.text.split("\n") if len(line) >= 20
    ]
    distinct_lines = {
        line for text in texts.values() for line in text.split("\n") if len(line) >= 20
    }
    assert len(rows) == len(texts) and 0.95 * len(distinct_lines) < len(
        retained_lines
    ) == len(distinct_lines & set(retained_lines))


def test_jaccard_join(spark, sample_folder, texts):
    expected = [
        (doc_id, *rest)
        for doc_id, _, *rest in test_jaccard.brute_force_components(
            list(texts.items()), SimilarityConfig()
        )
    ]
    assert sorted(queries.jaccard_join(spark, sample_folder).collect()) == sorted(
        expected
    )


def test_license_scan(natively, texts):
    licenses_by_id = {
        row.doc_id: row.licenses
        for row in natively(queries.license_scan)
        if row.licenses
    }
    assert set(licenses_by_id) == {
        doc_id
        for doc_id, text in texts.items()
        if re.search("Licen[sc]e|All rights reserved", text)
    }
    assert licenses_by_id and not any(
        "LicenseRef-Unknown" in licenses for licenses in licenses_by_id.values()
    )


def test_html_extraction(spark, sample_folder):
    def extract_article_text(page):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )

    actual = {
        row.page_id: row.text
        for row in queries.html_extraction(spark, sample_folder).collect()
    }
    assert actual == {
        page_id: extract_article_text(page)
        for page_id, page in read_column_by_id(sample_folder, "pages", "html").items()
    }


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds", "threshold"),
    [
        (queries.toxicity_scores, "toxic", 1, 3, 0.7),
        (queries.quality_scores, "quality", 0, 5, 0.3),
    ],
)
def test_scores_are_accurate_on_held_out_data_without_label_leakage(
    spark, sample_folder, tmp_path, query, label, fold, folds, threshold
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    folder = sample_folder.replace("sf0.001", "sf0.01")
    labels = read_column_by_id(folder, "labels", label)
    rows = sorted(query(spark, folder).collect())
    assert all(
        row.held_out == is_held_out(row.doc_id)
        and row.predicted == (row.score >= threshold)
        for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.93 * len(is_correct)

    flipped_labels = [value ^ is_held_out(doc_id) for doc_id, value in labels.items()]
    pq.write_table(
        pa.table({"doc_id": list(labels), label: flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    assert sorted(query(spark, str(tmp_path)).collect()) == rows


def test_exact_dedup(natively, sample_folder):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_folder}/documents.parquet").create_view("documents")
        assert sorted(natively(queries.exact_dedup)) == sorted(
            conn.sql(queries.EXACT_DEDUP_SQL).fetchall()
        )


def test_cli_writes_query_result(spark, sample_folder, tmp_path, texts):
    main(["license_scan", sample_folder, f"{tmp_path}/out"], spark)
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(texts)
