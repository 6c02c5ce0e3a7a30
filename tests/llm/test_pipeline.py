"""The test corpus is synthetic, and its low-quality documents are deliberately corrupted."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from keyloom.llm.corpus import stored
from keyloom.workspace import SUBFOLDER, get_shared_folder
from tests.llm.support import make_filler_text
from tests.support import make_arrow_table

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, contaminated string"
BANNER = "Subscribe to our newsletter today."
ITEM = make_filler_text(900, 30)


def write_corpus(folder, texts, labels):
    documents = [
        (n, text, None, "web", len(text) if text else None, "mine", "mine")
        for n, text in texts
    ]
    tables = {
        "documents": (documents, CORPUS_SCHEMA),
        "labels": (
            [(n, label, 0) for n, label in labels.items()],
            "doc_id bigint, quality int, toxic int",
        ),
        "benchmark": ([(1, ITEM)], "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(make_arrow_table(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_takes_effect_and_preserves_clean_documents(
    spark, tmp_path, tokenizer_folder
):
    clean_texts = {
        n: f"{make_filler_text(n, 60)}.\n{make_filler_text(n + 500, 60)}."
        for n in range(80)
    }
    clean_texts |= {90: None, 91: "", None: make_filler_text(92, 99)}
    low_quality_texts = {
        n: " ### ".join(make_filler_text(n, 60).split()) for n in range(100, 130)
    }
    original = make_filler_text(300, 150)
    injected_texts = {
        200: f"{make_filler_text(200, 90)}\n{BANNER}",
        201: f"{make_filler_text(201, 90)}\n{BANNER[:-1]}!",
        202: clean_texts[7],
        300: original,
        301: f"{original} and three more",
        400: f"{make_filler_text(400, 50)} {ITEM} {make_filler_text(401, 50)}",
    }
    labels = dict.fromkeys([*range(60), 90], 1) | dict.fromkeys(range(100, 120), 0)
    folder = write_corpus(
        tmp_path,
        [
            *(clean_texts | low_quality_texts | injected_texts).items(),
            (3, clean_texts[3]),
        ],
        labels,
    )

    docs_df, ids_by_stage = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, stored(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append({row.doc_id for row in docs_df.collect()})
    assert ids_by_stage[0] == {*clean_texts, *injected_texts}
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [{202}, {301}, {400}]

    rows = docs_df.collect()
    assert {row.doc_id: row.text for row in rows} == clean_texts | {
        200: injected_texts[200],
        201: make_filler_text(201, 90),
        300: original,
    }
    assert all(
        row[2:] == (None, "web", len(row.text or ""), "mine", "mine") for row in rows
    )
    encoded_rows = corpus_pipeline.encode(spark, docs_df, folder).collect()
    assert len(encoded_rows) == len(ids_by_stage[-1])
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in encoded_rows
    )


def test_duplicate_document_with_short_lines_is_fully_removed(spark, tmp_path):
    original = (
        f"{make_filler_text(1, 60)}\n\nThe end.\n{make_filler_text(2, 60)}\nShare"
    )
    other = make_filler_text(3, 60)
    folder = write_corpus(
        tmp_path, [(1, original), (2, original), (3, f"{other}\nShare")], {}
    )
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    for stage in (
        corpus_pipeline.drop_repeated_lines,
        corpus_pipeline.drop_near_duplicates,
    ):
        docs_df = stored(stage(spark, docs_df, folder))
        assert {row.doc_id: row.text for row in docs_df.collect()} == {
            1: original,
            3: other,
        }


def test_run_retains_only_latest_intermediate_output(spark, tmp_path, monkeypatch):
    def stage(spark, docs_df, folder):
        intermediate_counts.append(len(set(scratch_dir.glob("*")) - existing_paths))
        return stored(stored(docs_df.withColumn("doc_id", docs_df.doc_id + 1)))

    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"), SUBFOLDER)
    existing_paths = set(scratch_dir.glob("*"))
    intermediate_counts = []
    folder = write_corpus(tmp_path, [(0, "text")], {})
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("count", stage)] * 3)
    assert corpus_pipeline.run(spark, folder).first().doc_id == 3
    assert (intermediate_counts, len(set(scratch_dir.glob("*")) - existing_paths)) == (
        [0, 1, 1],
        1,
    )
    assert pq.read_table(tmp_path / "documents.parquet")["doc_id"].to_pylist() == [0]


@pytest.mark.parametrize(
    "texts",
    [[], [(1, make_filler_text(1, 200_000))]],
    ids=["empty", "one long unlabelled text"],
)
def test_run_handles_empty_or_single_document_corpus(
    spark, tmp_path, tokenizer_folder, texts
):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, texts, {}))
    assert result_df.select("doc_id", "round_trip").collect() == [
        (doc_id, True) for doc_id, _ in texts
    ]
