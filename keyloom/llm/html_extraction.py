"""Extract the main text of web pages using gradient-boosted trees over DOM nodes and tree-constrained decoding.

The model predicts the log odds that each node contains main text. Decoding selects the highest-scoring set of nodes in
which every node's parent is also selected. This prevents a single long paragraph in a comment section from being
extracted, and a low-scoring wrapper from causing the article inside it to be dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.errors import BadInput
from keyloom.llm.batches import make_sliced_udf
from keyloom.llm.corpus import text_or_empty
from keyloom.llm.dom import Dom
from keyloom.llm.page_layouts import generate_annotated_pages
from keyloom.llm.trees import Forest, fit_forest

MAX_TRAINING_PAGES = 600


def extract_main_text(pages: DataFrame, model: Forest | None = None) -> DataFrame:
    """Add the main ``text`` extracted from ``html``, and its length ``n_chars``, to ``pages`` without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, ``<br>`` ends a block, and
    blocks are joined with LF in document order. There is no limit on page size or depth, and malformed markup is
    tolerated. A null or empty page, or one without main text, yields an empty string. Rows are processed independently,
    including duplicates. Existing columns with the two output names are overwritten; all others are preserved. Empty
    input produces an empty result. If ``model`` is omitted, :func:`default_extractor` is used.
    """
    forest = model or default_extractor()
    extract_udf = make_sliced_udf(
        lambda: lambda batch: pa.array(
            predict_main_texts(batch.to_pylist(), forest), pa.string()
        ),
        "string",
    )
    return pages.withColumn("text", extract_udf(text_or_empty("html"))).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def fit_extractor(
    annotated_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> Forest:
    """Train an extractor on at most ``max_pages`` rows of ``html`` and ``main_text`` (one line per target block)."""
    sample = (
        annotated_pages.select("html", "main_text")
        .dropna()
        .orderBy(F.xxhash64("html"))
        .limit(max_pages)
        .collect()
    )
    if not sample:
        raise BadInput("there is no annotated page to learn from")
    return _fit_node_classifier(sample)


@cache
def default_extractor() -> Forest:
    """Return a fallback model, trained on common page layouts, for sites that have no annotated pages."""
    return _fit_node_classifier(generate_annotated_pages(MAX_TRAINING_PAGES))


def predict_main_texts(pages: Sequence[str], model: Forest) -> list[str]:
    dom = Dom(pages)
    is_selected = decode(dom.parents, model.margins(dom.features()).tolist())
    return [
        "\n".join(
            dom.texts[node]
            for node in range(root, dom.ends[root])
            if is_selected[node] and node in dom.texts
        )
        for root in dom.roots
    ]


def decode(parents: Sequence[int], margins: Sequence[float]) -> list[bool]:
    """Return the node mask that maximises the sum of ``margins``, requiring each selected node's parent as well."""
    subtree_scores = list(margins)
    for node in reversed(range(len(subtree_scores))):
        if subtree_scores[node] > 0 and parents[node] != node:
            subtree_scores[parents[node]] += subtree_scores[node]
    is_selected = [score > 0 for score in subtree_scores]
    for node, parent in enumerate(parents):
        is_selected[node] &= is_selected[parent]
    return is_selected


def _fit_node_classifier(annotated_pages: Sequence[tuple[str, str]]) -> Forest:
    dom = Dom(page for page, _ in annotated_pages)
    is_main = np.zeros(len(dom.parents) + 1, np.int64)
    for root, (_, main_text) in zip(dom.roots, annotated_pages):
        blocks = set(main_text.split("\n"))
        is_main[
            [
                node + 1
                for node in range(root, dom.ends[root])
                if dom.texts.get(node) in blocks
            ]
        ] = 1
    prefix_sums = np.cumsum(is_main)
    return fit_forest(
        dom.features(),
        prefix_sums[dom.ends] > prefix_sums[:-1],
        trees=60,
        depth=6,
        rate=0.3,
        feature_share=0.4,
    )
