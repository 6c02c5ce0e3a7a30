"""Tests for HTML main text extraction. All pages are synthetic."""

import random
from itertools import product

import pytest

from keyloom.errors import BadInput
from keyloom.llm.dom import Dom
from keyloom.llm.html_extraction import (
    decode,
    default_extractor,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
)
from keyloom.llm.page_layouts import generate_annotated_pages
from tests.llm.support import make_filler_text, sort_rows, collect_sorted_rows
from tests.support import make_df

FIRST_PARAGRAPH = "The council met on Tuesday, and after a long debate it voted to rebuild the old harbour wall."
SECOND_PARAGRAPH = "Work starts in spring. Boats will moor at the north quay until the wall is finished, officials said."
READER_COMMENT = (
    "I have lived here for forty years, and I must say that nobody ever asked us about any of this. "
    * 3
)
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/sport>Sport</a></ul>"
AD_HTML = '<div class="ad">Buy a boat today.</div>'
ARTICLE_HTML = f"<h1>Harbour wall</h1><p>{FIRST_PARAGRAPH}</p><h2>Plans</h2><p>{SECOND_PARAGRAPH}</p><ul><li>Stone<li>Lime</ul>"
ARTICLE_TEXT = (
    f"Harbour wall\n{FIRST_PARAGRAPH}\nPlans\n{SECOND_PARAGRAPH}\nStone\nLime"
)
PAGES = [
    f"""<title>T</title><header><h1>The Daily</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
    <section id=comments><h3>2 comments</h3><article><p>{READER_COMMENT}</article><article><p>{READER_COMMENT}</article></section>
    </main><aside><p>{READER_COMMENT}</p></aside><footer><p>All about us, and how to reach us.</p></footer>""",
    f"""<body class="has-sidebar"><div id="cookieBanner">We use cookies, as you know. <button>OK</button></div>
    <div class=top-menu>{MENU_HTML}</div><div class="post">{ARTICLE_HTML.replace("<h2>", AD_HTML + "<h2>")}
    </div><div class="comments"><div><p>{READER_COMMENT}</p></div></div><div id=footer>Printed on paper.</div>""",
    f"""<article>{ARTICLE_HTML}<form><p>Get our letter every week.</p><label>Address</label><input></form>
    <div style="display: none">{READER_COMMENT}</div><div class="comment"><p>{READER_COMMENT}</p></div></article>""",
    f"<div><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><a href=/a>About</a> | <a href=/t>Terms</a></div></div>",
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</table>",
]


def pages(spark, rows):
    return make_df(spark, rows, "page_id bigint, html string")


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p> a \n\t b<b>c</b> <i>d</i><br>e<p><b>f<br><p>g",
            ["a bc d", "e", "f", "g"],
        ),
        ("<div>a<p>b</p>c<hr>d</span></i></section></div>", ["a", "b", "c", "d"]),
        (
            "&amp;lt; &lt;p&gt; &#233;&#x1F600; &copy &nosuch; 1 < 2",
            ["&lt; <p> é😀 © &nosuch; 1 < 2"],
        ),
        (f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A \N{REPLACEMENT CHARACTER}"]),
        (
            'a<script>x = "</p><p>no";</SCRIPT ><style>p{}</style><!-- <p>no --><svg/>b',
            ["ab"],
        ),
        (
            "<!DOCTYPE html><?xml?><P title='a > b' class=\"c>\">a</P><p>b<!-- never closed <p>c",
            ["a", "b"],
        ),
        ("<p>a<a href='never closed>b<p>c", ["a"]),
    ],
)
def test_parses_markup_into_text_blocks(markup, blocks):
    assert list(Dom([markup]).texts.values()) == blocks


def test_decode_finds_highest_scoring_ancestor_closed_node_set():
    rng = random.Random(1)
    for _ in range(100):
        parents, margins = [rng.randrange(max(n, 1)) for n in range(8)], [
            rng.gauss(0, 1) for _ in range(8)
        ]
        valid_masks = (
            mask
            for mask in product([0, 1], repeat=8)
            if all(mask[p] >= k for p, k in zip(parents, mask))
        )
        best_mask = max(
            valid_masks,
            key=lambda mask: sum(margin * k for margin, k in zip(margins, mask)),
        )
        assert tuple(decode(parents, margins)) == best_mask


@pytest.mark.parametrize(
    "page", PAGES, ids=["semantic", "named", "interrupted", "nameless", "table"]
)
def test_extracts_article_from_handwritten_pages(page):
    assert predict_main_texts([page], default_extractor()) == [ARTICLE_TEXT]


def test_generalises_to_held_out_layouts():
    markup, expected = zip(*generate_annotated_pages(300, seed=1))
    actual, expected = (
        set("\n".join(texts).split("\n"))
        for texts in (predict_main_texts(markup, default_extractor()), expected)
    )
    assert len(actual & expected) >= 0.98 * max(len(actual), len(expected))


def test_fit_extractor_learns_from_annotations(spark):
    def make_page(n):
        return f"<article><p>{make_filler_text(n, 30)}</p></article><aside><p>{make_filler_text(-n - 1, 9)} aside</p></aside>"

    annotated_pages = [
        (make_page(n), f"{make_filler_text(-n - 1, 9)} aside") for n in range(40)
    ] + [(None, "x"), ("<p>x", None)]
    model = fit_extractor(
        make_df(spark, annotated_pages, "html string, main_text string"), max_pages=30
    )
    assert collect_sorted_rows(
        extract_main_text(pages(spark, [(1, make_page(77))]), model), "text"
    ) == [(f"{make_filler_text(-78, 9)} aside",)]
    with pytest.raises(BadInput):
        fit_extractor(make_df(spark, [], "html string, main_text string"))


def test_handles_edge_case_rows_and_column_name_collisions(strained):
    paragraphs = [f"{FIRST_PARAGRAPH} 😀 {n}" for n in range(20_000)]
    cases = [
        ((1, None), ""),
        ((2, ""), ""),
        ((3, f"<html><body><nav>{MENU_HTML}</nav><script>only()</script>"), ""),
        (
            (
                4,
                f"<nav>{MENU_HTML}</nav><article><p>{'<p>'.join(paragraphs)}</article>",
            ),
            "\n".join(paragraphs),
        ),
        (
            (
                5,
                "<div>" * 20_000
                + f"<article>{ARTICLE_HTML}</article>"
                + "</li>" * 20_000,
            ),
            ARTICLE_TEXT,
        ),
        ((6, FIRST_PARAGRAPH), FIRST_PARAGRAPH),
        ((None, PAGES[0]), ARTICLE_TEXT),
        ((None, PAGES[0]), ARTICLE_TEXT),
    ]
    pages_df = pages(strained, [row for row, _ in cases]).selectExpr(
        "*", "0 AS text", "0 AS n_chars", "'mine' AS other"
    )
    expected = sort_rows((row[0], text, len(text), "mine") for row, text in cases)
    assert (
        collect_sorted_rows(
            extract_main_text(pages_df), "page_id", "text", "n_chars", "other"
        )
        == expected
    )


def test_handles_empty_input(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
