import pytest

from keyloom.llm import corpus
from keyloom.llm.decontamination import find_leaks, mark_contaminated
from tests.llm.support import (
    make_documents_df,
    make_filler_text,
    sort_rows,
    collect_sorted_rows,
)
from tests.support import make_df

# Synthetic benchmark items.
QUESTION_TEMPLATE = "{0} buys {2} {4} of flour and gives {3} {4} to {1}. How much flour does {0} have left after meeting {1}?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Maria", "Tom", "12", "3", "kg")
PASSAGE = make_filler_text(7, 50)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (3, "who painted the quiet harbour"),
    (4, "12 + 7 + 30 + 5 = 54"),
    (5, "Yes"),
]
CASES = [
    (ORIGINAL_QUESTION, [1], False),
    (ORIGINAL_QUESTION.lower(), [1], False),
    (ORIGINAL_QUESTION.upper().replace(" ", " |\n"), [1], False),
    (QUESTION_TEMPLATE.format("Zoë", "Ahmed", "1,250.5", "seven", "pounds"), [1], True),
    (
        QUESTION_TEMPLATE.format("Ann", "Bo", "2", "1", "cups")
        + " "
        + QUESTION_TEMPLATE.format("Cy", "Di", "9", "4", "lbs"),
        [1],
        True,
    ),
    (QUESTION_TEMPLATE.format("Ann", "Ann", "12", "3", "kg"), [], False),
    (
        ORIGINAL_QUESTION.replace("does Maria", "does Paul").replace(
            "meeting Tom", "meeting Eve"
        ),
        [],
        False,
    ),
    ("Maria buys 12 kg of flour and gives it away.", [], False),
    (" ".join(PASSAGE.split()[20:33]), [2], False),
    (" ".join(PASSAGE.split()[20:32]), [], False),
    (
        " ".join(
            word if n % 11 else f"{word} added"
            for n, word in enumerate(PASSAGE.split())
        ),
        [2],
        False,
    ),
    (f"{PASSAGE} Who painted the quiet harbour?", [2, 3], False),
    ("12 + 7 + 30 + 5 = 54", [4], False),
    ("1 2 3 4 5 6 7 8 9 Yes", [], False),
]


def make_benchmark_df(spark, items):
    return make_df(spark, items, "item_id bigint, text string").selectExpr(
        "*", "0 AS window", "0 AS doc_id"
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_distinguishes_leaks_from_similar_text(strained, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", broadcast_bytes)
    docs_df = make_documents_df(
        strained,
        {
            n: f"{make_filler_text(n, 30)} start. {case[0]} finish"
            for n, case in enumerate(CASES, 100)
        },
    )
    marked_df = mark_contaminated(docs_df, make_benchmark_df(strained, BENCHMARK_ITEMS))
    expected = [
        (n, bool(item_ids), item_ids, reparameterised)
        for n, (_, item_ids, reparameterised) in enumerate(CASES, 100)
    ]
    assert collect_sorted_rows(
        marked_df, "doc_id", "contaminated", "item_ids", "reparameterised"
    ) == sort_rows(expected)


def test_leak_reports_item_coverage(spark):
    docs_df = make_documents_df(
        spark, {1: QUESTION_TEMPLATE.format("Ann", "Tom", "12", "5", "kg")}
    )
    leaks_df = find_leaks(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS[:1]))
    assert collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "covered", "item_tokens", "changed_slots"
    ) == [(1, 1, 22, 22, 2)]


def test_matches_multi_word_slots_and_long_slot_sequences(spark):
    mean_template = "What is the mean of {}, {}, {}, {}, {}, {}, {} and {}?"
    multi_word_question = QUESTION_TEMPLATE.format(
        "Mary Ann", "John Smith", "one hundred and five", "twenty-one", "kg"
    )
    items = [
        BENCHMARK_ITEMS[0],
        (2, mean_template.format(12, 7, 30, 5, 9, 14, 22, 8)),
        (3, multi_word_question),
    ]
    cases = [
        (
            "Question: "
            + QUESTION_TEMPLATE.format("Mary Ann", "John Smith", "12", "3", "kg"),
            [1, 3],
        ),
        (
            QUESTION_TEMPLATE.format("Ann", "Bo", "2 million", "forty two", "cups"),
            [1, 3],
        ),
        (f"Exercise {ORIGINAL_QUESTION}", [1, 3]),
        (QUESTION_TEMPLATE.format("Mary Ann", "Mary Ann", "12", "3", "kg"), []),
        (mean_template.format(*range(41, 49)), [2]),
        ("Rooms 41, 42, 43, 44, 45, 46, 47 and 48", []),
        (
            "What is the mean of 1, 2, 3, 4, 5? See rooms 41, 42, 43, 44, 45, 46, 47 and 48",
            [],
        ),
    ]
    marked_df = mark_contaminated(
        make_documents_df(spark, enumerate(text for text, _ in cases)),
        make_benchmark_df(spark, items),
    )
    assert collect_sorted_rows(marked_df, "doc_id", "item_ids") == list(
        enumerate(item_ids for _, item_ids in cases)
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    null_id_text = make_filler_text(8, 20)
    items = [
        BENCHMARK_ITEMS[0],
        BENCHMARK_ITEMS[0],
        (1, PASSAGE),
        (None, null_id_text),
        (6, None),
        (7, ""),
    ]
    cases = [
        ((1, None), False, []),
        ((2, ""), False, []),
        ((3, f"{make_filler_text(1, 150_000)} {ORIGINAL_QUESTION}"), True, [1]),
        ((4, "1," * 50_000), False, []),
        ((None, PASSAGE), True, [1]),
        ((None, "clean"), False, []),
        ((5, null_id_text), True, []),
        ((5, null_id_text), True, []),
        ((5, "clean"), False, []),
    ]
    docs_df = make_documents_df(
        spark, [case[0] for case in cases], extra="contaminated item_id tokens window"
    )
    marked_df = mark_contaminated(docs_df, make_benchmark_df(spark, items))
    assert collect_sorted_rows(
        marked_df, "doc_id", "contaminated", "item_ids"
    ) == sort_rows((row[0], *expected) for row, *expected in cases)
    assert set(collect_sorted_rows(marked_df, "item_id", "tokens", "window")) == {
        ("mine",) * 3
    }


def test_handles_empty_inputs(spark):
    assert (
        mark_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert (
        not mark_contaminated(
            make_documents_df(spark, {1: ORIGINAL_QUESTION}),
            make_benchmark_df(spark, []),
        )
        .first()
        .contaminated
    )
