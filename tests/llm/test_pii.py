"""All addresses, numbers and names in this file are synthetic test data."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from keyloom.llm import corpus, pii
from keyloom.llm.pii import (
    DisclosurePolicy,
    find_mentions,
    find_disclosive_terms,
    sanitise,
)
from tests.llm.support import (
    make_documents_df,
    make_filler_text,
    sort_rows,
    collect_sorted_rows,
)
from tests.support import get_shuffle_file_sizes

NO_TERMS_POLICY = DisclosurePolicy(threshold=2.0)
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def brute_force_pii_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


def make_linked_terms_corpus():
    """Build a corpus in which two terms co-occur with an email address in three documents.

    Only one of the two terms shares a prefix with a common word.
    """
    texts = {n: f"{make_filler_text(n, 20)} write to the marker" for n in range(40)}
    return texts | {
        100 + n: f"Note{n} Marlowe of Zyxgate: write to m.z@example.org"
        for n in range(3)
    }


def measure_shuffle_bytes(spark, action):
    existing_files = get_shuffle_file_sizes(spark)
    action()
    return sum(
        size
        for path, size in get_shuffle_file_sizes(spark).items()
        if path not in existing_files
    )


def test_spans_match_reference_patterns(spark):
    parts = [
        *"a.@-+ (),0179é😀\n",
        "a@b.c",
        "x.y@ex-1.org",
        "10.0.0.255",
        "256.1.1.1",
        ".007",
        "+1 (555) 010-9999",
    ]
    parts += ["4111 1111 1111 1111", "4111-1111-1111-1112", "378282246310005"]
    rng = random.Random(1)
    texts = dict(
        enumerate(
            "".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(1500)
        )
    )
    rows = sanitise(make_documents_df(spark, texts), NO_TERMS_POLICY).collect()
    actual = {row.doc_id: [span[:3] for span in row.spans] for row in rows}
    assert actual == {
        doc_id: brute_force_pii_spans(text) for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    ("session", "broadcast_bytes"), [("spark", 1 << 20), ("strained", 0)]
)
def test_disclosive_terms_are_generalised_or_removed_in_all_documents(
    request, monkeypatch, session, broadcast_bytes
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = make_linked_terms_corpus() | {200: "😀 İ met MARLOWE, in Zyxgate."}
    rows = sanitise(
        make_documents_df(request.getfixturevalue(session), texts),
        DisclosurePolicy(threshold=0.85),
    ).collect()
    changed = {
        row.doc_id: row.sanitised_text for row in rows if row.sanitised_text != row.text
    }
    expected = {
        100 + n: f"Note{n} mar* [REMOVED] [REMOVED]: write to [EMAIL]" for n in range(3)
    }
    assert changed == expected | {200: "😀 İ met mar*, in [REMOVED]."}
    assert max(rows).spans == [("term", 8, 15, "mar*"), ("term", 20, 27, "[REMOVED]")]


def test_disclosure_is_mutual_information_over_information_content(spark):
    texts_df = corpus.select_keyed_texts(
        make_documents_df(spark, make_linked_terms_corpus() | {200: "Marlowe"})
    )
    policy = DisclosurePolicy(threshold=-9.0)
    terms_df = find_disclosive_terms(
        texts_df, corpus.stored(find_mentions(texts_df, policy)), policy
    )
    doc_freqs = {"zyxgate": 3, "of": 3, "marlowe": 4, "write": 43, "to": 43}
    expected = {
        term: math.log(3 / doc_freq / (3 / 44)) / math.log(44 / 3)
        for term, doc_freq in doc_freqs.items()
    }
    assert dict(collect_sorted_rows(terms_df, "term", "disclosure")) == pytest.approx(
        expected
    )


def test_context_window_extends_across_other_matches(spark):
    texts = {
        1: "far Marlowe aged 42 paid 4111 1111 1111 1111 at 17b Zyxgate Row away",
        2: "Marlowe a@b.c d@e.f Row",
    }
    mentions_df = find_mentions(
        corpus.select_keyed_texts(make_documents_df(spark, texts)),
        DisclosurePolicy(context_words=4),
    )
    assert {
        (row.doc_id, row.start): set(row.context) for row in mentions_df.collect()
    } == {
        (1, 25): {"marlowe", "aged", "42", "paid", "at", "17b", "zyxgate", "row"},
        (2, 8): {"marlowe", "d", "e", "f", "row"},
        (2, 14): {"marlowe", "a", "b", "c", "row"},
    }


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    letters, digits = "a" * 200_000, "1 " * 100_000
    cases = [
        ((1, None), ""),
        ((2, ""), ""),
        (
            (3, f"{letters} {digits}@ x@{'y.' * 50_000}z end"),
            f"{letters} {digits}@ [EMAIL] end",
        ),
        ((4, "1.2.3.4, " * 5000), "[IP], " * 5000),
        (
            (5, "call +378282246310005 or 1.2.3.4@example.org"),
            "call [PHONE] or [EMAIL]",
        ),
        ((None, "at 1.2.3.4"), "at [IP]"),
        ((6, "é a@b.c"), "é [EMAIL]"),
        ((6, "é a@b.c"), "é [EMAIL]"),
        ((6, "clean"), "clean"),
    ]
    result_df = sanitise(
        make_documents_df(
            spark, [row for row, _ in cases], extra="spans kind term variant"
        )
    )
    assert collect_sorted_rows(result_df, "doc_id", "sanitised_text") == sort_rows(
        (row[0], text) for row, text in cases
    )
    assert set(collect_sorted_rows(result_df, "kind", "term", "variant")) == {
        ("mine",) * 3
    }


def test_clean_texts_are_not_shuffled(spark):
    texts = make_linked_terms_corpus() | {
        1000 + n: f"{make_filler_text(n, 400)} on 2020-01-31" for n in range(200)
    }
    result_df = sanitise(make_documents_df(spark, texts))
    assert measure_shuffle_bytes(spark, result_df.collect) < 0.05 * sum(
        map(len, texts.values())
    )


def test_context_of_rare_entity_is_not_evaluated(spark):
    rare_entity_texts = {
        200 + n: f"Memo{n} by Quillon, q@example.org" for n in range(2)
    }
    texts_df = corpus.select_keyed_texts(
        make_documents_df(spark, make_linked_terms_corpus() | rare_entity_texts)
    )
    policy = DisclosurePolicy()
    guarded_context = F.expr(
        "if(doc_id < 200, context, raise_error('a rare entity was paired with its context'))"
    )
    mentions_df = corpus.stored(find_mentions(texts_df, policy)).withColumn(
        "context", guarded_context
    )
    assert collect_sorted_rows(
        find_disclosive_terms(texts_df, mentions_df, policy), "term"
    ) == [("marlowe",), ("of",), ("zyxgate",)]


@pytest.mark.parametrize("buckets", [2, pii.HASH_BUCKETS])
def test_bucket_collisions_do_not_drop_or_duplicate_rows(spark, monkeypatch, buckets):
    monkeypatch.setattr(pii, "HASH_BUCKETS", buckets)
    cases = [
        ((None, None), ""),
        ((None, "in Zyxgate"), "in [REMOVED]"),
        ((-1, "+1 (2) 3.4-5 6 7 8 9"), "[PHONE]"),
        ((-1, "order 123456789"), "order 123456789"),
        *[((-2, "clean"), "clean")] * 2,
    ]
    docs_df = make_documents_df(
        spark,
        [*make_linked_terms_corpus().items(), *(row for row, _ in cases)],
        extra="bucket",
    )
    result_df = sanitise(docs_df, DisclosurePolicy(threshold=0.85)).filter(
        "doc_id IS NULL OR doc_id < 0"
    )
    expected = sort_rows((row[0], text, "mine") for row, text in cases)
    assert (
        collect_sorted_rows(result_df, "doc_id", "sanitised_text", "bucket") == expected
    )


def test_entity_in_every_document_has_no_disclosive_terms(spark):
    result_df = sanitise(
        make_documents_df(spark, {n: f"text{n} from a@b.c" for n in range(4)})
    )
    assert collect_sorted_rows(result_df, "sanitised_text") == [
        (f"text{n} from [EMAIL]",) for n in range(4)
    ]


def test_empty_input_returns_no_rows(spark):
    assert sanitise(make_documents_df(spark, [])).collect() == []
