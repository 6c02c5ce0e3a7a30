import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.llm import line_dedup
from keyloom.llm.edit_distance import is_within_edit_distance
from keyloom.llm.line_dedup import remove_repeated_lines, compute_segment_keys
from tests.llm.support import (
    make_documents_df,
    edit_distance,
    make_filler_text,
    sort_rows,
    collect_sorted_rows,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_removed")


def apply_random_edits(rng, line, num_edits, alphabet="abé😀"):
    for _ in range(num_edits):
        position = rng.randint(0, len(line))
        line = (
            line[:position]
            + rng.choice(["", *alphabet])
            + line[position + rng.randint(0, 1) :]
        )
    return line


def brute_force_line_dedup(rows, max_edits, min_chars):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            candidates = (
                other for other in seen if abs(len(other) - len(line)) <= max_edits
            )
            candidates = (
                other for other in candidates if min(len(line), len(other)) >= min_chars
            )
            if line not in seen and not any(
                edit_distance(line, other) <= max_edits for other in candidates
            ):
                retained_lines.append(line)
            seen |= {line} if line.strip() else set()
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(result)


@settings(max_examples=1500, deadline=None)
@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12), st.integers(0, 5))
def test_banded_edit_distance_matches_full_edit_distance(a, b, max_edits):
    assert is_within_edit_distance(a, b, max_edits) == (
        edit_distance(a, b) <= max_edits
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3, 4])
def test_probe_keys_overlap_segment_keys_of_near_duplicate(max_edits):
    rng = random.Random(max_edits)
    for _ in range(300):
        line = "".join(rng.choices("abcdefgé😀", k=rng.randint(2 * max_edits + 1, 30)))
        probe_keys, is_own_segment = compute_segment_keys(
            pa.array(["other text first", apply_random_edits(rng, line, max_edits)]),
            max_edits,
        )
        assert set(probe_keys[1]) & set(
            compute_segment_keys(pa.array([line]), max_edits)[0][0, is_own_segment]
        )


@pytest.mark.parametrize(
    ("max_edits", "session"), [(2, "strained"), (1, "spark"), (3, "spark")]
)
def test_matches_brute_force_on_large_clusters_of_similar_lines(
    request, monkeypatch, max_edits, session
):
    monkeypatch.setattr(line_dedup, "TILE_ROWS", 4)
    rng = random.Random(max_edits)
    base_lines = (
        ["a hot line of text"] * 6
        + ["short", ""]
        + [make_filler_text(seed, 3) for seed in range(12)]
    )
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 6))
        for _ in range(300)
    ]
    rows = [(n, "\n".join(lines[5 * n : 5 * n + 5])) for n in range(60)]
    cleaned_df = remove_repeated_lines(
        make_documents_df(request.getfixturevalue(session), rows),
        max_edits,
        min_chars=8,
    )
    assert collect_sorted_rows(cleaned_df, *RESULT_COLUMNS) == brute_force_line_dedup(
        rows, max_edits, 8
    )


def test_removes_short_lines_only_on_exact_match_and_keeps_blank_lines(spark):
    cleaned_df = remove_repeated_lines(
        make_documents_df(
            spark, {1: "Share\n\n \nPage 1\n}\n}", 2: "Page 2\n\n \nShare\n}"}
        )
    )
    assert collect_sorted_rows(cleaned_df, *RESULT_COLUMNS) == [
        (1, "Share\n\n \nPage 1\n}", 6, 1),
        (2, "Page 2\n\n ", 5, 2),
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    line = "this line is long enough"
    null_id_line = "a line that has no id at all"
    long_line = make_filler_text(1, 40_000)
    cases = [
        ((1, None), (None, 0, 0)),
        ((2, ""), ("", 0, 0)),
        ((3, f"{line}\n\nYes.\nYes.\n{line}!\n"), (f"{line}\n\nYes.\n", 6, 2)),
        ((3, f"{line}\n\nYes.\nYes.\n{line}!\n"), (f"{line}\n\nYes.\n", 6, 2)),
        ((4, line), ("", 1, 1)),
        ((None, null_id_line), (null_id_line, 1, 0)),
        ((5, f"{long_line}\n{null_id_line}\r"), (long_line, 2, 1)),
        ((6, f"X{long_line}Y\n{long_line[3:]}ZZ"), (f"{long_line[3:]}ZZ", 2, 1)),
        ((7, "\n".join([line] * 20_000 + ["end"])), ("end", 20_001, 20_000)),
    ]
    cleaned_df = remove_repeated_lines(
        make_documents_df(
            spark, [row for row, _ in cases], extra="n_lines line gone variant"
        )
    )
    assert collect_sorted_rows(cleaned_df, *RESULT_COLUMNS) == sort_rows(
        (row[0], *expected) for row, expected in cases
    )
    assert set(collect_sorted_rows(cleaned_df, "line", "gone", "variant")) == {
        ("mine",) * 3
    }


def test_handles_empty_input(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_min_chars_must_exceed_max_edits(spark):
    with pytest.raises(ValueError):
        remove_repeated_lines(make_documents_df(spark, []), max_edits=3, min_chars=3)
