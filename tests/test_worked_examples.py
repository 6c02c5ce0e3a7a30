"""Test queries on small synthetic tables against manually computed rows and column types."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pytest

from keyloom.queries.catalog import build_query_registry
from tests.odd_data import write_data_folder


def march_timestamp(day):
    return datetime(2024, 3, day, tzinfo=timezone.utc)


NEWS = ("http://a.example", "news", 6)
BLOG = ("http://b.example", "blog", 50)
TABLES = {
    "web_pages": list(
        enumerate(
            [
                NEWS,
                BLOG,
                NEWS,
                (None, "news", 9),
                ("", None, 3000),
                ("c", "blog", None),
            ],
            1,
        )
    ),
    "page_puts": [
        (10, march_timestamp(1), 1, BLOG),
        (11, march_timestamp(8), 1, NEWS),
        (11, march_timestamp(8), 1, NEWS),
        (13, march_timestamp(2), 2, NEWS),
        (12, march_timestamp(2), 2, BLOG),
        (14, march_timestamp(9), 7, BLOG),
        (15, march_timestamp(9), 3, None),
    ],
    "page_gets": [
        (1, march_timestamp(1), 2),
        (1, march_timestamp(1), 2),
        (2, march_timestamp(5), 2),
        (3, march_timestamp(6), None),
        (4, march_timestamp(7), 99),
    ],
    "phrases": [(1, "a b"), (2, "a b a"), (3, " c\t")],
    "text_lines": [
        (7, 40, "long 3"),
        (7, 5, "long 1"),
        (7, 9, "long 2"),
        (8, 0, "short 1"),
    ],
    "count_lines": [
        (1, 0, "a\t5"),
        (1, 4, "a\t-07\textra"),
        (2, 0, "b\t+1"),
        (2, 5, "b\t 1"),
        (2, 9, "c\t2147483648"),
    ],
    "caches": [(1, "busy", 4, ["n2"]), (2, "bare", 2, None)],
    "segment_owners": [
        (1, "n1", 0),
        (1, "n1", 1),
        (1, "n2", 0),
        (1, "n2", 2),
        (1, "n3", 0),
        (1, "idle", None),
    ],
    "replica_entries": [
        (1, "n1", 0, 1, 2, NEWS),
        (1, "n2", 0, 1, 1, BLOG),
        (1, "n1", 0, 2, 5, NEWS),
        (1, "n2", 0, 2, 5, BLOG),
        (1, "n3", 0, 2, 5, NEWS),
        (1, "n1", 1, 3, 1, NEWS),
        (1, "n3", 1, 4, 9, BLOG),
    ],
}


def ranks_after_ten_iterations():
    """Return the expected PageRank scores: a and b link to each other, and c is a dangling node."""
    c_rank = 1 / 3
    for _ in range(10):
        # A dangling node's rank is redistributed evenly across all three nodes.
        c_rank = 0.05 + 0.85 * c_rank / 3
    return [("a", (1 - c_rank) / 2), ("b", (1 - c_rank) / 2), ("c", c_rank)]


EXPECTED = {
    "top_words": (
        "string int bigint double",
        [("a", 1, 3, 3 / 6), ("b", 2, 2, 2 / 6), ("c", 3, 1, 1 / 6)],
    ),
    "word_pair_counts": ("string string bigint", [("a", "b", 2), ("b", "a", 1)]),
    "word_frequency_spectrum": ("bigint bigint", [(1, 1), (2, 1), (3, 1)]),
    "word_ranks": ("string double", ranks_after_ten_iterations()),
    "sum_count_files": ("string bigint", [("a", -2), ("b", 1)]),
    "load_files_in_turn": (
        "bigint string bigint",
        [(1, "short 1", 8), (2, "long 2", 7), (3, "long 3", 7)],
    ),
    "top_pages_per_category": (
        "string int bigint string bigint",
        [
            ("blog", 1, 2, BLOG[0], 50),
            ("news", 1, 4, None, 9),
            ("news", 2, 1, NEWS[0], 6),
            ("news", 3, 3, NEWS[0], 6),
        ],
    ),
    "access_tiers": (
        "int double bigint bigint bigint",
        [
            (1, math.log(7 * 7 * 10) / 3, 3, 6, 9),
            (2, math.log(51), 1, 50, 50),
            (3, 6.0, 0, None, None),
            (4, math.log(3001), 1, 3000, 3000),
        ],
    ),
    "upsert_change_report": (
        "bigint bigint bigint string",
        [(1, 2, 11, "unchanged"), (2, 2, 13, "changed"), (7, 1, 14, "inserted")],
    ),
    "purge_retired_entries": (
        "string bigint bigint bigint",
        [("cleared", 0, 0, 0), ("loaded", 6, 3071, 6), ("upserted", 7, 3077, 7)],
    ),
    "export_changed_entries": (
        "bigint timestamp bigint string string bigint",
        [(1, march_timestamp(8), 11, *NEWS), (7, march_timestamp(9), 14, *BLOG)],
    ),
    "rekey_with_user_plugins": (
        "string bigint string bigint",
        [
            ("url:c", 6, "blog", 0),
            (f"url:{NEWS[0]}", 3, "news", 6),
            (f"url:{BLOG[0]}", 2, "blog", 50),
        ],
    ),
    "user_sql_page_demand": (
        "bigint string bigint timestamp",
        [
            (1, NEWS[0], 0, None),
            (2, BLOG[0], 2, march_timestamp(5)),
            (3, NEWS[0], 0, None),
        ]
        + [(4, None, 0, None), (5, "", 0, None), (6, "c", 0, None)],
    ),
    "cache_sizes": ("bigint bigint boolean", [(1, 3, False), (2, 0, True)]),
    "replica_audit": (
        "bigint int bigint bigint bigint bigint bigint boolean",
        [
            (1, 0, 1, 2, 1, 1, 0, False),
            (1, 0, 2, 5, 0, 0, 0, True),
            (1, 1, 4, None, 1, 0, 1, False),
        ],
    ),
    "replica_repair_plan": (
        "bigint int string bigint bigint",
        [(1, 0, "n2", 0, 1), (1, 0, "n3", 1, 0)],
    ),
    "merge_replica_copies": (
        "bigint bigint string bigint string string bigint",
        [
            (1, 1, "n1", 2, *NEWS),
            (1, 2, "n1", 5, *NEWS),
            (1, 3, "n1", 1, *NEWS),
            (1, 4, "n3", 9, *BLOG),
        ],
    ),
    "topology_coverage": (
        "bigint bigint array<int> array<int> bigint",
        [(1, 4, [3], [2], 2), (2, 0, [0, 1], [], 0)],
    ),
    "server_loss_impact": (
        "string bigint bigint bigint",
        [("idle", 0, 0, 0), ("n1", 1, 1, 1), ("n2", 0, 0, 0), ("n3", 0, 0, 0)],
    ),
    # Segments 0 and 1 have two keys each. Every splitter assigns both to n1, and the empty segment 2 to n2.
    "compare_splitters": (
        "bigint string bigint bigint",
        [(1, "balance_sizes", 2, 4), (1, "halves", 2, 4), (1, "take_turns", 2, 4)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    data_dir = write_data_folder(tmp_path_factory.mktemp("worked"), TABLES)

    def run_query(name):
        result_df = build_query_registry().get(name)(spark, data_dir)
        return [dtype for _, dtype in result_df.dtypes], [
            tuple(row.values()) for row in result_df.toArrow().to_pylist()
        ]

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in selected_queries}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_types_and_rows(name, results):
    column_types, rows = results[name].result()
    assert column_types == EXPECTED[name][0].split()
    assert sorted(rows, key=repr) == [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in EXPECTED[name][1]
    ]
