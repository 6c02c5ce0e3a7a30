"""A small dataset of edge-case rows. All of it, including the malformed records, is synthetic test data."""

from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

from keyloom.queries.dataset import SCHEMAS
from tests.support import make_arrow_table

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
HIGH = "\N{FULLWIDTH TILDE}"
ASTRAL = "\N{GRINNING FACE}"
SMALLEST, LARGEST = -(2**63), 2**63 - 1

LINE_TEXTS = [
    f"{BOM}marked first",
    "",
    " ",
    "a",
    "a ",
    " a",
    "a  b",
    "a b  ",
    "a b",
    "a b",
    "A\tb\fc\vd",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE} cafe\N{COMBINING ACUTE ACCENT}",
    "no\N{NO-BREAK SPACE}break next\N{NEXT LINE}line para\N{LINE SEPARATOR}graph",
    f"{HIGH} {ASTRAL} {BOM} nul\0byte",
    '"quoted" back\\slash null [bracketed]',
    "a " * 1200,
]
PHRASES = [*LINE_TEXTS, "\n", "a\tb\nc\rd\fe\vf", "a\r\nb"]
ADDRESSES = [
    "http://a.example.gov",
    "https://user@other@b.example.gov.uk:8080/x?y#z",
    "http://examplegov/",
    "http://A.EXAMPLE.GOV",
    "http://a.example.gov./",
    "http://a.example.gov:/",
    "http://a.example.gov:80:90",
    "http://gov@a.example/gov?gov#gov",
    "http://a.example?to=http://b.example.gov",
    "http://a.example.gov\n",
    "a.example.gov/no-scheme",
    "http:///gov",
    "http://@:80",
    "://gov",
    f"{BOM}http://a.example/x|y",
    "",
    None,
]
CATEGORIES = [
    "news",
    "news",
    "News",
    " news",
    "",
    None,
    "a|b",
    "tab\tbed",
    "line\nbreak",
    "cr\r",
    HIGH,
    ASTRAL,
    "null",
]
ACCESS_COUNTS = [0, 7, 7, None, 2**40, -3, 150, 9000]
PAGES = [
    (
        ADDRESSES[i % len(ADDRESSES)],
        CATEGORIES[i % len(CATEGORIES)],
        ACCESS_COUNTS[i % len(ACCESS_COUNTS)],
    )
    for i in range(70)
] + [(None, None, None)]
PAGE_LINES = [
    f"{BOM}|",
    "",
    "a",
    "a|",
    "a||",
    "a||b",
    "|",
    "|c",
    "a|news",
    "a|news",
    'a|"x|y"',
    "a|t\tb",
    "a| ",
]
COUNT_LINES = [
    *(
        f"a\t{count}"
        for count in (
            "1",
            "+2",
            "-3",
            "007",
            "0" * 30 + "4",
            "2147483647",
            "2147483647",
            "5\textra",
        )
    ),
    *(
        f"b\t{count}"
        for count in (
            "-2147483648",
            "2147483648",
            " 1",
            "1 ",
            "1.0",
            "1e3",
            "",
            "+",
            "1\N{NEXT LINE}",
        )
    ),
    *(
        "",
        "no tab",
        "\t9",
        " a\t1",
        "c\t\t1",
        "d\t\N{ARABIC-INDIC DIGIT ONE}",
        "zero\t0",
    ),
]
RECORDS = [
    ("webpage", '{"address": "x", "category": "news", "accessCount": 3}'),
    ("webpage", ' {"category": "\\u006eews\\n", "accessCount": -9223372036854775808} '),
    ("webpage", '{"category": 5, "accessCount": "5", "address": ["x"]}'),
    ("webpage", '{"Category": "x", "accessCount": 1.0, "old": {"category": "y"}}'),
    ("webpage", '{"category": null, "accessCount": 9223372036854775808}'),
    ("webpage", '{"category": "news"} trailing'),
    ("webpage", '{"category": "news"}, {"category": "news"}'),
    ("webpage", '{"category": "news"}]'),
    ("webpage", '{"category": "news"'),
    ("webpage", "{'category': 'news'}"),
    ("webpage", '[{"category": "news"}]'),
    ("simple", '{"value": "news"}'),
    ("simple", '{"value": "", "category": "ignored"}'),
    ("simple", '{"value": "tab\\tbed"}'),
    ("simple", '{"value": true}'),
    ("simple", '"news"'),
    ("simple", "null"),
    ("simple", ""),
    ("simple", "{}"),
    ("stats", '{"count": 12}'),
    ("stats", '{"count": 1e2}'),
    ("Simple", '{"value": "news"}'),
    (None, '{"value": "news"}'),
]


def _timestamp_at(hours):
    return datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def _assign_keys(values):
    keys = [SMALLEST, LARGEST, *range(-10, len(values))]
    return list(zip(keys, values))


def _assign_file_offsets(lines):
    """Assign each line a file ID and offset that follow neither row order nor text order. Most lines go to file 2."""
    return [
        ((-1, 10, 2, 2, 2)[i % 5], i * 37 % 101, line) for i, line in enumerate(lines)
    ]


def _make_puts():
    hot_key_puts = [
        (100 - i, _timestamp_at(i // 2 * 5.9), 1, PAGES[i]) for i in range(20)
    ]
    other_puts = [
        (1, _timestamp_at(24), 2, PAGES[14]),
        (2, _timestamp_at(23.999), 500, (None, None, None)),
        (3, _timestamp_at(24), 500, PAGES[0]),
        (4, _timestamp_at(30), None, PAGES[0]),
        (5, _timestamp_at(31), 3, None),
        (6, _timestamp_at(200), None, None),
        (7, _timestamp_at(2), -7, ("http://new.example.gov", "only lost", 1)),
        (8, _timestamp_at(2), -7, ("http://new.example.gov", None, 1)),
    ]
    return hot_key_puts + other_puts + hot_key_puts[:3] + other_puts[2:5] * 2


def _make_gets():
    hot_key_gets = [(i, _timestamp_at(i * 2.95 - 3), 1) for i in range(22)]
    other_gets = [
        (50 + i, _timestamp_at(24), key)
        for i, key in enumerate([None, 2, 3, 500, 999, 58, -7, LARGEST])
    ]
    return (
        hot_key_gets
        + other_gets
        + hot_key_gets[:3]
        + other_gets
        + [(70, _timestamp_at(1), 500), (71, _timestamp_at(5.9), 1)]
    )


def _make_segment_owners():
    replicated = [
        (1, server, segment)
        for server in ("n2", "n10", HIGH, ASTRAL)
        for segment in range(6)
    ]
    skewed = [
        (2, "a", 0),
        (2, "a", 1),
        (2, "a", 2),
        (2, "b", 1),
        (2, "c", 2),
        (2, "idle", None),
        (2, "a", None),
    ]
    chain = [
        (10 + i, f"link{(i + step) * 7 % 13}", 0) for i in range(12) for step in (0, 1)
    ]
    edge_cases = [(2, "c", 99), (2, "c", -1), (4, "a", 0), (5, "only idle", None)]
    duplicates = replicated[:2] + skewed[:2]
    return replicated + skewed + chain + edge_cases + duplicates


def _make_replica_entries():
    hot_segment_entries = [
        (1, server, 0, key, 1, PAGES[key])
        for server in ("n2", "n10", HIGH, ASTRAL)
        for key in range(8)
    ]
    return hot_segment_entries + [
        (1, "n2", 1, 20, 5, PAGES[0]),
        (1, "n10", 1, 20, 5, (PAGES[0][0], None, PAGES[0][2])),
        (1, HIGH, 1, 20, 4, PAGES[1]),
        (1, "stranger", 1, 20, 9, PAGES[2]),
        (2, "a", 1, 20, SMALLEST, (None, None, None)),
        (2, "b", 1, 20, SMALLEST, (None, None, None)),
        (2, "c", 2, 20, 1, PAGES[3]),
        (2, "a", 0, 21, LARGEST, PAGES[4]),
        (2, "b", 3, 22, 1, PAGES[5]),
        (4, "a", 0, 1, 1, PAGES[6]),
        (10, "link0", 0, 1, 1, PAGES[7]),
        (77, "a", 0, 1, 1, PAGES[8]),
    ]


def make_edge_case_tables():
    return {
        "web_pages": _assign_keys(PAGES),
        "page_puts": _make_puts(),
        "page_gets": _make_gets(),
        "phrases": _assign_keys(PHRASES),
        "text_lines": _assign_file_offsets(LINE_TEXTS),
        "page_lines": _assign_file_offsets([*PAGE_LINES, f"{ADDRESSES[0]}|news"]),
        "count_lines": _assign_file_offsets(COUNT_LINES),
        "stored_counts": [
            ("words", "a", 2**31 - 1),
            ("words", "gone", 4),
            ("words", "", 1),
            ("categories", "news", 99),
            ("categories", "a", 5),
        ],
        "mixed_entries": [(key, *record) for key, record in _assign_keys(RECORDS)],
        "caches": [
            (1, "x", 7, ["n10", "n10", None, "elsewhere"]),
            (2, "x", 4, None),
            (3, "no servers", 2, []),
            (4, "all stopped", 1, ["a"]),
            (5, "no segments", 0, None),
        ],
        "segment_owners": _make_segment_owners(),
        "replica_entries": _make_replica_entries(),
    }


def write_data_folder(folder, tables):
    """Write one Parquet file per table in ``SCHEMAS``. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)
