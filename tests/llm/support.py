"""Helpers for building small test corpora. All texts are synthetic."""

import random
import string
from functools import cache

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def make_documents_df(spark, rows, extra=""):
    """Build a documents DataFrame from (id, text) pairs or a dict; ``extra`` names additional columns set to "mine"."""
    docs_df = make_df(
        spark, rows.items() if isinstance(rows, dict) else rows, DOCUMENT_SCHEMA
    )
    return docs_df.selectExpr("*", *(f"'mine' AS `{name}`" for name in extra.split()))


def collect_sorted_rows(df, *columns):
    """Collect the given columns as tuples in a deterministic, null-safe order."""
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows):
    return sorted(rows, key=repr)


def make_filler_text(seed, num_words, vocabulary=3000):
    """Generate a text of random words with a skewed frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        word_number(int(vocabulary ** rng.random())) for _ in range(num_words)
    )


@cache
def word_number(number):
    rng = random.Random(number)
    return "".join(
        rng.choices(string.ascii_lowercase, k=min(2 + number.bit_length() // 2, 9))
    )


def edit_distance(a, b):
    previous = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        current = [i]
        for j, y in enumerate(b, 1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (x != y))
            )
        previous = current
    return previous[-1]
