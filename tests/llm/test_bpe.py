import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from keyloom.llm import bpe
from keyloom.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    PrefixTable,
    Vocabulary,
    tokenise,
)
from tests.llm.support import make_documents_df, make_filler_text
from tests.support import make_df

TEXT_FRAGMENTS = [
    *"aet ,.'\n\t\r01é\0\x1c\x85\xa0 ",
    "the",
    "'ll",
    "  ",
    "ing",
    "ß",
    "日本語",
    "😀",
    "привет",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_folder):
    return Vocabulary.read()


def make_tiktoken_encoding(vocabulary, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )


def make_random_text(rng, max_fragments):
    return "".join(
        rng.choice(TEXT_FRAGMENTS) * rng.choice([1, 1, 1, 2, 7])
        for _ in range(rng.randint(0, max_fragments))
    )


@pytest.mark.parametrize("file", [bpe.DEFAULT_RANKS_FILE, "byte_bpe_50k.tiktoken"])
def test_prefix_table_matches_tiktoken_after_appends_and_edits(tokenizer_folder, file):
    vocabulary = Vocabulary.read(os.path.join(tokenizer_folder, file))
    rng = random.Random(1)
    table = PrefixTable(vocabulary)
    unsplit_encoding = make_tiktoken_encoding(vocabulary, r"(?s).+")
    text = ""
    for _ in range(400):
        text = text[: rng.randint(0, len(text))] + make_random_text(rng, 4)
        suffix = make_random_text(rng, 6)
        table.change_to(text.encode())
        table.append(suffix.encode())
        assert list(table.ids(len(text.encode()))) == unsplit_encoding.encode_ordinary(
            text
        )
        text += suffix
        assert list(table.ids()) == unsplit_encoding.encode_ordinary(text)


def test_every_token_encodes_to_its_own_id(vocabulary):
    table = PrefixTable(vocabulary)
    for token in sorted(filter(None, vocabulary.ranks)):
        table.change_to(token)
        assert list(table.ids()) == [vocabulary.ranks[token]]


@pytest.mark.parametrize(
    "tokens", [[b"a"], [bytes([byte]) for byte in range(256)] + [b"abc"]]
)
def test_rejects_invalid_byte_level_bpe_vocabulary(tokens):
    with pytest.raises(ValueError):
        Vocabulary({token: rank for rank, token in enumerate(tokens)})


def test_edge_case_rows_match_tiktoken_and_round_trip(
    strained, vocabulary, monkeypatch
):
    monkeypatch.setattr(bpe, "CACHE_ENTRIES", 20)
    rng = random.Random(2)
    texts = [
        None,
        "",
        " " * 3000,
        "ab" * 20_000,
        make_filler_text(1, 100_000),
        *(make_random_text(rng, 30) for _ in range(200)),
    ]
    codec = BytePairCodec(strained, vocabulary)
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    encoded_df = tokenise(
        make_documents_df(strained, rows, extra="n_tokens token_ids other"), codec
    )
    actual = encoded_df.withColumn(
        "decoded", codec.decode(F.col("token_ids"))
    ).collect()
    expected = make_tiktoken_encoding(vocabulary).encode_ordinary_batch(
        [row.text or "" for row in actual]
    )
    assert len(actual) == len(rows)
    for row, ids in zip(actual, expected):
        assert (row.token_ids, row.n_tokens, row.other) == (ids, len(ids), "mine")
        assert row.round_trip and row.decoded == (row.text or "").encode()


def test_incremental_update_matches_full_encoding(spark, vocabulary):
    rng = random.Random(3)
    encode = make_tiktoken_encoding(vocabulary).encode_ordinary
    rows = []
    for _ in range(500):
        text = make_random_text(rng, 12)
        start, end = sorted(
            rng.choice([len(text), rng.randint(0, len(text))]) for _ in range(2)
        )
        rows.append(
            (text, encode(text), text[:start] + make_random_text(rng, 2) + text[end:])
        )
    rows += [
        (None, None, "new"),
        ("unknown ids", None, "unknown ids!"),
        ("gone", encode("gone"), None),
    ]
    codec = BytePairCodec(spark, vocabulary)
    update_col = codec.update(F.col("text"), F.col("ids"), F.col("new"))
    edits_df = make_df(spark, rows, "text string, ids array<int>, new string")
    for new_text, updated_ids, reencoded_ids in edits_df.select(
        "new", update_col, codec.encode(F.col("new"))
    ).collect():
        assert updated_ids == reencoded_ids == encode(new_text or "")


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_id = vocabulary.ranks[b"a"]
    ids_df = make_df(
        spark,
        [
            ([token_id, token_id],),
            (None,),
            ([],),
            ([token_id, None],),
            ([-2],),
            ([10**6],),
        ],
        "ids array<int>",
    )
    decoded_df = ids_df.coalesce(1).select(
        BytePairCodec(spark, vocabulary).decode(F.col("ids"))
    )
    assert [row[0] for row in decoded_df.collect()] == [
        b"aa",
        b"",
        b"",
        None,
        None,
        None,
    ]


def test_handles_empty_input(spark, vocabulary):
    assert (
        tokenise(
            make_documents_df(spark, []), BytePairCodec(spark, vocabulary)
        ).collect()
        == []
    )
