"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning that encoding the
pair's bytes on their own yields the same two tokens. Each prefix of a byte string therefore has exactly one valid last
token: the one that ends there and is compatible with the last token of the preceding prefix. A table of these tokens
gives the encoding of every prefix, extends incrementally on append, and stays valid up to the position of an edit.
"""

from __future__ import annotations

import base64
import os
from array import array
from bisect import bisect_left
from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.batches import (
    sizes_to_offsets,
    make_sliced_udf,
    iter_slices,
    value_offsets,
)
from keyloom.llm.corpus import unique_column_name, text_or_empty

# Standard pre-tokeniser pattern for byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# A task clears its token pair compatibility cache once it exceeds this many entries.
CACHE_ENTRIES = 300_000
# Larger slices sort more pieces together, so adjacent pieces share longer prefixes.
ENCODING_SLICE_BYTES = 4 << 20


class Vocabulary:
    """BPE tokens indexed by rank, along with the pair of earlier tokens that each was merged from."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = ranks
        self.tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        self._parts: list[tuple[int, int] | None] = [None] * len(self.tokens)
        self._merged: dict[tuple[int, int], int] = {}
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            self.tokens[rank] = token
            if len(token) > 1:
                self._parts[rank] = self._last_merge(token)
                self._merged[self._parts[rank]] = rank

    @classmethod
    def read(cls, path: str | None = None) -> Vocabulary:
        """Load a file of ``base64 rank`` lines. Defaults to the multilingual vocabulary in ``TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE), "rb"
        ) as lines:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, lines)
                }
            )

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes their merges, latest first, and checks that no merge across the token boundary would take priority.
        """
        rank_limit = len(self.tokens)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            left_parts = self._parts[left]
            right_parts = self._parts[right]
            if left_parts and (left > right or not right_parts):
                rank_limit, left = left, left_parts[1]
            elif right_parts:
                # On equal rank the leftmost merge wins, which is the one across the boundary.
                rank_limit, right = right + 1, right_parts[0]
            else:
                return True
        return False

    def _last_merge(self, token: bytes) -> tuple[int, int]:
        for split_pos in range(1, len(token)):
            parts = token[:split_pos], token[split_pos:]
            if all(
                part in self.ranks and (len(part) == 1 or self._parts[self.ranks[part]])
                for part in parts
            ):
                left, right = (self.ranks[part] for part in parts)
                if self.stay_apart(left, right):
                    return left, right
        raise ValueError(f"the token {token!r} is no merge of two earlier tokens")


class PrefixTable:
    """Dynamic programming table holding the last token of every prefix of a byte string."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._apart: dict[int, bool] = {}
        self._data = b""
        self._last: list[int] = []

    def append(self, suffix: bytes) -> None:
        """Append ``suffix``, computing table entries only for the new bytes."""
        get_rank = self._vocabulary.ranks.get
        last_tokens = self._last
        pair_cache = self._apart
        if len(pair_cache) > CACHE_ENTRIES:
            pair_cache.clear()
        self._data = data = self._data + suffix
        for end in range(len(last_tokens) + 1, len(data) + 1):
            start = end - 1
            while start:
                token = get_rank(data[start:end])
                start -= 1
                if token is not None:
                    pair_key = last_tokens[start] << 32 | token
                    is_compatible = pair_cache.get(pair_key)
                    if is_compatible is None:
                        is_compatible = pair_cache[pair_key] = (
                            self._vocabulary.stay_apart(last_tokens[start], token)
                        )
                    if is_compatible:
                        break
            else:
                token = get_rank(data[:end])
            last_tokens.append(token)

    def change_to(self, data: bytes) -> None:
        """Replace the contents with ``data``, reusing the table entries of the common prefix."""
        prefix_len = 0
        for old_byte, new_byte in zip(self._data, data):
            if old_byte != new_byte:
                break
            prefix_len += 1
        self._data = data[:prefix_len]
        del self._last[prefix_len:]
        self.append(data[prefix_len:])

    def ids(self, length: int | None = None) -> array:
        """Return the token ids of the first ``length`` bytes, or of all bytes by default."""
        tokens = self._vocabulary.tokens
        last_tokens = self._last
        ids = array("i")
        end = len(last_tokens) if length is None else length
        while end:
            token = last_tokens[end - 1]
            ids.append(token)
            end -= len(tokens[token])
        ids.reverse()
        return ids


class _Encoder:
    """Encodes the distinct pre-tokenised pieces of a batch in sorted order to reuse prefixes of adjacent pieces."""

    def __init__(self, vocabulary: Vocabulary, pattern: str):
        self._tokens = vocabulary.tokens
        self._split = regex.compile(pattern).findall
        self._table = PrefixTable(vocabulary)

    def encode(self, texts: pa.Array) -> pa.Array:
        pieces = [
            pa.array(self._split(text.as_py(), concurrent=False), pa.string())
            for text in texts
        ]
        piece_ids = self._ids(pa.concat_arrays(pieces))
        return pa.ListArray.from_arrays(
            piece_ids.offsets.take(sizes_to_offsets(list(map(len, pieces)))),
            piece_ids.values,
        )

    def update(self, text: str, ids: Sequence[int], new_text: str) -> list[int]:
        old_pieces = self._split(text)
        new_pieces = self._split(new_text)
        prefix_len = len(os.path.commonprefix([old_pieces, new_pieces]))
        suffix_len = len(
            os.path.commonprefix(
                [old_pieces[prefix_len:][::-1], new_pieces[prefix_len:][::-1]]
            )
        )
        token_offsets = [0, *accumulate(len(self._tokens[token]) for token in ids)]
        edit_start, edit_end = (
            bisect_left(token_offsets, len("".join(old_pieces[:count]).encode()))
            for count in (prefix_len, len(old_pieces) - suffix_len)
        )
        changed_ids = self._ids(
            pa.array(new_pieces[prefix_len : len(new_pieces) - suffix_len], pa.string())
        )
        return [*ids[:edit_start], *changed_ids.values.to_pylist(), *ids[edit_end:]]

    def _ids(self, pieces: pa.Array) -> pa.Array:
        """Return a list of token ids for each piece."""
        dict_encoded = pieces.cast(pa.binary()).dictionary_encode()
        sort_order = pc.sort_indices(dict_encoded.dictionary)
        ids = array("i")
        offsets = array("i", [0])
        for piece in dict_encoded.dictionary.take(sort_order).to_numpy(
            zero_copy_only=False
        ):
            self._table.change_to(piece)
            ids += self._table.ids()
            offsets.append(len(ids))
        sorted_piece_ids = pa.ListArray.from_arrays(
            np.asarray(offsets), np.asarray(ids)
        )
        return sorted_piece_ids.take(pc.sort_indices(sort_order)).take(
            dict_encoded.indices
        )


class BytePairCodec:
    """BPE column functions for a vocabulary that is broadcast once. Special tokens are not supported."""

    def __init__(
        self, spark: SparkSession, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
    ):
        self._state = spark.sparkContext.broadcast(vars(vocabulary))
        self._pattern = pattern

    def encode(self, text: Column) -> Column:
        """Encode all of ``text`` to token ids, one split pattern match at a time. Null or empty text has no tokens."""
        make_encoder = self._encoders()
        encode_udf = make_sliced_udf(
            lambda: make_encoder().encode, "array<int>", ENCODING_SLICE_BYTES
        )
        return encode_udf(F.coalesce(text, F.lit("")))

    def update(self, text: Column, ids: Column, new_text: Column) -> Column:
        """Compute ``encode(new_text)`` incrementally from the ``ids`` of ``text``, re-encoding only the changed span.

        Null texts are treated as empty. If ``ids`` is null, all of ``new_text`` is encoded.
        """
        make_encoder = self._encoders()

        @F.arrow_udf("array<int>")
        def update_udf(texts: pa.Array, ids: pa.Array, new_texts: pa.Array) -> pa.Array:
            rows = map(
                make_encoder().update,
                *(
                    (value.as_py() for value in column)
                    for column in (texts, ids, new_texts)
                ),
            )
            return pa.array(rows, pa.list_(pa.int32()), size=len(texts))

        previous_text = F.coalesce(F.when(ids.isNotNull(), text), F.lit(""))
        return update_udf(
            previous_text,
            F.coalesce(ids, F.array().cast("array<int>")),
            F.coalesce(new_text, F.lit("")),
        )

    def decode(self, ids: Column) -> Column:
        """Decode ``ids`` to bytes. A null array yields empty bytes; a null or unknown id makes the result null."""
        broadcast_state = self._state
        decode_udf = make_sliced_udf(
            lambda: _make_decoder(broadcast_state.value["tokens"]), "binary"
        )
        return decode_udf(F.coalesce(ids, F.array().cast("array<int>")))

    def round_trip(self, text: Column) -> Column:
        """Encode and decode ``text`` in a single Python worker, returning a struct of ``token_ids`` and ``decoded``."""
        broadcast_state = self._state
        make_encoder = self._encoders()

        def make_transform() -> Callable[[pa.Array], pa.Array]:
            encode = make_encoder().encode
            decode = _make_decoder(broadcast_state.value["tokens"])
            return lambda texts: pc.make_struct(
                ids := encode(texts), decode(ids), field_names=["token_ids", "decoded"]
            )

        round_trip_udf = make_sliced_udf(
            make_transform, "token_ids array<int>, decoded binary", ENCODING_SLICE_BYTES
        )
        return round_trip_udf(F.coalesce(text, F.lit("")))

    def _encoders(self) -> Callable[[], _Encoder]:
        broadcast_state = self._state
        pattern = self._pattern

        def make_encoder() -> _Encoder:
            vocabulary = object.__new__(Vocabulary)
            vars(vocabulary).update(broadcast_state.value)
            return _Encoder(vocabulary, pattern)

        return make_encoder


def tokenise(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode back to the text) to ``docs``.

    Rows are processed independently, regardless of ids or duplicates, with no shuffle. Null or empty text has no
    tokens, and runtime is linear in text length even for a single long word. Other columns pass through unless they
    share a name with an output column. Empty input gives an empty result.
    """
    temp_col = unique_column_name(docs, "coded")
    ids = F.col(temp_col)["token_ids"]
    matches_text = F.col(temp_col)["decoded"] == text_or_empty().cast("binary")
    output_columns = {
        "token_ids": ids,
        "n_tokens": F.size(ids).cast("bigint"),
        "round_trip": matches_text,
    }
    return (
        docs.withColumn(temp_col, codec.round_trip(text_or_empty()))
        .withColumns(output_columns)
        .drop(temp_col)
    )


def _make_decoder(tokens: Sequence[bytes | None]) -> Callable[[pa.Array], pa.Array]:
    tokens_by_id = pa.array([*tokens, None], pa.binary())
    unknown_id = len(tokens)

    def decode_slice(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        offsets = value_offsets(id_lists)
        token_bytes = tokens_by_id.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets - offsets[0], token_bytes), b""
        )

    return lambda id_lists: pa.concat_arrays(
        list(map(decode_slice, iter_slices(id_lists)))
    )
