"""Corpus-wide line deduplication by edit distance, using a segment-partition join (Pass-Join).

If a line is split into ``max_edits + 1`` segments, any line within ``max_edits`` edits contains one of them unchanged,
at nearly the same position. Lines are indexed by (length, segment number, segment), each line probes that index with
the few substrings that the length difference allows, and the resulting candidates are verified.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.batches import sizes_to_offsets, mix64, reduce_runs, get_utf8_buffer
from keyloom.llm.corpus import (
    ROW_KEY,
    digest,
    select_keyed_texts,
    let,
    stored,
    text_or_empty,
    join_row_results,
)
from keyloom.llm.edit_distance import is_within_edit_distance
from keyloom.llm.key_census import TextBlock, map_with_key_counts, deduplicate_hot_texts
from keyloom.operators.skew import lookup_join

MAX_EDITS = 2
# Shorter lines must match exactly: headings, closing braces and "Yes." can be similar without being duplicates.
MIN_CHARS = 20
# Approximate number of rows per tile (salt bucket) when joining the index entries of one segment.
TILE_ROWS = 256
# Each line has a 64-bit parity sketch of its n-grams for each of these n. One edit flips at most 2n of its bits.
SKETCHED_GRAMS = (1, 2, 3)
_BASE = np.uint64(0xD1342543DE82EF95)


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_lines`` and ``n_removed`` to every row of ``docs``.

    Lines are split on LF. A line is removed if any earlier line, by ``doc_id`` and then position, is within
    ``max_edits`` code point edits, even if that line is itself removed. If either line is shorter than ``min_chars``,
    they must match exactly; there is no maximum length. Blank lines are kept to preserve layout. A null text stays null
    and, like an empty text, has no lines. Null ids sort first, rows sharing an id are ordered by text hash, and rows
    with the same id and text get the same result. Other columns pass through unless they share a name with one of the
    two new columns. Empty input gives an empty result.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and below min_chars")
    lines = select_keyed_texts(docs).select(
        *ROW_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    )
    lines = lines.filter(F.col("text").rlike(r"\S"))
    is_long = F.length(F.substring("text", 1, min_chars)) == min_chars
    long_line_bytes = (
        F.when(is_long, F.octet_length("text")).otherwise(0).alias("bytes")
    )
    position = F.struct(*ROW_KEY, "line_no").alias("place")
    occurrences = stored(
        lines.select(digest(F.col("text")).alias("line"), position, long_line_bytes)
    )
    aggregates = (
        F.min("place").alias("first"),
        F.count("*").alias("times"),
        F.sum("bytes").alias("bytes"),
    )
    line_stats = stored(occurrences.groupBy("line").agg(*aggregates))
    first_seen = line_stats.drop("bytes")
    line_sizes = line_stats.selectExpr("line AS digest", "bytes")

    total_bytes = line_sizes.agg(F.sum("bytes")).first()[0] or 0
    candidates = stored(
        _find_candidate_lines(
            deduplicate_hot_texts(lines.filter(is_long), line_sizes),
            total_bytes,
            max_edits,
        )
    )
    candidates = stored(
        candidates.withColumn("line", digest(F.col("text"))).join(
            first_seen.drop("times"), "line"
        )
    )
    near_duplicates = _find_near_duplicate_lines(candidates, max_edits).withColumn(
        "is_echo", F.lit(True)
    )
    duplicates = first_seen.join(near_duplicates, "line", "left").filter(
        "times > 1 OR is_echo"
    )
    to_remove = lookup_join(
        occurrences.drop("bytes"), stored(duplicates), ["line"]
    ).filter("is_echo OR NOT place <=> first")
    removals = (
        to_remove.select("place.*")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("line_no").alias("gone"))
    )
    return join_row_results(
        docs,
        stored(removals),
        lambda result: _build_line_removal_columns(result["gone"]),
    )


def compute_segment_keys(
    lines: pa.Array, max_edits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of probe keys with one row per line, and a mask of the columns that are also index keys."""
    code_points, offsets = _to_code_points(lines)
    powers = np.cumprod(np.full(len(code_points) + 1, _BASE))
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(code_points * powers[:-1])]
    )
    lengths = np.diff(offsets)
    n_segments = max_edits + 1
    keys, is_index_key = [], []
    for length_diff in range(-max_edits, max_edits + 1):
        indexed_lengths = lengths - length_diff
        for segment in range(n_segments):
            begin, end = (
                indexed_lengths * segment // n_segments,
                indexed_lengths * (segment + 1) // n_segments,
            )
            segment_tag = mix64(
                (indexed_lengths * n_segments + segment).astype(np.uint64)
            )
            # Some unchanged segment has at most `segment` edits before it and at most `edits_after` edits after it.
            edits_after = max_edits - segment
            for shift in range(
                max(-segment, length_diff - edits_after),
                min(segment, length_diff + edits_after) + 1,
            ):
                start, stop = (
                    offsets[:-1] + np.clip(boundary + shift, 0, lengths)
                    for boundary in (begin, end)
                )
                keys.append(
                    mix64(
                        (prefix_sums[stop] - prefix_sums[start])
                        * powers[len(code_points) - start]
                        * _hash_normalisation_factor(powers)
                        + segment_tag
                    )
                )
                is_index_key.append(length_diff == shift == 0)
    return np.stack(keys, axis=1), np.array(is_index_key)


def _hash_normalisation_factor(powers: np.ndarray) -> np.uint64:
    """Return the modular inverse that makes substring hashes independent of the total length of the batch."""
    return np.uint64(pow(int(powers[-1]), -1, 1 << 64))


def _to_code_points(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(
        get_utf8_buffer(lines)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return code_points, sizes_to_offsets(pc.utf8_length(lines).to_numpy())


def _compute_ngram_sketches(lines: pa.Array) -> list[np.ndarray]:
    code_points, offsets = _to_code_points(lines)
    remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
        len(code_points)
    )
    ngram_hashes = np.zeros(len(code_points), np.uint64)
    sketches = []
    for size in SKETCHED_GRAMS:
        ngram_hashes = mix64(ngram_hashes + np.roll(code_points, 1 - size))
        bits = (remaining_chars >= size).astype(np.uint64) << (
            ngram_hashes >> np.uint64(58)
        )
        sketches.append(
            reduce_runs(np.bitwise_xor, bits, offsets, np.uint64).view(np.int64)
        )
    return sketches


def _find_candidate_lines(
    lines: DataFrame, total_bytes: int, max_edits: int
) -> DataFrame:
    """Return distinct lines that share a key with another, with the shared ``probes``, ``segments`` and a ``sketch``."""
    is_index_key = compute_segment_keys(pa.array([""]), max_edits)[1]
    sketch_fields = [f"grams_{size}" for size in SKETCHED_GRAMS]

    def extract_keys(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return compute_segment_keys(batch, max_edits)[0].ravel(), np.full(
            len(batch), len(is_index_key)
        )

    def build_columns(block: TextBlock) -> list:
        is_shared = block.holders.reshape(-1, len(is_index_key)) > 1
        candidate_idx = np.flatnonzero(is_shared.any(axis=1))
        keys = block.keys.view(np.int64).reshape(is_shared.shape)[candidate_idx]
        texts = block.texts.take(candidate_idx)
        key_lists = [
            pa.ListArray.from_arrays(sizes_to_offsets(mask.sum(axis=1)), keys[mask])
            for mask in (
                is_shared[candidate_idx],
                is_shared[candidate_idx] & is_index_key,
            )
        ]
        return [
            texts,
            *key_lists,
            pa.StructArray.from_arrays(_compute_ngram_sketches(texts), sketch_fields),
        ]

    sketch_ddl = ", ".join(f"{name}: bigint" for name in sketch_fields)
    schema = f"text string, probes array<bigint>, segments array<bigint>, sketch struct<{sketch_ddl}>"
    return map_with_key_counts(lines, total_bytes, extract_keys, build_columns, schema)


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``line`` digest of each candidate within ``max_edits`` of a line with an earlier ``first`` position.

    One match is sufficient, so each line is first compared with its earliest candidate. That resolves large clusters of
    similar lines at linear cost, and only the unresolved lines are joined with all their candidates.
    """
    probes = candidates.select(
        F.explode("probes").alias("key"), "line", "first", "sketch"
    )
    entry = F.struct("first", "line", "sketch").alias("other")
    index = candidates.select(F.explode("segments").alias("key"), entry)
    tile_count = F.ceil(F.count("*") / TILE_ROWS).alias("tiles")
    key_stats = stored(
        index.groupBy("key").agg(F.min("other").alias("other"), tile_count)
    )

    is_candidate = F.col("other.first") < F.col("first")
    for size in SKETCHED_GRAMS:
        hamming_distance = F.bit_count(
            F.col(f"sketch.grams_{size}").bitwiseXOR(
                F.col(f"other.sketch.grams_{size}")
            )
        )
        is_candidate &= hamming_distance <= 2 * size * max_edits

    hits = probes.join(key_stats, "key").filter("other.first < first")
    earliest_pairs = (
        hits.filter(is_candidate)
        .groupBy("line")
        .agg(F.min("other")["line"].alias("other"))
    )
    resolved = stored(_verify_candidate_pairs(earliest_pairs, candidates, max_edits))

    unresolved = hits.drop("other").join(resolved, "line", "left_anti")
    unresolved = unresolved.withColumn(
        "tile", F.expr("explode(sequence(0L, tiles - 1))")
    )
    hot_keys = key_stats.filter("tiles > 1").select("key", "tiles")
    salted_index = index.join(hot_keys, "key", "left").selectExpr(
        "key", "other", "pmod(hash(other), nvl(tiles, 1)) AS tile"
    )
    pairs = (
        unresolved.join(salted_index, ["key", "tile"])
        .filter(is_candidate)
        .selectExpr("line", "other.line AS other")
    )
    return resolved.union(
        _verify_candidate_pairs(pairs.distinct(), candidates, max_edits).distinct()
    )


def _verify_candidate_pairs(
    pairs: DataFrame, candidates: DataFrame, max_edits: int
) -> DataFrame:
    @F.arrow_udf("boolean")
    def is_near_duplicate(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                is_within_edit_distance(a, b, max_edits)
                for a, b in zip(texts.to_pylist(), other_texts.to_pylist())
            ],
            "bool",
        )

    texts = candidates.select("line", "text")
    joined = pairs.join(texts, "line").join(texts.toDF("other", "other_text"), "other")
    # Marked as nondeterministic only to stop Spark from pushing the UDF down into the join.
    return joined.filter(
        is_near_duplicate.asNondeterministic()("text", "other_text")
    ).select("line")


def _build_line_removal_columns(gone: Column) -> dict[str, Column]:
    lines = F.split(text_or_empty(), "\n")
    retained_lines = let(
        lines,
        lambda all_lines: F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), gone),
            lambda i: all_lines[i],
        ),
    )
    return {
        "text": F.when(gone.isNull(), F.col("text")).otherwise(
            F.array_join(retained_lines, "\n")
        ),
        "n_lines": F.when(text_or_empty() == "", 0)
        .otherwise(F.size(lines))
        .cast("bigint"),
        "n_removed": F.when(gone.isNull(), 0).otherwise(F.size(gone)).cast("bigint"),
    }
