"""Compute the document frequency of each text's keys, counted over distinct texts.

Similarity joins derive many keys from each text, and nearly all of them occur only once in the corpus. One row per key
would shuffle many times the size of the corpus. Instead, texts are hash-partitioned into blocks, each block requests
its keys' totals with one packed row per key bucket, and the responses are cogrouped with the block. Each key is
shuffled once per block, so a hot key cannot overload a task. Duplicates of a text do land in the same block;
:func:`deduplicate_hot_texts` limits that skew.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom.llm.batches import sizes_to_offsets, iter_slices
from keyloom.llm.corpus import digest, join_materialised, stored

# Target text size per block. There are as many buckets as blocks, so a bucket gets about as many keys as a block has.
BLOCK_BYTES = 4 << 20
# A text is hot if the total size of its copies exceeds this threshold.
FLOOD_BYTES = 64 << 20
_HALF = np.uint64(32)

# Maps a batch of texts to a flat array of their 64-bit keys and the number of keys per text.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TextBlock:
    """A block of distinct texts, where text ``i`` has the keys ``keys[bounds[i]:bounds[i + 1]]``.

    ``holders`` is each key's document frequency and is consistent across blocks. It never undercounts, and overcounts
    only for the few keys that collide on both their bucket and their lower 32 bits.
    """

    texts: pa.Array
    keys: np.ndarray
    bounds: np.ndarray
    holders: np.ndarray


def deduplicate_hot_texts(texts: DataFrame, text_sizes: DataFrame) -> DataFrame:
    """Return the ``text`` column with each hot text reduced to one row and all other rows unchanged.

    ``text_sizes`` holds the ``digest`` of each distinct text and the total ``bytes`` of its copies. Only hot texts are
    shuffled, after map-side deduplication.
    """
    hot_digests = text_sizes.where(F.col("bytes") > FLOOD_BYTES).select("digest")
    if hot_digests.isEmpty():
        return texts.select("text")
    keyed = texts.select("text", digest(F.col("text")).alias("digest"))
    hot_digests = stored(hot_digests)
    hot_texts = stored(
        join_materialised(keyed, hot_digests, "digest", "left_semi")
        .select("text")
        .distinct()
    )
    return (
        join_materialised(keyed, hot_digests, "digest", "left_anti")
        .select("text")
        .union(hot_texts)
    )


def map_with_key_counts(
    texts: DataFrame,
    total_bytes: int,
    extract_keys: KeyExtractor,
    build_columns: Callable[[TextBlock], list],
    schema: str,
) -> DataFrame:
    """Apply ``build_columns`` to each block of distinct ``text`` values and return the resulting rows."""
    n_blocks = max(
        total_bytes // BLOCK_BYTES + 1,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def deduplicate_batches(batches):
        for batch in batches:
            yield pa.record_batch({"text": pc.unique(batch["text"])})

    def extract_block_keys(
        block: pa.Table,
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        distinct_texts = pc.unique(block["text"])
        keys, sizes = map(
            np.concatenate, zip(*map(extract_keys, iter_slices(distinct_texts)))
        )
        bucketed_keys = (
            (keys >> _HALF) * np.uint64(n_blocks) >> _HALF << _HALF
        ) | keys.astype(np.uint32)
        return distinct_texts, keys, sizes_to_offsets(sizes), bucketed_keys

    def build_requests(block):
        bucketed_keys, key_counts = np.unique(
            extract_block_keys(block)[3], return_counts=True
        )
        buckets, sizes = np.unique(
            (bucketed_keys >> _HALF).astype(np.int64), return_counts=True
        )
        packed = {
            "keys": _pack_uint32(bucketed_keys, sizes),
            "holders": _pack_uint32(key_counts, sizes),
        }
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(buckets)),
                "bucket": buckets,
                **packed,
            }
        )

    def build_output(block, responses):
        distinct_texts, keys, offsets, bucketed_keys = extract_block_keys(block)
        key_counts = _unpack_uint32(responses.sort_by("bucket")["holders"])[
            np.unique(bucketed_keys, return_inverse=True)[1]
        ]
        return pa.table(
            build_columns(TextBlock(distinct_texts, keys, offsets, key_counts)),
            schema=arrow_schema,
        )

    deduplicated = texts.select("text").mapInArrow(deduplicate_batches, "text string")
    blocks = deduplicated.withColumn(
        "block", F.pmod(F.xxhash64("text"), F.lit(n_blocks))
    ).groupBy("block")
    requests = blocks.applyInArrow(
        build_requests, "block bigint, bucket bigint, keys binary, holders binary"
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _sum_key_counts, "block bigint, bucket bigint, holders binary"
    )
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(build_output, schema)


def _sum_key_counts(questions):
    key_idx = np.unique(_unpack_uint32(questions["keys"]), return_inverse=True)[1]
    totals = np.minimum(
        np.bincount(key_idx, _unpack_uint32(questions["holders"])),
        np.iinfo(np.uint32).max,
    )
    sizes = pc.binary_length(questions["keys"]).to_numpy() // 4
    return questions.select(["block", "bucket"]).append_column(
        "holders", _pack_uint32(totals[key_idx], sizes)
    )


def _pack_uint32(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split ``values`` into runs of the given ``sizes`` and pack each as one binary value of 32-bit integers."""
    buffers = [
        None,
        pa.py_buffer((4 * sizes_to_offsets(sizes)).astype(np.int32)),
        pa.py_buffer(values.astype(np.uint32)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _unpack_uint32(packed: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.uint32)
