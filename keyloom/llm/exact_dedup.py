"""Exact deduplication using Karp-Miller-Rosenberg deterministic block naming. DataFrame operations only.

Each text is split into fixed-size blocks, which are sorted to give each distinct block an integer id (the ``name``
column). Adjacent ids are then paired and the pairs assigned ids in the same way, level by level, until each text is
reduced to a single id. Ids come from comparing the actual bytes, so two texts share an id if and only if they are
equal. Hashes are used only for partitioning, so collisions cannot cause false matches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.llm.corpus import (
    ROW_KEY,
    join_materialised,
    select_keyed_texts,
    stored,
    join_row_results,
)
from keyloom.operators.skew import lookup_join

BLOCK_BYTES = 2048
# Symbols are sorted in this many independent buckets: about 100 MB each for 100 TB of text.
SORT_BUCKETS = 1 << 20
# Symbols with more occurrences than this are hot keys, handled separately to avoid skewing a single partition.
HOT_OCCURRENCES = 1000


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to ``docs``, keeping the largest ``doc_id`` per duplicate group.

    Texts of any length are compared byte for byte, and null text is treated as empty. Non-null ids take precedence over
    null ids; a group with only null ids has a null ``keep_id`` and is kept. Rows with the same id and text each count
    towards ``group_size`` and get the same result. Existing columns with the three output names are overwritten; all
    others are preserved. Empty input produces an empty result.
    """
    text_ids = assign_text_ids(docs, block_bytes)
    groups = text_ids.groupBy("level", "name").agg(
        F.max("doc_id").alias("keep_id"), F.sum("copies").alias("size")
    )
    row_results = lookup_join(text_ids, stored(groups), ["level", "name"]).select(
        *ROW_KEY, "keep_id", "size"
    )
    return join_row_results(
        docs,
        row_results,
        lambda group: {
            "keep_id": group["keep_id"],
            "group_size": group["size"],
            "kept": F.col("doc_id").eqNullSafe(group["keep_id"]),
        },
    )


def assign_text_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return each row key's number of ``copies`` and a composite id (``level``, ``name``) unique to its text."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    levels = [stored(_named(_split_into_blocks(select_keyed_texts(docs), block_bytes)))]
    max_width = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        levels.append(
            stored(_named(stored(_pair_adjacent_ids(levels[-1].filter("width > 1")))))
        )

    final_ids = [
        ids.filter("width = 1").withColumn("level", F.lit(level))
        for level, ids in enumerate(levels)
    ]
    return (
        reduce(DataFrame.union, final_ids)
        .groupBy(*ROW_KEY, "level", "name")
        .agg(F.sum("copies").alias("copies"))
    )


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text into ``width`` blocks (``symbol``) indexed by ``place``. Empty text yields one empty block."""
    n_blocks = F.greatest(F.ceil(F.octet_length("text") / block_bytes), F.lit(1)).cast(
        "int"
    )
    binary_texts = texts.select(
        *ROW_KEY, F.col("text").cast("binary").alias("bytes"), n_blocks.alias("width")
    )
    exploded = binary_texts.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.col("width") - 1))
    )
    block = F.substring("bytes", F.col("place") * block_bytes + 1, block_bytes)
    return exploded.select(
        *ROW_KEY,
        F.lit(1).cast("bigint").alias("copies"),
        "width",
        "place",
        block.alias("symbol"),
    )


def _pair_adjacent_ids(ids: DataFrame) -> DataFrame:
    """Pair adjacent ids to form the next level's symbols. If the width is odd, the last id is paired with null."""
    is_left = F.col("place") % 2 == 0
    next_level_cols = [
        F.shiftright(F.col("width") + 1, 1).alias("width"),
        F.shiftright("place", 1).alias("place"),
    ]
    left = F.max(F.when(is_left, F.col("name")))
    right = F.max(F.when(~is_left, F.col("name")))
    return ids.groupBy(*ROW_KEY, *next_level_cols).agg(
        F.sum(F.when(is_left, F.col("copies"))).alias("copies"),
        F.struct(left.alias("left"), right.alias("right")).alias("symbol"),
    )


def _named(symbols: DataFrame) -> DataFrame:
    """Replace each ``symbol`` with an integer id (``name``) derived from its sort bucket and its rank in that bucket.

    To avoid skew, hot symbols are deduplicated, ranked separately with negative ids, and joined back.
    """
    symbols = symbols.withColumn("hash", F.xxhash64("symbol"))
    hot_hashes = stored(
        symbols.groupBy("hash")
        .count()
        .filter(F.col("count") > HOT_OCCURRENCES)
        .select("hash")
    )

    def assign_ids(df: DataFrame, sign: int) -> DataFrame:
        bucketed = df.withColumn("bucket", F.pmod("hash", F.lit(SORT_BUCKETS))).drop(
            "hash"
        )
        rank = (
            F.dense_rank()
            .over(Window.partitionBy("bucket").orderBy("symbol"))
            .cast("bigint")
        )
        return bucketed.withColumn(
            "name", sign * (rank * SORT_BUCKETS + F.col("bucket"))
        ).drop("bucket")

    if hot_hashes.isEmpty():
        return assign_ids(symbols, 1).drop("symbol")
    hot_symbols = join_materialised(symbols, hot_hashes, "hash", "left_semi")
    hot_id_lookup = stored(
        assign_ids(hot_symbols.select("hash", "symbol").distinct(), -1)
    )
    hot_with_ids = join_materialised(hot_symbols.drop("hash"), hot_id_lookup, "symbol")
    return (
        assign_ids(join_materialised(symbols, hot_hashes, "hash", "left_anti"), 1)
        .unionByName(hot_with_ids)
        .drop("symbol")
    )
