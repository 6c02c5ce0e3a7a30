"""Near-duplicate detection by exact Jaccard join on word shingles (grouped prefix join; Bouros, Ge and Mamoulis).

Shingles are sorted by ascending document frequency across the corpus. Two sets can only be similar if their prefixes,
the first few shingles in that order, overlap. Sets with the same size and prefix form a group. The prefix, length and
position filters run on pairs of groups, and only the pairs that pass are expanded to their members and verified.

Connected components only need enough edges to connect them. Each set is therefore first compared with the most central
set that shares a prefix shingle with it, which collapses many near duplicates into one star cluster at linear cost.
The full join then runs only between different stars, without losing any edge that could change a component. Use
:func:`similarity_join` to get every similar pair.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.batches import WordSpans, sizes_to_offsets, mix64, owners, reduce_runs
from keyloom.llm.corpus import (
    ROW_KEY,
    digest,
    select_keyed_texts,
    stored,
    unique_column_name,
    join_row_results,
)
from keyloom.llm.key_census import TextBlock, map_with_key_counts, deduplicate_hot_texts
from keyloom.operators.components import connected_components
from keyloom.operators.skew import lookup_join

# Approximate number of rows per tile (salt bucket) when joining the postings of one shingle.
TILE_ROWS = 256
# If more than CROWD sets fail to match one centre, they are retried with a new centre. Retries continue only while
# each round leaves at most the fraction LEAST_SHRINKING of those sets.
CROWD, LEAST_SHRINKING = 256, 0.9
_WORD_WEIGHT = np.uint64(0xD1342543DE82EF95)


@dataclass(frozen=True)
class SimilarityConfig:
    """Sets of ``shingle_words``-word shingles match when their Jaccard similarity is at least ``percent`` percent."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent between 1 and 100"
            )

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            overlap.cast("bigint") * (100 + self.percent)
            >= (size + other_size) * self.percent
        )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.percent // 100)


@dataclass(frozen=True)
class SimilarityJoinResult:
    """Similar pairs of distinct texts, and the rows containing each text. Exact duplicates are not expanded to pairs."""

    # One row per pair, with ``text_id`` less than ``other_text_id``, the smallest ``doc_id`` and ``other_doc_id``
    # containing those texts, and their ``similarity``.
    links: DataFrame
    # Every input row with its ``text_id`` and ``n_links``, the number of other rows it matches, duplicates included.
    members: DataFrame


def mark_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the row's connected component, to ``docs``.

    Texts are split on ASCII whitespace, with A-Z lower-cased, and shingles are compared by 64-bit hash. A text with
    too few words has one shingle; a null, empty or blank text has none and matches nothing, not even its duplicates.
    Texts are never truncated. Rows with null ids match like any others but never supply the component id, so it is
    null for a component with only null ids. Duplicate rows get the same result. Other columns pass through unless
    they share a name with one of the two new columns. Empty input gives an empty result.
    """
    return join_row_results(
        docs,
        _assign_row_components(docs, similarity),
        lambda result: {
            "n_shingles": result["size"],
            "component_id": result["first"]["doc_id"],
        },
    )


def one_of_each_class(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to one unchanged row with the smallest id per :func:`mark_near_duplicates` component."""
    copies_col = unique_column_name(docs, "copies")
    canonical = _assign_row_components(docs, similarity).filter(
        "doc_id <=> first.doc_id AND variant = first.variant"
    )
    canonical = stored(canonical.select(*ROW_KEY, "copies"))
    joined = join_row_results(
        docs, canonical, lambda result: {copies_col: result["copies"]}
    )
    if canonical.filter("copies > 1").isEmpty():
        return joined.filter(F.col(copies_col) == 1).drop(copies_col)
    return (
        joined.filter(F.col(copies_col) == 1)
        .union(joined.filter(F.col(copies_col) > 1).dropDuplicates(["doc_id", "text"]))
        .drop(copies_col)
    )


def similarity_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarityJoinResult:
    """Return all similar pairs in ``docs``. Output is quadratic in cluster size, so prefer components where possible.

    Texts are compared as in :func:`mark_near_duplicates`, without truncation, and a text with no words has no matches.
    Each repeated row counts as a duplicate. A text that only occurs with null ids has a null id in ``links``. Other
    columns pass through to ``members`` unless they share a name with one of the two new columns. Empty input gives
    empty results.
    """
    rows, sets = _build_rows_and_sets(docs, similarity)
    texts = stored(
        rows.groupBy("node").agg(
            F.min("doc_id").alias("doc_id"), F.sum("copies").alias("copies")
        )
    )
    pairs = stored(_find_similar_pairs(sets.filter("shared IS NOT NULL"), similarity))
    other_texts = texts.toDF("other", "other_doc_id", "other_copies")
    links = stored(
        lookup_join(
            lookup_join(pairs, texts, ["node"]),
            other_texts,
            ["other"],
            skewed_like=pairs,
        )
    )

    duplicate_counts = texts.join(
        sets.filter("size > 0"), "node", "left_semi"
    ).selectExpr("node", "copies - 1 AS links")
    link_counts = duplicate_counts.union(links.select("node", "other_copies")).union(
        links.select("other", "copies")
    )
    row_counts = lookup_join(
        rows,
        stored(link_counts.groupBy("node").agg(F.sum("links").alias("links"))),
        ["node"],
        "left",
    )
    members = join_row_results(
        docs,
        row_counts,
        lambda result: {
            "text_id": F.hex(result["node"]),
            "n_links": F.zeroifnull(result["links"]),
        },
    )
    id_exprs = [
        "hex(node) AS text_id",
        "hex(other) AS other_text_id",
        "doc_id",
        "other_doc_id",
    ]
    return SimilarityJoinResult(links.selectExpr(*id_exprs, "similarity"), members)


def _build_rows_and_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the ``copies`` and ``node`` (text digest) of each row key, and the ordered shingle set of each node."""
    texts = select_keyed_texts(docs)
    rows = texts.groupBy(
        *ROW_KEY,
        digest(F.col("text")).alias("node"),
        F.octet_length("text").alias("bytes"),
    )
    rows = stored(rows.agg(F.count("*").alias("copies")))
    text_sizes = rows.groupBy(F.col("node").alias("digest")).agg(
        F.sum(F.col("bytes") * F.col("copies")).alias("bytes")
    )
    total_bytes = rows.agg(F.sum("bytes")).first()[0] or 0
    return rows, stored(
        _build_ordered_sets(
            deduplicate_hot_texts(texts, text_sizes), total_bytes, similarity
        )
    )


def _assign_row_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row key with its ``copies``, its set ``size`` and the key of the ``first`` row in its component."""
    rows, sets = _build_rows_and_sets(docs, similarity)
    components = _find_components(sets.filter("shared IS NOT NULL"), similarity)

    nodes = sets.select("node", "size").join(components, "node", "left")
    # Spark can split a skewed join only if neither side is already partitioned, so materialise the lookups first.
    nodes = stored(
        nodes.select("node", "size", F.coalesce("component", "node").alias("component"))
    )
    assigned = stored(lookup_join(rows.drop("bytes"), nodes, ["node"]).drop("node"))
    sort_key = F.struct(F.col("doc_id").isNull().alias("has_no_id"), *ROW_KEY)
    first_rows = stored(
        assigned.groupBy("component").agg(F.min(sort_key).alias("first"))
    )
    joined = lookup_join(assigned, first_rows, ["component"])
    return joined.withColumn(
        "first", F.when(F.col("size") > 0, F.col("first")).otherwise(sort_key)
    ).drop("component")


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as one flat array, and the number of hashes per text."""
    words = WordSpans.between_spaces(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that a short text still fills one shingle and no shingle spans two texts.
    padded = np.zeros(len(words.starts) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.starts)) + width * owners(words.bounds)] = words.hashes()
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * _WORD_WEIGHT + padded[shift : shift + len(rolling_hashes)]
        )

    offsets = sizes_to_offsets(np.maximum(word_counts - width + 1, word_counts > 0))
    text_idx = owners(offsets)
    shingles = mix64(
        rolling_hashes[
            np.arange(offsets[-1])
            + (words.bounds - offsets)[text_idx]
            + width * text_idx
        ]
    )
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_idx[1:] != text_idx[:-1])
    return shingles[is_first], reduce_runs(np.add, is_first, offsets, np.int64)


def _build_ordered_sets(
    texts: DataFrame, total_bytes: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return each distinct text's set ``size`` and, if enough occur in other texts, its ``shared`` shingles in order.

    Shingles unique to one text sort first and cannot match anything, so they are also omitted from ``prefix``.
    ``centrality`` is high when even a text's rarest shingles are common.
    """

    def build_columns(block: TextBlock) -> list:
        sizes = np.diff(block.bounds)
        n_shared = reduce_runs(np.add, block.holders > 1, block.bounds, np.int64)
        min_overlap = similarity.least_overlap(sizes)
        shared = [None] * len(sizes)
        prefixes = [None] * len(sizes)
        centrality = np.zeros(len(sizes))
        for i in np.flatnonzero((n_shared >= min_overlap) & (sizes > 0)):
            span = slice(block.bounds[i], block.bounds[i + 1])
            order = np.lexsort((block.keys[span], block.holders[span]))
            shared[i] = block.keys[span][order[-n_shared[i] :]].view(np.int64)
            prefixes[i] = shared[i][: n_shared[i] - min_overlap[i] + 1]
            centrality[i] = np.log(
                block.holders[span][order[: sizes[i] - min_overlap[i] + 1]]
            ).mean()
        nodes = [sha256(text.as_buffer()).digest()[:16] for text in block.texts]
        return [nodes, sizes, n_shared, centrality, prefixes, shared]

    schema = "node binary, size bigint, n_shared bigint, centrality double, prefix array<bigint>, shared array<bigint>"
    width = similarity.shingle_words
    return map_with_key_counts(
        texts,
        total_bytes,
        lambda batch: compute_shingle_sets(batch, width),
        build_columns,
        schema,
    )


def _with_prefix_group(sets: DataFrame) -> DataFrame:
    return sets.withColumn(
        "group", digest(F.concat_ws(",", "size", F.col("prefix").cast("array<string>")))
    )


def _expand_cell_pairs(cell_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each cell pair into every combination of a ``node`` in ``cell`` and an ``other`` in ``other_cell``."""
    cells = members.select("node", F.struct("group", "star").alias("cell"))
    return cell_pairs.join(cells, "cell").join(
        cells.toDF("other", "other_cell"), "other_cell"
    )


def _find_similar_pairs(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return every matching pair, with ``node`` less than ``other``, and its ``similarity``.

    Groups are salted into tiles, which take the place of stars, so that no single task has to expand a large group.
    """
    grouped = _with_prefix_group(sets).drop("shared", "centrality")
    tile_counts = stored(
        grouped.groupBy("group").agg(F.ceil(F.count("*") / TILE_ROWS).alias("tiles"))
    )
    tile = F.struct("group", F.pmod(F.xxhash64("node"), "tiles").alias("tile"))
    members = stored(
        lookup_join(grouped, tile_counts, ["group"]).withColumn("star", tile)
    )

    cross_tile_pairs = _expand_cell_pairs(
        _find_candidate_cell_pairs(members, similarity), members
    )
    cross_tile_pairs = cross_tile_pairs.select(
        F.least("node", "other"), F.greatest("node", "other")
    )
    tile_nodes = members.select("star", "node")
    same_tile_pairs = (
        tile_nodes.join(tile_nodes.toDF("star", "other"), "star")
        .filter("node < other")
        .drop("star")
    )
    overlap = F.col("overlap")
    size = F.col("size")
    other_size = F.col("other_size")
    links = _with_overlap(same_tile_pairs.union(cross_tile_pairs), sets).filter(
        similarity.reached(overlap, size, other_size)
    )
    return links.select(
        "node", "other", (overlap / (size + other_size - overlap)).alias("similarity")
    )


def _find_components(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``node`` and ``component`` for ``sets``, the shingle sets that may have a match."""
    members = stored(_assign_star_clusters(_with_prefix_group(sets), similarity))
    pairs = _expand_cell_pairs(_find_candidate_cell_pairs(members, similarity), members)
    links = (
        _compared(pairs, sets, similarity)
        .filter("is_linked")
        .select("cell.star", "other_cell.star")
    )
    # The centre of one star may itself be a member of another.
    centres = members.select(F.col("star").alias("node")).distinct()
    centre_links = (
        members.filter("node != star").join(centres, "node").select("node", "star")
    )
    components = connected_components(
        stored(links.union(centre_links).toDF("node", "other").distinct())
    )
    resolved = lookup_join(
        members.select("node", "star"),
        components.toDF("star", "component"),
        ["star"],
        "left",
    )
    return resolved.select("node", F.coalesce("component", "star").alias("component"))


def _assign_star_clusters(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add ``star`` to ``sets``: the centre each set was verified to match, or its own node if there is none.

    Many sets that fail to match the same centre may form a separate cluster, so a new centre is chosen among them.
    This repeats while their number shrinks fast enough; the full join handles the remainder.
    """
    star_edges = []
    pending = sets
    retry_count = math.inf
    while True:
        comparisons = stored(
            _compared(_with_candidate_centre(pending), sets, similarity)
        )
        star_edges.append(comparisons.filter("is_linked").select("node", "other"))
        retry_groups = (
            comparisons.filter("NOT is_linked")
            .groupBy("other")
            .count()
            .filter(F.col("count") > CROWD)
        )
        previous_count = retry_count
        retry_count = retry_groups.agg(F.sum("count")).first()[0]
        if not retry_count or retry_count > LEAST_SHRINKING * previous_count:
            break
        pending = sets.join(
            stored(
                comparisons.filter("NOT is_linked")
                .join(stored(retry_groups), "other")
                .select("node")
            ),
            "node",
        )
    joined = sets.drop("shared", "centrality").join(
        reduce(DataFrame.union, star_edges), "node", "left"
    )
    return joined.withColumn("star", F.coalesce("other", "node")).drop("other")


def _with_candidate_centre(sets: DataFrame) -> DataFrame:
    """Pair each ``node`` with ``other``, the most central node that shares a prefix shingle with its group."""
    most_central = F.max(F.struct("centrality", "node")).alias("leader")
    groups = sets.groupBy("group").agg(most_central, F.first("prefix").alias("prefix"))
    postings = groups.select("group", "leader", F.explode("prefix").alias("shingle"))
    shingle_centres = stored(
        postings.groupBy("shingle").agg(F.max("leader").alias("best"))
    )
    centres = lookup_join(
        postings.drop("leader"), shingle_centres, ["shingle"]
    ).groupBy("group")
    centres = stored(centres.agg(F.max("best")["node"].alias("other")))
    return (
        lookup_join(sets.select("group", "node"), centres, ["group"])
        .filter("node != other")
        .drop("group")
    )


def _find_candidate_cell_pairs(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return cell pairs from different stars that pass all filters. A cell is one group's members within one star."""
    cells = members.dropDuplicates(["group", "star"])
    cells = cells.select(
        F.struct("group", "star").alias("cell"),
        "size",
        "n_shared",
        F.posexplode("prefix"),
    )
    # Position filter: if this is the first shingle two sets share, their overlap cannot exceed either set's `rest`.
    postings = cells.selectExpr(
        "col AS shingle", "cell", "size", "n_shared - pos AS rest"
    )

    star_stats = postings.groupBy("shingle", "cell.star").agg(
        F.count("*").alias("cells"), F.min("size").alias("size")
    )
    shingle_stats = star_stats.groupBy("shingle").agg(
        F.max(F.struct("cells", "star"))["star"].alias("main_star"),
        F.min("size").alias("least_size"),
        F.ceil(F.sum("cells") / TILE_ROWS).alias("tiles"),
        F.count("*").alias("stars"),
    )
    candidates = postings.join(stored(shingle_stats.filter("stars > 1")), "shingle")
    candidates = stored(
        candidates.filter(
            similarity.reached(F.col("rest"), F.col("size"), F.col("least_size"))
        )
    )

    # Any two different stars include one that is not the main star, so the main star never needs a self-join.
    replicated = candidates.filter("cell.star != main_star").withColumn(
        "tile", F.expr("explode(sequence(0L, tiles - 1))")
    )
    salted = candidates.select(
        "shingle", F.pmod(F.xxhash64("cell"), "tiles"), "cell", "size", "rest"
    )
    salted = salted.toDF("shingle", "tile", "other_cell", "other_size", "other_rest")
    can_match = similarity.reached(
        F.least("rest", "other_rest"), F.col("size"), F.col("other_size")
    )
    pairs = (
        replicated.join(salted, ["shingle", "tile"])
        .filter("cell.star != other_cell.star")
        .filter(can_match)
    )
    ordered = pairs.select(
        F.least("cell", "other_cell"), F.greatest("cell", "other_cell")
    )
    return ordered.toDF("cell", "other_cell").distinct()


def _compared(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``is_linked`` to ``pairs``: whether the sets of ``node`` and ``other`` meet the similarity threshold."""
    is_linked = similarity.reached(F.col("overlap"), F.col("size"), F.col("other_size"))
    return _with_overlap(pairs, sets).select(
        *pairs.columns, is_linked.alias("is_linked")
    )


def _with_overlap(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the ``size``, ``other_size`` and ``overlap`` of the sets of ``node`` and ``other`` to ``pairs``."""
    shingle_sets = sets.select("node", "size", "shared")
    joined = pairs.join(shingle_sets, "node").join(
        shingle_sets.toDF("other", "other_size", "other_shared"), "other"
    )
    overlap = F.size(F.array_intersect("shared", "other_shared"))
    return joined.select(*pairs.columns, "size", "other_size", overlap.alias("overlap"))
