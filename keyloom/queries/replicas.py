"""Queries for split planning, deduplicated reads, and replica and ownership audits of replicated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.jobs import replicas, topology
from keyloom.operators.splitters import get_segment_assignments, plan_splits
from keyloom.queries.dataset import Dataset
from keyloom.workspace import materialize


def _plan_replica_splits(data: Dataset, splitter: str) -> DataFrame:
    return topology.plan_reads(
        data.read("caches"),
        data.read("segment_owners"),
        splitter,
        errors=data.new_table("errors"),
    )


def _category_counts_sql(assignments_sql: str) -> str:
    return f"""
        SELECT cache_id, page.category AS category, count(*) AS page_count
        FROM replica_entries JOIN ({assignments_sql}) USING (cache_id, segment, server)
        WHERE page.category IS NOT NULL GROUP BY ALL
    """


_OWNED = "FROM (SELECT DISTINCT * FROM segment_owners) WHERE segment IS NOT NULL"
_FIRST_OWNERS = f"SELECT cache_id, segment, min(server) AS server {_OWNED} GROUP BY ALL"
_LIVE_OWNERS = f"""
    SELECT cache_id, segment, server FROM ({_OWNED}) LEFT JOIN caches USING (cache_id)
    WHERE list_contains(stopped_servers, server) IS NOT TRUE
"""

ASSIGN_SEGMENT_OWNERS_SQL = f"""
    WITH RECURSIVE turns(cache_id, segment, server, free) AS (
        SELECT cache_id, NULL::INT, NULL::VARCHAR, list(struct_pack(server, segment) ORDER BY server, segment)
        {_OWNED} GROUP BY cache_id
        UNION ALL
        SELECT cache_id, pick.segment, pick.server, list_filter(free, lambda owned: owned.segment <> pick.segment)
        FROM (SELECT cache_id, free,
                     coalesce(list_filter(free, lambda owned: owned.server > turns.server)[1], free[1]) AS pick
              FROM turns WHERE len(free) > 0)
    )
    SELECT cache_id, segment, server FROM turns WHERE segment IS NOT NULL
"""


def assign_segment_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each owned segment to one of its owners, round-robin across the servers of each cache."""
    return get_segment_assignments(
        _plan_replica_splits(Dataset(spark, folder), "take_turns")
    )


LIST_SPLITS_SQL = f"""
    SELECT cache_id, server, list(segment ORDER BY segment) AS segments, count(*)::INT AS n_segments
    FROM ({ASSIGN_SEGMENT_OWNERS_SQL}) GROUP BY ALL
"""


def list_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cache's read plan, with one split per server that has assigned segments."""
    splits = _plan_replica_splits(Dataset(spark, folder), "take_turns")
    return splits.selectExpr(
        "cache_id", "server", "segments", "size(segments) AS n_segments"
    )


HALVED_SPLITS_SQL = f"""
    SELECT cache_id, server, unnest([1, 2]) AS half,
           unnest([given[:len(given) // 2], given[len(given) // 2 + 1:]]) AS segments
    FROM (SELECT cache_id, server, coalesce(list(segment ORDER BY segment) FILTER (segment IS NOT NULL), []) AS given
          FROM (SELECT DISTINCT cache_id, server FROM segment_owners)
          LEFT JOIN ({_FIRST_OWNERS}) USING (cache_id, server) GROUP BY ALL)
"""


def halved_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cache's read plan, with two splits per server to increase parallelism."""
    return _plan_replica_splits(Dataset(spark, folder), "halves").withColumnRenamed(
        "split_no", "half"
    )


SIZE_BALANCED_SPLITS_SQL = f"""
    WITH RECURSIVE
    sized AS MATERIALIZED (
        SELECT cache_id, segment, owners, coalesce(keys, 0) AS entries,
               row_number() OVER (PARTITION BY cache_id ORDER BY coalesce(keys, 0) DESC, segment) AS step
        FROM (SELECT cache_id, segment, list(server) AS owners {_OWNED} GROUP BY ALL)
        LEFT JOIN (SELECT cache_id, segment, count(DISTINCT entry_key) AS keys FROM replica_entries GROUP BY ALL)
             USING (cache_id, segment)
    ),
    given(cache_id, step, segment, server, entries, loads) AS (
        SELECT DISTINCT cache_id, 0::BIGINT, NULL::INT, NULL::VARCHAR, 0::BIGINT, map()::MAP(VARCHAR, BIGINT) FROM sized
        UNION ALL
        SELECT cache_id, step, segment, pick.server, entries,
               map_concat(loads, map([pick.server], [pick.so_far + entries]))
        FROM (SELECT sized.*, loads,
                     list_min(list_transform(
                         owners, lambda server: struct_pack(so_far := coalesce(loads[server], 0), server := server)
                     )) AS pick
              FROM (SELECT cache_id, step, loads FROM given) AS earlier
              JOIN sized ON sized.cache_id = earlier.cache_id AND sized.step = earlier.step + 1)
    )
    SELECT cache_id, segment, server, entries FROM given WHERE step > 0
"""


def size_balanced_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Return segment assignments and sizes, balancing owners by entry count rather than segment count."""
    data = Dataset(spark, folder)
    sizes = materialize(replicas.segment_sizes(data.read("replica_entries")))
    assignments = get_segment_assignments(
        plan_splits(data.read("segment_owners"), "balance_sizes", sizes)
    )
    return assignments.join(sizes, topology.SEGMENT_KEY, "left").fillna({"entries": 0})


COMPARE_SPLITTERS_SQL = f"""
    SELECT cache_id, splitter, count(*) AS servers_used, max(entries)::BIGINT AS heaviest_load
    FROM (SELECT cache_id, splitter, server, count(entry_key) AS entries
          FROM (SELECT *, 'take_turns' AS splitter FROM ({ASSIGN_SEGMENT_OWNERS_SQL})
                UNION ALL SELECT *, 'halves' FROM ({_FIRST_OWNERS})
                UNION ALL SELECT * EXCLUDE (entries), 'balance_sizes' FROM ({SIZE_BALANCED_SPLITS_SQL}))
          LEFT JOIN (SELECT DISTINCT cache_id, segment, entry_key FROM replica_entries) USING (cache_id, segment)
          GROUP BY ALL)
    GROUP BY ALL
"""


def compare_splitters(spark: SparkSession, folder: str) -> DataFrame:
    """Compare how evenly the built-in splitters distribute load across the servers of each cache."""
    data = Dataset(spark, folder)
    splitters = ["take_turns", "halves", "balance_sizes"]
    return replicas.compare_splitters(
        data.read("replica_entries"), data.read("segment_owners"), splitters
    )


READ_REPLICAS_ONCE_SQL = f"""
    SELECT cache_id, segment, entry_key, server, entry_version, page.*
    FROM replica_entries JOIN ({ASSIGN_SEGMENT_OWNERS_SQL}) USING (cache_id, segment, server)
"""


def read_replicas_once(spark: SparkSession, folder: str) -> DataFrame:
    """Scan all caches, reading each segment only from its assigned server."""
    data = Dataset(spark, folder)
    entries = data.read("replica_entries")
    scan_df = replicas.read_assigned_replicas(
        entries, replicas.assign_segments(entries, data.read("segment_owners"))
    )
    return scan_df.select(
        "cache_id", "segment", "entry_key", "server", "entry_version", "page.*"
    )


COUNT_WITH_CUSTOM_SPLITTER_SQL = _category_counts_sql(_FIRST_OWNERS)


def count_with_custom_splitter(
    spark: SparkSession, folder: str, splitter: str = "halves"
) -> DataFrame:
    """Count pages per cache and category using the named splitter and return the stored counts."""
    data = Dataset(spark, folder)
    entries = data.read("replica_entries")
    counts = data.new_table("counts", "replica_entries")
    replicas.count_categories(
        entries,
        replicas.assign_segments(entries, data.read("segment_owners"), splitter),
        counts,
    )
    return counts.scan().selectExpr("key.*", "value AS page_count")


COUNT_WITH_SERVER_FAILOVER_SQL = _category_counts_sql(f"""
    SELECT cache_id, segment, first(live.server ORDER BY live.server <> taker.server, live.server) AS server
    FROM ({_LIVE_OWNERS}) AS live JOIN ({ASSIGN_SEGMENT_OWNERS_SQL}) AS taker USING (cache_id, segment) GROUP BY ALL
""")


def count_with_server_failover(spark: SparkSession, folder: str) -> DataFrame:
    """Count pages per cache and category and return the stored counts.

    Reads fail over to a live owner when the assigned server stops after planning.
    """
    data = Dataset(spark, folder)
    entries = data.read("replica_entries")
    counts = data.new_table("counts", "replica_entries")
    errors = data.new_table("errors")
    replicas.count_with_failover(
        entries, data.read("caches"), data.read("segment_owners"), counts, errors=errors
    )
    return counts.scan().selectExpr("key.*", "value AS page_count")


CACHE_SIZES_SQL = """
    SELECT cache_id, count(DISTINCT entry_key) AS entries, count(entry_key) = 0 AS is_empty
    FROM caches LEFT JOIN (FROM replica_entries JOIN segment_owners USING (cache_id, segment, server)) USING (cache_id)
    GROUP BY cache_id
"""


def cache_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of keys in each cache, deduplicated across its owners' replicas."""
    data = Dataset(spark, folder)
    return replicas.compute_cache_sizes(
        data.read("replica_entries"), data.read("caches"), data.read("segment_owners")
    )


REPLICA_AUDIT_SQL = f"""
    SELECT cache_id, segment, entry_key, newest AS newest_version,
           coalesce(any_value(owners), 0) - count(proper) AS missing_copies,
           count(proper) FILTER (entry_version < newest) AS stale_copies,
           count(*) - count(proper) AS stray_copies,
           count(DISTINCT page) FILTER (proper AND entry_version = newest) > 1 AS conflicting
    FROM (SELECT *, max(entry_version) FILTER (proper) OVER (PARTITION BY cache_id, segment, entry_key) AS newest
          FROM replica_entries
          LEFT JOIN (SELECT *, true AS proper {_OWNED}) USING (cache_id, segment, server))
    LEFT JOIN (SELECT cache_id, segment, count(*) AS owners {_OWNED} GROUP BY ALL) USING (cache_id, segment)
    GROUP BY cache_id, segment, entry_key, newest
    HAVING conflicting OR missing_copies + stale_copies + stray_copies > 0
"""


def replica_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return entries whose replicas are missing, stale, conflicting or stored on a non-owner server."""
    data = Dataset(spark, folder)
    return replicas.audit_replicas(
        data.read("replica_entries"), data.read("segment_owners")
    )


REPLICA_REPAIR_PLAN_SQL = f"""
    SELECT cache_id, segment, server, count(*) - count(entry_version) AS missing,
           count(*) FILTER (entry_version < newest) AS stale
    FROM (SELECT cache_id, segment, entry_key, max(entry_version) AS newest
          FROM replica_entries JOIN segment_owners USING (cache_id, segment, server) GROUP BY ALL)
    JOIN ({_OWNED}) USING (cache_id, segment)
    LEFT JOIN replica_entries USING (cache_id, segment, server, entry_key)
    GROUP BY cache_id, segment, server HAVING missing + stale > 0
"""


def replica_repair_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing and stale entries that need repair, per segment and owner."""
    data = Dataset(spark, folder)
    return replicas.build_repair_plan(
        data.read("replica_entries"), data.read("segment_owners")
    )


MERGE_REPLICA_COPIES_SQL = """
    SELECT cache_id, entry_key, server, entry_version, page.* FROM replica_entries
    QUALIFY row_number() OVER (PARTITION BY cache_id, entry_key ORDER BY entry_version DESC, server) = 1
"""


def merge_replica_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the caches from the latest version of each entry on any server and return the merged table."""
    data = Dataset(spark, folder)
    entries = data.read("replica_entries")
    merged = data.new_table("merged", "replica_entries")
    replicas.merge_replicas(entries, merged)
    return merged.scan().select(
        "key.*", "value.server", "value.entry_version", "value.page.*"
    )


TOPOLOGY_COVERAGE_SQL = f"""
    SELECT cache_id,
           (SELECT count(DISTINCT server) FROM segment_owners WHERE cache_id = caches.cache_id) AS n_servers,
           coalesce(list(segment ORDER BY segment) FILTER (segment IS NOT NULL AND owners IS NULL), [])
               AS unowned_segments,
           coalesce(list(segment ORDER BY segment) FILTER (owners > 0 AND live IS NULL), []) AS offline_segments,
           count(*) FILTER (owners = 1) AS n_single_owner
    FROM caches
    LEFT JOIN (SELECT cache_id, unnest(range(num_segments))::INT AS segment FROM caches) USING (cache_id)
    LEFT JOIN (SELECT cache_id, segment, count(*) AS owners {_OWNED} GROUP BY ALL) USING (cache_id, segment)
    LEFT JOIN (SELECT cache_id, segment, count(*) AS live FROM ({_LIVE_OWNERS}) GROUP BY ALL) USING (cache_id, segment)
    GROUP BY caches.cache_id
"""


def topology_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cache's unowned segments (which jobs skip), offline segments and single-owner segment count."""
    data = Dataset(spark, folder)
    return topology.compute_segment_coverage(
        data.read("caches"), data.read("segment_owners")
    )


SERVER_LOSS_IMPACT_SQL = f"""
    SELECT server, count(segment) AS sole_segments, count(DISTINCT cache_id) AS caches_hit,
           coalesce(sum(entries), 0)::BIGINT AS entries_at_risk
    FROM (SELECT DISTINCT server FROM segment_owners)
    LEFT JOIN (FROM ({_LIVE_OWNERS}) QUALIFY count(*) OVER (PARTITION BY cache_id, segment) = 1) USING (server)
    LEFT JOIN (SELECT cache_id, segment, server, count(*) AS entries FROM replica_entries GROUP BY ALL)
         USING (cache_id, segment, server)
    GROUP BY server
"""


def server_loss_impact(spark: SparkSession, folder: str) -> DataFrame:
    """For each server, report how much additional data would become unavailable if it stopped."""
    data = Dataset(spark, folder)
    return replicas.loss_impact(
        data.read("replica_entries"), data.read("caches"), data.read("segment_owners")
    )


REPLICA_SERVER_GROUPS_SQL = """
    WITH RECURSIVE
    links AS MATERIALIZED (
        SELECT DISTINCT one.server AS near, other.server AS far
        FROM segment_owners AS one JOIN segment_owners AS other USING (cache_id, segment)
    ),
    reachable(server, reached) AS (
        SELECT server, server FROM segment_owners
        UNION
        SELECT server, far FROM reachable JOIN links ON near = reached
    )
    SELECT server, min(reached) AS group_server, count(*) AS group_size FROM reachable GROUP BY server
"""


def replica_server_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group servers into connected components, where two servers are linked if they own the same segment."""
    return topology.find_server_components(
        Dataset(spark, folder).read("segment_owners")
    )
