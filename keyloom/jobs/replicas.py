"""Jobs over the replicas stored on servers (``cache_id, server, segment, entry_key, entry_version, page``).

A server holds at most one replica of a key. A replica is *owned* if its server owns its segment, and *stray* otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.entries import key_value
from keyloom.jobs.topology import (
    SEGMENT_KEY,
    fail_over,
    report_errors,
    compute_segment_health,
)
from keyloom.operators.skew import SALT, lookup_join
from keyloom.operators.splitters import (
    DEFAULT_SPLITTER,
    get_segment_assignments,
    plan_splits,
)
from keyloom.sources.table import KeyedTable
from keyloom.workspace import materialize, scratch_copy

REPLICA_KEY = [*SEGMENT_KEY, "server"]
NO_LIVE_OWNER_ERROR = "segment has no surviving owner"


def segment_sizes(copies: DataFrame) -> DataFrame:
    """Return the number of distinct keys in each segment across all servers, as ``entries``."""
    return copies.groupBy(SEGMENT_KEY).agg(
        F.countDistinct("entry_key").alias("entries")
    )


def assign_segments(
    copies: DataFrame, owners: DataFrame, splitter: str = DEFAULT_SPLITTER
) -> DataFrame:
    """Assign each owned segment to a single ``server`` to read from."""
    return get_segment_assignments(plan_splits(owners, splitter, segment_sizes(copies)))


def read_assigned_replicas(copies: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the replicas on each segment's assigned server, regardless of version."""
    return lookup_join(copies, assignments, REPLICA_KEY, "left_semi")


def count_categories(
    copies: DataFrame, assignments: DataFrame, counts_table: KeyedTable
) -> None:
    """Upsert page counts keyed by (``cache_id``, ``category``), reading each segment once.

    Replicas are pre-aggregated before filtering to the assigned servers, so that the join shuffles only counts.
    """
    categorised = copies.select(*REPLICA_KEY, "page.category").filter(
        "category IS NOT NULL"
    )
    replica_counts = categorised.groupBy(*REPLICA_KEY, "category").agg(
        F.count("*").alias("pages")
    )
    assigned_counts = lookup_join(
        replica_counts, assignments, REPLICA_KEY, "left_semi", skewed_like=copies
    )
    totals = assigned_counts.groupBy("cache_id", "category").agg(
        F.sum("pages").alias("pages")
    )
    counts_table.upsert(
        totals.select(key_value(F.struct("cache_id", "category"), "pages")),
        distinct=True,
    )


def count_with_failover(
    copies: DataFrame,
    caches: DataFrame,
    owners: DataFrame,
    counts_table: KeyedTable,
    splitter: str = DEFAULT_SPLITTER,
    errors: KeyedTable | None = None,
) -> int:
    """Plan assignments as if all servers were up, fail over from stopped servers, then run :func:`count_categories`.

    Returns the number of segments with no live owner; each of them is recorded in ``errors``.
    """
    with scratch_copy(
        fail_over(assign_segments(copies, owners, splitter), caches, owners)
    ) as assignments:
        count_categories(copies, assignments, counts_table)
        unavailable = assignments.filter("server IS NULL").select(
            key_value(F.struct(*SEGMENT_KEY), F.lit(NO_LIVE_OWNER_ERROR))
        )
        return report_errors(unavailable, NO_LIVE_OWNER_ERROR, errors)


def compute_cache_sizes(
    copies: DataFrame, caches: DataFrame, owners: DataFrame
) -> DataFrame:
    """Return each cache's distinct key count over its owned replicas, as ``entries``, and an ``is_empty`` flag."""
    owned_replicas = lookup_join(
        copies.select(*REPLICA_KEY, "entry_key"), owners, REPLICA_KEY, "left_semi"
    )
    key_counts = owned_replicas.groupBy("cache_id").agg(
        F.countDistinct("entry_key").alias("entries")
    )
    return caches.join(key_counts, "cache_id", "left").selectExpr(
        "cache_id", "zeroifnull(entries) AS entries", "entries IS NULL AS is_empty"
    )


def audit_replicas(copies: DataFrame, owners: DataFrame) -> DataFrame:
    """Return entries with missing, stale, stray or conflicting replicas, for which reads can differ between servers.

    Replicas are aggregated per version and then per entry. Replicas of one version conflict if their minimum and
    maximum page differ, which avoids pairwise comparison. Both aggregations reuse the partitioning of the join with
    the segment owners; large segments are salted by entry key to spread them across tasks.
    """
    entry_cols = [*SEGMENT_KEY, "entry_key"]
    # A null server counts as one owner, but collect_set drops nulls.
    segment_owners = owners.groupBy(SEGMENT_KEY).agg(
        F.expr("collect_set(server) AS servers"),
        F.expr("size(collect_set(server)) + max(int(server IS NULL)) AS owners"),
    )
    replicas = copies.select(*REPLICA_KEY, "entry_key", "entry_version", "page")
    with_owners = lookup_join(
        replicas, segment_owners, SEGMENT_KEY, "left", salt_by=["entry_key"]
    )
    group_cols = [
        *entry_cols,
        "owners",
        *([SALT] if SALT in with_owners.columns else []),
    ]
    is_owned = F.array_contains("servers", F.col("server"))
    version_stats = with_owners.groupBy(
        *group_cols, F.when(is_owned, F.col("entry_version")).alias("version")
    ).agg(
        F.count("*").alias("copies"),
        (F.min("page") != F.max("page")).alias("conflicting"),
    )
    entry_stats = version_stats.groupBy(group_cols).agg(
        F.expr("max_by(struct(version, copies, conflicting), version) AS newest"),
        F.expr("sum(if(version IS NULL, 0, copies)) AS proper_copies"),
        F.expr("sum(if(version IS NULL, copies, 0)) AS stray_copies"),
    )
    findings = entry_stats.selectExpr(
        *entry_cols,
        "newest.version AS newest_version",
        "zeroifnull(owners) - proper_copies AS missing_copies",
        "proper_copies - zeroifnull(newest.copies) AS stale_copies",
        "stray_copies",
        "coalesce(newest.conflicting, false) AS conflicting",
    )
    return findings.filter(
        "conflicting OR missing_copies > 0 OR stale_copies > 0 OR stray_copies > 0"
    )


def merge_replicas(copies: DataFrame, target_table: KeyedTable) -> None:
    """Upsert the latest replica of each (``cache_id``, ``entry_key``), breaking ties by ascending ``server``."""
    # Bitwise NOT reverses the version order and, unlike negation, cannot overflow.
    latest_first = F.struct(F.bitwise_not("entry_version"), "server")
    latest_expr = F.min_by(
        F.struct("server", "entry_version", "page"), latest_first
    ).alias("kept")
    latest_replicas = copies.groupBy("cache_id", "entry_key").agg(latest_expr)
    target_table.upsert(
        latest_replicas.select(key_value(F.struct("cache_id", "entry_key"), "kept")),
        distinct=True,
    )


def loss_impact(copies: DataFrame, caches: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the impact of losing each server.

    ``sole_segments`` counts the segments for which it is the only live owner; ``caches_hit`` and ``entries_at_risk``
    count the affected caches and entries.
    """
    single_owner_segments = (
        compute_segment_health(caches, owners)
        .filter("one_live")
        .selectExpr(*SEGMENT_KEY, "first_live AS server")
    )
    replica_counts = copies.groupBy(REPLICA_KEY).agg(F.count("*").alias("entries"))
    at_risk = (
        single_owner_segments.join(replica_counts, REPLICA_KEY, "left")
        .groupBy("server")
        .agg(
            F.count("*").alias("sole_segments"),
            F.countDistinct("cache_id").alias("caches_hit"),
            F.sum("entries").alias("entries_at_risk"),
        )
    )
    return owners.select("server").distinct().join(at_risk, "server", "left").fillna(0)


def build_repair_plan(copies: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the ``missing`` and ``stale`` entry counts for each out-of-sync owner of a segment.

    Each owner's counts are compared with the segment totals, which avoids joining every entry to every owner.
    """
    entry_cols = [*SEGMENT_KEY, "entry_key"]
    owned_replicas = materialize(
        lookup_join(copies.drop("page"), owners, REPLICA_KEY, "left_semi")
    )
    latest_versions = owned_replicas.groupBy(entry_cols).agg(
        F.max("entry_version").alias("newest")
    )
    actual_counts = (
        lookup_join(owned_replicas, latest_versions, entry_cols)
        .groupBy(REPLICA_KEY)
        .agg(
            F.count("*").alias("held"),
            F.expr("count_if(entry_version < newest) AS stale"),
        )
    )
    expected_counts = latest_versions.groupBy(SEGMENT_KEY).agg(
        F.count("newest").alias("expected")
    )
    expected_per_owner = lookup_join(
        owners.distinct(), expected_counts, SEGMENT_KEY, skewed_like=owners
    )
    comparison = expected_per_owner.join(actual_counts, REPLICA_KEY, "left").fillna(
        0, ["held", "stale"]
    )
    return comparison.selectExpr(
        *REPLICA_KEY, "expected - held AS missing", "stale"
    ).filter("missing > 0 OR stale > 0")


def compare_splitters(
    copies: DataFrame, owners: DataFrame, splitters: Sequence[str]
) -> DataFrame:
    """Return ``servers_used`` and ``heaviest_load`` (most entries on one server) for each cache and ``splitter``.

    The most loaded server determines a job's runtime, so this shows which splitter suits each cache.
    """
    sizes = materialize(segment_sizes(copies))
    assignments = reduce(
        DataFrame.unionByName,
        (
            get_segment_assignments(plan_splits(owners, name, sizes)).withColumn(
                "splitter", F.lit(name)
            )
            for name in splitters
        ),
    )
    by_server = assignments.join(sizes, SEGMENT_KEY, "left").groupBy(
        "cache_id", "splitter", "server"
    )
    return (
        by_server.agg(F.sum(F.zeroifnull("entries")).alias("load"))
        .groupBy("cache_id", "splitter")
        .agg(F.count("*").alias("servers_used"), F.max("load").alias("heaviest_load"))
    )
