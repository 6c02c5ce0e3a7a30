"""Cluster topology: read planning and availability checks for multiple replicated tables (caches) at once.

``caches`` has ``cache_id``, ``num_segments`` and ``stopped_servers``; ``owners`` has ``cache_id``, ``server`` and
``segment``. Duplicate ownership rows count once.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.errors import BadInput
from keyloom.functions.entries import key_value
from keyloom.operators.components import connected_components
from keyloom.operators.skew import lookup_join
from keyloom.operators.splitters import DEFAULT_SPLITTER, plan_splits
from keyloom.sources.table import KeyedTable
from keyloom.workspace import checkpoint_with_metrics, materialize

log = logging.getLogger(__name__)

SEGMENT_KEY = ["cache_id", "segment"]
NO_SERVERS_ERROR = "cache has no servers to read from"


def plan_reads(
    caches: DataFrame,
    owners: DataFrame,
    splitter: str = DEFAULT_SPLITTER,
    sizes: DataFrame | None = None,
    errors: KeyedTable | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return the input splits for every cache.

    Caches without servers are recorded in ``errors`` and the rest are still planned. If ``strict`` is set, any such
    cache also fails the job.
    """
    splits = plan_splits(owners, splitter, sizes)
    unowned_caches = caches.join(
        owners.select("cache_id").distinct(), "cache_id", "left_anti"
    )
    error_count = report_errors(
        unowned_caches.select(key_value("cache_id", F.lit(NO_SERVERS_ERROR))),
        NO_SERVERS_ERROR,
        errors,
    )
    if error_count and strict:
        raise BadInput(f"{NO_SERVERS_ERROR}: {error_count} found")
    return splits


def report_errors(
    error_entries: DataFrame, message: str, errors: KeyedTable | None
) -> int:
    """Log and return the row count of ``error_entries``, and upsert them into ``errors`` if it is given."""
    checkpointed, metrics = checkpoint_with_metrics(
        error_entries, {"found": F.count("*")}
    )
    if metrics["found"]:
        log.error(
            "%s: %d found%s",
            message,
            metrics["found"],
            f", listed in {errors.path}" if errors else "",
        )
        if errors is not None:
            errors.upsert(checkpointed, distinct=True)
    return metrics["found"]


def with_stopped_flag(df: DataFrame, caches: DataFrame) -> DataFrame:
    """Add a ``stopped`` column indicating whether each row's ``server`` is stopped in its cache."""
    stopped = caches.selectExpr(
        "cache_id",
        "explode(array_distinct(stopped_servers)) AS server",
        "true AS stopped",
    )
    return lookup_join(df, stopped, ["cache_id", "server"], "left").fillna(
        {"stopped": False}
    )


def compute_segment_health(caches: DataFrame, owners: DataFrame) -> DataFrame:
    """Return each owned segment with its ``first_live`` owner, if any, and ``one_owner`` and ``one_live`` flags."""
    live_server = F.when(~F.col("stopped"), F.col("server"))
    return (
        with_stopped_flag(owners.filter("segment IS NOT NULL"), caches)
        .groupBy(SEGMENT_KEY)
        .agg(
            F.min(live_server).alias("first_live"),
            (F.min("server") == F.max("server")).alias("one_owner"),
            (F.min(live_server) == F.max(live_server)).alias("one_live"),
        )
    )


def fail_over(
    assignments: DataFrame, caches: DataFrame, owners: DataFrame
) -> DataFrame:
    """Reassign segments on stopped servers to their first live owner, or to a null server if there is none."""
    with_health = with_stopped_flag(assignments, caches).join(
        compute_segment_health(caches, owners), SEGMENT_KEY
    )
    return with_health.selectExpr(
        *SEGMENT_KEY, "if(stopped, first_live, server) AS server"
    )


def compute_segment_coverage(caches: DataFrame, owners: DataFrame) -> DataFrame:
    """Return ``n_servers``, ``unowned_segments``, ``offline_segments`` and ``n_single_owner`` for each cache."""
    segment_lists = (
        compute_segment_health(caches, owners)
        .groupBy("cache_id")
        .agg(
            F.expr("collect_list(segment) AS owned"),
            F.expr("collect_list(if(first_live IS NULL, segment, NULL)) AS offline"),
            F.expr("collect_list(if(one_owner, segment, NULL)) AS single"),
        )
    )
    server_counts = owners.groupBy("cache_id").agg(
        F.countDistinct("server").alias("n_servers")
    )
    expected_segments = F.expr(
        "if(num_segments > 0, sequence(0, num_segments - 1), array())"
    )

    def segments_or_empty(name: str) -> Column:
        return F.coalesce(name, F.array().cast("array<int>"))

    return (
        caches.join(server_counts, "cache_id", "left")
        .join(segment_lists, "cache_id", "left")
        .select(
            "cache_id",
            F.zeroifnull("n_servers").alias("n_servers"),
            F.array_except(expected_segments, segments_or_empty("owned")).alias(
                "unowned_segments"
            ),
            F.array_intersect(expected_segments, segments_or_empty("offline")).alias(
                "offline_segments"
            ),
            F.size(F.array_intersect(expected_segments, segments_or_empty("single")))
            .cast("bigint")
            .alias("n_single_owner"),
        )
    )


def find_server_components(owners: DataFrame) -> DataFrame:
    """Return each ``server`` with its connected component's lowest server name (``group_server``) and ``group_size``.

    Servers are connected if they share a segment, transitively and across caches. Each owner gets an edge only to its
    segment's first owner, which yields the same components as adding an edge for every pair.
    """
    segment_owners = owners.filter("segment IS NOT NULL")
    first_owners = segment_owners.groupBy(SEGMENT_KEY).agg(
        F.min("server").alias("other")
    )
    edges = (
        lookup_join(segment_owners, first_owners, SEGMENT_KEY)
        .filter("server != other")
        .selectExpr("server AS node", "other")
    )
    components = connected_components(edges).withColumnRenamed("node", "server")
    servers = owners.select("server").distinct().join(components, "server", "left")
    members = materialize(
        servers.withColumn("component", F.coalesce("component", "server"))
    )
    groups = members.groupBy("component").agg(
        F.min("server").alias("group_server"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"]).drop("component")
