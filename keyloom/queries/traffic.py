"""Queries that aggregate page visits by host, category and traffic tier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyloom.jobs import traffic
from keyloom.queries import sql
from keyloom.queries.dataset import Dataset
from keyloom.sources.endpoints import TableSink, TableSource

_RATED_PAGES = (
    f"FROM ({sql.PAGES_SQL}) WHERE category IS NOT NULL AND access_count IS NOT NULL"
)

USER_REDUCE_ACCESS_SQL = f"""
    SELECT category, count(*) AS page_count, sum(access_count)::BIGINT AS total_access,
           list(access_count ORDER BY access_count)[(count(*) + 1) // 2] AS median_access
    {_RATED_PAGES} GROUP BY category
"""


def user_reduce_access(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the page count, total visits and exact median visits per category with a user-defined reducer."""
    pages = Dataset(spark, folder).entries("web_pages")
    return traffic.CATEGORY_VISITS.transform(pages).selectExpr(
        "key AS category", "value.*"
    )


USER_JOB_HOST_TRAFFIC_SQL = f"""
    SELECT host, count(*) AS page_count, coalesce(sum(access_count), 0)::BIGINT AS total_access
    FROM ({sql.with_host_sql(sql.PAGES_SQL)}) WHERE host IS NOT NULL GROUP BY host
"""


def user_job_host_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate pages and visits per host into a keyed table with a user-defined mapper, combiner and reducer."""
    data = Dataset(spark, folder)
    pages = data.keyed("web_pages")
    hosts = data.new_table("hosts", "web_pages")
    traffic.HOST_TRAFFIC.run(TableSource(pages), TableSink(hosts))
    return hosts.scan().selectExpr("key AS host", "value.*")


TOP_PAGES_PER_CATEGORY_SQL = f"""
    SELECT category, (row_number() OVER (PARTITION BY category ORDER BY access_count DESC, entry_key))::INT AS place,
           entry_key, address, access_count
    {_RATED_PAGES} QUALIFY place <= 10
"""


def top_pages_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most visited pages in each category."""
    return traffic.get_most_visited_pages(Dataset(spark, folder).entries("web_pages"))


ACCESS_TIERS_SQL = f"""
    WITH RECURSIVE
    points AS MATERIALIZED (SELECT *, ln(1 + access_count::DOUBLE) AS x FROM ({sql.PAGES_SQL}) WHERE access_count >= 0),
    tiers(step, tier, centre, page_count, min_access, max_access) AS (
        SELECT 0, tier::INT, 2 * tier::DOUBLE, 0::BIGINT, NULL::BIGINT, NULL::BIGINT FROM range(1, 5) AS start(tier)
        UNION ALL
        SELECT step + 1, tier, coalesce(avg(x), centre), count(x), min(access_count), max(access_count)
        FROM tiers
        LEFT JOIN (SELECT x, access_count, list_position(distances, list_min(distances)) AS nearest
                   FROM (SELECT *, list_transform(centres, lambda centre: abs(x - centre)) AS distances
                         FROM (SELECT *, (SELECT list(centre ORDER BY tier) FROM tiers) AS centres FROM points)))
             ON nearest = tier
        WHERE step < 10 GROUP BY step, tier, centre
    )
    SELECT * EXCLUDE (step) FROM tiers WHERE step = 10
"""


def access_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the pages into four tiers, from cold to hot, using ten k-means iterations on log visit counts."""
    return traffic.cluster_traffic_tiers(Dataset(spark, folder).entries("web_pages"))
