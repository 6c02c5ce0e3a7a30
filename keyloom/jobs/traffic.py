"""Visit statistics over entries whose values are page records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyloom.functions.entries import key_value
from keyloom.functions.hosts import extract_host
from keyloom.functions.sums import WIDE_DECIMAL_TYPE, exact_sum
from keyloom.plans.job import Job
from keyloom.plans.rules import ColumnMapper, ColumnReducer, RankedReducer, RankedValues
from keyloom.workspace import checkpoint

# Initial k-means centroids for the traffic tiers, from low to high traffic, on a log1p(visits) scale.
INITIAL_CENTROIDS = (2.0, 4.0, 6.0, 8.0)
TRAFFIC_TYPE = "struct<page_count:bigint,total_access:bigint>"


def filter_complete_pages(pages: DataFrame) -> DataFrame:
    """Return ``entry_key`` and the page fields for pages with a non-null category and visit count."""
    return pages.selectExpr("key AS entry_key", "value.*").filter(
        "category IS NOT NULL AND access_count IS NOT NULL"
    )


def emit_visits(pages: DataFrame) -> DataFrame:
    """Emit a (category, visits) pair for each page that has both fields."""
    return filter_complete_pages(pages).select(key_value("category", "access_count"))


def _map_host_traffic(_: Column, page: Column) -> Column:
    pair = F.struct(
        extract_host(page["address"]).alias("host"),
        F.struct(F.lit(1), F.zeroifnull(page["access_count"])),
    )
    return F.filter(F.array(pair), lambda x: x["host"].isNotNull())


def _combine_traffic(traffic: Column) -> Column:
    return F.struct(
        F.sum(traffic["page_count"]),
        F.sum(traffic["total_access"].cast(WIDE_DECIMAL_TYPE)),
    )


def _reduce_traffic(traffic: Column) -> Column:
    return F.struct(F.sum(traffic["page_count"]), exact_sum(traffic["total_access"]))


def _count_sum_median(visits: RankedValues) -> Column:
    return F.struct(
        visits.count(), visits.sum(), visits.at(lambda n: F.shiftright(n + 1, 1))
    )


HOST_TRAFFIC = Job(
    "host traffic",
    mapper=ColumnMapper(_map_host_traffic, f"key string, value {TRAFFIC_TYPE}"),
    combiner=ColumnReducer(
        _combine_traffic, f"struct<page_count:bigint,total_access:{WIDE_DECIMAL_TYPE}>"
    ),
    reducer=ColumnReducer(_reduce_traffic, TRAFFIC_TYPE),
)
CATEGORY_VISITS = Job(
    "category visits",
    mapper=emit_visits,
    reducer=RankedReducer(
        _count_sum_median,
        "struct<page_count:bigint,total_access:bigint,median_access:bigint>",
    ),
)


def get_most_visited_pages(pages: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most visited pages per category with their rank (``place``). Ties go to the lower key.

    Spark applies the rank limit in each task before the shuffle, so a large category is never shuffled in full.
    """
    rank = F.row_number().over(
        Window.partitionBy("category").orderBy(F.desc("access_count"), "entry_key")
    )
    ranked = filter_complete_pages(pages).select(
        "category", rank.alias("place"), "entry_key", "address", "access_count"
    )
    return ranked.filter(F.col("place") <= top_n)


def cluster_traffic_tiers(
    pages: DataFrame,
    centroids: Sequence[float] = INITIAL_CENTROIDS,
    iterations: int = 10,
) -> DataFrame:
    """Run k-means on log1p(visits) and return each ``tier`` with its centroid (``centre``), size and visit range.

    The pages are scanned once to build a histogram of visit counts, which each iteration aggregates by tier.
    """
    visits = pages.select("value.access_count").filter("access_count >= 0")
    page_counts = visits.groupBy("access_count").agg(F.count("*").alias("pages"))
    histogram = checkpoint(page_counts.withColumn("x", F.log1p("access_count")))
    for _ in range(iterations - 1):
        updated_centroids = dict(
            _update_centroids(histogram, centroids).select("tier", "centre").collect()
        )
        centroids = [
            updated_centroids.get(tier, centroid)
            for tier, centroid in enumerate(centroids, 1)
        ]

    all_tiers = pages.sparkSession.range(
        1, len(centroids) + 1, numPartitions=1
    ).selectExpr("int(id) AS tier")
    return all_tiers.join(
        _update_centroids(histogram, centroids), "tier", "left"
    ).withColumns(
        {
            "centre": F.coalesce(
                "centre", F.element_at(F.lit(list(centroids)), F.col("tier"))
            ),
            "page_count": F.zeroifnull("page_count"),
        }
    )


def _update_centroids(histogram: DataFrame, centroids: Sequence[float]) -> DataFrame:
    distances = F.transform(
        F.lit(list(centroids)), lambda centroid: F.abs(F.col("x") - centroid)
    )
    nearest_tier = F.array_position(distances, F.array_min(distances)).cast("int")
    return histogram.groupBy(nearest_tier.alias("tier")).agg(
        F.expr("sum(x * pages) / sum(pages) AS centre"),
        F.sum("pages").alias("page_count"),
        F.min("access_count").alias("min_access"),
        F.max("access_count").alias("max_access"),
    )
