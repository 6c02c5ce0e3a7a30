"""SparkSession defaults for keyed-table jobs, with helpers for scoped configuration and concurrent execution."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Sketches and key lists span many groups; by default Spark falls back to sort-based aggregation at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Keep one file open per segment so that tasks writing to tables with few segments can skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "17",
    # Capturing the call site of every Column takes longer than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs repeatedly reuse the same generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    name: str = "keyloom",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Jobs produce the same results on an externally created session."""
    builder = SparkSession.builder.appName(name).config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(
    spark: SparkSession, conf: Mapping[str, object] | None = None
) -> SparkSession:
    """Clone ``spark`` with ``conf`` overrides. Settings and registrations in the clone do not affect the original."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in (conf or {}).items():
        session.conf.set(name, str(value))
    return session


def with_session_conf(df: DataFrame, conf: Mapping[str, object]) -> DataFrame:
    """Bind ``df`` to a cloned session so that its actions run with ``conf`` without affecting other queries."""
    session = clone_session(df.sparkSession, conf)
    class_name = "org.apache.spark.sql.classic.Dataset"
    return DataFrame(
        getattr(session._jvm, class_name).ofRows(
            session._jsparkSession, df._jdf.logicalPlan()
        ),
        session,
    )


def read_with_conf(
    spark: SparkSession,
    conf: Mapping[str, object],
    read_fn: Callable[[DataFrameReader], DataFrame],
) -> DataFrame:
    """Return ``read_fn(spark.read)`` with ``conf`` applied to this file scan only.

    Spark takes split and batch sizes from the session that listed the files, regardless of which one runs the query.
    """
    if not conf:
        return read_fn(spark.read)
    relation = (
        read_fn(clone_session(spark, conf).read)
        ._jdf.queryExecution()
        .analyzed()
        .relation()
    )
    return DataFrame(spark._jsparkSession.baseRelationToDataFrame(relation), spark)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps in parallel threads so that slow steps do not block fast ones. Wait for all to finish."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    for future in futures:
        future.result()
