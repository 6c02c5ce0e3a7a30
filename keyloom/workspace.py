"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyloom.errors import KeyloomError
from keyloom.files import HadoopFileSystemClient
from keyloom.sizing import fits_broadcast

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
SUBFOLDER = "keyloom"

Outcome = TypeVar("Outcome")
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise KeyloomError(
                f"set {SHARED_FOLDER_CONF_KEY} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="keyloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{SUBFOLDER}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a :func:`new_folder_path` that is deleted when the innermost :func:`scratch_scope`, if any, exits."""
    folder = new_folder_path(spark, prefix)
    cleanup_stack = _cleanup_stack.get()
    if cleanup_stack is not None:
        cleanup_stack.callback(HadoopFileSystemClient(spark, folder).remove, folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the intermediate Parquet files that this thread wrote inside the block.

    DataFrames created in the block may depend on those files, so write or collect results before it exits.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup_stack))
        yield


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage. This is the cheapest way to reuse an aggregated result."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, metrics: Mapping[str, Column], keep: Column | None = None
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the rows that match ``keep`` and compute ``metrics`` over all ``rows`` in the same pass."""
    return run_with_metrics(
        rows,
        metrics,
        lambda observed: checkpoint(
            observed if keep is None else observed.filter(keep)
        ),
    )


def run_with_metrics(
    rows: DataFrame,
    metrics: Mapping[str, Column],
    action: Callable[[DataFrame], Outcome],
) -> tuple[Outcome, dict[str, Any]]:
    """Run an ``action`` that evaluates ``rows``, and return its result with ``metrics`` observed in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    result = action(rows.observe(observation, *metric_cols))
    # Spark prunes nodes with empty output from the plan, which also drops their observed metrics.
    metrics_missing = observation._jo.getRow().length() == 0
    return result, (
        rows.agg(*metric_cols).first().asDict() if metrics_missing else observation.get
    )


def compute_fingerprint(rows: DataFrame) -> str:
    """Return an order-independent content hash of ``rows``, so a resumed job can check that its input is unchanged."""
    row_hash = F.xxhash64(
        F.to_json(
            F.struct("*"),
            {"timeZone": "UTC", "timestampFormat": "yyyyMMddHHmmss.SSSSSS"},
        )
    )
    count, hash_sum = (
        rows.select(row_hash.cast("decimal(38)").alias("hash"))
        .agg(F.count("*"), F.sum("hash"))
        .first()
    )
    return f"{count}-{int(hash_sum or 0) % 2**64:016x}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a checkpoint if they are small enough to broadcast, and as Parquet otherwise.

    Parquet lets downstream plans prune the data and gives Spark an accurate size for choosing broadcast joins.
    """
    return checkpoint(rows) if fits_broadcast(rows) else materialize_to_parquet(rows)


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as Parquet to a :func:`new_scratch_folder` and return a DataFrame that reads them back."""
    return _read_parquet_copy(rows, new_scratch_folder(rows.sparkSession, "rows"))


@contextmanager
def scratch_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield ``rows`` materialized to temporary Parquet files, which are deleted on exit."""
    parent = f"{get_shared_folder(rows.sparkSession)}/{SUBFOLDER}"
    with HadoopFileSystemClient(rows.sparkSession, parent).temporary_folder(
        parent
    ) as folder:
        yield _read_parquet_copy(rows, folder)


def write_if_absent(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` to ``folder`` as Parquet unless it already exists, then return the folder's contents.

    The write is atomic: data goes to a staging folder that is then renamed into place.
    """
    fs = HadoopFileSystemClient(rows.sparkSession, folder)
    if not fs.exists(folder):
        staging_folder = f"{posixpath.dirname(folder)}/_draft-{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(staging_folder)
        if not fs.rename(staging_folder, folder):
            raise KeyloomError(f"could not publish {folder}")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _read_parquet_copy(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
