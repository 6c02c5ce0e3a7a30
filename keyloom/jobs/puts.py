"""Apply a log of writes (``put_id, put_at, entry_key, page``) to a table of pages.

Rows with the same ``put_id`` are retries of one write. Conflicts on a key are resolved by last-write-wins, with ties
broken by the highest id. A write with a null key or page is invalid and is not treated as a delete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.errors import BadInput
from keyloom.files import HadoopFileSystemClient
from keyloom.functions.entries import key_value, pack_metadata
from keyloom.functions.times import utc_day
from keyloom.operators.latest import get_latest_per_key
from keyloom.session import run_concurrently
from keyloom.sizing import prefilter_by_keys
from keyloom.sources.table import KeyedTable
from keyloom.sources.versions import Mark
from keyloom.workspace import compute_fingerprint, write_if_absent

PUT_ORDER = ("put_at", "put_id")
VALID_PUT_CONDITION = "entry_key IS NOT NULL AND page IS NOT NULL"


def filter_valid_puts(puts: DataFrame) -> DataFrame:
    """Return the valid writes as key-value entries with ``put_at`` and ``put_id``."""
    return puts.filter(VALID_PUT_CONDITION).select(
        *key_value("entry_key", "page"), *PUT_ORDER
    )


def get_latest_puts(puts: DataFrame) -> DataFrame:
    return get_latest_per_key(filter_valid_puts(puts), ["key"], PUT_ORDER)


def quarantine_invalid(
    puts: DataFrame, quarantine: KeyedTable | None, mark: Mark | None = None
) -> None:
    """Upsert invalid writes into ``quarantine`` keyed by ``put_id``, so retries and reruns create no duplicates."""
    if quarantine is not None:
        invalid_puts = puts.filter(f"NOT ({VALID_PUT_CONDITION})")
        quarantine.upsert(
            invalid_puts.select(
                key_value("put_id", F.struct("put_at", "entry_key", "page"))
            ),
            mark=mark,
        )


def apply_puts(
    puts: DataFrame,
    pages: KeyedTable,
    quarantine: KeyedTable | None = None,
    keep_metadata: bool = False,
) -> None:
    """Apply the whole log as one upsert, concurrently sending invalid writes to ``quarantine``.

    With ``keep_metadata``, each entry is stored with the ``written_at`` and ``entry_version`` of its latest write.
    """
    latest_puts = get_latest_puts(puts)
    if keep_metadata:
        latest_puts = latest_puts.selectExpr(
            "*", "struct(put_at AS written_at, put_id AS entry_version) AS metadata"
        )
    run_concurrently(
        puts.sparkSession,
        lambda: pages.upsert(pack_metadata(latest_puts), distinct=True),
        lambda: quarantine_invalid(puts, quarantine),
    )


def build_change_report(puts: DataFrame, pages: DataFrame) -> DataFrame:
    """Return a dry-run report of :func:`apply_puts` against ``pages``, with one row per key it would write.

    ``put_count`` counts retries once; ``outcome`` is ``inserted``, ``changed`` or ``unchanged``.
    """
    # Count separately from selecting the latest writes, so that deduplicating retries shuffles only ids, not pages.
    put_counts = (
        filter_valid_puts(puts)
        .groupBy("key")
        .agg(F.countDistinct("put_id").alias("put_count"))
    )
    existing = prefilter_by_keys(
        pages.selectExpr("key", "value AS stored"), put_counts, ["key"]
    )
    outcome_expr = "CASE WHEN stored IS NULL THEN 'inserted' WHEN stored = value THEN 'unchanged' ELSE 'changed' END"
    joined = get_latest_puts(puts).join(put_counts, "key").join(existing, "key", "left")
    return joined.selectExpr(
        "key AS entry_key",
        "put_count",
        "put_id AS winning_put_id",
        f"{outcome_expr} AS outcome",
    )


def apply_daily_batches(
    puts: DataFrame,
    pages: KeyedTable,
    work_folder: str,
    quarantine: KeyedTable | None = None,
) -> DataFrame:
    """Apply the log one UTC day at a time and return ``put_day``, ``inserted``, ``replaced`` and ``entries_after``.

    The log is shuffled once into daily batches, and the statistics for all days come from one pass over the table's
    keys. Both are checkpointed in ``work_folder``: when restarted with the same folder, the job resumes at the first
    unfinished day and returns the same statistics. The statistics assume that the table has no concurrent writers.
    Raises :class:`BadInput` if the folder was initialised with a different log or table.
    """
    run_identity = puts.sparkSession.range(1, numPartitions=1).select(
        F.lit(compute_fingerprint(puts)), F.lit(pages.path)
    )
    run_identity = run_identity.toDF("log", "table")
    if (
        write_if_absent(run_identity, f"{work_folder}/input").first()
        != run_identity.first()
    ):
        raise BadInput(
            f"{work_folder} holds the progress of another log or table; use a new folder"
        )
    writer_id = f"daily:{HadoopFileSystemClient(puts.sparkSession, work_folder).qualify(work_folder)}"
    quarantine_invalid(puts, quarantine, Mark(writer_id))
    dated_puts = filter_valid_puts(puts).withColumn("put_day", utc_day(F.col("put_at")))
    latest_per_day = get_latest_per_key(
        dated_puts, ["put_day", "key"], PUT_ORDER
    ).select("key", "value", "put_day")
    batches = write_if_absent(latest_per_day, f"{work_folder}/batches", "put_day")
    daily_stats = write_if_absent(
        _compute_daily_stats(batches, pages.scan()), f"{work_folder}/ledger"
    )
    for day in sorted(row.put_day for row in daily_stats.select("put_day").collect()):
        batch = batches.filter(F.col("put_day") == day)
        pages.upsert(batch, distinct=True, mark=Mark(writer_id, day.toordinal()))
    return daily_stats


def _compute_daily_stats(batches: DataFrame, existing: DataFrame) -> DataFrame:
    """Return one row of statistics per day.

    A new key counts as inserted on the first day it is written. Existing keys get a null day, so they contribute to
    the running total without counting as inserts on any reported day.
    """
    key_days = batches.select("key", "put_day").unionByName(
        existing.select("key"), allowMissingColumns=True
    )
    first_day = F.when(F.count("put_day") == F.count("*"), F.min("put_day"))
    inserts = (
        key_days.groupBy("key")
        .agg(first_day.alias("put_day"))
        .selectExpr("put_day", "true AS arrival")
    )
    events = inserts.unionByName(batches.selectExpr("put_day", "false AS arrival"))
    daily_counts = events.groupBy("put_day").agg(
        F.count_if("arrival").alias("inserted"),
        F.count_if(~F.col("arrival")).alias("written"),
    )
    running_totals = daily_counts.withColumn(
        "entries_after",
        F.sum("inserted").over(Window.orderBy(F.asc_nulls_first("put_day"))),
    )
    return running_totals.filter("put_day IS NOT NULL").selectExpr(
        "put_day", "inserted", "written - inserted AS replaced", "entries_after"
    )
