"""Resolve a log of lookups (``get_id, asked_at, entry_key``). Rows with the same ``get_id`` are one lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.jobs.puts import PUT_ORDER, filter_valid_puts
from keyloom.operators.as_of import get_state_as_of
from keyloom.sources.table import KeyedTable


def lookup_pages(gets: DataFrame, pages: KeyedTable) -> DataFrame:
    """Return ``get_id``, ``entry_key``, a ``found`` flag and the stored page's fields for each lookup."""
    requests = gets.selectExpr("get_id", "entry_key AS key")
    return pages.get_all(requests).selectExpr(
        "get_id", "key AS entry_key", "value IS NOT NULL AS found", "value.*"
    )


def lookup_pages_as_of(gets: DataFrame, puts: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the page for each ``get_id`` as of its ``asked_at``, given the ``pages`` snapshot and later ``puts``.

    ``origin`` is ``put`` (with its ``put_id``), ``stored`` or ``absent``.
    """
    history = filter_valid_puts(puts).unionByName(
        pages.select("key", "value"), allowMissingColumns=True
    )
    states = history.select(
        "key", F.col("put_at").alias("at"), F.struct(*PUT_ORDER, "value").alias("state")
    )
    resolved = get_state_as_of(
        gets.selectExpr("entry_key AS key", "asked_at AS at", "get_id AS id"), states
    )
    origin_expr = "CASE WHEN state IS NULL THEN 'absent' WHEN state.put_id IS NULL THEN 'stored' ELSE 'put' END"
    return resolved.selectExpr(
        "id AS get_id", f"{origin_expr} AS origin", "state.put_id", "state.value.*"
    )
