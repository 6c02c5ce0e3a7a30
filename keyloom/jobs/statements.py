"""Run a user-supplied SQL statement over keyed tables and Parquet data, and upsert the result into a keyed table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import functions as F

from keyloom.functions.entries import key_value
from keyloom.plans.job import reported
from keyloom.session import clone_session
from keyloom.sources.endpoints import TableSource
from keyloom.sources.table import KeyedTable


def run_statement(
    statement: str, inputs: Mapping[str, str], output: KeyedTable, key: str
) -> None:
    """Upsert the result of ``statement`` keyed by the column named ``key``; the other columns form the value struct.

    ``inputs`` maps each view name in the statement to a path. A keyed table exposes the columns ``key`` and ``value``;
    any other path is read as Parquet. The temporary views are scoped to this statement. An unknown table or column
    fails the job before it writes. Rows with the same key are deduplicated by keeping the greatest value.
    """
    with reported("statement"):
        session = clone_session(output.spark)
        for view_name, path in inputs.items():
            table = KeyedTable(session, path)
            (
                TableSource(table).read()
                if table.exists()
                else session.read.parquet(path)
            ).createOrReplaceTempView(view_name)
        result_df = session.sql(statement)
        output.upsert(result_df.select(key_value(key, F.struct("*").dropFields(key))))
