"""Fault injection helpers that fail or pause a write before commit, to exercise recovery and concurrent writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from keyloom.errors import KeyloomError
from keyloom.sources.table import KeyedTable
from keyloom.sources.versions import Batch


class InjectedFailure(KeyloomError):
    """Raised deliberately to simulate a job failure."""


class InterceptedTable(KeyedTable):
    """A handle to ``table`` that calls ``pre_commit_hook`` on each write, once its files exist but before commit."""

    def __init__(self, table: KeyedTable, pre_commit_hook: Callable[[], object]):
        super().__init__(table.spark, table.path, table.initial_segments)
        self._midway = pre_commit_hook

    def _write(
        self, entries: DataFrame, segments: int, sort_keys: bool = False
    ) -> Batch:
        batch = super()._write(entries, segments, sort_keys)
        self._midway()
        return batch


def with_write_failure(table: KeyedTable, during_write: int = 1) -> KeyedTable:
    """Return a handle to ``table`` that raises :class:`InjectedFailure` in write number ``during_write`` (1-based)."""
    write_count = 0

    def fail_on_nth_write() -> None:
        nonlocal write_count
        write_count += 1
        if write_count == during_write:
            raise InjectedFailure(f"stopped during write {write_count} to {table.path}")

    return InterceptedTable(table, fail_on_nth_write)


def run_until_injected_failure(
    table: KeyedTable, job: Callable[[KeyedTable], object], during_write: int = 1
) -> None:
    """Run ``job`` on ``table`` and inject a failure in write number ``during_write``. Raise if the job completes."""
    try:
        job(with_write_failure(table, during_write))
    except InjectedFailure:
        return
    raise KeyloomError(
        f"the job ended before its write {during_write}, so it was never stopped"
    )


@contextmanager
def write_in_flight(
    table: KeyedTable, job: Callable[[KeyedTable], object]
) -> Iterator[Callable[[], None]]:
    """Run ``job`` on ``table`` in a background thread and enter the block once its write is paused before commit.

    Yields a callback that resumes the write. Exiting the block also resumes it and waits for the job to finish.
    """
    paused, resumed = Event(), Event()

    def pause_write() -> None:
        paused.set()
        resumed.wait()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            inheritable_thread_target(table.spark)(job),
            InterceptedTable(table, pause_write),
        )
        future.add_done_callback(lambda _: paused.set())
        try:
            paused.wait()
            yield resumed.set
        finally:
            resumed.set()
        future.result()
