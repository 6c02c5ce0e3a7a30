"""A MapReduce job that can run against any source and sink."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.errors import BadInput, JobFailed, KeyloomError
from keyloom.functions.entries import format_entry_line
from keyloom.plans.rules import Combiner, Mapper, PythonMapper, PythonReducer, Reducer
from keyloom.sources.endpoints import Sink, Source
from keyloom.sources.table import KeyedTable
from keyloom.workspace import checkpoint_with_metrics, run_with_metrics

log = logging.getLogger(__name__)

UNWRITABLE_ENTRY_REASON = "entry does not fit on one line"


@dataclass(frozen=True)
class JobReport:
    """Entry counts for a job run: the number accepted (``counted``) and the number rejected by reason (``set_aside``)."""

    counted: int
    set_aside: dict[str, int]

    @classmethod
    def logged(
        cls, job_name: str, counted: int | None, **rejected_counts: int | None
    ) -> JobReport:
        """Build the report for ``job_name`` and log a warning if any entries were rejected."""
        report = cls(
            counted or 0,
            {reason: count for reason, count in rejected_counts.items() if count},
        )
        if report.set_aside:
            log.warning("%s set aside %s", job_name, report.set_aside)
        return report


@dataclass(frozen=True)
class Job:
    """A job definition, independent of its source and sink. The mapper, combiner and reducer are all optional."""

    name: str
    mapper: Mapper | None = None
    combiner: Combiner | None = None
    reducer: Reducer | None = None

    def transform(self, entries: DataFrame) -> DataFrame:
        """Apply the map, combine and reduce steps to ``entries``."""
        if isinstance(self.mapper, PythonMapper) and isinstance(
            self.combiner, PythonReducer
        ):
            pairs = self.mapper.with_combiner(entries, self.combiner)
        else:
            pairs = self.mapper(entries) if self.mapper else entries
            pairs = self.combiner.combine(pairs) if self.combiner else pairs
        return self.reducer.reduce(pairs) if self.reducer else pairs

    def run(
        self,
        source: Source,
        sink: Sink,
        quarantine: KeyedTable | None = None,
        strict: bool = False,
    ) -> JobReport:
        """Run the job to completion, or raise a :class:`KeyloomError`.

        Output entries that ``sink`` cannot write, such as a key containing a line break in a text sink, are rejected
        and upserted into ``quarantine`` if given. With ``strict``, they fail the job before it writes to the sink.
        """
        with reported(self.name):
            sink.check()
            results = self.transform(source.read())
            is_writable = sink.accepts(format_entry_line(results))
            has_unique_keys = self.reducer is not None
            metric_exprs = {
                "counted": F.count_if(is_writable),
                UNWRITABLE_ENTRY_REASON: F.count_if(~is_writable),
            }
            if quarantine is None and not strict:
                _, metrics = run_with_metrics(
                    results,
                    metric_exprs,
                    lambda entries: sink.write(
                        entries.filter(is_writable), has_unique_keys
                    ),
                )
                return JobReport.logged(self.name, **metrics)

            results, metrics = checkpoint_with_metrics(results, metric_exprs)
            report = JobReport.logged(self.name, **metrics)
            if report.set_aside and quarantine is not None:
                quarantine.upsert(
                    results.filter(~is_writable), distinct=has_unique_keys
                )
            if report.set_aside and strict:
                raise BadInput(
                    f"{self.name} has results that it cannot write: {report.set_aside}"
                )
            sink.write(results.filter(is_writable), has_unique_keys)
            return report


@contextmanager
def reported(name: str) -> Iterator[None]:
    """Log the outcome and duration of the enclosed job, and re-raise any failure as a :class:`KeyloomError`."""
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        log.error("%s failed after %.1f s", name, time.monotonic() - start_time)
        if isinstance(error, KeyloomError):
            raise
        raise JobFailed(f"{name} failed: {error}") from error
    log.info("%s succeeded in %.1f s", name, time.monotonic() - start_time)
