"""Aggregation jobs over dirty input that count or reject every entry in a single pass."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.errors import BadInput
from keyloom.functions.entries import format_entry_columns, key_value
from keyloom.plans.job import JobReport, reported
from keyloom.sources.endpoints import Sink, Source
from keyloom.sources.table import KeyedTable
from keyloom.workspace import checkpoint_with_metrics, run_with_metrics

UNWRITABLE_LABEL_REASON = "label does not fit on one line"


def make_labeler(
    label_fn: Callable[[Column], Column],
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds a ``label`` column computed as ``label_fn(value)``."""
    return lambda entries: entries.withColumn("label", label_fn(F.col("value")))


@dataclass(frozen=True)
class Tally:
    """Aggregates entries by the string column ``label`` that ``labeller`` adds.

    Entries with a null label are rejected with the reason ``unlabelled``. ``amount`` is the SQL aggregate to store.
    """

    name: str
    labeller: Callable[[DataFrame], DataFrame]
    unlabelled: str
    amount: str = "count(*)"

    def run(
        self,
        source: Source,
        sink: Sink,
        quarantine: KeyedTable | None = None,
        strict: bool = False,
    ) -> JobReport:
        """Write one entry per label to ``sink``.

        Rejected entries are upserted into ``quarantine``, keyed by origin and content so that reruns are idempotent.
        With ``strict``, any rejected entry fails the job before it writes to the sink.
        """

        def write_valid(agg_df: DataFrame) -> None:
            sink.write(
                agg_df.filter("reason IS NULL").select(key_value("label", "amount")),
                distinct=True,
            )

        reasons = {
            "counted": None,
            self.unlabelled: self.unlabelled,
            UNWRITABLE_LABEL_REASON: UNWRITABLE_LABEL_REASON,
        }
        reason_col = F.col("reason")
        copies_col = F.col("copies")
        metric_exprs = {
            name: F.sum(F.when(reason_col.eqNullSafe(code), copies_col))
            for name, code in reasons.items()
        }
        with reported(self.name):
            sink.check()
            agg_df = self._group(
                source.read(), sink, keep_evidence=quarantine is not None
            )
            if quarantine is None and not strict:
                return JobReport.logged(
                    self.name, **run_with_metrics(agg_df, metric_exprs, write_valid)[1]
                )

            # Rejection counts are needed before the write, so checkpoint the aggregate to avoid computing it twice.
            agg_df, metrics = checkpoint_with_metrics(agg_df, metric_exprs)
            report = JobReport.logged(self.name, **metrics)
            if report.set_aside and quarantine is not None:
                rejected_df = agg_df.filter("reason IS NOT NULL")
                quarantine.upsert(
                    rejected_df.select(
                        key_value("entry", F.struct("reason", "copies"))
                    ),
                    distinct=True,
                )
            if report.set_aside and strict:
                raise BadInput(
                    f"{self.name} met input that it cannot count: {report.set_aside}"
                )
            write_valid(agg_df)
            return report

    def _group(self, entries: DataFrame, sink: Sink, keep_evidence: bool) -> DataFrame:
        """Aggregate to one row per label. With ``keep_evidence``, each distinct rejected entry gets its own row."""
        label = F.col("label")
        reason = F.when(label.isNull(), self.unlabelled).when(
            ~sink.accepts(label), UNWRITABLE_LABEL_REASON
        )
        origin, content = format_entry_columns(entries)
        quarantine_key = F.struct(origin.alias("origin"), content.alias("content"))
        return (
            self.labeller(entries)
            .withColumn("reason", reason)
            .withColumn(
                "entry",
                F.when(
                    F.col("reason").isNotNull() & F.lit(keep_evidence), quarantine_key
                ),
            )
            .groupBy("label", "reason", "entry")
            .agg(F.expr(self.amount).alias("amount"), F.count("*").alias("copies"))
        )
