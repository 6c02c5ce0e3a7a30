"""Page counts per category, computed from ``address|category`` lines or page records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyloom.functions.entries import key_value
from keyloom.functions.text import line_category
from keyloom.plans.tally import Tally, make_labeler
from keyloom.sources.table import KeyedTable
from keyloom.sources.versions import Mark
from keyloom.workspace import scratch_copy

LINE_CATEGORY_COUNT = Tally(
    "category count", make_labeler(line_category), "bad page line"
)
PAGE_CATEGORY_COUNT = Tally(
    "category count", make_labeler(lambda page: page["category"]), "no category"
)


def upsert_pages_and_update_counts(
    changes_df: DataFrame, pages_table: KeyedTable, counts_table: KeyedTable, mark: Mark
) -> None:
    """Upsert ``changes_df`` (unique keys) into ``pages_table`` and incrementally update ``counts_table``.

    Each changed page decrements the count of its old category and increments that of its new one. A category with no
    remaining pages keeps a count of 0. Counts are written first because they depend on the old pages. After a failure
    at either step, retrying with the same ``mark`` is idempotent and applies only the remaining writes.
    """
    with scratch_copy(changes_df.select("key", "value")) as new_pages_df:
        old_pages_df = (
            pages_table.scan_around(new_pages_df)
            .select("key", "value.category")
            .join(new_pages_df, "key", "left_semi")
        )
        increments_df = new_pages_df.select(key_value("value.category", F.lit(1)))
        decrements_df = old_pages_df.select(key_value("category", F.lit(-1)))
        deltas_df = (
            increments_df.unionByName(decrements_df)
            .filter("key IS NOT NULL")
            .groupBy("key")
            .agg(F.sum("value").alias("count"))
        )
        counts_table.add(
            deltas_df.filter("count != 0").select(key_value("key", F.struct("count"))),
            mark,
        )
        pages_table.upsert(new_pages_df, distinct=True, mark=mark)
