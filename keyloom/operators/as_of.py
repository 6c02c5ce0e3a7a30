"""An as-of join implemented with a union and forward fill instead of a range join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.operators.ordering import with_forward_fill
from keyloom.operators.skew import HotKeys
from keyloom.sizing import prefilter_by_keys


def get_state_as_of(queries: DataFrame, states: DataFrame) -> DataFrame:
    """Return each distinct query's ``id`` with the latest ``state`` of its ``key`` at or before its ``at``.

    ``queries`` has ``key``, ``at`` and a non-null ``id``. ``states`` has a non-null ``key``, ``at`` (null for an
    unbounded start) and ``state``. The ``state`` values of each key must sort in chronological order.

    The inputs are unioned into one timeline per key and the state is forward-filled, which takes a single shuffle.
    Only hot keys use the more expensive range-partitioned forward fill.
    """
    states = prefilter_by_keys(states, queries, ["key"])
    timeline = states.unionByName(
        queries.filter("key IS NOT NULL"), allowMissingColumns=True
    )
    # State rows have a null id, so they sort before queries with the same timestamp.
    key_window = Window.partitionBy("key").orderBy("at", "id", "state")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hot_keys = HotKeys.detect(timeline, ["key"])

    filled = (timeline.filter(~hot_keys.is_hot) if hot_keys else timeline).select(
        "id",
        F.last("state", ignorenulls=True).over(running_window).alias("seen"),
        F.lag("id").over(key_window).alias("previous"),
    )
    results = filled.filter("NOT id <=> previous").drop("previous")
    if hot_keys:
        hot_filled = with_forward_fill(
            timeline.filter(hot_keys.is_hot).distinct(),
            "seen",
            "state",
            ["at", "id", "state"],
            ["key"],
        )
        results = results.unionByName(hot_filled.select("id", "seen"))

    null_key_ids = queries.filter("key IS NULL").select("id").distinct()
    return (
        results.filter("id IS NOT NULL")
        .unionByName(null_key_ids, allowMissingColumns=True)
        .toDF("id", "state")
    )
