"""Impute missing page categories and visit counts.

The models are tables of statistics per feature value. They are trained by aggregation and applied by joins, so
they scale with the number of hosts in the data. Pages whose key is divisible by 5 are held out for evaluation.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.functions.entries import key_value
from keyloom.operators.skew import lookup_join
from keyloom.sources.table import KeyedTable
from keyloom.workspace import checkpoint_with_metrics, materialize, scratch_copy

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5
# Smoothing pseudo-counts: votes and effects are shrunk as if this many uninformative pages had also been observed.
VOTE_PRIOR_PAGES = 2.0
EFFECT_PRIOR_PAGES = 8.0
VOTE_SCALE = 1_000_000


def learn_categories(pages: DataFrame, predictions: KeyedTable) -> float | None:
    """Store a predicted category for each held-out or unlabelled page and return the holdout accuracy.

    Each URL feature votes for its most frequent category, weighted by that category's smoothed relative frequency.
    """
    url_parts = F.split("value.address", "/", 5)
    parsed = pages.select(
        "key",
        "value.category",
        F.get(url_parts, 2).alias("authority"),
        F.get(url_parts, 3).alias("step"),
    )
    train_df, predict_df = _train_test_split(parsed, "category")

    prefix_counts = train_df.groupBy("authority", "step", "category").count()
    feature_counts = (
        _explode_hashed_features(prefix_counts)
        .groupBy("feature", "category")
        .agg(F.sum("count").alias("pages"))
    )
    model = feature_counts.groupBy("feature").agg(
        F.min_by("category", F.struct(-F.col("pages"), "category")).alias("vote"),
        (F.max("pages") / (F.sum("pages") + VOTE_PRIOR_PAGES)).alias("confidence"),
    )
    votes = lookup_join(
        _explode_hashed_features(predict_df), materialize(model), ["feature"], "left"
    )
    # Sum in fixed point so that the result does not depend on row order.
    support = F.sum((F.col("confidence") * VOTE_SCALE).cast("bigint")).alias("support")
    vote_totals = (
        votes.repartition("key").groupBy("key", "category", "vote").agg(support)
    )
    predicted = vote_totals.groupBy("key", "category").agg(
        F.max(F.struct("support", "vote"))["vote"].alias("value")
    )

    accuracy = F.avg((F.col("value") == F.col("category")).cast("double"))
    return _save_predictions(
        predicted, "predicted_category", predictions, "accuracy", accuracy
    )


def learn_visits(pages: DataFrame, predictions: KeyedTable) -> float | None:
    """Store the predicted ln(1 + visits) for each held-out or unlabelled page and return the holdout RMSE.

    The model is additive: the global mean plus the smoothed mean residual per category, per path depth and per site,
    fitted in that order.
    """
    url_parts = F.split("value.address", "/")
    visits = F.col("value.access_count")
    factors = {
        "by_category": "value.category",
        "by_depth": F.array_size(url_parts),
        "by_site": _normalise_authority(F.get(url_parts, 2)),
    }
    hashed_factors = [
        F.xxhash64(factor).alias(name) for name, factor in factors.items()
    ]
    with scratch_copy(
        pages.select(
            "key", F.when(visits >= 0, F.log1p(visits)).alias("target"), *hashed_factors
        )
    ) as features:
        global_mean = (
            _train_test_split(features, "target")[0].select(F.avg("target")).first()[0]
        )
        fitted = features.withColumn("value", F.lit(global_mean).cast("double"))
        for name in factors:
            effect = F.sum(F.col("target") - F.col("value")) / (
                F.count("*") + EFFECT_PRIOR_PAGES
            )
            effects = materialize(
                _train_test_split(fitted, "target")[0]
                .groupBy(name)
                .agg(effect.alias("effect"))
            )
            joined = lookup_join(fitted, effects, [name], "left", skewed_like=features)
            fitted = joined.withColumn(
                "value", F.col("value") + F.zeroifnull("effect")
            ).drop("effect")

        rmse = F.sqrt(F.avg((F.col("value") - F.col("target")) ** 2))
        return _save_predictions(
            _train_test_split(fitted, "target")[1],
            "predicted_log_access",
            predictions,
            "error",
            rmse,
        )


def _train_test_split(df: DataFrame, label_col: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into training rows and the remaining held-out or unlabelled rows."""
    is_train = F.col(label_col).isNotNull() & (F.col("key") % HOLDOUT_MODULUS != 0)
    return df.filter(is_train), df.filter(~is_train)


def _save_predictions(
    predicted: DataFrame,
    field: str,
    table: KeyedTable,
    metric_name: str,
    metric_expr: Column,
) -> float | None:
    """Store ``value`` wrapped in a struct, since a prediction may be null, then log and return the holdout metric."""
    checkpointed, metrics = checkpoint_with_metrics(
        predicted, {metric_name: metric_expr}
    )
    table.replace_all(
        checkpointed.select(key_value("key", F.struct(F.col("value").alias(field))))
    )
    log.info("held-out %s of %s: %s", metric_name, field, metrics[metric_name])
    return metrics[metric_name]


def _normalise_authority(authority: Column) -> Column:
    """Lowercase a URL authority and strip the user info, port and any ``www.`` or ``m.`` prefix."""
    return F.regexp_extract(
        F.lower(F.substring_index(authority, "@", -1)),
        r"\A(?:www\.|m\.)?([^:]*[^:.])",
        1,
    )


def _explode_hashed_features(df: DataFrame) -> DataFrame:
    """Replace ``authority`` and ``step`` with one row per hashed ``feature``. The first is a constant bias feature."""
    feature_groups = [(), ("authority",), ("site",), ("step",), ("site", "step")]
    features = F.array(
        *(
            F.xxhash64(F.lit(group_id), *columns)
            for group_id, columns in enumerate(feature_groups)
        )
    )
    with_site = df.withColumn("site", _normalise_authority(F.col("authority")))
    return with_site.withColumn("feature", F.explode(features)).drop(
        "authority", "site", "step"
    )
