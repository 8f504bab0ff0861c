"""Forecast each established hashtag's number of smiling statuses one hour ahead.

The forecast is a weighted sum of four features of the hashtag's history: the last hour, the last
three hours, the last day, and the same time of day on earlier days. The weights are shared by all
hashtags and fitted by least squares. The full history is used, but a hashtag only has rows for the
24 hours after each use, so the cost scales with the number of uses rather than the time span.
"""

import math
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    floor,
    get,
    greatest,
    lead,
    least,
    lit,
    percentile,
    posexplode,
    sequence,
    sin,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from grinboard.functions.time import HOUR, timestamp_literal
from grinboard.operators.deliveries import explode_hashtags, smiling_statuses
from grinboard.plans.learning.holdout import TRAINING_END
from grinboard.sources.tables import read_statuses
from grinboard.workspace import materialize

# The prior weight of each feature. Fitted weights are regularized toward these values.
_PRIOR_WEIGHTS = {
    "last_hour": 0.2,
    "last_hours": 0.1,
    "last_day": 0.3,
    "time_of_day": 0.4,
}


def forecast_smiles(
    statuses: DataFrame, cutoff: datetime, hours_ahead: int = 24, min_smiling: int = 10
) -> DataFrame:
    """Return the ``actual`` count and its ``forecast`` for each hour from ``cutoff`` on.

    Hashtags need ``min_smiling`` smiling statuses before the cutoff, which must be a whole hour.
    Weights are fitted on data before the cutoff, and each forecast uses only preceding hours.
    """
    cutoff_hour, remainder = divmod(int(cutoff.timestamp()), HOUR)
    if remainder:
        raise ValueError(f"cutoff must be a whole hour, got {cutoff}")
    is_past = timestamp_seconds(col("hour") * HOUR) < timestamp_literal(cutoff)
    counts = materialize(
        explode_hashtags(
            smiling_statuses(statuses, _hour_number("created_at").alias("hour"))
        )
        .groupBy("hashtag", "hour")
        .agg(
            count("*").alias("actual"), F.min(_hour_number("arrived_at")).alias("seen")
        )
    )
    # Hours before the feed started contain only a few late-arriving statuses. Count those
    # statuses, but do not treat the hours as observed periods of low activity.
    first_percentile_hour = floor(percentile("hour", 0.01, col("actual")))
    feed_start = least(F.min("seen"), first_percentile_hour, lit(cutoff_hour - 1))
    (first_hour,) = counts.filter(is_past).agg(feed_start).head()
    series = _build_hourly_series(
        counts.drop("seen"), cutoff_hour, hours_ahead, min_smiling
    )
    features = materialize(_with_history_features(series, first_hour))
    is_training_row = is_past & (col("hour") >= first_hour + 24) & (col("last_day") > 0)
    weights = _fit_weights(features.filter(is_training_row))
    forecast = sum(col(feature) * weight for feature, weight in weights.items())
    return features.filter(~is_past).select(
        "hashtag",
        timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
        "actual",
        greatest(forecast, lit(0.0)).alias("forecast"),
    )


def hashtag_smile_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Return one day of hourly forecasts and actual counts for every established hashtag."""
    return forecast_smiles(read_statuses(spark, data_dir), cutoff)


def _hour_number(timestamp_col: str) -> Column:
    return floor(unix_seconds(timestamp_col) / HOUR)


def _build_hourly_series(
    counts: DataFrame, cutoff_hour: int, hours_ahead: int, min_smiling: int
) -> DataFrame:
    """Zero-fill established hashtags' counts for 24 hours after each use and the forecast horizon.

    Each hashtag has at most one row per hour, so hot keys cause only limited skew.
    """
    hour = col("hour")
    hashtag_window = Window.partitionBy("hashtag")
    cutoff_rows = counts.select(
        "hashtag", lit(cutoff_hour).alias("hour"), lit(0).alias("actual")
    )
    horizon_end = lit(cutoff_hour + hours_ahead)
    next_use = lead(hour).over(hashtag_window.orderBy(hour))
    fill_end = least(next_use, when(hour < cutoff_hour, hour + 25), horizon_end)
    return (
        counts.filter(hour < horizon_end)
        .union(cutoff_rows)
        .groupBy("hashtag", "hour")
        .agg(F.sum("actual").alias("actual"))
        .withColumn(
            "past", F.sum(when(hour < cutoff_hour, col("actual"))).over(hashtag_window)
        )
        .withColumn("stop", fill_end)
        .filter(col("past") >= min_smiling)
        .select("hashtag", "actual", posexplode(sequence(hour, col("stop") - 1)))
        .selectExpr("hashtag", "col AS hour", "IF(pos = 0, actual, 0) AS actual")
    )


def _with_history_features(series: DataFrame, first_hour: int) -> DataFrame:
    window = Window.partitionBy("hashtag").orderBy("hour")
    elapsed = greatest(col("hour") - first_hour, lit(1))

    def trailing_mean(hours: int) -> Column:
        total = coalesce(F.sum("actual").over(window.rangeBetween(-hours, -1)), lit(0))
        return total / least(elapsed, lit(hours))

    # Total weight of the elapsed hours: the full days plus the remaining partial day.
    cumulative_weights = np.cumsum(
        [0, *((1 + math.cos(math.tau * lag / 24)) ** 2 for lag in range(1, 25))]
    )
    partial_day_weight = get(
        lit(cumulative_weights.tolist()), (elapsed % 24).cast("int")
    )
    total_weight = (
        floor(elapsed / 24) * float(cumulative_weights[-1]) + partial_day_weight
    )
    features = {
        "last_hour": trailing_mean(1),
        "last_hours": trailing_mean(3),
        "last_day": trailing_mean(24),
        "time_of_day": zeroifnull(_time_of_day_weighted_sum(col("actual"), window))
        / total_weight,
    }
    return series.withColumns(features)


def _time_of_day_weighted_sum(value: Column, window: WindowSpec) -> Column:
    """Sum earlier hours weighted by ``(1 + cos d)^2``, where ``d`` is the daily phase difference.

    The weight expands to ``1.5 + 2 cos d + 0.5 cos 2d``, so a few running sums cover every hour.
    """
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    total = 1.5 * F.sum(value).over(preceding_rows)
    for harmonic, amplitude in ((1, 2.0), (2, 0.5)):
        angle = col("hour") % 24 * (harmonic * math.tau / 24)
        for basis in (cos(angle), sin(angle)):
            total += amplitude * basis * F.sum(value * basis).over(preceding_rows)
    return total


def _fit_weights(training: DataFrame, prior_strength: float = 5.0) -> dict[str, float]:
    """Aggregate the normal equations in Spark and solve them on the driver.

    High-volume hours have higher variance, so they are given less weight.
    """
    precision = 1 / (col("last_day") + 0.3)
    sums = [
        F.sum(col(feature) * col(other) * precision)
        for feature in _PRIOR_WEIGHTS
        for other in (*_PRIOR_WEIGHTS, "actual")
    ]
    equations = np.array(training.agg(*sums).first(), dtype=float).reshape(
        len(_PRIOR_WEIGHTS), -1
    )
    prior = np.column_stack(
        [np.eye(len(_PRIOR_WEIGHTS)), list(_PRIOR_WEIGHTS.values())]
    )
    equations = np.nan_to_num(equations) + prior_strength * prior
    return dict(
        zip(
            _PRIOR_WEIGHTS,
            np.linalg.solve(equations[:, :-1], equations[:, -1]).tolist(),
        )
    )
