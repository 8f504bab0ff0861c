"""Measure the delay between status creation and arrival."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from grinboard.functions.smiles import emoticon_count
from grinboard.functions.time import hour_start, seconds_between, utc_day
from grinboard.operators.deliveries import deduplicate_deliveries
from grinboard.sources.tables import read_statuses

CANDIDATE_WATERMARK_DELAYS = (0, 10, 60, 600, 3600, 21600)

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_loss_per_watermark(
    statuses: DataFrame, thresholds: Sequence[int] = CANDIDATE_WATERMARK_DELAYS
) -> DataFrame:
    """Count late statuses and smiles per arrival day and watermark delay threshold in seconds."""
    deduplicated = deduplicate_deliveries(
        statuses, _arrival_delay(), emoticon_count().alias("smiles")
    )
    losses = [
        struct(
            lit(threshold).alias("wait_seconds"),
            count_if(col("delay") > threshold).alias("late_statuses"),
            F.sum(when(col("delay") > threshold, col("smiles")).otherwise(0)).alias(
                "late_smiles"
            ),
        )
        for threshold in thresholds
    ]
    return (
        deduplicated.groupBy(utc_day("arrived_at").alias("arrival_day"))
        .agg(count("*").alias("statuses"), array(*losses).alias("losses"))
        .select("arrival_day", "statuses", inline("losses"))
        .select(
            "arrival_day", "wait_seconds", "statuses", "late_statuses", "late_smiles"
        )
        .withColumn("late_share", col("late_statuses") / col("statuses"))
    )


def watermark_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late data each candidate watermark would drop, to help choose one."""
    return compute_loss_per_watermark(read_statuses(spark, data_dir))


def compute_delay_quantiles(statuses: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate the median and tail delays of all deliveries per arrival hour, in seconds.

    A quantile's rank error is at most ``1 / accuracy`` of the hour's rows. The delivery count
    and maximum delay are exact.
    """
    estimates = percentile_approx(_arrival_delay(), list(_QUANTILES.values()), accuracy)
    return statuses.groupBy(hour_start("arrived_at").alias("arrival_hour")).agg(
        count("*").alias("deliveries"),
        *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES)),
        F.max(_arrival_delay()).alias("max_delay"),
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly feed freshness as approximate arrival delay quantiles."""
    return compute_delay_quantiles(read_statuses(spark, data_dir))


def _arrival_delay() -> Column:
    return seconds_between("created_at", "arrived_at").alias("delay")
