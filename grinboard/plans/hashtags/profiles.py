"""Per-hashtag metrics over deduplicated statuses, counting each ``:)`` as a smile."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    lit,
    sqrt,
    unix_seconds,
    when,
)

from grinboard.functions.time import HOUR, hour_start
from grinboard.operators.deliveries import (
    explode_hashtags,
    smiling_statuses,
    tagged_statuses,
)
from grinboard.sources.tables import read_statuses


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Return the lower bound of the Wilson score interval, which penalizes small samples."""
    rate = successes / trials
    correction = z * z / trials
    margin = z * sqrt((rate * (1 - rate) + correction / 4) / trials)
    return when(successes == 0, 0.0).otherwise(
        (rate + correction / 2 - margin) / (1 + correction)
    )


def compute_smile_rates(statuses: DataFrame) -> DataFrame:
    """Compute each hashtag's share of smiling statuses and its Wilson lower bound."""
    smiling = col("smiling")
    total = col("statuses")
    return (
        explode_hashtags(tagged_statuses(statuses))
        .groupBy("hashtag")
        .agg(count("*").alias("statuses"), count_if(col("smiles") > 0).alias("smiling"))
        .withColumns(
            {"rate": smiling / total, "lower_bound": wilson_lower_bound(smiling, total)}
        )
    )


def hashtag_smile_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hashtags by smile rate, without rewarding raw volume or very small samples."""
    return compute_smile_rates(read_statuses(spark, data_dir))


def find_trends(
    statuses: DataFrame, baseline_hours: int = 24, factor: int = 4, min_smiling: int = 2
) -> DataFrame:
    """Find hours in which a hashtag's smiling status count is at least ``factor`` times its baseline.

    The baseline is the mean over the preceding ``baseline_hours``; hours without data count as zero.
    """
    baseline_window = (
        Window.partitionBy("hashtag")
        .orderBy(unix_seconds("hour_start"))
        .rangeBetween(-baseline_hours * HOUR, -1)
    )
    smiling = col("smiling")
    prior = col("prior_smiling")
    baseline = prior / baseline_hours
    return (
        explode_hashtags(
            smiling_statuses(statuses, hour_start("created_at").alias("hour_start"))
        )
        .groupBy("hour_start", "hashtag")
        .agg(count("*").alias("smiling"))
        .withColumn(
            "prior_smiling", coalesce(F.sum(smiling).over(baseline_window), lit(0))
        )
        .filter((smiling >= min_smiling) & (smiling * baseline_hours >= prior * factor))
        .withColumn("score", (smiling - baseline) / sqrt(baseline + 1))
    )


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a hashtag's smiling statuses spike above its 24-hour baseline."""
    return find_trends(read_statuses(spark, data_dir))


def compute_lifecycles(statuses: DataFrame) -> DataFrame:
    """Return each hashtag's first and last use, peak hour, and smiles before, during and after it."""
    hour = col("hour_start")
    peak = col("peak_hour")
    phases = {"before": hour < peak, "during": hour == peak, "after": hour > peak}
    peak_window = Window.partitionBy("hashtag").orderBy(desc("statuses"), hour)
    return (
        explode_hashtags(tagged_statuses(statuses, "created_at"))
        .groupBy("hashtag", hour_start("created_at").alias("hour_start"))
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            count("*").alias("statuses"),
            F.sum("smiles").alias("smiles"),
        )
        .withColumn("peak_hour", first(hour).over(peak_window))
        .groupBy("hashtag")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            count("*").alias("active_hours"),
            F.min(peak).alias("peak_hour"),
            F.max("statuses").alias("peak_statuses"),
            *(
                F.sum(when(in_phase, col("smiles")).otherwise(0)).alias(
                    f"smiles_{phase}"
                )
                for phase, in_phase in phases.items()
            ),
        )
    )


def hashtag_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifecycle metrics for every hashtag."""
    return compute_lifecycles(read_statuses(spark, data_dir))
