"""Profile micro-batch sizes for different trigger intervals."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, struct

from grinboard.functions.time import seconds_between, time_bucket_end, time_bucket_start
from grinboard.options import require_at_least
from grinboard.sources.tables import read_statuses

CANDIDATE_TRIGGERS = (10, 60, 150, 200, 600, 3600)


def compute_load_per_trigger(
    statuses: DataFrame, triggers: Sequence[int] = CANDIDATE_TRIGGERS
) -> DataFrame:
    """Return non-empty and empty batch counts and batch sizes per trigger interval in seconds.

    A job keeps up only if it can process ``peak_rows`` within one trigger interval.
    """
    require_at_least(1, trigger_seconds=min(triggers, default=0))
    # Pre-aggregate at the GCD of the trigger intervals so deliveries are counted only once.
    grain = time_bucket_start("arrived_at", math.gcd(*triggers)).alias("grain")
    trigger = col("trigger_seconds")
    total_batches = (
        seconds_between(F.min("batch_end"), F.max("batch_end")) / trigger + 1
    )
    return (
        statuses.groupBy(grain)
        .count()
        .withColumn("trigger_seconds", explode(lit(sorted(set(triggers)))))
        .groupBy(trigger, time_bucket_end("grain", trigger).alias("batch_end"))
        .agg(F.sum("count").alias("rows"))
        .groupBy(trigger)
        .agg(
            count("*").alias("batches"),
            (total_batches.cast("long") - count("*")).alias("empty_batches"),
            avg("rows").alias("mean_rows"),
            F.max("rows").alias("peak_rows"),
            F.min(struct(-col("rows"), "batch_end"))["batch_end"].alias(
                "peak_batch_end"
            ),
        )
    )


def trigger_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean and peak batch size for each candidate trigger, to help size a job."""
    return compute_load_per_trigger(read_statuses(spark, data_dir))
