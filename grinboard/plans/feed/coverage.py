"""Measure the share of statuses matching the tracked terms that the rate-limited feed delivered."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, try_divide, when

from grinboard.functions.time import hour_start
from grinboard.sources.feed import with_payload_fields
from grinboard.sources.tables import read_table


def compute_hourly_coverage(lines: DataFrame) -> DataFrame:
    """Return ``delivered`` and ``withheld`` counts and the delivered share per hour of receipt.

    A limit notice reports the cumulative withheld count for its connection, and may be stale.
    The hourly count is therefore the increase in each connection's running maximum.
    """
    is_delivery = col("id").isNotNull()
    per_connection = (
        with_payload_fields(lines)
        .groupBy("connection_id", hour_start("received_at").alias("hour_start"))
        .agg(
            count_if(is_delivery).alias("delivered"),
            F.max(when(~is_delivery, col("withheld"))).alias("highest"),
        )
        .filter((col("delivered") > 0) | col("highest").isNotNull())
    )
    preceding_hours = (
        Window.partitionBy("connection_id")
        .orderBy("hour_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_max = greatest(F.max("highest").over(preceding_hours), lit(0))
    total_matching = col("delivered").cast("double") + col("withheld")
    return (
        per_connection.withColumn(
            "raised_by", greatest("highest", previous_max) - previous_max
        )
        .groupBy("hour_start")
        .agg(
            F.sum("delivered").alias("delivered"), F.sum("raised_by").alias("withheld")
        )
        .withColumn("coverage", try_divide("delivered", total_matching))
    )


def rate_limit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly share of matching statuses present in the captured feed."""
    return compute_hourly_coverage(read_table(spark, data_dir, "feed_lines"))
