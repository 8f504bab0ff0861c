"""Detect gaps in receiver activity. Every line counts as a heartbeat, regardless of content."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, lag, lit, posexplode, when

from grinboard.functions.time import seconds_between, time_bucket_start
from grinboard.operators.ordering import running_total
from grinboard.options import require_at_least
from grinboard.sources.tables import read_table
from grinboard.workspace import materialize

_GAP_KEYS = ["receiver_id", "gap_start"]


def find_gaps(lines: DataFrame, silence_seconds: int = 600) -> DataFrame:
    """Find intervals longer than ``silence_seconds`` in which a receiver got no lines.

    ``reconnected`` is true if no connection has lines at both ends of the gap. ``other_lines``
    counts the lines other receivers got during the gap; zero means the whole feed was down.
    """
    require_at_least(1, silence_seconds=silence_seconds)
    gaps = materialize(_find_gap_intervals(lines, silence_seconds))
    bounds = gaps.select(
        *_GAP_KEYS,
        posexplode(array("gap_start", "gap_end")).alias("end_number", "received_at")
    )
    return gaps.join(_detect_reconnections(lines, bounds), _GAP_KEYS).join(
        _count_lines_in_gaps(lines, bounds), _GAP_KEYS
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps longer than ten minutes and whether other receivers stayed active."""
    return find_gaps(read_table(spark, data_dir, "feed_lines"))


def _find_gap_intervals(lines: DataFrame, silence_seconds: int) -> DataFrame:
    # No gap fits inside a threshold-sized bucket, so only its first and last timestamps matter.
    buckets = lines.groupBy(
        "receiver_id", time_bucket_start("received_at", silence_seconds)
    ).agg(F.min("received_at").alias("gap_end"), F.max("received_at").alias("last_at"))
    window = Window.partitionBy("receiver_id").orderBy("gap_end")
    return (
        buckets.select(
            "receiver_id", lag("last_at").over(window).alias("gap_start"), "gap_end"
        )
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .filter(col("gap_seconds") > silence_seconds)
    )


def _detect_reconnections(lines: DataFrame, bounds: DataFrame) -> DataFrame:
    return (
        lines.join(bounds, ["receiver_id", "received_at"])
        .groupBy(*_GAP_KEYS, "connection_id")
        .agg((F.min("end_number") < F.max("end_number")).alias("at_both_ends"))
        .groupBy(*_GAP_KEYS)
        .agg((~bool_or("at_both_ends")).alias("reconnected"))
    )


def _count_lines_in_gaps(lines: DataFrame, bounds: DataFrame) -> DataFrame:
    """Count the lines in each gap as the difference between cumulative counts at its bounds."""
    # Exact timestamps are needed only in minutes where a gap starts or ends.
    minute = time_bucket_start("received_at", 60).alias("minute")
    boundary_minutes = bounds.select(minute, lit(True).alias("exact")).distinct()
    timestamp = when(col("exact"), col("received_at")).otherwise(col("minute"))
    counts = (
        lines.select("received_at", minute)
        .join(boundary_minutes, "minute", "left")
        .groupBy(timestamp.alias("received_at"))
        .count()
    )
    cumulative = running_total(counts, [], ["received_at"], "count", "so_far")
    signed_count = when(col("end_number") == 0, -col("so_far")).otherwise(
        col("so_far") - col("count")
    )
    return (
        bounds.join(cumulative, "received_at")
        .groupBy(*_GAP_KEYS)
        .agg(F.sum(signed_count).alias("other_lines"))
    )
