"""The combined run log of the two deployed jobs, recording what they published and when."""

from pyspark.sql import DataFrame, SparkSession

from grinboard.sources.tables import stream_statuses
from grinboard.streaming.home import JobHome
from grinboard.streaming.hourly import DEFAULT_HOURLY_OPTIONS, start_hourly_job
from grinboard.streaming.sliding import DEFAULT_SLIDING_OPTIONS, start_sliding_job


def run_log_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run both jobs and return one log entry per hourly batch and per sliding window."""
    hourly_home, sliding_home = (
        JobHome.for_run(spark, folder and f"{folder}/{job}")
        for job in ("hourly", "sliding")
    )
    start_hourly_job(
        stream_statuses(spark, data_dir), hourly_home, DEFAULT_HOURLY_OPTIONS
    ).awaitTermination()
    start_sliding_job(
        stream_statuses(spark, data_dir), sliding_home, DEFAULT_SLIDING_OPTIONS
    ).awaitTermination()
    return hourly_home.run_log().read().union(sliding_home.run_log().read())
