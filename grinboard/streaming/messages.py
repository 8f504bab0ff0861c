"""Hourly and sliding-window rankings over a stream of caller-supplied messages.

Unlike the status jobs, these do not filter by tracked term or language. Messages whose creation
time cannot be parsed are excluded; Spark reports their count in each micro-batch's progress as
the observed metric ``messages.unreadable``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from grinboard.functions.time import parse_utc_time
from grinboard.operators.conform import require_columns
from grinboard.options import HourlyOptions, WindowOptions
from grinboard.schemas import MESSAGE_RECORD_SCHEMA
from grinboard.sources.tables import stream_table
from grinboard.streaming.home import JobHome
from grinboard.streaming.hourly import (
    DEFAULT_HOURLY_OPTIONS,
    read_hourly_results,
    start_hourly_ranking,
)
from grinboard.streaming.sliding import (
    DEFAULT_SLIDING_OPTIONS,
    read_sliding_results,
    start_sliding_ranking,
)


def start_hourly_messages(
    messages: DataFrame, home: JobHome, options: HourlyOptions = HourlyOptions()
) -> StreamingQuery:
    """Start or resume the hourly ranking of each batch of messages."""
    has_valid_time = col("created_at").isNotNull()
    return start_hourly_ranking(
        _parse_created_at(messages), col("hashtags"), has_valid_time, home, options
    )


def start_sliding_messages(
    messages: DataFrame, home: JobHome, options: WindowOptions = WindowOptions()
) -> StreamingQuery:
    """Start or resume the sliding-window ranking of messages."""
    hashtags = when(col("created_at").isNotNull(), col("hashtags"))
    return start_sliding_ranking(
        _parse_created_at(messages), "message_id", hashtags, home, options
    )


def hourly_job_from_messages(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    options: HourlyOptions = DEFAULT_HOURLY_OPTIONS,
) -> DataFrame:
    """Run the hourly job on messages (one-hour trigger by default) and return its results."""
    home = JobHome.for_run(spark, folder)
    messages = stream_table(spark, data_dir, "messages")
    start_hourly_messages(messages, home, options).awaitTermination()
    return read_hourly_results(home)


def window_job_from_messages(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    options: WindowOptions = DEFAULT_SLIDING_OPTIONS,
) -> DataFrame:
    """Run the sliding job on messages and return its results.

    By default, the window is one hour long and slides every ten minutes.
    """
    home = JobHome.for_run(spark, folder)
    messages = stream_table(spark, data_dir, "messages")
    start_sliding_messages(messages, home, options).awaitTermination()
    return read_sliding_results(home)


def _parse_created_at(messages: DataFrame) -> DataFrame:
    """Parse ``created_at`` as a timestamp, setting unparseable values to null."""
    require_columns(messages, MESSAGE_RECORD_SCHEMA)
    parsed = messages.withColumn("created_at", parse_utc_time(col("created_at")))
    return parsed.observe(
        "messages", count_if(col("created_at").isNull()).alias("unreadable")
    )
