"""Run the hourly and sliding ranking jobs on raw feed lines.

An upstream query decodes the lines from all receivers. It forwards statuses, skips keep-alives and
notices, and writes malformed lines to ``quarantine`` so that they cannot fail a job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, transform, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from grinboard.options import DEFAULT_TRIGGER_SECONDS, HourlyOptions, WindowOptions
from grinboard.schemas import LONG, STRING, TABLE_SCHEMAS, TIMESTAMP, record
from grinboard.sources.feed import decode_feed
from grinboard.sources.tables import stream_table
from grinboard.streaming.home import JobHome
from grinboard.streaming.hourly import (
    DEFAULT_HOURLY_OPTIONS,
    read_hourly_results,
    start_hourly_job,
)
from grinboard.streaming.sliding import (
    DEFAULT_SLIDING_OPTIONS,
    read_sliding_results,
    start_sliding_job,
)

_STATUS_SCHEMA = record(
    status_id=LONG,
    arrived_at=TIMESTAMP,
    created_at=TIMESTAMP,
    lang=STRING,
    text=STRING,
    entities=record(hashtags=ArrayType(record(text=STRING))),
)


def start_decoding(
    lines: DataFrame, home: JobHome, trigger_seconds: int = DEFAULT_TRIGGER_SECONDS
) -> StreamingQuery:
    """Start or resume decoding feed lines into statuses, quarantining malformed lines."""
    is_rejected = col("kind") == "rejected"
    entities = transform("hashtags", lambda hashtag: struct(hashtag.alias("text")))
    decoded = decode_feed(lines).withColumns(
        {
            "arrived_at": col("received_at"),
            "entities": struct(entities.alias("hashtags")),
            "payload": when(is_rejected, col("payload")),
        }
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        home.log("statuses", _STATUS_SCHEMA).append(
            batch_df.filter(col("kind") == "status"), batch_id
        )
        rejected = batch_df.filter(is_rejected)
        if not rejected.isEmpty():
            home.log("quarantine", TABLE_SCHEMAS["feed_lines"]).append(
                rejected, batch_id
            )

    return home.start_batches(
        "decoding", decoded.drop("hashtags"), route_batch, trigger_seconds
    )


def stream_decoded_statuses(home: JobHome) -> DataFrame:
    """Return a stream of the statuses written by ``start_decoding``."""
    return home.log("statuses", _STATUS_SCHEMA).stream()


def read_quarantine(home: JobHome) -> DataFrame:
    """Read the quarantined feed lines as they were received."""
    return home.log("quarantine", TABLE_SCHEMAS["feed_lines"]).read()


def hourly_job_from_feed(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    options: HourlyOptions = DEFAULT_HOURLY_OPTIONS,
) -> DataFrame:
    """Run the hourly job on raw feed lines (default: one-hour trigger)."""
    home = JobHome.for_run(spark, folder)
    start_decoding(stream_table(spark, data_dir, "feed_lines"), home).awaitTermination()
    start_hourly_job(stream_decoded_statuses(home), home, options).awaitTermination()
    return read_hourly_results(home).drop("line")


def window_job_from_feed(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    options: WindowOptions = DEFAULT_SLIDING_OPTIONS,
) -> DataFrame:
    """Run the sliding job on raw feed lines (default: one-hour window, ten-minute slide)."""
    home = JobHome.for_run(spark, folder)
    start_decoding(stream_table(spark, data_dir, "feed_lines"), home).awaitTermination()
    start_sliding_job(stream_decoded_statuses(home), home, options).awaitTermination()
    return read_sliding_results(home).drop("line")
