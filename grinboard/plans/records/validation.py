"""Validate and repair caller-supplied messages, whose creation time is a free-form string."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, exists, lit, trim, when

from grinboard.functions.time import (
    hour_start,
    format_utc_hour,
    parse_feed_time,
    parse_iso_time,
    parse_plain_time,
    parse_utc_time,
    format_utc_time,
)
from grinboard.operators.conform import require_columns
from grinboard.schemas import MESSAGE_RECORD_SCHEMA
from grinboard.sinks.files import write_table
from grinboard.sources.tables import read_table
from grinboard.workspace import create_scratch_dir

log = logging.getLogger(__name__)

_PARSERS = {"iso": parse_iso_time, "feed": parse_feed_time, "plain": parse_plain_time}


def filter_valid_timestamps(messages: DataFrame) -> DataFrame:
    """Parse ``created_at`` as a UTC timestamp and drop the messages that fail to parse."""
    require_columns(messages, MESSAGE_RECORD_SCHEMA)
    parsed = messages.withColumn("created_at", parse_utc_time(col("created_at")))
    return parsed.filter(col("created_at").isNotNull())


def report_invalid_timestamps(messages: DataFrame) -> int:
    """Count and log the rows that ``filter_valid_timestamps`` drops; reads only ``created_at``."""
    invalid_count = messages.filter(parse_utc_time(col("created_at")).isNull()).count()
    log.info("%d messages dropped for an unreadable created_at", invalid_count)
    return invalid_count


def with_validation_results(messages: DataFrame) -> DataFrame:
    """Add the parsed ``created_ts`` and a ``verdict``: ``ok``, or the first failed check."""
    require_columns(messages, MESSAGE_RECORD_SCHEMA)
    has_hashtag = exists("hashtags", lambda hashtag: hashtag.isNotNull())
    validation_result = (
        when(coalesce("created_at", lit("")) == "", "missing_time")
        .when(col("created_ts").isNull(), "bad_time")
        .when(col("text").isNull(), "missing_text")
        .when(has_hashtag, "ok")
        .otherwise("no_hashtags")
    )
    parsed = messages.withColumn("created_ts", parse_utc_time(col("created_at")))
    return parsed.withColumn("verdict", validation_result)


def validate_messages(
    messages: DataFrame, path: str, save_mode: str = "error"
) -> tuple[DataFrame, dict[str, int]]:
    """Partition messages into ``path/table=accepted`` and ``path/table=quarantine`` in one pass.

    Returns the rows of both partitions, with their ``verdict``, and the row count per verdict.
    """
    target_table = when(col("verdict") == "ok", "accepted").otherwise("quarantine")
    validated = with_validation_results(messages).withColumn("table", target_table)
    written = write_table(validated, path, "table", save_mode)
    counts = dict(written.groupBy("verdict").count().collect())
    log.info("messages per verdict: %s", counts)
    return written, counts


def message_validation(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    save_mode: str = "error",
) -> DataFrame:
    """Validate all messages and return the results for both accepted and quarantined rows."""
    folder = folder or create_scratch_dir(spark, "validation")
    messages = read_table(spark, data_dir, "messages")
    written, _ = validate_messages(messages, f"{folder}/messages", save_mode)
    return written.select("message_id", "arrived_at", "created_ts", "verdict")


def with_repaired_timestamps(df: DataFrame) -> DataFrame:
    """Add ``created_ts``, parsed from any known ``created_at`` format, and the matched ``form``."""
    text = trim("created_at")
    parsed = df.withColumns({f"_{fmt}": parse(text) for fmt, parse in _PARSERS.items()})
    matched_formats = (when(col(f"_{fmt}").isNotNull(), fmt) for fmt in _PARSERS)
    return parsed.select(
        *df.columns,
        coalesce(*matched_formats, lit("unreadable")).alias("form"),
        coalesce(*(f"_{fmt}" for fmt in _PARSERS)).alias("created_ts"),
    )


def profile_timestamp_formats(messages: DataFrame) -> DataFrame:
    """Return the row count, timestamp and both rankings' hour labels per ``created_at`` value."""
    value_counts = (
        messages.filter(col("created_at").isNotNull())
        .groupBy("created_at")
        .agg(count("*").alias("row_count"))
    )
    return with_repaired_timestamps(value_counts).withColumns(
        {
            "hour_ts": format_utc_time(hour_start("created_ts")),
            "hour_text": format_utc_hour("created_ts"),
        }
    )


def created_at_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table from each raw ``created_at`` string to its parsed timestamp."""
    return profile_timestamp_formats(read_table(spark, data_dir, "messages"))
