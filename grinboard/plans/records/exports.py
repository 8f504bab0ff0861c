"""Export flat records for downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from grinboard.functions.hashtags import entity_hashtags
from grinboard.functions.smiles import emoji_count
from grinboard.functions.time import format_utc_hour, format_iso_time
from grinboard.operators.conform import conform_to_schema, conform_descending
from grinboard.plans.rankings.hourly import extract_smile_mentions
from grinboard.plans.records.validation import filter_valid_timestamps
from grinboard.schemas import (
    HOUR_COUNT_RECORD_SCHEMA,
    STATUS_RECORD_SCHEMA,
    TEXT_COUNT_RECORD_SCHEMA,
)
from grinboard.sinks.files import read_csv, read_json, write_csv, write_json
from grinboard.sources.tables import read_statuses, read_table
from grinboard.workspace import create_scratch_dir


def to_status_records(statuses: DataFrame) -> DataFrame:
    """Flatten each delivery, with hashtags as a plain array and ``created_at`` as an ISO string."""
    flattened_cols = {
        "hashtags": entity_hashtags(),
        "created_at": format_iso_time("created_at"),
    }
    return conform_to_schema(statuses.withColumns(flattened_cols), STATUS_RECORD_SCHEMA)


def status_records_export(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    save_mode: str = "error",
) -> DataFrame:
    """Export one flat record per delivery as JSON Lines and read the result back."""
    folder = folder or create_scratch_dir(spark, "status-records")
    write_json(
        to_status_records(read_statuses(spark, data_dir)),
        f"{folder}/records",
        save_mode,
    )
    return read_json(spark, f"{folder}/records", STATUS_RECORD_SCHEMA)


def compute_text_counts(messages: DataFrame) -> DataFrame:
    """Compute hour and smile emoji count per message with a valid timestamp and non-null text."""
    text_counts = (
        filter_valid_timestamps(messages)
        .filter(col("text").isNotNull())
        .withColumns(
            {"hour_ts": format_utc_hour("created_at"), "count_smiles": emoji_count()}
        )
    )
    return conform_descending(text_counts, TEXT_COUNT_RECORD_SCHEMA)


def text_count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-message emoji counts, with columns sorted by name in descending order."""
    return compute_text_counts(read_table(spark, data_dir, "messages"))


def compute_hour_counts(messages: DataFrame) -> DataFrame:
    """Return all distinct (hour, hashtag, count) hourly ranking candidates, regardless of age."""
    mentions = extract_smile_mentions(
        filter_valid_timestamps(messages), col("hashtags")
    ).distinct()
    return conform_to_schema(
        mentions.withColumnRenamed("hour_start", "hour_ts"), HOUR_COUNT_RECORD_SCHEMA
    )


def export_hour_counts(
    messages: DataFrame, path: str, save_mode: str = "error"
) -> DataFrame:
    """Write ``compute_hour_counts`` output as CSV using ``save_mode``, then read ``path`` back."""
    write_csv(compute_hour_counts(messages), path, save_mode)
    return read_csv(messages.sparkSession, path, HOUR_COUNT_RECORD_SCHEMA)


def hourly_counts_csv_export(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    save_mode: str = "overwrite",
) -> DataFrame:
    """Refresh the CSV export using ``save_mode`` and return its contents.

    If ``folder`` is omitted, there is no existing export to refresh, so one is created first.
    """
    messages = read_table(spark, data_dir, "messages")
    path = f"{folder or create_scratch_dir(spark, 'hour-counts')}/hour_counts"
    if folder is None:
        export_hour_counts(messages, path)
    return export_hour_counts(messages, path, save_mode)
