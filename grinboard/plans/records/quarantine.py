"""Repair and reprocess quarantined messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col

from grinboard.functions.time import format_utc_time
from grinboard.operators.ranking import build_leaderboard
from grinboard.options import DEFAULT_TOP_N
from grinboard.plans.rankings.hourly import extract_smile_mentions
from grinboard.plans.records.validation import (
    validate_messages,
    with_repaired_timestamps,
)
from grinboard.sources.tables import read_table
from grinboard.workspace import create_scratch_dir


def rank_with_repairs(
    validation_results: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Compute the hourly ranking from valid messages and those with repairable timestamps.

    ``validation_results`` holds the rows written by ``validate_messages``. A (hashtag, count) pair
    is flagged as ``recovered`` if it occurs only in repaired messages.
    """
    valid_messages = validation_results.filter(col("verdict") == "ok")
    repaired = with_repaired_timestamps(
        validation_results.filter(col("verdict") == "bad_time").drop("created_ts")
    )
    combined = valid_messages.unionByName(
        repaired.filter(col("form") != "unreadable").drop("form")
    )
    timestamped = combined.withColumn("created_at", col("created_ts"))
    pairs = (
        extract_smile_mentions(timestamped, col("hashtags"), "verdict")
        .groupBy("hour_start", "hashtag", "count_smiles")
        .agg(bool_and(col("verdict") != "ok").alias("recovered"))
    )
    ranked = build_leaderboard(pairs, ["hour_start"], "count_smiles", top_n)
    return ranked.select(
        format_utc_time("hour_start").alias("hour_ts"), *ranked.columns[1:]
    )


def quarantine_replay(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the hourly top ten after repairing invalid timestamps, flagging recovered entries.

    Tables that ``message_validation`` wrote to ``folder`` are reused as is. Messages are validated
    first only if those tables do not exist.
    """
    path = f"{folder or create_scratch_dir(spark, 'validation')}/messages"
    validation_results, _ = validate_messages(
        read_table(spark, data_dir, "messages"), path, "ignore"
    )
    return rank_with_repairs(validation_results)
