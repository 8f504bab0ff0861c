"""Hourly ranking of hashtags by per-message ``:)`` count, grouped by creation hour.

The ranking covers distinct (hashtag, smile count) pairs, each from a *single* message. Counts are
not summed, so a hashtag can appear at several ranks and duplicate messages have no effect.
"""

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    current_timestamp,
    explode,
    lit,
    substring_index,
    when,
)

from grinboard.functions.hashtags import entity_hashtags
from grinboard.functions.smiles import EMOTICON, contains_any, count_markers
from grinboard.functions.time import (
    HOUR,
    hour_start,
    timestamp_literal,
    on_utc_day,
    add_seconds,
    time_bucket_end,
    format_utc_time,
)
from grinboard.operators.deliveries import explode_hashtags
from grinboard.operators.ranking import leaderboard_order, top_n_per_group
from grinboard.options import DEFAULT_TOP_N
from grinboard.plans.records.validation import (
    filter_valid_timestamps,
    report_invalid_timestamps,
)
from grinboard.schemas import INT, LONG, STRING, record
from grinboard.sources.tables import read_statuses, read_table
from grinboard.workspace import create_scratch_dir

# The terms that the hourly job requests from the feed.
TRACKED_TERMS = ("#", EMOTICON)

# Default reference time for ``happiest_by_hour``.
REPORT_REFERENCE_TIME = datetime(2024, 3, 31, 10, 30, tzinfo=timezone.utc)

RANKING_SCHEMA = record(hour_ts=STRING, place=INT, hashtag=STRING, count_smiles=LONG)


def is_recent(clock: Column) -> Column:
    """Check that ``created_at`` is at most an hour before ``clock``. Future timestamps pass."""
    return col("created_at") >= add_seconds(clock, -HOUR)


def extract_smile_mentions(
    records: DataFrame,
    hashtags: Column,
    *extra_cols: Column | str,
    marker: str = EMOTICON,
) -> DataFrame:
    """Explode records containing ``marker`` into one row per hashtag, with hour and smile count."""
    return explode_hashtags(
        records.filter(contains_any([marker])).select(
            *extra_cols,
            hour_start("created_at").alias("hour_start"),
            count_markers([marker]).alias("count_smiles"),
            hashtags.alias("hashtags"),
        )
    )


def rank_mentions(
    mentions: DataFrame, top_n: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``top_n`` distinct (hashtag, count) pairs per ``group_cols`` and hour."""
    pairs = mentions.select(
        *group_cols, "hour_start", "hashtag", "count_smiles"
    ).distinct()
    ranked = top_n_per_group(
        pairs,
        [*group_cols, "hour_start"],
        leaderboard_order("count_smiles", "hashtag"),
        top_n,
    )
    return ranked.withColumn("hour_ts", format_utc_time("hour_start")).select(
        *group_cols, *RANKING_SCHEMA.fieldNames()
    )


def rank_messages_by_hour(
    messages: DataFrame,
    clock: datetime | None = None,
    top_n: int = DEFAULT_TOP_N,
    marker: str = EMOTICON,
) -> DataFrame:
    """Rank one batch of messages as of ``clock``, which defaults to the current time.

    Messages created more than an hour before ``clock`` are dropped, as are those with an invalid
    ``created_at``; ``report_invalid_timestamps`` counts the latter.
    """
    reference_time = current_timestamp() if clock is None else timestamp_literal(clock)
    recent = filter_valid_timestamps(messages).filter(is_recent(reference_time))
    return rank_mentions(
        extract_smile_mentions(recent, col("hashtags"), marker=marker), top_n
    )


def happiest_by_hour(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = REPORT_REFERENCE_TIME,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top hashtags per creation hour for messages that are recent as of ``clock``."""
    messages = read_table(spark, data_dir, "messages")
    ranking = rank_messages_by_hour(messages, clock, top_n)
    report_invalid_timestamps(messages)
    return ranking


def backfill_rankings(
    statuses: DataFrame, path: str, day: date | None = None, top_n: int = DEFAULT_TOP_N
) -> None:
    """Write rankings of all statuses, including late arrivals, partitioned by UTC creation day.

    If ``day`` is given, recompute and overwrite only that day's partition.
    """
    if day is not None:
        statuses = statuses.filter(on_utc_day("created_at", day))
    ranking = rank_mentions(extract_smile_mentions(statuses, entity_hashtags()), top_n)
    if day is not None:
        ranking.write.mode("overwrite").parquet(f"{path}/created_day={day.isoformat()}")
        return
    (
        ranking.withColumn("created_day", substring_index("hour_ts", " ", 1))
        .hint("rebalance", "created_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("created_day")
        .parquet(path)
    )


def read_backfilled_rankings(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``backfill_rankings``."""
    return (
        spark.read.schema(RANKING_SCHEMA)
        .parquet(path)
        .select(RANKING_SCHEMA.fieldNames())
    )


def happiest_by_hour_backfill(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Backfill the hourly top ten for the full history or one ``day``, and return the table."""
    folder = folder or create_scratch_dir(spark, "hourly-backfill")
    backfill_rankings(read_statuses(spark, data_dir), folder, day)
    return read_backfilled_rankings(spark, folder)


def compare_live_with_backfill(
    statuses: DataFrame, trigger_seconds: int = HOUR, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return pairs ranked differently by a backfill and the live job, which drops late rows."""
    seen_live = is_recent(time_bucket_end("arrived_at", trigger_seconds)).alias(
        "seen_live"
    )
    key_cols = ["hour_start", "hashtag", "count_smiles"]
    live_flags = when(col("seen_live"), lit([False, True])).otherwise(lit([False]))
    candidates = (
        extract_smile_mentions(statuses, entity_hashtags(), seen_live)
        .filter(col("hashtag").isNotNull())
        .groupBy(key_cols)
        .agg(bool_or("seen_live").alias("seen_live"))
        .withColumn("live", explode(live_flags))
    )
    return (
        top_n_per_group(
            candidates,
            ["hour_start", "live"],
            leaderboard_order("count_smiles", "hashtag"),
            top_n,
        )
        .groupBy(key_cols)
        .agg(
            F.min(when(col("live"), col("place"))).alias("live_place"),
            F.min(when(~col("live"), col("place"))).alias("backfill_place"),
        )
        .filter(~col("live_place").eqNullSafe(col("backfill_place")))
    )


def live_versus_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank differences caused by dropping late statuses on an hourly trigger."""
    return compare_live_with_backfill(read_statuses(spark, data_dir))
