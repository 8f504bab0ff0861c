"""Ranking of hashtags by per-message emoji count over sliding windows of arrival time.

The ranking covers (creation hour, hashtag) *keys*. Each key takes the emoji count of its first
message in the window; later messages do not affect it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from grinboard.functions.hashtags import entity_hashtags
from grinboard.functions.smiles import SMILE_EMOJI, contains_any, count_markers
from grinboard.functions.time import hour_start
from grinboard.operators.conform import require_columns
from grinboard.operators.deliveries import explode_hashtags
from grinboard.operators.ordering import number_rows
from grinboard.operators.panes import (
    KEY_COLUMNS,
    SlidingWindows,
    first_count,
    key_label,
    key_order,
)
from grinboard.options import (
    DEFAULT_TRIGGER_SECONDS,
    DEFAULT_WINDOW_SECONDS,
    require_sliding_window,
)
from grinboard.plans.records.validation import (
    filter_valid_timestamps,
    report_invalid_timestamps,
)
from grinboard.schemas import LONG, TIMESTAMP, record
from grinboard.sinks.files import write_table
from grinboard.sources.tables import read_statuses, read_table
from grinboard.workspace import create_scratch_dir

# The terms that the sliding job requests from the feed, and the language it filters on.
TRACKED_TERMS = ("#",)
LANGUAGE = "en"


def is_english() -> Column:
    """Check that ``lang`` is exactly ``en``. Regional and uppercase variants do not match."""
    return col("lang") == LANGUAGE


def extract_emoji_mentions(
    records: DataFrame,
    id_column: str,
    hashtags: Column,
    *extra_cols: str,
    markers: Sequence[str] = SMILE_EMOJI,
) -> DataFrame:
    """Return a key and ``count_smiles`` per non-null hashtag of each record containing a marker."""
    mentions = records.filter(contains_any(markers)).select(
        *extra_cols,
        "arrived_at",
        col(id_column).alias("row_id"),
        hour_start("created_at").alias("hour_start"),
        count_markers(markers).alias("count_smiles"),
        hashtags.alias("hashtags"),
    )
    return explode_hashtags(mentions).filter(col("hashtag").isNotNull())


def extract_english_mentions(statuses: DataFrame, *extra_cols: str) -> DataFrame:
    """Apply ``extract_emoji_mentions`` to every delivery of an English status."""
    return extract_emoji_mentions(
        statuses.filter(is_english()), "status_id", entity_hashtags(), *extra_cols
    )


def rank_messages_by_window(
    messages: DataFrame,
    window_seconds: int = DEFAULT_WINDOW_SECONDS,
    slide_seconds: int = DEFAULT_TRIGGER_SECONDS,
    top_n: int | None = None,
    markers: Sequence[str] = SMILE_EMOJI,
) -> DataFrame:
    """Rank each window's keys for messages in any language, optionally limited to ``top_n``.

    Messages with an invalid ``created_at`` are dropped; ``report_invalid_timestamps`` counts
    them.
    """
    require_sliding_window(window_seconds, slide_seconds)
    require_columns(messages, record(message_id=LONG, arrived_at=TIMESTAMP))
    windows = SlidingWindows(window_seconds, slide_seconds)
    valid_messages = filter_valid_timestamps(messages)
    panes = windows.first_per_pane(
        extract_emoji_mentions(
            valid_messages, "message_id", col("hashtags"), markers=markers
        )
    )
    if top_n is None:
        ranked = number_rows(
            windows.first_per_window(panes), ["window_end"], key_order()
        )
    else:
        ranked = windows.top_per_window(panes, top_n)
    return ranked.select(
        "window_end", col("place").cast("int"), key_label(), "count_smiles"
    )


def happiest_by_window(
    spark: SparkSession,
    data_dir: str,
    window_seconds: int = 300,
    slide_seconds: int = 150,
) -> DataFrame:
    """Return the full ranking of keys for each window of messages."""
    messages = read_table(spark, data_dir, "messages")
    ranking = rank_messages_by_window(messages, window_seconds, slide_seconds)
    report_invalid_timestamps(messages)
    return ranking


def export_sorted_keys(
    statuses: DataFrame, path: str, save_mode: str = "error"
) -> DataFrame:
    """Rank the full history as one window and write files whose names sort in rank order."""
    key_counts = (
        extract_english_mentions(statuses).groupBy(*KEY_COLUMNS).agg(first_count())
    )
    ranked = number_rows(key_counts, [], key_order()).select(
        "place", key_label(), "count_smiles"
    )
    return write_table(ranked, path, save_mode=save_mode)


def sorted_key_export(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    save_mode: str = "error",
) -> DataFrame:
    """Export all keys from English statuses with their global rank and read the result back."""
    folder = folder or create_scratch_dir(spark, "sorted-keys")
    return export_sorted_keys(
        read_statuses(spark, data_dir), f"{folder}/listing", save_mode
    )
