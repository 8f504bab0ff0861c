"""Leaderboards based on total smile counts, unlike the two main per-message rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct

from grinboard.functions.hashtags import distinct_hashtags
from grinboard.functions.smiles import (
    ALL_SMILES,
    EMOTICON,
    SMILE_EMOJI,
    contains_any,
    emoticon_count,
)
from grinboard.functions.text import language_code, text_digest
from grinboard.functions.time import HOUR, hour_start, local_day, utc_day
from grinboard.operators.deliveries import explode_hashtags, smiling_statuses
from grinboard.operators.panes import SlidingWindows
from grinboard.operators.ranking import build_leaderboard
from grinboard.options import DEFAULT_TOP_N, require_sliding_window
from grinboard.plans.rankings.sliding import is_english
from grinboard.sources.tables import read_statuses

REPORTING_TIME_ZONES = ("America/New_York", "Asia/Kolkata", "Europe/Berlin")


def rank_hourly_totals(statuses: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Rank hashtags by total ``:)`` count across *distinct* texts, per creation hour.

    Redeliveries and duplicate texts within the hour do not add to the total.
    """
    texts = statuses.filter(contains_any([EMOTICON])).select(
        hour_start("created_at").alias("hour_start"),
        text_digest().alias("digest"),
        emoticon_count().alias("smiles"),
        distinct_hashtags().alias("hashtags"),
    )
    totals = _aggregate_smiles(
        explode_hashtags(texts).distinct(), ["hour_start"], count_as="texts"
    )
    return build_leaderboard(totals, ["hour_start"], "smiles", top_n)


def smile_totals_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly top ten by total smiles, counting each distinct text once."""
    return rank_hourly_totals(read_statuses(spark, data_dir))


def rank_window_totals(
    statuses: DataFrame,
    window_seconds: int = HOUR,
    slide_seconds: int = 600,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Rank hashtags in English statuses by total smile emoji per sliding first-arrival window."""
    require_sliding_window(window_seconds, slide_seconds)
    windows = SlidingWindows(window_seconds, slide_seconds)
    mentions = explode_hashtags(
        smiling_statuses(statuses, markers=SMILE_EMOJI, where=is_english())
    )
    totals = (
        _aggregate_smiles(mentions, [windows.pane_end("arrived_at")])
        .select(windows.each_window_end(), "hashtag", "smiles", "statuses")
        .groupBy("window_end", "hashtag")
        .agg(F.sum("smiles").alias("smiles"), F.sum("statuses").alias("statuses"))
    )
    return build_leaderboard(totals, ["window_end"], "smiles", top_n)


def smile_totals_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten by total smile emoji for one-hour windows sliding every ten minutes."""
    return rank_window_totals(read_statuses(spark, data_dir))


def rank_by_language(statuses: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Rank hashtags by combined ``:)`` and smile emoji count, per UTC day and language."""
    smile_counts = smiling_statuses(
        statuses,
        utc_day("created_at").alias("created_day"),
        language_code().alias("lang_code"),
        markers=ALL_SMILES,
    )
    group_cols = ["created_day", "lang_code"]
    return build_leaderboard(
        _aggregate_smiles(explode_hashtags(smile_counts), group_cols),
        group_cols,
        "smiles",
        top_n,
    )


def happiest_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top ten for each language."""
    return rank_by_language(read_statuses(spark, data_dir))


def rank_by_local_day(
    statuses: DataFrame,
    time_zones: Sequence[str] = REPORTING_TIME_ZONES,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Rank hashtags by total ``:)`` count, per time zone and local calendar day."""
    local_day_structs = [
        struct(
            lit(zone).alias("time_zone"),
            local_day("created_at", zone).alias("local_day"),
        )
        for zone in dict.fromkeys(time_zones)
    ]
    localized = smiling_statuses(statuses, "created_at").select(
        inline(array(*local_day_structs)), "hashtags", "smiles"
    )
    group_cols = ["time_zone", "local_day"]
    return build_leaderboard(
        _aggregate_smiles(explode_hashtags(localized), group_cols).drop("statuses"),
        group_cols,
        "smiles",
        top_n,
    )


def happiest_by_local_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top ten in the New York, Kolkata and Berlin time zones."""
    return rank_by_local_day(read_statuses(spark, data_dir))


def rank_by_authors(statuses: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Rank hashtags per creation hour by distinct smile authors, with the top author's total."""
    hour = hour_start("created_at").alias("hour_start")
    author_stats = (
        explode_hashtags(smiling_statuses(statuses, hour, "author_id"))
        .groupBy("hour_start", "hashtag", "author_id")
        .agg(F.sum("smiles").alias("author_smiles"))
        .groupBy("hour_start", "hashtag")
        .agg(
            count("*").alias("authors"),
            F.sum("author_smiles").alias("smiles"),
            F.max("author_smiles").alias("top_author_smiles"),
        )
    )
    return build_leaderboard(author_stats, ["hour_start"], "authors", top_n)


def one_vote_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly top ten by distinct authors, so no single account can dominate."""
    return rank_by_authors(read_statuses(spark, data_dir))


def _aggregate_smiles(
    mentions: DataFrame, group_cols: Sequence[Column | str], count_as: str = "statuses"
) -> DataFrame:
    return mentions.groupBy(*group_cols, "hashtag").agg(
        F.sum("smiles").alias("smiles"), count("*").alias(count_as)
    )
