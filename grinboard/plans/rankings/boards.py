"""Hourly leaderboards and how they change.

An hourly leaderboard lists the top ten hashtags by total ``:)`` count across the deduplicated
statuses created in that UTC hour.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    size,
    unix_seconds,
    when,
)

from grinboard.functions.smiles import ALL_SMILES, contains_any, emoji_count
from grinboard.functions.time import HOUR, hour_start, add_seconds
from grinboard.operators.deliveries import (
    explode_hashtags,
    smiling_statuses,
    tagged_statuses,
)
from grinboard.operators.ranking import build_leaderboard
from grinboard.options import DEFAULT_TOP_N
from grinboard.sources.tables import read_statuses


def select_leaderboard_statuses(statuses: DataFrame) -> DataFrame:
    """Select leaderboard-eligible statuses, with ``hour_start``, ``hashtags`` and ``smiles``."""
    return smiling_statuses(statuses, hour_start("created_at").alias("hour_start"))


def build_hourly_leaderboards(
    eligible_statuses: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank hashtags per hour from the output of ``select_leaderboard_statuses``.

    The result has the columns ``hour_start``, ``place``, ``hashtag`` and ``smiles``.
    """
    mentions = explode_hashtags(eligible_statuses)
    totals = mentions.groupBy("hour_start", "hashtag").agg(
        F.sum("smiles").alias("smiles")
    )
    return build_leaderboard(totals, ["hour_start"], "smiles", top_n)


def compute_rank_changes(leaderboards: DataFrame) -> DataFrame:
    """Label rank changes since the previous clock hour as ``new``, ``dropped``, ``up``, etc."""
    place = col("place")
    previous_place = col("previous_place")
    movement = (
        when(previous_place.isNull(), "new")
        .when(place.isNull(), "dropped")
        .when(place < previous_place, "up")
        .when(place > previous_place, "down")
        .otherwise("same")
    )
    return (
        leaderboards.withColumn("age", explode(lit([0, HOUR])))
        .groupBy(add_seconds("hour_start", col("age")).alias("hour_start"), "hashtag")
        .agg(
            F.min(when(col("age") == 0, place)).alias("place"),
            F.min(when(col("age") == HOUR, place)).alias("previous_place"),
        )
        .withColumn("board_size", count("place").over(Window.partitionBy("hour_start")))
        .filter(col("board_size") > 0)
        .select(
            "hour_start",
            "hashtag",
            "place",
            "previous_place",
            movement.alias("movement"),
        )
    )


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries, exits and rank changes of each hourly leaderboard."""
    return compute_rank_changes(
        build_hourly_leaderboards(
            select_leaderboard_statuses(read_statuses(spark, data_dir))
        )
    )


def find_leaderboard_streaks(leaderboards: DataFrame) -> DataFrame:
    """Find each streak of consecutive clock hours in which a hashtag is on the leaderboard."""
    row_number = F.row_number().over(
        Window.partitionBy("hashtag").orderBy("hour_start")
    )
    # Gaps and islands: hour minus row number is constant within a streak, so it identifies it.
    streak_id = unix_seconds("hour_start") - row_number.cast("long") * HOUR
    return (
        leaderboards.withColumn("run", streak_id)
        .groupBy("hashtag", "run")
        .agg(
            F.min("hour_start").alias("first_hour"),
            count("*").alias("hour_count"),
            F.min("place").alias("best_place"),
            F.sum("smiles").alias("smiles"),
        )
        .drop("run")
    )


def leaderboard_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's streaks of consecutive hours in the hourly top ten."""
    return find_leaderboard_streaks(
        build_hourly_leaderboards(
            select_leaderboard_statuses(read_statuses(spark, data_dir))
        )
    )


def compare_smile_kinds(statuses: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the leaders of each hour's ``:)`` and emoji leaderboards, and their overlap."""
    eligible_statuses = tagged_statuses(
        statuses,
        hour_start("created_at").alias("hour_start"),
        emoji_count().alias("emoji"),
        where=contains_any(ALL_SMILES),
    )
    totals = (
        explode_hashtags(eligible_statuses)
        .groupBy("hour_start", "hashtag")
        .agg(F.sum("smiles").alias("emoticon"), F.sum("emoji").alias("emoji"))
        .unpivot(["hour_start", "hashtag"], ["emoticon", "emoji"], "kind", "smiles")
        .filter(col("smiles") > 0)
    )
    union_size = size(collect_set("hashtag"))
    intersection_size = count("*") - union_size
    return (
        build_leaderboard(totals, ["hour_start", "kind"], "smiles", top_n)
        .groupBy("hour_start")
        .agg(
            _top_hashtag("emoticon"),
            _top_hashtag("emoji"),
            intersection_size.alias("on_both"),
            (intersection_size / union_size).alias("agreement"),
        )
    )


def emoticon_emoji_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly Jaccard similarity of the top ten hashtags by emoticon and by emoji."""
    return compare_smile_kinds(read_statuses(spark, data_dir))


def _top_hashtag(kind: str) -> Column:
    is_leader = (col("kind") == kind) & (col("place") == 1)
    return F.min(when(is_leader, col("hashtag"))).alias(f"{kind}_leader")
