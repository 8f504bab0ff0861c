"""Hourly ranking that includes the source status for each entry."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct

from grinboard.operators.deliveries import explode_hashtags, with_delivery_columns
from grinboard.options import DEFAULT_TOP_N, require_at_least
from grinboard.plans.rankings.boards import select_leaderboard_statuses
from grinboard.sources.tables import read_statuses
from grinboard.workspace import materialize


def rank_with_evidence(statuses: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Rank each hour's hashtags by their highest per-status ``:)`` count. Ties share a rank."""
    require_at_least(1, top_n=top_n)
    sort_key = struct(
        (-col("smiles")).alias("order"), "status_id", "arrived_at", "smiles"
    )
    top_statuses = materialize(
        explode_hashtags(select_leaderboard_statuses(statuses))
        .groupBy("hour_start", "hashtag")
        .agg(F.min(sort_key).alias("best"))
        .select(
            "hour_start", "hashtag", "best.smiles", "best.status_id", "best.arrived_at"
        )
    )
    # Any number of hashtags can tie, so compute ranks per smile count rather than per hashtag.
    higher_counts_window = (
        Window.partitionBy("hour_start")
        .orderBy(desc("smiles"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = coalesce(F.sum("count").over(higher_counts_window), lit(0)) + 1
    ranks = (
        top_statuses.groupBy("hour_start", "smiles")
        .count()
        .select("hour_start", "smiles", rank.alias("place"))
        .filter(col("place") <= top_n)
    )
    ranked = materialize(top_statuses.join(ranks, ["hour_start", "smiles"]))
    return with_delivery_columns(ranked, statuses, "author_id", "text").select(
        "hour_start",
        "hashtag",
        col("place").cast("int"),
        "smiles",
        "status_id",
        "author_id",
        "text",
    )


def happiest_with_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten ranks per hour, with the source status for each entry."""
    return rank_with_evidence(read_statuses(spark, data_dir))
