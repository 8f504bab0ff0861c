"""Sentiment metrics for replies and threads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    try_divide,
    when,
)

from grinboard.functions.hashtags import distinct_hashtags
from grinboard.functions.smiles import emoticon_count
from grinboard.operators.deliveries import deduplicate_deliveries, explode_hashtags
from grinboard.operators.graph import find_roots
from grinboard.operators.skew import join_salted
from grinboard.sources.tables import read_statuses
from grinboard.workspace import materialize


def compute_reply_sentiment_shifts(statuses: DataFrame) -> DataFrame:
    """Compute per-hashtag smile rates of other authors' replies to smiling and plain statuses."""
    deduplicated = materialize(
        deduplicate_deliveries(
            statuses,
            "author_id",
            "reply_to_id",
            distinct_hashtags().alias("hashtags"),
            (emoticon_count() > 0).alias("smiling"),
        )
    )
    # Subtract self-replies from each parent's total. Both counts are aggregated before the
    # join, so a status with millions of replies joins a single row.
    all_replies = _reply_counts(deduplicated, "all")
    self_replies = _reply_counts(deduplicated, "own", "author_id")
    parents = (
        deduplicated.filter(size("hashtags") > 0)
        .join(all_replies, "status_id")
        .join(self_replies, ["status_id", "author_id"], "left")
        .na.fill(0, ["own_replies", "own_smiling"])
        .select(
            "hashtags",
            "smiling",
            (col("all_replies") - col("own_replies")).alias("replies"),
            (col("all_smiling") - col("own_smiling")).alias("smiling_replies"),
        )
        .filter(col("replies") > 0)
    )
    parent_filters = {"smiling": col("smiling"), "plain": ~col("smiling")}
    counts = {
        kind: _sum_where(condition, "replies")
        for kind, condition in parent_filters.items()
    }
    rates = {
        kind: try_divide(_sum_where(condition, "smiling_replies"), counts[kind])
        for kind, condition in parent_filters.items()
    }
    return (
        explode_hashtags(parents)
        .groupBy("hashtag")
        .agg(
            *(counts[kind].alias(f"replies_to_{kind}") for kind in parent_filters),
            *(rates[kind].alias(f"rate_after_{kind}") for kind in parent_filters),
        )
    )


def reply_mood_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the smile rates of replies to smiling and non-smiling statuses."""
    return compute_reply_sentiment_shifts(read_statuses(spark, data_dir))


def summarize_threads(statuses: DataFrame) -> DataFrame:
    """Return the size, author count, depth and smile count of each thread with two or more statuses.

    A root either is not a reply or has a missing parent, in which case the thread is ``orphaned``.
    Statuses whose parent chain leads into a cycle are excluded.
    """
    nodes = materialize(
        deduplicate_deliveries(
            statuses, "author_id", "reply_to_id", emoticon_count().alias("smiles")
        )
    ).withColumnsRenamed({"status_id": "node", "reply_to_id": "parent"})
    known_ids = nodes.select(col("node").alias("parent"))
    edges = nodes.filter(col("parent").isNotNull()).select("node", "parent")
    replies = find_roots(
        materialize(join_salted(edges, known_ids, ["parent"], ["node"]))
    )
    roots = replies.select(
        col("root").alias("node"), "root", lit(0).alias("depth")
    ).distinct()
    return (
        replies.unionByName(roots)
        .join(nodes, "node")
        .groupBy(col("root").alias("root_id"))
        .agg(
            bool_and(col("parent").isNotNull()).alias("orphaned"),
            count("*").alias("statuses"),
            count_distinct("author_id").alias("authors"),
            F.max("depth").alias("max_depth"),
            F.sum("smiles").alias("smiles"),
        )
    )


def reply_thread_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct threads from reply links and summarize their sentiment."""
    return summarize_threads(read_statuses(spark, data_dir))


def _reply_counts(statuses: DataFrame, prefix: str, *group_cols: str) -> DataFrame:
    return statuses.groupBy(col("reply_to_id").alias("status_id"), *group_cols).agg(
        count("*").alias(f"{prefix}_replies"),
        count_if("smiling").alias(f"{prefix}_smiling"),
    )


def _sum_where(condition: Column, column: str) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))
