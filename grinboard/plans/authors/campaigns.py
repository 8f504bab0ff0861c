"""Detect campaigns that boost a hashtag by posting the same smiling text from many accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    create_map,
    explode,
    lit,
    min_by,
    sort_array,
)

from grinboard.functions.text import text_digest
from grinboard.functions.time import add_seconds
from grinboard.operators.deliveries import (
    explode_hashtags,
    smiling_statuses,
    with_delivery_columns,
)
from grinboard.operators.ordering import running_total
from grinboard.sources.tables import read_statuses
from grinboard.workspace import materialize


def find_campaigns(
    statuses: DataFrame, min_authors: int = 3, window_seconds: int = 600
) -> DataFrame:
    """Find smiling, tagged texts posted by at least ``min_authors`` authors, excluding reposts.

    ``peak_statuses`` is the maximum number of copies in any sliding window of ``window_seconds``.
    """
    posts = materialize(
        smiling_statuses(
            statuses,
            text_digest().alias("digest"),
            "author_id",
            "created_at",
            where=col("repost_of_id").isNull(),
        )
    )
    campaigns = materialize(
        posts.groupBy("digest")
        .agg(
            F.min("status_id").alias("status_id"),
            min_by("arrived_at", "status_id").alias("arrived_at"),
            count("*").alias("statuses"),
            count_distinct("author_id").alias("authors"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        .filter(col("authors") >= min_authors)
    )
    # Materialize because Spark does not split a skewed join whose partitioning the next step reuses.
    copies = materialize(
        posts.select("digest", "created_at", "hashtags").join(
            campaigns, "digest", "left_semi"
        )
    )
    hashtags = (
        explode_hashtags(copies)
        .groupBy("digest")
        .agg(sort_array(collect_set("hashtag")).alias("hashtags"))
    )
    return (
        with_delivery_columns(campaigns, statuses, "text")
        .join(_compute_peak_counts(copies, window_seconds), "digest")
        .join(hashtags, "digest")
        .select(
            col("status_id").alias("first_status_id"),
            "text",
            "statuses",
            "authors",
            "first_at",
            "last_at",
            "peak_statuses",
            "hashtags",
        )
    )


def copied_text_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smiling texts posted by three or more accounts."""
    return find_campaigns(read_statuses(spark, data_dir))


def _compute_peak_counts(copies: DataFrame, window_seconds: int) -> DataFrame:
    # Sweep line: each copy emits +1 at creation and -1 when it leaves the sliding window.
    expires_at = add_seconds("created_at", window_seconds)
    events = create_map("created_at", lit(1), expires_at, lit(-1))
    deltas = (
        copies.select("digest", explode(events).alias("moment", "change"))
        .groupBy("digest", "moment")
        .agg(F.sum("change").alias("change"))
    )
    window_counts = running_total(deltas, ["digest"], ["moment"], "change", "in_span")
    return window_counts.groupBy("digest").agg(F.max("in_span").alias("peak_statuses"))
