"""Engagement metrics for statuses and authors, based on reposts and replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
)

from grinboard.functions.smiles import emoticon_count
from grinboard.operators.deliveries import deduplicate_deliveries
from grinboard.operators.graph import page_rank
from grinboard.sources.tables import read_statuses
from grinboard.workspace import materialize


def compute_amplification(statuses: DataFrame) -> DataFrame:
    """Aggregate direct reposts, their smile counts and follower ``reach`` per reposted status.

    Each reposter counts once towards reach, at their maximum follower count. The original's author
    and smile count are null if it was never delivered.
    """
    smiles = emoticon_count().alias("smiles")
    deduplicated = materialize(
        deduplicate_deliveries(
            statuses, "author_id", "author_followers", "repost_of_id", smiles
        )
    )
    reposts = (
        deduplicated.filter(col("repost_of_id").isNotNull())
        .groupBy(col("repost_of_id").alias("original_id"), "author_id")
        .agg(
            count("*").alias("reposts"),
            F.sum("smiles").alias("smiles"),
            F.max("author_followers").alias("followers"),
        )
        .groupBy("original_id")
        .agg(
            F.sum("reposts").alias("reposts"),
            count("*").alias("reposters"),
            F.sum("smiles").alias("repost_smiles"),
            coalesce(F.sum("followers"), lit(0)).alias("reach"),
        )
    )
    originals = deduplicated.select("status_id", "author_id", "smiles").toDF(
        "original_id", "original_author_id", "original_smiles"
    )
    joined = reposts.join(originals, "original_id", "left")
    return joined.select(
        *originals.columns, "reposts", "reposters", "repost_smiles", "reach"
    )


def repost_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the repost counts, smile counts and follower reach of each reposted status."""
    return compute_amplification(read_statuses(spark, data_dir))


def compute_influence(statuses: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each author's PageRank and total smile count.

    Each repost or reply adds an edge from its author to the author of the original status.
    """
    targets = array_compact(array("reply_to_id", "repost_of_id")).alias("targets")
    deduplicated = materialize(
        deduplicate_deliveries(
            statuses, "author_id", targets, emoticon_count().alias("smiles")
        )
    )
    edges = (
        deduplicated.select(
            col("author_id").alias("source"), explode("targets").alias("status_id")
        )
        .groupBy("source", "status_id")
        .count()
        .join(
            deduplicated.select("status_id", col("author_id").alias("target")),
            "status_id",
        )
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(F.sum("count").alias("weight"))
    )
    authors = deduplicated.groupBy(col("author_id").alias("node")).agg(
        F.sum("smiles").alias("smiles")
    )
    ranks = page_rank(authors, edges, iterations)
    return ranks.join(authors, "node").toDF("author_id", "influence", "smiles")


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each author's PageRank influence score and total smile count."""
    return compute_influence(read_statuses(spark, data_dir))
