"""Distinct author counts and audience overlap for hashtags."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, hll_sketch_estimate

from grinboard.functions.hashtags import distinct_hashtags
from grinboard.functions.sketches import distinct_sketch, union_estimate
from grinboard.functions.smiles import EMOTICON, contains_any
from grinboard.functions.time import utc_day
from grinboard.operators.similarity import find_similar_sets
from grinboard.sinks.files import write_table
from grinboard.sources.tables import read_statuses
from grinboard.workspace import create_scratch_dir


def build_daily_author_sketches(statuses: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of the authors of smiling statuses per hashtag and UTC creation day."""
    return (
        statuses.filter(contains_any([EMOTICON]))
        .withColumn("hashtag", explode(distinct_hashtags()))
        .groupBy("hashtag", utc_day("created_at").alias("created_day"))
        .agg(distinct_sketch("author_id").alias("sketch"))
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``authors`` per hashtag and day; a null day marks the all-time total."""
    daily = sketches.select(
        "hashtag", "created_day", hll_sketch_estimate("sketch").alias("authors")
    )
    overall = sketches.groupBy("hashtag").agg(union_estimate("sketch").alias("authors"))
    return daily.unionByName(overall, allowMissingColumns=True)


def approx_hashtag_reach(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    save_mode: str = "error",
) -> DataFrame:
    """Write daily sketches and estimate distinct smiling authors per hashtag from them alone."""
    folder = folder or create_scratch_dir(spark, "reach")
    sketches = build_daily_author_sketches(read_statuses(spark, data_dir))
    return estimate_reach(
        write_table(sketches, f"{folder}/sketches", save_mode=save_mode)
    )


def find_shared_audiences(
    statuses: DataFrame, min_similarity: Fraction = Fraction(1, 2), min_authors: int = 3
) -> DataFrame:
    """Find hashtag pairs whose author sets have a Jaccard similarity of at least ``min_similarity``."""
    memberships = statuses.select(
        explode(distinct_hashtags()).alias("set"), col("author_id").alias("member")
    )
    pairs = find_similar_sets(memberships, min_similarity, min_authors)
    return pairs.toDF("hashtag_a", "hashtag_b", "shared_authors", "similarity")


def approx_shared_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashtags with nearly the same authors, which suggests aliases or coordinated boosting."""
    return find_shared_audiences(read_statuses(spark, data_dir))
