"""Rankings and usage statistics for the custom markers in the ``mood_markers`` table.

Markers are counted independently, so ``:))`` also counts as one ``:)``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    transform,
    when,
)

from grinboard.functions.hashtags import entity_hashtags
from grinboard.functions.smiles import ALL_SMILES, contains_any, count_occurrences
from grinboard.functions.time import utc_day
from grinboard.operators.deliveries import (
    deduplicate_deliveries,
    explode_hashtags,
    tagged_statuses,
)
from grinboard.operators.matching import split_matches, with_matches
from grinboard.operators.ranking import build_leaderboard
from grinboard.options import DEFAULT_TOP_N
from grinboard.sources.tables import read_statuses, read_table


def with_marker_counts(statuses: DataFrame, markers: DataFrame) -> DataFrame:
    """Add a ``matches`` array of the ``markers`` rows found in the text, with ``occurrences``."""
    matches_with_counts = transform(
        "matches",
        lambda match: match.withField(
            "occurrences", count_occurrences(match["marker"])
        ),
    )
    return with_matches(statuses, markers, "marker").withColumn(
        "matches", matches_with_counts
    )


def rank_by_marker_sets(
    statuses: DataFrame, markers: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank hashtags by the weighted sum of marker occurrences, per marker set and UTC day."""
    # Skip matching on untagged deliveries, but keep them: one may be a status's first delivery.
    masked_statuses = statuses.withColumn(
        "text", when(size(entity_hashtags()) > 0, col("text"))
    )
    matched = tagged_statuses(
        with_marker_counts(
            masked_statuses, markers.select("marker_set", "marker", "weight")
        ),
        utc_day("created_at").alias("created_day"),
        "matches",
        where=size("matches") > 0,
    )
    weighted_score = aggregate(
        "matches",
        lit(0).cast("long"),
        lambda total, match: total + match["weight"] * match["occurrences"],
    )
    group_cols = ["marker_set", "created_day"]
    scores = (
        explode_hashtags(
            split_matches(matched, "marker_set").withColumn("value", weighted_score)
        )
        .groupBy(*group_cols, "hashtag")
        .agg(F.sum("value").alias("score"), count("*").alias("statuses"))
    )
    return build_leaderboard(scores, group_cols, "score", top_n)


def marker_set_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top ten for every configured marker set, including sad and mixed sets."""
    markers = read_table(spark, data_dir, "mood_markers")
    return rank_by_marker_sets(read_statuses(spark, data_dir), markers)


def compute_marker_usage(statuses: DataFrame, markers: DataFrame) -> DataFrame:
    """Aggregate usage per language and marker, with a count of statuses lacking built-in smiles."""
    deduplicated = deduplicate_deliveries(
        with_marker_counts(statuses, markers.select("marker")),
        "lang",
        "matches",
        (~contains_any(ALL_SMILES)).alias("overlooked"),
    )
    # Count each status under a null marker too, to get per-language totals in the same pass.
    matches_with_total = inline(array_append("matches", lit(None)))
    lang_status_count = F.max("statuses").over(Window.partitionBy("lang"))
    return (
        deduplicated.select("lang", "overlooked", matches_with_total)
        .groupBy("lang", "marker")
        .agg(
            count("*").alias("statuses"),
            F.sum("occurrences").alias("occurrences"),
            count_if("overlooked").alias("overlooked"),
        )
        .withColumn("lang_share", col("statuses") / lang_status_count)
        .filter(col("marker").isNotNull())
    )


def marker_usage_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return marker usage per language, including how many statuses the built-in smiles miss."""
    markers = read_table(spark, data_dir, "mood_markers")
    return compute_marker_usage(read_statuses(spark, data_dir), markers)
