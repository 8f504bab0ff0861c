"""Ridge regression models trained on the statuses that have human mood ratings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    concat_ws,
    greatest,
    least,
    lit,
    regexp_extract_all,
    transform,
)

from grinboard.functions.hashtags import distinct_hashtags
from grinboard.functions.text import words
from grinboard.operators.deliveries import deduplicate_deliveries
from grinboard.operators.matching import with_matches
from grinboard.operators.ridge import fit_ridge
from grinboard.plans.learning.holdout import TRAINING_END, split_train_test
from grinboard.sources.tables import read_statuses, read_table
from grinboard.workspace import materialize

LOWEST_RATING, HIGHEST_RATING = -2.0, 2.0

# Matches any emoji and the common emoticon forms: eyes-nose-mouth, the reversed "(:", and "^_^".
_EMOJI_EMOTICON_PATTERN = r"\p{So}|[:;=][-']?[()DP|]|\(:|\^_\^"


def compute_mean_ratings(ratings: DataFrame) -> DataFrame:
    """Return the mean ``rating`` of each rated status, after dropping exact duplicate rows."""
    valid_ratings = ratings.filter(col("rating").isNotNull()).distinct()
    return valid_ratings.groupBy("status_id").agg(avg("rating").alias("rating"))


def predict_ratings(
    statuses: DataFrame, ratings: DataFrame, cutoff: datetime, penalty: float = 20.0
) -> DataFrame:
    """Train on rated statuses created before ``cutoff``; predict for all statuses from then on."""
    hashtags = distinct_hashtags().alias("hashtags")
    targets = materialize(compute_mean_ratings(ratings))
    has_text = col("text").isNotNull()
    # Few statuses are rated, so materialize and tokenize the text only after the join.
    train, test = split_train_test(
        statuses, cutoff, "text", "lang", hashtags, where=has_text, targets=targets
    )
    model = fit_ridge(
        materialize(_build_examples(train, _tokens(), "rating")),
        penalty,
        tolerance=1e-3,
    )
    scored = model.predict(_build_examples(test, _tokens()))
    clipped = least(greatest("prediction", lit(LOWEST_RATING)), lit(HIGHEST_RATING))
    predictions = scored.select(
        col("example").alias("status_id"), clipped.alias("predicted")
    )
    return predictions.join(targets, "status_id", "left").select(
        "status_id", "rating", "predicted"
    )


def rated_mood_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Return a predicted rating for every new status, with its actual rating where available."""
    ratings = read_table(spark, data_dir, "mood_ratings")
    return predict_ratings(read_statuses(spark, data_dir), ratings, cutoff)


def fit_marker_weights(
    statuses: DataFrame, ratings: DataFrame, markers: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Estimate the effect of each marker's presence on a status's rating, ignoring repeats."""
    rated = statuses.join(materialize(compute_mean_ratings(ratings)), "status_id")
    matched = with_matches(rated, markers.select("marker"), "marker")
    matched_markers = col("matches.marker").alias("found")
    deduplicated = deduplicate_deliveries(
        matched, matched_markers, "rating", where=col("text").isNotNull()
    )
    model = fit_ridge(
        materialize(_build_examples(deduplicated, col("found"), "rating")),
        penalty,
        tolerance=1e-11,
    )
    weights = model.weights.toDF("marker", "statuses", "fitted_weight")
    return weights.withColumn("intercept", lit(model.intercept))


def marker_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weight for each emoticon and emoji from the ratings, to replace hand-picked weights."""
    return fit_marker_weights(
        read_statuses(spark, data_dir),
        read_table(spark, data_dir, "mood_ratings"),
        read_table(spark, data_dir, "mood_markers"),
    )


def _build_examples(
    statuses: DataFrame, features: Column, target: str | None = None
) -> DataFrame:
    target_cols = [col(target).alias("target")] if target else []
    example_id = col("status_id").alias("example")
    return statuses.select(example_id, features.alias("features"), *target_cols)


def _tokens() -> Column:
    """Return a status's words, emoji, emoticons, hashtags and language as feature tokens."""
    return concat(
        words(),
        regexp_extract_all("text", lit(_EMOJI_EMOTICON_PATTERN), 0),
        transform("hashtags", lambda hashtag: concat(lit("#"), hashtag)),
        array(concat_ws("=", lit("lang="), "lang")),
    )
