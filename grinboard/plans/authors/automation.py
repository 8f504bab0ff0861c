"""Bot-likeness scores for accounts, and an hourly ranking that discounts smiles by score.

Five signals, each from 0 to 1, are computed from an account's statuses:

* ``pace``: how far its statuses per active hour exceed a human posting rate,
* ``regularity``: how much more evenly spaced they are than random arrivals,
* ``sleeplessness``: how evenly they cover all 24 hours of the day,
* ``repetition``: the share of its original texts that are duplicates, ignoring links and digits,
* ``smile_uniformity``: how much more often than other accounts it repeats a smile count.

The ``score`` is a weighted noisy-OR, which treats the signals as independent evidence of
automation. It is shrunk towards zero for accounts with too few statuses to score reliably.
"""

import math
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    avg,
    coalesce,
    col,
    collect_set,
    count_distinct,
    element_at,
    greatest,
    lag,
    least,
    lit,
    log,
    regexp_replace,
    size,
    sort_array,
    sqrt,
    try_divide,
    unix_seconds,
    when,
    xxhash64,
    zip_with,
)

from grinboard.functions.smiles import ALL_SMILES, count_markers
from grinboard.functions.time import hour_of_day, hour_start
from grinboard.operators.deliveries import (
    deduplicate_deliveries,
    explode_hashtags,
    smiling_statuses,
)
from grinboard.operators.ranking import build_leaderboard
from grinboard.options import DEFAULT_TOP_N
from grinboard.sources.tables import read_statuses
from grinboard.workspace import materialize

# The score that each signal would produce on its own at its maximum value.
SIGNAL_WEIGHTS = {
    "pace": 0.8,
    "regularity": 0.8,
    "sleeplessness": 0.3,
    "repetition": 0.7,
    "smile_uniformity": 0.4,
}

# The status count at which shrinkage halves an account's score.
_EVIDENCE_HALF_SATURATION = 10

# Statuses per active hour, beyond the first, at which the pace signal reaches 0.5.
_PACE_HALF_SATURATION = 10

_VARIABLE_TOKEN_PATTERN = r"(?U)https?://\S+|@\w+|\d+"


def score_accounts(statuses: DataFrame) -> DataFrame:
    """Return one row per author with the ``statuses`` count, the five signals and the ``score``."""
    original_text = when(
        col("repost_of_id").isNull() & (col("text") != ""), col("text")
    )
    template = regexp_replace(original_text, _VARIABLE_TOKEN_PATTERN, "")
    features = materialize(
        deduplicate_deliveries(
            statuses,
            "author_id",
            "created_at",
            when(original_text.isNotNull(), xxhash64(template)).alias("template"),
            count_markers(ALL_SMILES).alias("smiles"),
        )
    )
    complements = (
        1 - weight * col(signal) for signal, weight in SIGNAL_WEIGHTS.items()
    )
    confidence = col("statuses") / (col("statuses") + _EVIDENCE_HALF_SATURATION)
    return (
        _timing_signals(features)
        .join(_hour_entropy_signal(features), "author_id")
        .join(_repetition_signal(features), "author_id")
        .join(_smile_uniformity_signal(features), "author_id")
        .select("author_id", "statuses", *SIGNAL_WEIGHTS)
        .withColumn("score", confidence * (1 - reduce(mul, complements)))
    )


def automated_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every account from 0 (human) to 1 (automated)."""
    return score_accounts(read_statuses(spark, data_dir))


def rank_by_discounted_smiles(
    statuses: DataFrame, scores: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank hashtags per hour by ``:)`` count, weighting each smile by 1 minus its author's score."""
    hour = hour_start("created_at").alias("hour_start")
    # Decimal sums do not depend on row order, so ties are preserved.
    weight = (1 - coalesce("score", lit(0.0))).cast("decimal(7, 6)")
    totals = (
        explode_hashtags(smiling_statuses(statuses, hour, "author_id"))
        .groupBy("hour_start", "hashtag", "author_id")
        .agg(F.sum("smiles").alias("smiles"))
        .join(materialize(scores.select("author_id", "score")), "author_id", "left")
        .groupBy("hour_start", "hashtag")
        .agg(
            F.sum(col("smiles") * weight).cast("double").alias("discounted_smiles"),
            F.sum("smiles").alias("smiles"),
        )
    )
    return build_leaderboard(totals, ["hour_start"], "discounted_smiles", top_n)


def happiest_discounting_automation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly top ten hashtags after discounting smiles from likely bots."""
    statuses = read_statuses(spark, data_dir)
    return rank_by_discounted_smiles(statuses, score_accounts(statuses))


def _timing_signals(features: DataFrame) -> DataFrame:
    """Compute pace and regularity, grouping by hour first to cap arrays at 3600 timestamps."""
    gaps = zip_with(
        "seconds", F.slice("seconds", 2, size("seconds")), lambda a, b: b - a
    )
    sum_squares = aggregate(
        array_compact(gaps), lit(0.0), lambda acc, gap: acc + gap * gap
    )
    first = element_at("seconds", 1)
    last = element_at("seconds", -1)
    boundary_gap = first - lag(last).over(
        Window.partitionBy("author_id").orderBy("hour")
    )
    per_author = (
        features.groupBy("author_id", hour_start("created_at").alias("hour"))
        .agg(
            F.count("*").alias("statuses"),
            sort_array(collect_set(unix_seconds("created_at"))).alias("seconds"),
        )
        .withColumn("squares", sum_squares + coalesce(F.pow(boundary_gap, 2), lit(0.0)))
        .groupBy("author_id")
        .agg(
            F.sum("statuses").alias("statuses"),
            (avg("statuses") - 1).alias("excess"),
            (F.sum(size("seconds")) - 1).alias("pauses"),
            (F.max(last) - F.min(first)).alias("span"),
            F.sum("squares").alias("squares"),
        )
    )
    # The gaps' coefficient of variation is 1 for Poisson arrivals and 0 for a fixed schedule.
    moment_ratio = try_divide(col("squares") * col("pauses"), F.pow("span", 2))
    variation = sqrt(greatest(moment_ratio - 1, lit(0.0)))
    return per_author.select(
        "author_id",
        "statuses",
        (col("excess") / (col("excess") + _PACE_HALF_SATURATION)).alias("pace"),
        _clamp_signal(when(col("pauses") > 1, 1 - variation)).alias("regularity"),
    )


def _hour_entropy_signal(features: DataFrame) -> DataFrame:
    """Scale hour-of-day entropy from 0 (uniform over 16 hours or fewer) to 1 (uniform over 24)."""
    total = F.sum("count")
    entropy = log(total) - F.sum(col("count") * log("count")) / total
    scaled_entropy = (entropy - math.log(16)) / math.log(24 / 16)
    per_hour = features.groupBy("author_id", hour_of_day("created_at")).count()
    return per_hour.groupBy("author_id").agg(
        _clamp_signal(scaled_entropy).alias("sleeplessness")
    )


def _repetition_signal(features: DataFrame) -> DataFrame:
    duplicate_rate = 1 - try_divide(count_distinct("template"), F.count("template"))
    return features.groupBy("author_id").agg(
        _clamp_signal(duplicate_rate).alias("repetition")
    )


def _smile_uniformity_signal(features: DataFrame) -> DataFrame:
    """Score how often an account's statuses share a nonzero smile count, against the global rate."""
    count = col("count").cast("double")
    equal_pairs = F.sum(when(col("smiles") > 0, count * (count - 1)))
    agreement = try_divide(equal_pairs, F.sum(count) * (F.sum(count) - 1))
    baseline = features.groupBy("smiles").count().agg(agreement).first()[0] or 0.0
    uniformity = try_divide(agreement - baseline, lit(1 - baseline))
    histogram = features.groupBy("author_id", "smiles").count()
    return histogram.groupBy("author_id").agg(
        _clamp_signal(uniformity).alias("smile_uniformity")
    )


def _clamp_signal(value: Column) -> Column:
    """Clamp ``value`` to [0, 1], treating null as 0."""
    return least(greatest(value, lit(0.0)), lit(1.0))
