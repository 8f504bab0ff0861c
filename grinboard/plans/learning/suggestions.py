"""Mine word-to-hashtag association rules and suggest hashtags from words alone."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from grinboard.functions.hashtags import distinct_hashtags
from grinboard.functions.smiles import emoticon_count
from grinboard.functions.text import remove_matching_tokens, words
from grinboard.operators.deliveries import explode_hashtags
from grinboard.operators.ranking import leaderboard_order, top_n_per_group
from grinboard.operators.skew import join_salted
from grinboard.plans.learning.holdout import TRAINING_END, split_train_test
from grinboard.plans.rankings.sliding import is_english
from grinboard.sources.tables import read_statuses
from grinboard.workspace import materialize

# Sentinel word for the fallback rules, which match every status and suggest the most used hashtags.
_WILDCARD_WORD = ""


def mine_association_rules(
    tagged: DataFrame,
    num_fallbacks: int,
    min_confidence: float = 0.03,
    min_lift: float = 2.0,
) -> DataFrame:
    """Mine association rules from a ``word`` to a ``hashtag``, with their ``confidence``.

    Confidence is the share of the word's statuses that have the hashtag, shrunk for rare words.
    A rule needs at least two co-occurrences and a confidence of at least ``min_lift`` times the
    hashtag's overall share.
    """
    shares = materialize(
        explode_hashtags(tagged)
        .groupBy("hashtag")
        .agg((count("*") / max(tagged.count(), 1)).alias("share"))
    )
    status_words = tagged.select(explode("words").alias("word"), "hashtags")
    word_counts = materialize(
        status_words.groupBy("word").agg(count("*").alias("statuses"))
    )
    confidence = col("together") / (col("statuses") + 5)
    rules = (
        explode_hashtags(status_words)
        .groupBy("word", "hashtag")
        .agg(count("*").alias("together"))
        .filter(col("together") >= 2)
        .join(word_counts, "word")
        .filter(confidence >= min_confidence)
        .join(shares, "hashtag")
        .filter(confidence >= min_lift * col("share"))
        .select("word", "hashtag", confidence.alias("confidence"))
    )
    most_used = shares.orderBy(leaderboard_order("share", "hashtag")).limit(
        num_fallbacks
    )
    all_rules = rules.union(most_used.select(lit(_WILDCARD_WORD), "hashtag", "share"))
    # Decimal sums do not depend on row order, which keeps the suggestions deterministic.
    return materialize(
        all_rules.withColumn("confidence", col("confidence").cast("decimal(8, 7)"))
    )


def suggest_hashtags(statuses: DataFrame, rules: DataFrame, top_n: int) -> DataFrame:
    """Suggest ``top_n`` hashtags per ``status_id``, by confidence summed over its ``words``."""
    status_words = statuses.select("status_id", explode("words").alias("word"))
    wildcard_rules = rules.filter(col("word") == _WILDCARD_WORD)
    fallbacks = wildcard_rules.agg(
        collect_list(struct("hashtag", "confidence"))
    ).scalar()
    candidates = (
        join_salted(status_words, rules, ["word"], ["status_id"])
        .drop("word")
        .union(statuses.withColumn("all", fallbacks).select("status_id", inline("all")))
        .groupBy("status_id", "hashtag")
        .agg(F.sum("confidence").alias("support"))
    )
    top_candidates = top_n_per_group(
        candidates, ["status_id"], leaderboard_order("support", "hashtag"), top_n
    )
    ranked_hashtags = sort_array(collect_list(struct("place", "hashtag")))["hashtag"]
    suggestions = top_candidates.groupBy("status_id").agg(
        ranked_hashtags.alias("suggested")
    )
    suggested = coalesce("suggested", array())
    return statuses.join(suggestions, "status_id", "left").withColumn(
        "suggested", suggested
    )


def suggest_for_new_statuses(
    statuses: DataFrame, cutoff: datetime, top_n: int = 3
) -> DataFrame:
    """Return the English statuses created from ``cutoff`` on, with ``suggested`` hashtags.

    Rules are mined from earlier statuses. Tokens containing ``#`` are excluded to prevent label
    leakage from a status's own hashtags.
    """
    train, test = split_train_test(
        statuses,
        cutoff,
        array_distinct(words(remove_matching_tokens("#"))).alias("words"),
        distinct_hashtags().alias("hashtags"),
        emoticon_count().alias("smiles"),
        where=is_english() & col("text").isNotNull(),
    )
    return suggest_hashtags(
        test, mine_association_rules(train.filter(size("hashtags") > 0), top_n), top_n
    )


def hashtag_suggestions(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Suggest three hashtags for every new English status, best first."""
    suggested = suggest_for_new_statuses(read_statuses(spark, data_dir), cutoff)
    return suggested.select("status_id", "suggested")


def attribute_smiles(suggested: DataFrame) -> DataFrame:
    """Sum ``smiles`` per hashtag, separately crediting untagged statuses to their top suggestion."""
    is_untagged = size("hashtags") == 0
    attributed_hashtags = when(is_untagged, F.slice("suggested", 1, 1)).otherwise(
        col("hashtags")
    )
    return (
        suggested.filter(col("smiles") > 0)
        .withColumn("hashtag", explode(attributed_hashtags))
        .groupBy("hashtag")
        .agg(
            F.sum(when(is_untagged, 0).otherwise(col("smiles"))).alias("smiles"),
            F.sum(when(is_untagged, col("smiles")).otherwise(0)).alias(
                "credited_smiles"
            ),
            count_if(is_untagged).alias("credited_statuses"),
        )
    )


def untagged_smile_credits(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Return the smiles each hashtag would gain if new untagged statuses were credited to it."""
    return attribute_smiles(
        suggest_for_new_statuses(read_statuses(spark, data_dir), cutoff)
    )
