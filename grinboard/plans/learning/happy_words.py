"""A naive Bayes model of word sentiment, trained with smiles as labels.

The model is stored as a table of words, so it is easy to inspect and scales with the vocabulary.
"""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    lit,
    log,
)

from grinboard.functions.smiles import ALL_SMILES, contains_any
from grinboard.functions.text import words
from grinboard.operators.skew import join_salted
from grinboard.plans.learning.holdout import TRAINING_END, split_train_test
from grinboard.plans.rankings.sliding import is_english
from grinboard.sources.tables import read_statuses
from grinboard.workspace import materialize


@dataclass(frozen=True)
class WordModel:
    """The baseline log odds of a smile, and the ``shift`` that each ``word`` adds to them."""

    base_log_odds: float
    shifts: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame, prior_statuses: int = 100) -> "WordModel":
        """Fit the model on examples with distinct ``words`` and a ``smiled`` label.

        Each word's smile rate is smoothed with ``prior_statuses`` pseudo-observations at the base
        rate, which limits the influence of rare words.
        """
        total_count, smiled_count = examples.agg(count("*"), count_if("smiled")).first()
        base_rate = (smiled_count + 1) / (total_count + 2)
        base_log_odds = math.log(base_rate / (1 - base_rate))
        rate = (count_if("smiled") + prior_statuses * base_rate) / (
            count("*") + prior_statuses
        )
        shifts = (
            examples.select(explode("words").alias("word"), "smiled")
            .groupBy("word")
            .agg((log(rate / (1 - rate)) - base_log_odds).alias("shift"))
        )
        return cls(base_log_odds, materialize(shifts))

    def score(self, statuses: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Predict each ``status_id``'s smile probability as ``score``, using only its ``words``."""
        log_odds = coalesce(F.sum("shift"), lit(0.0)) + self.base_log_odds
        status_words = statuses.select(
            "status_id", *passthrough_cols, explode_outer("words").alias("word")
        )
        return (
            join_salted(status_words, self.shifts, ["word"], ["status_id"], "left")
            .groupBy("status_id", *passthrough_cols)
            .agg((1 / (1 + exp(-log_odds))).alias("score"))
        )


def score_new_statuses(statuses: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the English statuses created before ``cutoff`` and score those from then on."""
    train, test = split_train_test(
        statuses,
        cutoff,
        array_distinct(words()).alias("words"),
        contains_any(ALL_SMILES).alias("smiled"),
        where=is_english() & col("text").isNotNull(),
    )
    return WordModel.fit(train).score(test, "smiled")


def smile_from_words(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Return a happiness score for every new English status, including those without a marker."""
    return score_new_statuses(read_statuses(spark, data_dir), cutoff)
