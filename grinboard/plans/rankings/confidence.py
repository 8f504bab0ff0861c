"""Estimate the stability of hourly leaderboards when a rate-limited feed drops statuses.

Each leaderboard is rebuilt in many Monte Carlo trials. A hash of the status ID and trial number
decides whether a status is dropped, so the estimates are deterministic and a dropped status is
excluded from all of its hashtags.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from grinboard.operators.deliveries import explode_hashtags
from grinboard.operators.ranking import build_leaderboard
from grinboard.operators.skew import join_salted
from grinboard.options import DEFAULT_TOP_N, require_at_least
from grinboard.plans.rankings.boards import select_leaderboard_statuses
from grinboard.sources.tables import read_statuses
from grinboard.workspace import materialize

_ENTRY_KEYS = ["hour_start", "hashtag"]


def estimate_rank_probabilities(
    statuses: DataFrame,
    withheld: float = 0.25,
    trials: int = 320,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Estimate each hourly leaderboard entry's probability of staying listed and of ranking first.

    Each status is dropped with probability ``withheld``. An estimate has a standard error of
    at most ``0.5 / sqrt(trials)``, which is 0.028 by default.
    """
    require_at_least(1, trials=trials, top_n=top_n)
    if not 0 <= withheld <= 1:
        raise ValueError(f"withheld must be a probability, got {withheld}")
    mentions = materialize(
        explode_hashtags(select_leaderboard_statuses(statuses)).select(
            *_ENTRY_KEYS, "status_id", "smiles"
        )
    )
    totals = materialize(
        mentions.groupBy(_ENTRY_KEYS).agg(
            F.sum("smiles").alias("smiles"), count("*").alias("count")
        )
    )

    def simulate_leaderboards(entries: DataFrame) -> DataFrame:
        uniform_draw = shiftrightunsigned(xxhash64("status_id", "trial"), 11) / 2.0**53
        trial_totals = (
            join_salted(
                mentions,
                entries.select(_ENTRY_KEYS),
                _ENTRY_KEYS,
                ["status_id"],
                sizes=totals,
            )
            .withColumn("trial", explode(sequence(lit(1), lit(trials))))
            .filter(uniform_draw >= withheld)
            .groupBy("trial", *_ENTRY_KEYS)
            .agg(F.sum("smiles").alias("smiles"))
        )
        return materialize(
            build_leaderboard(trial_totals, ["hour_start", "trial"], "smiles", top_n)
        )

    # Simulating only the leaders gives a lower bound on the last-place score in every trial. Other
    # hashtags whose full total is below that bound can never be listed, so they are pruned.
    leaders = materialize(
        build_leaderboard(totals, ["hour_start"], "smiles", 2 * top_n)
    )
    leader_trials = simulate_leaderboards(leaders)
    thresholds = (
        leader_trials.filter(col("place") == top_n)
        .groupBy("hour_start")
        .agg(when(count("*") == trials, F.min("smiles")).alias("bar"))
    )
    with_thresholds = join_salted(
        totals, thresholds, ["hour_start"], ["hashtag"], "left"
    )
    candidates = with_thresholds.filter("bar IS NULL OR smiles >= bar").join(
        leaders, _ENTRY_KEYS, "left_anti"
    )
    combined_trials = leader_trials.union(simulate_leaderboards(candidates)).drop(
        "place"
    )
    probabilities = (
        build_leaderboard(combined_trials, ["hour_start", "trial"], "smiles", top_n)
        .groupBy(_ENTRY_KEYS)
        .agg(
            (count("*") / trials).alias("stay_chance"),
            (count_if(col("place") == 1) / trials).alias("lead_chance"),
        )
    )
    top_entries = (
        leaders.filter(col("place") <= top_n)
        .join(probabilities, _ENTRY_KEYS, "left")
        .na.fill(0.0)
    )
    return top_entries.select(
        "hour_start", "place", "hashtag", "smiles", "stay_chance", "lead_chance"
    )


def leaderboard_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how likely each entry is to stay listed and to rank first with 25% status loss."""
    return estimate_rank_probabilities(read_statuses(spark, data_dir))
