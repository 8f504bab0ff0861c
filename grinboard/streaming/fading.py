"""A running smile score per hashtag that uses exponential decay instead of a window cutoff."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from grinboard.functions.hashtags import distinct_hashtags
from grinboard.functions.smiles import EMOTICON, contains_any, emoticon_count
from grinboard.functions.time import HOUR, MICROS_PER_SECOND
from grinboard.operators.deliveries import summarize_deliveries, explode_hashtags
from grinboard.options import DEFAULT_TRIGGER_SECONDS, require_at_least
from grinboard.schemas import LONG, STRING, TIMESTAMP, record
from grinboard.sources.tables import stream_statuses
from grinboard.streaming.home import JobHome
from grinboard.streaming.revisions import StatusTotals

# Scores are stored as of ``scored_at`` (epoch microseconds); decay is applied on read.
_SCORE_SCHEMA = record(
    hashtag=STRING, last_at=TIMESTAMP, score=DoubleType(), scored_at=LONG
)


def start_fading_scores(
    statuses: DataFrame,
    home: JobHome,
    half_life_seconds: int = HOUR,
    trigger_seconds: int = DEFAULT_TRIGGER_SECONDS,
) -> StreamingQuery:
    """Start or resume adding each micro-batch's new smiles to the stored scores."""
    # Every delivery advances stream time, including duplicates and those without smiles.
    summaries = summarize_deliveries(
        statuses,
        distinct_hashtags().alias("hashtags"),
        emoticon_count().alias("smiles"),
        where=contains_any([EMOTICON]),
    )
    return _get_scores_table(home, half_life_seconds).start(
        summaries, home, trigger_seconds
    )


def read_fading_scores(home: JobHome, half_life_seconds: int = HOUR) -> DataFrame:
    """Read each hashtag's score as of the latest delivery, and the time of its last smile."""
    return _get_scores_table(home, half_life_seconds).read(home).drop("scored_at")


def fading_scores_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each hashtag's smile score as of the latest delivery, with a one-hour half-life."""
    home = JobHome.for_run(spark, folder)
    start_fading_scores(stream_statuses(spark, data_dir), home).awaitTermination()
    return read_fading_scores(home)


def _get_scores_table(home: JobHome, half_life_seconds: int) -> StatusTotals:
    require_at_least(1, half_life_seconds=half_life_seconds)
    home.pin("fading_scores", half_life_seconds=half_life_seconds)
    agg_fn = partial(_decayed_aggregates, half_life_seconds * MICROS_PER_SECOND)
    return StatusTotals(
        "fading_scores", ["hashtag"], _SCORE_SCHEMA, _compute_contributions, agg_fn
    )


def _compute_contributions(statuses: DataFrame) -> DataFrame:
    return explode_hashtags(statuses).select(
        "hashtag",
        col("arrived_at").alias("last_at"),
        col("smiles").alias("score"),
        unix_micros("arrived_at").alias("scored_at"),
    )


def _decayed_aggregates(half_life: int, now: int) -> list[Column]:
    decayed_score = col("score") * F.pow(0.5, (now - col("scored_at")) / half_life)
    return [
        F.max("last_at").alias("last_at"),
        F.sum(decayed_score).alias("score"),
        lit(now).alias("scored_at"),
    ]
