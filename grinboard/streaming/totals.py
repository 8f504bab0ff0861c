"""Serving table of smile counts per creation hour and hashtag, updated as late statuses arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size
from pyspark.sql.streaming import StreamingQuery

from grinboard.functions.hashtags import distinct_hashtags, entity_hashtags
from grinboard.functions.smiles import emoticon_count
from grinboard.functions.time import hour_start
from grinboard.operators.deliveries import summarize_deliveries, explode_hashtags
from grinboard.options import DEFAULT_TRIGGER_SECONDS
from grinboard.schemas import LONG, STRING, TIMESTAMP, record
from grinboard.streaming.home import JobHome
from grinboard.streaming.revisions import StatusTotals

TOTALS_SCHEMA = record(
    hour_start=TIMESTAMP,
    hashtag=STRING,
    statuses=LONG,
    smiling=LONG,
    smiles=LONG,
    peak_smiles=LONG,
    updated_at=TIMESTAMP,
)


def start_hourly_totals(
    statuses: DataFrame, home: JobHome, trigger_seconds: int = DEFAULT_TRIGGER_SECONDS
) -> StreamingQuery:
    """Start or resume merging each micro-batch's new statuses into the serving table."""
    summaries = summarize_deliveries(
        statuses,
        hour_start("created_at").alias("hour_start"),
        distinct_hashtags().alias("hashtags"),
        emoticon_count().alias("smiles"),
        where=size(entity_hashtags()) > 0,
    )
    return _get_serving_table().start(summaries, home, trigger_seconds)


def read_hourly_totals(home: JobHome) -> DataFrame:
    """Read the hourly totals from the serving table."""
    return _get_serving_table().read(home)


def hourly_totals_upsert_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None, instalments: int = 3
) -> DataFrame:
    """Upsert smile totals per hour and hashtag after each batch and return the serving table."""
    home = JobHome.for_instalments(spark, folder)
    columns = ["status_id", "arrived_at", "created_at", "text", "entities"]
    for statuses in home.instalments(data_dir, "statuses", columns, instalments):
        start_hourly_totals(statuses, home).awaitTermination()
    return read_hourly_totals(home)


def _get_serving_table() -> StatusTotals:
    return StatusTotals(
        "hourly_totals",
        ["hour_start", "hashtag"],
        TOTALS_SCHEMA,
        _compute_contributions,
        _total_aggregates,
    )


def _compute_contributions(statuses: DataFrame) -> DataFrame:
    return explode_hashtags(statuses).select(
        "hour_start",
        "hashtag",
        lit(1).alias("statuses"),
        (col("smiles") > 0).cast("int").alias("smiling"),
        "smiles",
        col("smiles").alias("peak_smiles"),
        col("arrived_at").alias("updated_at"),
    )


def _total_aggregates(_clock: int) -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in ("statuses", "smiling", "smiles")),
        *(F.max(name).alias(name) for name in ("peak_smiles", "updated_at")),
    ]
