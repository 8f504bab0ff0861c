"""Sessionize statuses with smiles into per-hashtag bursts, emitted when each session closes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, session_window
from pyspark.sql.streaming import StreamingQuery

from grinboard.operators.conform import conform_to_schema
from grinboard.operators.deliveries import explode_hashtags
from grinboard.options import DEFAULT_TRIGGER_SECONDS, require_at_least
from grinboard.schemas import LONG, STRING, TIMESTAMP, record
from grinboard.sources.tables import stream_statuses
from grinboard.streaming.arrivals import stream_smiling_arrivals, start_smiling_arrivals
from grinboard.streaming.home import MIN_WATERMARK_SECONDS, JobHome

BURST_SCHEMA = record(
    hashtag=STRING,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    statuses=LONG,
    smiles=LONG,
    peak_smiles=LONG,
)


def start_bursts(
    arrivals: DataFrame,
    home: JobHome,
    gap_seconds: int = 600,
    min_statuses: int = 2,
    trigger_seconds: int = DEFAULT_TRIGGER_SECONDS,
) -> StreamingQuery:
    """Detect ``:)`` bursts in ``stream_smiling_arrivals``, split by gaps over ``gap_seconds``."""
    require_at_least(1, gap_seconds=gap_seconds, min_statuses=min_statuses)
    filtered = arrivals.filter(col("emoticons") > 0).select(
        "arrived_at", "hashtags", "emoticons"
    )
    bursts = (
        home.with_clock(explode_hashtags(filtered), MIN_WATERMARK_SECONDS)
        .groupBy(session_window("arrived_at", f"{gap_seconds} seconds"), "hashtag")
        .agg(
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("last_at"),
            count("emoticons").alias("statuses"),
            F.sum("emoticons").alias("smiles"),
            F.max("emoticons").alias("peak_smiles"),
        )
        .filter(col("statuses") >= min_statuses)
    )
    return home.start_table(
        "bursts", conform_to_schema(bursts, BURST_SCHEMA), trigger_seconds
    )


def read_bursts(home: JobHome) -> DataFrame:
    """Read the bursts whose session windows have closed."""
    return home.read_table("bursts", BURST_SCHEMA)


def hashtag_bursts_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the completed smile bursts per hashtag, using a ten-minute session gap."""
    home = JobHome.for_run(spark, folder)
    start_smiling_arrivals(stream_statuses(spark, data_dir), home).awaitTermination()
    start_bursts(stream_smiling_arrivals(home), home).awaitTermination()
    return read_bursts(home)
