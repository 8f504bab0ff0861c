"""An event-time sliding-window leaderboard with allowed lateness.

Statuses are assigned to windows by creation time, but windows close by *arrival* time,
``watermark_seconds`` after they end. A future-dated status therefore never makes others late.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from grinboard.functions.time import (
    HOUR,
    add_seconds,
    time_bucket_end,
    time_bucket_start,
)
from grinboard.operators.conform import conform_to_schema
from grinboard.operators.deliveries import explode_hashtags
from grinboard.operators.panes import SlidingWindows
from grinboard.operators.ranking import build_leaderboard
from grinboard.options import WindowOptions
from grinboard.plans.rankings.sliding import is_english
from grinboard.schemas import INT, LONG, STRING, STRINGS, TIMESTAMP, record
from grinboard.sources.tables import stream_statuses
from grinboard.streaming.arrivals import stream_smiling_arrivals, start_smiling_arrivals
from grinboard.streaming.home import JobHome

DEFAULT_EVENT_TIME_OPTIONS = WindowOptions(
    window_seconds=HOUR, slide_seconds=900, watermark_seconds=600
)

RESULT_SCHEMA = record(window_end=TIMESTAMP, place=INT, hashtag=STRING, smiles=LONG)
LATE_STATUS_SCHEMA = record(
    status_id=LONG,
    arrived_at=TIMESTAMP,
    created_at=TIMESTAMP,
    hashtags=STRINGS,
    emoji=LONG,
)


def start_event_time_leaderboard(
    arrivals: DataFrame, home: JobHome, options: WindowOptions
) -> StreamingQuery:
    """Publish each window's top English hashtags by smile emoji in ``stream_smiling_arrivals``."""
    home.pin(
        "event_time_boards", window_seconds=options.window_seconds, slide=options.slide
    )
    windows = SlidingWindows(options.window_seconds, options.slide)
    on_time = (
        _filter_english_with_emoji(arrivals)
        .select("*", windows.each_window_end(windows.pane_end("created_at")))
        .filter(
            col("arrived_at") < add_seconds("window_end", options.watermark_seconds)
        )
        .select("window_end", "hashtags", "emoji")
    )
    # Spark uses the minimum watermark across a query's inputs. The windowed statuses' watermark
    # runs ahead, so the global one follows ``arrival_clock``, which maps each arrival to the
    # latest window it closes. Ticks go to both inputs because, after a restart, a watermark does
    # not advance until its input receives a row.
    cutoff = add_seconds("arrived_at", -options.watermark_seconds)
    last_closed_window_end = time_bucket_start(cutoff, options.slide).alias(
        "window_end"
    )
    ticks = home.ticks().select(last_closed_window_end)
    arrival_clock = arrivals.select(last_closed_window_end).union(ticks)
    totals = (
        explode_hashtags(on_time)
        .unionByName(ticks, allowMissingColumns=True)
        .withWatermark("window_end", "0 seconds")
        .unionByName(
            arrival_clock.withWatermark("window_end", "0 seconds"),
            allowMissingColumns=True,
        )
        .groupBy("window_end", "hashtag")
        .agg(F.sum("emoji").alias("smiles"))
        .filter(col("smiles") > 0)
    )

    def write_batch(closed_windows: DataFrame, batch_id: int) -> None:
        leaderboard = build_leaderboard(
            closed_windows, ["window_end"], "smiles", options.top_n
        )
        home.log("event_time_boards", RESULT_SCHEMA).append(leaderboard, batch_id)

    return home.start_batches(
        "event_time_boards", totals, write_batch, options.poll_seconds
    )


def start_late_statuses(
    arrivals: DataFrame, home: JobHome, options: WindowOptions
) -> StreamingQuery:
    """Write ``stream_smiling_arrivals`` rows that are late for any window to a separate table."""
    first_deadline = add_seconds(
        time_bucket_end("created_at", options.slide), options.watermark_seconds
    )
    late = _filter_english_with_emoji(arrivals).filter(
        col("arrived_at") >= first_deadline
    )
    return home.start_table(
        "late_statuses",
        conform_to_schema(late, LATE_STATUS_SCHEMA),
        options.poll_seconds,
    )


def read_event_time_leaderboards(home: JobHome) -> DataFrame:
    """Read the leaderboards for all windows published so far."""
    return home.log("event_time_boards", RESULT_SCHEMA).read()


def read_late_statuses(home: JobHome) -> DataFrame:
    """Read the statuses that arrived too late for at least one of their windows."""
    return home.read_table("late_statuses", LATE_STATUS_SCHEMA)


def event_time_window_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    options: WindowOptions = DEFAULT_EVENT_TIME_OPTIONS,
) -> DataFrame:
    """Return the top 10 per 1-hour event-time window (15-minute slide, 10-minute watermark)."""
    home = JobHome.for_run(spark, folder)
    start_smiling_arrivals(stream_statuses(spark, data_dir), home).awaitTermination()
    start_late_statuses(stream_smiling_arrivals(home), home, options).awaitTermination()
    start_event_time_leaderboard(
        stream_smiling_arrivals(home), home, options
    ).awaitTermination()
    return read_event_time_leaderboards(home)


def _filter_english_with_emoji(arrivals: DataFrame) -> DataFrame:
    return arrivals.filter(is_english() & (col("emoji") > 0))
