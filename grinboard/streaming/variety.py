"""Approximate distinct counts of hashtags and authors per sliding window."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, posexplode_outer, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType

from grinboard.functions.hashtags import entity_hashtags
from grinboard.functions.sketches import distinct_sketch, union_estimate
from grinboard.functions.time import HOUR
from grinboard.operators.panes import SlidingWindows
from grinboard.options import WindowOptions
from grinboard.plans.rankings.sliding import is_english
from grinboard.schemas import LONG, TIMESTAMP, record
from grinboard.sources.tables import stream_statuses
from grinboard.streaming.home import JobHome
from grinboard.streaming.spans import Period, SpanPlan, aggregate_per_span, start_spans

CARDINALITY_SCHEMA = record(
    window_end=TIMESTAMP, deliveries=LONG, hashtags=LONG, authors=LONG
)
_PANE_SCHEMA = record(
    span_end=TIMESTAMP,
    last_at=TIMESTAMP,
    deliveries=LONG,
    hashtags=BinaryType(),
    authors=BinaryType(),
)


def start_window_cardinality(
    statuses: DataFrame, home: JobHome, options: WindowOptions = WindowOptions()
) -> StreamingQuery:
    """Start or resume publishing per-window cardinality estimates for English deliveries.

    Sketches are built once per pane and merged per window, without rescanning the rows.
    """
    home.pin("variety", window_seconds=options.window_seconds, slide=options.slide)
    publish = partial(_publish, home, options)
    retention_seconds = options.window_seconds - options.slide
    plan = SpanPlan(
        "variety",
        options.slide,
        _PANE_SCHEMA,
        _sketch_panes,
        publish,
        retention_seconds,
    )
    deliveries = statuses.drop("text")
    return start_spans(
        deliveries, home, plan, options.watermark_seconds, options.poll_seconds
    )


def read_window_cardinality(home: JobHome) -> DataFrame:
    """Read the cardinality estimates of all windows published so far."""
    return home.log("variety", CARDINALITY_SCHEMA).read()


def approx_window_variety(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate distinct hashtag and author counts over one-hour windows with a ten-minute slide."""
    options = WindowOptions(trigger_seconds=600, window_seconds=HOUR)
    home = JobHome.for_run(spark, folder)
    start_window_cardinality(
        stream_statuses(spark, data_dir), home, options
    ).awaitTermination()
    return read_window_cardinality(home)


def _sketch_panes(statuses: DataFrame) -> DataFrame:
    mentions = statuses.select(
        "span_end",
        "arrived_at",
        when(is_english(), col("author_id")).alias("author_id"),
        posexplode_outer(when(is_english(), entity_hashtags())).alias(
            "position", "hashtag"
        ),
    )
    is_first_delivery_row = col("author_id").isNotNull() & (
        coalesce("position", lit(0)) == 0
    )
    return aggregate_per_span(
        mentions,
        [],
        count_if(is_first_delivery_row).alias("deliveries"),
        distinct_sketch("hashtag").alias("hashtags"),
        distinct_sketch("author_id").alias("authors"),
    )


def _publish(
    home: JobHome, options: WindowOptions, panes: DataFrame, period: Period
) -> None:
    windows = SlidingWindows(options.window_seconds, options.slide)
    cardinalities = (
        panes.filter(col("deliveries") > 0)
        .select("*", windows.each_window_end("span_end"))
        .filter(period.holds("window_end"))
        .groupBy("window_end")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            union_estimate("hashtags").alias("hashtags"),
            union_estimate("authors").alias("authors"),
        )
    )
    home.log("variety", CARDINALITY_SCHEMA).append(cardinalities, period.number)
