"""Monitoring metrics for the hourly job: row counts per batch and filter outcome."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count_if,
    lag,
    lit,
    size,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from grinboard.functions.hashtags import entity_hashtags
from grinboard.functions.smiles import EMOTICON, contains_any
from grinboard.functions.time import utc_day
from grinboard.options import HourlyOptions
from grinboard.plans.rankings.hourly import TRACKED_TERMS, is_recent
from grinboard.schemas import LONG, TIMESTAMP, record
from grinboard.sinks.bookmark import Bookmark
from grinboard.sources.tables import stream_statuses
from grinboard.streaming.home import JobHome
from grinboard.streaming.spans import Period, SpanPlan, aggregate_per_span, start_spans

_OUTCOMES = ("untracked", "no_smile", "late", "no_hashtags", "kept")

METRICS_SCHEMA = record(
    batch_end=TIMESTAMP,
    received=LONG,
    **dict.fromkeys(_OUTCOMES, LONG),
    empty_before=LONG
)
_COUNTS_SCHEMA = record(
    span_end=TIMESTAMP, last_at=TIMESTAMP, **dict.fromkeys(_OUTCOMES, LONG)
)


def start_batch_metrics(
    statuses: DataFrame, home: JobHome, options: HourlyOptions = HourlyOptions()
) -> StreamingQuery:
    """Start or resume writing one row per non-empty batch of an hourly job with these options.

    Each delivery is counted under the first filter that drops it, or as ``kept`` if none does.
    ``empty_before`` is the number of empty batches since the previous row.
    """
    home.pin("metrics", trigger_seconds=options.trigger_seconds)
    publish = partial(_append_metrics, home, options.trigger_seconds)
    plan = SpanPlan(
        "metrics", options.trigger_seconds, _COUNTS_SCHEMA, _count_outcomes, publish
    )
    return start_spans(
        statuses, home, plan, options.watermark_seconds, options.poll_seconds
    )


def read_batch_metrics(home: JobHome) -> DataFrame:
    """Read the metrics table."""
    return home.log("metrics", METRICS_SCHEMA).read()


def batch_metrics_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute the hourly job's per-batch outcome counts with a 200-second trigger."""
    options = HourlyOptions(trigger_seconds=200)
    home = JobHome.for_run(spark, folder)
    start_batch_metrics(
        stream_statuses(spark, data_dir), home, options
    ).awaitTermination()
    return read_batch_metrics(home)


def _count_outcomes(statuses: DataFrame) -> DataFrame:
    outcome = (
        when(col("text").isNull() | ~contains_any(TRACKED_TERMS), "untracked")
        .when(~contains_any([EMOTICON]), "no_smile")
        .when(~is_recent(col("span_end")), "late")
        .when(size(entity_hashtags()) > 0, "kept")
        .otherwise("no_hashtags")
    )
    counts = (count_if(col("fate") == name).alias(name) for name in _OUTCOMES)
    return aggregate_per_span(statuses.withColumn("fate", outcome), [], *counts)


def _append_metrics(
    home: JobHome, trigger_seconds: int, counts: DataFrame, period: Period
) -> None:
    due_counts = counts.filter(period.holds()).withColumnRenamed(
        "span_end", "batch_end"
    )
    end_seconds = unix_seconds("batch_end")
    day = utc_day("batch_end")
    # The lag window is partitioned by day, so each day's first batch falls back to the last
    # batch of an earlier day.
    daily_max_ends = [
        max_end
        for _, max_end in due_counts.groupBy(day).agg(F.max(end_seconds)).collect()
    ]
    if not daily_max_ends:
        return
    bookmark = Bookmark(home.spark, home.path("progress/latest-metrics"))
    known_ends = lit([bookmark.load().get("batch_end"), *daily_max_ends])
    previous_end = coalesce(
        lag(end_seconds).over(Window.partitionBy(day).orderBy(end_seconds)),
        array_max(F.filter(known_ends, lambda known_end: known_end < end_seconds)),
    )
    empty_batch_count = ((end_seconds - previous_end) / trigger_seconds).cast(
        "long"
    ) - 1
    metrics = (
        due_counts.groupBy("batch_end")
        .agg(*(F.sum(name).alias(name) for name in _OUTCOMES))
        .withColumn("received", sum(map(col, _OUTCOMES)))
        .withColumn("empty_before", coalesce(empty_batch_count, lit(0)))
    )
    home.log("metrics", METRICS_SCHEMA).append(metrics, period.number)
    bookmark.save({"batch_end": max(daily_max_ends)})
