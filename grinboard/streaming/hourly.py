"""The hourly job: computes the hourly ranking of each batch and appends it to the results.

A batch is an epoch-aligned span of arrival time, one trigger interval long. Each batch is ranked
independently, as of its end time, so several batches can report the same hour. The job writes
these outputs to its home:

* ``results``: the ranked rows, as Parquet,
* ``lines``: the same rows as text lines ``hour, hashtag, count``,
* ``run_log``: the result count of each batch with at least one tracked status,
* ``late/hourly``: deliveries received after their batch was published.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    format_string,
    lit,
    size,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from grinboard.functions.hashtags import entity_hashtags
from grinboard.functions.smiles import EMOTICON, contains_any, emoticon_count
from grinboard.functions.time import HOUR, hour_start, format_iso_time
from grinboard.options import HourlyOptions
from grinboard.plans.rankings.hourly import TRACKED_TERMS, is_recent, rank_mentions
from grinboard.schemas import INT, LONG, STRING, TIMESTAMP, record
from grinboard.sinks.result_lines import LINE_SCHEMA, format_hour_count_line
from grinboard.sources.tables import stream_statuses
from grinboard.streaming.home import JobHome
from grinboard.streaming.spans import Period, SpanPlan, aggregate_per_span, start_spans

log = logging.getLogger(__name__)

DEFAULT_HOURLY_OPTIONS = HourlyOptions(trigger_seconds=HOUR)

RESULT_SCHEMA = record(
    batch_end=TIMESTAMP,
    hour_ts=STRING,
    place=INT,
    hashtag=STRING,
    count_smiles=LONG,
    line=STRING,
)
_SUMMARY_SCHEMA = record(
    span_end=TIMESTAMP,
    last_at=TIMESTAMP,
    tracked=BooleanType(),
    hour_start=TIMESTAMP,
    hashtag=STRING,
    count_smiles=LONG,
)


def start_hourly_job(
    statuses: DataFrame, home: JobHome, options: HourlyOptions = HourlyOptions()
) -> StreamingQuery:
    """Start or resume the hourly job on a stream of statuses."""
    is_tracked = contains_any(TRACKED_TERMS)
    return start_hourly_ranking(statuses, entity_hashtags(), is_tracked, home, options)


def start_hourly_ranking(
    records: DataFrame,
    hashtags: Column,
    tracked: Column,
    home: JobHome,
    options: HourlyOptions,
) -> StreamingQuery:
    """Start the job on the ``tracked`` rows of any stream with ``text`` and ``created_at``."""
    home.pin("ranking", kind="hourly", trigger_seconds=options.trigger_seconds)
    summarize = partial(_pairs, hashtags, tracked)
    publish = partial(_publish, home, options.top_n)
    plan = SpanPlan(
        "hourly", options.trigger_seconds, _SUMMARY_SCHEMA, summarize, publish
    )
    return start_spans(
        records, home, plan, options.watermark_seconds, options.poll_seconds
    )


def read_hourly_results(home: JobHome) -> DataFrame:
    """Read all results published by the hourly job."""
    return home.log("results", RESULT_SCHEMA).read()


def read_result_counts(home: JobHome) -> DataFrame:
    """Read the result count of each batch that produced results."""
    entries = home.run_log().read().filter(col("results") > 0)
    return entries.select(col("due_at").alias("batch_end"), "results")


def hourly_job_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    options: HourlyOptions = DEFAULT_HOURLY_OPTIONS,
) -> DataFrame:
    """Run the hourly job and return the top ten per creation hour for each arrival hour."""
    home = JobHome.for_run(spark, folder)
    start_hourly_job(stream_statuses(spark, data_dir), home, options).awaitTermination()
    return read_hourly_results(home)


def hourly_job_restart(
    spark: SparkSession, data_dir: str, folder: str | None = None, instalments: int = 2
) -> DataFrame:
    """Run the hourly job with a 200-second trigger, restarting it for each chunk of history."""
    options = HourlyOptions(trigger_seconds=200)
    home = JobHome.for_instalments(spark, folder)
    columns = ["arrived_at", "created_at", "text", "entities"]
    for statuses in home.instalments(data_dir, "statuses", columns, instalments):
        start_hourly_job(statuses, home, options).awaitTermination()
    return read_hourly_results(home).drop("line")


def _pairs(hashtags: Column, tracked: Column, records: DataFrame) -> DataFrame:
    """Return the distinct (hashtag, smile count) pairs per batch and creation hour.

    Records that yield no pairs are represented by a row with a null count.
    """
    is_eligible = tracked & contains_any([EMOTICON]) & is_recent(col("span_end"))
    with_hashtags = records.withColumn("hashtags", when(is_eligible, hashtags))
    has_pairs = size("hashtags") > 0
    mentions = with_hashtags.select(
        "span_end",
        "arrived_at",
        "hashtags",
        tracked.alias("tracked"),
        when(has_pairs, hour_start("created_at")).alias("hour_start"),
        when(has_pairs, emoticon_count()).alias("count_smiles"),
    ).withColumn("hashtag", explode_outer("hashtags"))
    return aggregate_per_span(
        mentions, ["tracked", "hour_start", "hashtag", "count_smiles"]
    )


def _publish(home: JobHome, top_n: int, summaries: DataFrame, period: Period) -> None:
    due_summaries = summaries.filter(period.holds() & col("tracked"))
    due_summaries = due_summaries.withColumnRenamed("span_end", "batch_end")
    pairs = due_summaries.filter(col("count_smiles").isNotNull())
    batches = due_summaries.select("batch_end", lit(None).alias("place"))
    if not pairs.isEmpty():
        ranked = rank_mentions(pairs, top_n, ["batch_end"]).select(
            "*", format_hour_count_line()
        )
        results = home.log("results", RESULT_SCHEMA).append(ranked, period.number)
        lines = results.orderBy("batch_end", "hour_ts", "place")
        home.log("lines", LINE_SCHEMA, "text").append(lines, period.number)
        batches = batches.union(results.select("batch_end", "place"))
    elif due_summaries.isEmpty():
        return
    entries = batches.groupBy(col("batch_end").alias("due_at")).agg(
        lit("hourly").alias("job"),
        count("place").alias("results"),
        format_string("Found %d happiest hashtags for batch", count("place")).alias(
            "message"
        ),
    )
    logged_entries = home.run_log().append(entries, period.number)
    if log.isEnabledFor(logging.INFO):
        sorted_entries = logged_entries.orderBy("due_at").select(
            format_iso_time("due_at"), "results"
        )
        for entry in sorted_entries.toLocalIterator():
            log.info("Batch ending %s: %d results", *entry)
