"""Sliding-window job: rank the top keys among English statuses on every slide.

Each status is stored once, in its slide's pane, and retained until the last window containing that
pane is published. The job writes these outputs under its home directory:

* ``results``: the ranked rows, as Parquet,
* ``lines``: for each window, a header with the result count followed by the ordered result lines,
* ``run_log``: the result count of each window,
* ``late/sliding``: deliveries too late for at least one window; they still count in the others.

The lines are also written to the application log.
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
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from grinboard.functions.hashtags import entity_hashtags
from grinboard.functions.smiles import SMILE_EMOJI, contains_any, emoji_count
from grinboard.functions.time import HOUR, hour_start, format_iso_time
from grinboard.operators.panes import (
    KEY_COLUMNS,
    SlidingWindows,
    first_mention,
    key_label,
)
from grinboard.options import WindowOptions
from grinboard.plans.rankings.sliding import TRACKED_TERMS, is_english
from grinboard.schemas import INT, LONG, STRING, TIMESTAMP, record
from grinboard.sinks.result_lines import LINE_SCHEMA, format_result_line
from grinboard.sinks.segments import SegmentedTable
from grinboard.sources.tables import stream_statuses
from grinboard.streaming.home import JobHome
from grinboard.streaming.spans import (
    Period,
    SpanPlan,
    aggregate_per_span,
    start_spans,
    get_span_state_table,
)

log = logging.getLogger(__name__)

DEFAULT_SLIDING_OPTIONS = WindowOptions(trigger_seconds=600, window_seconds=HOUR)

RESULT_SCHEMA = record(
    window_end=TIMESTAMP, place=INT, hour_hashtag=STRING, count_smiles=LONG, line=STRING
)
_RUN_LOG_MESSAGE = "Found %d happiest hashtags on EN language:"
_PANE_SCHEMA = record(
    span_end=TIMESTAMP,
    last_at=TIMESTAMP,
    hour_start=TIMESTAMP,
    hashtag=STRING,
    first=record(arrived_at=TIMESTAMP, row_id=LONG, count_smiles=LONG),
)


def start_sliding_job(
    statuses: DataFrame, home: JobHome, options: WindowOptions = WindowOptions()
) -> StreamingQuery:
    """Start or resume the sliding job on a stream of statuses."""
    hashtags = when(is_english() & contains_any(TRACKED_TERMS), entity_hashtags())
    return start_sliding_ranking(statuses, "status_id", hashtags, home, options)


def start_sliding_ranking(
    records: DataFrame,
    id_column: str,
    hashtags: Column,
    home: JobHome,
    options: WindowOptions,
) -> StreamingQuery:
    """Start ranking any stream with ``text`` and ``created_at``, skipping null ``hashtags``."""
    home.pin(
        "ranking",
        kind="sliding",
        window_seconds=options.window_seconds,
        slide=options.slide,
    )
    summarize = partial(_summarize_panes, id_column, hashtags)
    publish = partial(_publish, home, options)
    retention_seconds = options.window_seconds - options.slide
    plan = SpanPlan(
        "sliding", options.slide, _PANE_SCHEMA, summarize, publish, retention_seconds
    )
    return start_spans(
        records, home, plan, options.watermark_seconds, options.poll_seconds
    )


def read_sliding_results(home: JobHome) -> DataFrame:
    """Read all results published by the sliding job."""
    return home.log("results", RESULT_SCHEMA).read()


def get_pane_state_table(home: JobHome) -> SegmentedTable:
    """Return the state table of panes retained for upcoming windows."""
    return get_span_state_table(home, "sliding", _PANE_SCHEMA)


def window_job_stream(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    options: WindowOptions = DEFAULT_SLIDING_OPTIONS,
) -> DataFrame:
    """Run the sliding job; by default, return the top ten of the past hour every ten minutes."""
    home = JobHome.for_run(spark, folder)
    start_sliding_job(
        stream_statuses(spark, data_dir), home, options
    ).awaitTermination()
    return read_sliding_results(home)


def window_job_defaults(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the job with ``WindowOptions`` defaults: top ten, ten-minute window, ten-second slide."""
    return window_job_stream(spark, data_dir, folder, WindowOptions()).drop("line")


def window_job_restart(
    spark: SparkSession, data_dir: str, folder: str | None = None, instalments: int = 2
) -> DataFrame:
    """Run the sliding job with 300-second windows, restarting for each chunk of the history."""
    options = WindowOptions(trigger_seconds=150, window_seconds=300)
    home = JobHome.for_instalments(spark, folder)
    columns = ["status_id", "arrived_at", "created_at", "lang", "text", "entities"]
    for statuses in home.instalments(data_dir, "statuses", columns, instalments):
        start_sliding_job(statuses, home, options).awaitTermination()
    return read_sliding_results(home).drop("line")


def _summarize_panes(id_column: str, hashtags: Column, records: DataFrame) -> DataFrame:
    """Return the first mention of each key per pane. Records without keys yield a null-key row."""
    with_hashtags = records.withColumn(
        "hashtags", when(contains_any(SMILE_EMOJI), hashtags)
    )
    has_keys = size("hashtags") > 0
    mentions = with_hashtags.select(
        "span_end",
        "arrived_at",
        "hashtags",
        col(id_column).alias("row_id"),
        when(has_keys, hour_start("created_at")).alias("hour_start"),
        when(has_keys, emoji_count()).alias("count_smiles"),
    ).withColumn("hashtag", explode_outer("hashtags"))
    return aggregate_per_span(mentions, KEY_COLUMNS, first_mention())


def _publish(
    home: JobHome, options: WindowOptions, summaries: DataFrame, period: Period
) -> None:
    pane_end = unix_seconds("span_end")
    in_due_window = pane_end.between(
        period.after + options.slide - options.window_seconds + 1, period.until
    )
    panes = summaries.filter(in_due_window & col("hashtag").isNotNull()).select(
        col("span_end").alias("pane_end"), *KEY_COLUMNS, "first", "first.count_smiles"
    )
    if panes.isEmpty():
        return
    windows = SlidingWindows(
        options.window_seconds, options.slide, within_pane=["first"]
    )
    ranked = windows.top_per_window(panes, options.top_n, period.after, period.until)
    formatted = ranked.select("*", key_label()).select(
        "*", format_result_line("hour_hashtag", "count_smiles")
    )
    results = home.log("results", RESULT_SCHEMA).append(formatted, period.number)
    home.log("lines", LINE_SCHEMA, "text").append(_with_headers(results), period.number)
    log_entries = results.groupBy(col("window_end").alias("due_at")).agg(
        lit("window").alias("job"),
        count("*").alias("results"),
        format_string(_RUN_LOG_MESSAGE, count("*")).alias("message"),
    )
    home.run_log().append(log_entries, period.number)
    if log.isEnabledFor(logging.INFO):
        for row in _with_headers(results).toLocalIterator():
            log.info("%s", row.line)


def _with_headers(results: DataFrame) -> DataFrame:
    header = format_string(
        "Window ending %s: %d results", format_iso_time("window_end"), count("*")
    )
    headers = results.groupBy("window_end").agg(
        lit(0).alias("place"), header.alias("line")
    )
    return (
        headers.unionByName(results.select("window_end", "place", "line"))
        .repartitionByRange("window_end")
        .sortWithinPartitions("window_end", "place")
    )
