"""Deduplication of the receivers' overlapping deliveries into one stream, with bounded state."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    least,
    lit,
    min_by,
    struct,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from grinboard.functions.time import HOUR, seconds_between, time_bucket_start
from grinboard.options import DEFAULT_TRIGGER_SECONDS, require_at_least
from grinboard.schemas import LONG, STRING, TIMESTAMP, record
from grinboard.sources.tables import stream_statuses
from grinboard.streaming.home import JobHome
from grinboard.streaming.spans import (
    Period,
    SpanPlan,
    aggregate_per_span,
    start_spans,
    get_span_state_table,
)

DELIVERY_SCHEMA = record(
    status_id=LONG,
    arrived_at=TIMESTAMP,
    created_at=TIMESTAMP,
    author_id=LONG,
    text=STRING,
)
# The first and last delivery of a status within a one-second bucket.
_DELIVERY_SUMMARY_SCHEMA = record(
    span_end=TIMESTAMP, status_id=LONG, last_at=TIMESTAMP, first=DELIVERY_SCHEMA
)
_JOB_NAME = "clean_deliveries"


def deduplicate_deliveries(
    incoming: DataFrame, processed: DataFrame, memory_seconds: int
) -> DataFrame:
    """Return the deliveries in the ``incoming`` summaries that are not duplicates.

    A delivery is a duplicate if, within ``memory_seconds``, any delivery of the same status
    precedes it or an already ``processed`` one follows it.
    """
    # In a bucket of ``memory_seconds``, only the first delivery can be emitted and only the last
    # can suppress a later one. Each status needs one row per bucket, however often it is delivered.
    history = processed.select(
        "status_id", "last_at", col("first.arrived_at").alias("judged_at")
    )
    buckets = (
        incoming.unionByName(history, allowMissingColumns=True)
        .groupBy("status_id", time_bucket_start("last_at", memory_seconds))
        .agg(
            min_by("first", "first.arrived_at").alias("first"),
            F.max("last_at").alias("last_at"),
            F.min("judged_at").alias("judged_at"),
        )
    )
    status_window = Window.partitionBy("status_id").orderBy("last_at")
    min_gap_seconds = least(
        seconds_between(lag("last_at").over(status_window), "first.arrived_at"),
        seconds_between("first.arrived_at", lead("judged_at").over(status_window)),
    )
    return (
        buckets.withColumn(
            "is_alone", coalesce(min_gap_seconds > memory_seconds, lit(True))
        )
        .filter(col("is_alone") & col("judged_at").isNull())
        .select("first.*")
    )


def read_dedup_state(home: JobHome, memory_seconds: int = HOUR) -> DataFrame:
    """Return the last delivery time of each status that can still suppress a new delivery."""
    state_table = get_span_state_table(home, _JOB_NAME, _DELIVERY_SUMMARY_SCHEMA)
    (clock,) = state_table.notes.get("clocks", [0])
    unexpired = state_table.read().filter(
        unix_seconds("last_at") >= clock - memory_seconds
    )
    return unexpired.groupBy("status_id").agg(F.max("last_at").alias("last_at"))


def start_redelivery_filter(
    statuses: DataFrame,
    home: JobHome,
    memory_seconds: int = HOUR,
    trigger_seconds: int = DEFAULT_TRIGGER_SECONDS,
    wait_seconds: int = 0,
) -> StreamingQuery:
    """Emit a status on first delivery, and again only after a gap longer than ``memory_seconds``.

    Deliveries are buffered for ``wait_seconds``, and in catch-up mode until the backlog is read, so
    that they are processed in arrival order. A delivery later than that is emitted only if the
    state has no delivery of the same status within ``memory_seconds`` before or after it.

    Spark's ``dropDuplicatesWithinWatermark`` is unsuitable here: a dropped duplicate would not
    refresh the state TTL, and which delivery is kept would depend on micro-batch boundaries.
    """
    require_at_least(1, memory_seconds=memory_seconds)
    require_at_least(0, wait_seconds=wait_seconds)
    publish = partial(_publish_deduplicated, home, memory_seconds)
    plan = SpanPlan(
        _JOB_NAME,
        1,
        _DELIVERY_SUMMARY_SCHEMA,
        _summarize_deliveries,
        publish,
        memory_seconds,
        admits_late=True,
    )
    deliveries = statuses.select(
        [name for name in DELIVERY_SCHEMA.names if name in statuses.columns]
    )
    return start_spans(deliveries, home, plan, wait_seconds, trigger_seconds)


def read_clean_deliveries(home: JobHome) -> DataFrame:
    """Read the deduplicated deliveries."""
    return home.log(_JOB_NAME, DELIVERY_SCHEMA).read()


def redelivery_filter_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the job and return the deliveries whose status was not seen in the preceding hour."""
    home = JobHome.for_run(spark, folder)
    start_redelivery_filter(stream_statuses(spark, data_dir), home).awaitTermination()
    return read_clean_deliveries(home)


def _summarize_deliveries(deliveries: DataFrame) -> DataFrame:
    first_delivery = min_by(struct(*DELIVERY_SCHEMA.fieldNames()), "arrived_at").alias(
        "first"
    )
    return aggregate_per_span(
        deliveries, ["status_id", unix_seconds("arrived_at")], first_delivery
    )


def _publish_deduplicated(
    home: JobHome, memory_seconds: int, sightings: DataFrame, period: Period
) -> None:
    incoming = sightings.filter(period.holds())
    if not incoming.isEmpty():
        processed = sightings.filter(unix_seconds("span_end") <= period.after)
        matching_history = processed.join(
            incoming.select("status_id").distinct(), "status_id", "left_semi"
        )
        deduplicated = deduplicate_deliveries(
            incoming, matching_history, memory_seconds
        )
        home.log(_JOB_NAME, DELIVERY_SCHEMA).append(deduplicated, period.number)
