"""Streaming jobs that publish results for each span (arrival-time bucket) once it closes.

Each micro-batch is aggregated per span, and the summaries are written once and retained until they
are no longer needed. A span closes when the job's clock passes its end plus the allowed lateness:

* In live mode, the clock is the latest arrival time of any delivery, even one the job filters out.
  While the input is idle, it advances with wall-clock time.
* In catch-up mode, it is paused until the backlog is read, so files may arrive in any order.

Rows whose span has closed are written to the job's ``late`` directory, and their count is logged.
Spark's watermarks are unsuitable here: they cannot be paused, and they silently drop late rows.
"""

import logging
import threading
import time
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    greatest,
    lit,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from grinboard.functions.time import time_bucket_end
from grinboard.sinks.segments import SegmentedTable
from grinboard.streaming.home import JobHome

log = logging.getLogger(__name__)

# Sentinel earlier than any arrival time, in epoch seconds.
_MIN_EPOCH_SECONDS = -(2**40)

# Per-job locks that serialize micro-batch processing and the background clock thread.
_JOB_LOCKS: dict[str, threading.Lock] = defaultdict(threading.Lock)


@dataclass(frozen=True)
class Period:
    """A range ``(after, until]`` of span ends, in epoch seconds, that are published together."""

    number: int
    after: int
    until: int

    def holds(self, end_column: Column | str = "span_end") -> Column:
        return unix_seconds(end_column).between(self.after + 1, self.until)


@dataclass(frozen=True)
class SpanPlan:
    """Configuration for aggregating and publishing spans of length ``seconds``.

    ``summarize`` aggregates deliveries into rows of ``schema``; both have a ``span_end`` column.
    ``clocks`` names the summary columns that track each input's progress. ``publish`` receives at
    least the summaries of a period and the preceding ``memory_seconds``, and must be idempotent.
    With ``admits_late``, late rows go to the earliest open span instead of the late-row output.
    """

    name: str
    seconds: int
    schema: StructType
    summarize: Callable[[DataFrame], DataFrame]
    publish: Callable[[DataFrame, Period], None]
    memory_seconds: int = 0
    admits_late: bool = False
    clocks: Sequence[str] = ("last_at",)


def aggregate_per_span(
    df: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Aggregate by span and ``keys``, adding each group's latest arrival time as ``last_at``."""
    return df.groupBy("span_end", *keys).agg(
        F.max("arrived_at").alias("last_at"), *aggregates
    )


def get_span_state_table(
    home: JobHome, job_name: str, schema: StructType
) -> SegmentedTable:
    """Return the state table of span summaries retained by ``job_name``."""
    return SegmentedTable(home.spark, home.path(f"spans/{job_name}"), schema)


def read_late_rows(home: JobHome, job_name: str, schema: StructType) -> DataFrame:
    """Read the rows that reached ``job_name`` after their span had closed."""
    return home.log(f"late/{job_name}", schema).read()


def start_spans(
    deliveries: DataFrame,
    home: JobHome,
    plan: SpanPlan,
    wait_seconds: int,
    poll_seconds: int,
) -> StreamingQuery:
    """Start or resume a job. In catch-up mode, block until the backlog is read and published.

    A missing ``arrived_at`` defaults to the micro-batch timestamp, which Spark checkpoints and
    reuses on retry.
    """
    arrived_at = col("arrived_at") if "arrived_at" in deliveries.columns else lit(None)
    timestamped = deliveries.withColumn(
        "arrived_at", coalesce(arrived_at, current_timestamp())
    )
    job = _SpanJob(home, plan, wait_seconds)
    tick = home.latest_tick()
    query = home.start(
        plan.name, timestamped.writeStream.foreachBatch(job.take), poll_seconds
    )
    if home.catch_up:
        query.awaitTermination()
        job.close_due_spans(tick)
    else:
        threading.Thread(target=job.keep_time, args=(query,), daemon=True).start()
    return query


class _SpanJob:
    def __init__(self, home: JobHome, plan: SpanPlan, wait_seconds: int):
        self._home = home
        self._plan = plan
        self._wait_seconds = wait_seconds
        self._table = get_span_state_table(home, plan.name, plan.schema)
        self._turn = _JOB_LOCKS[home.path(plan.name)]
        self._last_input = time.monotonic()

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._turn:
            if not self._table.has_batch(batch_id):
                self._store(batch_df, batch_id)
            self._last_input = time.monotonic()
        if not self._home.catch_up:
            # Cap the tick at the latest arrival seen, since rows it covers may still be unread.
            latest_arrival = max(self._table.notes["clocks"])
            self.close_due_spans(
                min(self._home.latest_tick() or _MIN_EPOCH_SECONDS, latest_arrival)
            )

    def keep_time(self, query: StreamingQuery) -> None:
        """Advance the clock whenever the query has processed all available input."""
        while query.isActive:
            try:
                tick, polled_at = self._home.latest_tick(), time.monotonic()
                query.processAllAvailable()
                if query.isActive:
                    self.close_due_spans(tick, max(polled_at - self._last_input, 0))
            except StreamingQueryException:
                return
            except Exception:
                log.exception(
                    "%s could not publish and will try again", self._plan.name
                )

    def close_due_spans(self, tick: float | None, idle_seconds: float = 0) -> None:
        with self._turn:
            self._publish_closed()
            metadata = self._table.notes
            clock = max(
                min(metadata.get("clocks", [_MIN_EPOCH_SECONDS])) + idle_seconds,
                tick or _MIN_EPOCH_SECONDS,
            )
            until = (
                int((clock - self._wait_seconds) // self._plan.seconds)
                * self._plan.seconds
            )
            period_number, _, after = metadata.get(
                "closed", (-1, None, _MIN_EPOCH_SECONDS)
            )
            if until > after:
                # Commit the period before publishing so that a restart replays the same one.
                self._table.commit(
                    self._table.segments, closed=(period_number + 1, after, until)
                )
                self._publish_closed()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        plan, metadata = self._plan, self._table.notes
        closed_until = metadata.get("closed", [_MIN_EPOCH_SECONDS])[-1]
        span_end = time_bucket_end("arrived_at", plan.seconds)
        if plan.admits_late and "closed" in metadata:
            span_end = greatest(
                span_end, timestamp_seconds(lit(closed_until + plan.seconds))
            )
        segment_name = self._table.write(
            plan.summarize(batch_df.withColumn("span_end", span_end))
        )
        bounds = [F.min("span_end"), F.max("span_end"), *map(F.max, plan.clocks)]
        epoch_bounds = (
            coalesce(unix_seconds(bound), lit(_MIN_EPOCH_SECONDS)) for bound in bounds
        )
        min_end, max_end, *clocks = (
            self._table.read([segment_name]).agg(*epoch_bounds).first()
        )
        if _MIN_EPOCH_SECONDS < min_end <= closed_until:
            late_df = batch_df.filter(unix_seconds(span_end) <= closed_until)
            written_df = self._home.log(f"late/{plan.name}", batch_df.schema).append(
                late_df, batch_id
            )
            log.warning(
                "%d rows came too late for %s and were set aside",
                written_df.count(),
                plan.name,
            )
        clocks = list(map(max, clocks, metadata.get("clocks", clocks)))
        segments = self._table.segments | {segment_name: (min_end, max_end)}
        self._table.commit(segments, batch_id=batch_id, clocks=clocks)

    def _publish_closed(self) -> None:
        metadata = self._table.notes
        retention_seconds = self._plan.memory_seconds
        if metadata.get("closed") == metadata.get("published"):
            return
        period = Period(*metadata["closed"])
        segments = self._table.segments
        required_segments = [
            name
            for name, (min_end, max_end) in segments.items()
            if min_end <= period.until and max_end + retention_seconds > period.after
        ]
        if required_segments:
            self._plan.publish(self._table.read(required_segments), period)
        retained_segments = {
            name: bounds
            for name, bounds in segments.items()
            if bounds[1] + retention_seconds > period.until
        }
        self._table.commit(retained_segments, published=metadata["closed"])
