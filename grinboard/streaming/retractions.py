"""Retractions: smile counts that live leaderboards must subtract when a status is deleted."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size
from pyspark.sql.streaming import StreamingQuery

from grinboard.functions.time import HOUR, add_seconds, seconds_between
from grinboard.operators.deliveries import explode_hashtags
from grinboard.operators.skew import join_salted
from grinboard.options import DEFAULT_TRIGGER_SECONDS, require_at_least
from grinboard.schemas import LONG, STRING, STRINGS, TIMESTAMP, record
from grinboard.sources.tables import stream_statuses, stream_table
from grinboard.streaming.arrivals import stream_smiling_arrivals, start_smiling_arrivals
from grinboard.streaming.home import JobHome
from grinboard.streaming.spans import Period, SpanPlan, start_spans

RETRACTION_SCHEMA = record(
    status_id=LONG,
    hashtag=STRING,
    arrived_at=TIMESTAMP,
    noticed_at=TIMESTAMP,
    smiles=LONG,
)
# Each row is either a status (``status_at`` is set) or a deletion notice (``noticed_at`` is set).
_JOIN_STATE_SCHEMA = record(
    span_end=TIMESTAMP,
    status_id=LONG,
    status_at=TIMESTAMP,
    hashtags=STRINGS,
    smiles=LONG,
    noticed_at=TIMESTAMP,
)


def start_retractions(
    arrivals: DataFrame,
    deletions: DataFrame,
    home: JobHome,
    within_seconds: int = HOUR,
    trigger_seconds: int = DEFAULT_TRIGGER_SECONDS,
) -> StreamingQuery:
    """Join ``stream_smiling_arrivals`` to deletions at most ``within_seconds`` earlier or later.

    Either stream may run ahead: its rows are buffered until the other catches up. A status is
    retracted once, with its earliest deletion notice, after its join window closes.
    """
    require_at_least(0, within_seconds=within_seconds)
    eligible_arrivals = arrivals.filter((col("emoticons") > 0) & (size("hashtags") > 0))
    statuses = eligible_arrivals.selectExpr(
        "status_id",
        "arrived_at",
        "arrived_at AS status_at",
        "hashtags",
        "emoticons AS smiles",
    )
    notices = deletions.selectExpr(
        "status_id", "noticed_at AS arrived_at", "noticed_at"
    )
    plan = SpanPlan(
        "retractions",
        1,
        _JOIN_STATE_SCHEMA,
        lambda df: df.distinct(),
        partial(_publish_retractions, home, within_seconds),
        memory_seconds=2 * within_seconds,
        clocks=("status_at", "noticed_at"),
    )
    events = statuses.unionByName(notices, allowMissingColumns=True)
    return start_spans(events, home, plan, 0, trigger_seconds)


def read_retractions(home: JobHome) -> DataFrame:
    """Read the retractions emitted so far, one row per status and hashtag."""
    return home.log("retractions", RETRACTION_SCHEMA).read()


def retractions_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the job and return the smile counts of statuses deleted within an hour of arrival."""
    home = JobHome.for_run(spark, folder)
    deletions = stream_table(spark, data_dir, "deletions")
    start_smiling_arrivals(stream_statuses(spark, data_dir), home).awaitTermination()
    start_retractions(stream_smiling_arrivals(home), deletions, home).awaitTermination()
    return read_retractions(home)


def _publish_retractions(
    home: JobHome, within_seconds: int, held: DataFrame, period: Period
) -> None:
    is_due = col("status_at").isNotNull() & period.holds(
        add_seconds("span_end", within_seconds)
    )
    statuses = held.filter(is_due).selectExpr(
        "status_id", "status_at AS arrived_at", "hashtags", "smiles"
    )
    notices = held.filter(col("noticed_at").isNotNull()).select(
        "status_id", "noticed_at"
    )
    retracted = (
        join_salted(notices, statuses, ["status_id"], ["noticed_at"])
        .filter(F.abs(seconds_between("arrived_at", "noticed_at")) <= within_seconds)
        .groupBy(statuses.columns)
        .agg(F.min("noticed_at").alias("noticed_at"))
    )
    home.log("retractions", RETRACTION_SCHEMA).append(
        explode_hashtags(retracted), period.number
    )
