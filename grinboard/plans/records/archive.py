"""An archive with one current row per status, merged one day at a time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    expr,
    lead,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, DateType

from grinboard.functions.time import on_utc_day, utc_day
from grinboard.schemas import INT, LONG, STRING, TIMESTAMP, record
from grinboard.sinks.files import write_table
from grinboard.sinks.segments import SegmentedTable
from grinboard.sources.tables import read_statuses, read_table
from grinboard.workspace import create_scratch_dir

_CONTENT_SCHEMA = record(
    created_at=TIMESTAMP, author_id=LONG, author_followers=INT, text=STRING
)
_ENTRY_SCHEMA = record(
    status_id=LONG,
    filed_on=DateType(),
    withdrawn=BooleanType(),
    first_arrived_at=TIMESTAMP,
    last_arrived_at=TIMESTAMP,
    deliveries=LONG,
    content=_CONTENT_SCHEMA,
)


class StatusArchive:
    """Merge-on-read table holding the latest delivery of each non-deleted status.

    Each merge appends only that day's entries, which are resolved on read. Deletions are stored as
    tombstones, so later deliveries cannot restore a deleted status. Deleted or superseded texts are
    removed from the current files at the next compaction.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = SegmentedTable(spark, path, _ENTRY_SCHEMA)

    def read(self) -> DataFrame:
        """Return the archived statuses with first and last arrival times and delivery counts."""
        status_window = Window.partitionBy("status_id")
        return (
            _resolve_entries(self._table.read())
            .withColumn(
                "first_arrived_at", F.min("first_arrived_at").over(status_window)
            )
            .withColumn("deliveries", F.sum("deliveries").over(status_window))
            .filter(col("content").isNotNull())
            .select(
                "status_id",
                "first_arrived_at",
                "last_arrived_at",
                "deliveries",
                "content.*",
            )
        )

    def merge_all(self, statuses: DataFrame, deletions: DataFrame) -> None:
        """Upsert statuses and apply deletion notices, oldest day first.

        Deliveries are counted per UTC day, so full-day merges are idempotent and order-independent.
        """
        # Partition the input by day once to avoid rescanning it for each day.
        path = f"{create_scratch_dir(statuses.sparkSession, 'changes')}/days"
        changes = write_table(
            _build_daily_changes(statuses, deletions), path, folder_per="filed_on"
        )
        for (day,) in sorted(changes.select("filed_on").distinct().collect()):
            self._table.append(changes.filter(col("filed_on") == day), _resolve_entries)

    def merge_day(self, day: date, statuses: DataFrame, deletions: DataFrame) -> None:
        """Merge the deliveries and deletion notices for a single UTC day."""
        deliveries = statuses.filter(on_utc_day("arrived_at", day))
        deletion_notices = deletions.filter(on_utc_day("noticed_at", day))
        self._table.append(
            _build_daily_changes(deliveries, deletion_notices), _resolve_entries
        )

    def compact(self) -> None:
        """Rewrite the whole archive, dropping deleted and superseded texts."""
        self._table.compact(_resolve_entries)


def status_archive_merge(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Merge all days, or a single ``day``, into the archive and return the current statuses."""
    archive = StatusArchive(spark, folder or create_scratch_dir(spark, "archive"))
    statuses = read_statuses(spark, data_dir)
    deletions = read_table(spark, data_dir, "deletions")
    if day is None:
        archive.merge_all(statuses, deletions)
    else:
        archive.merge_day(day, statuses, deletions)
    return archive.read()


def _build_daily_changes(statuses: DataFrame, deletions: DataFrame) -> DataFrame:
    """Build one entry per status for each day on which it was delivered or deleted."""
    key_cols = ["status_id", "filed_on"]
    deliveries = statuses.withColumn("filed_on", utc_day("arrived_at"))
    deletion_notices = deletions.withColumn("filed_on", utc_day("noticed_at"))
    # Counting distinct arrival times takes two shuffles, so exclude the text from this aggregation.
    arrival_stats = (
        deliveries.select(*key_cols, "arrived_at")
        .unionByName(deletion_notices.select(key_cols), allowMissingColumns=True)
        .groupBy(key_cols)
        .agg(
            bool_or(col("arrived_at").isNull()).alias("withdrawn"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
            count_distinct("arrived_at").alias("deliveries"),
        )
    )
    latest_content = max_by(struct(*_CONTENT_SCHEMA.fieldNames()), "arrived_at").alias(
        "content"
    )
    changes = arrival_stats.join(
        deliveries.groupBy(key_cols).agg(latest_content), key_cols, "left"
    )
    return changes.withColumn("content", when(~col("withdrawn"), col("content")))


def _resolve_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate by status and day. Only the latest entry of a non-deleted status keeps content.

    The input has one entry per status per merge, regardless of the number of deliveries.
    """
    status_window = Window.partitionBy("status_id")
    ordered_window = status_window.orderBy("filed_on", "deliveries")
    is_deleted = bool_or("withdrawn").over(status_window)
    next_day = lead("filed_on").over(ordered_window)
    return (
        entries.withColumns({"withdrawn": is_deleted, "next_day": next_day})
        .filter(~col("next_day").eqNullSafe(col("filed_on")))
        .withColumn(
            "content", expr("IF(next_day IS NULL AND NOT withdrawn, content, NULL)")
        )
    )
