"""Alerts for statuses that exceed a hashtag's all-time highest smile count."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct
from pyspark.sql.streaming import StreamingQuery

from grinboard.operators.deliveries import explode_hashtags, smiling_statuses
from grinboard.options import DEFAULT_TRIGGER_SECONDS
from grinboard.schemas import LONG, STRING, TIMESTAMP, record
from grinboard.sinks.segments import SegmentedTable
from grinboard.sources.tables import stream_statuses
from grinboard.streaming.home import JobHome

ALERT_SCHEMA = record(
    hashtag=STRING,
    status_id=LONG,
    arrived_at=TIMESTAMP,
    smiles=LONG,
    previous_record=LONG,
)
_RECORD_HIGH_SCHEMA = record(hashtag=STRING, record=LONG)


def find_new_record_highs(statuses: DataFrame, records: DataFrame) -> DataFrame:
    """Return statuses that exceed a hashtag's high in ``records`` and all its earlier statuses."""
    # Only the first status with a given smile count can set a record high, so each hashtag is
    # reduced to one row per distinct count, however many statuses it has.
    candidates = (
        explode_hashtags(statuses)
        .groupBy("hashtag", "smiles")
        .agg(F.min(struct("arrived_at", "status_id")).alias("first"))
        .select("hashtag", "smiles", "first.*")
    )
    preceding_window = (
        Window.partitionBy("hashtag")
        .orderBy("arrived_at", "status_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_high = greatest(F.max("smiles").over(preceding_window), "record", lit(0))
    return (
        candidates.join(records, "hashtag", "left")
        .withColumn("previous_record", previous_high)
        .filter(col("smiles") > col("previous_record"))
        .select(ALERT_SCHEMA.fieldNames())
    )


def start_record_high_alerts(
    statuses: DataFrame, home: JobHome, trigger_seconds: int = DEFAULT_TRIGGER_SECONDS
) -> StreamingQuery:
    """Start or resume appending alerts. Record highs are stored in a table and never expire."""
    highs_table = SegmentedTable(home.spark, home.path("records"), _RECORD_HIGH_SCHEMA)

    def emit_alerts(batch: DataFrame, batch_id: int) -> None:
        if highs_table.has_batch(batch_id):
            return
        batch_hashtags = explode_hashtags(batch).select("hashtag").distinct()
        current_highs = _max_per_hashtag(
            highs_table.read().join(batch_hashtags, "hashtag", "left_semi")
        )
        alerts = home.log("alerts", ALERT_SCHEMA).append(
            find_new_record_highs(batch, current_highs), batch_id
        )
        new_highs = _max_per_hashtag(alerts.withColumnRenamed("smiles", "record"))
        highs_table.append(new_highs, _max_per_hashtag, batch_id=batch_id)

    new_statuses = smiling_statuses(statuses)
    return home.start_batches(
        "alerts", new_statuses, emit_alerts, trigger_seconds, "update"
    )


def read_record_high_alerts(home: JobHome) -> DataFrame:
    """Read the alerts emitted so far."""
    return home.log("alerts", ALERT_SCHEMA).read()


def record_highs_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the job and return an alert for each status that set a hashtag's record smile count."""
    home = JobHome.for_run(spark, folder)
    start_record_high_alerts(stream_statuses(spark, data_dir), home).awaitTermination()
    return read_record_high_alerts(home)


def _max_per_hashtag(records: DataFrame) -> DataFrame:
    return records.groupBy("hashtag").agg(F.max("record").alias("record"))
