"""Ingestion of live records that have no arrival time.

Each record is stored with an ingestion timestamp. The rankings use it as the arrival time, so
reruns produce the same results.
"""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from grinboard.options import DEFAULT_TRIGGER_SECONDS
from grinboard.schemas import LONG, STRING, STRINGS, TIMESTAMP, record
from grinboard.sinks.bookmark import Bookmark
from grinboard.streaming.home import JobHome

RECORD_SCHEMA = record(
    message_id=LONG, text=STRING, hashtags=STRINGS, created_at=STRING, lang=STRING
)
STAMPED_RECORD_SCHEMA = StructType(
    [*RECORD_SCHEMA, *record(batch_number=LONG, received_at=TIMESTAMP)]
)


def start_ingestion(
    records: DataFrame, home: JobHome, trigger_seconds: int = DEFAULT_TRIGGER_SECONDS
) -> StreamingQuery:
    """Start or resume appending each record once, unchanged, with its batch ID and ingestion time.

    Ingestion timestamps never decrease, even if the system clock moves backwards.
    """

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        bookmark = Bookmark(home.spark, home.path("progress/latest-stamp"))
        micros = max(time.time_ns() // 1000, bookmark.load().get("micros", 0))
        bookmark.save({"micros": micros})
        metadata = {
            "batch_number": lit(batch_id),
            "received_at": timestamp_micros(lit(micros)),
        }
        home.log("intake", STAMPED_RECORD_SCHEMA).append(
            batch.withColumns(metadata), batch_id
        )

    return home.start(
        "intake", records.writeStream.foreachBatch(ingest_batch), trigger_seconds
    )


def read_ingested_records(home: JobHome) -> DataFrame:
    """Read the records ingested so far."""
    return home.log("intake", STAMPED_RECORD_SCHEMA).read()


def stream_ingested_messages(home: JobHome) -> DataFrame:
    """Stream the records as messages for either ranking, using ingestion time as arrival time."""
    ingested = home.log("intake", STAMPED_RECORD_SCHEMA).stream()
    return ingested.select(
        *RECORD_SCHEMA.fieldNames(), col("received_at").alias("arrived_at")
    )


def record_intake_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None, instalments: int = 2
) -> DataFrame:
    """Ingest all messages without their arrival times and return them with ingestion timestamps."""
    home = JobHome.for_instalments(spark, folder)
    for records in home.instalments(
        data_dir, "messages", RECORD_SCHEMA.fieldNames(), instalments
    ):
        start_ingestion(records, home).awaitTermination()
    return read_ingested_records(home)
