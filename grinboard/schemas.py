"""Explicit schemas for the input tables and the records that jobs exchange."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
STRING = StringType()
STRINGS = ArrayType(STRING)
TIMESTAMP = TimestampType()


def record(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Columns that the rankings require in a caller-supplied message.
MESSAGE_RECORD_SCHEMA = record(text=STRING, hashtags=STRINGS, created_at=STRING)

# A candidate row for the hourly ranking.
HOUR_COUNT_RECORD_SCHEMA = record(hour_ts=STRING, hashtag=STRING, count_smiles=LONG)

# A message with its smile emoji count.
TEXT_COUNT_RECORD_SCHEMA = record(
    message_id=LONG, text=STRING, hour_ts=STRING, hashtags=STRINGS, count_smiles=LONG
)

# A status flattened for consumers that cannot read nested data.
STATUS_RECORD_SCHEMA = record(
    status_id=LONG,
    text=STRING,
    hashtags=STRINGS,
    created_at=STRING,
    lang=STRING,
    arrived_at=TIMESTAMP,
)

TABLE_SCHEMAS = {
    "statuses": record(
        status_id=LONG,
        arrived_at=TIMESTAMP,
        created_at=TIMESTAMP,
        author_id=LONG,
        author_followers=INT,
        lang=STRING,
        text=STRING,
        entities=record(
            hashtags=ArrayType(record(text=STRING, indices=ArrayType(INT)))
        ),
        reply_to_id=LONG,
        repost_of_id=LONG,
    ),
    "messages": record(
        message_id=LONG,
        text=STRING,
        hashtags=STRINGS,
        created_at=STRING,
        lang=STRING,
        arrived_at=TIMESTAMP,
    ),
    "feed_lines": record(
        line_id=LONG,
        receiver_id=LONG,
        connection_id=LONG,
        received_at=TIMESTAMP,
        payload=STRING,
    ),
    "deletions": record(status_id=LONG, author_id=LONG, noticed_at=TIMESTAMP),
    "mood_ratings": record(status_id=LONG, rater_id=LONG, rating=INT),
    "job_settings": record(
        job_id=LONG,
        job_kind=STRING,
        top_n=STRING,
        trigger_seconds=STRING,
        window_seconds=STRING,
        slide_seconds=STRING,
        watermark_seconds=STRING,
    ),
    "track_terms": record(job_id=LONG, term=STRING),
    "mood_markers": record(marker_set=STRING, marker=STRING, weight=INT),
}
