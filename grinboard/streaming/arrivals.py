"""Deduplicate a stream of statuses, keeping the first delivery of each.

A status can be redelivered at any time, so its ID is kept in state indefinitely. Files must
land in arrival order; within a micro-batch the rows may be in any order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from grinboard.functions.hashtags import distinct_hashtags
from grinboard.functions.smiles import (
    ALL_SMILES,
    contains_any,
    emoji_count,
    emoticon_count,
)
from grinboard.operators.deliveries import deduplicate_deliveries
from grinboard.options import DEFAULT_TRIGGER_SECONDS
from grinboard.schemas import LONG, STRING, STRINGS, TIMESTAMP, record
from grinboard.streaming.home import JobHome

_SMILING_STATUS_SCHEMA = record(
    status_id=LONG,
    arrived_at=TIMESTAMP,
    created_at=TIMESTAMP,
    lang=STRING,
    hashtags=STRINGS,
    emoticons=LONG,
    emoji=LONG,
)


def start_smiling_arrivals(
    statuses: DataFrame, home: JobHome, trigger_seconds: int = DEFAULT_TRIGGER_SECONDS
) -> StreamingQuery:
    """Start or resume writing deduplicated statuses that contain any smile, without their text.

    Spark allows no further stateful operator in the deduplication query. Stateful jobs therefore
    read its output through ``stream_smiling_arrivals``, which several of them can share.
    """
    deduplicated = deduplicate_deliveries(
        statuses,
        "created_at",
        "lang",
        distinct_hashtags().alias("hashtags"),
        emoticon_count().alias("emoticons"),
        emoji_count().alias("emoji"),
        where=contains_any(ALL_SMILES),
    )
    write_batch = home.log("arrivals", _SMILING_STATUS_SCHEMA).append
    return home.start_batches(
        "arrivals", deduplicated, write_batch, trigger_seconds, "update"
    )


def stream_smiling_arrivals(home: JobHome) -> DataFrame:
    """Read the output of ``start_smiling_arrivals`` as a stream."""
    return home.log("arrivals", _SMILING_STATUS_SCHEMA).stream()
