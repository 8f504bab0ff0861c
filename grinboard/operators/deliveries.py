"""Deduplication of deliveries into statuses. The feed can redeliver a status, even days later."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    explode,
    min_by,
    size,
    struct,
    when,
)

from grinboard.functions.hashtags import distinct_hashtags, entity_hashtags
from grinboard.functions.smiles import EMOTICON, contains_any, count_markers


def deduplicate_deliveries(
    deliveries: DataFrame, *columns: Column | str, where: Column | None = None
) -> DataFrame:
    """Return ``status_id``, ``arrived_at`` and ``columns`` from the first delivery of each status.

    ``where`` keeps the statuses whose *first* delivery matches it. Both it and ``columns`` are
    evaluated before the shuffle, so text is shuffled only if selected, and a delivery that fails
    the predicate contributes only its id and timestamp.

    A stream written in update mode emits each status in the micro-batch where it first appears.
    """
    summaries = summarize_deliveries(deliveries, *columns, where=where)
    if deliveries.isStreaming:
        summaries = summaries.filter(~col("seen_before"))
    return summaries.filter(col("facts").isNotNull()).select(
        "status_id", "arrived_at", "facts.*"
    )


def summarize_deliveries(
    deliveries: DataFrame, *columns: Column | str, where: Column | None = None
) -> DataFrame:
    """Return each status's first ``arrived_at``, its ``last_arrived_at`` and a ``facts`` struct.

    ``facts`` holds ``columns`` from the first delivery, or null if that delivery fails ``where``.
    Streaming input adds two flags: ``seen_before`` (an earlier micro-batch contained the status)
    and ``is_earliest`` (the current micro-batch contains its earliest delivery so far).
    """
    payload = struct(*columns) if where is None else when(where, struct(*columns))
    projected = deliveries.select("status_id", "arrived_at", payload.alias("facts"))
    aggregations = [
        F.min("arrived_at").alias("arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        min_by("facts", "arrived_at").alias("facts"),
    ]
    if deliveries.isStreaming:
        # dropDuplicates would keep an arbitrary delivery from a micro-batch, not the earliest. The
        # current timestamp identifies the micro-batch: Spark logs it and reuses it on a retry.
        projected = projected.withColumn("batch", current_timestamp())
        first_batch = F.min(struct("arrived_at", "batch"))["batch"]
        aggregations.append((F.min("batch") < F.max("batch")).alias("seen_before"))
        aggregations.append((first_batch == F.max("batch")).alias("is_earliest"))
    return projected.groupBy("status_id").agg(*aggregations)


def tagged_statuses(
    deliveries: DataFrame,
    *columns: Column | str,
    markers: Sequence[str] = (EMOTICON,),
    where: Column | None = None,
) -> DataFrame:
    """Return the deduplicated statuses that have hashtags, with their distinct ``hashtags``.

    ``smiles`` is the number of ``markers`` in the text.
    """
    has_hashtags = size(entity_hashtags()) > 0
    return deduplicate_deliveries(
        deliveries,
        distinct_hashtags().alias("hashtags"),
        count_markers(markers).alias("smiles"),
        *columns,
        where=has_hashtags if where is None else has_hashtags & where,
    ).filter(size("hashtags") > 0)


def smiling_statuses(
    deliveries: DataFrame,
    *columns: Column | str,
    markers: Sequence[str] = (EMOTICON,),
    where: Column | None = None,
) -> DataFrame:
    """Return the ``tagged_statuses`` that contain at least one smile marker."""
    predicate = (
        contains_any(markers) if where is None else where & contains_any(markers)
    )
    return tagged_statuses(deliveries, *columns, markers=markers, where=predicate)


def explode_hashtags(df: DataFrame) -> DataFrame:
    """Explode ``hashtags`` into one row per ``hashtag``. Null and empty arrays produce no rows."""
    return df.withColumn("hashtag", explode("hashtags")).drop("hashtags")


def with_delivery_columns(
    df: DataFrame, deliveries: DataFrame, *columns: str
) -> DataFrame:
    """Add ``columns`` from ``deliveries`` by joining on ``status_id`` and ``arrived_at``.

    Jobs that output only a few texts rank without the text column and join it back at the end.
    """
    join_keys = ["status_id", "arrived_at"]
    matched = (
        deliveries.join(df, join_keys, "left_semi")
        .select(*join_keys, *columns)
        .distinct()
    )
    return df.join(matched, join_keys)
