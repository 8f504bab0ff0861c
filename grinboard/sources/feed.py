"""Decode raw feed lines into statuses, notices, keep-alives and malformed records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode_outer, transform, when
from pyspark.sql.types import VariantType

from grinboard.functions.json_values import (
    allow_duplicate_keys,
    json_integer,
    json_list,
    json_string,
    parse_complete_object,
)
from grinboard.functions.time import parse_feed_time
from grinboard.schemas import record

# Payload fields to parse. They are variants because typed fields would coerce the number 5 to
# the string "5", and a type mismatch in one field must not invalidate the whole line.
PAYLOAD_SCHEMA = record(
    id=VariantType(),
    created_at=VariantType(),
    text=VariantType(),
    lang=VariantType(),
    entities=VariantType(),
    delete=VariantType(),
    limit=VariantType(),
)


def with_payload_fields(lines: DataFrame) -> DataFrame:
    """Add typed columns parsed from ``payload``; missing or wrongly typed fields become null."""
    allow_duplicate_keys(lines.sparkSession)
    body = col("_body")
    entities = json_list(body["entities"], "$.hashtags")
    # The generator blocks predicate pushdown, which would otherwise re-parse the payload.
    parsed_body = explode_outer(
        array(parse_complete_object(col("payload"), PAYLOAD_SCHEMA))
    )
    return lines.withColumn("_body", parsed_body).select(
        *lines.columns,
        json_integer(body["id"]).alias("id"),
        json_string(body["created_at"]).alias("created_text"),
        json_string(body["text"]).alias("text"),
        json_string(body["lang"]).alias("lang"),
        transform(entities, lambda entity: json_string(entity, "$.text")).alias(
            "hashtags"
        ),
        json_integer(body["delete"], "$.status.id").alias("deleted_id"),
        json_integer(body["limit"], "$.track").alias("withheld"),
    )


def decode_feed(lines: DataFrame) -> DataFrame:
    """Classify each line of a batch or stream by ``kind`` and extract the fields for that kind.

    The kinds are ``blank`` (a keep-alive), ``status`` (has an ID and a parseable creation time),
    ``delete`` and ``limit`` (notices), and ``rejected`` for everything else.
    """
    kind = (
        when(col("payload").isNull() | ~col("payload").rlike(r"\S"), "blank")
        .when(col("id").isNotNull() & col("created_at").isNotNull(), "status")
        .when(col("deleted_id").isNotNull(), "delete")
        .when(col("withheld").isNotNull(), "limit")
        .otherwise("rejected")
    )
    is_status = col("kind") == "status"
    status_id = when(is_status, col("id")).when(
        col("kind") == "delete", col("deleted_id")
    )
    status_fields = ("created_at", "text", "lang", "hashtags")
    return (
        with_payload_fields(lines)
        .withColumn("created_at", parse_feed_time(col("created_text")))
        .withColumn("kind", kind)
        .select(
            *lines.columns,
            "kind",
            status_id.alias("status_id"),
            *(when(is_status, col(name)).alias(name) for name in status_fields),
            when(col("kind") == "limit", col("withheld")).alias("withheld"),
        )
    )
