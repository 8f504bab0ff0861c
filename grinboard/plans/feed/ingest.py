"""Ingest raw feed lines into one typed table per kind of line."""

import logging
import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from grinboard.filesystem import Location
from grinboard.operators.conform import empty_frame
from grinboard.schemas import LONG, STRING, STRINGS, TIMESTAMP, record
from grinboard.sinks.files import write_table
from grinboard.sources.feed import decode_feed
from grinboard.sources.tables import read_table
from grinboard.workspace import create_scratch_dir

log = logging.getLogger(__name__)

_line_schema = partial(
    record, line_id=LONG, receiver_id=LONG, connection_id=LONG, received_at=TIMESTAMP
)

# Maps each kind of line to its table name and schema.
_TABLES = {
    "status": (
        "statuses",
        _line_schema(
            status_id=LONG,
            created_at=TIMESTAMP,
            text=STRING,
            lang=STRING,
            hashtags=STRINGS,
        ),
    ),
    "delete": ("deletions", _line_schema(status_id=LONG)),
    "limit": ("limits", _line_schema(withheld=LONG)),
    "blank": ("keep_alives", _line_schema()),
    "rejected": ("quarantine", _line_schema(payload=STRING)),
}


def ingest_lines(lines: DataFrame, folder: str) -> dict[str, int]:
    """Append each line to the table for its kind and return the number of lines read per kind.

    Lines that were already ingested are skipped, so loads are idempotent: they can be repeated,
    overlap with earlier loads, or be retried after a partial failure.
    """
    spark = lines.sparkSession
    load_dir = f"load={uuid.uuid4().hex}"
    staging_dir = f"{folder}/draft-{uuid.uuid4().hex}"
    existing = read_all_ingested(spark, folder)
    if any(
        Location(spark, f"{folder}/{name}").exists() for name, _ in _TABLES.values()
    ):
        in_range = col("line_id").between(
            *lines.agg(F.min("line_id"), F.max("line_id")).first()
        )
        existing = existing.filter(in_range).join(lines, "line_id", "left_semi")
    rejected_payload = when(col("kind") == "rejected", col("payload"))
    decoded = decode_feed(lines.join(existing, "line_id", "left_anti"))
    # Stage the lines in one write, partitioned by kind, then move each partition into its table.
    staged = write_table(
        decoded.withColumn("payload", rejected_payload), staging_dir, "kind"
    )
    counts = dict(
        staged.select("kind")
        .union(existing.select("kind"))
        .groupBy("kind")
        .count()
        .collect()
    )
    for kind, (name, _) in _TABLES.items():
        if (partition_dir := Location(spark, f"{staging_dir}/kind={kind}")).exists():
            Location(spark, f"{folder}/{name}").make_folder()
            partition_dir.rename_to(Location(spark, f"{folder}/{name}/{load_dir}"))
    Location(spark, staging_dir).remove_folder()
    log.info("read %d feed lines: %s", sum(counts.values()), counts)
    return counts


def read_ingested(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read the table for one kind: ``status``, ``delete``, ``limit``, ``blank`` or ``rejected``."""
    name, schema = _TABLES[kind]
    if not Location(spark, f"{folder}/{name}").exists():
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(
        f"{folder}/{name}", recursiveFileLookup=True
    )


def read_all_ingested(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ingested line, with its ``kind`` and the fields for that kind."""
    tables = (
        read_ingested(spark, folder, kind).withColumn("kind", lit(kind))
        for kind in _TABLES
    )
    lines = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    return lines.select(
        "line_id",
        "kind",
        "status_id",
        "created_at",
        "text",
        "lang",
        "hashtags",
        "withheld",
    )


def feed_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest the captured feed and return all ingested lines."""
    folder = folder or create_scratch_dir(spark, "feed")
    ingest_lines(read_table(spark, data_dir, "feed_lines"), folder)
    return read_all_ingested(spark, folder)
