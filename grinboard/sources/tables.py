"""Batch and streaming readers for the input tables, always using their explicit schemas."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from grinboard.filesystem import Location
from grinboard.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the statuses table, which has one row per delivery of a status."""
    return read_table(spark, data_dir, "statuses")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` as a stream."""
    return stream_files(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read status deliveries as a stream."""
    return stream_table(spark, data_dir, "statuses")


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream existing and new files under ``path``, oldest first."""
    reader = spark.readStream.format(file_format).schema(schema)
    reader = reader.option("recursiveFileLookup", True)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if Location(spark, path).is_file():
        # The file source rejects a single-file path, but accepts a glob matching only that file.
        parent_dir, separator, name = path.rpartition("/")
        path = (
            parent_dir
            + separator
            + "{"
            + re.sub(r"([\\*?\[\]{},])", r"\\\1", name)
            + "}"
        )
    return reader.load(path)
