"""Readers and writers for lossless CSV and JSON round trips."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SAVE_MODES = ("overwrite", "append", "ignore", "error")

# RFC 4180 quoting. Nulls are written as empty fields and empty strings as a pair of quotes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_csv(frame: DataFrame, path: str, save_mode: str = "error") -> None:
    """Write CSV files, each with a header line."""
    frame.write.mode(_validate_save_mode(save_mode)).options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_csv``, including multiline fields."""
    # Spark would read empty strings as null, so read them as a unique sentinel and restore them.
    empty_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    df = reader.options(multiLine=True, emptyValue=empty_sentinel, mode="FAILFAST").csv(
        path
    )
    return df.replace(empty_sentinel, "")


def write_json(frame: DataFrame, path: str, save_mode: str = "error") -> None:
    """Write JSON Lines files with UTC timestamps at microsecond precision."""
    frame.write.mode(_validate_save_mode(save_mode)).options(**_JSON_OPTIONS).json(path)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by ``write_json``."""
    return spark.read.schema(schema).options(mode="FAILFAST", timeZone="UTC").json(path)


def write_table(
    frame: DataFrame, path: str, folder_per: str | None = None, save_mode: str = "error"
) -> DataFrame:
    """Write a Parquet table, optionally partitioned by ``folder_per``, and read it back."""
    writer = frame.write.mode(_validate_save_mode(save_mode))
    (writer.partitionBy(folder_per) if folder_per else writer).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema).parquet(path).select(frame.columns)
    )


def _validate_save_mode(save_mode: str) -> str:
    if save_mode not in SAVE_MODES:
        raise ValueError(
            f"save_mode must be one of {', '.join(SAVE_MODES)}, got {save_mode!r}"
        )
    return save_mode
