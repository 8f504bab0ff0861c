"""Shared column expressions and DataFrame helpers. None of them runs Python on executors."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    octet_length,
    regexp_count,
    transform,
)

from grinboard.workspace import settings, materialize

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def materialize_step(df: DataFrame) -> DataFrame:
    """Materialise a large intermediate result and let Spark clean up its obsolete shuffle files."""
    with settings(df.sparkSession, _STEP_SETTINGS):
        return materialize(df)


def word_count(column: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(column, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )


def byte_count(column: str = "text") -> Column:
    """Return the UTF-8 length in bytes, or 0 for null."""
    return coalesce(octet_length(column), lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once even if it is used in a loop."""
    return transform(array(value), body)[0]


def estimate_num_partitions(
    df: DataFrame, row_size: Column, partition_size: int
) -> int:
    """Estimate how many partitions of about ``partition_size`` the total ``row_size`` needs."""
    return int(df.agg(F.sum(row_size)).first()[0] or 0) // partition_size + 1


def quote_columns(names: Sequence[str]) -> list[Column]:
    """Return backtick-quoted columns, so special characters in their names are taken literally."""
    return [col("`" + name.replace("`", "``") + "`") for name in names]
