"""Plain-text result format: fields delimited by ``", "``, with no header or quoting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    element_at,
    get,
    lit,
    size,
    split,
)

from grinboard.schemas import STRING, record

SEPARATOR = ", "
LINE_SCHEMA = record(line=STRING)


def format_result_line(*columns: str) -> Column:
    """Concatenate ``columns`` into a ``line`` column, rendering nulls as ``null``."""
    string_cols = (coalesce(col(name).cast("string"), lit("null")) for name in columns)
    return concat_ws(SEPARATOR, *string_cols).alias("line")


def format_hour_count_line() -> Column:
    """Format a result of the hourly job, e.g. ``2024-03-29 07:00:00, sunrise, 3``."""
    return format_result_line("hour_ts", "hashtag", "count_smiles")


def append_hour_counts(hour_counts: DataFrame, path: str) -> None:
    """Append hourly ranking results to the text log at ``path``, creating it if needed."""
    hour_counts.select(format_hour_count_line()).write.mode("append").text(path)


def read_hour_counts(spark: SparkSession, path: str) -> DataFrame:
    """Parse the hourly job's output into ``hour_ts``, ``hashtag`` and ``count_smiles``.

    The hashtag is everything between the first and last separator, so it may be empty or
    contain separators itself. Blank and malformed lines are skipped.
    """
    fields = split("value", SEPARATOR)
    return (
        spark.read.text(path, recursiveFileLookup=True)
        .select(fields.alias("fields"))
        .filter(size("fields") >= 3)
        .select(
            get("fields", 0).alias("hour_ts"),
            array_join(F.slice("fields", 2, size("fields") - 2), SEPARATOR).alias(
                "hashtag"
            ),
            element_at("fields", -1).try_cast("long").alias("count_smiles"),
        )
        .filter(col("count_smiles").isNotNull())
    )
