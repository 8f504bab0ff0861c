"""Row numbers and running totals that scale to groups of any size.

A window function sorts each group in a single task. These operators instead range-partition the
rows evenly, compute within each partition, and add an offset from the preceding partitions.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from grinboard.workspace import checkpoint


def number_rows(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str = "place",
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by ``order_by``.

    If ``by`` is empty, rows are numbered globally and the output partitions follow the same order.
    """
    sorted_df = _range_partition_and_sort(df, by, order_by)
    offsets = (
        sorted_df.groupBy("_slice", *by)
        .agg(count("*").alias("_total"), F.min("_position").alias("_first"))
        .select("_slice", *by, (_partition_offset(by) - col("_first")).alias("_offset"))
    )
    if not by:
        # Safe to broadcast: one row per shuffle partition, regardless of input size.
        offsets = broadcast(offsets)
    joined = _join_offsets(sorted_df, offsets, by)
    return joined.select(
        *df.columns, (col("_position") + col("_offset") + 1).alias(output_col)
    )


def running_total(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` within each group, including the current row."""
    sorted_df = _range_partition_and_sort(df, by, order_by)
    offsets = (
        sorted_df.groupBy("_slice", *by)
        .agg(F.sum(value_col).alias("_total"))
        .select("_slice", *by, _partition_offset(by).alias("_offset"))
        .filter(col("_offset") != 0)
    )
    cumulative_window = (
        Window.partitionBy("_slice", *by)
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum(value_col).over(cumulative_window) + coalesce("_offset", lit(0))
    # Only a partition's first group can have an offset, so at most one row each is broadcast.
    return _join_offsets(sorted_df, broadcast(offsets), by).select(
        *df.columns, total.alias(output_col)
    )


def _range_partition_and_sort(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to keep the partitions stable across both reads.
    return checkpoint(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumn("_slice", spark_partition_id())
        .withColumn("_position", monotonically_increasing_id())
    )


def _partition_offset(by: Sequence[str]) -> Column:
    preceding = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("_total").over(preceding), lit(0))


def _join_offsets(df: DataFrame, offsets: DataFrame, by: Sequence[str]) -> DataFrame:
    aliases = {key: f"_offset_{key}" for key in ("_slice", *by)}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items())
    )
    return df.join(offsets.withColumnsRenamed(aliases), condition, "left")
