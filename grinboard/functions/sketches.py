"""Approximate distinct counts using mergeable, bounded-size HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

# HyperLogLog with 2**13 registers: at most 8 kB per sketch, and a standard error near 1%.
_HLL_LG_CONFIG_K = 13


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of ``column`` into a distinct-count sketch."""
    # Hash first, because the sketch would otherwise ignore empty strings.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _HLL_LG_CONFIG_K
    )


def union_estimate(sketch_column: str) -> Column:
    """Aggregate ``sketch_column`` into one merged sketch and estimate its distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_column))
