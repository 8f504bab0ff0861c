"""Salted joins for arbitrarily skewed keys.

The large side is shuffled by the join key and a salt that splits hot keys. The other side is
replicated once per salt, which means a single copy for most keys.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

ROWS_PER_SALT = 10_000
MAX_HOT_KEYS = 100_000


def salt_count(rows: Column) -> Column:
    """Return the number of ``salts`` needed for a key with the given row count."""
    return ceil(rows / ROWS_PER_SALT).alias("salts")


def explode_salts(values: DataFrame) -> DataFrame:
    """Replicate each row once per ``salt`` of its key. Drop rows with null or zero ``salts``."""
    with_salts = values.filter(col("salts") > 0)
    return with_salts.withColumn("salt", explode(sequence(lit(0), col("salts") - 1)))


def join_salted(
    rows: DataFrame,
    values: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner or left join ``rows`` to ``values``, salting hot keys by a hash of ``spread_by``.

    Salting is skipped if Spark estimates ``values`` to be within the broadcast threshold. Otherwise
    ``sizes`` may supply a precomputed row ``count`` per key. Only the hashes of the hottest keys
    are broadcast (under 2 MB); any key beyond that limit holds less than 0.001% of the rows.
    """
    if _will_be_broadcast(values):
        return rows.join(values, [*on], how)
    sizes = rows.groupBy(*on).count() if sizes is None else sizes
    key = xxhash64(*on)
    hot_keys = broadcast(
        sizes.filter(col("count") > rows_per_salt)
        .select(key.alias("_hot"), ceil(col("count") / rows_per_salt).alias("_salts"))
        .orderBy(desc("_salts"), "_hot")
        .limit(MAX_HOT_KEYS)
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys, key == col("_hot"), "left")
        return joined.withColumn("_salt", salt).drop("_hot", "_salts")

    salted_rows = add_salt(rows, pmod(xxhash64(*spread_by), num_salts))
    replicated_values = add_salt(values, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(replicated_values, [*on, "_salt"], how).drop("_salt")


@contextmanager
def salted_in_place(rows: DataFrame, key: str, spread_by: str) -> Iterator[DataFrame]:
    """Yield ``rows`` salted, partitioned, sorted and cached for joins on ``key`` and ``salt``.

    Intended for iterative jobs that repeatedly join the same rows to new values. Each row must have
    its key's salt count in ``salts``. The input should come from materialized tables, so that a
    lost cache block is cheap to recompute.
    """
    salted = (
        rows.withColumn("salt", pmod(xxhash64(spread_by), col("salts")))
        .drop("salts")
        .repartition(key, "salt")
        .sortWithinPartitions(key, "salt")
        .persist()
    )
    try:
        yield salted
    finally:
        salted.unpersist()


def _will_be_broadcast(df: DataFrame) -> bool:
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return int(str(estimated_bytes)) <= threshold
