"""Block join between rows that each hold a set of keys, such as words, and a lookup table.

Exploding the sets would shuffle one row per key occurrence, for both the join and the regrouping.
Instead, rows are packed into blocks of bounded size, and each block receives the values of its
distinct keys. No executor has to hold all values, and even the hottest key has one row per block.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from grinboard.workspace import ship_library, materialize

# A block is flushed once its rows plus key occurrences reach this count, which takes 8 MB.
BLOCK_ENTRIES = 2_000_000


@dataclass(frozen=True)
class Block:
    """A block of row ``ids`` and the lookup ``values`` of their matched keys.

    For each occurrence of a matched key, ``rows`` indexes ``ids`` and ``keys`` indexes ``values``.
    """

    ids: pa.Array
    values: pa.Table
    rows: np.ndarray
    keys: np.ndarray

    def row_sums(self, key_values: np.ndarray) -> np.ndarray:
        """Sum ``key_values`` over the keys of each row."""
        sums = np.zeros(len(self.ids), key_values.dtype)
        sums[self.rows[self._row_starts]] = np.add.reduceat(
            key_values[self.keys], self._row_starts
        )
        return sums

    def key_sums(self, row_values: np.ndarray) -> np.ndarray:
        """Sum ``row_values`` over the rows containing each key."""
        return np.bincount(self.keys, row_values[self.rows], len(self.values)).astype(
            float
        )

    @cached_property
    def _row_starts(self) -> np.ndarray:
        return np.flatnonzero(np.diff(self.rows, prepend=-1))


@dataclass(frozen=True)
class PackedSets:
    """Packed key sets: one row per block in ``blocks``, and one per (block, key) in ``routes``."""

    blocks: DataFrame
    routes: DataFrame
    key: str

    def apply(
        self, values: DataFrame, func: Callable[[Block], pa.Table], schema: str
    ) -> DataFrame:
        """Join ``values`` to each block and apply ``func``. Keys in ``values`` must be unique."""

        def process_block(packed: pa.Table, joined_values: pa.Table) -> pa.Table:
            return func(_unpack_block(packed, joined_values))

        values_by_block = self.routes.join(values, self.key).groupBy("_block")
        return (
            self.blocks.groupBy("_block")
            .cogroup(values_by_block)
            .applyInArrow(process_block, schema)
        )

    @contextmanager
    def in_place(self) -> Iterator["PackedSets"]:
        """Yield a cached, pre-partitioned copy so that ``apply`` shuffles only the values."""
        blocks = (
            self.blocks.repartition("_block").sortWithinPartitions("_block").persist()
        )
        routes = (
            self.routes.repartition(self.key).sortWithinPartitions(self.key).persist()
        )
        try:
            # The planner uses a cache's partitioning and sort order only once it is materialized.
            blocks.count()
            routes.count()
            yield PackedSets(blocks, routes, self.key)
        finally:
            blocks.unpersist()
            routes.unpersist()


def pack_sets(df: DataFrame, row_id: str, keys: str, key: str) -> PackedSets:
    """Pack the string array column ``keys`` into blocks for joining to a lookup table on ``key``.

    Keys are deduplicated per row, null keys are dropped, and a null array is treated as empty.
    """
    ship_library(df.sparkSession)
    distinct_keys = coalesce(array_except(keys, array(lit(None))), array())
    id_type = df.schema[row_id].dataType.simpleString()
    packed = materialize(
        df.select(col(row_id).alias("id"), distinct_keys.alias("keys"))
        .mapInArrow(
            partial(_iter_blocks, limit=BLOCK_ENTRIES),
            f"ids array<{id_type}>, keys array<string>, width long, sizes binary, places binary",
        )
        .withColumn("_block", monotonically_increasing_id())
    )
    routes = materialize(
        packed.select("_block", posexplode("keys").alias("_place", key))
    )
    return PackedSets(packed.drop("keys"), routes, key)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_entries = [], 0
    for batch in batches:
        buffer.append(batch)
        num_entries += len(batch) + len(batch["keys"].flatten())
        if num_entries >= limit:
            yield _pack_block(buffer)
            buffer, num_entries = [], 0
    if num_entries:
        yield _pack_block(buffer)


def _pack_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Dictionary-encode the batches into one row of ids, distinct keys, set sizes and indices."""
    ids, key_sets = (
        column.combine_chunks() for column in pa.Table.from_batches(batches).columns
    )
    encoded = key_sets.flatten().dictionary_encode()
    return pa.record_batch(
        {
            "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
            "keys": pa.ListArray.from_arrays(
                [0, len(encoded.dictionary)], encoded.dictionary
            ),
            "width": [len(encoded.dictionary)],
            "sizes": [key_sets.value_lengths().to_numpy().astype("<i4").tobytes()],
            "places": [encoded.indices.to_numpy().astype("<i4").tobytes()],
        }
    )


def _unpack_block(packed: pa.Table, joined_values: pa.Table) -> Block:
    sizes, dict_indices = (
        np.frombuffer(packed[name][0].as_py(), "<i4") for name in ("sizes", "places")
    )
    value_indices = np.full(packed["width"][0].as_py(), -1)
    value_indices[joined_values["_place"].to_numpy()] = np.arange(len(joined_values))
    rows = np.repeat(np.arange(len(sizes)), sizes)
    keys = value_indices[dict_indices]
    is_matched = keys >= 0
    values = joined_values.drop_columns(["_block", "_place"])
    return Block(packed["ids"][0].values, values, rows[is_matched], keys[is_matched])
