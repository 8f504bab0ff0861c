"""Shuffle hashed keys as binary packets.

Shuffling one row per n-gram would cost many times the size of the text. Instead, each task
deduplicates and sorts the keys of its batch. The hash space is split into equal range partitions,
and each partition receives its slice of the keys as a single binary value. A hot key is sent once
per batch rather than once per occurrence, which avoids skew. Responses that preserve key order can
omit the keys: concatenated in partition order, they align with the keys of the batch.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from grinboard.llm.arrays import sizes_to_offsets, distinct, run_start_mask
from grinboard.llm.texts import text_bytes
from grinboard.workspace import ship_library

BLOCK_BYTES = 4 << 20


def partition_for_keys(keys: np.ndarray, num_partitions: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(num_partitions) >> np.uint64(32)).view(
        np.int64
    )


def partition_into_packets(
    keys: np.ndarray, num_partitions: int, columns: Sequence[np.ndarray]
) -> list:
    """Return the partition ids of sorted ``keys``, and each column as one packet per partition."""
    partition_ids = partition_for_keys(keys, num_partitions)
    starts = np.flatnonzero(run_start_mask(partition_ids))
    offsets = np.append(starts, len(keys))
    return [partition_ids[starts], *(pack(column, offsets) for column in columns)]


def pack(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Encode packets with byte stream splitting: all first bytes, then all second bytes, and so on.

    This makes the shared prefixes of sorted keys and the zero bytes of small counts compress well.
    """
    planes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T.copy()
    )
    return [planes[:, start:end].tobytes() for start, end in zip(offsets, offsets[1:])]


def unpack(column: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode packets, returning their concatenated values and the packet offsets."""
    width = np.dtype(dtype).itemsize
    offsets = sizes_to_offsets(pc.binary_length(column).to_numpy() // width)
    buffer = np.empty((offsets[-1], width), np.uint8)
    for packet, start, end in zip(column, offsets, offsets[1:]):
        buffer[start:end] = np.frombuffer(packet.as_py(), np.uint8).reshape(width, -1).T
    return buffer.reshape(-1).view(dtype), offsets


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the total count for each."""
    keys, inverse = distinct(keys)
    return keys, np.bincount(inverse, counts, len(keys)).astype(np.int64)


def group_into_blocks(documents: DataFrame, num_blocks: int) -> GroupedData:
    """Group each document's ``doc_id`` and binary ``text`` by ``block``.

    Blocks are assigned by row hash, so they are deterministic across recomputation. A block can
    therefore request key lookups in one stage and consume the responses in a later one.
    """
    ship_library(documents.sparkSession)
    block = pmod(xxhash64("doc_id", "text"), lit(num_blocks)).alias("block")
    return documents.select(block, "doc_id", text_bytes()).groupBy("block")


def prepend_block_id(rows: pa.Table, packet_columns: list) -> list:
    """Prepend a column that tags each outgoing packet with the block id of ``rows``."""
    return [np.full(len(packet_columns[0]), rows["block"][0].as_py()), *packet_columns]
