"""Text batches stored as flat byte arrays, and Spark helpers for processing them.

Words are identified by 64-bit hashes. Texts are passed as binary, so malformed UTF-8 is tolerated.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from grinboard.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    ngram_hashes,
    mix64,
    find_true_runs,
)
from grinboard.workspace import ship_library

WHITE_SPACE = b" \t\n\v\f\r"
BATCH_BYTES = 1 << 19
SPACE = ord(" ")

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_SPAN = 32


def build_translation_table(separators: Iterable[int], lower_case: bool) -> bytes:
    """Build a ``bytes.translate`` table mapping separators to spaces and, optionally, A-Z to a-z."""
    table = bytearray(range(256)).lower() if lower_case else bytearray(range(256))
    for separator in separators:
        table[separator] = SPACE
    return bytes(table)


WHITESPACE_WORDS = build_translation_table(WHITE_SPACE, lower_case=False)
LOWERCASE_WHITESPACE_WORDS = build_translation_table(WHITE_SPACE, lower_case=True)
ALPHANUMERIC_WORDS = build_translation_table(
    (code for code in range(128) if not chr(code).isalnum()), True
)


@dataclass
class WordBatch:
    """The words of a tokenized batch, in order. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every word n-gram that lies within a single text."""
        hashes = ngram_hashes(self.hashes, n)
        start_indices = np.flatnonzero(
            self.owners[: len(hashes)] == self.owners[n - 1 :]
        )
        return start_indices, hashes[start_indices]


class TextBatch:
    """Concatenated texts, each followed by a line feed. Null texts are treated as empty."""

    def __init__(self, values: Sequence[bytes | None]):
        self.values = [value or b"" for value in values]
        self.sizes = np.fromiter(map(len, self.values), np.int64, len(values))
        self.bounds = sizes_to_offsets(self.sizes + 1)
        # Pad the buffer so that an eight-byte read is safe from any text offset.
        self.data = b"\n".join([*self.values, b"\n" * 8])

    def __len__(self) -> int:
        return len(self.values)

    def words(self, translation_table: bytes) -> WordBatch:
        data = self.data.translate(translation_table)
        starts, ends = find_true_runs(np.frombuffer(data, np.uint8) != SPACE)
        return WordBatch(data, starts, ends, np.searchsorted(starts, self.bounds))


def byte_ngrams(data: bytes, n: int) -> np.ndarray:
    """Return the byte n-gram (``n`` <= 8) at each offset of padded data, as an integer."""
    return _sliding_uint64_view(data)[:-1] & _LOW_BYTE_MASKS[n]


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span of padded data."""
    chunks = _sliding_uint64_view(data)
    sizes = ends - starts
    hashes = mix64(
        (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        ^ sizes.view("u8") * GOLDEN_GAMMA
    )
    pending = np.flatnonzero((sizes > 8) & (sizes <= _LONG_SPAN))
    for offset in range(8, _LONG_SPAN, 8):
        remaining = sizes[pending] - offset
        next_chunks = (
            chunks[starts[pending] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + next_chunks)
        pending = pending[remaining > 8]
    long_indices = np.flatnonzero(sizes > _LONG_SPAN)
    spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    hashes[long_indices] = np.fromiter(
        (xxh3_64_intdigest(data[start:end]) for start, end in spans),
        "u8",
        len(long_indices),
    )
    return hashes


def iter_text_batches(
    column: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple[slice, TextBatch]]:
    """Yield a binary column in batches of about ``batch_bytes``, without splitting any text."""
    offsets = sizes_to_offsets(pc.binary_length(column).fill_null(0).to_numpy() + 1)
    start = 0
    while start < len(column):
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + batch_bytes, "right") - 1,
        )
        yield slice(start, end), TextBatch(column[start:end].to_pylist())
        start = end


def text_bytes() -> Column:
    return col("text").cast("binary").alias("text")


def with_text_results(
    documents: DataFrame, func: Callable[[TextBatch], Sequence], schema_ddl: str
) -> DataFrame:
    """Add the columns in ``schema_ddl``, computed by applying ``func`` to each text batch.

    Only the text column is sent to Python. Existing columns with the same names are replaced.
    """
    ship_library(documents.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def process_texts(column: pa.Array) -> pa.Array:
        results = (
            record_batch(arrow_schema, func(texts))
            for _, texts in iter_text_batches(column)
        )
        return (
            pa.Table.from_batches(results, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # The generator blocks predicate pushdown on its output, which would evaluate the UDF again.
    return documents.drop(*schema.names).select(
        "*", inline(array(process_texts(text_bytes())))
    )


def map_text_batches(
    df: DataFrame,
    func: Callable[[TextBatch, pa.RecordBatch], Sequence],
    schema_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each text batch and its rows, producing the columns in ``schema_ddl``."""
    ship_library(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_batches(batch["text"], batch_bytes):
                yield record_batch(schema, func(texts, batch[row_slice]))

    return df.withColumn("text", text_bytes()).mapInArrow(process_batches, schema_ddl)


def map_groups(groups, func: Callable[..., Sequence], schema_ddl: str) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table, producing the columns in ``schema_ddl``."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return groups.applyInArrow(
        lambda group: pa.table(record_batch(schema, func(group))), schema_ddl
    )


def map_cogroups(
    left_groups, right_groups, func: Callable[..., Sequence], schema_ddl: str
) -> DataFrame:
    """Like ``map_groups``, but apply ``func`` to each pair of groups that share a key."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return left_groups.cogroup(right_groups).applyInArrow(
        lambda left, right: pa.table(record_batch(schema, func(left, right))),
        schema_ddl,
    )


def record_batch(schema: pa.Schema, columns: Sequence) -> pa.RecordBatch:
    arrays = [
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        for column in columns
    ]
    return pa.record_batch(arrays, schema=schema)


def _sliding_uint64_view(data: bytes) -> np.ndarray:
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
