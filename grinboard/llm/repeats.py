"""Exact substring deduplication using suffix arrays over blocks of the corpus.

A *window* is a fixed-length byte string. A suffix array of the whole corpus would not fit on one
machine, so windows are partitioned by content. A window's *anchor* is its minimizer: the substring
with the smallest rolling hash. Consecutive windows that share an anchor form a *chunk*. Identical
windows have identical anchors, so all occurrences of a window fall in the chunks of one anchor.

1. Chunks are deduplicated and their copies counted, both before and after the shuffle.
2. Anchors with multiple distinct chunks are packed into blocks. A block's suffix array makes
   identical windows adjacent. Anchors with a single chunk need no sorting.
3. Anchors too large for one block are split by re-chunking their text with longer anchors.
4. Only unique windows are joined back to the documents. Each has a single source document, so
   even a passage found in a third of all documents does not create a hot key.

Chunks are deduplicated on 128 bits of hashes; within a block, the raw bytes are compared.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    first,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from grinboard.llm.arrays import (
    GOLDEN_GAMMA,
    concat_ranges,
    run_start_mask,
    find_true_runs,
)
from grinboard.llm.frames import byte_count, let, materialize_step
from grinboard.llm.suffix_array import suffix_array
from grinboard.llm.texts import (
    TextBatch,
    byte_ngrams,
    hash_spans,
    map_groups,
    map_text_batches,
)
from grinboard.operators.skew import join_salted
from grinboard.options import require_at_least

SORT_BLOCK_BYTES = 1 << 19

RESULT_COLUMNS = ("n_bytes", "n_removed", "removed_spans", "kept_bytes", "kept_text")

# Documents are keyed by id and text hash. The key of a chunk that is split again also includes
# ``base``, its offset within the document.
_DOCUMENT_KEY = ["owner", "version"]
_TEXT_KEY = [*_DOCUMENT_KEY, "base"]
_RUN_COLUMNS = [*_DOCUMENT_KEY, "start", "windows"]
_COMPARISON_BATCH_SIZE = 1 << 14


def remove_repeats(
    documents: DataFrame, window_bytes: int = 200, block_bytes: int = SORT_BLOCK_BYTES
) -> DataFrame:
    """Remove every byte covered by a window that occurs more than once in the corpus.

    All occurrences are removed, within or across documents, and they may overlap. Windows are
    taken from the UTF-8 input and never span documents. Every row is returned with ``n_bytes``,
    ``n_removed``, the maximal ``removed_spans`` (``start`` and ``end`` byte offsets),
    ``kept_bytes``, and its decoded form ``kept_text``, where split characters become U+FFFD.

    Null text is treated as empty, and text shorter than a window is unchanged. Duplicate rows
    count as repeats of each other. Ids may be null or duplicated. Existing columns with these five
    names are overwritten and all others pass through. Empty input produces empty output.
    """
    require_at_least(1, window_bytes=window_bytes, block_bytes=block_bytes)
    keyed_df = documents.drop(*RESULT_COLUMNS).select(
        struct("*").alias("document"),
        coalesce(col("doc_id").cast("long"), xxhash64("text")).alias("owner"),
        F.hash("text").alias("version"),
    )
    texts = keyed_df.select(
        *_DOCUMENT_KEY,
        lit(0).alias("base"),
        lit(1).cast("long").alias("copies"),
        "document.text"
    )
    unique_runs_df = (
        reduce(
            DataFrame.unionByName, _find_unique_runs(texts, window_bytes, block_bytes)
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_list(struct("start", "windows")).alias("runs"))
    )
    text_size = byte_count("document.text")
    kept_spans = _kept_spans(col("runs"), text_size, window_bytes)
    removal_result = let(
        kept_spans,
        lambda spans: _build_removal_result(col("document.text"), spans, text_size),
    )
    return (
        keyed_df.join(unique_runs_df, _DOCUMENT_KEY, "left")
        .select("document", inline(array(removal_result)))
        .withColumn("kept_text", make_valid_utf8(col("kept_bytes").cast("string")))
        .select("document.*", *RESULT_COLUMNS)
    )


def _find_unique_runs(
    texts: DataFrame, window: int, block_bytes: int
) -> Iterator[DataFrame]:
    """Yield all windows that occur exactly once, as runs of length ``windows`` from ``start``."""
    # A window-length anchor has only one distinct chunk, so the last pass resolves all that remain.
    for anchor_bytes in sorted({max(1, window // 3), window - window // 8, window}):
        chunks_df = _distinct_chunks(texts, window, anchor_bytes)
        shared_anchors_df = materialize_step(
            chunks_df.groupBy("anchor")
            .agg(
                count("*").alias("count"),
                F.sum(col("windows") + window).alias("bytes"),
                F.min("copies").alias("fewest"),
            )
            .filter("count > 1 AND fewest = 1")
        )
        is_oversized = col("bytes") > block_bytes
        bytes_to_sort, any_oversized = shared_anchors_df.agg(
            F.sum(when(~is_oversized, col("bytes"))), bool_or(is_oversized)
        ).first()
        anchor_flags_df = shared_anchors_df.select(
            "anchor", is_oversized.alias("crowded")
        )
        chunks_df = materialize_step(
            join_salted(
                chunks_df,
                anchor_flags_df,
                ["anchor"],
                ["owner", "start"],
                "left",
                shared_anchors_df,
            )
        )
        yield chunks_df.filter("crowded IS NULL AND copies = 1").select(*_RUN_COLUMNS)

        candidates_df = materialize_step(
            _with_text(chunks_df.filter("crowded IS NOT NULL"), texts, window)
        )
        block_id = pmod("anchor", lit((bytes_to_sort or 0) // block_bytes + 1))
        yield map_groups(
            candidates_df.filter("NOT crowded")
            .withColumn("block", block_id)
            .groupBy("block"),
            partial(_find_unique_runs_in_block, window),
            "owner long, version int, start int, windows int",
        )
        if not any_oversized:
            return
        texts = candidates_df.filter("crowded").select(
            *_DOCUMENT_KEY, col("start").alias("base"), "copies", "text"
        )


def _distinct_chunks(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return each distinct chunk with its ``anchor``, ``copies`` and an arbitrary copy's location."""
    schema = (
        "owner long, version int, base int, copies long, start int, windows int, "
        "anchor long, digest long"
    )
    chunks_df = map_text_batches(
        texts, partial(_split_into_chunks, window, anchor_bytes), schema
    )
    location_aggs = (
        first(name).alias(name) for name in (*_TEXT_KEY, "start", "windows")
    )
    deduplicated_df = chunks_df.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )
    return materialize_step(deduplicated_df.drop("digest"))


def _split_into_chunks(
    window: int, anchor_bytes: int, texts: TextBatch, rows: pa.RecordBatch
) -> list:
    position_mask = np.uint64(0xFFFFFFFF)
    minimizers = (
        byte_ngrams(texts.data, min(anchor_bytes, 8)) * GOLDEN_GAMMA & ~position_mask
    )
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    n_covered = 1
    n_candidates = window - anchor_bytes + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step

    # A chunk starts at each anchor change and at the start of each text, up to its last window.
    is_chunk_start = run_start_mask(minimizers)
    is_chunk_start[texts.bounds[:-1][texts.sizes >= window]] = True
    starts = np.flatnonzero(is_chunk_start)
    text_indices = np.searchsorted(texts.bounds, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(minimizers)), texts.bounds[text_indices + 1] - window
    )
    starts, ends, text_indices = (
        values[starts < ends] for values in (starts, ends, text_indices)
    )
    anchor_starts = (minimizers[starts] & position_mask).view(np.int64)
    source_rows = rows.select([*_TEXT_KEY, "copies"]).take(text_indices)
    return [
        *source_rows.columns,
        starts - texts.bounds[text_indices] + source_rows["base"].to_numpy(),
        ends - starts,
        hash_spans(texts.data, anchor_starts, anchor_starts + anchor_bytes).view(
            np.int64
        ),
        hash_spans(texts.data, starts, ends + window - 1).view(np.int64),
    ]


def _with_text(pieces: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Add each chunk's bytes as ``text``, reading each source text once."""
    chunks_by_text_df = pieces.groupBy(*_TEXT_KEY).agg(
        collect_list(struct("anchor", "crowded", "copies", "start", "windows")).alias(
            "pieces"
        )
    )

    def add_chunk_text(text: Column, chunk: Column) -> Column:
        start_pos = chunk.start - col("base") + 1
        return chunk.withField(
            "text", substring(text, start_pos, chunk.windows + window - 1)
        )

    chunks_with_text = let(
        col("text").cast("binary"),
        lambda text: transform("pieces", lambda chunk: add_chunk_text(text, chunk)),
    )
    return texts.join(chunks_by_text_df, _TEXT_KEY).select(
        *_DOCUMENT_KEY, inline(chunks_with_text)
    )


def _find_unique_runs_in_block(window: int, pieces: pa.Table) -> list:
    texts = TextBatch(pieces["text"].to_pylist())
    data = np.frombuffer(texts.data, np.uint8, texts.bounds[-1])
    window_counts = pieces["windows"].to_numpy().astype(np.int64)
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(texts.bounds[:-1], window_counts)] = True
    is_unique = is_window_start & np.repeat(
        pieces["copies"].to_numpy() == 1, texts.sizes + 1
    )

    suffixes = suffix_array(data, texts.bounds[1:] - 1)
    sorted_starts = suffixes[is_window_start[suffixes]]
    windows = sliding_window_view(data, window)
    for batch_start in range(0, len(sorted_starts), _COMPARISON_BATCH_SIZE):
        starts = sorted_starts[batch_start : batch_start + _COMPARISON_BATCH_SIZE + 1]
        batch = windows[starts]
        equals_next = (batch[1:] == batch[:-1]).all(axis=1)
        is_unique[starts[1:][equals_next]] = is_unique[starts[:-1][equals_next]] = False

    starts, ends = find_true_runs(is_unique)
    chunk_indices = np.searchsorted(texts.bounds, starts, "right") - 1
    offsets = (
        pieces["start"].to_numpy()[chunk_indices] + starts - texts.bounds[chunk_indices]
    )
    return [
        *pieces.select(_DOCUMENT_KEY).take(chunk_indices).columns,
        offsets,
        ends - starts,
    ]


def _kept_spans(runs: Column, text_size: Column, window: int) -> Column:
    """Return the maximal byte spans covered only by unique windows."""

    def to_byte_span(start: Column, end: Column) -> Column:
        return _span(
            when(start == 0, 0).otherwise(start + window - 1),
            when(end > text_size - window, text_size).otherwise(end),
        )

    starts = runs.start
    ends = transform(runs, lambda run: run.start + run.windows)
    merged_spans = zip_with(
        sort_array(array_except(starts, ends)),
        sort_array(array_except(ends, starts)),
        to_byte_span,
    )
    fallback_spans = array(
        _span(lit(0), when(text_size < window, text_size).otherwise(0))
    )
    return F.filter(
        coalesce(merged_spans, fallback_spans), lambda span: span.end > span.start
    )


def _build_removal_result(
    text: Column, kept_spans: Column, text_size: Column
) -> Column:
    gaps = zip_with(
        array_prepend(kept_spans.end, 0),
        array_append(kept_spans.start, text_size),
        _span,
    )
    removed_spans = F.filter(gaps, lambda span: span.end > span.start)
    kept_substrings = let(
        text.cast("binary"),
        lambda data: transform(
            kept_spans,
            lambda span: substring(
                data, (span.start + 1).cast("int"), (span.end - span.start).cast("int")
            ).cast("string"),
        ),
    )
    return struct(
        text_size.alias("n_bytes"),
        aggregate(
            kept_spans, text_size, lambda acc, span: acc - span.end + span.start
        ).alias("n_removed"),
        removed_spans.alias("removed_spans"),
        array_join(kept_substrings, "").cast("binary").alias("kept_bytes"),
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))
