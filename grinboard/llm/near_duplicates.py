"""Groups of near duplicates, by an exact Jaccard join on word shingles.

The links are found by the metric join of ``metric_join``. Pivots cannot tell unrelated documents
apart, though, since all of them are at distance 1 from every pivot. So the join starts from regions
that no link can leave:

1. Every shingle of the corpus is counted, and each set is ordered with its rarest shingles first.
2. Two linked sets share a shingle of their *prefixes*, the first shingles that neither can do
   without. A document whose prefix occurs nowhere else has no partner.
3. Equal sets are merged, and the sets that are connected through prefixes form one region.

Shingles are told apart by 64-bit hashes, and whole sets by 128 bits.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, first, min_by, struct

from grinboard.llm.arrays import (
    sizes_to_offsets,
    distinct,
    mix64,
    concat_ranges,
    segment_sums,
)
from grinboard.llm.exchange import (
    BLOCK_BYTES,
    prepend_block_id,
    group_into_blocks,
    pack,
    partition_into_packets,
    unpack,
)
from grinboard.llm.frames import byte_count, estimate_num_partitions, materialize_step
from grinboard.llm.metric_join import DOCUMENTS_PER_TASK, join_regions
from grinboard.llm.shingles import ShingleSets, JaccardSimilarity
from grinboard.llm.texts import TextBatch, map_cogroups, map_groups
from grinboard.operators.graph import connected_components
from grinboard.operators.skew import join_salted
from grinboard.options import require_at_least


def jaccard_components(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_bytes: int = BLOCK_BYTES,
    task_documents: int = DOCUMENTS_PER_TASK,
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns one row per input row with ``doc_id``, ``n_shingles`` (distinct shingles in the full
    text) and ``component_id`` (the minimum id in the component, which may be its own).

    The similarity threshold is inclusive. Text that is null or has no words never matches, even
    identical text. Rows with a null id never match and get a null component. Rows with the same id
    are treated as one document and share a component. Other columns are ignored, and empty input
    produces empty output. ``block_bytes`` and ``task_documents`` control task size and do not
    affect the result.
    """
    require_at_least(1, block_bytes=block_bytes, task_documents=task_documents)
    documents = documents.select(col("doc_id").cast("long"), "text")
    with_prefixes = materialize_step(
        _apply_prefix_filter(documents, similarity, block_bytes)
    )
    candidates = with_prefixes.filter("text IS NOT NULL AND doc_id IS NOT NULL")
    distinct_sets = materialize_step(
        candidates.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("count"),
            *(first(name).alias(name) for name in ("novelty", "prefix", "text")),
        )
    )
    duplicate_edges = join_salted(
        candidates.select("digest", col("doc_id").alias("a")),
        distinct_sets.filter("count > 1").select("digest", col("doc_id").alias("b")),
        ["digest"],
        ["a"],
        sizes=distinct_sets,
    )
    similarity_edges = join_regions(
        _assign_initial_regions(distinct_sets), similarity, task_documents
    )
    components = connected_components(
        similarity_edges.union(duplicate_edges.select("a", "b"))
    )
    return with_prefixes.join(components, col("doc_id") == col("node"), "left").select(
        "doc_id", "n_shingles", coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns.

    Rows with no words or a null id belong to no group and are retained. Rows with the same id are
    deduplicated by keeping the one whose text sorts first.
    """
    components = materialize_step(jaccard_components(documents, similarity))
    duplicate_ids = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    wrapped = documents.select("doc_id", "text", struct("*").alias("original"))
    deduplicated = wrapped.join(duplicate_ids.distinct(), "doc_id", "left_anti")
    rows_per_id = components.groupBy("doc_id").agg(count("doc_id").alias("rows"))
    if rows_per_id.filter("rows > 1").isEmpty():
        return deduplicated.select("original.*")
    canonical_row = min_by("original", struct("text", col("original").cast("string")))
    unique_by_id = (
        deduplicated.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(canonical_row.alias("original"))
    )
    return unique_by_id.select("original.*").union(
        deduplicated.filter("doc_id IS NULL").select("original.*")
    )


def _apply_prefix_filter(
    documents: DataFrame, similarity: JaccardSimilarity, block_bytes: int
) -> DataFrame:
    """Compute each row's shingle count, set ``digest`` and shared ``prefix`` shingles.

    ``text`` is set to null for rows with no shared prefix shingles.
    """
    num_blocks = estimate_num_partitions(documents, byte_count() + 1, block_bytes)
    blocks = group_into_blocks(documents, num_blocks)
    requests = map_groups(
        blocks,
        partial(_build_frequency_requests, similarity, num_blocks // 2 + 1),
        "block long, part long, keys binary, counts binary",
    )
    responses = map_groups(
        requests.groupBy("part"),
        _build_frequency_responses,
        "block long, part long, levels binary",
    )
    return map_cogroups(
        blocks,
        responses.groupBy("block"),
        partial(_prefix_filter_block, similarity),
        "doc_id long, n_shingles long, novelty double, "
        "digest binary, prefix array<long>, text binary",
    )


def _build_frequency_requests(
    similarity: JaccardSimilarity, parts: int, rows: pa.Table
) -> list:
    # Shingle hashes are truncated to 32 bits within a partition. Collisions inflate frequencies and
    # reorder shingles, but lose no matches: prefix filtering works with any consistent ordering.
    sets = ShingleSets(TextBatch(rows["text"].to_pylist()), similarity.words)
    counts = np.minimum(np.bincount(sets.members), 255).astype(np.uint8)
    return prepend_block_id(
        rows,
        partition_into_packets(sets.keys, parts, [sets.keys.astype(np.uint32), counts]),
    )


def _build_frequency_responses(asked: pa.Table) -> list:
    """Return each requested shingle's log-scaled document frequency, where 0 means one document."""
    keys, offsets = unpack(asked["keys"], np.uint32)
    _, inverse_indices = distinct(keys.astype(np.uint64) << np.uint64(32))
    doc_freqs = np.bincount(inverse_indices, unpack(asked["counts"], np.uint8)[0])
    log_freqs = np.ceil(4 * np.log2(doc_freqs)).astype(np.uint8)
    return [asked["block"], asked["part"], pack(log_freqs[inverse_indices], offsets)]


def _prefix_filter_block(
    similarity: JaccardSimilarity, rows: pa.Table, answers: pa.Table
) -> list:
    texts = TextBatch(rows["text"].to_pylist())
    sets = ShingleSets(texts, similarity.words)
    log_freqs = unpack(answers.sort_by("part")["levels"], np.uint8)[0][sets.members]
    unique_counts = segment_sums(log_freqs == 0, sets.bounds)
    prefix_sizes = np.minimum(
        sets.sizes - similarity.least_overlap(sets.sizes) + 1, sets.sizes
    )
    shared_counts = np.maximum(prefix_sizes - unique_counts, 0)

    sizes = np.where(shared_counts > 0, sets.sizes, 0)
    entry_indices = concat_ranges(sets.bounds[:-1], sizes)
    offsets = sizes_to_offsets(sizes)
    shingle_ids = sets.members[entry_indices]
    doc_indices = np.repeat(np.arange(len(texts)), sizes)
    ids_by_freq = (
        np.sort((doc_indices << 8 | log_freqs[entry_indices]) << 32 | shingle_ids)
        & 0xFFFFFFFF
    )
    prefixes = sets.keys[
        ids_by_freq[concat_ranges(offsets[:-1] + unique_counts, shared_counts)]
    ].view(np.int64)
    hashes = sets.keys[shingle_ids]
    digests = np.column_stack(
        [segment_sums(hashes, offsets), segment_sums(mix64(hashes), offsets)]
    )
    return [
        rows["doc_id"],
        sets.sizes,
        similarity.novelty(unique_counts, sets.sizes),
        [digest.tobytes() for digest in digests],
        pa.ListArray.from_arrays(sizes_to_offsets(shared_counts), prefixes),
        [text if size else None for text, size in zip(texts.values, sizes)],
    ]


def _assign_initial_regions(sets: DataFrame) -> DataFrame:
    """Return the sets that share a prefix shingle with another, with their initial ``region``."""
    postings = sets.select(col("doc_id").alias("a"), explode("prefix").alias("shingle"))
    shared_shingles = materialize_step(
        postings.groupBy("shingle")
        .agg(F.min("a").alias("b"), count("*").alias("count"))
        .filter("count > 1")
    )
    edges = join_salted(
        postings, shared_shingles, ["shingle"], ["a"], sizes=shared_shingles
    ).select("a", "b")
    regions = connected_components(edges.distinct()).toDF("doc_id", "region")
    return materialize_step(
        sets.select("doc_id", "text", "novelty").join(regions, "doc_id")
    )
