"""Exact metric-space similarity join using Jaccard distance.

Based on Quickjoin (Jacox and Samet 2008) and ClusterJoin (Das Sarma et al. 2014). A few documents
in each region are selected as *pivots* and compared with all others. Each remaining document is
assigned to the Voronoi region of its nearest pivot. By the triangle inequality, it can only have a
match in another region if that region's pivot is at most twice the radius farther away. In that
case it falls in the *window* and is replicated there. The new regions are joined recursively:
distributed by Spark while they are large, then locally within a single task.

The join returns enough edges to preserve the connected components, not every matching pair. Regions
already known to be connected are skipped, so a large cluster of near duplicates takes linear time.
Documents with the lowest novelty are preferred as pivots because they are central to such clusters.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    length,
    lit,
    pmod,
    size,
    sort_array,
    when,
    xxhash64,
)

from grinboard.llm.arrays import sizes_to_offsets, run_start_mask
from grinboard.llm.frames import materialize_step
from grinboard.llm.shingles import ShingleSets, JaccardSimilarity
from grinboard.llm.texts import TextBatch, map_cogroups, map_groups
from grinboard.operators.ranking import top_n_per_group
from grinboard.operators.skew import join_salted, explode_salts
from grinboard.workspace import ship_library

NUM_PIVOTS = 16
TASK_BYTES = 4 << 20
DOCUMENTS_PER_TASK = 1000

_EDGES_SCHEMA = "a long, b long"
_MEMBER_COLUMNS = ["doc_id", "text", "novelty", "ball"]
_NOVELTY_STEPS = 16
# Small regions are hashed into bundles, with enough bundles to keep partitions balanced.
_BUNDLES_PER_TASK = 16
# Split a region only if at most this fraction of its candidate pairs would remain.
_MAX_SPLIT_COST_RATIO = 0.8


def join_regions(
    documents: DataFrame,
    similarity: JaccardSimilarity,
    task_documents: int = DOCUMENTS_PER_TASK,
) -> DataFrame:
    """Return edges (ids ``a`` and ``b``) that connect matching documents within each ``region``.

    ``documents`` must have ``region``, ``doc_id``, a binary ``text`` with at least one word, and
    ``novelty`` (see ``JaccardSimilarity.novelty``; 0 if unknown).
    """
    ship_library(documents.sparkSession)
    load = greatest(length("text") / TASK_BYTES, lit(1 / task_documents))
    # Documents with the same ``ball`` are known to be connected through a pivot.
    members = documents.withColumn("ball", lit(None).cast("long")).select(
        "region", *_MEMBER_COLUMNS
    )
    return reduce(DataFrame.union, _iter_edges_by_depth(members, similarity, load))


def _iter_edges_by_depth(
    members: DataFrame, similarity: JaccardSimilarity, load: Column
) -> Iterator[DataFrame]:
    while True:
        region_stats = materialize_step(
            members.groupBy("region")
            .agg(
                count("*").alias("count"),
                F.sum(load).alias("load"),
                _is_unresolved().alias("open"),
            )
            .filter("open")
            .withColumn("large", (col("load") > 1) & (col("count") > 2))
        )
        small_load, any_large = region_stats.agg(
            F.sum(when(~col("large"), col("load"))), bool_or("large")
        ).first()
        with_stats = join_salted(
            members, region_stats, ["region"], ["doc_id"], sizes=region_stats
        )
        task_key = pmod(
            xxhash64("region"), lit(int(_BUNDLES_PER_TASK * (small_load or 0)) + 1)
        )
        yield _join_in_tasks(with_stats.filter("NOT large"), task_key, similarity)
        if not any_large:
            return

        assignments = materialize_step(
            _assign_to_pivots(with_stats.filter("large"), similarity)
        )
        yield assignments.select(
            col("doc_id").alias("a"), explode("partners").alias("b")
        )
        assignments = assignments.filter(size("homes") > 0)
        split_decisions = materialize_step(_evaluate_splits(assignments))
        with_decisions = join_salted(
            assignments, split_decisions, ["region"], ["doc_id"], sizes=split_decisions
        )
        distinct_decisions = {
            row.pays for row in split_decisions.select("pays").distinct().collect()
        }
        if False in distinct_decisions:
            tiles = _tile_regions(with_decisions.filter("NOT pays"), load)
            yield _join_in_tasks(tiles, col("region"), similarity)
        if True not in distinct_decisions:
            return
        members = _split_regions(with_decisions.filter("pays")).select(
            "region", *_MEMBER_COLUMNS
        )


def _is_unresolved() -> Column:
    """Return whether a group has members that are not yet known to be connected."""
    all_connected = (count("ball") == count("*")) & (F.min("ball") == F.max("ball"))
    return (count("*") > 1) & ~all_connected


def _assign_to_pivots(members: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Add each member's matching pivot ids (``partners``) and child region indices (``homes``)."""
    members = members.withColumn("salts", ceil("load"))
    pivot_order = [col("novelty"), xxhash64("region", "doc_id", "text")]
    pivots = top_n_per_group(members, ["region"], pivot_order, NUM_PIVOTS)
    salted = members.withColumn("salt", pmod(xxhash64("doc_id"), col("salts")))
    return map_cogroups(
        salted.select("region", "salt", *_MEMBER_COLUMNS).groupBy("region", "salt"),
        materialize_step(explode_salts(pivots)).groupBy("region", "salt"),
        partial(_assign_group_to_pivots, similarity),
        "region long, doc_id long, text binary, novelty double, "
        "ball long, partners array<long>, homes array<long>",
    )


def _assign_group_to_pivots(
    similarity: JaccardSimilarity, members: pa.Table, pivots: pa.Table
) -> list:
    pivots = pivots.sort_by("place")
    pivot_ids = pivots["doc_id"].to_numpy()
    num_pivots = len(pivots)
    texts = TextBatch(pivots["text"].to_pylist() + members["text"].to_pylist())
    sets = ShingleSets(texts, similarity.words)
    distances, is_match = sets.compare(
        np.arange(num_pivots), np.arange(len(texts)), similarity
    )

    pivot_labels = pivot_ids.copy()
    for match_mask in is_match[:, :num_pivots]:
        _merge_labels(pivot_labels, match_mask)
    distances = distances[:, num_pivots:]
    is_match = is_match[:, num_pivots:]
    # Pivots have already been compared with every member, so exclude them from the child regions.
    region_masks = _regions_and_windows(distances, similarity.radius) & (
        distances.min(axis=0) > 0
    )
    return [
        *members.select(["region", "doc_id", "text", "novelty"]).columns,
        pa.array(pivot_labels[is_match.argmax(axis=0)], mask=~is_match.any(axis=0)),
        _mask_to_lists(is_match, pivot_ids),
        _mask_to_lists(region_masks, np.arange(num_pivots)),
    ]


def _regions_and_windows(distances: np.ndarray, radius: float) -> np.ndarray:
    """Return a boolean matrix assigning documents (columns) to pivot regions (rows).

    Each pair only needs one comparison, so documents are replicated only to higher-indexed regions.
    """
    is_nearest_or_later = np.arange(len(distances))[:, None] >= distances.argmin(axis=0)
    return is_nearest_or_later & (distances <= distances.min(axis=0) + 2 * radius)


def _split_regions(assignments: DataFrame) -> DataFrame:
    child_members = assignments.select(
        col("region").alias("parent"), explode("homes").alias("home"), *_MEMBER_COLUMNS
    )
    return child_members.withColumn("region", xxhash64("parent", "home"))


def _evaluate_splits(assignments: DataFrame) -> DataFrame:
    """Return the member ``count`` and whether to split (``pays``) per unresolved ``region``."""
    parents = assignments.groupBy("region").agg(
        count("*").alias("count"), _is_unresolved().alias("open")
    )
    pair_count = (
        when(_is_unresolved(), F.pow(count("*"), 2)).otherwise(0).alias("pairs")
    )
    children = _split_regions(assignments).groupBy("parent", "home").agg(pair_count)
    split_costs = children.groupBy(col("parent").alias("region")).agg(
        F.sum("pairs").alias("pairs")
    )
    should_split = col("pairs") <= _MAX_SPLIT_COST_RATIO * F.pow("count", 2)
    return (
        parents.filter("open")
        .join(split_costs, "region")
        .select("region", "count", should_split.alias("pays"))
    )


def _tile_regions(members: DataFrame, load: Column) -> DataFrame:
    """Chunk the regions that pivots cannot split, emitting one small ``region`` per chunk pair.

    This is the exact fallback for documents that are all roughly equidistant. Chunk pairs are
    pruned if they share a ``ball`` or if their novelty values rule out a match.
    """
    members = members.withColumn("step", floor(col("novelty") * _NOVELTY_STEPS))
    members = members.withColumn("group", xxhash64("region", "ball", "step"))
    groups = materialize_step(
        members.groupBy("region", "ball", "step", "group").agg(
            count("*").alias("count"), ceil(2 * F.sum(load)).alias("salts")
        )
    )
    chunks = explode_salts(groups).withColumn("chunk", xxhash64("group", "salt"))
    other_chunks = chunks.selectExpr(
        "region", "ball AS other_ball", "step AS other_step", "chunk AS met"
    )
    chunk_pairs = (
        chunks.join(other_chunks, "region")
        .filter(coalesce(col("ball") != col("other_ball"), lit(True)))
        .filter(col("step") + col("other_step") <= _NOVELTY_STEPS)
        .select("chunk", xxhash64(sort_array(array("chunk", "met"))).alias("region"))
    )
    with_salt_counts = join_salted(
        members, groups.select("group", "salts"), ["group"], ["doc_id"], sizes=groups
    )
    chunk_key = xxhash64("group", pmod(xxhash64("doc_id"), col("salts")))
    return with_salt_counts.select(chunk_key.alias("chunk"), *_MEMBER_COLUMNS).join(
        chunk_pairs, "chunk"
    )


def _join_in_tasks(
    members: DataFrame, task_key: Column, similarity: JaccardSimilarity
) -> DataFrame:
    task_groups = members.select(
        task_key.alias("task"), "region", *_MEMBER_COLUMNS
    ).groupBy("task")
    return map_groups(
        task_groups, partial(_join_small_regions, similarity), _EDGES_SCHEMA
    )


def _join_small_regions(similarity: JaccardSimilarity, members: pa.Table) -> list:
    members = members.sort_by([("region", "ascending"), ("novelty", "ascending")])
    sets = ShingleSets(TextBatch(members["text"].to_pylist()), similarity.words)
    ids = members["doc_id"].to_numpy()
    labels = members["ball"].fill_null(members["doc_id"]).to_numpy().copy()
    region_starts = np.flatnonzero(run_start_mask(members["region"].to_numpy()))
    for start, end in zip(region_starts, [*region_starts[1:], len(ids)]):
        _join_region(sets, start, labels[start:end], similarity)
    return [ids[ids != labels], labels[ids != labels]]


def _join_region(
    sets: ShingleSets, offset: int, labels: np.ndarray, similarity: JaccardSimilarity
) -> None:
    """Merge the ``labels`` of matching sets in place, for the region starting at ``offset``."""
    pending = [np.arange(len(labels))]
    while pending:
        region = pending.pop()
        if len(region) < 2 or (labels[region] == labels[region[0]]).all():
            continue
        # Pivots are removed from the region, so pick from the smallest components to finish sooner.
        _, components, sizes = np.unique(
            labels[region], return_inverse=True, return_counts=True
        )
        region = region[np.argsort(sizes[components], kind="stable")]
        num_pivots = min(NUM_PIVOTS, len(region) - 1)
        distances, is_match = sets.compare(
            offset + region[:num_pivots], offset + region, similarity
        )
        for match_mask in is_match:
            _merge_labels(labels, region[match_mask])
        remaining = region[num_pivots:]
        region_masks = _regions_and_windows(
            distances[:, num_pivots:], similarity.radius
        )
        should_split = (
            region_masks.sum(axis=1) ** 2
        ).sum() <= _MAX_SPLIT_COST_RATIO * len(remaining) ** 2
        pending.extend(
            [remaining[mask] for mask in region_masks] if should_split else [remaining]
        )


def _merge_labels(labels: np.ndarray, selection: np.ndarray) -> None:
    """Merge the components of the selected elements in place, keeping the minimum label."""
    selected_labels = labels[selection]
    if selected_labels.min() != selected_labels.max():
        labels[np.isin(labels, selected_labels)] = selected_labels.min()


def _mask_to_lists(mask: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Return one list per column of ``mask``, containing the ``values`` of its true rows."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(mask.sum(axis=0)), values[np.nonzero(mask.T)[1]]
    )
