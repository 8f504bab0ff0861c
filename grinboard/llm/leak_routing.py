"""Route documents to the item groups of a large benchmark that they may match.

Every leak contains a *window* of an item: a word n-gram just long enough to count as a leak. All
window hashes are stored in a table. A size-bounded Bloom filter selects each document's candidate
windows, and a join with the table resolves their groups. The filter has no false negatives, so a
benchmark that exceeds its capacity only sends more hashes into the join.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    pmod,
    struct,
    xxhash64,
)

from grinboard.llm.arrays import sizes_to_offsets, run_start_mask
from grinboard.llm.bloom import BITS_PER_ENTRY, build_filter, probe_levels
from grinboard.llm.exchange import partition_for_keys
from grinboard.llm.frames import byte_count, materialize_step
from grinboard.llm.texts import (
    ALPHANUMERIC_WORDS,
    TextBatch,
    map_groups,
    map_text_batches,
    text_bytes,
    with_text_results,
)
from grinboard.operators.skew import join_salted, explode_salts

FILTER_BYTES = 64 << 20
TASK_BYTES = 16 << 20

_FILTER_SCHEMA = "part long, cells binary"
_NUM_PARTITIONS = 64
# Each level has a false positive rate of about 2%.
_MAX_LEVELS = 4
# Fixed overhead added to each text's size, so that a byte limit also bounds the row count.
_ROW_BYTES = 256


def item_windows(items: DataFrame, width_of: Callable[[int], int]) -> DataFrame:
    """Return each distinct ``window`` hash per item ``group``, with its ``width`` in words.

    ``width_of`` maps an item's word count to its window width.
    """
    schema = "window long, part long, width long, group long"
    return materialize_step(
        map_text_batches(items, partial(_hash_windows, width_of), schema).distinct()
    )


def with_candidates(df: DataFrame, windows: DataFrame) -> DataFrame:
    """Add ``n_words`` and ``candidates``: window hashes of ``text`` that may be in ``windows``."""
    num_windows, widths = windows.agg(F.count("*"), collect_set("width")).first()
    levels = min(
        _MAX_LEVELS, 8 * FILTER_BYTES // (BITS_PER_ENTRY * max(num_windows, 1))
    )
    partitions = [np.zeros(1, np.uint64)] * _NUM_PARTITIONS
    if levels:
        build = partial(_build_filter_partition, levels)
        for partition_id, cells in map_groups(
            windows.groupBy("part"), build, _FILTER_SCHEMA
        ).collect():
            partitions[partition_id] = np.frombuffer(cells, np.uint64)
    broadcast_filter = df.sparkSession.sparkContext.broadcast(
        _WindowFilter(partitions, levels, widths)
    )
    return with_text_results(
        df,
        lambda texts: broadcast_filter.value.candidates(texts),
        "n_words long, candidates array<long>",
    )


def route_candidates(
    candidates_df: DataFrame, windows: DataFrame, items: DataFrame
) -> tuple[GroupedData, GroupedData]:
    """Group candidate documents (``row``, ``text``, ``candidates``) and items for a cogroup.

    An item group matching more than ``TASK_BYTES`` of text is salted and replicated across tasks.
    """
    exploded_df = candidates_df.select(
        "row",
        (byte_count() + _ROW_BYTES).alias("size"),
        explode("candidates").alias("window"),
    )
    matched_df = join_salted(
        exploded_df, windows.select("window", "group"), ["window"], ["row"]
    )
    routes_df = materialize_step(matched_df.select("row", "size", "group").distinct())
    group_sizes_df = materialize_step(
        routes_df.groupBy("group").agg(
            F.count("*").alias("count"), ceil(F.sum("size") / TASK_BYTES).alias("salts")
        )
    )
    salted_key = struct("group", pmod(xxhash64("row"), col("salts")).alias("salt"))
    sized_routes_df = join_salted(
        routes_df, group_sizes_df, ["group"], ["row"], sizes=group_sizes_df
    )
    tasks_df = sized_routes_df.groupBy("row").agg(
        collect_list(salted_key).alias("tasks")
    )
    routed_df = candidates_df.join(tasks_df, "row").select(
        "row", text_bytes(), inline("tasks")
    )
    replicated_df = (
        explode_salts(group_sizes_df).repartition("group", "salt").join(items, "group")
    )
    return routed_df.groupBy("group", "salt"), materialize_step(replicated_df).groupBy(
        "group", "salt"
    )


class _WindowFilter:
    def __init__(
        self, partitions: Sequence[np.ndarray], levels: int, widths: Sequence[int]
    ):
        self.cells = np.concatenate(partitions)
        self.levels = levels
        self.widths = widths
        self.sizes = np.array([len(partition) for partition in partitions])
        self.firsts = sizes_to_offsets(self.sizes)

    def candidates(self, texts: TextBatch) -> list:
        """Return each text's word count and its distinct window hashes that pass the filter."""
        words = texts.words(ALPHANUMERIC_WORDS)
        chunks = [np.empty((2, 0), np.int64)]
        for width in self.widths:
            starts, hashes = words.grams(width)
            partition_ids = partition_for_keys(hashes, _NUM_PARTITIONS)
            levels = probe_levels(
                self.cells,
                hashes,
                self.firsts[partition_ids],
                self.sizes[partition_ids],
            )
            is_candidate = levels >= self.levels
            chunks.append(
                [
                    hashes[is_candidate].view(np.int64),
                    words.owners[starts[is_candidate]],
                ]
            )
        pairs = np.concatenate(chunks, axis=1)
        hashes, text_indices = pairs[:, np.lexsort(pairs)]
        is_first = run_start_mask(hashes) | run_start_mask(text_indices)
        offsets = np.searchsorted(text_indices[is_first], np.arange(len(texts) + 1))
        return [words.counts, pa.ListArray.from_arrays(offsets, hashes[is_first])]


def _hash_windows(
    width_of: Callable[[int], int], texts: TextBatch, items: pa.RecordBatch
) -> list:
    words = texts.words(ALPHANUMERIC_WORDS)
    widths = np.array([width_of(count) for count in words.counts.tolist()])
    chunks = [np.empty((2, 0), np.int64)]
    for width in np.unique(widths[widths > 0]).tolist():
        starts, hashes = words.grams(width)
        matches_width = widths[words.owners[starts]] == width
        chunks.append(
            [hashes[matches_width].view(np.int64), words.owners[starts[matches_width]]]
        )
    hashes, item_indices = np.concatenate(chunks, axis=1)
    partition_ids = partition_for_keys(hashes.view(np.uint64), _NUM_PARTITIONS)
    return [
        hashes,
        partition_ids,
        widths[item_indices],
        items["group"].to_numpy()[item_indices],
    ]


def _build_filter_partition(levels: int, windows: pa.Table) -> list:
    keys = np.unique(windows["window"].to_numpy()).view(np.uint64)
    return [
        windows["part"][:1],
        [build_filter(keys, np.full(len(keys), levels)).tobytes()],
    ]
