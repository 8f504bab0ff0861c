"""Non-recursive suffix array construction by grouping (Baier, CPM 2016).

The first phase groups suffixes by their longest Lyndon prefix, which extends to the next smaller
suffix. It runs from the highest group down: once a group is finished, the prefixes at its members'
previous-smaller pointers are extended. The second phase runs from the lowest group up and sorts
each group by the suffixes that follow its prefix.

A group is ready as soon as its dependencies are finished, so all ready groups are processed in
one vectorized step. A group's id is the index of its first slot in the suffix array.
"""

import numpy as np

from grinboard.llm.arrays import sizes_to_offsets, concat_ranges, run_start_mask

_SENTINEL = -1


def suffix_array(data: np.ndarray, terminators: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes of byte array ``data``, in lexicographic order.

    ``terminators`` holds the positions that end each string and must include the last position.
    Regardless of their byte values, terminators sort before all other bytes, ordered by position.
    """
    symbols = data.astype(np.uint16) + 1
    symbols[terminators] = 0
    groups = _SuffixGroups(symbols)
    groups.refine_to_lyndon_prefixes(symbols)
    return groups.emit()


class _SuffixGroups:
    """An ordered partition of the suffixes. Suffixes in a group share a prefix up to ``end``."""

    def __init__(self, symbols: np.ndarray):
        self.order = np.argsort(symbols, kind="stable")
        self.group = np.empty(len(symbols), np.int64)
        self.size = np.zeros(len(symbols), np.int64)
        self.end = np.minimum(np.arange(1, len(symbols) + 1), len(symbols) - 1)

    def refine_to_lyndon_prefixes(self, symbols: np.ndarray) -> None:
        is_finished = np.zeros(len(symbols), bool)
        wait_counts = np.zeros(len(symbols), np.int64)
        previous_smaller = np.full(len(symbols), _SENTINEL)
        slots = np.arange(len(symbols))
        members = self.order.copy()
        is_group_start = run_start_mask(symbols[members]) | (symbols[members] == 0)
        while len(slots):
            group_starts = np.flatnonzero(is_group_start)
            groups = slots[group_starts]
            sizes = np.diff(group_starts, append=len(slots))
            member_groups = np.repeat(groups, sizes)
            self.group[members], self.size[groups] = member_groups, sizes

            # A prefix is complete when a smaller suffix follows it. Singletons are already sorted.
            successors = self.end[members]
            successor_groups = self.group[successors]
            is_complete = (
                np.maximum.reduceat(successor_groups, group_starts) < groups
            ) | (sizes == 1)
            is_finished[groups] = is_complete
            in_complete_group = np.repeat(is_complete, sizes)
            parents = previous_smaller[members[in_complete_group]]
            unblocked_groups = _decrement_wait_counts(
                wait_counts, self.group[parents[parents != _SENTINEL]]
            )

            is_blocked = (
                (successor_groups > member_groups)
                & ~is_finished[successor_groups]
                & ~in_complete_group
            )
            previous_smaller[successors[is_blocked]] = members[is_blocked]
            blocked_counts = np.add.reduceat(is_blocked, group_starts, dtype=np.int64)
            wait_counts[groups] = blocked_counts
            ready_groups = np.concatenate(
                [unblocked_groups, groups[~is_complete & (blocked_counts == 0)]]
            )
            slots, members, is_group_start = self._lengthen(np.sort(ready_groups))

    def emit(self) -> np.ndarray:
        wait_counts = np.where(self.size > 1, self.size, 0)
        # Suffixes whose prefix ends at a given position form the previous-smaller pointer chain
        # starting just before it. They can be placed once the suffix at that position is placed.
        chain_members = np.flatnonzero(wait_counts[self.group])
        chain_members = chain_members[_fast_argsort(self.end[chain_members])]
        chain_sizes = np.bincount(self.end[chain_members], minlength=len(self.order))
        chain_starts = sizes_to_offsets(chain_sizes)
        chain_groups = self.group[chain_members]
        placed = self.order[self.size == 1]
        while len(placed):
            dependent_groups = chain_groups[
                concat_ranges(chain_starts[placed], chain_sizes[placed])
            ]
            slots, group_indices = self._slots(
                _decrement_wait_counts(wait_counts, dependent_groups)
            )
            placed = self.order[slots]
            placed = placed[
                _fast_argsort(
                    group_indices * len(self.order) + self.group[self.end[placed]]
                )
            ]
            self.order[slots], self.group[placed] = placed, slots
        return self.order

    def _lengthen(
        self, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extend each prefix with the higher prefix following it and split the groups to match."""
        slots, group_indices = self._slots(groups)
        members = self.order[slots]
        member_groups = groups[group_indices]
        successors = self.end[members]
        successor_groups = self.group[successors]
        self.end[members] = np.where(
            successor_groups > member_groups, self.end[successors], successors
        )
        sort_keys = group_indices * len(self.order) + successor_groups * (
            successor_groups >= member_groups
        )
        order = _fast_argsort(sort_keys)
        self.order[slots] = members = members[order]
        return slots, members, run_start_mask(sort_keys[order])

    def _slots(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots of the given groups and, for each slot, its index into ``groups``."""
        sizes = self.size[groups]
        return concat_ranges(groups, sizes), np.repeat(np.arange(len(groups)), sizes)


def _decrement_wait_counts(wait_counts: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Decrement each group's wait count once per occurrence and return the groups that reach 0."""
    np.subtract.at(wait_counts, groups, 1)
    ready_groups = np.sort(groups[wait_counts[groups] == 0])
    return ready_groups[run_start_mask(ready_groups)]


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Like ``argsort``, but use a much faster value sort when key and index pack into an int64."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys)
    return np.sort((keys << index_bits) | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )
