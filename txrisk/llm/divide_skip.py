"""T-occurrence search with DivideSkip (Li, Lu and Lu, "Efficient merging and filtering algorithms", 2008).

A set that shares T shingles with the query occurs in T of the query's posting lists. The longest lists, with
a total weight below T, are deferred. The short lists are merged with a heap, skipping sets that cannot reach
the remaining threshold. Only the resulting candidates are looked up in the long lists by binary search.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

from txrisk.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    mix_hash,
)
from txrisk.llm.shingles import ShingleSets

# The paper's coefficient for the cost of a probe relative to a heap operation.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Posting lists for shingles that occur in at least two sets, numbered from shortest to longest.

    Identical lists, such as those of a shared passage, are deduplicated and weighted by their shingle count.
    """

    def __init__(self, sets: ShingleSets):
        self.n_sets = len(sets.sizes)
        order = np.argsort(sets.hashes, kind="stable")
        set_ids = offsets_to_row_indices(sets.offsets)[order]
        offsets = run_offsets(sets.hashes[order])
        shared = np.flatnonzero(np.diff(offsets) > 1)
        list_hashes = np.add.reduceat(mix_hash(set_ids), offsets[:-1])[shared]
        _, first_indices, weights = np.unique(
            list_hashes, return_index=True, return_counts=True
        )
        lengths = np.diff(offsets)[shared[first_indices]]
        length_order = np.argsort(lengths, kind="stable")

        postings = set_ids[
            concat_ranges(
                offsets[shared[first_indices]][length_order], lengths[length_order]
            )
        ]
        self._weights = weights[length_order]
        self._bounds = lengths_to_offsets(lengths[length_order])
        self._postings = postings.tolist()
        list_ids = offsets_to_row_indices(self._bounds)
        self._sorted_keys = np.append(
            list_ids * self.n_sets + postings, len(lengths) * self.n_sets
        )
        self._lists_by_set = list_ids[np.argsort(postings, kind="stable")]
        self._set_bounds = lengths_to_offsets(np.bincount(postings, None, self.n_sets))
        # A set's total number of shared shingles is an upper bound on its overlap with any other set.
        self.n_shared = row_sums(self._weights[self._lists_by_set], self._set_bounds)

    def search(
        self, query: int, min_overlap: np.ndarray, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, exact overlap) for each candidate sharing at least its `min_overlap` shingles with `query`.

        Results are in ascending set id order. `candidate_mask` is pruned in place, and the caller may prune it
        further between results.
        """
        candidate_mask &= np.minimum(self.n_shared, self.n_shared[query]) >= min_overlap
        if not candidate_mask.any():
            return
        threshold = int(min_overlap[candidate_mask].min())
        query_lists = self._lists_by_set[
            self._set_bounds[query] : self._set_bounds[query + 1]
        ]
        max_length = self._bounds[query_lists[-1] + 1] - self._bounds[query_lists[-1]]
        long_budget = min(
            threshold / (_PROBE_COST * math.log2(max_length) + 1), threshold - 1
        )
        n_short = len(query_lists) - np.searchsorted(
            self._weights[query_lists[::-1]].cumsum(), long_budget, "right"
        )
        long_lists = query_lists[n_short:]
        long_weights = self._weights[query_lists[n_short:]]
        max_long_overlap = int(long_weights.sum())

        for candidate, short_overlap in self._merge_skip(
            query_lists[:n_short], threshold - max_long_overlap, candidate_mask
        ):
            if short_overlap + max_long_overlap >= min_overlap[candidate]:
                probes = long_lists * self.n_sets + candidate
                found = (
                    self._sorted_keys[np.searchsorted(self._sorted_keys, probes)]
                    == probes
                )
                if (
                    overlap := short_overlap + int(long_weights[found].sum())
                ) >= min_overlap[candidate]:
                    yield candidate, overlap

    def _merge_skip(
        self, list_ids: np.ndarray, min_weight: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, total weight) for each candidate with at least `min_weight` across the given lists."""
        postings = self._postings
        heap: list[tuple[int, int, int, int]] = []
        # Each heap entry is (current set id, position in postings, list end offset, list weight).
        starts = self._bounds[list_ids]
        ends = self._bounds[list_ids + 1]
        popped = np.column_stack(
            [np.zeros_like(list_ids), starts, ends, self._weights[list_ids]]
        ).tolist()
        target = 0
        while candidate_mask[target:].any():
            target += int(candidate_mask[target:].argmax())
            for _, position, end, weight in popped:
                if (position := bisect_left(postings, target, position, end)) < end:
                    heapq.heappush(heap, (postings[position], position, end, weight))
            # While the popped entries total less than `min_weight`, no set before the next head can qualify.
            popped, total_weight = [], 0
            while heap and total_weight + heap[0][-1] < min_weight:
                popped.append(heapq.heappop(heap))
                total_weight += popped[-1][-1]
            if not heap:
                return
            head = heap[0][0]
            if popped and popped[0][0] < head:
                target = max(target, head)
                continue
            while heap and heap[0][0] == head:
                popped.append(heapq.heappop(heap))
                total_weight += popped[-1][-1]
            if head >= target and candidate_mask[head]:
                yield head, total_weight
            target = max(target, head + 1)
