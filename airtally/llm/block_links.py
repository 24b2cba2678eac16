"""Near-duplicate clustering within a block of documents small enough for a single task."""

import numpy as np

from airtally.llm.arrays import lengths_to_offsets, concat_ranges, row_sums
from airtally.llm.hyperminhash import (
    ShingleSets,
    estimate_jaccard,
    jaccard_lower_bound,
    compute_registers,
)


def cluster_block(
    sets: ShingleSets, left_mask: np.ndarray, right_mask: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Label each shingle set with the smallest index in its connected component.

    Sets in ``left_mask`` are compared with sets in ``right_mask``; the masks may overlap. A pair is
    linked if its sketches suggest a Jaccard similarity of at least ``threshold_pct`` percent and
    the full sets confirm it. Pairs are skipped if they are already in the same component, or if
    either set shares too few shingles with the rest of the block.
    """
    sizes = sets.sizes
    registers = compute_registers(sets)
    overlaps = _IntersectionCounter(sets)
    roots = np.arange(len(sizes))
    pending_mask = right_mask.copy()
    is_self_join = np.array_equal(left_mask, right_mask)

    def meets_threshold(
        overlap: np.ndarray, idx: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= threshold_pct * (
            sizes[idx] + sizes[candidates] - overlap
        )

    for idx in np.flatnonzero(left_mask):
        pending_mask[idx] &= not is_self_join
        candidates = np.flatnonzero(pending_mask & (roots != roots[idx]))
        max_overlap = np.minimum(overlaps.shared[idx], overlaps.shared[candidates])
        candidates = candidates[meets_threshold(max_overlap, idx, candidates)]
        if len(candidates):
            estimates = estimate_jaccard(
                registers[idx], sizes[idx], registers[candidates], sizes[candidates]
            )
            candidates = candidates[
                estimates >= jaccard_lower_bound(threshold_pct / 100)
            ]
            matches = candidates[
                meets_threshold(overlaps.between(idx, candidates), idx, candidates)
            ]
            roots_to_merge = np.append(roots[matches], roots[idx])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return roots


class _IntersectionCounter:
    """Computes exact intersection sizes. ``shared`` counts each set's shingles found in others."""

    def __init__(self, sets: ShingleSets):
        _, shingle_ids, doc_freq = np.unique(
            sets.hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_freq[shingle_ids] > 1
        self._numbers = shingle_ids[is_shared]
        self._offsets = lengths_to_offsets(is_shared)[sets.offsets]
        self._marks = np.zeros(len(doc_freq), bool)
        self.shared = np.diff(self._offsets)

    def between(self, idx: int, candidates: np.ndarray) -> np.ndarray:
        query_shingles = self._numbers[self._offsets[idx] : self._offsets[idx + 1]]
        candidate_shingles = self._numbers[
            concat_ranges(self._offsets[candidates], self.shared[candidates])
        ]
        self._marks[query_shingles] = True
        counts = row_sums(
            self._marks[candidate_shingles], lengths_to_offsets(self.shared[candidates])
        )
        self._marks[query_shingles] = False
        return counts
