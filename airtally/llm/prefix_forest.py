"""An LSH forest index over one shard of vectors (Bawa et al., "LSH forest", 2005).

Each tree hashes a vector to a 32-bit label, one bit per random hyperplane, and is stored as a sorted
array of labels, so a tree node is a range of that array. A search descends to the longest prefix
that any label shares with the query's label, then ascends all trees in lockstep. It stops once any
vector better than the current results would very likely have been visited
(Aumüller et al., "PUFFINN", 2019), so hard queries cost time instead of recall. As in PUFFINN,
candidates are filtered by a short sketch before they are scored exactly.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

from airtally.llm.arrays import lengths_to_offsets, concat_ranges

_LABEL_BITS = 32
_SKETCH_BITS = 512
# Fraction of the false negative budget allocated to sketch filtering; the trees get the rest.
_SKETCH_SHARE = 0.1
_ROWS_PER_PRODUCT = 240
# Relative tolerance subtracted from a score floor, so rounding never prunes a row that ties with it.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class RecallTarget:
    """Request ``count`` rows, finding each of the true top ``assured`` with probability ``recall``."""

    count: int
    assured: int
    recall: float


class _HashedQuery(NamedTuple):
    """A query vector with its hashes and the insertion point of its label in each tree."""

    vector: np.ndarray
    labels: np.ndarray
    sketch: np.ndarray
    places: np.ndarray


class _TopCandidates:
    """Running top-k rows. ``to_beat`` is the pruning threshold, scaled to a unit-norm query."""

    def __init__(
        self, vectors: np.ndarray, query: np.ndarray, target: RecallTarget, floor: float
    ):
        self._vectors = vectors
        self._query = query
        self._goal = target
        self._floor = floor
        self._length = math.hypot(*query)
        self.rows = np.empty(0, np.int64)
        self.scores = np.empty(0)
        self.to_beat = (floor - _ROUNDING_TOLERANCE * abs(floor)) / self._length

    def try_rows(self, rows: np.ndarray, hopes: np.ndarray) -> None:
        """Score ``rows`` by descending upper bound (``hopes``) while it exceeds ``to_beat``."""
        pending = np.flatnonzero(hopes > self.to_beat)
        pending = pending[np.argsort(-hopes[pending], kind="stable")]
        batch_size = 2 * self._goal.count
        while len(pending):
            self._admit(rows[pending[:batch_size]])
            pending = pending[batch_size:][hopes[pending[batch_size:]] > self.to_beat]
            batch_size = _ROWS_PER_PRODUCT

    def _admit(self, rows: np.ndarray) -> None:
        # Unlike matmul, einsum gives identical vectors identical scores regardless of row position.
        scores = np.einsum("ij,j->i", self._vectors.take(rows, axis=0), self._query)
        meets_floor = scores >= self._floor
        if not meets_floor.any():
            return
        rows = rows[meets_floor]
        scores = scores[meets_floor]
        rows = np.concatenate([self.rows, rows])
        scores = np.concatenate([self.scores, scores])
        order = np.lexsort((rows, -scores))[: self._goal.count]
        self.rows, self.scores = rows[order], scores[order]
        if len(order) == self._goal.count:
            self._floor = self.scores[-1]
        if self._floor > -math.inf and len(order) >= self._goal.assured:
            self.to_beat = self.scores[self._goal.assured - 1] / self._length


class PrefixForest:
    """Index for approximate maximum inner product search over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 0):
        self._vectors, self._trees = vectors, trees
        self._hyperplanes = _hyperplanes(vectors.shape[1], trees, seed)
        self._lengths = np.hypot.reduce(np.abs(vectors), axis=1)
        self._length_range = np.array([self._lengths.min(), self._lengths.max()])
        labels, self._sketches = self._hash(vectors)
        self._rows = labels.argsort(axis=1).astype(np.int32).ravel()
        labels.sort(axis=1)
        self._labels = labels.ravel()
        # Nodes down to this depth use a lookup table to avoid a binary search.
        self._listed_depth = max(len(vectors).bit_length() - 2, 0)
        nodes = self._labels >> (_LABEL_BITS - self._listed_depth)
        self._node_starts = lengths_to_offsets(
            np.bincount(nodes, minlength=trees << self._listed_depth)
        )

    def search(
        self,
        queries: np.ndarray,
        excluded_rows: np.ndarray,
        target: RecallTarget,
        floors: ArrayLike = -math.inf,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the top row indices and their scores for each query; ties go to earlier rows.

        ``excluded_rows`` holds the row to exclude for each query, or -1 for none. ``floors`` holds
        each query's minimum score. Rows below it are pruned, so a high floor ends the search early.
        """
        floors = np.broadcast_to(floors, len(queries))
        for start in range(0, len(queries), _ROWS_PER_PRODUCT):
            batch = slice(start, start + _ROWS_PER_PRODUCT)
            labels, sketches = self._hash(queries[batch])
            # Look up the whole batch one tree at a time for cache locality.
            insertion_points = np.searchsorted(self._labels, labels)
            hashed_queries = map(
                _HashedQuery,
                queries[batch],
                labels.T.copy(),
                sketches.T,
                insertion_points.T.copy(),
            )
            for query, excluded_row, floor in zip(
                hashed_queries, excluded_rows[batch], floors[batch]
            ):
                yield self._ascend(query, excluded_row, target, floor)

    def _hash(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the labels and the sketch words, each with one column per vector.

        Each label is prefixed with its tree index, so all trees form a single sorted array.
        """
        sign_bits = np.empty((len(vectors), self._hyperplanes.shape[1] // 8), np.uint8)
        for start in range(0, len(vectors), _ROWS_PER_PRODUCT):
            batch = vectors[start : start + _ROWS_PER_PRODUCT]
            scaled = (batch / np.abs(batch).max(axis=1, keepdims=True)).astype(
                np.float32
            )
            sign_bits[start : start + len(batch)] = np.packbits(
                scaled @ self._hyperplanes > 0, axis=1
            )
        sketches, labels = np.hsplit(sign_bits, [_SKETCH_BITS // 8])
        labels = labels.view(">u4").T.astype(np.int64, order="C")
        labels |= np.arange(self._trees)[:, None] << _LABEL_BITS
        return labels, sketches.view(np.uint64).T.copy()

    def _ascend(
        self, query: _HashedQuery, excluded_row: int, target: RecallTarget, floor: float
    ) -> tuple[np.ndarray, np.ndarray]:
        miss_rate = 1 - target.recall
        min_cosines = _min_cosines_by_depth(
            self._trees, miss_rate * (1 - _SKETCH_SHARE)
        )
        sketch_bounds = _cosine_upper_bounds(miss_rate * _SKETCH_SHARE)
        top_k = _TopCandidates(self._vectors, query.vector, target, floor)
        covered_cosine = 1.0
        unvisited = np.ones(len(self._vectors), bool)
        unvisited[excluded_row] = excluded_row < 0
        depth = self._longest_match(query)
        prev_start = query.places
        prev_end = query.places
        while True:
            start, end = self._nodes(query.labels, depth)
            reached = np.full(len(unvisited), depth == 0)
            if depth:
                new_positions = concat_ranges(
                    np.append(start, prev_end),
                    np.append(prev_start - start, end - prev_end),
                )
                reached[self._rows.take(new_positions).astype(np.intp)] = True
            prev_start, prev_end = start, end
            candidates = np.flatnonzero(reached & unvisited)
            unvisited &= ~reached
            # A vector with a cosine above covered_cosine would likely have been visited already.
            max_cosines = np.minimum(sketch_bounds, covered_cosine).take(
                self._differing_bits(candidates, query)
            )
            top_k.try_rows(
                candidates, hopes=max_cosines * self._lengths.take(candidates)
            )
            covered_cosine = (
                min_cosines[depth] if top_k.to_beat > -math.inf else covered_cosine
            )
            stop_depth = np.count_nonzero(
                min_cosines[1:] <= (top_k.to_beat / self._length_range).min()
            )
            if depth <= stop_depth:
                return top_k.rows, top_k.scores
            # Without a floor, new candidates tend to shorten the ascent, so go only halfway each time.
            depth = (
                stop_depth
                if floor > -math.inf
                else depth - max((depth - stop_depth) // 2, 1)
            )

    def _longest_match(self, query: _HashedQuery) -> int:
        """Return the longest common prefix length; the best match is next to an insertion point."""
        neighbours = self._labels.take([query.places - 1, query.places], mode="clip")
        return _LABEL_BITS - int((neighbours ^ query.labels).min()).bit_length()

    def _nodes(self, labels: np.ndarray, depth: int) -> np.ndarray:
        """Return each tree's start and end offsets for the ``depth``-bit prefix of ``labels``."""
        prefixes = (labels >> (_LABEL_BITS - depth)) + [[0], [1]]
        if depth <= self._listed_depth:
            return self._node_starts.take(prefixes << (self._listed_depth - depth))
        return np.searchsorted(self._labels, prefixes.T << (_LABEL_BITS - depth)).T

    def _differing_bits(self, rows: np.ndarray, query: _HashedQuery) -> np.ndarray:
        hamming_distances = np.zeros(len(rows), np.uint16)
        for sketch_words, query_word in zip(self._sketches, query.sketch):
            hamming_distances += np.bitwise_count(sketch_words.take(rows) ^ query_word)
        return hamming_distances


def _hyperplanes(dimensions: int, trees: int, seed: int) -> np.ndarray:
    """Generate random hyperplane normals for the sketch, followed by those for the trees.

    The sketch normals are orthogonalized in blocks, which reduces the variance of the angle
    estimate (Ji et al., "Super-bit locality-sensitive hashing", 2012).
    """
    shape = (dimensions, _SKETCH_BITS + trees * _LABEL_BITS)
    normals = np.random.default_rng(seed).standard_normal(shape, np.float32)
    for block in np.hsplit(
        normals[:, :_SKETCH_BITS], range(dimensions, _SKETCH_BITS, dimensions)
    ):
        block[:] = np.linalg.qr(block).Q
    return normals


@functools.cache
def _min_cosines_by_depth(trees: int, missed: float) -> np.ndarray:
    """Return, per depth, the minimum cosine similarity with a miss rate of at most ``missed``."""
    tree_collision_prob = 1 - missed ** (1 / trees)
    bit_collision_probs = tree_collision_prob ** (1 / np.arange(1, _LABEL_BITS + 1))
    return np.append(-1, np.cos(math.pi * (1 - bit_collision_probs)))


@functools.cache
def _cosine_upper_bounds(missed: float) -> np.ndarray:
    """Return a cosine upper bound for each sketch Hamming distance, with error rate ``missed``.

    Each bit differs with probability angle / pi, so the distance is binomially distributed.
    """
    distances = np.arange(_SKETCH_BITS + 1)
    probs = np.linspace(0, 1, 501)
    log_combs = np.array(
        [math.log(math.comb(_SKETCH_BITS, distance)) for distance in distances]
    )
    interior_probs = probs[1:-1, None]
    pmf = np.exp(
        log_combs
        + distances * np.log(interior_probs)
        + distances[::-1] * np.log1p(-interior_probs)
    )
    tail_probs = np.cumsum(pmf[:, ::-1], axis=1)[:, ::-1]
    return np.cos(math.pi * probs[np.count_nonzero(tail_probs < missed, axis=0)])
