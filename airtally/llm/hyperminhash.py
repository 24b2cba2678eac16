"""HyperMinHash sketches of shingle sets (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

The top bits of a shingle's hash select a bucket. A 16-bit register summarises each bucket's
minimum hash as its leading zero count and the ten bits after the first set bit.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from airtally.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from airtally.llm.columns import iter_text_slices
from airtally.llm.words import WHITE_SPACE, split_words

_BUCKET_BITS = 8
NUM_BUCKETS = 1 << _BUCKET_BITS
_MANTISSA_BITS = 10
_EMPTY_REGISTER = 0
# Maximum probability that a pair exactly at the similarity threshold shares no LSH band.
_BAND_MISS_PROBABILITY = 1e-5

# A fixed pseudorandom permutation of all buckets for each bucket, used to fill empty ones.
_DENSIFICATION_ORDER = (
    hash_rows(np.arange(NUM_BUCKETS**2)[:, None])
    .reshape(NUM_BUCKETS, NUM_BUCKETS)
    .argsort(axis=1)
)


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text, stored as 64-bit hashes in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Build word shingles. A short text yields one shingle; a text with no words has none."""
        hashes, sizes = zip(
            *(
                _distinct_shingles(text_slice, shingle_size)
                for text_slice in iter_text_slices(texts)
            )
        )
        return cls(np.concatenate(hashes), lengths_to_offsets(np.concatenate(sizes)))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)


def _distinct_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, WHITE_SPACE)
    word_counts = np.diff(words.offsets)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], shingle_size), 0)
    window_hashes = hash_rows(
        np.lib.stride_tricks.sliding_window_view(padded, shingle_size)
    )
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    hashes = window_hashes[
        concat_ranges(
            lengths_to_offsets(word_counts + shingle_size)[:-1], shingle_counts
        )
    ]
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return hashes[is_first], np.diff(lengths_to_offsets(is_first)[offsets])


def compute_registers(shingles: ShingleSets) -> np.ndarray:
    """Compute one row of ``NUM_BUCKETS`` registers for each shingle set."""
    register_indices = offsets_to_row_indices(shingles.offsets) * NUM_BUCKETS + (
        shingles.hashes >> (64 - _BUCKET_BITS)
    ).astype(int)
    min_indices = np.flatnonzero(np.diff(register_indices, prepend=-1))
    leading_bits = (shingles.hashes[min_indices] << _BUCKET_BITS >> 11) | 1
    fraction, bit_length = np.frexp(leading_bits.astype(np.float64))
    leading_zeros = 53 - bit_length
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    registers = np.full(len(shingles.sizes) * NUM_BUCKETS, _EMPTY_REGISTER, np.uint16)
    registers[register_indices[min_indices]] = (
        leading_zeros + 1
    ) << _MANTISSA_BITS | mantissa
    return registers.reshape(-1, NUM_BUCKETS)


def choose_band_params(similarity: float) -> tuple[int, int]:
    """Return (band count, band width) for the widest bands that reliably detect ``similarity``."""
    for band_width in range(NUM_BUCKETS, 0, -1):
        for num_bands in range(1, NUM_BUCKETS // band_width + 1):
            if (1 - similarity**band_width) ** num_bands <= _BAND_MISS_PROBABILITY:
                return num_bands, band_width
    raise ValueError(
        f"a similarity of {similarity} is too low to be found by {NUM_BUCKETS} registers"
    )


def compute_band_keys(
    registers: np.ndarray, num_bands: int, band_width: int
) -> np.ndarray:
    """Compute an LSH key for each band of each sketch.

    Short texts would all collide on their empty buckets, so sketches are densified first: an empty
    bucket copies its first non-empty donor. This keeps the match probability at the similarity.
    """
    densified = registers[:, : num_bands * band_width].copy()
    rows, buckets = np.nonzero(
        (densified == _EMPTY_REGISTER) & registers.any(axis=1)[:, None]
    )
    for donors in _DENSIFICATION_ORDER.T:
        densified[rows, buckets] = donor_values = registers[rows, donors[buckets]]
        rows = rows[donor_values == _EMPTY_REGISTER]
        buckets = buckets[donor_values == _EMPTY_REGISTER]
    band_ids = np.tile(np.arange(num_bands, dtype=np.uint16), len(registers))
    keys = hash_rows(np.column_stack([band_ids, densified.reshape(-1, band_width)]))
    return keys.view(np.int64).reshape(-1, num_bands)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity of a non-empty sketch to each row of ``other_registers``."""
    non_empty = registers != _EMPTY_REGISTER
    num_matches = ((other_registers == registers) & non_empty).sum(axis=1)
    num_occupied = ((other_registers != _EMPTY_REGISTER) | non_empty).sum(axis=1)
    return (num_matches - expected_collisions(size, other_sizes)).clip(
        min=0
    ) / num_occupied


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum hash is exponentially distributed. Each leading zero count corresponds to an
    interval half as long as the previous one, which the mantissa divides into equal cells.
    """
    rate = size / NUM_BUCKETS
    other_rates = other_sizes / NUM_BUCKETS
    joint_rates = rate + other_rates
    bounds = 0.5 ** np.arange(24)
    interval_probs = np.diff(np.exp(-np.outer(joint_rates, bounds)), axis=1)
    cell_widths = bounds[1:] / (1 << _MANTISSA_BITS)
    return (
        NUM_BUCKETS * rate * other_rates / joint_rates * (interval_probs @ cell_widths)
    )


def jaccard_lower_bound(similarity: float) -> float:
    """Return a six-sigma lower bound on the estimate for a pair with this true similarity."""
    return (
        similarity - 6 * math.sqrt(similarity * (1 - similarity) / NUM_BUCKETS) - 0.01
    )
