"""A wavelet matrix: a sequence of ids stored as bit planes and searchable without decoding.

Ids are mapped to codes in descending order of frequency. Plane 0 holds the most significant bit of
every code. Each subsequent plane holds the next bit, after a stable sort of the codes by the
previous bit. Rank (counting the ones before a position) maps a position to the next plane, and
select (finding the n-th one or zero) maps it back. See Claude, Navarro and Ordóñez, "The wavelet
matrix" (2015).
"""

from dataclasses import dataclass

import numpy as np

_BLOCK_BITS = 512
_BLOCK_WORDS = _BLOCK_BITS // 64


@dataclass(frozen=True)
class BitPlane:
    """A bit vector in ``blocks`` of eight 64-bit words; ``ones`` is the rank before each block."""

    blocks: np.ndarray
    ones: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Build a bit plane from a boolean array."""
        packed = np.packbits(bits, bitorder="little")
        padded = np.pad(
            packed, (0, _block_count(len(bits)) * _BLOCK_BITS // 8 - len(packed))
        )
        blocks = padded.view("<u8").reshape(-1, _BLOCK_WORDS)
        popcounts = np.bitwise_count(blocks).sum(axis=1, dtype=np.int64)
        return cls(blocks, (np.cumsum(popcounts) - popcounts).astype("<i4"))

    def unpack(self, length: int) -> np.ndarray:
        """Return the first ``length`` bits as a boolean array."""
        return np.unpackbits(
            self.blocks.view(np.uint8), count=length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at ``positions``."""
        return self.blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each of ``positions``."""
        block_idx, bit_offset = np.divmod(positions, _BLOCK_BITS)
        prefix_bits = (
            (bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS))
            .clip(0, 64)
            .astype(np.uint64)
        )
        words = self.blocks[block_idx]
        prefix_ones = np.bitwise_count(words) - np.bitwise_count(words >> prefix_bits)
        return self.ones[block_idx] + prefix_ones.sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th ``bit`` value for each zero-based n in ``ranks``."""
        block_ranks = (
            self.ones if bit else _BLOCK_BITS * np.arange(len(self.ones)) - self.ones
        )
        block_idx = np.searchsorted(block_ranks, ranks, side="right") - 1
        unique_blocks, inverse = np.unique(block_idx, return_inverse=True)
        bits = np.unpackbits(
            self.blocks[unique_blocks].view(np.uint8), bitorder="little"
        )
        matches = np.flatnonzero(bits == bit)
        first_in_block = np.searchsorted(matches, inverse * _BLOCK_BITS)
        return (
            block_idx * _BLOCK_BITS
            + matches[first_in_block + ranks - block_ranks[block_idx]] % _BLOCK_BITS
        )


class WaveletMatrix:
    """An indexed sequence of ``length`` ids. ``alphabet`` lists the distinct ids in code order."""

    def __init__(self, length: int, alphabet: np.ndarray, planes: list[BitPlane]):
        self.length = length
        self.alphabet = alphabet
        self._planes = planes
        self._zeros = [
            length - int(plane.rank(np.array([length]))[0]) for plane in planes
        ]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a sequence of non-negative ids."""
        frequencies = np.bincount(ids)
        alphabet = np.argsort(-frequencies, kind="stable")[
            : np.count_nonzero(frequencies)
        ]
        id_to_code = np.zeros(len(frequencies), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code[ids], []
        for shift in reversed(range(max(len(alphabet) - 1, 0).bit_length())):
            bits = (codes & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(len(ids), alphabet.astype(np.int32), planes)

    @classmethod
    def from_bytes(
        cls, length: int, alphabet: np.ndarray, bits: bytes, ranks: bytes
    ) -> "WaveletMatrix":
        """Create a zero-copy view over the output of :meth:`to_bytes`."""
        blocks = np.frombuffer(bits, "<u8").reshape(
            -1, _block_count(length), _BLOCK_WORDS
        )
        ones = np.frombuffer(ranks, "<i4").reshape(-1, _block_count(length))
        return cls(length, alphabet, list(map(BitPlane, blocks, ones)))

    def to_bytes(self) -> tuple[bytes, bytes]:
        """Serialize the bits and the per-block ranks of all planes."""
        return (
            b"".join(plane.blocks.tobytes() for plane in self._planes),
            b"".join(plane.ones.tobytes() for plane in self._planes),
        )

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at ``positions``."""
        codes = np.zeros(len(positions), np.int64)
        for plane, num_zeros in zip(self._planes, self._zeros):
            bits = plane.at(positions)
            ranks = plane.rank(positions)
            codes = 2 * codes + bits
            positions = np.where(bits, num_zeros + ranks, positions - ranks)
        return self.alphabet[codes]

    def count(self, token: int) -> int:
        """Return the number of occurrences of ``token``."""
        return len(self._run_of(token))

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of ``token`` in ascending order."""
        token_range = self._run_of(token)
        positions = np.arange(token_range.start, token_range.stop)
        if token_range:
            for plane, num_zeros, bit in reversed(self._path_of(token)):
                positions = plane.select(bit, positions - bit * num_zeros)
        return positions

    def unpack(self) -> np.ndarray:
        """Decode all ids. Inverting each plane's sort in bulk is far faster than :meth:`access`."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, (plane, num_zeros) in enumerate(
            zip(self._planes[::-1], self._zeros[::-1])
        ):
            bits = plane.unpack(self.length)
            unsorted = np.empty_like(codes)
            unsorted[np.flatnonzero(~bits)] = codes[:num_zeros]
            unsorted[np.flatnonzero(bits)] = codes[num_zeros:] | (1 << shift)
            codes = unsorted
        return self.alphabet[codes]

    def _path_of(self, token: int) -> list[tuple[BitPlane, int, int]]:
        """Return each plane with its zero count and the corresponding bit of the token's code."""
        code = int(np.argmax(self.alphabet == token))
        bits = [code >> shift & 1 for shift in reversed(range(len(self._planes)))]
        return list(zip(self._planes, self._zeros, bits))

    def _run_of(self, token: int) -> range:
        """Return the contiguous range that ``token`` occupies after the last plane's sort."""
        if token not in self.alphabet:
            return range(0)
        bounds = np.array([0, self.length])
        for plane, num_zeros, bit in self._path_of(token):
            bounds = (
                num_zeros + plane.rank(bounds) if bit else bounds - plane.rank(bounds)
            )
        return range(*bounds)


def _block_count(length: int) -> int:
    """Return the number of blocks needed for ``length`` bits plus the past-the-end position."""
    return length // _BLOCK_BITS + 1
