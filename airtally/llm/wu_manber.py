"""Wu-Manber multi-pattern matching over sequences of word ids.

See Wu and Manber, "A fast algorithm for multi-pattern searching" (1994).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from airtally.llm.arrays import hash_rows

_BLOCK_WORDS = 3
# Positions per search chunk. Each chunk has a cursor, and all advance in one vectorized step.
_CHUNK_LENGTH = 512


class WuManberMatcher:
    """Matcher for the patterns ``symbols[start:start + width]``, one per entry in ``starts``."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, width: int):
        self.width = width
        self._symbols, self._starts = symbols, starts
        self._block = min(width, _BLOCK_WORDS)
        max_shift = width - self._block + 1
        max_distinct_blocks = min(len(symbols), len(starts) * max_shift)
        self._shifts = np.full(
            8 * max_distinct_blocks, max_shift, np.min_scalar_type(width)
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(symbols, starts - shift)] = shift
        keys = self._keys_at(symbols, starts)
        self._order = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._order]

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and pattern index of every match, including overlapping matches."""
        empty = np.empty(0, np.int64)
        if len(text) < self.width:
            return empty, empty
        positions = self.candidates(text)
        keys = self._keys_at(text, positions)
        cursors, ends = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        windows, patterns = (
            sliding_window_view(seq, self.width) for seq in (text, self._symbols)
        )
        match_positions = [empty]
        match_pattern_ids = [empty]
        while (is_active := cursors < ends).any():
            positions = positions[is_active]
            cursors = cursors[is_active]
            ends = ends[is_active]
            pattern_ids = self._order[cursors]
            is_match = (windows[positions] == patterns[self._starts[pattern_ids]]).all(
                axis=1
            )
            match_positions.append(positions[is_match])
            match_pattern_ids.append(pattern_ids[is_match])
            cursors += 1
        return np.concatenate(match_positions), np.concatenate(match_pattern_ids)

    def candidates(self, text: np.ndarray) -> np.ndarray:
        """Return the positions that the shift table cannot rule out.

        The table maps the last block of words in a window to the distance the window can advance
        before that block could be part of any pattern.
        """
        num_windows = len(text) - self.width + 1
        cursors = np.arange(0, num_windows, _CHUNK_LENGTH)
        chunk_ends = np.minimum(cursors + _CHUNK_LENGTH, num_windows)
        candidate_positions = []
        while len(cursors):
            shifts = self._shifts[self._slots(text, cursors)]
            candidate_positions.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, chunk_ends = (
                cursors[cursors < chunk_ends],
                chunk_ends[cursors < chunk_ends],
            )
        return np.concatenate(candidate_positions)

    def _slots(self, text: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the shift table slot for the last block of each window."""
        blocks = sliding_window_view(text, self._block)[
            positions + self.width - self._block
        ]
        return hash_rows(blocks) % np.uint64(len(self._shifts))

    def _keys_at(self, text: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each window's key: last-block slot (high 32 bits) and prefix hash (low 32)."""
        prefixes = sliding_window_view(text, self.width - self._block)[positions]
        return self._slots(text, positions) << np.uint64(32) | hash_rows(
            prefixes
        ) >> np.uint64(32)
