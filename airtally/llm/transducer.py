"""A word-to-token-ids lexicon, stored as a minimal acyclic finite-state transducer in a flat file.

Each arc consumes one byte or the end-of-word symbol and emits token ids. An id is emitted on the
earliest arc where all words passing through that arc share it. States with identical arcs are then
merged, so words share suffixes as well as prefixes.

The file is a sequence of little-endian 32-bit integers: the start state, the arc count, the arc
keys (state and symbol, ascending), the arc targets, the output offsets, and the output token ids.
"""

import itertools
import os
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from airtally.llm.arrays import (
    to_list_array,
    concat_lists,
    lengths_to_offsets,
    concat_ranges,
    get_string_buffers,
)

_END_OF_WORD = 256
_ALPHABET_SIZE = 257
_FINAL_STATE = 0


def compile_lexicon(word_to_ids: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize the minimal transducer that maps each word to its token ids."""
    states: dict[tuple, int] = {(): _FINAL_STATE}

    def build_state(entries: list, depth: int, num_emitted: int) -> int:
        """Return the state for ``entries`` that share ``depth`` symbols and ``num_emitted`` ids."""
        arcs = []
        for symbol, group in itertools.groupby(entries, lambda entry: entry[0][depth]):
            arc_entries = list(group)
            common_prefix = os.path.commonprefix([ids for _, ids in arc_entries])
            is_final = symbol == _END_OF_WORD
            target = (
                _FINAL_STATE
                if is_final
                else build_state(arc_entries, depth + 1, len(common_prefix))
            )
            arcs.append((symbol, target, common_prefix[num_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    entries = sorted(
        ((*word, _END_OF_WORD), tuple(ids)) for word, ids in word_to_ids.items()
    )
    start_state = build_state(entries, 0, 0)
    keys = [
        state * _ALPHABET_SIZE + symbol
        for arcs, state in states.items()
        for symbol, _, _ in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [ids for arcs in states for _, _, ids in arcs]
    offsets = itertools.accumulate(map(len, outputs), initial=0)
    data = [
        start_state,
        len(keys),
        *keys,
        *targets,
        *offsets,
        *itertools.chain(*outputs),
    ]
    return np.array(data, "<i4").tobytes()


class Lexicon:
    """A compiled lexicon, memory-mapped so that all workers on a host share one copy."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, "<i4", mode="r"))
        self._start, self.arc_count = map(int, data[:2])
        section_offsets = np.cumsum(
            [self.arc_count, self.arc_count, self.arc_count + 1]
        )
        self._keys, self._targets, offsets, ids = np.split(data[2:], section_offsets)
        self._outputs = to_list_array(ids, offsets)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the ``words`` found and their token ids, in one vectorized traversal."""
        data, offsets = get_string_buffers(words)
        byte_values = np.frombuffer(data, np.uint8).astype(np.int32)
        symbols = np.insert(byte_values, offsets[1:], _END_OF_WORD)
        lengths = np.diff(offsets) + 1
        starts = lengths_to_offsets(lengths)[:-1]

        matched_arcs = np.full(len(symbols), -1, np.int32)
        positions = starts
        states = np.full(len(words), self._start, np.int32)
        while len(positions) and self.arc_count:
            lookup_keys = states * _ALPHABET_SIZE + symbols[positions]
            arcs = np.searchsorted(self._keys, lookup_keys).clip(max=self.arc_count - 1)
            has_arc = self._keys[arcs] == lookup_keys
            matched_arcs[positions[has_arc]] = arcs[has_arc]
            is_active = has_arc & (symbols[positions] != _END_OF_WORD)
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]

        found = matched_arcs[starts + lengths - 1] >= 0
        arc_outputs = self._outputs.take(
            matched_arcs[concat_ranges(starts[found], lengths[found])]
        )
        return found, concat_lists(arc_outputs, lengths_to_offsets(lengths[found]))
