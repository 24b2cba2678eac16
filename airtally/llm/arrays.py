"""Task-local helpers for ragged arrays, stored as flat values plus row start offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row. Empty rows sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of ``lists`` into their flattened values, treating nulls as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists delimited by ``offsets``."""
    return to_list_array(lists.flatten(), get_list_offsets(lists)[offsets])


def get_string_buffers(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    single_list = to_list_array(strings.cast(pa.binary()), np.array([0, len(strings)]))
    return pc.binary_join(single_list, b"")[0].as_py(), offsets


def to_string_array(data: bytes, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 ``data`` and ``offsets`` without copying the data."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def isin_bytes(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def merge_by_mask(mask: np.ndarray, if_true: pa.Array, if_false: pa.Array) -> pa.Array:
    """Merge two arrays that were split by ``mask``, restoring the original row order."""
    indices = np.where(mask, np.cumsum(mask), len(if_true) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([if_true, if_false]).take(indices)


def hash_rows(matrix: np.ndarray) -> np.ndarray:
    """Compute a platform-independent 64-bit hash of each row of an integer matrix."""
    hashes = np.zeros(len(matrix), np.uint64)
    for column in matrix.T:
        hashes += column.astype(np.uint64, copy=False)
        hashes *= _HASH_MULTIPLIERS[0]
        hashes ^= hashes >> np.uint64(29)
    hashes *= _HASH_MULTIPLIERS[1]
    return hashes ^ (hashes >> np.uint64(32))
