"""Numeric text features: character class distribution, word lengths and repetition."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airtally.llm.arrays import hash_rows, offsets_to_row_indices, get_string_buffers
from airtally.llm.words import WHITE_SPACE, Words, split_words

# Each lowercase letter and punctuation mark has its own class. Unlisted bytes share the last class.
_BYTE_CLASSES = [
    *map(str.encode, string.ascii_lowercase + string.punctuation + " \n"),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(0x80, 0x100)),
]
_EXPLICIT_BYTE_TO_CLASS = {
    byte: class_id for class_id, members in enumerate(_BYTE_CLASSES) for byte in members
}
_BYTE_TO_CLASS = bytes(
    _EXPLICIT_BYTE_TO_CLASS.get(byte, len(_BYTE_CLASSES)) for byte in range(256)
)
_LONG_WORD_LENGTH = 16


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text. Ratios are square-rooted to stabilize their variance."""
    data, offsets = get_string_buffers(texts)
    byte_classes = np.frombuffer(data.translate(_BYTE_TO_CLASS), np.uint8)
    words = split_words(texts, WHITE_SPACE)
    length_bins = (
        pc.utf8_length(words.distinct).to_numpy().clip(max=_LONG_WORD_LENGTH) - 1
    )
    ratios = [
        _normalized_histograms(byte_classes, offsets, len(_BYTE_CLASSES) + 1),
        _normalized_histograms(
            length_bins[words.numbers], words.offsets, _LONG_WORD_LENGTH
        ),
        _repetition_ratios(words, 1),
        _repetition_ratios(words, 3),
        _repetition_ratios(split_words(texts, b"\n"), 1),
    ]
    return np.sqrt(np.column_stack(ratios), dtype=np.float32)


def _normalized_histograms(
    values: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    counts = [
        np.bincount(row, minlength=num_bins) for row in np.split(values, offsets[1:-1])
    ]
    return np.array(counts) / np.diff(offsets).clip(min=1)[:, None]


def _repetition_ratios(words: Words, ngram_size: int) -> np.ndarray:
    """Return each text's ratios of n-grams that repeat any earlier n-gram and the previous one."""
    num_texts = len(words.offsets) - 1
    row_indices = offsets_to_row_indices(words.offsets)
    ngrams = np.column_stack(
        [np.roll(words.numbers, -shift) for shift in range(ngram_size)]
    )
    in_bounds = (
        np.arange(len(row_indices)) + ngram_size <= words.offsets[row_indices + 1]
    )
    keys = (row_indices << 40 | (hash_rows(ngrams) >> np.uint64(24)).astype(np.int64))[
        in_bounds
    ]
    repeat_counts = [
        np.bincount(
            sequence[1:][sequence[1:] == sequence[:-1]] >> 40, minlength=num_texts
        )
        for sequence in (np.sort(keys), keys)
    ]
    return np.column_stack(repeat_counts) / np.diff(words.offsets).clip(min=1)[:, None]
