"""Dictionary-encode the words in a batch of texts so each distinct word is processed only once."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from airtally.llm.arrays import (
    to_string_array,
    isin_bytes,
    lengths_to_offsets,
    get_string_buffers,
)

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_LETTERS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters
)
ASCII_NON_ALPHANUMERIC = ASCII_NON_LETTERS.translate(None, string.digits.encode())


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` is ``distinct[numbers[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def numbered(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode the flattened ``words``, where ``offsets`` mark the text boundaries."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def frequencies(self) -> np.ndarray:
        """Return the number of occurrences of each distinct word."""
        return np.bincount(self.numbers, minlength=len(self.distinct))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word in text order. Hashes are stable across batches."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self.numbers
        ]


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts into non-empty words on the ASCII ``separators``, lowercasing A-Z."""
    data, offsets = get_string_buffers(texts)
    in_word = np.append(~isin_bytes(data, separators), False)
    continues_word = np.append(False, in_word[1:] & in_word[:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1
    words = to_string_array(
        data.translate(None, separators).lower(), lengths_to_offsets(ends - starts)
    )
    return Words.numbered(words, np.searchsorted(starts, offsets))
