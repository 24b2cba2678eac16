"""Pre-tokenization: splitting texts into the words within which a BPE tokenizer merges bytes.

Texts are first split into chunks at boundaries that no pre-token can span. Nearly all chunks are a
single word of Latin letters and take a fast path. The rest go through the tokenizer's own normalizer
and pre-tokenizer, so edge cases follow the Unicode version that the tokenizer uses.
"""

import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from airtally.llm.arrays import (
    to_list_array,
    to_string_array,
    merge_by_mask,
    isin_bytes,
    get_list_offsets,
    get_string_buffers,
)
from airtally.llm.words import Words

# The two configurations for which the chunk boundaries below are valid, in tokenizer file format.
_SPACE_PREFIXED_CONFIG = {
    "normalizer": None,
    "pre_tokenizer": {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    },
}
_LOWERCASE_CONFIG = {
    "normalizer": {
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ]
    },
    "pre_tokenizer": {
        "pretokenizers": [
            {
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]
    },
}
_VERBATIM_TOKEN_OPTIONS = {
    "single_word": False,
    "lstrip": False,
    "rstrip": False,
    "normalized": False,
}

_LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# UTF-8 lead bytes of characters that cannot be whitespace.
_VISIBLE_FIRST_BYTES = bytes(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
# UTF-8 continuation bytes, after 0xC3, of the letters from À to ÿ.
_ACCENTED_SECOND_BYTES = bytes(range(0x80, 0xC0)).translate(None, "×÷".encode())

# Byte-level vocabularies map printable bytes to themselves and the rest to code points from U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
]
_CHAR_TO_BYTE = {0x100 + index: byte for index, byte in enumerate(_UNPRINTABLE_BYTES)}
_BYTE_TO_CHAR = "".join(
    chr(0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)


def spelling(word: bytes) -> str:
    """Encode ``word`` as a byte-level vocabulary string."""
    return word.decode("latin-1").translate(_BYTE_TO_CHAR)


def token_to_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary string to raw bytes."""
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


class Pretokenizer:
    """Splits texts like the tokenizer configured by ``description``. A special token is one word."""

    def __init__(self, tokenizer: Tokenizer, description: dict):
        added_tokens = description["added_tokens"]
        self._folds_case = _matches_config(description, _LOWERCASE_CONFIG)
        if not self._folds_case and not _matches_config(
            description, _SPACE_PREFIXED_CONFIG
        ):
            raise ValueError("this tokenizer's way of splitting texts is not supported")
        self._normalizer = tokenizer.normalizer
        self._pattern = tokenizer.pre_tokenizer
        for token in added_tokens:
            is_word = len(self._ordinary_words(token["content"])) < 2
            if (
                is_word
                or re.search(r"\s", token["content"])
                or not _matches_config(token, _VERBATIM_TOKEN_OPTIONS)
            ):
                raise ValueError(
                    f"the added token {token['content']!r} is not supported"
                )
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._punctuation = string.punctuation.encode().translate(
            None, "".join(special_tokens).encode()
        )
        # The regex treats a special token as end of text, so it does not split preceding whitespace.
        special_first_bytes = bytes(token.encode()[0] for token in special_tokens)
        self._visible = _VISIBLE_FIRST_BYTES.translate(None, special_first_bytes)

    def chunks(self, texts: pa.Array) -> Words:
        """Split ``texts`` into chunks that can be encoded independently with the same token IDs.

        A chunk starts at the last whitespace character before a visible one, also right after that
        whitespace unless it is a plain space, and at punctuation that follows a letter.
        """
        data, text_offsets = get_string_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        before_visible = isin_bytes(data, self._visible)[1:] & ~is_boundary[1:-1]
        is_boundary[:-2] |= before_visible & isin_bytes(data, b" \t\r\n")[:-1]
        is_boundary[1:-1] |= before_visible & isin_bytes(data, b"\t\r\n")[:-1]
        is_punctuation = isin_bytes(data, self._punctuation)
        is_accented = (
            isin_bytes(data, b"\xc3")[:-2]
            & isin_bytes(data, _ACCENTED_SECOND_BYTES)[1:-1]
        )
        is_boundary[1:-1] |= (
            is_punctuation[1:] & isin_bytes(data, string.ascii_letters.encode())[:-1]
        )
        is_boundary[2:-1] |= is_punctuation[2:] & is_accented
        chunk_offsets = np.flatnonzero(is_boundary)
        return Words.numbered(
            to_string_array(data, chunk_offsets),
            np.searchsorted(chunk_offsets, text_offsets),
        )

    def words(self, texts: pa.Array) -> Words:
        """Return the normalized pre-tokens of ``texts`` as bytes."""
        chunks = self.chunks(texts)
        words_by_chunk = self._split_chunks(chunks.distinct)
        words = Words.numbered(
            words_by_chunk.flatten(), get_list_offsets(words_by_chunk)
        )
        word_indices = to_list_array(words.numbers, words.offsets).take(chunks.numbers)
        offsets = get_list_offsets(word_indices)[chunks.offsets]
        return Words(words.distinct, word_indices.flatten().to_numpy(), offsets)

    def _split_chunks(self, chunks: pa.Array) -> pa.ListArray:
        is_latin = pc.match_substring_regex(chunks, _LATIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        latin_words = chunks.filter(is_latin)
        if self._folds_case:
            latin_words = pc.utf8_lower(pc.ascii_ltrim_whitespace(latin_words))
        fallback_words = [
            self._split(chunk) for chunk in chunks.filter(~is_latin).to_pylist()
        ]
        return merge_by_mask(
            is_latin,
            to_list_array(
                latin_words.cast(pa.binary()), np.arange(len(latin_words) + 1)
            ),
            pa.array(fallback_words, pa.list_(pa.binary())),
        )

    def _split(self, chunk: str) -> list[bytes]:
        words = []
        for index, part in enumerate(self._special.split(chunk)):
            words += [part.encode()] if index % 2 else self._ordinary_words(part)
        return words

    def _ordinary_words(self, text: str) -> list[bytes]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [
            token_to_bytes(word) for word, _ in self._pattern.pre_tokenize_str(text)
        ]


def _matches_config(found, wanted) -> bool:
    """Return whether the JSON value ``found`` equals ``wanted``, ignoring extra keys in ``found``."""
    if isinstance(wanted, dict) and isinstance(found, dict):
        return all(
            _matches_config(found.get(key), value) for key, value in wanted.items()
        )
    if isinstance(wanted, list) and isinstance(found, list):
        return len(found) == len(wanted) and all(map(_matches_config, found, wanted))
    return found == wanted
