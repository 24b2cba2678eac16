"""Byte-level BPE vocabulary and exact BPE merging of words."""

import functools
import heapq
import json
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from airtally.llm.arrays import to_list_array, lengths_to_offsets, get_string_buffers
from airtally.llm.pretokens import Pretokenizer, token_to_bytes

_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
# Vectorized merging is quadratic in word length, so words longer than this use a heap.
_SHORT_WORD_BYTES = 48
_REMOVED = -1


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file. Its size depends on the vocabulary, not on the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def read_vocabulary(path: str) -> "Vocabulary":
    """Read the vocabulary from a local tokenizer file."""
    return load_vocabulary(Path(path).read_text(encoding="utf-8"))


@functools.lru_cache(maxsize=1)
def load_vocabulary(tokenizer_json: str) -> "Vocabulary":
    """Parse the vocabulary from tokenizer JSON, caching the result per process."""
    return Vocabulary(tokenizer_json)


class Vocabulary:
    """Tokens and merge rules loaded from a ``tokenizers`` JSON file.

    To decode, look up the bytes of each token id in ``shown`` and join them with ``separator``.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        decoder = config["decoder"]
        if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_OPTIONS)):
            raise ValueError("only plain byte-level BPE models are supported")
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"the decoder {decoder['type']} is not supported")
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        self.pretokenizer = Pretokenizer(self.library, config)

        vocab = model["vocab"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.id_of_bytes = {
            token_to_bytes(token): token_id for token, token_id in vocab.items()
        }
        self._specials = pa.array(
            [token.encode() for token in added_tokens], pa.binary()
        )
        self._special_ids = np.array(list(added_tokens.values()), np.int32)

        suffix = (model["end_of_word_suffix"] or "").encode()
        single_bytes = [bytes([byte]) for byte in range(256)]
        self._inner_ids = np.array(
            [self.id_of_bytes[byte] for byte in single_bytes], np.int32
        )
        self._final_ids = np.array(
            [self.id_of_bytes[byte + suffix] for byte in single_bytes]
        )

        pairs = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self._rules = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], "int64"
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in pairs], np.int32
        )

        # Without a decoder, ``tokenizers`` outputs the raw token strings separated by spaces.
        id_to_bytes = {
            token_id: token.encode()
            for token, token_id in (vocab | added_tokens).items()
        }
        if decoder:
            id_to_bytes |= {
                token_id: token for token, token_id in self.id_of_bytes.items()
            }
        self.shown = [
            id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)
        ]
        self.separator = "" if decoder else " "

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, merging the lowest-rank pair first (leftmost on ties)."""
        data, offsets = get_string_buffers(words)
        byte_values = np.frombuffer(data, np.uint8)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        last_indices = offsets[1:] - 1
        symbols = self._inner_ids[byte_values]
        symbols[last_indices] = self._final_ids[byte_values[last_indices]]

        ids = np.full(len(symbols), _REMOVED, np.int32)
        special_idx = pc.index_in(words, self._specials).fill_null(-1).to_numpy()
        ids[starts[special_idx >= 0]] = self._special_ids[special_idx[special_idx >= 0]]
        lengths[special_idx >= 0] = 0
        self._merge_short_words(symbols, starts, lengths, ids)
        for word_idx in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            word_slice = slice(offsets[word_idx], offsets[word_idx + 1])
            ids[word_slice] = self._merge_long_word(symbols[word_slice].tolist())
        keep_mask = ids != _REMOVED
        return to_list_array(ids[keep_mask], lengths_to_offsets(keep_mask)[offsets])

    def _merge_short_words(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        ids: np.ndarray,
    ) -> None:
        """Merge equal-width words as matrix rows, one column fewer per pass, writing to ``ids``."""
        max_width = min(lengths.max(initial=1), _SHORT_WORD_BYTES)
        row_starts = np.empty(0, np.int64)
        rows, ranks = np.empty((0, max_width), np.int32), np.empty(
            (0, max_width), np.uint32
        )
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_starts = starts[lengths == width]
            new_rows = symbols[new_starts[:, None] + columns]
            next_symbols = np.column_stack(
                [new_rows[:, 1:], np.full(len(new_rows), _REMOVED)]
            )
            row_starts, rows = np.concatenate([row_starts, new_starts]), np.concatenate(
                [rows, new_rows]
            )
            ranks = np.concatenate([ranks, self._ranks(new_rows, next_symbols)])

            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_rank < len(self._merged)
            ids[row_starts[~can_merge, None] + columns] = rows[~can_merge]
            keep_mask = can_merge[:, None] & (columns != merge_pos[:, None] + 1)
            row_starts, merge_pos, min_rank = (
                row_starts[can_merge],
                merge_pos[can_merge],
                min_rank[can_merge],
            )
            rows, ranks = (
                matrix[keep_mask].reshape(len(merge_pos), width - 1)
                for matrix in (rows, ranks)
            )

            row_idx = np.arange(len(merge_pos))
            rows[row_idx, merge_pos] = self._merged[min_rank]
            for pos in (np.maximum(merge_pos - 1, 0), merge_pos):
                right = np.where(
                    pos < width - 2,
                    rows[row_idx, (pos + 1).clip(max=width - 2)],
                    _REMOVED,
                )
                ranks[row_idx, pos] = self._ranks(rows[row_idx, pos], right)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or the maximum uint32 if it has no merge rule."""
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._rules.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    @functools.cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._rules)}

    def _merge_long_word(self, symbols: list[int]) -> list[int]:
        """Merge one word using a heap and a linked list, marking absorbed symbols ``_REMOVED``."""
        symbols = [_REMOVED, *symbols, _REMOVED]
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))

        def get_rank(left_pos: int) -> int | None:
            return self._rank_of_pair.get(
                symbols[left_pos] << 32 | symbols[next_pos[left_pos]]
            )

        heap = [
            (rank, pos)
            for pos in range(len(symbols) - 1)
            if (rank := get_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) != rank:
                continue
            symbols[pos], symbols[next_pos[pos]] = int(self._merged[rank]), _REMOVED
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left_pos in (prev_pos[pos], pos):
                if (rank := get_rank(left_pos)) is not None:
                    heapq.heappush(heap, (rank, left_pos))
        return symbols[1:-1]
