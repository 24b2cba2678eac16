"""An encoder backed by the ``tokenizers`` library, with a cache to avoid re-tokenizing words."""

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airtally.llm.arrays import concat_lists
from airtally.llm.bpe import Vocabulary, load_vocabulary
from airtally.llm.pretokens import spelling

# Size limit of the word cache that each worker keeps between slices.
_MEMORY_BYTES = 16 * 1024**2


@functools.lru_cache(maxsize=1)
def load_encoder(tokenizer_json: str) -> "LibraryEncoder":
    """Return the encoder for the given tokenizer file contents, cached per process."""
    return LibraryEncoder(load_vocabulary(tokenizer_json))


class LibraryEncoder:
    """Caches token ids for the first words it sees, which soon include the most frequent ones."""

    def __init__(self, vocabulary: Vocabulary):
        self._pretokenizer = vocabulary.pretokenizer
        self._model = vocabulary.library.model
        added_tokens = vocabulary.library.get_added_tokens_decoder()
        self._words = pa.array(
            [token.content.encode() for token in added_tokens.values()], pa.binary()
        )
        self._ids = pa.array(
            [[token_id] for token_id in added_tokens], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        words = self._pretokenizer.words(texts)
        distinct_indices = (
            pc.index_in(self._words, words.distinct).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.distinct), -1)
        cache_indices[distinct_indices[distinct_indices >= 0]] = np.flatnonzero(
            distinct_indices >= 0
        )

        new_words = words.distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        tokenized = map(
            self._model.tokenize,
            map(spelling, new_words.to_numpy(zero_copy_only=False)),
        )
        new_ids = pa.array(
            ([token.id for token in tokens] for tokens in tokenized), self._ids.type
        )
        ids = pa.concat_arrays([self._ids, new_ids])
        if ids.nbytes + self._words.nbytes + new_words.nbytes <= _MEMORY_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return concat_lists(ids.take(cache_indices).take(words.numbers), words.offsets)
