"""Count tokens without materializing token sequences, using a fast path for single-token words."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.arrays import get_list_offsets, row_sums
from airtally.llm.bpe import Vocabulary, load_vocabulary, broadcast_tokenizer
from airtally.llm.columns import apply_arrow_kernel, sanitize_text


def find_single_token_words(vocabulary: Vocabulary) -> pa.BinaryArray:
    """Return the vocabulary entries that encode to exactly one token.

    Vocabulary membership is not sufficient: higher-priority BPE merges can combine a token's bytes
    in a way that makes the token unreachable. Each entry is therefore encoded once up front.
    """
    entries = pa.array(list(vocabulary.id_of_bytes), pa.binary())
    return entries.filter(pc.equal(pc.list_value_length(vocabulary.merge(entries)), 1))


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` columns for the untruncated ``text``.

    Counts match the ``tokenizers`` library with no tokens added; a special token in the text counts
    as one. Null or empty text has zero bytes and tokens, and exactly ``limit`` tokens is not over
    the limit. Rows are processed independently without a shuffle, so duplicates are preserved and
    empty input gives empty output. Other columns pass through, unless they share a name with one of
    the three output columns.
    """
    spark = documents.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    single_token_words = spark.sparkContext.broadcast(
        find_single_token_words(load_vocabulary(tokenizer.value))
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        vocabulary = load_vocabulary(tokenizer.value)
        words = vocabulary.pretokenizer.words(texts)
        is_single_token = pc.is_in(words.distinct, single_token_words.value).to_numpy(
            zero_copy_only=False
        )
        token_offsets = get_list_offsets(
            vocabulary.merge(words.distinct.filter(~is_single_token))
        )
        tokens_per_word = is_single_token.astype("int64")
        tokens_per_word[~is_single_token] = token_offsets[1:] - token_offsets[:-1]
        return pa.array(row_sums(tokens_per_word[words.numbers], words.offsets))

    counts_df = documents.withColumns(
        {
            "n_bytes": F.octet_length(sanitize_text()).cast("long"),
            "n_tokens": apply_arrow_kernel(
                spark, count_batch_tokens, sanitize_text(), "long"
            ),
        }
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)
