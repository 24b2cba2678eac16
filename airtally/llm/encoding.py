"""BPE encoding and decoding, with a lexicon of the corpus's frequent words to speed up encoding.

A few thousand frequent words make up most of a corpus. Their token ids are precomputed and compiled
into a transducer, so only words missing from it need byte-level merging. The lexicon only affects
speed: ids always match those of the ``tokenizers`` library with ``add_special_tokens=False``.
"""

import base64
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.expressions import array_literal
from airtally.llm.arrays import merge_by_mask, concat_lists
from airtally.llm.bpe import load_vocabulary, read_vocabulary, broadcast_tokenizer
from airtally.llm.columns import (
    apply_arrow_kernel,
    distribute_package,
    iter_batch_slices,
    sanitize_text,
)
from airtally.llm.transducer import Lexicon, compile_lexicon
from airtally.sources.filesystem import create_file
from airtally.workspace import materialize_table, new_scratch_path

DEFAULT_LEXICON_SIZE = 50_000
# Longer words are excluded so that the lexicon's size in bytes is bounded by its word count.
_MAX_LEXICON_WORD_BYTES = 64
# Frequencies are binned on a log scale with this base, giving at most a few thousand bins.
_FREQUENCY_BIN_RATIO = 1.01


def count_word_frequencies(documents_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each distinct pre-token in the corpus as bytes (``word``) with its ``frequency``."""
    distribute_package(documents_df.sparkSession)
    tokenizer = broadcast_tokenizer(documents_df.sparkSession, tokenizer_path)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches):
            words = load_vocabulary(tokenizer.value).pretokenizer.words(batch["text"])
            yield pa.record_batch(
                {"word": words.distinct, "frequency": words.frequencies()}
            )

    partial_counts_df = documents_df.select(sanitize_text().alias("text")).mapInArrow(
        count_words, "word binary, frequency long"
    )
    return partial_counts_df.groupBy("word").agg(F.sum("frequency").alias("frequency"))


def build_lexicon(
    documents_df: DataFrame,
    tokenizer_path: str,
    path: str,
    size: int = DEFAULT_LEXICON_SIZE,
) -> str:
    """Compile up to ``size`` of the most frequent words into a new file and return its URI.

    The cutoff comes from a frequency histogram. Taking the top ``size`` words of every partition
    instead would collect more words as the corpus grows.
    """
    binned_df = materialize_table(
        count_word_frequencies(documents_df, tokenizer_path)
        .filter(
            (F.col("frequency") > 1) & (F.length("word") <= _MAX_LEXICON_WORD_BYTES)
        )
        .select(
            "word", F.floor(F.log(_FREQUENCY_BIN_RATIO, "frequency")).alias("level")
        )
    )
    histogram = sorted(binned_df.groupBy("level").count().collect(), reverse=True)
    running_totals = itertools.accumulate(count for _, count in histogram)
    cutoff = next(
        (level for (level, _), total in zip(histogram, running_totals) if total > size),
        0,
    )
    words = [
        bytes(row.word) for row in binned_df.filter(F.col("level") > cutoff).collect()
    ]
    ids = read_vocabulary(tokenizer_path).merge(pa.array(words, pa.binary()))
    content = compile_lexicon(dict(zip(words, ids.to_pylist())))
    return create_file(documents_df.sparkSession, path, content)


def encode(
    documents_df: DataFrame, tokenizer_path: str, lexicon_uri: str | None = None
) -> DataFrame:
    """Add ``ids``, the token ids of each ``text``, without truncation or padding.

    ``lexicon_uri`` is the result of :func:`build_lexicon` for this tokenizer; by default a lexicon
    is built from ``documents_df``. A null or empty text has no ids, and a special token's string
    encodes to that token. Rows are encoded independently, so duplicates are kept and empty input
    gives empty output. Other columns pass through; an existing ``ids`` column is replaced.
    """
    spark = documents_df.sparkSession
    lexicon_uri = lexicon_uri or build_lexicon(
        documents_df, tokenizer_path, new_scratch_path(spark, "lexicon")
    )
    spark.sparkContext.addFile(lexicon_uri)
    lexicon_name = lexicon_uri.rpartition("/")[2]
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def encode_texts(texts: pa.Array) -> pa.Array:
        vocabulary = load_vocabulary(tokenizer.value)
        words = vocabulary.pretokenizer.words(texts)
        in_lexicon, lexicon_ids = Lexicon(SparkFiles.get(lexicon_name)).look_up(
            words.distinct
        )
        ids = merge_by_mask(
            in_lexicon,
            lexicon_ids,
            vocabulary.merge(words.distinct.filter(~in_lexicon)),
        )
        return concat_lists(ids.take(words.numbers), words.offsets)

    ids = apply_arrow_kernel(spark, encode_texts, sanitize_text(), "array<int>")
    return documents_df.withColumn("ids", ids)


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, matching ``tokenizers`` with special tokens kept.

    A null array decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    becomes U+FFFD. Other columns pass through; an existing ``decoded`` column is replaced.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    base64_tokens = [
        token and base64.b64encode(token).decode() for token in vocabulary.shown
    ]
    token_lookup = array_literal(base64_tokens, "binary").cast("array<string>")
    tokens = F.transform("ids", lambda token_id: F.get(token_lookup, token_id))
    return df.withColumn(
        "decoded", F.make_valid_utf8(F.concat_ws(vocabulary.separator, tokens))
    )
