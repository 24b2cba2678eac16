"""Test the wavelet matrix against NumPy arrays and the token store against the tokenizers library."""

import collections
import itertools
import zlib

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from airtally.llm import jobs
from airtally.llm.bpe import resolve_tokenizer_path
from airtally.llm.token_store import write_token_store
from airtally.llm.wavelet import WaveletMatrix
from tests.llm.support import (
    generate_edge_case_texts,
    create_documents_df,
    encode_with_reference_tokenizer,
    read_sample_table,
)

EOS_TOKEN_ID = 1


def build_token_store(documents_df, base_dir, **options):
    tokenizer_path = resolve_tokenizer_path(jobs.WORD_TOKENIZER)
    return write_token_store(
        documents_df, str(base_dir / "store"), tokenizer_path, EOS_TOKEN_ID, **options
    )


@pytest.mark.parametrize("length", [1, 63, 512, 513, 5000])
@pytest.mark.parametrize("alphabet", [1, 2, 256, 257, 70_000])
def test_wavelet_matrix_queries_match_numpy(length, alphabet):
    ids = np.random.default_rng(length).integers(alphabet, size=length)
    original = WaveletMatrix.of(ids)
    matrix = WaveletMatrix.from_bytes(length, original.alphabet, *original.to_bytes())
    assert (
        matrix.unpack().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in {*ids[:20].tolist(), alphabet}:
        assert matrix.count(token) == (ids == token).sum()
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )


def test_wavelet_matrix_size_depends_on_distinct_token_count():
    ids = np.random.default_rng(0).choice([5, 900, 20_000, 49_000], size=100_000)
    assert sum(map(len, WaveletMatrix.of(ids).to_bytes())) < 1.1 * len(ids) * 2 / 8


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Return a multi-shard store, its directory and the expected (doc_id, token) stream."""
    texts = generate_edge_case_texts(400)
    base_dir = tmp_path_factory.mktemp("tokens")
    documents_df = create_documents_df(spark, texts).withColumns(
        {"part": F.lit("x"), "start": F.lit(9)}
    )
    encoded = enumerate(encode_with_reference_tokenizer(jobs.WORD_TOKENIZER, texts))
    stream = [
        (doc_id, token) for doc_id, ids in encoded for token in [*ids, EOS_TOKEN_ID]
    ]
    return (
        build_token_store(documents_df, base_dir, shard_tokens=500),
        base_dir / "store",
        stream,
    )


def test_documents_round_trip_in_order(stored):
    store, store_dir, stream = stored
    rows = sorted(store.documents().collect())
    assert len(list(store_dir.glob("*.parquet"))) > 10
    assert [
        (row.doc_id, token) for row in rows for token in np.frombuffer(row.ids, "<u4")
    ] == stream
    offsets = itertools.accumulate((row.n_tokens for row in rows), initial=0)
    assert [row.start for row in rows] == list(offsets)[:-1]


def test_reads_counts_and_locates_tokens_across_shards(stored):
    store, _, stream = stored
    start = len(stream) - 2000
    expected_tokens = [
        (position, *stream[position]) for position in range(start, len(stream))
    ]
    assert sorted(store.tokens(start, len(stream) + 5).collect()) == expected_tokens

    frequencies = collections.Counter(token for _, token in stream)
    query_tokens = [EOS_TOKEN_ID, 49_407, 123_456]
    assert dict(store.counts(query_tokens).collect()) == {
        token: frequencies[token] for token in query_tokens
    }

    expected_occurrences = [
        (position, doc_id)
        for position, (doc_id, token) in enumerate(stream)
        if token == 49_407
    ]
    assert sorted(store.occurrences(49_407).collect()) == expected_occurrences


def test_start_offsets_are_contiguous_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    documents_df = create_documents_df(
        session, ["a b"] * 40, doc_id=list(range(20, -20, -1))
    )
    rows = sorted(build_token_store(documents_df, tmp_path).documents().collect())
    assert len(list((tmp_path / "store").glob("*.parquet"))) == 8
    assert [row.start for row in rows] == list(range(0, 120, 3))


def test_null_doc_id_sorts_first_and_duplicate_ids_are_preserved(spark, tmp_path):
    documents_df = create_documents_df(
        spark, ["a", "b c", "b c", None], doc_id=[7, 3, 3, None]
    )
    rows = build_token_store(documents_df, tmp_path).documents().sort("start").collect()
    assert [row[:3] for row in rows] == [(None, 0, 1), (3, 1, 3), (3, 4, 3), (7, 7, 2)]


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    assert (
        build_token_store(create_documents_df(spark, []), tmp_path)
        .documents()
        .collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        build_token_store(create_documents_df(spark, ["a"]), tmp_path)


def test_job_checksums_match_reference_tokenizer(spark, sample_dir):
    encoded = encode_with_reference_tokenizer(
        jobs.WORD_TOKENIZER, read_sample_table(sample_dir, "documents")["text"]
    )
    offset = 0
    for row, ids in zip(
        sorted(jobs.run_token_store(spark, sample_dir).collect()), encoded
    ):
        assert row[1:] == (
            offset,
            len(ids) + 1,
            zlib.crc32(np.array([*ids, EOS_TOKEN_ID], "<u4")),
        )
        offset += len(ids) + 1
    assert offset == sum(map(len, encoded)) + len(encoded)
