"""Test BPE encoding, decoding and token counting against the tokenizers library."""

import hashlib
import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airtally.llm import jobs
from airtally.llm.arrays import concat_lists
from airtally.llm.bpe import Vocabulary, resolve_tokenizer_path
from airtally.llm.columns import SLICE_BYTES, iter_text_slices
from airtally.llm.encoding import build_lexicon, decode, encode, count_word_frequencies
from airtally.llm.token_counts import count_tokens, find_single_token_words
from airtally.llm.transducer import Lexicon, compile_lexicon
from tests.llm.support import (
    EDGE_CASE_FRAGMENTS,
    TOKENIZERS,
    generate_edge_case_texts,
    collect_column,
    create_documents_df,
    encode_with_reference_tokenizer,
    generate_prose,
    read_sample_table,
)


def load_tokenizer_config(name: str) -> dict:
    with open(resolve_tokenizer_path(name), encoding="utf-8") as file:
        return json.load(file)


def lexicon_of(tmp_path, ids_by_word) -> Lexicon:
    (tmp_path / "lexicon").write_bytes(compile_lexicon(ids_by_word))
    return Lexicon(str(tmp_path / "lexicon"))


@pytest.mark.parametrize("name", TOKENIZERS)
def test_pretokenize_and_merge_match_reference_on_arbitrary_text(name):
    vocabulary = Vocabulary(json.dumps(load_tokenizer_config(name)))
    fragment_strategy = st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(fragment_strategy, max_size=12).map("".join),
            min_size=1,
            max_size=20,
        )
    )
    def assert_matches_reference(texts):
        words = vocabulary.pretokenizer.words(pa.array(texts))
        ids = concat_lists(
            vocabulary.merge(words.distinct).take(words.numbers), words.offsets
        )
        expected = vocabulary.library.encode_batch(texts, add_special_tokens=False)
        assert ids.to_pylist() == [encoding.ids for encoding in expected]

    assert_matches_reference()


def test_rejects_unsupported_tokenizer_config():
    config = load_tokenizer_config(jobs.BYTE_TOKENIZER) | {
        "normalizer": {"type": "NFKC"}
    }
    with pytest.raises(ValueError, match="not supported"):
        Vocabulary(json.dumps(config))


def test_slices_are_size_bounded_and_never_split_a_text():
    texts = ["a" * (SLICE_BYTES // 3)] * 7 + ["b" * (2 * SLICE_BYTES), "", "c"]
    slices = [
        text_slice.to_pylist() for text_slice in iter_text_slices(pa.array(texts))
    ]
    assert sum(slices, []) == texts
    assert all(sum(map(len, text_slice[:-1])) <= SLICE_BYTES for text_slice in slices)


def test_lexicon_lookup_requires_exact_match(tmp_path):
    lexicon = lexicon_of(
        tmp_path, {b"cat": [1], b"cats": [1, 9], b"car": [2, 3], b"\xff": [7]}
    )
    is_known, ids = lexicon.look_up(
        pa.array([b"cats", b"ca", b"\xff", b"catsup", b"car", b"cat"])
    )
    assert is_known.tolist() == [True, False, True, False, True, True]
    assert ids.to_pylist() == [[1, 9], [7], [2, 3], [1]]


def test_lexicon_stores_shared_suffixes_once(tmp_path):
    stems = {b"walk": 1, b"jump": 2, b"play": 3}
    suffixes = {b"ing": 10, b"ed": 11}
    ids_by_word = {
        stem + suffix: [stems[stem], suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    stem_arcs = 12
    suffix_arcs = 5
    end_of_word_arcs = 1
    expected_arcs = stem_arcs + suffix_arcs + end_of_word_arcs
    assert lexicon_of(tmp_path, ids_by_word).arc_count == expected_arcs


def test_word_frequencies_cover_all_documents(spark):
    documents_df = create_documents_df(spark, ["The cat. THE", None, "the cat"])
    word_counts = count_word_frequencies(
        documents_df, resolve_tokenizer_path(jobs.WORD_TOKENIZER)
    ).collect()
    assert {bytes(word): count for word, count in word_counts} == {
        b"the": 3,
        b"cat": 2,
        b".": 1,
    }


@pytest.mark.parametrize("name", TOKENIZERS)
def test_round_trip_matches_reference_and_overwrites_conflicting_columns(spark, name):
    texts = generate_edge_case_texts(2000)
    path = resolve_tokenizer_path(name)
    documents_df = create_documents_df(spark, texts).withColumns(
        {"ids": F.lit("x"), "decoded": F.lit(1)}
    )
    result = decode(encode(documents_df, path), path).toArrow().sort_by("doc_id")
    expected_ids = encode_with_reference_tokenizer(name, texts)
    assert result.column_names == ["doc_id", "text", "ids", "decoded"]
    assert result["ids"].to_pylist() == expected_ids
    assert result["decoded"].to_pylist() == Tokenizer.from_file(path).decode_batch(
        expected_ids, False
    )


def test_ids_do_not_depend_on_the_lexicon(spark, tmp_path):
    path = resolve_tokenizer_path(jobs.WORD_TOKENIZER)
    other_corpus_df = create_documents_df(
        spark, [generate_prose(random.Random(1), 500)]
    )
    lexicon = build_lexicon(other_corpus_df, path, str(tmp_path / "few-words"), size=5)
    texts = generate_edge_case_texts(50)
    ids = collect_column(
        encode(create_documents_df(spark, texts), path, lexicon), "ids"
    )
    assert ids == encode_with_reference_tokenizer(jobs.WORD_TOKENIZER, texts)


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    path = resolve_tokenizer_path(jobs.BYTE_TOKENIZER)
    truncated_emoji_ids = encode_with_reference_tokenizer(jobs.BYTE_TOKENIZER, ["😀"])[
        0
    ][:1]
    id_lists = [None, [], [64, None, 999_999, -1, 65], truncated_emoji_ids]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<int>"
    )
    assert collect_column(decode(encoded_df, path), "decoded") == ["", "", "ab", "�"]


def test_round_trip_job_digests_match_reference(spark, sample_dir):
    expected_ids = encode_with_reference_tokenizer(
        jobs.WORD_TOKENIZER, read_sample_table(sample_dir, "documents")["text"]
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_TOKENIZER))
    rows = sorted(jobs.run_bpe_round_trip(spark, sample_dir).collect())
    for row, ids in zip(rows, expected_ids, strict=True):
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        assert row[1:] == (
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )


def test_single_token_words_exclude_tokens_unreachable_by_merges():
    config = load_tokenizer_config(jobs.BYTE_TOKENIZER)
    config["model"]["merges"].remove(["Ġg", "azed"])
    single_token_words = find_single_token_words(
        Vocabulary(json.dumps(config))
    ).to_pylist()
    assert b" informants" in single_token_words and b" gazed" not in single_token_words


@pytest.mark.parametrize("name", TOKENIZERS)
def test_token_counts_match_reference_and_overwrite_conflicting_columns(spark, name):
    texts = generate_edge_case_texts(2000, seed=1)
    documents_df = create_documents_df(spark, texts).withColumn(
        "N_TOKENS", F.lit("many")
    )
    counts_df = count_tokens(documents_df, resolve_tokenizer_path(name), limit=10).sort(
        "doc_id"
    )
    lengths = [len(ids) for ids in encode_with_reference_tokenizer(name, texts)]
    expected = [
        (len((text or "").encode()), n, n > 10) for text, n in zip(texts, lengths)
    ]
    assert 10 in lengths
    assert counts_df.select("n_bytes", "n_tokens", "over_limit").collect() == expected


def test_token_count_job_uses_byte_tokenizer(spark, sample_dir):
    expected_ids = encode_with_reference_tokenizer(
        jobs.BYTE_TOKENIZER, read_sample_table(sample_dir, "documents")["text"]
    )
    counts_df = jobs.run_token_counts(spark, sample_dir).sort("doc_id")
    assert [row[2:] for row in counts_df.collect()] == [
        (len(ids), len(ids) > 512) for ids in expected_ids
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    path = resolve_tokenizer_path(jobs.WORD_TOKENIZER)
    assert decode(encode(empty_df, path), path).collect() == []
    assert count_tokens(empty_df, path, limit=1).collect() == []
