"""Test benchmark decontamination against a brute-force search."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtally.llm import jobs
from airtally.llm.decontamination import ContaminationRule, find_contamination
from airtally.llm.wu_manber import WuManberMatcher
from tests.llm.support import query_sample_corpus, create_documents_df, generate_prose

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_search(text: str | None, items: list[tuple]) -> tuple:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, split_words(item)) for item_id, item in items):
        width = min(len(item), 13)
        ngrams = {item[i : i + width] for i in range(len(item) - width + 1)}
        for i in range(len(words) if item else 0):
            if words[i : i + width] in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    ids = sorted(map(str, matched_ids - {None}))
    return (
        len(words),
        len(hit_positions),
        ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def collect_contamination_results(
    documents_df, benchmark_df, rule=ContaminationRule()
) -> list:
    result_df = find_contamination(documents_df, benchmark_df, rule).sort("doc_id")
    return result_df.select("n_words", "n_hit", "item_ids", "contaminated").collect()


@pytest.mark.parametrize("width", [1, 2, 3, 4, 13])
def test_matcher_finds_every_overlapping_occurrence(width):
    text = np.random.default_rng(width).integers(2, size=3000, dtype=np.int32)
    starts = np.arange(0, 2900, 101)
    expected = [
        (position, pattern_index)
        for position in range(len(text) - width + 1)
        for pattern_index, start in enumerate(starts)
        if (text[position : position + width] == text[start : start + width]).all()
    ]
    assert sorted(zip(*WuManberMatcher(text, starts, width).find(text))) == expected


def test_shift_table_prunes_most_candidate_positions():
    patterns, text = np.random.default_rng(0).integers(
        1000, size=(2, 50_000), dtype=np.int32
    )
    assert (
        len(WuManberMatcher(patterns, np.arange(5000), 13).candidates(text))
        < len(text) / 100
    )


@pytest.mark.parametrize("part_bytes", [10**6, 500])
def test_results_match_brute_force_for_any_benchmark_partition_size(spark, part_bytes):
    rng = random.Random(0)
    passages = [generate_prose(rng, length) for length in (40, 30, 14, 13, 12, 5, 3)]
    items = [
        *zip((2, 10, 33, 4, 100, 6, 7), passages),
        *[
            (10, passages[1]),
            (11, passages[1]),
            (2, "Été-2024"),
            (None, "nameless item"),
        ],
        *[(8, "solo"), (9, "ha " * 20), (12, None), (13, ""), (14, "?!")],
    ]

    def sample_excerpt() -> str:
        words = rng.choice(passages).split()[rng.randrange(2) :]
        return rng.choice([" ", ", ", "_\n"]).join(words[: rng.randrange(25)])

    texts = [
        *(
            f"{generate_prose(rng, n_words)} {sample_excerpt().upper()} {sample_excerpt()}"
            for n_words in range(0, 300, 2)
        ),
        *[
            None,
            "",
            "nameless",
            "item",
            "a nameless item",
            "ha " * 50,
            "Été 2024",
            "été 2024",
        ],
        *["solo" + " x" * 19, "solo" + " x" * 19, "solo" + " x" * 20],
        f"{generate_prose(rng, 50_000)} {passages[0]}",
    ]
    conflicting_columns = {
        name: F.lit("x") for name in ("n_hit", "item_ids", "digest", "more", "item_id")
    }
    documents_df = create_documents_df(spark, texts).withColumns(conflicting_columns)
    rule = ContaminationRule(part_bytes=part_bytes)
    actual = collect_contamination_results(
        documents_df, spark.createDataFrame(items, ITEMS_SCHEMA), rule
    )
    assert actual == [brute_force_search(text, items) for text in texts]


def test_hit_spans_cover_matched_words(spark):
    benchmark_df = spark.createDataFrame(
        [(1, "b c"), (2, "c d"), (3, "f")], ITEMS_SCHEMA
    )
    result_df = find_contamination(
        create_documents_df(spark, ["a b c d e f"]), benchmark_df
    )
    assert result_df.first().hit_spans == [(1, 4), (5, 6)]


def test_job_matches_reference_sql(spark, medium_dir):
    expected = query_sample_corpus(medium_dir, jobs.get_reference_sql("contamination"))
    assert any(row[-1] for row in expected)
    assert sorted(jobs.run_contamination(spark, medium_dir).collect()) == expected


def test_empty_tables(spark):
    assert (
        collect_contamination_results(
            create_documents_df(spark, []),
            spark.createDataFrame([(1, "a")], ITEMS_SCHEMA),
        )
        == []
    )
    empty_benchmark_df = spark.createDataFrame([], ITEMS_SCHEMA)
    assert collect_contamination_results(
        create_documents_df(spark, ["a b"]), empty_benchmark_df
    ) == [(2, 0, [], False)]
