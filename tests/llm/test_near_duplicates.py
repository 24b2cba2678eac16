"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airtally.llm import jobs
from airtally.llm.arrays import lengths_to_offsets
from airtally.llm.components import connected_components
from airtally.llm.hyperminhash import (
    ShingleSets,
    expected_collisions,
    estimate_jaccard,
    compute_registers,
)
from airtally.llm.near_duplicates import (
    SimilarityRule,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    collect_column,
    query_sample_corpus,
    create_documents_df,
    generate_prose,
)


def reference_connected_components(n_nodes: int, edges) -> list[int]:
    roots = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = (
            [low if root == high else root for root in roots] if low < high else roots
        )
    return roots


def brute_force_deduplicate(texts: list[str], threshold_percent: int) -> list[tuple]:
    word_lists = [text.encode().lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in word_lists
    ]
    edges = (
        (left, right)
        for left, right in itertools.combinations(range(len(shingles)), 2)
        if 100 * len(shingles[left] & shingles[right])
        >= threshold_percent * len(shingles[left] | shingles[right])
    )
    roots = reference_connected_components(len(shingles), edges)
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(3)] = generate_prose(
            rng, rng.randrange(3)
        ).split()
    return " ".join(words)


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate texts above and below the threshold: a large cluster, a sub-cluster, a chain and short texts."""
    rng = random.Random(seed)
    base = generate_prose(rng, 150)
    passage = generate_prose(rng, 60)
    words = generate_prose(rng, 400).split()
    variant = apply_random_edits(rng, base, 4)
    texts = [
        *(apply_random_edits(rng, base, rng.randrange(6)) for _ in range(150)),
        *(apply_random_edits(rng, variant, rng.randrange(3)) for _ in range(40)),
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 6)),
        *(" ".join(words[-length:]) for length in range(1, 30)),
        *(f"{generate_prose(rng, rng.randrange(40))} {passage}" for _ in range(80)),
    ]
    rng.shuffle(texts)
    return texts


def build_shingle_sets(*hash_arrays: np.ndarray) -> ShingleSets:
    return ShingleSets(
        np.concatenate([*map(np.sort, hash_arrays)]),
        lengths_to_offsets([*map(len, hash_arrays)]),
    )


@pytest.mark.parametrize("size", [20, 1000, 100_000])
def test_sketches_estimate_jaccard_similarity(size):
    hashes = np.random.default_rng(0).integers(2**64, size=size, dtype=np.uint64)
    sets = build_shingle_sets(
        hashes[: size * 9 // 10], hashes[size // 10 :], hashes[size * 9 // 10 :]
    )
    registers = compute_registers(sets)
    estimates = estimate_jaccard(registers[0], sets.sizes[0], registers, sets.sizes)
    assert estimates == pytest.approx([1, 0.8, 0], abs=0.08)


def test_expected_collisions_match_observed_mean_for_disjoint_sets():
    hashes = np.random.default_rng(0).integers(2**64, size=(300, 2000), dtype=np.uint64)
    registers = compute_registers(build_shingle_sets(*hashes))
    collisions = (
        (registers[:150, None] == registers[150:]) & (registers[150:] > 0)
    ).sum(axis=2)
    assert expected_collisions(2000, np.array([2000]))[0] == pytest.approx(
        collisions.mean(), rel=0.1
    )


def test_connected_components_handles_long_paths_and_hubs(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(200), 200)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((199, node) for node in nodes[100:]),
        (5, 5),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "one long, other long")
    )
    expected = [
        (node, root)
        for node, root in enumerate(reference_connected_components(200, edges))
        if node != root
    ]
    assert sorted(components_df.collect()) == expected


@pytest.mark.parametrize(
    "rule",
    [
        SimilarityRule(85),
        SimilarityRule(85, block_texts=16),
        SimilarityRule(80, block_bytes=6000),
    ],
)
def test_groups_match_brute_force_for_any_block_size(spark, rule):
    texts = generate_near_duplicates(rule.block_texts + rule.percent)
    groups_df = find_near_duplicate_groups(create_documents_df(spark, texts), rule)
    assert sorted(groups_df.collect()) == brute_force_deduplicate(texts, rule.percent)


def test_job_matches_reference_sql(spark, medium_dir):
    expected = query_sample_corpus(
        medium_dir, jobs.get_reference_sql("near_duplicates")
    )
    assert sorted(jobs.run_near_duplicates(spark, medium_dir).collect()) == expected


def test_assigns_groups_to_edge_case_rows(spark):
    words = [f"w{i}" for i in range(24)]
    long_text = generate_prose(random.Random(0), 700_000)
    rows = [
        (0, None, 0, 0),
        (1, "", 0, 1),
        (2, " \n", 0, 2),
        (3, "Two\twords", 1, 3),
        (4, "two  WORDS", 1, 3),
        (4, "two  WORDS", 1, 3),
        (4, "another text of four", 1, 3),
        (5, "another text of four", 1, 3),
        (6, "two\u00a0words", 1, 6),
        (7, "É", 1, 7),
        (8, "é", 1, 8),
        (9, " ".join(words), 20, 9),
        (10, " ".join(words[:21]), 17, 9),
        (11, " ".join(words[4:]), 16, 11),
    ]
    ids, texts, _, _ = zip(*rows)
    texts = [*texts, long_text, f"{long_text} end", "two words"]
    ids = [*ids, 12, 13, None]
    conflicting_columns = {
        name: F.lit("x") for name in ("root", "pool", "kept", "bands", "n_shingles")
    }
    documents_df = create_documents_df(spark, texts, doc_id=ids).withColumns(
        conflicting_columns
    )
    null_id_row, *actual = (
        find_near_duplicate_groups(documents_df, SimilarityRule(85))
        .sort("doc_id")
        .collect()
    )
    assert null_id_row == (None, 1, None, True)
    assert actual[:-2] == [
        (doc_id, n_shingles, root, doc_id == root)
        for doc_id, _, n_shingles, root in rows
    ]
    assert [row.component_id for row in actual[-2:]] == [12, 12]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = ["a b", "A B", "c", "c", None, None]
    ids = [2, 1, 3, 3, 4, 5]
    documents_df = create_documents_df(
        spark, texts, doc_id=ids, repeat=list("uvwwxy"), kept=[False] * 6
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_column(deduplicated_df, "repeat") == list("vwxy")


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
