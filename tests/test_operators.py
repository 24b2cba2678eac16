"""Test the generic operators against brute-force reference implementations."""

import collections
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from airtally.operators.components import find_connected_components
from airtally.operators.cooccurrence import count_itemsets
from airtally.operators.graph import detect_communities, page_rank
from airtally.operators.joins import null_safe_join
from airtally.operators.neighbours import with_following, with_previous
from airtally.operators.ordering import (
    ntile_from_position,
    compute_exact_percentiles,
    with_position,
)
from airtally.operators.similarity import find_nearest_sets
from tests.support import normalize_rows, collect_rows


@pytest.fixture
def scattered(spark):
    """Return a session with AQE partition coalescing disabled to exercise partition boundaries."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_previous_and_following_match_lag_and_lead_across_time_blocks(scattered):
    rng = random.Random(1)
    events = [
        (mac, second)
        for mac in ("A", "", None)
        for second in rng.sample(range(-99, 99), 30)
    ]
    df = scattered.createDataFrame(events, "mac string, second long")
    window = Window.partitionBy("mac").orderBy("second")
    lag_df = with_previous(df, ["second"], block_seconds=10).select(
        *df.columns, "previous.*"
    )
    lead_df = with_following(df, ["second"], block_seconds=10).select(
        *df.columns, "following.*"
    )
    assert normalize_rows(lag_df.collect()) == collect_rows(
        df.select("*", F.lag("second").over(window))
    )
    assert normalize_rows(lead_df.collect()) == collect_rows(
        df.select("*", F.lead("second").over(window))
    )


@pytest.mark.parametrize("size", [0, 3, 203])
def test_positions_and_groups_match_row_number_and_ntile(scattered, size):
    df = scattered.range(size).withColumn("value", F.col("id") % 3)
    ranked_df, row_count = with_position(df, F.desc("value"), "id")
    ntile_df = ranked_df.withColumn(
        "group", ntile_from_position(F.col("position"), row_count, 5)
    )
    window = Window.orderBy(F.desc("value"), "id")
    expected_df = df.select("*", F.row_number().over(window), F.ntile(5).over(window))
    assert (collect_rows(ntile_df), row_count) == (collect_rows(expected_df), size)


def test_percentiles_are_exact_for_narrow_and_wide_value_ranges(scattered):
    rng = random.Random(2)
    groups = {
        "close": [10**9 + rng.randrange(50) for _ in range(333)],
        "wide": [rng.randrange(10 ** rng.randrange(1, 19)) for _ in range(200)],
        None: [0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    grouped = scattered.createDataFrame(rows, "key string, value long").groupBy(
        "key", "value"
    )
    percentiles = {"low": 1, "median": 50, "high": 99, "top": 100}
    expected = [
        (
            key,
            *(
                sorted(values)[-(-len(values) * p // 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert collect_rows(
        compute_exact_percentiles(grouped.count(), ["key"], percentiles)
    ) == normalize_rows(expected)


def test_null_safe_join_matches_null_to_null_but_not_to_empty_string(spark):
    left_df = spark.createDataFrame([(None, 1), ("", 2)], "key string, a int")
    right_df = spark.createDataFrame([(None, 3)], "key string, b int")
    assert collect_rows(null_safe_join(left_df, right_df, ["key"], "left")) == [
        (None, 1, 3),
        ("", 2, None),
    ]


@pytest.mark.parametrize("items, largest", [(12, 3), (5000, 2)])
def test_itemset_counts_match_brute_force_enumeration(spark, items, largest):
    rng = random.Random(3)
    item_names = ["", "Ａ", "\U0001f4fa", *map(str, range(items))]
    baskets = [rng.sample(item_names, rng.randrange(7)) for _ in range(3000)]
    expected_counts = collections.Counter(
        subset + (None,) * (3 - size)
        for basket in baskets
        for size in range(largest + 1)
        for subset in itertools.combinations(sorted(basket), size)
    )
    baskets_df = spark.createDataFrame(zip(baskets), "items array<string>").repartition(
        2
    )
    counts_df = count_itemsets(baskets_df, "items", with_triples=largest == 3)
    assert collect_rows(counts_df) == normalize_rows(
        (*subset, count) for subset, count in expected_counts.items()
    )


def test_connected_components_resolve_long_chains_across_tiles(scattered):
    nodes = random.Random(4).sample(range(-1000, 1000), 601)
    chains = [nodes[:400], nodes[400:600], [nodes[600]] * 2]
    edges = [(a % 7, a, b) for chain in chains for a, b in itertools.pairwise(chain)]
    components_df = find_connected_components(
        scattered.createDataFrame(edges, "tile long, a long, b long")
    )
    assert collect_rows(components_df) == sorted(
        {(node, min(chain)) for chain in chains for node in chain}
    )


def test_weakly_linked_cliques_are_separate_communities(spark):
    cliques = ["abcd", "efgh", "ijk"]
    edges = [
        (*pair, 5.0) for clique in cliques for pair in itertools.permutations(clique, 2)
    ]
    edges += [(*pair, 1.0) for pair in ("ae", "ea", "hi", "ih")]
    edges_df = spark.createDataFrame(
        edges, "source string, target string, weight double"
    )
    assignments = (
        detect_communities(edges_df).sort("node").select("node", "label").collect()
    )
    nodes, labels = map(np.array, zip(*assignments))
    assert sorted("".join(nodes[labels == label]) for label in set(labels)) == cliques


def test_page_rank_handles_source_and_dangling_nodes(spark):
    edges_df = spark.createDataFrame(
        [("a", "b", 3)], "source string, target string, weight long"
    )
    assert collect_rows(page_rank(edges_df, damping=0.5, tolerance=1e-11)) == [
        ("a", 0.4, 0),
        ("b", 0.6, 3),
    ]


def test_nearest_sets_approximate_exact_top_k_when_a_third_are_identical(scattered):
    rng = np.random.default_rng(5)
    item_probabilities = rng.random((30, 80)) ** 6
    membership = (
        rng.random((3000, 80)) < item_probabilities[rng.integers(30, size=3000)]
    )
    membership[:1000] = membership[0]
    membership[:, 0] = True
    intersections = membership.astype(float) @ membership.T
    jaccard = intersections / (
        membership.sum(axis=1)[:, None] + membership.sum(axis=1) - intersections
    )
    np.fill_diagonal(jaccard, 0)

    sets = [
        (str(owner), np.flatnonzero(row).tolist())
        for owner, row in enumerate(membership)
    ]
    sets_df = scattered.createDataFrame(sets, "owner string, items array<long>")
    neighbours = find_nearest_sets(sets_df, 5, block_size=32).collect()
    assert collections.Counter(row.position for row in neighbours) == dict.fromkeys(
        range(1, 6), 3000
    )
    assert all(
        row.similarity == jaccard[int(row.owner), int(row.neighbour)]
        for row in neighbours
    )
    assert (
        sum(row.similarity for row in neighbours)
        >= 0.85 * np.sort(jaccard)[:, -5:].sum()
    )
