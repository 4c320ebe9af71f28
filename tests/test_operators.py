"""Tests that compare the distributed operators with brute-force reference implementations."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelens.functions.counts import fraction_sort_key
from hirelens.operators import cooccurrence
from hirelens.operators.components import (
    find_ancestors,
    connected_components,
    find_roots,
)
from hirelens.operators.networks import WeightedGraph, detect_communities, pagerank
from hirelens.operators.ranking import exact_percentiles, with_row_numbers
from tests import brute_force
from tests.compare import to_multiset
from tests.samples import make_df


def make_graph(spark, edges) -> WeightedGraph:
    return WeightedGraph.of(
        make_df(
            spark,
            "a string, b string, weight bigint",
            ((*edge, weight) for edge, weight in edges.items()),
        )
    )


@pytest.mark.usefixtures("either_join")
def test_percentiles_are_exact(spark):
    rng = random.Random(1)
    quantiles = {"least": 0, "p10": 0.1, "median": 0.5, "p90": 0.9, "most": 1}
    groups = {
        "spread": [rng.lognormvariate(11, 3) for _ in range(500)],
        "close": [100 + rng.randrange(40) / 1000 for _ in range(301)],
        "equal": [5.0] * 50,
        "two": [1e-9, 1e12],
        None: [3.0],
    }
    df = make_df(
        spark,
        "key string, value double",
        ((key, v) for key, values in groups.items() for v in values),
    )
    actual = {
        key: stats
        for key, *stats in exact_percentiles(df, ["key"], "value", quantiles).collect()
    }
    assert actual == {
        key: pytest.approx(
            [len(values), *np.quantile(values, list(quantiles.values()))], rel=1e-12
        )
        for key, values in groups.items()
    }


def test_rows_are_numbered_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = with_row_numbers(session.range(1000), [F.desc("id")])
    assert len(numbered_df.inputFiles()) > 1
    assert dict(numbered_df.collect()) == {i: 999 - i for i in range(1000)}
    assert with_row_numbers(session.range(0), ["id"]).isEmpty()


def test_fraction_sort_key_orders_beyond_double_precision(spark):
    large = 10**17
    pairs = [
        (large - 2, large - 1),
        (large - 1, large),
        (1, 3),
        (large // 4, 3 * large // 4),
        (0, 5),
        (7, 7),
    ]
    rows = (
        make_df(spark, "part bigint, whole bigint", pairs)
        .select("*", fraction_sort_key("part", "whole"))
        .collect()
    )
    for (*a, a_key), (*b, b_key) in combinations(rows, 2):
        assert (a_key < b_key, a_key == b_key) == (
            Fraction(*a) < Fraction(*b),
            Fraction(*a) == Fraction(*b),
        )


@pytest.mark.usefixtures("either_join")
def test_connected_components_on_long_path_star_and_random_edges(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(40), 40)),
        *((leaf, 199) for leaf in range(100, 130)),
        (500, 500),
        (-1, 2**62),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(40)] * 2
    result_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert to_multiset(result_df) == Counter(brute_force.components(edges).items())


def test_find_roots_returns_root_and_depth(spark):
    pointers_df = make_df(
        spark, "node int, target int", [*pairwise(range(21)), (30, 10)]
    )
    assert set(to_multiset(find_roots(pointers_df))) == {
        (30, 20, 11),
        *((node, 20, 20 - node) for node in range(20)),
    }


def test_find_ancestors_handles_deep_hierarchies_and_cycles(spark):
    parents = {
        **dict(pairwise(range(12))),
        11: None,
        20: 21,
        21: 22,
        22: 23,
        23: 21,
        30: 30,
        40: 99,
    }
    expected = Counter()
    for node in parents:
        ancestor = node
        while ancestor in parents and (node, ancestor) not in expected:
            expected[node, ancestor], ancestor = 1, parents[ancestor]
    assert (
        to_multiset(
            find_ancestors(make_df(spark, "node int, parent int", parents.items()))
        )
        == expected
    )


@pytest.mark.usefixtures("either_join")
def test_item_pair_counts_are_exact_for_all_basket_sizes(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "SHORT_BASKET_ITEMS", 3)
    monkeypatch.setattr(cooccurrence, "MAX_BASKET_ITEMS", 6)
    rng = random.Random(1)
    items = [f"item {i}" for i in range(60)]
    array_baskets = [
        (
            sorted([*rng.sample(items[:25], rng.randrange(9)), f"rare {n}"]),
            rng.randint(1, 3),
        )
        for n in range(60)
    ]
    oversized_baskets = [
        (sorted(rng.sample(items, size)), weight)
        for size, weight in ((60, 1), (50, 7), (40, 2), (30, 1), (5, 2))
    ]
    exploded_rows = [
        (basket_id, item, weight)
        for basket_id, (basket, weight) in enumerate(oversized_baskets)
        for item in basket
    ]

    items_df = make_df(
        spark,
        "items array<string>",
        ((basket,) for basket, weight in array_baskets for _ in range(weight)),
    )
    oversized_df = make_df(
        spark, "basket bigint, item string, weight bigint", exploded_rows
    )
    result_df = cooccurrence.count_item_pairs(
        cooccurrence.build_baskets(items_df, F.col("items")), 5, oversized_df
    )

    expected = brute_force.frequent_itemsets(
        array_baskets + oversized_baskets, [2], min_weight=5
    )
    assert to_multiset(result_df) == Counter(
        (*pair, weight) for pair, weight in expected.items()
    )


@pytest.mark.usefixtures("either_join")
def test_finds_frequent_itemsets_of_all_sizes(spark):
    rng = random.Random(1)
    baskets = [
        (sorted(rng.sample("abcdefghij", rng.randrange(7))), rng.randint(1, 3))
        for _ in range(60)
    ]
    baskets.append((list("bcdfhij"), 8))
    result_df = cooccurrence.find_frequent_itemsets(
        make_df(spark, "items array<string>, weight bigint", baskets), min_weight=8
    )
    assert to_multiset(result_df) == Counter(
        brute_force.frequent_itemsets(baskets, range(2, 8), min_weight=8).items()
    )


@pytest.mark.usefixtures("either_join")
def test_pagerank_matches_reference_solution(spark):
    # The star and path make plain power iteration oscillate, and the graph is disconnected.
    edges = (
        {("hub", f"leaf {n}"): n + 1 for n in range(12)}
        | dict.fromkeys(pairwise("abcdefg"), 5)
        | {("x", "y"): 900}
    )
    graph = make_graph(spark, edges)
    scores_df = graph.nodes.join(pagerank(graph), "node").select("name", "score")
    assert dict(scores_df.collect()) == pytest.approx(
        brute_force.pagerank(edges), rel=1e-8
    )


def test_detect_communities_separates_cliques_joined_by_low_weight_edges(spark):
    cliques = ["abcd", "efghi", "jkl", "mn"]
    edges = {pair: 10 for clique in cliques for pair in combinations(clique, 2)} | {
        ("d", "e"): 1,
        ("i", "j"): 1,
    }
    graph = make_graph(spark, edges)
    communities_df = (
        graph.nodes.join(detect_communities(graph), "node")
        .groupBy("component")
        .agg(F.collect_list("name"))
    )
    assert (
        sorted("".join(sorted(names)) for _, names in communities_df.collect())
        == cliques
    )
