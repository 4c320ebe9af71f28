"""Tests for the Jaccard similarity join."""

import random
from collections import Counter

import pytest

from hirelens.llm import near_duplicates
from hirelens.llm.near_duplicates import (
    find_near_duplicate_groups,
    find_near_duplicate_links,
    similarity_join,
)
from hirelens.llm.queries import near_duplicate_components, near_duplicate_counts
from tests.llm.brute_force import jaccard_components, jaccard_pairs, shingle_sets
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text


def assert_groups(result_df, expected: dict[int, tuple[int, int]]) -> None:
    assert sorted(result_df.collect()) == sorted(
        (doc_id, *group) for doc_id, group in expected.items()
    )


def assert_join_matches_brute_force(
    join, texts: dict[int, str], threshold: str = "0.8", shingle_size: int = 5
) -> None:
    sets = shingle_sets(texts, shingle_size)
    links = jaccard_pairs(sets, threshold)
    canonical_ids = {
        a: min(b for b in sets if sets[b] == sets[a]) if sets[a] else a for a in sets
    }
    assert sorted(join.pairs.collect()) == [
        (a, b, similarity)
        for a, b, similarity in links
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    link_counts = Counter(doc_id for *endpoints, _ in links for doc_id in endpoints)
    assert sorted(join.link_counts().collect()) == [
        (a, len(sets[a]), canonical_ids[a], link_counts[a]) for a in sorted(sets)
    ]


def generate_near_duplicates(seed: int) -> dict[int, str]:
    """Generate four base texts and 250 versions, each made by applying up to four edits to an earlier text."""
    rng = random.Random(seed)
    versions = [generate_text(k, 70).split() for k in range(4)]
    for _ in range(250):
        version = rng.choice(versions)[:]
        for _ in range(rng.randrange(5)):
            position = rng.randrange(len(version))
            version[position : position + rng.randrange(3)] = rng.choices(
                "abcdefgh", k=rng.randrange(3)
            )
        versions.append(version)
    return dict(
        zip(
            rng.sample(range(1000), len(versions)), map(" ".join, versions), strict=True
        )
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{k}" for k in range(200)]
    texts = [
        " ".join(words[: num_shingles + 4]) for num_shingles in (64, 80, 100, 126)
    ] + ["a b", "A\tB", "a b c", "É", "é"]
    expected_groups = [
        (64, 0),
        (80, 0),
        (100, 0),
        (126, 3),
        (1, 4),
        (1, 4),
        (1, 6),
        (1, 7),
        (1, 8),
    ]
    assert_groups(
        find_near_duplicate_groups(make_documents_df(spark, enumerate(texts))),
        dict(enumerate(expected_groups)),
    )
    links_df = find_near_duplicate_links(make_documents_df(spark, enumerate(texts)))
    assert sorted(links_df.collect()) == [(0, 1, 0.8), (1, 2, 0.8), (4, 5, 1.0)]


@pytest.mark.parametrize(("threshold", "words"), [("0.8", 5), ("0.9", 1)])
def test_groups_match_brute_force_when_candidates_are_split_into_blocks(
    spark, monkeypatch, tiny_chunks, threshold, words
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 3)
    texts = generate_near_duplicates(words)
    expected = jaccard_components(texts, threshold, words)
    assert 10 < len({component for _, component in expected.values()}) < 200
    assert_groups(
        find_near_duplicate_groups(
            make_documents_df(spark, texts.items()), float(threshold), words
        ),
        expected,
    )


@pytest.mark.parametrize(("threshold", "words"), [("0.8", 5), ("0.5", 1)])
def test_similarity_join_returns_each_link_exactly_once(
    spark, monkeypatch, either_exchange, threshold, words
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 7)
    texts = generate_near_duplicates(words)
    assert_join_matches_brute_force(
        similarity_join(
            make_documents_df(spark, texts.items()), float(threshold), words
        ),
        texts,
        threshold,
        words,
    )


def test_exact_duplicates_are_counted_without_materializing_pairs(spark):
    text = generate_text(1, 100)
    join = similarity_join(
        make_documents_df(spark, [(k, text + " more" * (k % 2)) for k in range(3000)])
    )
    assert join.pairs.collect() == [(0, 1, 96 / 97)]
    assert join.link_counts().groupBy("n_links").count().collect() == [(2999, 3000)]


def test_large_near_duplicate_group_is_connected_with_minimal_links(spark, monkeypatch):
    link_counts = []
    original_connected_components = near_duplicates.connected_components

    def spy_on_connected_components(links_df):
        link_counts.append(links_df.count())
        return original_connected_components(links_df)

    monkeypatch.setattr(
        near_duplicates, "connected_components", spy_on_connected_components
    )
    text = generate_text(1, 100)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, [(k, f"{text} {k}") for k in range(3000)])
    )
    assert groups_df.groupBy("component_id").count().collect() == [(0, 3000)]
    assert link_counts == [2999]


def test_queries_match_brute_force(spark, data_dir):
    tables_dir = str(data_dir / "sf0.001")
    texts = dict(
        spark.read.parquet(f"{tables_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_groups(
        near_duplicate_components(spark, tables_dir), jaccard_components(texts)
    )
    linked_df = (
        near_duplicate_counts(spark, tables_dir)
        .where("n_links > 0")
        .select("doc_id", "n_links")
    )
    assert dict(linked_df.collect()) == Counter(
        doc_id
        for *endpoints, _ in jaccard_pairs(shingle_sets(texts))
        for doc_id in endpoints
    )


def test_edge_case_rows(odd_documents, no_broadcast):
    assert_groups(
        find_near_duplicate_groups(odd_documents), jaccard_components(EDGE_CASE_TEXTS)
    )
    assert_join_matches_brute_force(similarity_join(odd_documents), EDGE_CASE_TEXTS)


def test_empty_input(no_documents):
    assert find_near_duplicate_groups(no_documents).collect() == []
    assert_join_matches_brute_force(similarity_join(no_documents), {})
