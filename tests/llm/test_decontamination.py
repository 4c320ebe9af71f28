"""Tests for benchmark decontamination by greedy string tiling."""

import random

from hypothesis import given
from hypothesis import strategies as st

from hirelens.llm import decontamination
from hirelens.llm.decontamination import find_benchmark_overlaps, flag_contaminated
from hirelens.llm.queries import benchmark_contamination
from hirelens.llm.tiling import find_greedy_tiles
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)

TOKENS = st.integers(0, 2)


@given(
    st.lists(TOKENS, max_size=25),
    st.lists(st.sampled_from([0, 1, 2, None]), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiles_match_brute_force(pattern, text, min_length):
    assert find_greedy_tiles(
        pattern, text, min_length
    ) == brute_force.greedy_string_tiling(pattern, text, min_length)


def test_overlaps_match_all_pairs_tiling(spark, either_join):
    rng = random.Random(5)
    template = "which of these is it".split()
    items = {k: template + rng.choices("abcd", k=rng.randint(0, 14)) for k in range(25)}
    documents = {
        k: rng.choices("abcd", k=rng.randint(0, 40)) + template * (k % 2)
        for k in range(40)
    }
    expected = []
    for doc_id, words in documents.items():
        for item_id, item in items.items():
            tiles = sorted(brute_force.greedy_string_tiling(item, words, 4))
            if (coverage := sum(length for *_, length in tiles) / len(item)) >= 0.6:
                expected.append((doc_id, item_id, coverage, tiles))
    documents_df = make_documents_df(
        spark, [(k, " ".join(words)) for k, words in documents.items()]
    )
    benchmark_df = make_documents_df(
        spark, [(k, " ".join(words)) for k, words in items.items()], "item_id"
    )
    assert 50 < len(expected) < 500
    assert (
        sorted(find_benchmark_overlaps(documents_df, benchmark_df, 0.6, 4).collect())
        == expected
    )


def test_flags_reordered_and_reformatted_items_but_not_short_quotes(spark):
    # This benchmark question is synthetic.
    parts = [
        "Which straße leads from the old mill",
        "to the école by the river",
        "when the bridge is shut for works?",
    ]
    texts = [
        f"{generate_text(1, 50)} {parts[2]} {generate_text(2, 9)} {parts[0]} {generate_text(3, 4)} {parts[1]}",
        " ".join(parts).upper().replace(" ", " — \n"),
        f"{parts[1]} {generate_text(4, 50)} {parts[1]} and {parts[1]}",
        " ".join(reversed(" ".join(parts).split())),
    ]
    documents_df = make_documents_df(spark, enumerate(texts))
    overlaps_df = find_benchmark_overlaps(
        documents_df,
        make_documents_df(
            spark, [(8, " ".join(parts)), (7, " ".join(parts))], "item_id"
        ),
    )
    expected = [
        (0, True, 7, 1.0),
        (1, True, 7, 1.0),
        (2, False, None, 0.0),
        (3, False, None, 0.0),
    ]
    assert sorted(flag_contaminated(documents_df, overlaps_df).collect()) == expected


def test_document_containing_entire_benchmark_is_tiled_in_small_bundles(
    spark, either_join, monkeypatch
):
    captured_dfs = []
    original_bundles = decontamination._bundles

    def spy_on_bundles(*dfs):
        captured_dfs.append(original_bundles(*dfs))
        return captured_dfs[-1]

    monkeypatch.setattr(decontamination, "BUNDLE_WORDS", 200)
    monkeypatch.setattr(decontamination, "_bundles", spy_on_bundles)
    items = [generate_text(k, 20) for k in range(200)] + [generate_text(0, 20)] * 100
    documents_df = make_documents_df(
        spark, [(1, " ".join(items[:200])), (2, items[7]), (3, generate_text(999, 50))]
    )
    overlaps_df = find_benchmark_overlaps(
        documents_df, make_documents_df(spark, enumerate(items), "item_id")
    )
    expected = [(1, item_id, 1.0) for item_id in range(300)] + [(2, 7, 1.0)]
    assert sorted(overlaps_df.drop("tiles").collect()) == expected
    assert max(len(row["items"]) for row in captured_dfs[0].collect()) < 30


def test_query_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, tables, table_texts
):
    items = [
        row.text.casefold()
        for row in spark.read.parquet(f"{tables}/benchmark.parquet").collect()
    ]
    expected = {
        doc_id: any(map(text.casefold().__contains__, items))
        for doc_id, text in table_texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            benchmark_contamination(spark, tables)
            .select("doc_id", "contaminated")
            .collect()
        )
        == expected
    )


def test_edge_case_rows(spark, odd_documents):
    suffix = " ".join(EDGE_CASE_TEXTS[9].split()[-30:])
    items = [
        (1, None),
        (2, ""),
        (3, "x"),
        (None, EDGE_CASE_TEXTS[6]),
        (4, suffix),
        (4, suffix),
        (5, "ha " * 12),
    ]
    overlaps_df = find_benchmark_overlaps(
        odd_documents, with_clashing_columns(make_documents_df(spark, items, "item_id"))
    )
    rows = (
        flag_contaminated(odd_documents, overlaps_df)
        .select("doc_id", "item_id")
        .collect()
    )
    assert sorted(rows) == sorted(
        (dict.fromkeys(EDGE_CASE_TEXTS) | {9: 4, 10: 5}).items()
    )


def test_empty_corpus_or_benchmark(spark, no_documents):
    non_empty_df = make_documents_df(spark, [(1, generate_text(1, 20))])
    assert (
        find_benchmark_overlaps(
            no_documents, non_empty_df.toDF("item_id", "text")
        ).collect()
        == []
    )
    assert (
        find_benchmark_overlaps(
            non_empty_df, no_documents.toDF("item_id", "text")
        ).collect()
        == []
    )
