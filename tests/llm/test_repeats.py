"""Tests for exact substring deduplication."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirelens.llm import repeats, suffix_sort
from hirelens.llm.queries import repeated_passages
from hirelens.llm.repeats import remove_duplicate_substrings
from hirelens.llm.suffix_sort import Windows, multikey_quicksort
from tests.llm.brute_force import remove_repeated_substrings
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text


def assert_matches_brute_force(
    result_df, texts: dict[int, str], min_length: int
) -> None:
    expected = [
        (k, len(texts[k].encode()), *result)
        for k, result in remove_repeated_substrings(texts, min_length).items()
    ]
    assert sorted(result_df.collect()) == sorted(expected)


@given(
    st.lists(
        st.text("ab\xff", min_size=19, max_size=19).map(
            lambda text: text.encode("latin-1")
        ),
        min_size=1,
    )
)
def test_multikey_quicksort_sorts(strings):
    strings = [b"same start" + string for string in strings * 2]
    order = multikey_quicksort(
        np.frombuffer(b"".join(strings), np.uint8).reshape(len(strings), -1)
    )
    assert [strings[row] for row in order] == sorted(strings)


def test_duplicate_must_span_200_bytes_without_crossing_documents(spark):
    too_short, long_enough, split = (
        generate_text(seed, 99).encode("ascii", "ignore").decode() for seed in range(3)
    )
    texts = [
        f"<{too_short[:199]}>",
        f"[{too_short[:199]}]",
        f"<{long_enough[:200]}>[{long_enough[:200]}]",
        split[:150],
        split[150:300],
    ]
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, enumerate([*texts, split[:300]]))
    )
    assert result_df.where("size(spans) > 0").collect() == [
        (2, 404, [(1, 201), (203, 403)], b"<>[]")
    ]


@pytest.mark.parametrize(
    ("length", "max_ranges"), [(3, 8192), (14, 8192), (40, 12), (200, 8192)]
)
def test_deduplication_is_exact_across_segments_buckets_and_passes(
    spark, monkeypatch, tiny_chunks, length, max_ranges
):
    monkeypatch.setattr(repeats, "STRETCH_WINDOWS", 300)
    monkeypatch.setattr(
        suffix_sort, "BUCKET_WINDOWS", 2000 if max_ranges < 100 else 150
    )
    monkeypatch.setattr(suffix_sort, "MAX_RANGES", max_ranges)
    rng = random.Random(length)
    passage = generate_text(0, 90)

    def generate_fragment() -> str:
        excerpt = passage[rng.randrange(200) : -rng.randrange(1, 200)]
        noise = "".join(rng.choices("ab", k=150))
        periodic_text = "ha" * rng.randrange(130)
        return rng.choice(
            [excerpt, noise, periodic_text, generate_text(rng.randrange(10**6), 9)]
        )

    texts = {
        doc_id: "".join(generate_fragment() for _ in range(rng.randrange(6)))
        for doc_id in range(90)
    }
    assert_matches_brute_force(
        remove_duplicate_substrings(make_documents_df(spark, texts.items()), length),
        texts,
        length,
    )


def test_passage_shared_by_all_documents_does_not_skew_buckets(spark):
    windows = Windows(200)
    data = F.lit(generate_text(1, 99).encode()[:203])
    segments_df = (
        spark.range(4000)
        .selectExpr("id AS doc_id", "0L AS start", "9L AS anchor")
        .withColumn("data", data)
    )
    partitioned_df = suffix_sort._range_partition_windows(
        segments_df, windows, 16_000, 20
    )
    sizes = [
        size
        for _, size in partitioned_df.groupBy("bucket")
        .agg(F.sum(F.octet_length("data") - 199))
        .collect()
    ]
    assert len(sizes) == 20 and sum(sizes) == 16_019 and max(sizes) < 1600


def test_repeated_passages_matches_brute_force(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    texts = dict(
        spark.read.parquet(f"{tables}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, (spans, deduplicated) in remove_repeated_substrings(
            texts, 200
        ).items()
        for size in [len(texts[doc_id].encode())]
    ]
    assert sorted(repeated_passages(spark, tables).collect()) == sorted(expected)


def test_handles_edge_case_documents(odd_documents):
    assert_matches_brute_force(
        remove_duplicate_substrings(odd_documents), EDGE_CASE_TEXTS, 200
    )


def test_handles_empty_input(no_documents):
    assert remove_duplicate_substrings(no_documents).collect() == []
