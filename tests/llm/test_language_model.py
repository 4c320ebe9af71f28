"""Tests for the Bloom filter language model."""

import math
import random
import zlib

import numpy as np
import pytest

from hirelens.llm.language_model import (
    LEVEL_COUNTS,
    ModelBlock,
    quantise,
    score_documents,
    train_language_model,
)
from hirelens.llm.queries import language_model_scores
from tests.compare import assert_same_rows
from tests.llm.brute_force import unigram_scores
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text


def assert_base_scores(
    rows: list, training_texts: list[str], texts: dict[int, str]
) -> None:
    expected = unigram_scores(training_texts, texts)
    assert len(rows) == len(expected)
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected[row.doc_id], rel=1e-9
        )
        assert -math.inf < row.score <= 0


def test_bloom_filter_never_underestimates_and_rarely_overestimates_counts():
    rng = np.random.default_rng(1)
    keys, absent_keys = np.sort(rng.integers(0, 2**64, (2, 50_000), np.uint64))
    counts = rng.zipf(1.8, len(keys))
    block = ModelBlock.holding(keys, counts)
    level_errors = block.answer(keys)["level"] - quantise(counts)
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.02
    assert (block.answer(absent_keys)["level"] > 0).mean() < 0.02
    assert not block.answer(absent_keys)["count"].any()
    assert np.abs(np.log(LEVEL_COUNTS[quantise(counts)] / counts)).max() < math.log(
        1.23
    )


def test_score_matches_manual_calculation(spark):
    model = train_language_model(make_documents_df(spark, [(1, "a b"), (2, "A c")]))
    [row] = score_documents(make_documents_df(spark, [(3, "a b")]), model).collect()

    def probability(unigram_count: int, bigram_count: int, context_count: int) -> float:
        unigram_prob = (unigram_count + 0.5) / (6 + 0.5 * 5)
        weight = 0.5 * context_count / (context_count + 20)
        return weight * bigram_count / context_count + (1 - weight) * unigram_prob

    assert row.score == pytest.approx(
        math.log10(probability(2, 2, 2) * probability(1, 1, 2) * probability(2, 1, 1))
    )


def test_model_learns_word_order_and_broadcast_matches_shuffle_scoring(
    spark, either_exchange
):
    rng = random.Random(1)
    phrases = [generate_text(seed, 6) for seed in range(30)]
    texts = [" ".join(rng.choices(phrases, k=30)) for _ in range(120)]
    model = train_language_model(
        make_documents_df(spark, enumerate(texts[20:])), order=3
    )
    assert model.block_cnt > 3
    permuted_texts = [" ".join(rng.sample(text.split(), 180)) for text in texts[:20]]
    held_out_df = make_documents_df(
        spark, enumerate([*texts[:20], *permuted_texts, None])
    )
    scored_df = score_documents(held_out_df, model)
    assert_same_rows(
        score_documents(held_out_df, model, max_broadcast_bytes=0), scored_df
    )
    rows = sorted(scored_df.collect())
    assert_base_scores(
        rows, texts[20:], dict(enumerate([*texts[:20], *permuted_texts, ""]))
    )
    assert all(row.score > row.base_score / 2 for row in rows[:20])
    assert all(row.score < row.base_score for row in rows[20:40])


def test_query_excludes_held_out_documents_from_training(spark, tables, table_texts):
    rows = language_model_scores(spark, tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 1) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert_base_scores(
        rows, [table_texts[row.doc_id] for row in rows if not row.held_out], table_texts
    )


def test_edge_case_rows(odd_documents):
    rows = score_documents(odd_documents, train_language_model(odd_documents)).collect()
    assert_base_scores(rows, list(EDGE_CASE_TEXTS.values()), EDGE_CASE_TEXTS)


@pytest.mark.parametrize("limit", [-1, 2**20])
def test_empty_input(spark, no_documents, limit):
    model = train_language_model(no_documents)
    assert score_documents(no_documents, model, limit).collect() == []
    assert score_documents(
        make_documents_df(spark, [(1, "a b")]), model, limit
    ).collect() == [(1, 3, 0, 0.0, 0.0)]
