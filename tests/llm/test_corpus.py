"""Tests for the helpers shared by the operators."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirelens.llm import ordering
from hirelens.llm.arrays import TextBuffer, split_batches_by_bytes, sliding_minimum
from hirelens.llm.corpus import prepare_documents, exclude_documents
from hirelens.llm.counting import RESPONSE_SCHEMA, Exchange
from tests.llm.brute_force import words_of
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text


def test_prepare_documents_deduplicates_by_id(odd_documents):
    assert sorted(prepare_documents(odd_documents).collect()) == sorted(
        EDGE_CASE_TEXTS.items()
    )


def test_exclude_documents_preserves_all_columns(spark, odd_documents):
    remaining_df = exclude_documents(
        odd_documents,
        make_documents_df(spark, [(6, None), (6, None), (None, None), (99, None)]),
    )
    assert remaining_df.columns == odd_documents.columns
    assert sorted(remaining_df.select("doc_id", "row").collect()) == [
        (doc_id, "own row") for doc_id in EDGE_CASE_TEXTS if doc_id != 6
    ]


@given(st.lists(st.text("aAbé \n\t\0", max_size=40), min_size=1, max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = TextBuffer.of(pa.array(texts)).words()
    assert hashes.sizes.tolist() == [len(words_of(text)) for text in texts]
    words = [word for text in texts for word in words_of(text)]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words, hashes.values, strict=True)))
    )


@given(st.lists(st.integers(0, 9), min_size=12), st.integers(1, 12))
def test_sliding_minimum(values, width):
    expected = [min(values[k : k + width]) for k in range(len(values) - width + 1)]
    assert sliding_minimum(np.array(values), width).tolist() == expected


def test_split_batches_by_bytes_keeps_all_rows_intact():
    texts = ["", "a" * 50, "b", "", "c" * 7, "d" * 7]
    batch_texts = [
        batch["text"].to_pylist()
        for batch in split_batches_by_bytes([pa.record_batch({"text": texts})], size=10)
    ]
    assert len(batch_texts) > 2 and sum(batch_texts, []) == texts


@pytest.mark.parametrize("is_narrow", [False, True])
def test_exchange_returns_corpus_frequency_class_for_every_key(
    spark, either_exchange, is_narrow
):
    texts = {doc_id: "hot " * 50 + generate_text(doc_id, 300) for doc_id in range(40)}
    documents_df = prepare_documents(make_documents_df(spark, texts.items()))
    exchange = Exchange.fitting(documents_df, 6, is_narrow)
    assert exchange.chunks > 3 and exchange.blocks > 3

    def sum_frequency_classes(chunk, words, classes):
        return pa.table({"doc_id": chunk["doc_id"], "classes": words.sums(classes)})

    chunked_df = exchange.chunked(documents_df, "doc_id")
    schema = "doc_id bigint, classes bigint"
    result_df = exchange.use_frequencies(
        chunked_df,
        lambda chunk: TextBuffer.of(chunk["text"]).words(),
        sum_frequency_classes,
        schema,
    )
    counts = Counter(word for text in texts.values() for word in words_of(text))
    expected = {
        doc_id: sum(np.ceil(4 * np.log2(counts[word])) for word in words_of(text))
        for doc_id, text in texts.items()
    }
    assert dict(result_df.collect()) == expected


def test_hot_key_is_preaggregated_per_relay_group(spark):
    documents_df = prepare_documents(
        make_documents_df(spark, [(doc_id, "hot hot") for doc_id in range(400)])
    )
    exchange = Exchange(chunks=100, blocks=7, teams=10)

    def reply_with_total_and_sender_count(partial_counts):
        totals = exchange.totals(partial_counts)
        return exchange.reply(
            partial_counts, (1000 * totals.counts + len(partial_counts))[totals.places]
        )

    result_df = exchange.use_answers(
        exchange.chunked(documents_df, "doc_id"),
        lambda chunk: TextBuffer.of(chunk["text"]).words(),
        lambda partial_counts_df: partial_counts_df.groupBy("block").applyInArrow(
            reply_with_total_and_sender_count, RESPONSE_SCHEMA
        ),
        np.int64,
        lambda chunk, words, responses: pa.table(
            {"total": responses // 1000, "senders": responses % 1000}
        ),
        "total bigint, senders bigint",
    )
    assert result_df.collect() == [(800, 10)] * 800


def test_lag_and_lead_cross_range_boundaries(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 2)
    ids = [k**3 for k in range(-9, 12)]
    result_df = ordering.with_lag_and_lead(
        make_documents_df(spark, [(k, str(k)) for k in ids]), "doc_id", F.col("doc_id")
    )
    expected = list(zip(ids, [None, *ids[:-1]], [*ids[1:], None], strict=True))
    assert sorted(result_df.select("doc_id", "before", "after").collect()) == expected
