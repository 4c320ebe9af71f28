"""Tests for closed syncmer fingerprints."""

import numpy as np
from pyspark.sql import functions as F

from hirelens.llm.__main__ import main
from hirelens.llm.fingerprints import (
    ANCHOR_BYTES,
    INNER_BYTES,
    PADDING,
    Anchors,
    fingerprint_documents,
    rank_smers,
    find_shared_passages,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text


def closed_syncmers(text: str) -> dict[int, bytes]:
    """Return the anchors keyed by end position, checking each k-mer independently."""
    data = PADDING + text.encode() + PADDING
    syncmers = {}
    for start in range(len(data) - ANCHOR_BYTES + 1):
        kmer = data[start : start + ANCHOR_BYTES]
        smers = [
            int.from_bytes(kmer[k : k + INNER_BYTES], "little")
            for k in range(ANCHOR_BYTES - INNER_BYTES + 1)
        ]
        ranks = rank_smers(np.array(smers, np.uint64))
        if ranks.min() in (ranks[0], ranks[-1]):
            syncmers[start + 1] = kmer
    return syncmers


def test_anchors_are_the_closed_syncmers(spark):
    texts = dict(
        enumerate(
            [
                "x",
                "ab" * 60,
                generate_text(1, 3),
                generate_text(2, 200),
                generate_text(3, 6000) + generate_text(2, 200),
            ]
        )
    )
    kmer_hash_pairs = set()
    for doc_id, fingerprint in fingerprint_documents(
        make_documents_df(spark, texts.items())
    ).collect():
        anchors = Anchors.of(fingerprint)
        expected = closed_syncmers(texts[doc_id])
        assert anchors.ends.tolist() == list(expected)
        assert anchors.gaps.max() <= ANCHOR_BYTES - INNER_BYTES
        kmer_hash_pairs |= set(zip(expected.values(), anchors.hashes, strict=True))
    assert (
        len(kmer_hash_pairs)
        == len({kmer for kmer, _ in kmer_hash_pairs})
        == len({value for _, value in kmer_hash_pairs})
    )


def test_similarity_decreases_with_edited_fraction(spark):
    text = generate_text(1, 1000)
    other_text = generate_text(2, 1000)
    half = len(text) // 2
    versions = [
        text,
        text[:-1] + "#",
        text[half:] + text[:half],
        text[:half] + other_text[:half],
        other_text,
        None,
    ]
    versions_df = make_documents_df(spark, enumerate(versions)).withColumns(
        {"version": F.col("text"), "text": F.lit(text)}
    )
    rows = sorted(fingerprint_documents(versions_df, ["version"]).collect())
    identical, typo, swapped, half_replaced, unrelated, empty = (
        row.near_version for row in rows
    )
    assert 1 == identical > typo > swapped > 0.9
    assert 0.28 < half_replaced < 0.38
    assert empty == 0 <= unrelated < 0.01


def test_locates_shared_passage_from_fingerprints(spark):
    passage = generate_text(1, 100)
    texts = {
        1: f"{generate_text(2, 80)}|{passage}|{generate_text(3, 50)}",
        2: f"{generate_text(4, 10)}/{passage}",
        3: generate_text(5, 100),
        4: "",
    }
    pairs_df = spark.sql(
        "VALUES (1L, 2L), (1, 2), (1, 3), (1, 4), (1, 9), (NULL, 2) AS pairs(doc_id, other_id)"
    )
    [row] = find_shared_passages(
        pairs_df, fingerprint_documents(make_documents_df(spark, texts.items()))
    ).collect()
    matched_bytes = texts[1].encode()[row.start :][: row.length]
    assert matched_bytes == texts[2].encode()[row.other_start :][: row.length]
    assert (
        matched_bytes in passage.encode()
        and row.length > len(passage.encode()) - 2 * ANCHOR_BYTES
    )


def test_edge_case_fingerprints_are_equal_iff_texts_are_equal(odd_documents):
    rows = fingerprint_documents(
        odd_documents.withColumn("copy", F.col("text")), ["copy"], ["size"]
    ).collect()
    assert sorted(row.doc_id for row in rows) == sorted(EDGE_CASE_TEXTS)
    pairs = {(EDGE_CASE_TEXTS[row.doc_id], row.fingerprint) for row in rows}
    assert (
        len(pairs)
        == len(set(EDGE_CASE_TEXTS.values()))
        == len({row.fingerprint for row in rows})
    )
    assert {(row.near_copy, row.size) for row in rows} == {(1.0, "own size")}


def test_empty_input(no_documents):
    assert fingerprint_documents(no_documents).collect() == []


def test_cli_writes_one_fingerprint_per_document(spark, tables, table_texts, target):
    main(["document_fingerprints", "--source", tables, "--output", target])
    fingerprints = dict(spark.read.parquet(target).collect())
    assert fingerprints.keys() == table_texts.keys()
    assert len(set(fingerprints.values())) == len(set(table_texts.values()))
