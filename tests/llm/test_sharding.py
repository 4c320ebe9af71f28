"""Tests for sharding by balanced label propagation."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from hirelens.llm.queries import document_shards
from hirelens.llm.sharding import compute_move_quotas, shard_documents, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text


def validate_and_get_shard_sizes(rows: list, texts: dict[int, str]) -> list[int]:
    """Assert that each document is assigned exactly once and slots are contiguous. Return shard sizes in bytes."""
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(
        (k, len(t.encode()) + 1) for k, t in texts.items()
    )
    next_slot, shard_sizes = Counter(), Counter()
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == next_slot[row.shard]
        next_slot[row.shard] += 1
        shard_sizes[row.shard] += row.size
    return [shard_sizes[shard] for shard in sorted(shard_sizes)]


def test_move_quotas_allow_swaps_and_split_spare_capacity():
    requested_moves = np.array([[0, 10, 30], [4, 0, 10], [0, 0, 0]])
    assert compute_move_quotas(requested_moves, np.array([-5, 0, 20])).tolist() == [
        [0, 4, 15],
        [4, 0, 5],
        [0, 0, 0],
    ]


def test_shards_are_balanced_and_colocate_exact_duplicates(spark, tables, table_texts):
    rows = document_shards(spark, tables).collect()
    shard_sizes = validate_and_get_shard_sizes(rows, table_texts)
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.02 * min(shard_sizes)
    shards_by_text = defaultdict(set)
    for row in rows:
        text = table_texts[row.doc_id]
        assert (row.text_crc32, row.law, row.grown_shard) == (
            zlib.crc32(text.encode()),
            "bytes",
            None,
        )
        shards_by_text[text].add(row.shard)
    assert len(shards_by_text) < len(rows) and all(
        len(shards) == 1 for shards in shards_by_text.values()
    )


def test_colocates_communities_when_all_shards_are_full(spark):
    rng = random.Random(3)
    texts = {doc_id: f"text {doc_id:04}" for doc_id in range(400)}
    edges = [(a, rng.randrange(a % 4, 400, 4)) for a in texts for _ in range(8)]
    dirty_edges_df = spark.createDataFrame(
        [*edges, (None, 1), (1, 999)], "a int, b int"
    )
    rows = shard_documents(
        make_documents_df(spark, texts.items()), dirty_edges_df, shards=4, max_steps=6
    ).collect()
    assert validate_and_get_shard_sizes(rows, texts) == [1000] * 4
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.3 * len(edges)


def test_splits_group_that_exceeds_shard_capacity(spark):
    texts = {doc_id: generate_text(max(doc_id, 100), 20) for doc_id in range(300)}
    rows = shard_documents(
        make_documents_df(spark, texts.items()), max_steps=1
    ).collect()
    shard_sizes = validate_and_get_shard_sizes(rows, texts)
    assert max(shard_sizes) - min(shard_sizes) <= 2 * max(row.size for row in rows)
    assert max(Counter(row.shard for row in rows if row.doc_id <= 100).values()) >= 30


def test_assigns_and_writes_edge_case_documents(spark, odd_documents, target):
    assignment_df = shard_documents(odd_documents)
    rows = assignment_df.collect()
    validate_and_get_shard_sizes(rows, EDGE_CASE_TEXTS)
    write_shards(odd_documents, assignment_df, target)
    written_rows = (
        spark.read.parquet(target).select("doc_id", "shard", "slot").collect()
    )
    assert sorted(written_rows) == sorted(
        (row.doc_id, row.shard, row.slot) for row in rows
    )


def test_handles_empty_input(no_documents):
    assert shard_documents(no_documents).collect() == []
