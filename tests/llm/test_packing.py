"""Tests for tokenization and sequence packing."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hirelens.llm.packing import assemble_sequences, place_pieces, plan_packing
from hirelens.llm.queries import (
    TOKENIZER_FILE,
    packed_documents,
    build_packing_manifest,
)
from hirelens.llm.tokens import tokenize_into_pieces
from tests.llm.brute_force import packed_sequence_lengths
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text


def tokenize_texts(
    texts: dict[int, str], tokenizer_file: str = TOKENIZER_FILE
) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    encodings = tokenizer.encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    return {
        doc_id: [*encoding.ids, 1]
        for doc_id, encoding in zip(texts, encodings, strict=True)
    }


def validate_and_get_sequence_lengths(
    manifest: list, texts: dict[int, str]
) -> list[int]:
    """Assert that ``manifest`` packs every piece of ``texts`` without gaps, and return the sorted sequence lengths."""
    expected_pieces = [
        (
            doc_id,
            start // 4096,
            start,
            len(piece),
            zlib.crc32(np.array(piece, "<u4").tobytes()),
        )
        for doc_id, token_ids in tokenize_texts(texts).items()
        for start in range(0, len(token_ids), 4096)
        for piece in [token_ids[start : start + 4096]]
    ]
    assert sorted(row[:5] for row in manifest) == sorted(expected_pieces)
    sequence_lengths = defaultdict(int)
    for row in sorted(manifest, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@given(st.lists(st.integers(1, 30), max_size=80))
def test_packing_plan_matches_brute_force(lengths):
    sequence_lengths = defaultdict(int)
    placed_counts = Counter()
    for (
        length,
        first_rank,
        num_pieces,
        first_sequence_id,
        pieces_per_sequence,
        offset,
    ) in plan_packing(Counter(lengths), 30):
        assert first_rank == placed_counts[length]
        placed_counts[length] += num_pieces
        for sequence_id in range(
            first_sequence_id, first_sequence_id + num_pieces // pieces_per_sequence
        ):
            assert sequence_lengths[sequence_id] == offset
            sequence_lengths[sequence_id] += pieces_per_sequence * length
    assert placed_counts == Counter(lengths)
    assert sorted(sequence_lengths.values()) == packed_sequence_lengths(lengths, 30)


def test_packing_plan_stays_small_for_large_piece_counts():
    assert (
        len(plan_packing({length: 10**10 // length for length in range(1, 4097)}, 4096))
        < 50_000
    )


def test_query_packs_sequences_with_high_utilization(spark, tables, table_texts):
    manifest = packed_documents(spark, tables).collect()
    sequence_lengths = validate_and_get_sequence_lengths(manifest, table_texts)
    assert sequence_lengths == packed_sequence_lengths(
        [row.length for row in manifest], 4096
    )
    assert sum(sequence_lengths) > 0.99 * 4096 * len(sequence_lengths)


def test_edge_case_rows(odd_documents):
    assert (
        max(
            validate_and_get_sequence_lengths(
                build_packing_manifest(odd_documents).collect(), EDGE_CASE_TEXTS
            )
        )
        == 4096
    )


def test_empty_input(no_documents):
    assert build_packing_manifest(no_documents).collect() == []


def test_documents_round_trip_through_packed_sequences(spark):
    texts = {doc_id: generate_text(doc_id, doc_id) + "  \n" for doc_id in range(40)}
    tokenizer_file = "byte_bpe_50k.json"
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, texts.items()),
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file),
        1,
        64,
    )
    placed_df = place_pieces(pieces_df, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(placed_df).collect()
    }
    unpacked_tokens = defaultdict(list)
    for row in sorted(placed_df.collect()):
        unpacked_tokens[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert unpacked_tokens == tokenize_texts(texts, tokenizer_file)


def test_rejects_piece_longer_than_sequence_capacity(spark):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        place_pieces(spark.sql("VALUES (1, 0, 9) AS pieces(doc_id, piece, length)"), 8)
