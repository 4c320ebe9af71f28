"""Tokenize documents and split their token ids into pieces of bounded length."""

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hirelens.llm.arrays import (
    Lists,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_bytes,
)
from hirelens.llm.corpus import prepare_documents

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Bytes of text whose distinct words are looked up in one batch, and limits for the per-worker word cache.
BATCH_BYTES = 4 * 1024 * 1024
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_LENGTH = 32

# Bytes of text and number of words per tokenizer call. The tokenizer uses far more memory than its input.
ENCODE_CALL_BYTES = 256 * 1024
ENCODE_CALL_WORDS = 4096


def tokenize_into_pieces(
    df: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_length: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the result into pieces of at most ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (packed as little-endian uint32). Empty text yields a single piece containing ``eos_id``; other edge cases are
    handled by :func:`~hirelens.llm.corpus.prepare_documents`.

    ``tokenizer_file`` uses the ``tokenizers`` library format and is read on the driver. Set ``by_word`` if the
    tokenizer splits on whitespace and discards it: the ids are identical, but each distinct word is encoded once and
    reused across many documents.
    """
    definition = df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition.value)
        for batch in split_batches_by_bytes(
            batches, size=BATCH_BYTES if by_word else ENCODE_CALL_BYTES
        ):
            ids = (
                encoder.word_by_word(batch["text"])
                if by_word
                else encoder.whole(batch["text"])
            )
            yield _pieces(
                batch["doc_id"],
                Lists(ids.values.to_numpy(), ids.offsets.to_numpy()),
                eos_id,
                max_length,
            )
            pa.default_memory_pool().release_unused()

    return prepare_documents(df).mapInArrow(tokenize_batches, PIECE_SCHEMA)


class _CachingEncoder:
    """A tokenizer that caches token ids by word. The Arrow-backed cache uses about 35 bytes per word."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known = pa.schema(
            {"word": pa.string(), "ids": TOKEN_IDS_TYPE}
        ).empty_table()

    def whole(self, texts: pa.Array) -> pa.Array:
        encodings = self.tokenizer.encode_batch_fast(
            texts.to_numpy(False).tolist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)

    def word_by_word(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = word_lists.flatten().dictionary_encode()
        ids_per_word = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        doc_offsets = ids_per_word.offsets.take(
            lengths_to_offsets(word_lists.value_lengths().to_numpy())
        )
        return pa.ListArray.from_arrays(doc_offsets, ids_per_word.values)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids for ``words``, which must be distinct, encoding any cache misses."""
        indices = pc.index_in(self.known["word"], words)
        cached_ids = self.known["ids"].filter(indices.is_valid())
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        ids = [
            self.whole(new_words[i : i + ENCODE_CALL_WORDS])
            for i in range(0, len(new_words), ENCODE_CALL_WORDS)
        ]
        if len(self.known) < MAX_CACHED_WORDS:
            new_entries = pa.table(
                {"word": new_words, "ids": pa.chunked_array(ids, TOKEN_IDS_TYPE)}
            )
            new_entries = new_entries.filter(
                pc.less_equal(pc.binary_length(new_words), MAX_CACHED_WORD_LENGTH)
            )
            self.known = pa.concat_tables([self.known, new_entries.combine_chunks()])
        return pa.concat_arrays([*cached_ids.chunks, *ids]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return the worker's cached encoder, with parallelism disabled because Spark allocates one core per task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _CachingEncoder(definition)


def _pieces(
    doc_ids: pa.Array, token_ids: Lists, eos_id: int, max_length: int
) -> pa.RecordBatch:
    doc_lengths = token_ids.sizes.astype(np.int64) + 1
    piece_counts = -(-doc_lengths // max_length)
    piece_indices = concat_ranges(0, piece_counts)
    piece_lengths = np.minimum(
        np.repeat(doc_lengths, piece_counts) - piece_indices * max_length, max_length
    )
    ids_with_eos = np.insert(token_ids.values, token_ids.bounds[1:], eos_id).astype(
        "<u4", copy=False
    )
    return pa.record_batch(
        {
            "doc_id": np.repeat(doc_ids.to_numpy(), piece_counts),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": piece_lengths,
            "ids": Lists(ids_with_eos, lengths_to_offsets(piece_lengths)).packed(),
        }
    )
