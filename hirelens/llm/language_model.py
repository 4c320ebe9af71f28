"""An n-gram language model backed by a log-frequency Bloom filter (Talbot and Osborne, 2007).

The filter does not store the n-grams themselves. Each count is quantised to a *level* on a logarithmic scale, and the
n-gram is inserted once for every level up to its own. A lookup probes successive levels until one misses. Quantised
counts are never underestimated, and each extra false-positive level is about a hundred times less likely than the last.

The filter is partitioned into blocks, each sized for the n-grams that hash to it, so it grows with the corpus at a
constant error rate. It is broadcast if its measured size is small enough. Otherwise the lookup keys are shuffled to the
blocks, which produces the same scores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.arrays import (
    GOLDEN_GAMMA,
    Lists,
    TextBuffer,
    compute_bloom_masks,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    split_batches_by_bytes,
)
from hirelens.llm.corpus import prepare_documents, materialize_and_clean_shuffle
from hirelens.llm.counting import RESPONSE_SCHEMA, Exchange, unpack

ORDER = 2
MAX_BROADCAST_BYTES = 192 * 1024 * 1024

# The filter is broadcast sequentially in up to this many parts, and text is scored in batches of this size.
BROADCAST_PARTS = 32
SCORING_BATCH_BYTES = 1024 * 1024

BITS_PER_ENTRY = 12
BYTES_PER_WORD = 6

# The minimum count of each level (from 1), and the decoded count of each level (from 0): its geometric midpoint.
LEVEL_LOWER_BOUNDS = np.unique(np.ceil(1.5 ** np.arange(100))).astype(np.int64)
LEVEL_COUNTS = np.concatenate(
    [
        [0],
        np.sqrt(LEVEL_LOWER_BOUNDS[:-1] * (LEVEL_LOWER_BOUNDS[1:] - 1.0)),
        LEVEL_LOWER_BOUNDS[-1:],
    ]
)

# Additive smoothing constant, applied to every word including the unknown word.
PSEUDO_COUNT = 0.5

# A context's maximum interpolation weight against lower orders, and the context count that gives half that weight.
CONTEXT_WEIGHT = 0.5
CONTEXT_PRIOR = 20

# The end-of-text token, also used as the context of a text's first word.
BOUNDARY_HASH = GOLDEN_GAMMA

BLOCK_SCHEMA = "block bigint, bits binary, words binary, counts binary, tokens bigint, quantised_tokens double"
SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
LOOKUP_RESULT_DTYPE = np.dtype([("level", np.uint8), ("count", np.int64)])


class TokenTotals(NamedTuple):
    """Training corpus totals: the exact token count, the sum of quantised counts and the vocabulary size."""

    tokens: int
    quantised_tokens: float
    vocabulary: int


class ModelBlock(NamedTuple):
    """The Bloom filter for one key range, plus that range's exact unigram counts for the baseline score."""

    bits: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def holding(cls, keys: np.ndarray, counts: np.ndarray) -> Self:
        """Build a block from sorted, distinct ``keys`` and their ``counts``."""
        levels = quantise(counts)
        is_unigram = _is_unigram(keys)
        block = cls(
            np.zeros(levels.sum() * BITS_PER_ENTRY // 64 + 1, np.uint64),
            keys[is_unigram],
            counts[is_unigram],
        )
        for level in range(1, levels.max(initial=0) + 1):
            np.bitwise_or.at(block.bits, *block._entries(keys, level))
            keys = keys[levels > level]
            levels = levels[levels > level]
        return block

    @classmethod
    def stored_as(cls, bits: bytes, words: bytes, counts: bytes) -> Self:
        """Deserialise a block from bytes. Empty input yields an empty block."""
        bits = np.frombuffer(bits or bytes(8), np.uint64)
        return cls(
            bits, np.frombuffer(words, np.uint64), np.frombuffer(counts, np.int64)
        )

    def answer(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's ``level`` in the filter and, for unigrams, the exact ``count``."""
        results = np.zeros(len(keys), LOOKUP_RESULT_DTYPE)
        hit_indices = np.arange(len(keys))
        for level in range(1, len(LEVEL_LOWER_BOUNDS) + 1):
            cell_indices, masks = self._entries(keys[hit_indices], level)
            hit_indices = hit_indices[self.bits[cell_indices] & masks == masks]
            if not hit_indices.size:
                break
            results["level"][hit_indices] = level
        if self.words.size:
            unigram_indices = np.flatnonzero(_is_unigram(keys))
            positions = np.searchsorted(self.words[:-1], keys[unigram_indices])
            results["count"][unigram_indices] = np.where(
                self.words[positions] == keys[unigram_indices],
                self.counts[positions],
                0,
            )
        return results

    def _entries(self, keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        return compute_bloom_masks(
            mix64(keys + np.uint64(level * int(GOLDEN_GAMMA) % 2**64)), len(self.bits)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``blocks`` is a materialized :data:`BLOCK_SCHEMA` table that takes ``size`` bytes in memory."""

    blocks: DataFrame
    block_cnt: int
    size: int
    order: int
    totals: TokenTotals


def quantise(counts: np.ndarray) -> np.ndarray:
    """Map each count to its log-scale level."""
    return np.searchsorted(LEVEL_LOWER_BOUNDS, counts, "right")


def train_language_model(rows: DataFrame, order: int = ORDER) -> LanguageModel:
    """Count all n-grams of up to ``order`` tokens in the documents and insert them into a log-frequency Bloom filter.

    Text is split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Tokens are identified by a
    63-bit hash. Invalid rows are handled as in :func:`~hirelens.llm.corpus.prepare_documents`. With no documents, the
    vocabulary contains only the unknown word and every text scores 0.
    """
    documents = prepare_documents(rows)
    exchange = Exchange.fitting(documents, BYTES_PER_WORD / max(order - 1, 1))

    def extract_ngrams(chunk: pa.Table) -> Lists:
        keys = _compute_ngram_keys(chunk, order)
        return keys.where(keys.values > 0)

    def build_block(partial_counts: pa.Table) -> pa.Table:
        block = ModelBlock.holding(*exchange.totals(partial_counts)[:2])
        serialized = {
            name: [values.tobytes()] for name, values in block._asdict().items()
        }
        totals = {
            "tokens": [block.counts.sum()],
            "quantised_tokens": [LEVEL_COUNTS[quantise(block.counts)].sum()],
        }
        return pa.table({"block": partial_counts["block"][:1], **serialized, **totals})

    blocks = materialize_and_clean_shuffle(
        exchange.count(documents, extract_ngrams)
        .groupBy("block")
        .applyInArrow(build_block, BLOCK_SCHEMA)
    )
    size = "octet_length(bits) + octet_length(words) + octet_length(counts)"
    sum_exprs = (size, "tokens", "round(quantised_tokens)", "octet_length(words) DIV 8")
    size, *totals = blocks.selectExpr(
        *(f"zeroifnull(sum({expr}))" for expr in sum_exprs)
    ).first()
    return LanguageModel(blocks, exchange.blocks, size, order, TokenTotals(*totals))


def score_documents(
    rows: DataFrame,
    model: LanguageModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary), ``base_score`` and ``score``.

    Both scores are log10 probabilities of the full text. ``base_score`` is a unigram score from exact counts. ``score``
    uses only the filter, and interpolates each higher order with a weight that grows with the context count. An empty
    text has only the end-of-text token; invalid rows are handled as in :func:`~hirelens.llm.corpus.prepare_documents`.
    """
    documents = prepare_documents(rows)
    if model.size <= max_broadcast_bytes:
        return _score_by_broadcast(documents, model)
    return _score_by_shuffle(documents, model)


def _score_by_broadcast(documents: DataFrame, model: LanguageModel) -> DataFrame:
    block_rows = model.blocks.select("block", *ModelBlock._fields).toLocalIterator()
    broadcasts = {}
    while part := {
        block_id: data
        for block_id, *data in islice(
            block_rows, math.ceil(model.block_cnt / BROADCAST_PARTS)
        )
    }:
        broadcasts |= dict.fromkeys(
            part, documents.sparkSession.sparkContext.broadcast(part)
        )
    exchange = Exchange(1, model.block_cnt)
    order = model.order
    totals = model.totals

    def load_block(block_id: int) -> ModelBlock:
        return ModelBlock.stored_as(
            *(
                broadcasts[block_id].value[block_id]
                if block_id in broadcasts
                else [b""] * 3
            )
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, size=SCORING_BATCH_BYTES):
            chunk = pa.Table.from_batches([batch])
            keys = _compute_ngram_keys(chunk, order)
            unique_keys, inverse = np.unique(keys.values, return_inverse=True)
            block_ids, keys_by_block = exchange.by_block(unique_keys)
            results = [
                load_block(block_id).answer(block_keys)
                for block_id, block_keys in zip(block_ids, keys_by_block, strict=True)
            ]
            yield from _score_chunk(
                chunk, keys, np.concatenate(results)[inverse], order, totals
            ).to_batches()

    return documents.mapInArrow(score_batches, SCORE_SCHEMA)


def _score_by_shuffle(documents: DataFrame, model: LanguageModel) -> DataFrame:
    exchange = replace(
        Exchange.fitting(documents, BYTES_PER_WORD), blocks=model.block_cnt
    )
    chunked = exchange.chunked(documents, "doc_id")
    compute_keys = partial(_compute_ngram_keys, order=model.order)

    def probe_block(block_requests: pa.Table, block_rows: pa.Table) -> pa.Table:
        block = ModelBlock.stored_as(
            *(b"".join(block_rows[name].to_pylist()) for name in ModelBlock._fields)
        )
        return exchange.reply(
            block_requests, block.answer(unpack(block_requests["keys"], np.uint64))
        )

    # When scoring far more text than the model was trained on, replicate each block to spread the lookup load.
    n_replicas = math.ceil(exchange.chunks / model.block_cnt / 8)
    blocks = model.blocks.withColumn(
        "copy", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_replicas - 1)))
    )
    compute_scores = partial(_score_chunk, order=model.order, totals=model.totals)

    def lookup_keys(partial_counts: DataFrame) -> DataFrame:
        requests = partial_counts.selectExpr(
            "chunk", "block", "keys", f"chunk % {n_replicas} AS copy"
        )
        cogrouped = requests.groupBy("block", "copy").cogroup(
            blocks.groupBy("block", "copy")
        )
        return cogrouped.applyInArrow(probe_block, RESPONSE_SCHEMA)

    def materialize_scores(chunks: DataFrame) -> DataFrame:
        return materialize_and_clean_shuffle(
            exchange.use_answers(
                chunks,
                compute_keys,
                lookup_keys,
                LOOKUP_RESULT_DTYPE,
                compute_scores,
                SCORE_SCHEMA,
            )
        )

    # Shuffled requests and responses use more disk than the text itself, so score half of the chunks at a time.
    is_first_half = F.col("chunk") < exchange.chunks / 2
    return materialize_scores(chunked.where(is_first_half)).union(
        materialize_scores(chunked.where(~is_first_half))
    )


def _is_unigram(keys: np.ndarray) -> np.ndarray:
    return keys & 1 == 1


def _compute_ngram_keys(chunk: pa.Table, order: int) -> Lists:
    """Hash the ``order`` n-grams ending at each token of each text. Unigram keys are odd; 0 marks a missing n-gram."""

    def hash_batch(batch: pa.RecordBatch) -> Lists:
        words = TextBuffer.of(batch["text"]).words()
        keys = [np.insert(words.values, words.bounds[1:], BOUNDARY_HASH) | 1]
        positions = concat_ranges(0, words.sizes + 1)
        for n in range(2, order + 1):
            # The previous text's end-of-text token doubles as this text's start token.
            keys.append(
                np.where(
                    positions >= n - 2,
                    mix64(np.roll(keys[-1], 1) * GOLDEN_GAMMA + keys[0]) << 1,
                    0,
                )
            )
        return Lists(
            np.stack(keys, axis=1).ravel(), order * lengths_to_offsets(words.sizes + 1)
        )

    return Lists.joined(map(hash_batch, split_batches_by_bytes(chunk.to_batches())))


def _score_chunk(
    chunk: pa.Table, keys: Lists, answers: np.ndarray, order: int, totals: TokenTotals
) -> pa.Table:
    """Compute :data:`SCORE_SCHEMA` rows for ``chunk`` from ``answers``, the lookup results for its n-gram ``keys``."""
    n_tokens = keys.sizes // order
    doc_starts = keys.bounds[:-1] // order
    positions = concat_ranges(0, n_tokens)
    answers = answers.reshape(-1, order)
    smoothing = PSEUDO_COUNT * (totals.vocabulary + 1)

    counts = LEVEL_COUNTS[answers["level"][:, 0]]
    probabilities = (counts + PSEUDO_COUNT) / (totals.quantised_tokens + smoothing)
    for n in range(2, order + 1):
        context_counts = np.where(positions >= n - 2, np.roll(counts, 1), 0)
        # An n-gram cannot be more frequent than its prefix or suffix, which rules out most false positives.
        counts = np.minimum(
            LEVEL_COUNTS[answers["level"][:, n - 1]], np.minimum(counts, context_counts)
        )
        probabilities += (
            CONTEXT_WEIGHT
            * (counts - context_counts * probabilities)
            / (context_counts + CONTEXT_PRIOR)
        )

    exact_counts = answers["count"][:, 0]
    return pa.table(
        {
            "doc_id": chunk["doc_id"],
            "n_tokens": n_tokens,
            "n_known": np.add.reduceat(exact_counts > 0, doc_starts, dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10((exact_counts + PSEUDO_COUNT) / (totals.tokens + smoothing)),
                doc_starts,
            ),
            "score": np.add.reduceat(
                np.log10(np.minimum(probabilities, 1)), doc_starts
            ),
        }
    )
