"""Corpus-wide counting of hashed keys, such as shingles, with per-key results routed back to each document.

A corpus has about as many of these keys as words, so one row per key would take several times its size. Instead,
documents are hash-partitioned into *chunks* and the hash space is range-partitioned into *blocks*, both of bounded
size. A chunk sends each block one packed row of distinct keys and partial counts, and receives one response row in the
same key order. This pre-aggregation limits skew: even a hot key reaches its block only once per chunk.

With millions of chunks, a hot key would still be sent millions of times, and each row would shrink to a single key. At
that scale aggregation has two levels: chunks are grouped into *teams*, whose intermediate aggregators (*relays*) each
sum one hash range for the team and forward the responses back. This bounds the fan-in and fan-out of every chunk, relay
and block to about the square root of the number of chunks.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Protocol, Self, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.arrays import (
    Lists,
    lengths_to_offsets,
    mark_run_starts,
    split_batches_by_bytes,
)
from hirelens.llm.corpus import count_text_bytes

CHUNK_BYTES = 4 * 1024 * 1024
BLOCK_KEYS = 1_500_000

# Up to this many chunks, rows hold enough keys for a direct shuffle to be cheaper than two-level aggregation.
MAX_DIRECT_CHUNKS = 16_384

PARTIAL_COUNTS_SCHEMA = "chunk bigint, block bigint, keys binary, counts binary"
RESPONSE_SCHEMA = "chunk bigint, block bigint, answers binary"


class HasKeys(Protocol):
    """A parsed chunk. ``values`` holds its keys: uniformly distributed 64-bit hashes, including duplicates."""

    values: np.ndarray


Parsed = TypeVar("Parsed", bound=HasKeys)
ChunkParser = Callable[[pa.Table], Parsed]

# Builds a chunk's output rows from the chunk, its parsed form and the lookup result for each of its keys.
ChunkProcessor = Callable[[pa.Table, Parsed, np.ndarray], pa.Table]

# The block-side lookup: maps all partial count rows to their response rows.
KeyLookup = Callable[[DataFrame], DataFrame]


class KeyCounts(NamedTuple):
    """Merged partial counts: distinct keys (``values``), their ``counts`` and the inverse indices (``places``)."""

    values: np.ndarray
    counts: np.ndarray
    places: np.ndarray


@dataclass(frozen=True)
class Exchange:
    """The shuffle layout for a corpus: the number of chunks, blocks and teams, if any. Each team has ``teams`` relays.

    With ``is_narrow``, only 32 bits of each key are sent to its block. This halves the shuffle volume, but about one
    key in 3,000 collides and shares its count with another, regardless of corpus size.
    """

    chunks: int
    blocks: int
    is_narrow: bool = False
    teams: int = 0

    @classmethod
    def fitting(
        cls, texts: DataFrame, bytes_per_key: float, is_narrow: bool = False
    ) -> Self:
        """Size an exchange for the ``text`` column, assuming about one key per ``bytes_per_key`` bytes."""
        total_bytes = count_text_bytes(texts) + 1
        n_chunks = math.ceil(total_bytes / CHUNK_BYTES)
        n_blocks = math.ceil(total_bytes / bytes_per_key / BLOCK_KEYS)
        return cls(
            n_chunks,
            n_blocks,
            is_narrow,
            math.ceil(math.sqrt(n_chunks)) if n_chunks > MAX_DIRECT_CHUNKS else 0,
        )

    def chunked(self, texts: DataFrame, *ids: str) -> DataFrame:
        """Add a ``chunk`` column to ``texts`` by hashing the ``ids`` columns."""
        return texts.withColumn("chunk", F.pmod(F.xxhash64(*ids), F.lit(self.chunks)))

    def by_block(self, keys: np.ndarray) -> tuple[np.ndarray, Lists]:
        """Group the sorted ``keys`` by block, returning the block ids and the keys in each block."""
        block_ids = self._block_of(keys).astype(np.int64)
        block_starts = np.flatnonzero(mark_run_starts(block_ids))
        return block_ids[block_starts], Lists(keys, np.append(block_starts, len(keys)))

    def count(self, texts: DataFrame, parse: ChunkParser) -> DataFrame:
        """Compute partial counts map-side. This avoids shuffling ``texts``, but responses cannot be routed back."""
        sender = self._team if self.teams else self

        def count_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches, size=CHUNK_BYTES):
                yield from sender._tally(
                    parse(pa.Table.from_batches([batch])).values
                ).to_batches()

        # A retried task may split its batches differently, so all batches of a partition go to the same team.
        partial_counts = texts.select("text").mapInArrow(
            count_batches, PARTIAL_COUNTS_SCHEMA
        )
        return (
            self._relayed(self._at_relays(partial_counts, F.spark_partition_id()))
            if self.teams
            else partial_counts
        )

    def totals(self, partial_counts: pa.Table) -> KeyCounts:
        """Sum a block's ``partial_counts`` by key."""
        keys, inverse = np.unique(
            unpack(partial_counts["keys"], self._sent_type), return_inverse=True
        )
        return KeyCounts(
            keys,
            np.bincount(
                inverse, unpack(partial_counts["counts"], self._count_type)
            ).astype(np.int64),
            inverse,
        )

    def reply(self, partial_counts: pa.Table, results: np.ndarray) -> pa.Table:
        """Pack ``results``, one per key in ``partial_counts``, into :data:`RESPONSE_SCHEMA` rows."""
        offsets = (
            lengths_to_offsets(pc.binary_length(partial_counts["keys"]).to_numpy())
            // self._sent_type.itemsize
        )
        return partial_counts.select(["chunk", "block"]).append_column(
            "answers", Lists(results, offsets).packed()
        )

    def use_answers(
        self,
        chunked: DataFrame,
        parse: ChunkParser,
        lookup: KeyLookup,
        result_dtype: DTypeLike,
        process: ChunkProcessor,
        schema: str,
    ) -> DataFrame:
        """Run ``lookup`` on the keys of every chunk, then ``process`` the results into rows of ``schema``."""
        if not self.teams:
            return self._delivered(
                chunked,
                parse,
                lookup(self._tallies(chunked, parse)),
                result_dtype,
                process,
                schema,
            )
        team_exchange = self._team

        def forward_results(
            relay_rows: pa.Table, key_counts: KeyCounts, results: np.ndarray
        ) -> pa.Table:
            return team_exchange.reply(
                relay_rows.drop_columns("chunk").rename_columns({"sender": "chunk"}),
                results[key_counts.places],
            )

        relay_counts = self._at_relays(
            team_exchange._tallies(chunked, parse), F.col("chunk")
        )
        responses = lookup(self._relayed(relay_counts))
        responses = self._delivered(
            relay_counts,
            team_exchange.totals,
            responses,
            result_dtype,
            forward_results,
            RESPONSE_SCHEMA,
        )
        return team_exchange._delivered(
            chunked, parse, responses, result_dtype, process, schema
        )

    def use_frequencies(
        self,
        chunked: DataFrame,
        parse: ChunkParser,
        process: ChunkProcessor,
        schema: str,
    ) -> DataFrame:
        """Call :meth:`use_answers` with a lookup that returns each key's corpus-wide frequency bucket.

        The bucket is 0 for a key that occurs once, and increases by four each time the count doubles.
        """

        def bucket_counts(partial_counts: pa.Table) -> pa.Table:
            _, counts, inverse = self.totals(partial_counts)
            return self.reply(
                partial_counts, np.ceil(4 * np.log2(counts)).astype(np.uint8)[inverse]
            )

        def lookup_frequencies(partial_counts: DataFrame) -> DataFrame:
            return partial_counts.groupBy("block").applyInArrow(
                bucket_counts, RESPONSE_SCHEMA
            )

        return self.use_answers(
            chunked, parse, lookup_frequencies, np.uint8, process, schema
        )

    def _tally(
        self, keys: np.ndarray, chunk: int = 0, weights: np.ndarray | None = None
    ) -> pa.Table:
        """Build one :data:`PARTIAL_COUNTS_SCHEMA` row per block, with its sorted distinct ``keys`` and their counts."""
        if weights is None:
            keys, counts = np.unique(self._as_told_apart(keys), return_counts=True)
        else:
            keys, inverse = np.unique(self._as_told_apart(keys), return_inverse=True)
            counts = np.bincount(inverse, weights)
        block_ids, keys = self.by_block(keys)
        return pa.table(
            {
                "chunk": np.full(len(block_ids), chunk),
                "block": block_ids,
                "keys": Lists(
                    keys.values.astype(self._sent_type, copy=False), keys.bounds
                ).packed(),
                "counts": Lists(counts.astype(self._count_type), keys.bounds).packed(),
            }
        )

    def _tallies(self, chunked: DataFrame, parse: ChunkParser) -> DataFrame:
        def count_chunk_keys(chunk: pa.Table) -> pa.Table:
            return self._tally(parse(chunk).values, chunk["chunk"][0].as_py())

        return chunked.groupBy("chunk").applyInArrow(
            count_chunk_keys, PARTIAL_COUNTS_SCHEMA
        )

    def _at_relays(self, partial_counts: DataFrame, sender: Column) -> DataFrame:
        """Record each row's ``sender`` and set ``chunk`` to its relay id, since blocks treat relays as chunks."""
        return partial_counts.withColumns(
            {
                "sender": sender,
                "chunk": F.col("block") * self.teams + sender % self.teams,
            }
        )

    def _relayed(self, relay_counts: DataFrame) -> DataFrame:
        def merge_relay_counts(relay_rows: pa.Table) -> pa.Table:
            key_counts = self._team.totals(relay_rows)
            return self._tally(
                key_counts.values, relay_rows["chunk"][0].as_py(), key_counts.counts
            )

        return relay_counts.groupBy("chunk").applyInArrow(
            merge_relay_counts, PARTIAL_COUNTS_SCHEMA
        )

    def _delivered(
        self,
        chunked: DataFrame,
        parse: ChunkParser,
        responses: DataFrame,
        result_dtype: DTypeLike,
        process: ChunkProcessor,
        schema: str,
    ) -> DataFrame:
        def process_chunk(chunk: pa.Table, chunk_responses: pa.Table) -> pa.Table:
            parsed = parse(chunk)
            _, inverse = np.unique(
                self._as_told_apart(parsed.values), return_inverse=True
            )
            return process(
                chunk,
                parsed,
                unpack(chunk_responses.sort_by("block")["answers"], result_dtype)[
                    inverse
                ],
            )

        responses = responses.withColumnRenamed("chunk", "asking_chunk")
        return (
            chunked.groupBy("chunk")
            .cogroup(responses.groupBy("asking_chunk"))
            .applyInArrow(process_chunk, schema)
        )

    @property
    def _team(self) -> "Exchange":
        """The first-level exchange within a team, where the relays act as blocks."""
        return Exchange(math.ceil(self.chunks / self.teams), self.teams)

    @property
    def _count_type(self) -> np.dtype:
        return np.dtype(np.uint64 if self.teams else np.uint32)

    @property
    def _sent_type(self) -> np.dtype:
        return np.dtype(np.uint32 if self.is_narrow else np.uint64)

    def _block_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> 32) * np.uint64(self.blocks) >> 32

    def _as_told_apart(self, keys: np.ndarray) -> np.ndarray:
        """Normalise ``keys``: if ``is_narrow``, replace the upper 32 bits with those of the block's lower bound."""
        if not self.is_narrow:
            return keys
        return (
            (self._block_of(keys) << 32) + (self.blocks - 1)
        ) // self.blocks << 32 | keys & 0xFFFFFFFF


def unpack(column: pa.ChunkedArray, dtype: DTypeLike) -> np.ndarray:
    """Decode a packed binary ``column`` into one flat array of ``dtype``, in row order."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
