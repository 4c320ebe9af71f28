"""NumPy helpers for vectorized text processing within a task: byte buffers, tokenization and 64-bit hashing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed at a time, small enough for the working arrays to fit in the CPU cache.
SUB_BATCH_BYTES = 256 * 1024

BLOOM_BITS_PER_PROBE = 5

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Table for ``bytes.translate`` that maps ASCII whitespace to spaces and lowercases A-Z.
WHITESPACE_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit ``values``."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def compute_bloom_masks(
    hashes: np.ndarray, num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and bit mask of each hash for a Bloom filter with ``num_blocks`` 64-bit blocks.

    All bits of an entry are in the same block, so a probe needs only one memory read.
    """
    masks = np.zeros(len(hashes), np.uint64)
    for bit in range(BLOOM_BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> 6 * bit & 63)
    return ((hashes >> 32) * np.uint64(num_blocks) >> 32).astype(np.int64), masks


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given ``lengths``, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first value and every value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SUB_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` at row boundaries into sub-batches with about ``size`` bytes in ``column``."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy() + 1)[
            :-1
        ]
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(offsets // size)), len(batch)]
        ):
            yield batch[start:end]


@dataclass(frozen=True)
class TextBuffer:
    """Texts concatenated into the byte buffer ``data``, each with a space on either side."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | list[bytes]) -> Self:
        """Build a buffer from the UTF-8 bytes of ``texts``, which must not contain nulls."""
        texts = (
            texts
            if isinstance(texts, list)
            else texts.cast(pa.large_binary()).to_pylist()
        )
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        return cls(
            b" ".join([b"", *texts, b" " * 8]),
            lengths_to_offsets(lengths + 1)[:-1] + 1,
            lengths,
        )

    @property
    def octets(self) -> np.ndarray:
        """A view of the eight bytes starting at each position as a little-endian uint64."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

    def rows_at(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Return a matrix of the ``width`` bytes at each position. Positions may be up to ``width`` out of bounds."""
        padded = np.frombuffer(bytes(width) + self.data + bytes(width), np.uint8)
        return np.lib.stride_tricks.sliding_window_view(padded, width)[
            positions + width
        ]

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains or immediately precedes each position."""
        return np.maximum(np.searchsorted(self.starts, positions, "right") - 1, 0)

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hash each non-empty byte range. The hash depends only on the bytes in the range."""
        lengths = np.broadcast_to(lengths, starts.shape)
        leading_chunks = (lengths - 1) >> 3
        unused_bits = ((-lengths & 7) << 3).astype(np.uint64)
        hashes = (
            mix64(self.octets[starts + 8 * leading_chunks] << unused_bits)
            + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        if (long_indices := np.flatnonzero(leading_chunks)).size:
            counts = leading_chunks[long_indices]
            chunk_ids = concat_ranges(0, counts)
            chunks = (
                self.octets[np.repeat(starts[long_indices], counts) + 8 * chunk_ids]
                + (chunk_ids + 1).astype(np.uint64) * GOLDEN_GAMMA
            )
            hashes[long_indices] += np.add.reduceat(
                mix64(chunks), lengths_to_offsets(counts)[:-1]
            )
        return mix64(hashes)

    def words(self, translation: bytes = WHITESPACE_TRANSLATION) -> "Lists":
        """Return the word hashes of each text after applying ``translation`` and splitting on spaces."""
        translated = TextBuffer(
            self.data.translate(translation), self.starts, self.lengths
        )
        starts, lengths, bounds = translated._runs_between_blanks()
        return Lists(translated.hashes(starts, lengths), bounds)

    def word_lengths(self) -> "Lists":
        """Return the byte length of each whitespace-delimited word in each text."""
        translated = TextBuffer(
            self.data.translate(WHITESPACE_TRANSLATION), self.starts, self.lengths
        )
        return Lists(*translated._runs_between_blanks()[1:])

    def _runs_between_blanks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and length of each space-delimited word, and the bounds that group the words by text."""
        is_space = np.frombuffer(self.data, np.uint8) == ord(" ")
        edges = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts = edges[::2].copy()
        return (
            starts,
            edges[1::2] - starts,
            np.append(np.searchsorted(starts, self.starts), len(starts)),
        )


@dataclass(frozen=True)
class Lists:
    """A ragged array with one list of numbers per text. List ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable[Self]) -> Self:
        """Concatenate one or more ragged arrays."""
        values, sizes = zip(*((part.values, part.sizes) for part in parts), strict=True)
        return cls(np.concatenate(values), lengths_to_offsets(np.concatenate(sizes)))

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` per list. ``terms`` must have one element per value."""
        return np.diff(lengths_to_offsets(terms)[self.bounds])

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter each list to the values where ``mask`` is true."""
        return Lists(self.values[mask], lengths_to_offsets(mask)[self.bounds])

    def grams(self, n: int) -> "Lists":
        """Return the Karp-Rabin hash of every n-gram in each list."""
        hashes = self.values.copy()
        for step in range(1, n):
            hashes *= GOLDEN_GAMMA
            hashes[:-step] += self.values[step:]
        counts = np.maximum(self.sizes - (n - 1), 0)
        return Lists(
            mix64(hashes[concat_ranges(self.bounds[:-1], counts)]),
            lengths_to_offsets(counts),
        )

    def distinct(self) -> "Lists":
        """Return a copy with each list sorted and deduplicated."""
        sorted_lists = Lists(self.values.copy(), self.bounds)
        for values in sorted_lists:
            values.sort()
        is_first_occurrence = mark_run_starts(sorted_lists.values)
        is_first_occurrence[self.bounds[:-1][self.sizes > 0]] = True
        return sorted_lists.where(is_first_occurrence)

    def to_arrow(self) -> pa.ListArray:
        """Convert the lists to an Arrow column of type ``array<bigint>``."""
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values.astype(np.int64)
        )

    def packed(self) -> pa.BinaryArray:
        """Serialize the lists to an Arrow binary column containing the raw bytes of their values."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values.tobytes())]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
