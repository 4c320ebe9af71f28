"""Document fingerprints from closed syncmers (Edgar, 2021).

A k-mer (a window of ``k`` bytes) is a closed syncmer, or *anchor*, if its smallest 8-byte s-mer by hash is its first or
last. Selection is context-free, so a passage has the same anchors at any position, and an edit only changes the anchors
it overlaps. Any ``k - 8`` consecutive k-mers include an anchor. Since the text is padded at both ends, every byte is
covered by an anchor, and every shared passage of at least ``2k - 9`` bytes is detected.

A fingerprint is the text's length in bytes, a colon, and a Base64 payload with six bytes per anchor: its offset from
the previous anchor and 40 bits of its hash. Identical texts have identical fingerprints.
"""

from base64 import b64decode, b64encode
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hirelens.llm.arrays import (
    GOLDEN_GAMMA,
    Lists,
    TextBuffer,
    lengths_to_offsets,
    mark_run_starts,
    concat_ranges,
    split_batches_by_bytes,
    sliding_minimum,
)
from hirelens.llm.corpus import prepare_documents
from hirelens.operators.joins import lookup_join
from hirelens.sources import materialize
from hirelens.sources.schemas import DOUBLE, STRING, extend_schema

ANCHOR_BYTES = 40
INNER_BYTES = 8
RECORD_BYTES = 6
SCAN_CHUNK_BYTES = 32 * 1024

# 0xFF never occurs in valid UTF-8.
PADDING = b"\xff" * (ANCHOR_BYTES - 1)

PASSAGE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "other_id", "start", "other_start", "length")
    ]
)


class Anchors(NamedTuple):
    """A decoded fingerprint: the text's ``length``, plus each anchor's hash and offset from the previous anchor."""

    length: int
    hashes: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, fingerprint: str) -> Self:
        """Decode a ``fingerprint`` string."""
        length, _, payload = fingerprint.partition(":")
        data = b64decode(payload)
        records = np.ndarray(
            len(data) // RECORD_BYTES, "<i8", data + bytes(8), strides=(RECORD_BYTES,)
        )
        return cls(int(length), records >> 8 & 2**40 - 1, records & 0xFF)

    @property
    def ends(self) -> np.ndarray:
        """The end byte offset of each anchor in the text. Anchors at either end extend into the padding."""
        return np.cumsum(self.gaps)

    def matches(self, other: Self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching anchors in ``self`` and ``other``, pairing duplicates in occurrence order."""
        return np.intersect1d(
            self._numbered(), other._numbered(), assume_unique=True, return_indices=True
        )[1:]

    def likeness(self, other: Self) -> float:
        """Return the Jaccard similarity of the two anchor sets, weighting each anchor by its gap in bytes."""
        self_indices, other_indices = self.matches(other)
        intersection = np.minimum(
            self.gaps[self_indices], other.gaps[other_indices]
        ).sum()
        union = self.gaps.sum() + other.gaps.sum() - intersection
        return float(intersection / union) if union else 1.0

    def _numbered(self) -> np.ndarray:
        order = np.argsort(self.hashes, kind="stable")
        run_lengths = np.diff(
            np.flatnonzero(mark_run_starts(self.hashes[order])), append=len(order)
        )
        occurrence_keys = self.hashes.copy()
        occurrence_keys[order] += concat_ranges(0, run_lengths) * GOLDEN_GAMMA.view(
            np.int64
        )
        return occurrence_keys


def fingerprint_documents(
    rows: DataFrame, compare_cols: Sequence[str] = (), keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each document's ``doc_id``, its ``keep_cols`` and the ``fingerprint`` of its full text.

    Each column ``x`` in ``compare_cols`` holds another text, such as a later version. It adds ``x_fingerprint`` and
    ``near_x``, the similarity of the two fingerprints: 0 if they share no anchor, and 1 for identical texts. A null or
    empty text has no anchors and only matches other empty texts. Other invalid rows are handled as in
    :func:`~hirelens.llm.corpus.prepare_documents`.
    """
    compare_exprs = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in compare_cols
    ]
    documents = prepare_documents(rows, *map(F.col, keep_cols), *compare_exprs)
    schema = extend_schema(
        documents.select("doc_id", *keep_cols).schema, fingerprint=STRING
    )
    for name in compare_cols:
        schema = extend_schema(
            schema, **{f"{name}_fingerprint": STRING, f"near_{name}": DOUBLE}
        )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            columns = {name: batch[name] for name in ("doc_id", *keep_cols)} | {
                "fingerprint": _compute_fingerprints(batch["text"])
            }
            doc_anchors = list(map(Anchors.of, columns["fingerprint"]))
            for name in compare_cols:
                columns[f"{name}_fingerprint"] = other_fingerprints = (
                    _compute_fingerprints(batch[name])
                )
                columns[f"near_{name}"] = list(
                    map(
                        Anchors.likeness,
                        doc_anchors,
                        map(Anchors.of, other_fingerprints),
                    )
                )
            yield pa.record_batch(columns)

    return documents.mapInArrow(fingerprint_batches, schema)


def find_shared_passages(pairs: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Find the passages shared by document ``pairs`` (``doc_id``, ``other_id``), using only their ``fingerprints``.

    A passage is a run of consecutive anchors that occurs in both documents with the same spacing. Each row has
    ``start``, ``other_start`` and ``length``, in bytes. Pairs are deduplicated, and those with a null or unknown id
    produce no rows.
    """
    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    pairs = lookup_join(
        pairs.select("doc_id", "other_id").distinct(), fingerprints, ["doc_id"]
    )
    pairs = lookup_join(
        pairs, fingerprints.toDF("other_id", "other_fingerprint"), ["other_id"]
    )

    def align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "fingerprint"):
            passages = [
                (pair["doc_id"], pair["other_id"], *passage)
                for pair in batch.to_pylist()
                for passage in _match_passages(
                    Anchors.of(pair["fingerprint"]),
                    Anchors.of(pair["other_fingerprint"]),
                )
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(passages, pa.struct(PASSAGE_SCHEMA))
            )

    return pairs.mapInArrow(align_pairs, from_arrow_schema(PASSAGE_SCHEMA))


def rank_smers(smers: np.ndarray) -> np.ndarray:
    """Hash s-mers, given as little-endian integers, to their sort keys. An all-padding s-mer sorts last."""
    return ~(~smers * GOLDEN_GAMMA)


def _find_syncmer_starts(smers: np.ndarray) -> np.ndarray:
    """Return the start offset of each anchor, scanning in chunks to limit memory use on long texts."""
    last_offset = ANCHOR_BYTES - INNER_BYTES
    starts = []
    for chunk_start in range(0, len(smers), SCAN_CHUNK_BYTES):
        ranks = rank_smers(
            smers[chunk_start : chunk_start + SCAN_CHUNK_BYTES + last_offset]
        )
        minima = sliding_minimum(ranks, last_offset + 1)
        starts.append(
            chunk_start
            + np.flatnonzero(
                (minima == ranks[: len(minima)]) | (minima == ranks[last_offset:])
            )
        )
    return np.concatenate(starts)


def _compute_fingerprints(column: pa.Array) -> list[str]:
    contents = column.cast(pa.large_binary()).to_pylist()
    texts = TextBuffer.of(
        [content and PADDING + content + PADDING for content in contents]
    )
    starts = _find_syncmer_starts(texts.octets)
    first_indices = np.searchsorted(starts, texts.starts)
    counts = np.maximum(
        np.searchsorted(starts, texts.starts + texts.lengths - ANCHOR_BYTES, "right")
        - first_indices,
        0,
    )
    starts = starts[concat_ranges(first_indices, counts)]

    ends = starts - np.repeat(texts.starts, counts) + 1
    gaps = np.minimum(np.diff(starts, prepend=-1), ends).astype(np.uint64)
    records = (
        (texts.hashes(starts, ANCHOR_BYTES) << 8 | gaps)
        .astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)
    )
    per_text = zip(
        contents,
        Lists(records[:, :RECORD_BYTES].copy(), lengths_to_offsets(counts)),
        strict=True,
    )
    return [
        f"{len(content)}:{b64encode(text_records.tobytes()).decode()}"
        for content, text_records in per_text
    ]


def _match_passages(left: Anchors, right: Anchors) -> Iterator[tuple[int, int, int]]:
    left_indices, right_indices = left.matches(right)
    order = np.argsort(left_indices)
    ends = left.ends[left_indices[order]]
    shifts = right.ends[right_indices[order]] - left.ends[left_indices[order]]
    run_starts = np.flatnonzero(
        mark_run_starts(left_indices[order] - np.arange(len(left_indices)))
        | mark_run_starts(shifts)
    )
    for run, shift in zip(
        Lists(ends, np.append(run_starts, len(ends))),
        shifts[run_starts].tolist(),
        strict=True,
    ):
        start = max(int(run[0]) - ANCHOR_BYTES, 0)
        end = min(int(run[-1]), left.length)
        if end - start >= min(ANCHOR_BYTES, left.length):
            yield start, start + shift, end - start
