"""A sample sort of suffixes that finds fixed-length windows occurring more than once.

Each row is a *segment*: ``data`` holds the bytes of a run of overlapping windows, beginning at ``start`` in ``doc_id``.
They share the suffix at offset ``anchor`` in ``data``. Anchors depend only on a window's content, so equal windows have
the same anchor offset. Two windows are therefore equal if and only if their suffixes match up to the window's end and
the preceding bytes match back to its start.

Sampled splitters range-partition the windows by the leading bytes of their suffix, so a segment is usually shuffled as
one row. If a splitter has the same leading bytes, ties are broken by the rest of the window and then by its position.
This avoids skew however many documents contain a passage. Equal windows can then straddle a bucket boundary, but only
if they equal its splitter, so the splitter is included in both buckets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.arrays import (
    TextBuffer,
    mark_run_starts,
    concat_ranges,
    split_batches_by_bytes,
)
from hirelens.operators.joins import repartition_across_cores
from hirelens.sources import scratch_folder

BUCKET_WINDOWS = 1_000_000

# Maximum ranges per partitioning pass, and windows sampled per range. These bound the data collected and broadcast.
MAX_RANGES = 8192
OVERSAMPLING = 16

ROUTED_SCHEMA = "doc_id bigint, start bigint, anchor bigint, data binary, bucket bigint"
SPAN_SCHEMA = "doc_id bigint, start bigint, end bigint"


@dataclass(frozen=True)
class Windows:
    """Parameters for sliding windows of ``length`` bytes."""

    length: int

    @property
    def leading_bytes(self) -> int:
        """The minimum number of bytes from the anchor to the end of a window."""
        return max(self.length // 4, 1)

    @property
    def anchor_places(self) -> int:
        """The number of possible anchor positions in a window."""
        return self.length - self.leading_bytes + 1


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix (Bentley and Sedgewick, 1997).

    Each partition is split three ways by comparing eight bytes with a pivot, and only rows equal to the pivot advance
    to their next eight. All partitions are split at once, and each row tracks only its partition's start offset.
    """
    num_rows = len(strings)
    keys = (
        np.pad(strings, [(0, 0), (0, -strings.shape[1] % 8)])
        .view(">u8")
        .astype(np.uint64)
    )
    partition_starts = np.zeros(num_rows, np.int64)
    pivots = np.zeros(num_rows, np.uint64)
    rows = np.random.default_rng(num_rows).permutation(num_rows)
    depths = np.zeros(num_rows, np.int64)
    while rows.size:
        partitions = partition_starts[rows]
        current_keys = keys[rows, depths]
        pivots[partitions] = current_keys
        is_less = current_keys < pivots[partitions]
        is_greater = current_keys > pivots[partitions]
        num_less = np.bincount(partitions[is_less], minlength=num_rows)
        num_less_equal = np.bincount(partitions[~is_greater], minlength=num_rows)
        partitions += np.where(
            is_greater, num_less_equal[partitions], num_less[partitions] * ~is_less
        )
        depths += ~(is_less | is_greater)
        partition_starts[rows] = partitions
        is_active = (depths < keys.shape[1]) & (np.bincount(partitions)[partitions] > 1)
        rows, depths = rows[is_active], depths[is_active]
    return np.argsort(partition_starts, kind="stable")


def find_repeated_spans(segments: DataFrame, windows: Windows) -> DataFrame:
    """Return the spans (:data:`SPAN_SCHEMA`) covered by duplicate windows in the materialized ``segments``.

    If more buckets are needed than one pass allows, coarse ranges are written to disk and then sorted one at a time.
    """
    spark = segments.sparkSession
    segments = segments.select("doc_id", "start", "anchor", "data")
    total = segments.agg(
        F.zeroifnull(F.sum(F.octet_length("data") - windows.length + 1))
    ).first()[0]
    num_buckets = max(math.ceil(total / BUCKET_WINDOWS), 1)

    def find_repeats(bucket: pa.Table) -> pa.Table:
        return _find_repeats_in_bucket(bucket, windows)

    if num_buckets <= MAX_RANGES:
        partitioned = repartition_across_cores(
            _range_partition_windows(segments, windows, total, num_buckets), "bucket"
        )
        return partitioned.groupBy("bucket").applyInArrow(find_repeats, SPAN_SCHEMA)

    num_ranges = min(math.ceil(2 * num_buckets / MAX_RANGES), MAX_RANGES)
    scratch_dir = scratch_folder(spark, "suffixes")
    partitioned = _range_partition_windows(segments, windows, total, num_ranges).hint(
        "rebalance", "bucket"
    )
    partitioned.write.parquet(f"{scratch_dir}/ranges", partitionBy="bucket")
    staged = spark.read.parquet(f"{scratch_dir}/ranges")
    for range_id in range(num_ranges):
        find_repeated_spans(
            staged.where(F.col("bucket") == range_id), windows
        ).write.parquet(f"{scratch_dir}/spans", "append")
    return spark.read.schema(SPAN_SCHEMA).parquet(f"{scratch_dir}/spans")


def _range_partition_windows(
    segments: DataFrame, windows: Windows, total: int, num_buckets: int
) -> DataFrame:
    """Range-partition the ``total`` windows into balanced buckets, copying each splitter into the next bucket."""
    spark = segments.sparkSession
    sample_interval = max(total // (num_buckets * OVERSAMPLING), 1)
    with_offsets = segments.withColumn(
        "pick", F.pmod(F.xxhash64("doc_id", "start"), F.lit(sample_interval))
    )
    sample = with_offsets.where(
        f"pick + {windows.length} <= octet_length(data)"
    ).selectExpr(
        "doc_id",
        "start + pick AS start",
        "anchor - pick AS anchor",
        f"substr(data, pick + 1, {windows.length}) AS data",
    )
    sample = sample.toArrow()
    sample_keys = _build_sort_keys(sample, np.arange(len(sample)), 0, windows)
    splitter_indices = np.argsort(sample_keys)[
        sorted(
            {
                k * len(sample) // num_buckets
                for k in range(1, num_buckets)
                if len(sample)
            }
        )
    ]
    splitters = spark.sparkContext.broadcast(sample_keys[splitter_indices])

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter_prefixes = splitters.value.astype(f"S{windows.leading_bytes}")
        for batch in split_batches_by_bytes(batches, "data"):
            texts = TextBuffer.of(batch["data"])
            prefixes = _as_strings(
                texts.rows_at(
                    texts.starts + batch["anchor"].to_numpy(), windows.leading_bytes
                )
            )
            first_bucket, last_bucket = (
                np.searchsorted(splitter_prefixes, prefixes, side)
                for side in ("left", "right")
            )
            bucketed = batch.append_column("bucket", pa.array(first_bucket))
            yield bucketed.filter(first_bucket == last_bucket)
            if (first_bucket != last_bucket).any():
                yield _cut_at_splitters(
                    batch.filter(first_bucket != last_bucket), splitters.value, windows
                ).cast(bucketed.schema)

    splitter_copies = sample.take(splitter_indices).append_column(
        "bucket", pa.array(np.arange(len(splitter_indices)) + 1)
    )
    return segments.mapInArrow(assign_buckets, ROUTED_SCHEMA).union(
        spark.createDataFrame(splitter_copies)
    )


def _as_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def _build_sort_keys(
    segments: pa.Table, rows: np.ndarray, offsets: np.ndarray | int, windows: Windows
) -> np.ndarray:
    """Build the range-partitioning sort keys for the windows that start ``offsets`` bytes into the given ``rows``."""
    texts = TextBuffer.of(segments["data"])
    doc_ids, starts, anchors = (
        segments[name].to_numpy()[rows] for name in ("doc_id", "start", "anchor")
    )

    def to_bytes(values: np.ndarray) -> np.ndarray:
        return values.astype(">i8").view(np.uint8).reshape(-1, 8)

    prefixes = texts.rows_at(texts.starts[rows] + anchors, windows.leading_bytes)
    content = texts.rows_at(texts.starts[rows] + offsets, windows.length)
    return _as_strings(
        np.hstack(
            [
                prefixes,
                to_bytes(anchors - offsets),
                content,
                to_bytes(doc_ids),
                to_bytes(starts + offsets),
            ]
        )
    )


def _cut_at_splitters(
    segments: pa.RecordBatch, splitters: np.ndarray, windows: Windows
) -> pa.RecordBatch:
    """Split ``segments`` so that all windows in each resulting segment belong to the same ``bucket``."""
    texts = TextBuffer.of(segments["data"])
    window_counts = texts.lengths - windows.length + 1
    rows = np.repeat(np.arange(len(segments)), window_counts)
    offsets = concat_ranges(0, window_counts)
    buckets = np.searchsorted(
        splitters, _build_sort_keys(segments, rows, offsets, windows)
    )
    run_starts = np.flatnonzero(mark_run_starts(rows) | mark_run_starts(buckets))
    lengths = np.diff(run_starts, append=len(rows)) + windows.length - 1
    rows = rows[run_starts]
    offsets = offsets[run_starts]
    byte_ranges = zip(
        (texts.starts[rows] + offsets).tolist(), lengths.tolist(), strict=True
    )
    return pa.record_batch(
        {
            "doc_id": segments["doc_id"].take(rows),
            "start": segments["start"].to_numpy()[rows] + offsets,
            "anchor": segments["anchor"].to_numpy()[rows] - offsets,
            "data": [
                texts.data[start : start + length] for start, length in byte_ranges
            ],
            "bucket": buckets[run_starts],
        }
    )


def _compute_ranks_and_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's sort rank and, by rank, its longest common prefix (LCP) length with the previous string."""
    order = multikey_quicksort(strings)
    mismatches = strings[order[1:]] != strings[order[:-1]]
    return np.argsort(order), np.append(
        0, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), strings.shape[1])
    )


def _find_repeats_in_bucket(bucket: pa.Table, windows: Windows) -> pa.Table:
    """For each segment with windows duplicated in ``bucket``, return the span from the first such window to the last."""
    texts = TextBuffer.of(bucket["data"])
    anchors = bucket["anchor"].to_numpy()
    suffix_starts = texts.starts + anchors
    num_positions = windows.anchor_places
    forward_ranks, forward_lcp = _compute_ranks_and_lcp(
        texts.rows_at(suffix_starts, windows.length)
    )
    backward_ranks, backward_lcp = _compute_ranks_and_lcp(
        texts.rows_at(suffix_starts - num_positions, num_positions)[:, ::-1]
    )

    first_match = texts.lengths.copy()
    last_match = np.full(len(bucket), -1)
    for anchor_offset in range(num_positions):
        rows = np.flatnonzero(
            (anchors >= anchor_offset)
            & (anchors - anchor_offset + windows.length <= texts.lengths)
        )
        forward_groups = np.cumsum(forward_lcp < windows.length - anchor_offset)[
            forward_ranks[rows]
        ]
        backward_groups = np.cumsum(backward_lcp < anchor_offset)[backward_ranks[rows]]
        _, group_ids, counts = np.unique(
            forward_groups << 32 | backward_groups,
            return_inverse=True,
            return_counts=True,
        )
        rows = rows[counts[group_ids] > 1]
        first_match[rows] = anchors[rows] - anchor_offset
        last_match[rows] = np.maximum(last_match[rows], anchors[rows] - anchor_offset)

    starts = bucket["start"].to_numpy()
    spans = {
        "doc_id": bucket["doc_id"],
        "start": starts + first_match,
        "end": starts + last_match + windows.length,
    }
    return pa.table(spans).filter(last_match >= 0)
