"""Exact substring deduplication (Lee et al., 2022) with a sparse suffix array.

A full suffix array has an entry for every byte. This one indexes only each window's *anchor*, or minimizer: the
candidate position where the hash of the next few bytes is smallest. Dozens of consecutive windows share an anchor. An
anchor with a unique prefix cannot be part of a duplicate, so prefixes are counted first and only the remaining suffixes
are sorted. Hash collisions add work but never affect the result, because windows are compared by their bytes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hirelens.llm.arrays import (
    GOLDEN_GAMMA,
    TextBuffer,
    mark_run_starts,
    split_batches_by_bytes,
    sliding_minimum,
)
from hirelens.llm.corpus import prepare_documents, materialize_and_clean_shuffle
from hirelens.llm.counting import Exchange
from hirelens.llm.suffix_sort import Windows, find_repeated_spans
from hirelens.sources import release

MIN_BYTES = 200

# Long texts are split into overlapping blocks of this many windows, so that one document can be spread across tasks.
STRETCH_WINDOWS = 64 * 1024

# ``reach`` is the number of bytes covered by consecutive repeats of a segment, as in "ha ha ha", and 0 otherwise.
SEGMENT_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", "start", "anchor", "reach")),
        ("data", pa.binary()),
    ]
)
SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(SPAN_TYPE),
        "kept": pa.binary(),
    }
)


class _Segments(NamedTuple):
    """Runs of ``window_cnts`` windows that share an anchor. ``values`` holds the prefix hash at each anchor."""

    values: np.ndarray
    stretches: np.ndarray
    starts: np.ndarray
    anchors: np.ndarray
    window_cnts: np.ndarray


def remove_duplicate_substrings(
    rows: DataFrame, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs at another position in any document.

    Returns ``doc_id``, the UTF-8 length ``n_bytes``, the maximal removed ``spans`` (0-based ``start``, exclusive
    ``end``) and the ``kept`` bytes, which may be cut mid-character. All occurrences are removed, including the first and
    overlapping ones, and matches never cross document boundaries. Shorter and empty texts are unchanged. Other edge
    cases are handled as in :func:`~hirelens.llm.corpus.prepare_documents`.
    """
    documents = prepare_documents(rows).withColumn("text", F.col("text").cast("binary"))
    windows = Windows(min_bytes)
    segments = _find_candidate_segments(documents, windows)
    periodic_spans = segments.where("reach > 0").selectExpr(
        "doc_id", "start", "start + reach AS end"
    )
    spans = find_repeated_spans(segments, windows).union(periodic_spans)
    spans = materialize_and_clean_shuffle(
        spans.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "end")).alias("spans")
        )
    )
    release(segments)
    return documents.join(spans, "doc_id", "left").mapInArrow(
        _remove_spans, from_arrow_schema(RESULT_SCHEMA)
    )


def _find_candidate_segments(documents: DataFrame, windows: Windows) -> DataFrame:
    """Return a materialized DataFrame of the segments whose anchor prefix may occur more than once."""
    offsets_expr = (
        f"sequence(0, octet_length(text) - {windows.length}, {STRETCH_WINDOWS})"
    )
    block_expr = f"struct(offset AS offset, substr(text, offset + 1, {STRETCH_WINDOWS + windows.length - 1}) AS text)"
    blocks = documents.where(F.octet_length("text") >= windows.length).selectExpr(
        "doc_id", f"inline(transform({offsets_expr}, offset -> {block_expr}))"
    )

    def parse_chunk(chunk: pa.Table) -> _Segments:
        indexed = chunk.append_column("stretch", pa.array(np.arange(len(chunk))))
        parts = [
            _extract_segments(batch, windows)
            for batch in split_batches_by_bytes(
                indexed.to_batches(), size=STRETCH_WINDOWS
            )
        ]
        return _Segments(*map(np.concatenate, zip(*parts, strict=True)))

    def select_candidates(
        chunk: pa.Table, segments: _Segments, frequencies: np.ndarray
    ) -> pa.Table:
        candidates = _Segments(*(column[frequencies > 0] for column in segments))
        return pa.Table.from_pylist(
            _build_segment_rows(chunk, candidates, windows), SEGMENT_SCHEMA
        )

    exchange = Exchange.fitting(
        documents, (windows.anchor_places + 1) / 2, is_narrow=True
    )
    chunked = exchange.chunked(blocks, "doc_id", "offset")
    return materialize_and_clean_shuffle(
        exchange.use_frequencies(
            chunked, parse_chunk, select_candidates, from_arrow_schema(SEGMENT_SCHEMA)
        )
    )


def _extract_segments(batch: pa.RecordBatch, windows: Windows) -> _Segments:
    texts = TextBuffer.of(batch["text"])
    packed_keys = texts.octets * np.uint64(
        (int(GOLDEN_GAMMA) << 8 * max(8 - windows.leading_bytes, 0)) % 2**64
    )
    packed_keys &= ~np.uint64(0xFFFFFFFF)
    packed_keys |= np.arange(len(packed_keys), dtype=np.uint64)
    minimizers = sliding_minimum(packed_keys, windows.anchor_places)

    ends = texts.starts + texts.lengths - windows.length + 1
    is_start = mark_run_starts(minimizers)
    is_start[texts.starts] = is_start[ends] = True
    starts = np.flatnonzero(is_start)
    text_indices = texts.owners(starts)
    valid_indices = np.flatnonzero(
        (starts >= texts.starts[text_indices]) & (starts < ends[text_indices])
    )
    counts = starts[valid_indices + 1] - starts[valid_indices]
    starts = starts[valid_indices]
    text_indices = text_indices[valid_indices]
    anchors = (minimizers[starts] & 0xFFFFFFFF).astype(np.int64)
    hashes = texts.hashes(anchors, windows.leading_bytes)
    block_indices = batch["stretch"].to_numpy()[text_indices]
    return _Segments(
        hashes,
        block_indices,
        starts - texts.starts[text_indices],
        anchors - starts,
        counts,
    )


def _build_segment_rows(
    chunk: pa.Table, segments: _Segments, windows: Windows
) -> list[dict]:
    """Build :data:`SEGMENT_SCHEMA` rows, collapsing runs of identical segments to keep periodic text compact."""
    texts, doc_ids, offsets = (
        chunk[name].to_pylist() for name in ("text", "doc_id", "offset")
    )
    rows, expected_repeat = [], None
    for block_idx, local_start, anchor, num_windows in zip(
        *(column.tolist() for column in segments[1:]), strict=True
    ):
        start = offsets[block_idx] + local_start
        data = texts[block_idx][
            local_start : local_start + num_windows + windows.length - 1
        ]
        if (block_idx, local_start, data) == expected_repeat:
            rows[-1]["reach"] = start + len(data) - rows[-1]["start"]
        else:
            rows.append(
                {
                    "doc_id": doc_ids[block_idx],
                    "start": start,
                    "anchor": anchor,
                    "reach": 0,
                    "data": data,
                }
            )
        expected_repeat = block_idx, local_start + num_windows, data
    return rows


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        doc_ids = batch["doc_id"].to_pylist()
        texts = batch["text"].to_pylist()
        results = []
        for doc_id, text, spans in zip(doc_ids, texts, batch["spans"], strict=True):
            merged = _merge_spans(spans.values) if spans.is_valid else []
            bounds = [0, *(bound for span in merged for bound in span), len(text)]
            deduplicated_text = b"".join(
                text[start:end]
                for start, end in zip(bounds[::2], bounds[1::2], strict=True)
            )
            results.append((doc_id, len(text), merged, deduplicated_text))
        yield pa.RecordBatch.from_struct_array(
            pa.array(results, pa.struct(RESULT_SCHEMA))
        )


def _merge_spans(spans: pa.StructArray) -> list[tuple[int, int]]:
    """Merge overlapping and adjacent ``spans`` into maximal intervals."""
    starts, ends = (np.sort(bounds.to_numpy()) for bounds in spans.flatten())
    is_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, is_gap)].tolist(),
            ends[np.append(is_gap, True)].tolist(),
            strict=True,
        )
    )
