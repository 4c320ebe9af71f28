"""Benchmark contamination detection that tolerates reordered passages and inserted text.

A benchmark item and a document are matched by greedy string tiling, and the document is contaminated if the tiles cover
enough of the item. Every tile starts with a *seed*, an n-gram of the minimum tile length, so only pairs that share
enough seeds are tiled. The corpus is scanned once and never shuffled: a Bloom filter of the benchmark's seeds selects
the few spans that could be part of a tile.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hirelens.llm.arrays import (
    Lists,
    TextBuffer,
    compute_bloom_masks,
    split_batches_by_bytes,
)
from hirelens.llm.corpus import prepare_documents
from hirelens.llm.tiling import find_greedy_tiles
from hirelens.operators.joins import lookup_join
from hirelens.sources import materialize

MIN_TILE_WORDS = 5
MIN_COVERAGE = 0.5

# A seed shared by more items than this is template text. It only generates candidates for items with little other text.
MAX_SEED_ITEMS = 16

# Target number of candidate item words per row. A document with more has its candidates split across several rows.
BUNDLE_WORDS = 50_000

# The Bloom filter has one 64-bit cell per seed, within these bounds. Overfilling it only adds false positives.
MIN_FILTER_CELLS = 2**16
MAX_FILTER_CELLS = 2**22

NON_ASCII_SEPARATOR = r"[^\pL\pN\pM\x00-\x7f]"
PUNCTUATION_TRANSLATION = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
)

TILE_TYPE = pa.struct(
    [("item_start", pa.int64()), ("doc_start", pa.int64()), ("length", pa.int64())]
)
OVERLAP_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(TILE_TYPE),
    }
)


def find_benchmark_overlaps(
    rows: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    min_tile_words: int = MIN_TILE_WORDS,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose ``tiles`` have a ``coverage`` of at least ``min_coverage``.

    Coverage is the fraction of the item's words that fall in a tile. Words are runs of letters and digits, compared by
    64-bit hash after Unicode normalisation and case folding. Tile positions are zero-based word offsets. A text shorter
    than ``min_tile_words`` matches nothing. ``benchmark`` must have ``item_id`` and ``text``. Invalid rows in both
    inputs are handled as in :func:`~hirelens.llm.corpus.prepare_documents`.
    """
    items = _prepare_benchmark_items(
        prepare_documents(benchmark, key="item_id"), min_tile_words
    )
    hits = _find_seed_hits(
        prepare_documents(rows), _build_seed_filter(items), min_tile_words
    )
    bundles = _bundles(
        _find_candidate_pairs(hits, items, min_coverage, min_tile_words), items
    )

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = (row.as_py() for row in batch.to_struct_array())
            overlaps = [
                overlap
                for document in documents
                for overlap in _compute_overlaps(document, min_tile_words)
            ]
            yield pa.RecordBatch.from_pylist(overlaps, OVERLAP_SCHEMA)

    scored_pairs = bundles.join(hits, "doc_id").mapInArrow(
        tile_batches, from_arrow_schema(OVERLAP_SCHEMA)
    )
    return scored_pairs.where(F.col("coverage") >= min_coverage)


def flag_contaminated(rows: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return one row per document, flagged as ``contaminated`` if it appears in ``overlaps``.

    ``item_id`` and ``coverage`` describe the best-covered item (lowest id on ties), or are null and 0 if there is none.
    """
    best_match = F.min(
        F.struct((-F.col("coverage")).alias("loss"), "item_id", "coverage")
    ).alias("best")
    flagged = (
        prepare_documents(rows)
        .select("doc_id")
        .join(overlaps.groupBy("doc_id").agg(best_match), "doc_id", "left")
    )
    return flagged.selectExpr(
        "doc_id",
        "best IS NOT NULL AS contaminated",
        "best.item_id",
        "coalesce(best.coverage, 0D) AS coverage",
    )


def _tokenize_words(texts: pa.Array) -> Lists:
    normalized = pa.array(
        [unicodedata.normalize("NFKC", text).casefold() for text in texts.to_pylist()],
        pa.large_string(),
    )
    return TextBuffer.of(
        pc.replace_substring_regex(normalized, NON_ASCII_SEPARATOR, " ")
    ).words(PUNCTUATION_TRANSLATION)


def _prepare_benchmark_items(benchmark: DataFrame, seed_length: int) -> DataFrame:
    """Tokenize each benchmark item, returning its ``item_id``, hashed ``words`` and n-gram ``seeds``."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = _tokenize_words(batch["text"])
            columns = {
                "words": words.to_arrow(),
                "seeds": words.grams(seed_length).to_arrow(),
            }
            yield pa.record_batch({"item_id": batch["item_id"], **columns})

    return materialize(
        benchmark.mapInArrow(
            tokenize_batches, "item_id bigint, words array<bigint>, seeds array<bigint>"
        )
    )


def _build_seed_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter of all seeds and return its 64-bit cells."""
    n_seeds = items.agg(F.zeroifnull(F.sum(F.size("seeds")))).first()[0]
    n_cells = min(max(n_seeds, MIN_FILTER_CELLS), MAX_FILTER_CELLS)

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_indices, masks = compute_bloom_masks(
                batch["seeds"].flatten().to_numpy().view(np.uint64), n_cells
            )
            yield pa.record_batch({"cell": cell_indices, "mask": masks.view(np.int64)})

    seed_masks = items.select("seeds").mapInArrow(
        compute_masks, "cell bigint, mask bigint"
    )
    cell_masks = (
        seed_masks.groupBy("cell").agg(F.bit_or("mask").alias("mask")).toArrow()
    )
    cells = np.zeros(n_cells, np.uint64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["mask"].to_numpy().view(np.uint64)
    return cells


def _find_seed_hits(
    documents: DataFrame, seed_filter: np.ndarray, seed_length: int
) -> DataFrame:
    """Return each ``doc_id`` with Bloom filter hits, along with its ``hit_seeds`` and their offsets, ``hit_places``."""
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(seed_filter)

    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            seeds = _tokenize_words(batch["text"]).grams(seed_length)
            cell_indices, masks = compute_bloom_masks(
                seeds.values, len(broadcast_filter.value)
            )
            is_hit = broadcast_filter.value[cell_indices] & masks == masks
            hits = seeds.where(is_hit)
            positions = Lists(
                np.flatnonzero(is_hit) - np.repeat(seeds.bounds[:-1], hits.sizes),
                hits.bounds,
            )
            columns = {
                "doc_id": batch["doc_id"],
                "hit_seeds": hits.to_arrow(),
                "hit_places": positions.to_arrow(),
            }
            yield pa.record_batch(columns).filter(hits.sizes > 0)

    return materialize(
        documents.mapInArrow(
            probe_filter,
            "doc_id bigint, hit_seeds array<bigint>, hit_places array<bigint>",
        )
    )


def _find_candidate_pairs(
    hits: DataFrame, items: DataFrame, min_coverage: float, seed_length: int
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs that share enough seeds to possibly reach ``min_coverage``.

    If an item's template words alone cannot reach the threshold, only its non-template seeds are joined, and every
    document is assumed to match its template words. The result is materialized and includes the item's ``n_words``.
    """
    seeds = items.select(
        "item_id",
        F.size("words").alias("n_words"),
        F.posexplode("seeds").alias("place", "seed"),
    )
    template_flags = seeds.groupBy("seed").agg(
        (F.count_distinct("item_id") > MAX_SEED_ITEMS).alias("is_template")
    )
    seeds = lookup_join(
        seeds, materialize(template_flags.where("is_template")), ["seed"], "left"
    )
    template_span = F.when(
        F.col("is_template"), F.sequence("place", F.col("place") + seed_length - 1)
    )
    template_sizes = seeds.groupBy("item_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list(template_span)))).alias(
            "credit"
        )
    )
    is_join_seed = F.col("is_template").isNull() | (
        F.col("credit") / F.col("n_words") >= min_coverage
    )
    seeds = (
        seeds.join(template_sizes, "item_id")
        .where(is_join_seed)
        .groupBy("seed", "item_id", "n_words", "credit")
        .count()
    )

    doc_seeds = hits.select(
        "doc_id", F.explode(F.array_distinct("hit_seeds")).alias("seed")
    )
    coverage_upper_bound = (F.max("credit") + seed_length * F.sum("count")) / F.max(
        "n_words"
    )
    pairs = lookup_join(doc_seeds, materialize(seeds), ["seed"]).groupBy(
        "doc_id", "item_id"
    )
    pairs = pairs.agg(
        F.max("n_words").alias("n_words"),
        (coverage_upper_bound >= min_coverage).alias("may_reach"),
    )
    return materialize(pairs.where("may_reach").drop("may_reach"))


def _bundles(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Collect candidate ``items`` per ``doc_id``, salted so rows stay small even if a document matches every item."""
    bundle_counts = candidates.groupBy("doc_id").agg(
        F.ceil(F.sum("n_words") / BUNDLE_WORDS).alias("bundles")
    )
    candidates = lookup_join(
        candidates, materialize(bundle_counts.where("bundles > 1")), ["doc_id"], "left"
    )
    salted_pairs = candidates.selectExpr(
        "doc_id", "item_id", "pmod(xxhash64(item_id), coalesce(bundles, 1)) AS bundle"
    )
    bundles = lookup_join(salted_pairs, items, ["item_id"]).groupBy("doc_id", "bundle")
    return bundles.agg(F.collect_list(F.struct(*items.columns)).alias("items")).drop(
        "bundle"
    )


def _compute_overlaps(document: dict, seed_length: int) -> Iterator[dict]:
    """Tile each candidate item against the document words covered by its seeds, as no other word can be in a tile."""
    positions_by_seed = defaultdict(list)
    for seed, pos in zip(document["hit_seeds"], document["hit_places"], strict=True):
        positions_by_seed[seed].append(pos)

    for item in document["items"]:
        doc_words = {
            pos + offset: item["words"][start + offset]
            for seed, start in {
                seed: start for start, seed in enumerate(item["seeds"])
            }.items()
            for pos in positions_by_seed.get(seed, ())
            for offset in range(seed_length)
        }
        # The position after each span maps to None, a sentinel that stops tiles from extending into the next span.
        positions = sorted({*doc_words, *(pos + 1 for pos in doc_words)})
        tiles = find_greedy_tiles(
            item["words"], [doc_words.get(pos) for pos in positions], seed_length
        )
        yield {
            "doc_id": document["doc_id"],
            "item_id": item["item_id"],
            "coverage": sum(tile.length for tile in tiles) / len(item["words"]),
            "tiles": [
                (item_start, positions[idx], length)
                for item_start, idx, length in sorted(tiles)
            ],
        }
