"""Exact Jaccard self-join on word shingles, using prefix filtering under multiple global orderings.

Given a global ordering of shingles, two sets that meet the threshold must share a shingle in their *prefixes*, the
first few shingles of each. This holds for any ordering, so a pair is verified only if it passes under all those used.

The first ordering is by ascending corpus frequency. Prefixes then consist mostly of shingles unique to one document,
which prunes most documents immediately. The rest are grouped into *neighbourhoods*: each prefix shingle is assigned one
of its documents as a centre, and a centre's neighbourhood contains the documents of all shingles assigned to it. Within
a neighbourhood, the remaining pseudo-random orderings filter the candidates before their sets are compared.

Large neighbourhoods are split into blocks. Each block is first joined with itself and the centre, which connects a
group of duplicates in linear time. Only documents still unconnected to the centre are then compared across blocks.
Documents that are already connected are never compared, so no step generates all pairs of a group.

To get every link (matching pair), use :func:`similarity_join`, which deduplicates sets and verifies all candidates.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hirelens.llm.arrays import (
    Lists,
    TextBuffer,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_bytes,
)
from hirelens.llm.corpus import prepare_documents, materialize_and_clean_shuffle
from hirelens.llm.counting import Exchange
from hirelens.llm.prefix_filter import find_owned_links, find_spanning_links
from hirelens.operators.components import connected_components
from hirelens.operators.joins import lookup_join, repartition_across_cores
from hirelens.sources import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
ORDERS = 3

BYTES_PER_WORD = 6

# Target block size, in documents and in total shingles.
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 500_000

# ``shingles`` holds the potentially shared shingles, rarest first, and ``prefix`` the leading ones. Matching sets of
# equal or greater size needs only the first ``n_indexed``. All three are empty if the document cannot have a link.
PROFILE_SCHEMA = "doc_id bigint, n_shingles bigint, shingles binary, prefix array<bigint>, n_indexed bigint"
LINK_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()})


class SimilarityJoin(NamedTuple):
    """All similarity links in a corpus.

    ``members`` maps each ``doc_id`` to its ``n_shingles`` and ``class_id``, the smallest id with an identical shingle
    set. All members of a class are linked to each other. ``pairs`` has one row per pair of linked classes, with the
    smaller id as ``a``, the larger as ``b``, and their ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other documents linked to each document."""
        duplicate_counts = (
            self.members.where("doc_id != class_id")
            .groupBy("class_id")
            .agg(F.count("*").alias("copies"))
        )
        duplicate_counts = materialize(duplicate_counts)
        edges = self.pairs.selectExpr("stack(2, a, b, b, a) AS (class_id, other)")
        edges = lookup_join(
            edges, duplicate_counts.toDF("other", "copies"), ["other"], "left"
        )
        partial_counts = edges.selectExpr(
            "class_id", "1 + zeroifnull(copies) AS documents"
        ).union(duplicate_counts)
        class_link_counts = materialize(
            partial_counts.groupBy("class_id").agg(F.sum("documents").alias("n_links"))
        )
        return lookup_join(
            self.members, class_link_counts, ["class_id"], "left"
        ).fillna(0, ["n_links"])


def find_near_duplicate_groups(
    rows: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    n_orderings: int = ORDERS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's smallest id).

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct shingles of
    ``shingle_words`` words, identified by 64-bit hash; a shorter document forms a single shingle. Two documents are
    linked if their Jaccard similarity is at least ``threshold``. A document with no words has an empty set and no
    links. Other malformed rows are handled as in :func:`~hirelens.llm.corpus.prepare_documents`.
    """
    profiles, _, components = _self_join(rows, threshold, shingle_words, n_orderings)
    grouped = profiles.select("doc_id", "n_shingles").join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    return grouped.select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def find_near_duplicate_links(
    rows: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    n_orderings: int = ORDERS,
) -> DataFrame:
    """Return links (``a`` < ``b``, with ``similarity``) that span each group of :func:`find_near_duplicate_groups`."""
    return _self_join(rows, threshold, shingle_words, n_orderings)[1].distinct()


def similarity_join(
    rows: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    n_orderings: int = ORDERS,
) -> SimilarityJoin:
    """Find all links, handling shingles and malformed rows as in :func:`find_near_duplicate_groups`.

    Each empty set forms its own class. Exact duplicates cost no more than one document, but ``n`` distinct, mutually
    similar sets produce ``n * (n - 1) / 2`` pairs, which are distributed across tiles of bounded size. Deduplication
    needs only the groups, which take linear time in that case.
    """
    exact_threshold = _as_fraction(threshold)
    profiles = _build_shingle_profiles(
        prepare_documents(rows), exact_threshold, shingle_words
    )
    members = _group_identical_sets(profiles)
    duplicate_ids = materialize(members.where("doc_id != class_id").select("doc_id"))
    unique_profiles = lookup_join(profiles, duplicate_ids, ["doc_id"], "anti")
    tiled = _build_all_pair_tiles(_build_neighbourhoods(unique_profiles))
    return SimilarityJoin(
        members,
        _find_links_in_tiles(
            tiled,
            unique_profiles,
            lambda tile: find_owned_links(tile, exact_threshold, n_orderings),
        ),
    )


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(str(threshold)).limit_denominator()


def _find_links_in_tiles(
    tiled: DataFrame,
    profiles: DataFrame,
    find_links: Callable[[pa.Table], Iterator[dict]],
) -> DataFrame:
    """Join the tiled documents to their shingle sets and apply ``find_links`` to each tile."""

    def join_tile(tile: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(list(find_links(tile)), LINK_SCHEMA)

    shingle_sets = profiles.where(F.size("prefix") > 0).withColumn(
        "prefix", F.size("prefix")
    )
    tiles = repartition_across_cores(
        tiled.join(shingle_sets, "doc_id"), "centre", "tile"
    ).groupBy("centre", "tile")
    return tiles.applyInArrow(join_tile, from_arrow_schema(LINK_SCHEMA))


def _self_join(
    rows: DataFrame, threshold: float, shingle_words: int, n_orderings: int
) -> tuple[DataFrame, ...]:
    """Return the document profiles, the spanning links, and their connected components."""
    exact_threshold = _as_fraction(threshold)
    profiles = _build_shingle_profiles(
        prepare_documents(rows), exact_threshold, shingle_words
    )

    def compute_links(tiled: DataFrame) -> DataFrame:
        return materialize_and_clean_shuffle(
            _find_links_in_tiles(
                tiled,
                profiles,
                lambda tile: find_spanning_links(tile, exact_threshold, n_orderings),
            )
        )

    members = _build_neighbourhoods(profiles)
    blocks = materialize(
        members.groupBy("centre").agg(_block_count(F.lit(True)).alias("blocks"))
    )
    links = compute_links(_build_centre_tiles(members, blocks))
    components = connected_components(links)
    if not (
        multi_block_centres := blocks.where("blocks > 1").select("centre")
    ).isEmpty():
        extra_links = compute_links(
            _build_unconnected_tiles(
                lookup_join(members, multi_block_centres, ["centre"], "semi"),
                components,
            )
        )
        if not extra_links.isEmpty():
            links = links.union(extra_links)
            components = connected_components(
                extra_links.select("a", "b").union(components)
            )
    return profiles, links, components


def _build_shingle_profiles(
    documents: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Build and materialize one :data:`PROFILE_SCHEMA` row per document."""

    def build_shingle_sets(batch: pa.RecordBatch) -> Lists:
        words = TextBuffer.of(batch["text"]).words()
        pad_lengths = np.maximum(shingle_words - words.sizes, 0) * (words.sizes > 0)
        padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_lengths), 0)
        return (
            Lists(padded, lengths_to_offsets(words.sizes + pad_lengths))
            .grams(shingle_words)
            .distinct()
        )

    def parse_chunk(chunk: pa.Table) -> Lists:
        return Lists.joined(
            map(build_shingle_sets, split_batches_by_bytes(chunk.to_batches()))
        )

    def build_profiles(
        chunk: pa.Table, shingle_sets: Lists, frequencies: np.ndarray
    ) -> pa.Table:
        n_shared = shingle_sets.sums(frequencies > 0)

        def compute_prefix_lengths(overlap_ratio: Fraction) -> np.ndarray:
            min_overlap = np.maximum(
                -(
                    -shingle_sets.sizes
                    * overlap_ratio.numerator
                    // overlap_ratio.denominator
                ),
                1,
            )
            return np.maximum(n_shared - min_overlap + 1, 0)

        n_probed = compute_prefix_lengths(threshold)
        keep_mask = (frequencies > 0) & np.repeat(n_probed > 0, shingle_sets.sizes)
        shared_shingles = shingle_sets.where(keep_mask)
        frequency_order = np.lexsort(
            (
                frequencies[keep_mask],
                np.repeat(np.arange(len(chunk)), shared_shingles.sizes),
            )
        )
        ordered = Lists(shared_shingles.values[frequency_order], shared_shingles.bounds)
        return pa.table(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": shingle_sets.sizes,
                "shingles": ordered.packed(),
                "prefix": Lists(
                    ordered.values[concat_ranges(ordered.bounds[:-1], n_probed)],
                    lengths_to_offsets(n_probed),
                ).to_arrow(),
                "n_indexed": compute_prefix_lengths(2 * threshold / (1 + threshold)),
            }
        )

    # Counter collisions only move a shingle later in the ordering, which stays consistent across documents.
    exchange = Exchange.fitting(documents, BYTES_PER_WORD, is_narrow=True)
    return materialize_and_clean_shuffle(
        exchange.use_frequencies(
            exchange.chunked(documents, "doc_id"),
            parse_chunk,
            build_profiles,
            PROFILE_SCHEMA,
        )
    )


def _group_identical_sets(profiles: DataFrame) -> DataFrame:
    """Return a materialized mapping from each ``doc_id`` to its ``n_shingles`` and ``class_id``."""
    all_shingles_shared = (F.col("n_shingles") > 0) & (
        F.octet_length("shingles") == 8 * F.col("n_shingles")
    )
    digest = F.when(all_shingles_shared, F.unhex(F.sha2("shingles", 256))).alias(
        "digest"
    )
    digests = materialize(profiles.select("doc_id", "n_shingles", digest))
    class_ids = materialize(
        digests.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"))
    )
    members = lookup_join(digests, class_ids, ["digest"], "left")
    return materialize(
        members.selectExpr(
            "doc_id", "n_shingles", "coalesce(first_id, doc_id) AS class_id"
        )
    )


def _build_neighbourhoods(profiles: DataFrame) -> DataFrame:
    """Return each ``centre`` with the ``doc_id`` and ``n_shingles`` of its members, including the centre itself.

    A shingle's centre is its document with the lowest fraction of unique shingles, the likeliest to match the others.
    """
    unique_share = (1 - F.size("prefix") / F.col("n_shingles")).alias("own_share")
    postings = profiles.where(F.size("prefix") > 0).select(
        "doc_id", "n_shingles", "n_indexed", "prefix", unique_share
    )
    postings = postings.select(
        "*", F.posexplode("prefix").alias("place", "shingle")
    ).drop("prefix")
    # Pack the fraction and a hash tie-breaker into one number, since a struct would force a sort-based aggregate.
    centre_sort_key = (F.col("own_share") * 2**20).cast("bigint") * 2**32 + F.hash(
        "doc_id"
    )
    centres = postings.groupBy("shingle").agg(
        F.min_by("doc_id", centre_sort_key).alias("centre"),
        ((F.count("*") > 1) & F.bool_or(F.col("place") < F.col("n_indexed"))).alias(
            "may_link"
        ),
    )
    centres = materialize_and_clean_shuffle(centres.where("may_link").drop("may_link"))
    return materialize_and_clean_shuffle(
        postings.join(centres, "shingle")
        .select("centre", "doc_id", "n_shingles")
        .distinct()
    )


def _block_count(condition: Column) -> Column:
    """Return an aggregate expression for the number of blocks needed by the members matching ``condition``."""
    n_shingles = F.when(condition, F.col("n_shingles"))
    return F.ceil(
        F.greatest(
            F.count(n_shingles) / BLOCK_DOCUMENTS, F.sum(n_shingles) / BLOCK_SHINGLES
        )
    )


def _build_centre_tiles(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Build one ``tile`` per neighbourhood block, replicating the centre to each."""
    tiles_expr = "if(doc_id = centre, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
    with_blocks = lookup_join(members, blocks, ["centre"])
    return with_blocks.selectExpr(
        "centre", "doc_id", "doc_id AS component", f"explode({tiles_expr}) AS tile"
    )


def _build_unconnected_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """Build one ``tile`` per block pair in which at least one block holds members not yet connected to their centre."""
    components = materialize(components)
    members = lookup_join(
        members, components.toDF("doc_id", "component"), ["doc_id"], "left"
    )
    members = lookup_join(
        members, components.toDF("centre", "centre_component"), ["centre"], "left"
    )
    members = members.withColumn("component", F.coalesce("component", "doc_id"))
    members = materialize(
        members.withColumn(
            "is_stray", F.expr("component != coalesce(centre_component, centre)")
        )
    )
    blocks = members.groupBy("centre").agg(
        _block_count(F.col("is_stray")).alias("stray"),
        _block_count(~F.col("is_stray")).alias("connected"),
    )
    replicated = lookup_join(
        members, materialize(blocks.where("stray > 0")), ["centre"]
    ).selectExpr(
        "*",
        "if(is_stray, pmod(xxhash64(doc_id), stray), stray + pmod(xxhash64(doc_id), connected)) AS own",
        "explode(sequence(0, stray - 1 + if(is_stray, connected, 0))) AS other",
    )
    tile_expr = "least(own, other) * (stray + connected) + greatest(own, other) AS tile"
    return replicated.selectExpr("centre", "doc_id", "component", tile_expr)


def _build_all_pair_tiles(members: DataFrame) -> DataFrame:
    """Build one ``tile`` per neighbourhood block and block pair. The smallest shared centre owns a document pair."""
    blocks = materialize(
        members.groupBy("centre").agg(_block_count(F.lit(True)).alias("blocks"))
    )
    members = members.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("centre")).alias("centres")
    )
    members = members.selectExpr("*", "posexplode(centres) AS (place, centre)")
    members = members.selectExpr(
        "centre", "doc_id", "slice(centres, 1, place) AS earlier_centres"
    )
    replicated = lookup_join(members, blocks, ["centre"]).selectExpr(
        "*",
        "pmod(xxhash64(doc_id), blocks) AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    side_expr = "if(own = other, doc_id, own) AS side"
    tile_expr = "least(own, other) * blocks + greatest(own, other) AS tile"
    return replicated.selectExpr(
        "centre", "doc_id", "earlier_centres", side_expr, tile_expr
    )
