"""Size-balanced sharding that co-locates linked documents, using balanced label propagation (Ugander and Backstrom, 2013).

Linked documents start in pseudo-random shards. In each iteration, every document proposes a move to the shard with
most of its neighbours. Quotas limit the bytes moved between each pair of shards to avoid overloading the target, and
the highest-gain moves go first. Finally, unlinked and overflow documents are assigned to balance the shard sizes.

Only totals per shard pair are collected to the driver. Edge counts are aggregated before the shuffle, so a document can
have any number of edges.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.corpus import prepare_documents, deduplicate_by_key
from hirelens.llm.ordering import count_below
from hirelens.operators.joins import lookup_join
from hirelens.operators.ranking import with_preceding_total
from hirelens.sources import advance, materialize, release

SHARDS = 8
MAX_STEPS = 12

# Fraction by which a shard may exceed its target size during propagation. Full shards could otherwise only swap documents.
BALANCE_TOLERANCE = 0.1

# Edges to a shard are down-weighted as it fills, to nearly zero at this multiple of its target size. Two large
# communities could otherwise get stuck in the same shard.
SATURATION = 1.5


def shard_documents(
    df: DataFrame,
    links: DataFrame | None = None,
    shards: int = SHARDS,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Assign each document to a shard, returning ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``shard`` and ``slot``.

    Shard sizes differ by about one document, and the number of cross-shard ``links`` (``a``, ``b``) is minimised for up
    to ``max_steps`` iterations. Without ``links``, exact duplicates are linked. A group larger than a shard is split.
    Duplicate links count once; self-links and links to null or unknown ids are ignored. Null text is treated as empty,
    and other edge cases are handled as in :func:`~hirelens.llm.corpus.prepare_documents`. Shards and slots are numbered
    consecutively from 0, with slots in a deterministic pseudo-random order.
    """
    size = (F.octet_length("text").cast("bigint") + 1).alias("size")
    digests = materialize(
        prepare_documents(df).select(
            "doc_id", size, F.unhex(F.md5("text")).alias("digest")
        )
    )
    nodes = digests.drop("digest")
    total_size, mean_size = nodes.agg(
        F.zeroifnull(F.sum("size")), F.zeroifnull(F.avg("size"))
    ).first()
    edges = _build_bidirectional_edges(
        _link_exact_duplicates(digests) if links is None else links, nodes
    )
    linked = _propagate_labels(
        nodes.join(edges.select("doc_id").distinct(), "doc_id"),
        edges,
        shards,
        total_size / shards,
        max_steps,
    )

    assigned = materialize(_enforce_shard_capacity(linked, total_size / shards))
    unassigned = materialize(nodes.join(assigned, "doc_id", "anti"))
    # Assign small documents last to correct the imbalance left by the large ones.
    for size_filter in (F.col("size") > mean_size, F.col("size") <= mean_size):
        assigned = advance(
            assigned,
            assigned.unionByName(
                _assign_remaining_documents(
                    unassigned.where(size_filter), assigned, shards
                )
            ),
        )
    return with_preceding_total(
        assigned, "slot", ["shard"], ["doc_id"], F.lit(1)
    ).select(*assigned.columns, "slot")


def write_shards(df: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write the documents as Parquet, partitioned by shard and sorted by slot. ``output_dir`` must not exist."""
    assigned = (
        deduplicate_by_key(df)
        .drop("shard", "slot")
        .join(assignment.select("doc_id", "shard", "slot"), "doc_id")
    )
    assigned.orderBy("shard", "slot").write.parquet(output_dir, partitionBy="shard")


def compute_move_quotas(
    requested_bytes: np.ndarray, free_capacity: np.ndarray
) -> np.ndarray:
    """Return the number of bytes allowed to move for each (source, target) shard pair.

    Requests in opposite directions are granted to the extent that they cancel out. Each shard's ``free_capacity`` is
    then divided proportionally among its remaining incoming requests.
    """
    swapped = np.minimum(requested_bytes, requested_bytes.T)
    remaining = requested_bytes - swapped
    return swapped + remaining * np.clip(
        free_capacity / np.maximum(remaining.sum(axis=0), 1), 0, 1
    )


def _link_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Link every copy of a duplicated text to the copy with the smallest ``doc_id``."""
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("b"), F.count("*").alias("copies")
    )
    canonical_docs = materialize(groups.where("copies > 1").drop("copies"))
    return lookup_join(digests, canonical_docs, ["digest"]).select(
        F.col("doc_id").alias("a"), "b"
    )


def _build_bidirectional_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each distinct link between two known documents in both directions, as ``doc_id`` and ``neighbour``."""
    links = (
        links.where("a != b")
        .selectExpr("bigint(least(a, b)) AS a", "bigint(greatest(a, b)) AS b")
        .distinct()
    )
    for endpoint in ("a", "b"):
        links = links.join(
            nodes.select(F.col("doc_id").alias(endpoint)), endpoint, "semi"
        )
    return materialize(links.selectExpr("stack(2, a, b, b, a) AS (doc_id, neighbour)"))


def _propagate_labels(
    nodes: DataFrame, edges: DataFrame, shards: int, target_size: float, max_steps: int
) -> DataFrame:
    """Return the ``shard`` assignment with the smallest edge cut found. ``ties`` counts a node's intra-shard edges."""
    state = materialize(
        nodes.withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(shards)))
    )
    best_state = state
    best_cut = None
    stalled_steps = 0
    for step in range(max_steps + 1):
        sizes = _get_shard_sizes(state)
        loads = np.array([sizes.get(shard, 0) for shard in range(shards)])
        shard_weights = np.maximum(
            SATURATION - loads / max(target_size, 1), BALANCE_TOLERANCE / 2
        )
        proposals = materialize(
            _propose_moves(
                state, edges, shard_weights.tolist(), follows_smaller=step % 2 == 0
            )
        )
        flows = proposals.groupBy("shard", "target").agg(F.sum("size"), F.sum("cut"))
        requested_bytes = np.zeros((shards, shards))
        edge_cut = 0
        for shard, target, size, partial_cut in flows.collect():
            requested_bytes[shard, target] = size
            edge_cut += partial_cut

        stalled_steps += 1
        if best_cut is None or edge_cut < best_cut:
            release(best_state)
            best_state = proposals
            best_cut = edge_cut
            stalled_steps = 0
        if edge_cut == 0 or stalled_steps == 2 or step == max_steps:
            break
        np.fill_diagonal(requested_bytes, 0)
        state = advance(
            state,
            _apply_moves(
                proposals,
                compute_move_quotas(
                    requested_bytes, (1 + BALANCE_TOLERANCE) * target_size - loads
                ),
            ),
        )
        if proposals is not best_state:
            release(proposals)
    return best_state


def _propose_moves(
    state: DataFrame,
    edges: DataFrame,
    shard_weights: list[float],
    follows_smaller: bool,
) -> DataFrame:
    """Return each node with its highest-scoring ``target`` shard and the ``gain`` in intra-shard edges from moving.

    ``ties`` and ``cut`` count its current intra-shard and cross-shard edges. Two neighbours that swapped shards would
    stay separated, so iterations alternate between following only smaller and only larger ids.
    """
    neighbour_shards = state.select(
        F.col("doc_id").alias("neighbour"), F.col("shard").alias("target")
    )
    is_eligible = F.bool_or(
        (F.col("neighbour") < F.col("doc_id")) == follows_smaller
    ).alias("may_follow")
    candidates = lookup_join(edges, neighbour_shards, ["neighbour"]).groupBy(
        "doc_id", "target"
    )
    candidates = candidates.agg(F.count("*").alias("links"), is_eligible).join(
        state, "doc_id"
    )
    is_current_shard = F.col("target") == F.col("shard")
    score = F.col("links") * F.lit(shard_weights)[F.col("target")]
    candidate = F.struct(
        score, is_current_shard, F.hash("doc_id", "target"), "target", "links"
    )
    best_moves = candidates.groupBy(*state.columns).agg(
        F.max(F.when(is_current_shard | F.col("may_follow"), candidate)).alias("best"),
        F.sum(F.when(is_current_shard, F.col("links")).otherwise(0)).alias("ties"),
        F.sum(F.when(~is_current_shard, F.col("links")).otherwise(0)).alias("cut"),
    )
    target_expr = "coalesce(best.target, shard) AS target"
    gain_expr = "zeroifnull(best.links) - ties AS gain"
    return best_moves.selectExpr(*state.columns, target_expr, gain_expr, "ties", "cut")


def _apply_moves(proposals: DataFrame, quotas: np.ndarray) -> DataFrame:
    """Apply the proposed moves in descending order of gain, within ``quotas``, and return the new assignment."""
    sources, targets = np.nonzero(quotas)
    quota_table = pa.table(
        {"shard": sources, "target": targets, "quota": quotas[sources, targets]}
    )
    moves = proposals.where("target != shard").withColumn("loss", -F.col("gain"))
    ranked = with_preceding_total(
        moves, "ahead", ["shard", "target"], ["doc_id"], F.col("size"), ["loss"]
    )
    ranked = lookup_join(
        ranked,
        proposals.sparkSession.createDataFrame(quota_table),
        ["shard", "target"],
        "left",
    )
    updated = ranked.selectExpr(
        "doc_id", "size", "if(ahead + size <= quota, target, shard) AS shard"
    )
    return updated.union(proposals.where("target = shard").select(*updated.columns))


def _enforce_shard_capacity(linked: DataFrame, capacity: float) -> DataFrame:
    """Evict documents from shards that exceed ``capacity``, starting with those with the fewest intra-shard edges."""
    linked = linked.withColumn("looseness", -F.col("ties"))
    ranked = with_preceding_total(
        linked, "ahead", ["shard"], ["doc_id"], F.col("size"), ["looseness"]
    )
    return ranked.where(F.col("ahead") + F.col("size") / 2 <= capacity).select(
        "doc_id", "size", "shard"
    )


def _assign_remaining_documents(
    unassigned: DataFrame, assigned: DataFrame, shards: int
) -> DataFrame:
    """Assign a ``shard`` to each ``unassigned`` document, filling the least-loaded shards to a common size."""
    sizes = _get_shard_sizes(assigned.unionByName(unassigned, allowMissingColumns=True))
    loads = [sizes.get(shard, 0) for shard in range(shards)]
    target_size = min(
        (sizes.get(None, 0) + load_sum) / count
        for count, load_sum in enumerate(accumulate(sorted(loads)), 1)
    )
    bounds = list(accumulate(max(target_size - load, 0.0) for load in loads))
    ranked = with_preceding_total(unassigned, "ahead", [], ["doc_id"], F.col("size"))
    return ranked.select(
        "doc_id",
        "size",
        count_below(bounds[:-1], F.col("ahead") + F.col("size") / 2).alias("shard"),
    )


def _get_shard_sizes(df: DataFrame) -> dict[int | None, int]:
    return dict(df.groupBy("shard").agg(F.sum("size")).collect())
