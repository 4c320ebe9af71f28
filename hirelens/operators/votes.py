"""Aggregate arrays of candidate scores per key without exploding them into rows."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hirelens.operators.joins import repartition_across_cores
from hirelens.session import ship_library

# Sentinel score that excludes a candidate. All other scores are non-negative.
VETO = -1


def select_top_candidates(votes: DataFrame, key: str, k: int) -> DataFrame:
    """Return the top ``k`` ``candidate`` rows by total score for each integer ``key``, with a 1-based ``rank``.

    Each input row has arrays of ``candidates`` (non-negative ids) and their integer ``scores``. Ties are broken by the
    lower id. Tasks process one Arrow batch at a time, so memory use does not grow with the number of keys, but all rows
    for a single key must fit in memory.
    """
    ship_library(votes.sparkSession)
    sorted_votes = repartition_across_cores(
        votes.select(key, "candidates", "scores"), key
    ).sortWithinPartitions(key)
    return sorted_votes.mapInArrow(
        partial(_aggregate_vote_batches, key=key, k=k),
        f"`{key}` long, candidate long, rank long",
    )


def _aggregate_vote_batches(
    batches: Iterator[pa.RecordBatch], key: str, k: int
) -> Iterator[pa.RecordBatch]:
    """Rank candidates in key-sorted batches, buffering the last key's rows since they may continue in the next batch."""
    buffered = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*buffered, batch])
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start:
            yield _rank_candidates(batch.slice(0, last_key_start), key, k)
        buffered = [batch.slice(last_key_start)]
    yield from (_rank_candidates(batch, key, k) for batch in buffered)


def _rank_candidates(batch: pa.RecordBatch, key: str, k: int) -> pa.RecordBatch:
    keys, key_idx = np.unique(batch[key].to_numpy(), return_inverse=True)
    candidates, scores = (
        batch[name].flatten().to_numpy() for name in ("candidates", "scores")
    )
    stride = int(candidates.max(initial=0)) + 1
    composite_keys = (
        key_idx.repeat(batch["candidates"].value_lengths().to_numpy()) * stride
        + candidates
    )
    order = composite_keys.argsort(kind="stable")
    composite_keys = composite_keys[order]
    scores = scores[order]
    group_starts = np.flatnonzero(np.diff(composite_keys, prepend=-1))
    is_eligible = np.minimum.reduceat(scores, group_starts) != VETO
    totals = np.add.reduceat(scores, group_starts)[is_eligible]
    key_idx, candidates = np.divmod(composite_keys[group_starts][is_eligible], stride)
    order = (key_idx * (totals.max(initial=0) + 1) - totals).argsort(kind="stable")
    ranks = (
        np.arange(len(order))
        - np.searchsorted(key_idx, np.arange(len(keys)))[key_idx]
        + 1
    )
    is_top_k = ranks <= k
    return pa.record_batch(
        {
            key: keys[key_idx[is_top_k]],
            "candidate": candidates[order[is_top_k]],
            "rank": ranks[is_top_k],
        }
    )
