"""Exact nearest-neighbor search between two bands of vectors within a single task."""

import numpy as np

# Upper bounds on the per-dimension rounding error of a dot product of unit vectors, in single and double precision.
SINGLE_ERROR, DOUBLE_ERROR = 2.0**-20, 2.0**-49


def compute_block_max_cosines(
    left: np.ndarray, right: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for both sides, each vector's maximum cosine similarity to each block of the opposite side.

    This is the only pass over all pairs. It runs in single precision and reuses each dot product for both sides.
    """
    left_blocks = _pieces(len(left), block_size)
    right_blocks = _pieces(len(right), block_size)
    left_f32 = left.astype(np.float32)
    right_f32 = right.astype(np.float32)
    left_maxima = np.empty((len(right_blocks), len(left)), np.float32)
    right_maxima = (
        left_maxima
        if right is left
        else np.empty((len(left_blocks), len(right)), np.float32)
    )
    for i, left_block in enumerate(left_blocks):
        for j in range(i if right is left else 0, len(right_blocks)):
            cosines = left_f32[left_block] @ right_f32[right_blocks[j]].T
            left_maxima[j, left_block] = cosines.max(axis=1)
            right_maxima[i, right_blocks[j]] = cosines.max(axis=0)
    return left_maxima, right_maxima


def find_top_k_neighbors(
    queries: np.ndarray,
    candidates: np.ndarray,
    block_maxima: np.ndarray,
    block_size: int,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cosines of each query's ``k`` nearest candidates, best first, with ties broken by index.

    A query's ``k`` highest ``block_maxima`` come from ``k`` distinct candidates, so any block whose maximum is lower
    by more than the rounding error can be pruned. The remaining blocks are searched in double precision.
    """
    k, dimensions = min(k, len(candidates)), queries.shape[1]
    indices = np.zeros((len(queries), k), np.int64)
    cosines = np.full((len(queries), k), -np.inf)
    thresholds = np.full(len(queries), -np.inf)
    if len(block_maxima) >= k:
        thresholds[:] = (
            np.partition(block_maxima, -k, axis=0)[-k] - SINGLE_ERROR * dimensions
        )

    def search_block(query_idx: np.ndarray, block: slice) -> None:
        dot_products = queries[query_idx] @ candidates[block].T
        for _ in range(min(k, dot_products.shape[1])):
            best_idx = dot_products.argmax(axis=1)
            meets_threshold = (
                dot_products[np.arange(len(query_idx)), best_idx]
                >= thresholds[query_idx]
            )
            if not meets_threshold.any():
                return
            query_idx = query_idx[meets_threshold]
            dot_products = dot_products[meets_threshold]
            best_idx = best_idx[meets_threshold]
            dot_products[np.arange(len(query_idx)), best_idx] = -np.inf
            merged_indices = np.column_stack(
                [indices[query_idx], block.start + best_idx]
            )
            merged_cosines = np.column_stack(
                [
                    cosines[query_idx],
                    (queries[query_idx] * candidates[block][best_idx]).sum(axis=1),
                ]
            )
            top_k_idx = (
                np.arange(len(query_idx))[:, None],
                np.lexsort((merged_indices, -merged_cosines))[:, :k],
            )
            indices[query_idx], cosines[query_idx] = (
                merged_indices[top_k_idx],
                merged_cosines[top_k_idx],
            )
            thresholds[query_idx] = np.maximum(
                thresholds[query_idx],
                cosines[query_idx, -1] - DOUBLE_ERROR * dimensions,
            )

    for block, max_cosines in zip(
        _pieces(len(candidates), block_size), block_maxima, strict=True
    ):
        active_query_idx = np.flatnonzero(
            max_cosines >= thresholds - SINGLE_ERROR * dimensions
        )
        for batch in _pieces(len(active_query_idx), block_size):
            search_block(active_query_idx[batch], block)
    return indices, cosines


def _pieces(length: int, block_size: int) -> list[slice]:
    return [slice(start, start + block_size) for start in range(0, length, block_size)]
