"""Task-local part of the Jaccard join: prefix filtering under multiple orderings, then candidate verification.

A *tile* is one or two blocks of a neighbourhood. Each row has ``doc_id``, ``n_shingles``, the packed ``shingles`` that
other documents may share (rarest first), and the probe and index prefix lengths (``prefix`` and ``n_indexed``).
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from fractions import Fraction
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa

from hirelens.llm.arrays import Lists, lengths_to_offsets, mix64


def find_spanning_links(
    tile: pa.Table, threshold: Fraction, n_orderings: int
) -> Iterator[dict]:
    """Yield a spanning forest of the links in ``tile``. Rows with the same ``component`` are already connected."""
    shingle_sets = _ShingleSets(tile, threshold)
    parents = {}
    component_masks = defaultdict(int)

    def find_root(row_idx: int) -> int:
        component = shingle_sets.rows[row_idx]["component"]
        while component in parents:
            component = parents[component]
        return component

    for row_idx, candidates in enumerate(shingle_sets.candidates(n_orderings)):
        component_masks[find_root(row_idx)] |= 1 << row_idx
        candidates &= ~component_masks[find_root(row_idx)]
        while candidates:
            other_idx = candidates.bit_length() - 1
            candidates ^= 1 << other_idx
            if link := shingle_sets.link(row_idx, other_idx):
                yield link
                root = find_root(row_idx)
                other_root = find_root(other_idx)
                parents[root] = other_root
                component_masks[other_root] |= component_masks.pop(root)
                candidates &= ~component_masks[other_root]


def find_owned_links(
    tile: pa.Table, threshold: Fraction, n_orderings: int
) -> Iterator[dict]:
    """Yield the links that only ``tile`` emits: those whose rows differ in ``side`` and share no ``earlier_centres``."""
    shingle_sets = _ShingleSets(tile, threshold)
    side_masks = defaultdict(int)
    centre_masks = defaultdict(int)
    for row_idx, (row, candidates) in enumerate(
        zip(shingle_sets.rows, shingle_sets.candidates(n_orderings), strict=True)
    ):
        candidates &= ~(
            side_masks[row["side"]]
            | _lookup_row_bitmap(centre_masks, row["earlier_centres"])
        )
        side_masks[row["side"]] |= 1 << row_idx
        for centre in row["earlier_centres"]:
            centre_masks[centre] |= 1 << row_idx
        while candidates:
            other_idx = candidates.bit_length() - 1
            candidates ^= 1 << other_idx
            if link := shingle_sets.link(row_idx, other_idx):
                yield link


class _ShingleSets:
    """A tile's ``rows`` sorted by ascending set size. Subsets of rows are represented as integer bitmaps."""

    def __init__(self, tile: pa.Table, threshold: Fraction) -> None:
        self.rows = tile.sort_by(
            [("n_shingles", "ascending"), ("doc_id", "ascending")]
        ).to_pylist()
        self._numerator, self._denominator = threshold.as_integer_ratio()
        self._shingles = [
            np.frombuffer(row["shingles"], np.uint64) for row in self.rows
        ]
        self._bitmaps = _as_bitmaps(self._shingles)

    def candidates(self, n_orderings: int) -> Iterator[int]:
        """For each row, yield a bitmap of the earlier rows that share a prefix shingle with it under every ordering."""
        inverted_indexes = [defaultdict(int) for _ in range(n_orderings)]
        for row_idx, (row, shingles) in enumerate(
            zip(self.rows, self._shingles, strict=True)
        ):
            candidate_mask = (1 << row_idx) - 1
            for ordering, index in enumerate(inverted_indexes):
                ordered = (
                    np.sort(mix64(shingles + np.uint64(ordering)))
                    if ordering
                    else shingles
                )
                prefix = ordered[: row["prefix"]].tolist()
                candidate_mask &= _lookup_row_bitmap(index, prefix)
                for shingle in prefix[: row["n_indexed"]]:
                    index[shingle] |= 1 << row_idx
            yield candidate_mask

    def link(self, row_idx: int, other_idx: int) -> dict | None:
        """Return the link between two rows (``a`` < ``b``, with ``similarity``), or None if below the threshold."""
        row = self.rows[row_idx]
        other_row = self.rows[other_idx]
        intersection_size = (
            self._bitmaps[row_idx] & self._bitmaps[other_idx]
        ).bit_count()
        union_size = row["n_shingles"] + other_row["n_shingles"] - intersection_size
        if intersection_size * self._denominator < union_size * self._numerator:
            return None
        a, b = sorted((row["doc_id"], other_row["doc_id"]))
        return {"a": a, "b": b, "similarity": intersection_size / union_size}


def _lookup_row_bitmap(index: Mapping[int, int], keys: Iterable[int]) -> int:
    """Return the union of the row bitmaps stored in ``index`` for ``keys``."""
    return reduce(or_, filter(None, map(index.get, keys)), 0)


def _as_bitmaps(shingle_sets: list[np.ndarray]) -> list[int]:
    """Encode each set as an integer bitmap with one bit per distinct shingle across all sets."""
    vocabulary, shingle_indices = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    bitmaps = []
    for set_indices in Lists(
        shingle_indices, lengths_to_offsets(list(map(len, shingle_sets)))
    ):
        is_present = np.zeros(len(vocabulary), bool)
        is_present[set_indices] = True
        bitmaps.append(int.from_bytes(np.packbits(is_present).tobytes()))
    return bitmaps
