"""Tests that nearest-neighbor search is exact even though most pairs are only compared approximately."""

import re
from unittest import mock

import numpy as np
import pytest

from hirelens.models import embeddings
from hirelens.operators.nearest import find_top_k_neighbors, compute_block_max_cosines
from tests.samples import make_table_df, posting


def unit_vectors(count: int, spread: float, seed: int) -> np.ndarray:
    vectors = 1 + spread * np.random.default_rng(seed).standard_normal((count, 32))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "spread", [100, 1e-2, 1e-4], ids=["far apart", "close", "alike in single precision"]
)
@pytest.mark.parametrize(
    "other_cnt", [None, 3, 333], ids=["one band", "few candidates", "two bands"]
)
def test_top_k_neighbors_are_exact_in_both_directions(spread, other_cnt):
    left = unit_vectors(250, spread, 1)
    right = left if other_cnt is None else unit_vectors(other_cnt, spread, 2)

    for queries, candidates, block_maxima in zip(
        (left, right),
        (right, left),
        compute_block_max_cosines(left, right, 16),
        strict=True,
    ):
        indices, cosines = find_top_k_neighbors(
            queries, candidates, block_maxima, 16, 6
        )

        exact_cosines = (queries[:, None] * candidates).sum(axis=2)
        assert (
            indices.tolist()
            == np.argsort(-exact_cosines, kind="stable")[:, :6].tolist()
        )
        assert (
            cosines.tolist()
            == np.take_along_axis(exact_cosines, indices, axis=1).tolist()
        )


def test_ties_between_equal_or_zero_vectors_are_broken_by_index():
    vectors = np.tile([[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]], (20, 1))
    indices, _ = find_top_k_neighbors(
        vectors, vectors, compute_block_max_cosines(vectors, vectors, 4)[0], 4, 3
    )
    assert indices.tolist() == [[0, 3, 6], [1, 4, 7], [0, 1, 2]] * 20


def test_skill_context_map_is_not_rebuilt_per_vector_element(spark, capsys):
    with mock.patch.object(
        embeddings, "materialize", wraps=embeddings.materialize
    ) as materialize_spy:
        embeddings.embed_skills(
            make_table_df(spark, "vacancies", [posting(skills=["a", "b", "c"])])
        )

    materialize_spy.call_args.args[0].explain("formatted")
    plan = capsys.readouterr().out
    assert "map_from_entries" in plan
    assert not re.search(r"lambdafunction\((\w+\()*map_from_entries", plan)
