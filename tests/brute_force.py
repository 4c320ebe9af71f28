"""Brute-force reference implementations of the library's algorithms."""

import json
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping
from contextlib import suppress
from datetime import date
from itertools import combinations

import numpy as np

from hirelens.sources.schemas import COLLECTED_POSTING

EdgeWeights = Mapping[tuple[Hashable, Hashable], int]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        previous_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(
                min(previous_row[j + 1] + 1, row[j] + 1, previous_row[j] + (x != y))
            )
    return row[-1]


def components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, omitting single-node components."""
    component_by_node: dict = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {
        node: min(nodes) for node, nodes in component_by_node.items() if len(nodes) > 1
    }


def frequent_itemsets(
    baskets: Iterable[tuple[list, int]], sizes: Iterable[int], min_weight: int
) -> dict[tuple, int]:
    weights = Counter()
    for size in sizes:
        for items, weight in baskets:
            weights.update(dict.fromkeys(combinations(items, size), weight))
    return {
        itemset: weight for itemset, weight in weights.items() if weight >= min_weight
    }


def pagerank(edges: EdgeWeights, damping: float = 0.85) -> dict:
    """Compute PageRank by solving the linear system directly."""
    node_index = {
        node: index
        for index, node in enumerate({node for edge in edges for node in edge})
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for (a, b), weight in edges.items():
        weights[node_index[a], node_index[b]] = weights[
            node_index[b], node_index[a]
        ] = weight
    restart = np.full(len(node_index), (1 - damping) / len(node_index))
    scores = np.linalg.solve(
        np.eye(len(node_index)) - damping * weights / weights.sum(axis=0), restart
    )
    return dict(zip(node_index, scores, strict=True))


def modularity(edges: EdgeWeights, community: Mapping) -> float:
    total_weight = sum(edges.values())
    internal_weight = 0
    volumes = defaultdict(int)
    for (a, b), weight in edges.items():
        internal_weight += weight * (community[a] == community[b])
        volumes[community[a]] += weight
        volumes[community[b]] += weight
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def reject_reason(payload: str) -> str | None:
    """Validate a feed line with Python's JSON parser and return its rejection reason, or ``None`` if it is valid."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def is_iso_date(text: str) -> bool:
        with suppress(ValueError):
            return date.fromisoformat(text).isoformat() == text
        return False

    validators = {
        "bigint": lambda value: type(value) is int and -(2**63) <= value < 2**63,
        "double": lambda value: type(value) in (int, float),
        "string": lambda value: type(value) is str,
        "date": lambda value: type(value) is str and is_iso_date(value),
        "array<string>": lambda value: type(value) is list
        and all(isinstance(item, str | None) for item in value),
    }
    try:
        parsed = json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        return "not_object"
    if not isinstance(parsed, dict):
        return "not_object"
    record = {name: value for name, value in parsed.items() if value is not None}
    if "shedule" in record:
        record.setdefault("schedule", record["shedule"])
    if "vacancy_id" not in record:
        return "no_id"
    known_fields = (field for field in COLLECTED_POSTING if field.name in record)
    return (
        None
        if all(
            validators[field.dataType.simpleString()](record[field.name])
            for field in known_fields
        )
        else "bad_field"
    )
