"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

# Modulus (a Mersenne prime) and base of the polynomial rolling hash.
MODULUS = 2**61 - 1
BASE = 1_000_000_007

Tokens = list[int | None]


class Tile(NamedTuple):
    """A match of ``length`` tokens, starting at ``pattern_start`` in the pattern and ``text_start`` in the text."""

    pattern_start: int
    text_start: int
    length: int


def find_greedy_tiles(
    pattern: Sequence[int], text: Sequence[int | None], min_length: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens until no run of at least ``min_length`` remains.

    Ties are broken by earliest position in the pattern, then in the text. ``None`` never matches. Each scan uses a
    minimum search length, which is halved once all matches of at least that length are exhausted.
    """
    pattern, text, tiles = list(pattern), list(text), []
    search_length = max(min(len(pattern), len(text)), min_length)
    while True:
        matches = [
            (-length, *starts)
            for *starts, length in _find_maximal_matches(pattern, text, search_length)
        ]
        heapq.heapify(matches)
        while matches:
            negative_length, *starts = heapq.heappop(matches)
            match = Tile(*starts, -negative_length)
            unmarked_runs = list(_find_unmarked_runs(match, pattern, text))
            if unmarked_runs == [match]:
                tiles.append(match)
                for tokens, start in zip((pattern, text), starts, strict=True):
                    tokens[start : start + match.length] = [None] * match.length
                continue
            for run in unmarked_runs:
                if run.length >= search_length:
                    heapq.heappush(
                        matches, (-run.length, run.pattern_start, run.text_start)
                    )
        if (
            search_length == min_length
            or len(pattern) - pattern.count(None) < min_length
        ):
            return tiles
        search_length = max(search_length // 2, min_length)


def _iter_rolling_hashes(tokens: Tokens, length: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and hash of every window of ``length`` unmarked tokens."""
    outgoing_weight = pow(BASE, length, MODULUS)
    value = run_length = 0
    for i, token in enumerate(tokens):
        if token is None:
            value = run_length = 0
            continue
        run_length += 1
        value = (
            value * BASE
            + token
            - (tokens[i - length] * outgoing_weight if run_length > length else 0)
        ) % MODULUS
        if run_length >= length:
            yield i - length + 1, value


def _find_maximal_matches(
    pattern: Tokens, text: Tokens, min_length: int
) -> Iterator[Tile]:
    """Yield the maximal common runs of at least ``min_length`` unmarked tokens."""

    def tokens_match(i: int, j: int) -> bool:
        return (
            0 <= i < len(pattern)
            and 0 <= j < len(text)
            and None is not pattern[i] == text[j]
        )

    pattern_starts_by_hash = defaultdict(list)
    for i, window_hash in _iter_rolling_hashes(pattern, min_length):
        pattern_starts_by_hash[window_hash].append(i)
    for j, window_hash in (
        _iter_rolling_hashes(text, min_length) if pattern_starts_by_hash else ()
    ):
        for i in pattern_starts_by_hash.get(window_hash, ()):
            if (
                not tokens_match(i - 1, j - 1)
                and pattern[i : i + min_length] == text[j : j + min_length]
            ):
                length = min_length
                while tokens_match(i + length, j + length):
                    length += 1
                yield Tile(i, j, length)


def _find_unmarked_runs(match: Tile, pattern: Tokens, text: Tokens) -> Iterator[Tile]:
    """Yield the parts of ``match`` that are not covered by earlier tiles."""
    pattern_start, text_start, length = match
    for marked, offsets in groupby(
        range(length),
        lambda i: None in (pattern[pattern_start + i], text[text_start + i]),
    ):
        if not marked:
            first, *rest = offsets
            yield Tile(pattern_start + first, text_start + first, 1 + len(rest))
