"""Brute-force reference implementations that compute the expected output of the operators."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product


def words_of(text: str) -> list[bytes]:
    return text.encode().lower().split()


def unigram_scores(
    training_texts: list[str], texts: dict[int, str]
) -> dict[int, tuple[int, int, float]]:
    """Return the token count, in-vocabulary token count and log10 probability of each text."""
    counts = Counter(
        token for text in training_texts for token in [*words_of(text), "end"]
    )
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    scores = {}
    for doc_id, text in texts.items():
        freqs = [counts[token] for token in [*words_of(text), "end"]]
        scores[doc_id] = (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((freq + 0.5) / denominator) for freq in freqs),
        )
    return scores


def shingle_sets(texts: dict[int, str], shingle_size: int = 5) -> dict[int, set]:
    sets = {}
    for doc_id, text in texts.items():
        words = words_of(text)
        sets[doc_id] = (
            {
                tuple(words[k : k + shingle_size])
                for k in range(max(len(words) - shingle_size + 1, 1))
            }
            if words
            else set()
        )
    return sets


def jaccard_pairs(
    sets: dict[int, set], threshold: str = "0.8"
) -> list[tuple[int, int, float]]:
    """Return every pair of ids whose Jaccard similarity is at least ``threshold``, with that similarity."""
    non_empty_ids = sorted(doc_id for doc_id in sets if sets[doc_id])
    pairs = (
        (a, b, Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        for a, b in combinations(non_empty_ids, 2)
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in pairs
        if similarity >= Fraction(threshold)
    ]


def jaccard_components(
    texts: dict[int, str], threshold: str = "0.8", shingle_size: int = 5
) -> dict[int, tuple[int, int]]:
    """Return each text's distinct shingle count and the smallest id in its connected component."""
    sets = shingle_sets(texts, shingle_size)
    components, min_similarity = {doc_id: doc_id for doc_id in texts}, Fraction(
        threshold
    )
    for a, b in combinations(texts, 2):
        overlap = len(sets[a] & sets[b])
        if (
            overlap
            and overlap >= min_similarity * (len(sets[a]) + len(sets[b]) - overlap)
            and components[a] != components[b]
        ):
            new_label, old_label = sorted((components[a], components[b]))
            components = {
                doc_id: new_label if label == old_label else label
                for doc_id, label in components.items()
            }
    return {doc_id: (len(sets[doc_id]), components[doc_id]) for doc_id in texts}


def remove_repeated_substrings(
    texts: dict[int, str], length: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return, per text, the spans covered by repeated ``length``-byte substrings and the remaining bytes."""
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[k : k + length]
        for data in encoded.values()
        for k in range(len(data) - length + 1)
    )
    results = {}
    for doc_id, data in encoded.items():
        mask = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if counts[data[k : k + length]] > 1:
                mask[k : k + length] = b"x" * length
        remaining = bytes(
            byte
            for byte, is_repeated in zip(data, mask, strict=True)
            if not is_repeated
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", mask)
        ], remaining
    return results


def greedy_string_tiling(
    pattern: list, text: list, min_length: int
) -> list[tuple[int, int, int]]:
    """Run greedy string tiling, searching every pair of start positions for each tile."""
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        best = 0, 0, 0
        for pattern_start, text_start in product(range(len(pattern)), range(len(text))):
            length = 0
            max_length = min(len(pattern) - pattern_start, len(text) - text_start)
            while (
                length < max_length
                and None
                is not pattern[pattern_start + length]
                == text[text_start + length]
            ):
                length += 1
            best = max(
                best, (pattern_start, text_start, length), key=lambda match: match[2]
            )
        pattern_start, text_start, length = best
        if length < min_length:
            return tiles
        tiles.append(best)
        pattern[pattern_start : pattern_start + length] = text[
            text_start : text_start + length
        ] = [None] * length


def packed_sequence_lengths(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted sequence lengths after pairing long pieces and packing the rest by best-fit decreasing."""
    long_lengths = sorted(length for length in lengths if 3 * length > capacity)
    sequence_lengths = []
    while long_lengths:
        sequence_lengths.append(long_lengths.pop())
        if paired_length := max(
            (
                length
                for length in long_lengths
                if sequence_lengths[-1] + length <= capacity
            ),
            default=0,
        ):
            long_lengths.remove(paired_length)
            sequence_lengths[-1] += paired_length
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if best_fit := max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        ):
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


def common_subsequence_length(left: list, right: list) -> int:
    lengths = defaultdict(int)
    for (i, a), (j, b) in product(enumerate(left), enumerate(right)):
        lengths[i, j] = (
            lengths[i - 1, j - 1] + 1
            if a == b
            else max(lengths[i - 1, j], lengths[i, j - 1])
        )
    return lengths[len(left) - 1, len(right) - 1]
