"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

At most two pieces longer than a third of the capacity fit in one sequence, so these are first paired greedily, longest
first. The shorter pieces are then placed using best-fit decreasing bin packing.

Pieces of equal length are interchangeable, so both steps operate on a length histogram and on runs of identically
filled sequences. The size of this state depends on the capacity rather than the corpus. Each piece's position is then
derived from its rank among pieces of the same length, giving the same result as packing in a single process.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.operators.joins import broadcast_if_small
from hirelens.operators.ranking import with_preceding_total
from hirelens.sources import materialize

CAPACITY = 4096


class Placement(NamedTuple):
    """Assigns ``pieces`` of one ``length``, ``per_sequence`` at a time from ``first_sequence``, at offset ``filled``."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    filled: int


class _SequenceRun(NamedTuple):
    """A run of consecutive ``sequences`` starting at ``first``, each with room for ``gap`` more tokens."""

    gap: int
    first: int
    sequences: int


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``. Both start at 0 and leave no gaps.

    Each row needs a unique (``doc_id``, ``piece``) key and a ``length`` from 1 to ``capacity``, as produced by
    :func:`hirelens.llm.tokens.tokenize_into_pieces`; any other length raises ``ValueError``. Existing ``sequence_id``
    and ``offset`` columns are replaced, and all others are preserved. Pieces of equal length are placed in a
    deterministic pseudo-random order, which mixes adjacent documents. Empty input produces no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    piece_rows = materialize(pieces).select(
        "doc_id", "piece", "length", F.struct("*").alias("row")
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(piece_rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
    plan = pa.Table.from_pylist(
        [placement._asdict() for placement in plan_packing(histogram, capacity)], schema
    )
    plan = broadcast_if_small(pieces.sparkSession.createDataFrame(plan))
    ranked = with_preceding_total(
        piece_rows, "rank", ["length"], ["doc_id", "piece"], F.lit(1)
    )
    return (
        ranked.join(plan, "length")
        .where("rank >= first_rank AND rank < first_rank + pieces")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "filled + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with the pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = placed_pieces.groupBy("sequence_id").agg(parts)
    ids_expr = "aggregate(parts.ids, X'', (head, part) -> concat(head, part)) AS ids"
    return sequences.selectExpr(
        "sequence_id", ids_expr, "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute the placements from a histogram of piece lengths."""
    state = _PackingState(histogram, capacity)
    for longer, shorter, count in _pair_piece_lengths(
        {k: n for k, n in histogram.items() if 3 * k > capacity}, capacity
    ):
        run = state.fill(state.open(count), longer, 1)
        state.keep(state.fill(run, shorter, 1) if shorter else run)
    for length in sorted((k for k in histogram if 3 * k <= capacity), reverse=True):
        state.fit_best(length)
    return state.placements


def _pair_piece_lengths(
    counts: dict[int, int], capacity: int
) -> Iterator[tuple[int, int, int]]:
    """Greedily pair the longest remaining piece with the longest piece that fits alongside it.

    Yields ``(longer, shorter, count)``, where ``shorter`` is 0 if no piece fits.
    """
    lengths = sorted(counts)
    while lengths:
        longer = lengths[-1]
        idx = bisect_right(
            lengths, capacity - longer, hi=len(lengths) - (counts[longer] == 1)
        )
        shorter = lengths[idx - 1] if idx else 0
        count = (
            counts[longer] // 2
            if shorter == longer
            else min(counts[longer], counts.get(shorter, counts[longer]))
        )
        yield longer, shorter, count
        for length in filter(None, (longer, shorter)):
            counts[length] -= count
            if not counts[length]:
                del lengths[bisect_left(lengths, length)]


class _PackingState:
    """Tracks the open sequences as runs sorted by remaining capacity."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.histogram = histogram
        self.capacity = capacity
        self.placed = dict.fromkeys(histogram, 0)
        self.placements: list[Placement] = []
        self.runs: list[_SequenceRun] = []
        self.sequences = 0

    def open(self, n_sequences: int) -> _SequenceRun:
        self.sequences += n_sequences
        return _SequenceRun(self.capacity, self.sequences - n_sequences, n_sequences)

    def fill(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        if n_pieces := per_sequence * run.sequences:
            offset = self.capacity - run.gap
            self.placements.append(
                Placement(
                    length,
                    self.placed[length],
                    n_pieces,
                    run.first,
                    per_sequence,
                    offset,
                )
            )
            self.placed[length] += n_pieces
        return run._replace(gap=run.gap - per_sequence * length)

    def keep(self, run: _SequenceRun) -> None:
        if run.gap and run.sequences:
            insort(self.runs, run)

    def fit_best(self, length: int) -> None:
        """Place all pieces of ``length`` by best fit. A chosen sequence stays the best fit until it has no room."""
        while remaining := self.histogram[length] - self.placed[length]:
            idx = bisect_left(self.runs, (length,))
            run = (
                self.runs.pop(idx)
                if idx < len(self.runs)
                else self.open(-(-remaining // (self.capacity // length)))
            )
            per_sequence = min(run.gap // length, remaining)
            n_sequences = min(run.sequences, remaining // per_sequence)
            self.keep(
                self.fill(run._replace(sequences=n_sequences), length, per_sequence)
            )
            self.keep(
                _SequenceRun(
                    run.gap, run.first + n_sequences, run.sequences - n_sequences
                )
            )
