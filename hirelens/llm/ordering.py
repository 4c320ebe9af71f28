"""Compute lag and lead over a global sort order without sorting all rows in a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 2048

# Limits the boundary keys collected to the driver. Past this limit, ranges grow and Spark spills their sorts to disk.
MAX_RANGES = 2**16


def count_below(bounds: Sequence, value: Column) -> Column:
    """Count the sorted ``bounds`` that are less than ``value``, using binary search."""
    if not bounds:
        return F.lit(0)
    bounds_array = F.array(*map(F.lit, bounds))
    steps = F.lit([1 << power for power in reversed(range(len(bounds).bit_length()))])

    def advance(acc: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, acc + step - 1) < value, acc + step
        ).otherwise(acc)

    return F.aggregate(steps, F.lit(0), advance)


def with_lag_and_lead(
    rows: DataFrame, key: str, value: Column, keys: DataFrame | None = None
) -> DataFrame:
    """Add ``before`` and ``after``: the lag and lead of ``value`` ordered by the unique ``key``, or null at the ends.

    Rows are shuffled once into key ranges, and each range's first and last rows are replicated to the adjacent range.
    Pass ``keys`` to compute the range boundaries from a DataFrame that is cheaper to evaluate than ``rows``.
    """
    keys = (rows if keys is None else keys).select(key)
    n_ranges = min(math.ceil((keys.count() + 1) / ROWS_PER_RANGE), MAX_RANGES)
    partitioned = keys.repartitionByRange(n_ranges, key).withColumn(
        "_range", F.spark_partition_id()
    )
    bounds = sorted(
        (first, last)
        for _, first, last in partitioned.groupBy("_range")
        .agg(F.min(key), F.max(key))
        .collect()
    )
    min_keys = [first for first, _ in bounds]
    max_keys = [last for _, last in bounds]

    range_id = F.col("_range")
    target_ranges = F.sequence(
        range_id - F.col(key).isin(min_keys[1:]).cast("int"),
        range_id + F.col(key).isin(max_keys[:-1]).cast("int"),
    )
    replicated = rows.withColumn(
        "_range", count_below(max_keys[:-1], F.col(key))
    ).withColumn("_visited", F.explode(target_ranges))
    window = Window.partitionBy("_visited").orderBy(key)
    with_neighbours = replicated.withColumns(
        {"before": F.lag(value).over(window), "after": F.lead(value).over(window)}
    )
    return with_neighbours.where(range_id == F.col("_visited")).drop(
        "_range", "_visited"
    )
