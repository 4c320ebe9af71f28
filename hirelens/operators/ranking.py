"""Ranking, running totals and percentiles that avoid sorting a whole group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hirelens.operators.joins import lookup_join
from hirelens.sources import advance, materialize

# Percentile buckets per natural log unit, which makes each bucket about 0.1% wide.
BUCKETS_PER_LOG_UNIT = 1024

# Number of hash buckets each group is split into when computing its running total.
NUM_HASH_BUCKETS = 1024


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, with a 1-based ``rank``.

    Spark turns the filter into a per-partition limit before the shuffle, so even the largest group shuffles only
    ``k`` rows from each partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def top_counts_with_ties(
    df: DataFrame, keys: Sequence[str], count_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group by ``count_col``, including ties. ``df`` should be persisted.

    Counts have low cardinality, so a histogram gives each group's cutoff and leaves :func:`top_k` few rows to sort.
    """
    histogram = df.groupBy(*keys, count_col).agg(F.count("*").alias("_rows"))
    rows_above = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy(F.desc(count_col))
    ) - F.col("_rows")
    top_counts = (
        histogram.withColumn("_above", rows_above)
        .where(F.col("_above") < k)
        .select(*keys, count_col)
    )
    return lookup_join(df, materialize(top_counts), [*keys, count_col], "semi")


def collect_in_rank_order(column: str) -> Column:
    """Collect the ``column`` values of a :func:`top_k` group into an array ordered by rank."""
    return F.sort_array(F.collect_list(F.struct("rank", column)))[column]


def with_ordered_id(df: DataFrame, id_col: str, *order: Column | str) -> DataFrame:
    """Materialize ``df`` with a unique numeric ``id_col`` that preserves ``order`` and is cheaper to shuffle."""
    df = materialize(df)
    return advance(
        df, df.orderBy(*order).withColumn(id_col, F.monotonically_increasing_id())
    )


def with_row_numbers(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, the 0-based global row number by ``order``.

    Rows are range-partitioned and sorted in parallel, and only each partition's first id and row count are collected.
    """
    id_exprs = {
        "part": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    indexed = materialize(df.orderBy(*order).withColumns(id_exprs))
    partition_stats = {
        partition_id: stats
        for partition_id, *stats in indexed.groupBy("part")
        .agg(F.min("position"), F.count("*"))
        .collect()
    }
    offsets, preceding_cnt = [], 0
    for partition_id in range(max(partition_stats, default=0) + 1):
        first_id, row_cnt = partition_stats.get(partition_id, (0, 0))
        offsets.append(first_id - preceding_cnt)
        preceding_cnt += row_cnt
    return indexed.withColumn(
        "position", F.col("position") - F.lit(offsets)[F.col("part")]
    ).drop("part")


def with_preceding_total(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    id_cols: Sequence[str],
    weight: Column,
    order: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the running total of ``weight`` within each ``keys`` group, excluding the current row.

    Rows are sorted by the low-cardinality ``order`` columns, then in a deterministic pseudo-random order of their
    unique ``id_cols``. A group of any size can therefore be summed in parallel hash buckets, with only the bucket
    totals combined in a single task. ``df`` is scanned twice.
    """
    df = df.withColumns(
        {
            "_lane": F.pmod(F.xxhash64(*id_cols), F.lit(NUM_HASH_BUCKETS)),
            "_weight": weight,
        }
    )
    bucket_keys = [*keys, *order, "_lane"]

    def sum_preceding(window: WindowSpec) -> Column:
        return F.sum("_weight").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("_weight")

    buckets = df.groupBy(*bucket_keys).agg(F.sum("_weight").alias("_weight"))
    buckets = buckets.select(
        *bucket_keys,
        sum_preceding(Window.partitionBy(*keys).orderBy(*order, "_lane")).alias(
            "_lane_start"
        )
    )
    running_total = F.col("_lane_start") + sum_preceding(
        Window.partitionBy(*bucket_keys).orderBy(*id_cols)
    )
    return (
        df.join(buckets, bucket_keys)
        .withColumn(output_col, running_total)
        .drop("_lane", "_weight", "_lane_start")
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``group_size`` and one exact percentile of ``value_col`` per entry in ``quantiles``.

    Values must be positive. The percentile for ``p`` is linearly interpolated at position ``p * (n - 1)`` of the sorted
    values. Spark's ``percentile`` gives the same result, but holds all of a group's distinct values in one task's memory.
    """
    cumulative_counts = _with_cumulative_counts(df, keys, value_col)

    def get_value_at(position: Column) -> Column:
        return F.max(F.when(F.col("preceding") <= position, F.col(value_col)))

    def compute_percentile(quantile: float) -> Column:
        position = (F.col("group_size") - 1) * quantile
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    return cumulative_counts.groupBy(*keys, "group_size").agg(
        *(compute_percentile(p).alias(name) for name, p in quantiles.items())
    )


def _with_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct values with ``preceding`` (the count of rows with a lower value) and ``group_size``.

    Values are binned into narrow log-scale buckets that are sorted independently. Only a group's bucket totals are
    combined in a single task.
    """
    value_counts = materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("repeats"))
    )
    value_counts = value_counts.withColumn(
        "band", F.floor(F.log(value_col) * BUCKETS_PER_LOG_UNIT)
    )
    group_window = Window.partitionBy(*keys)

    def count_preceding(window: WindowSpec) -> Column:
        return F.sum("repeats").over(window) - F.col("repeats")

    buckets = (
        value_counts.groupBy(*keys, "band")
        .agg(F.sum("repeats").alias("repeats"))
        .withColumns(
            {
                "preceding": count_preceding(group_window.orderBy("band")),
                "group_size": F.sum("repeats").over(group_window),
            }
        )
        .drop("repeats")
    )
    preceding_cnt = F.col("preceding") + count_preceding(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    return lookup_join(value_counts, materialize(buckets), [*keys, "band"]).withColumn(
        "preceding", preceding_cnt
    )
