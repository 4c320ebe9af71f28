"""Join helpers for lookup tables that are usually small but unbounded in size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    MapType,
    NullType,
    StringType,
    StructField,
)

from hirelens.sources import files, materialize

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# A lookup whose input files fit within this fraction of the byte limit is cheaper to compute twice than to materialize.
RECOMPUTED_SHARE = 1 / 32


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is small enough to broadcast.

    Large input files are rejected without a scan. Anything else is measured, as a small file can expand arbitrarily.
    """
    if _get_input_file_bytes(rows) > MAX_BROADCAST_BYTES:
        return False
    widths = rows.selectExpr(
        f"{' + '.join(['0L', *filter(None, map(_variable_width_sql, rows.schema))])} AS width"
    )
    [(row_cnt, variable_bytes)] = (
        widths.coalesce(1).selectExpr("count(*)", "zeroifnull(sum(width))").collect()
    )
    total_bytes = row_cnt * 8 * (len(rows.columns) + 1) + variable_bytes
    return row_cnt <= MAX_BROADCAST_ROWS and total_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``rows`` if it is within the broadcast limits."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a selection or aggregate of persisted data for :func:`lookup_join`, unless its input is tiny."""
    return (
        rows
        if 0 < _get_input_file_bytes(rows) <= MAX_BROADCAST_BYTES * RECOMPUTED_SHARE
        else materialize(rows)
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` to ``rows`` on ``keys`` using null-safe equality.

    ``lookup`` is broadcast if it is small enough. Otherwise both sides are shuffled, and adaptive query execution (AQE)
    splits skewed partitions. Pass a persisted or materialized ``lookup``: it is cheap to measure, and leaves no
    aggregation between its shuffle and the join, which would prevent the skew join optimization.
    """
    renamed = broadcast_if_small(
        lookup.withColumnsRenamed({key: f"lookup_{key}" for key in keys})
    )
    join_condition = " AND ".join(f"`{key}` <=> `lookup_{key}`" for key in keys)
    return rows.join(renamed, F.expr(join_condition), how).drop(
        *(f"lookup_{key}" for key in keys)
    )


def with_group_totals(
    counts: DataFrame, keys: Sequence[str], item_col: str, **totals: str
) -> DataFrame:
    """Join each group's totals onto its item rows.

    In ``counts``, the row with a null ``item_col`` holds the totals for its ``keys``. ``totals`` maps each new column
    to its source column in that row. A window function would give the same result, but use only one task per group.
    """
    counts = materialize(counts)
    is_total = F.col(item_col).isNull()
    group_totals = counts.where(is_total).select(
        *keys, *(F.col(column).alias(name) for name, column in totals.items())
    )
    return lookup_join(counts.where(~is_total), prepare_lookup(group_totals), keys)


def split_hot_keys(
    rows: DataFrame, key: str, size: Column, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into regular rows and hot-key rows, where a hot key's aggregate ``size`` exceeds ``limit``.

    The second result is None if there are no hot keys. Callers can then use the cheapest plan for regular keys and
    reserve the more expensive, fully parallel plan for skewed ones.
    """
    hot_keys = materialize(
        rows.groupBy(key)
        .agg(size.alias("key_size"))
        .where(F.col("key_size") > limit)
        .select(key)
    )
    if hot_keys.isEmpty():
        return rows, None
    return lookup_join(rows, hot_keys, [key], "anti"), lookup_join(
        rows, hot_keys, [key], "semi"
    )


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores, for small data that is about to be exploded into many more rows.

    AQE only sees the current size, and would coalesce the data into a few partitions.
    """
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(num_partitions, *keys)


def _get_input_file_bytes(rows: DataFrame) -> int:
    """Sum the input file sizes of ``rows``, stopping once the total exceeds the broadcast limit."""
    total_bytes = 0
    for uri in rows.inputFiles():
        total_bytes += files.size(rows.sparkSession, uri)
        if total_bytes > MAX_BROADCAST_BYTES:
            break
    return total_bytes


def _variable_width_sql(field: StructField) -> str | None:
    """Return SQL estimating the bytes a value uses beyond its fixed row slot, or None for fixed-width types."""
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"zeroifnull(octet_length(`{field.name}`))"
    if isinstance(field.dataType, (AtomicType, NullType)):
        return None
    slot_bytes = (
        f"8L * size(`{field.name}`)"
        if isinstance(field.dataType, (ArrayType, MapType))
        else "0"
    )
    return f"zeroifnull({slot_bytes} + octet_length(to_json(`{field.name}`)))"
