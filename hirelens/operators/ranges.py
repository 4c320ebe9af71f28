"""Size-bounded range partitioning for rows whose arrays are about to be exploded and aggregated."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.counts import sum_if
from hirelens.operators.joins import lookup_join
from hirelens.sources import materialize

# Each item may become its own group, using about 100 bytes in each of a task's few aggregations and sorts.
ITEMS_PER_TASK = 300_000


def partition_by_key_ranges(
    rows: DataFrame, keys: Sequence[str], item_cnt: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Range-partition ``rows`` by ``keys``, targeting a total ``item_cnt`` of at most ``ITEMS_PER_TASK`` per partition.

    Any grouping that includes ``keys`` then avoids a shuffle, and more data produces more tasks instead of larger ones.
    The second result holds the unshuffled rows of hot keys too large for one task, or None if there are none. Aggregate
    those separately with the usual two-phase aggregation. Pass persisted ``rows``, since they are also scanned to
    compute key sizes and range boundaries.
    """
    key_sizes = rows.groupBy(*keys).agg(F.sum(item_cnt).alias("key_size"))
    is_hot = F.col("key_size") > ITEMS_PER_TASK
    [(hot_key_cnt, regular_item_cnt)] = key_sizes.agg(
        F.count_if(is_hot), sum_if(~is_hot, "key_size")
    ).collect()
    hot_rows = None
    if hot_key_cnt:
        hot_keys = materialize(key_sizes.where(is_hot).select(*keys))
        rows, hot_rows = lookup_join(rows, hot_keys, keys, "anti"), lookup_join(
            rows, hot_keys, keys, "semi"
        )
    num_partitions = max(
        math.ceil((regular_item_cnt or 0) / ITEMS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.repartitionByRange(num_partitions, *keys), hot_rows
