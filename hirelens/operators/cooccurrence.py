"""Co-occurrence counting and frequent itemset mining.

A basket is a sorted array of distinct ``items`` with a ``weight``, the number of rows or postings it represents.
The support of an item or itemset is the total weight of the baskets that contain it.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators.joins import (
    lookup_join,
    split_hot_keys,
    repartition_across_cores,
)
from hirelens.sources import materialize

# Maximum number of items that a single row may explode into pairs.
MAX_BASKET_ITEMS = 1024

# Up to this size, generating all of a basket's pairs is cheaper than pruning its infrequent items first.
SHORT_BASKET_ITEMS = 32

# Passes between checkpoints. The many small itemsets of the early passes are cheaper to recompute than to materialize.
PASSES_PER_CHECKPOINT = 4


def build_baskets(rows: DataFrame, items: Column) -> DataFrame:
    """Materialize the distinct sorted ``items`` arrays, each with its row count as ``weight`` and a ``basket`` id."""
    baskets = rows.groupBy(items.alias("items")).agg(F.count("*").alias("weight"))
    return materialize(
        baskets.withColumn("basket", F.monotonically_increasing_id())
    ).where(F.size("items") > 0)


def find_frequent_items(
    baskets: DataFrame, min_weight: int, oversized: DataFrame | None = None
) -> DataFrame:
    """Materialize each ``item`` whose support (``weight``) is at least ``min_weight``."""
    counts = (
        _explode_baskets(baskets, oversized)
        .groupBy("item")
        .agg(F.sum("weight").alias("weight"))
    )
    return materialize(counts.where(F.col("weight") >= min_weight))


def count_item_pairs(
    baskets: DataFrame, min_weight: int, oversized: DataFrame | None = None
) -> DataFrame:
    """Return the item pairs (``a`` < ``b``) whose support (``weight``) is at least ``min_weight``.

    ``oversized`` holds additional baskets, too large for an array, as rows of ``basket``, ``item`` and ``weight``.
    Long baskets are counted exactly. Unless they are a minority of the work, their pair expansion is optimized:

    * items below ``min_weight`` cannot be in a frequent pair and are pruned, then identical baskets are merged;
    * the largest baskets, while their combined weight is below ``min_weight``, cannot make a pair frequent on their
      own, so they are only looked up for pairs generated from other baskets;
    * other baskets over ``MAX_BASKET_ITEMS`` are split into blocks, and the block pairs are spread across the cluster.
    """
    is_frequent = F.col("weight") >= min_weight
    is_long = F.size("items") > SHORT_BASKET_ITEMS
    if oversized is None and _are_mostly_short(baskets):
        return _sum_pair_weights(_generate_basket_pairs(baskets)).where(is_frequent)

    frequent_items = find_frequent_items(baskets, min_weight, oversized).select("item")
    basket_items = materialize(
        lookup_join(
            _explode_baskets(baskets.where(is_long), oversized),
            frequent_items,
            ["item"],
            "semi",
        )
    )
    regular, large = split_hot_keys(
        basket_items, "basket", F.count("*"), MAX_BASKET_ITEMS
    )
    pruned = (
        regular.groupBy("basket", "weight")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .groupBy("items")
        .agg(F.sum("weight").alias("weight"))
    )
    pairs = _generate_basket_pairs(baskets.where(~is_long)).union(
        _generate_basket_pairs(repartition_across_cores(pruned))
    )
    return (
        _sum_pair_weights(pairs)
        if large is None
        else _sum_with_large_baskets(pairs, large, min_weight)
    ).where(is_frequent)


def find_frequent_itemsets(baskets: DataFrame, min_weight: int) -> DataFrame:
    """Return each sorted ``itemset`` of two or more items whose support (``weight``) is at least ``min_weight``.

    Each pass extends only the frequent itemsets by one item, so a basket is never expanded into all its subsets.
    Every pass is a regular aggregation that can spill to disk, whereas FP-growth holds a tree per item in memory.
    """

    def extend_itemsets(itemsets: DataFrame) -> DataFrame:
        return itemsets.select(
            "*", F.posexplode("items").alias("position", "item")
        ).select(
            F.array_append("itemset", F.col("item")).alias("itemset"),
            _slice_after_position("items").alias("items"),
            "weight",
        )

    candidates = extend_itemsets(
        materialize(baskets).withColumn("itemset", F.slice("items", 1, 0))
    )
    frequent_itemsets = []
    while True:
        candidates = extend_itemsets(candidates)
        counts = candidates.groupBy("itemset").agg(F.sum("weight").alias("weight"))
        frequent_itemsets.append(
            materialize(counts.where(F.col("weight") >= min_weight))
        )
        if frequent_itemsets[-1].isEmpty():
            return reduce(DataFrame.union, frequent_itemsets)
        candidates = lookup_join(
            candidates, frequent_itemsets[-1].select("itemset"), ["itemset"], "semi"
        )
        if len(frequent_itemsets) % PASSES_PER_CHECKPOINT == 0:
            candidates = repartition_across_cores(
                materialize(candidates.where(F.size("items") > 0))
            )


def compute_profession_dot_products(vectors: DataFrame) -> DataFrame:
    """Compute weighted dot products between professions that co-occur in a row of ``vectors``.

    Each row has a ``weight`` and ``entries``, an array of ``profession_id`` and ``value`` sorted by id, so its length
    is bounded by the number of professions. For each pair, ``shared`` is the total weight of the rows containing both,
    ``product`` is their weighted dot product, and ``square_a`` and ``square_b`` are their weighted squared norms.
    """
    first = F.col("first")
    second = F.col("second")
    weight = F.col("weight")
    dot_products = (
        vectors.select("*", F.posexplode("entries").alias("position", "first"))
        .withColumn(
            "second",
            F.explode(F.slice("entries", F.col("position") + 1, F.size("entries"))),
        )
        .groupBy(
            first["profession_id"].alias("profession_a"),
            second["profession_id"].alias("profession_b"),
        )
        .agg(
            F.sum(weight).alias("shared"),
            F.sum(weight * first["value"] * second["value"]).alias("product"),
        )
    )
    is_self_pair = F.col("profession_a") == F.col("profession_b")
    squared_norm = F.max(F.when(is_self_pair, F.col("product")))
    squared_norms = {
        f"square_{side}": squared_norm.over(Window.partitionBy(f"profession_{side}"))
        for side in "ab"
    }
    return dot_products.withColumns(squared_norms).where(~is_self_pair)


def _slice_after_position(array_col: str) -> Column:
    return F.slice(array_col, F.col("position") + 2, F.size(array_col))


def _are_mostly_short(baskets: DataFrame) -> bool:
    size = F.size("items").cast("bigint")
    long_minus_short_cost = F.sum(
        F.when(size > SHORT_BASKET_ITEMS, 1).otherwise(-1) * size * size
    )
    [(needs_pruning,)] = baskets.agg(
        (long_minus_short_cost > 0) | (F.max(size) > MAX_BASKET_ITEMS)
    ).collect()
    return not needs_pruning


def _explode_baskets(baskets: DataFrame, oversized: DataFrame | None) -> DataFrame:
    """Return one row per ``basket`` and ``item``, prefixing ``baskets`` ids to avoid collisions with ``oversized``."""
    basket_items = baskets.selectExpr(
        "'listed ' || basket AS basket", "explode(items) AS item", "weight"
    )
    return (
        basket_items
        if oversized is None
        else basket_items.union(
            oversized.selectExpr("string(basket)", "item", "weight")
        )
    )


def _generate_basket_pairs(baskets: DataFrame) -> DataFrame:
    exploded = baskets.select("*", F.posexplode("items").alias("position", "a"))
    return exploded.select(
        "a", F.explode(_slice_after_position("items")).alias("b"), "weight"
    )


def _sum_pair_weights(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def _sum_with_large_baskets(
    pairs: DataFrame, basket_items: DataFrame, min_weight: int
) -> DataFrame:
    sizes = materialize(
        basket_items.groupBy("basket", "weight").agg(F.count("*").alias("size"))
    )
    giant_basket_ids = []
    weight_budget = min_weight - 1
    for basket in sizes.orderBy(F.desc("size"), "basket").take(min_weight - 1):
        if basket.weight <= weight_budget:
            giant_basket_ids.append(basket.basket)
            weight_budget -= basket.weight

    is_giant_basket = F.col("basket").isin(giant_basket_ids)
    counts = _sum_pair_weights(
        pairs.unionByName(
            _generate_pairs_by_block(basket_items.where(~is_giant_basket), sizes)
        )
    )
    return _add_giant_basket_weights(counts, basket_items.where(is_giant_basket))


def _generate_pairs_by_block(basket_items: DataFrame, sizes: DataFrame) -> DataFrame:
    block_counts = sizes.select(
        "basket", F.ceil(F.col("size") / MAX_BASKET_ITEMS).alias("blocks")
    )
    blocks = (
        lookup_join(basket_items, block_counts, ["basket"])
        .groupBy(
            "basket",
            "weight",
            "blocks",
            F.pmod(F.xxhash64("item"), F.col("blocks")).alias("block"),
        )
        .agg(F.collect_list("item").alias("items"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    join_keys = ["basket", "block", "partner"]
    partner_blocks = blocks.select("basket", "partner", "block", "items").toDF(
        *join_keys, "partner_items"
    )
    return (
        repartition_across_cores(blocks, *join_keys)
        .join(partner_blocks, join_keys)
        .withColumn("a", F.explode("items"))
        .select("a", F.explode("partner_items").alias("b"), "weight")
        .where(F.col("a") < F.col("b"))
    )


def _add_giant_basket_weights(
    counts: DataFrame, giant_basket_items: DataFrame
) -> DataFrame:
    baskets_by_item = materialize(
        giant_basket_items.groupBy("item").agg(
            F.collect_list(F.struct("basket", "weight")).alias("of")
        )
    )
    for side in "ab":
        counts = lookup_join(
            counts, baskets_by_item.toDF(side, f"giants_{side}"), [side], "left"
        )
    shared_baskets = F.array_intersect("giants_a", "giants_b")
    total_weight = F.aggregate(
        shared_baskets, "weight", lambda acc, basket: acc + basket["weight"]
    )
    return counts.select("a", "b", F.coalesce(total_weight, "weight").alias("weight"))
