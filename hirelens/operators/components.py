"""Reachability in graphs of any depth.

Each iteration halves the remaining work, so the number of iterations is logarithmic in the longest path. Each
iteration's result is materialized and replaces the previous one, which keeps query plans short and limits
recomputation after an executor is lost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.operators.joins import prepare_lookup, lookup_join
from hirelens.sources import advance, materialize, release


def find_roots(pointers: DataFrame) -> DataFrame:
    """Follow acyclic pointers from ``node`` to ``target``; return each node's root as ``target``, with its ``hops``.

    A node with no row of its own is a root.
    """
    return _compress_paths(pointers).drop("moving")


def _compress_paths(pointers: DataFrame) -> DataFrame:
    paths = materialize(
        pointers.select(
            "node", "target", F.lit(1).alias("hops"), F.lit(True).alias("moving")
        )
    )
    while True:
        next_paths = paths.toDF("target", "next_target", "next_hops", "next_moving")
        compressed = lookup_join(
            paths.where("moving"), next_paths, ["target"], "left"
        ).select(
            "node",
            F.coalesce("next_target", "target").alias("target"),
            (F.col("hops") + F.zeroifnull("next_hops")).alias("hops"),
            F.coalesce("next_moving", F.lit(False)).alias("moving"),
        )
        paths = advance(paths, compressed.unionByName(paths.where(~F.col("moving"))))
        if paths.where("moving").isEmpty():
            return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` connected to another by an edge (``a``, ``b``).

    Each component is identified by its smallest node.
    """
    members = _contract_graph(materialize(_normalize_edges(edges))).toDF(
        "node", "component"
    )
    return members.union(
        members.select(F.col("component").alias("node"), "component").distinct()
    )


def _contract_graph(edges: DataFrame) -> DataFrame:
    """Map each node to its component, omitting the smallest node of each component.

    ``edges`` must be normalized and materialized. Each node points to its smallest neighbor, if that is smaller than
    the node itself. The resulting trees are contracted to their roots, and the remaining edges between roots are
    processed recursively.
    """
    if edges.isEmpty():
        return edges

    paths = _compress_paths(
        edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("target"))
    )
    trees = paths.select("node", "target")
    merged_roots = _contract_graph(
        advance(
            edges, _normalize_edges(_relabel(_relabel(edges, "a", trees), "b", trees))
        )
    )
    members = materialize(
        merged_roots.toDF("node", "component").union(
            _relabel(trees, "target", merged_roots)
        )
    )
    release(paths, merged_roots)
    return members


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, order each edge so that ``a`` < ``b``, and deduplicate."""
    edges = edges.where(F.col("a") != F.col("b"))
    return edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values in ``column`` using the (old, new) pairs in ``mapping``, leaving unmatched values unchanged."""
    joined = lookup_join(df, mapping.toDF(column, "replacement"), [column], "left")
    return joined.withColumn(column, F.coalesce("replacement", column)).drop(
        "replacement"
    )


def with_component_sizes(members: DataFrame) -> DataFrame:
    """Add ``component_size``, the number of rows with the same ``component``."""
    sizes = prepare_lookup(
        members.groupBy("component").agg(F.count("*").alias("component_size"))
    )
    return lookup_join(members, sizes, ["component"])


def find_ancestors(parents: DataFrame) -> DataFrame:
    """Pair each ``node`` with itself and every ``ancestor`` reachable via ``parent``, once each even in a cycle.

    Each node's ancestor path doubles in length per iteration, until it reaches a root or stops growing.
    """
    paths = parents.select(
        "node", F.array("node").alias("line"), F.col("parent").alias("above")
    )
    while True:
        next_paths = paths.toDF("above", "more", "beyond")
        extended = F.array_union("line", F.coalesce("more", F.array()))
        has_next = F.col("beyond").isNotNull() & ~F.array_contains(
            extended, F.col("beyond")
        )
        next_hop = F.when(has_next, F.col("beyond")).alias("above")
        paths = advance(
            paths,
            paths.join(next_paths, "above", "left").select(
                "node", extended.alias("line"), next_hop
            ),
        )
        if paths.where(F.col("above").isNotNull()).isEmpty():
            return paths.select("node", F.explode("line").alias("ancestor"))
