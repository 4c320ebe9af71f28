"""Skill embeddings: skills that appear in similar contexts get similar vectors and are likely substitutes."""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators.joins import lookup_join, repartition_across_cores
from hirelens.operators.nearest import find_top_k_neighbors, compute_block_max_cosines
from hirelens.operators.networks import WeightedGraph
from hirelens.operators.ranking import collect_in_rank_order, with_ordered_id, top_k
from hirelens.reports.skills.lists import SkillSets
from hirelens.session import ship_library
from hirelens.sources import Location, materialize, read_vacancies, save_table

CONTEXT_BUCKETS = 256

# Each task holds two bands of skills, each sized for at most MAX_BAND_BLOCKS blocks of BLOCK_SKILLS skills.
BLOCK_SKILLS = 4096
MAX_BAND_BLOCKS = 16

# Number of vectors from each band compared at a time, to bound the memory used by the similarity matrix.
ROWS_PER_PRODUCT = 512


def embed_skills(vacancies: DataFrame, dimensions: int = 32) -> DataFrame:
    """Return a unit ``vector`` and the ``share`` of total edge weight for each ``skill`` that co-occurs with another.

    Each skill's context vector holds its log-scaled co-occurrence lift with every other skill. This sparse,
    high-dimensional vector is feature-hashed into a fixed number of buckets with random weights, which preserves
    angles on average, and then reduced with PCA.
    """
    graph = WeightedGraph.of(SkillSets.of(vacancies).links(min_postings=1))
    total = F.lit(graph.total_strength)
    skills = graph.nodes.select(
        "node", F.col("name").alias("skill"), (F.col("strength") / total).alias("share")
    )
    if graph.node_cnt == 0:
        return skills.drop("node").withColumn("vector", F.array(F.lit(0.0)))

    log_lift = F.log1p(
        (F.col("weight") / F.col("strength")) * (total / F.col("neighbour_strength"))
    )
    scaled_hash = F.xxhash64("neighbour") / 2.0**63
    random_weight = F.signum(scaled_hash) + scaled_hash / 10
    bucket = F.pmod(F.hash("neighbour"), F.lit(CONTEXT_BUCKETS)).alias("slot")
    bucket_sums = graph.arcs.groupBy("node", bucket).agg(
        F.sum(random_weight * log_lift).alias("value")
    )
    contexts = (
        repartition_across_cores(bucket_sums, "node")
        .groupBy("node")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "value"))).alias(
                "values"
            )
        )
        .withColumn("values", array_to_vector(_to_dense_array("values")))
    )
    contexts = materialize(
        Normalizer(inputCol="values", outputCol="context")
        .transform(contexts)
        .drop("values")
    )
    reduced = (
        PCA(k=dimensions, inputCol="context", outputCol="reduced")
        .fit(contexts)
        .transform(contexts)
    )
    vectors = Normalizer(inputCol="reduced", outputCol="unit").transform(reduced)
    return skills.join(vectors, "node").select(
        "skill", "share", vector_to_array(F.col("unit")).alias("vector")
    )


def with_substitutes(embeddings: DataFrame, k: int = 5) -> DataFrame:
    """Add each skill's ``k`` nearest neighbors as ``substitutes``, with their cosine ``similarities``, best first.

    The search is always exact, so its cost is quadratic in the number of skills. Skills are hashed into bands by
    name, each pair of bands is compared in one task, and each skill keeps its top matches across all bands. A larger
    vocabulary produces more tasks of bounded size, and many identical vectors do not cause skew.
    """
    embeddings = with_ordered_id(embeddings, "node", "skill")
    ship_library(embeddings.sparkSession)
    rows_per_product = ROWS_PER_PRODUCT
    block_cnt = math.ceil(embeddings.count() / BLOCK_SKILLS)
    band_cnt = math.ceil(max(1, math.sqrt(block_cnt), block_cnt / MAX_BAND_BLOCKS))
    schema = pa.schema(
        {"node": pa.int64(), "other": pa.int64(), "similarity": pa.float64()}
    )

    def search_pair(band_pair: pa.Table) -> pa.Table:
        band_pair = band_pair.sort_by([("band", "ascending"), ("node", "ascending")])
        bands = band_pair["band"].to_numpy()
        partners = band_pair["partner"].to_numpy()
        if partners[0] != bands[-1]:
            return schema.empty_table()
        splits = np.flatnonzero(np.diff(bands)) + 1
        nodes = np.split(band_pair["node"].to_numpy(), splits)
        vectors = np.split(
            band_pair["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(band_pair), -1),
            splits,
        )
        max_cosines = compute_block_max_cosines(
            vectors[0], vectors[-1], rows_per_product
        )
        batches = []
        for i, j in enumerate(reversed(range(len(vectors)))):
            # Request one extra neighbor because a skill may match itself.
            indices, similarities = find_top_k_neighbors(
                vectors[i], vectors[j], max_cosines[i], rows_per_product, k + 1
            )
            columns = [
                nodes[i].repeat(indices.shape[1]),
                nodes[j][indices].ravel(),
                similarities.ravel(),
            ]
            batches.append(pa.record_batch(columns, schema=schema))
        return pa.Table.from_batches(batches, schema)

    low = F.least("band", "partner")
    high = F.greatest("band", "partner")
    replicated = (
        embeddings.select(
            "node", "vector", F.pmod(F.xxhash64("skill"), F.lit(band_cnt)).alias("band")
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(band_cnt - 1))))
        .withColumn("meeting", (high * (high + 1) / 2 + low).cast("int"))
    )
    band_pairs = replicated.repartitionById(
        math.comb(band_cnt + 1, 2), "meeting"
    ).groupBy("meeting")
    matches = band_pairs.applyInArrow(
        search_pair, "node long, other long, similarity double"
    ).where("node != other")
    names = embeddings.selectExpr("node AS other", "skill AS substitute")
    nearest = lookup_join(
        top_k(matches, ["node"], [F.desc("similarity"), "other"], k), names, ["other"]
    )
    array_cols = {"substitutes": "substitute", "similarities": "similarity"}
    nearest = nearest.groupBy("node").agg(
        *(collect_in_rank_order(col).alias(name) for name, col in array_cols.items())
    )
    joined = embeddings.join(nearest, "node", "left").drop("node")
    return joined.withColumns(
        {name: F.coalesce(name, F.array()) for name in array_cols}
    )


def skill_embeddings(
    spark: SparkSession, source: Location, target: str | None = None
) -> DataFrame:
    """Write a table with the embedding and substitutes of each skill that co-occurs with another."""
    return save_table(
        with_substitutes(embed_skills(read_vacancies(spark, source))), target
    )


def _to_dense_array(map_col: str) -> Column:
    """Convert a bucket-to-value map to a dense array, filling missing buckets with zero.

    The map is bound to a lambda variable first. Otherwise Catalyst would inline it and rebuild it for every bucket.
    """
    buckets = F.sequence(F.lit(0), F.lit(CONTEXT_BUCKETS - 1))
    return F.transform(
        F.array(map_col),
        lambda values: F.transform(buckets, lambda i: F.zeroifnull(values[i])),
    )[0]
