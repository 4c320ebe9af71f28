"""Segment the job market by clustering postings on their skills alone."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators.joins import prepare_lookup, lookup_join
from hirelens.operators.ranking import collect_in_rank_order, top_k
from hirelens.reports.skills.lists import SkillSets
from hirelens.sources import Location, materialize, read_vacancies, save_table

# Skills are hashed into this many buckets, which bounds a posting's vector size however many skills it has.
SKILL_HASH_BUCKETS = 2**16
DIMENSIONS = 2**13

# K-means caches its input as objects of up to about these sizes, and each task scans its full partition per iteration.
CACHED_POSTING_BYTES, CACHED_SKILL_BYTES = 240, 12
MAX_CACHED_BYTES_PER_TASK = 32 * 1024 * 1024


def assign_segments(
    sets: SkillSets, num_segments: int = 20, seed: int = 1
) -> DataFrame:
    """Cluster postings that have skills by the cosine distance between their skill sets."""
    non_empty = sets.lists.where(F.size("skills") > 0)
    postings = non_empty.select(
        "vacancy_id", F.size("skills"), F.transform("skills", _hash_bucket)
    )
    if sets.oversized is not None:
        hashed = sets.oversized.groupBy("vacancy_id").agg(
            F.count("*").cast("int"), F.collect_set(_hash_bucket("skill"))
        )
        postings = postings.union(materialize(hashed))
    hasher = HashingTF(
        inputCol="slots", outputCol="features", numFeatures=DIMENSIONS, binary=True
    )
    postings = postings.toDF("vacancy_id", "skill_cnt", "slots")
    if postings.isEmpty():
        assignments = postings.withColumn("segment", F.lit(0))
    else:
        kmeans = KMeans(
            k=num_segments,
            distanceMeasure="cosine",
            maxIter=10,
            seed=seed,
            predictionCol="segment",
        )
        assignments = kmeans.fit(
            hasher.transform(_repartition_if_oversized(postings))
        ).transform(hasher.transform(postings))
    assignments = materialize(assignments.select("vacancy_id", "skill_cnt", "segment"))
    sizes = prepare_lookup(
        assignments.groupBy("segment").agg(F.count("*").alias("segment_size"))
    )
    return lookup_join(assignments, sizes, ["segment"])


def describe_segments(
    assignments: DataFrame, sets: SkillSets, k: int = 10
) -> DataFrame:
    """Return each segment's size and its top ``k`` skills, most frequent first."""
    group_cols = ["segment", "segment_size"]
    counts = (
        lookup_join(sets.rows(), assignments, ["vacancy_id"])
        .groupBy(*group_cols, "skill")
        .count()
    )
    return (
        top_k(counts, group_cols, [F.desc("count"), "skill"], k)
        .groupBy(*group_cols)
        .agg(collect_in_rank_order("skill").alias("leading_skills"))
    )


def posting_segments(
    spark: SparkSession, source: Location, target: str | None = None
) -> DataFrame:
    """Assign every posting with skills to one of 20 segments and write a segment summary table."""
    sets = SkillSets.of(read_vacancies(spark, source)).materialized()
    assignments = assign_segments(sets)
    save_table(describe_segments(assignments, sets), target)
    return assignments


def _repartition_if_oversized(postings: DataFrame) -> DataFrame:
    """Repartition ``postings`` if any partition is too large to cache. Rows are far larger cached than on disk."""
    cached_bytes = F.sum(
        F.col("skill_cnt").cast("bigint") * CACHED_SKILL_BYTES + CACHED_POSTING_BYTES
    )
    partition_sizes = postings.groupBy(F.spark_partition_id()).agg(
        cached_bytes.alias("bytes")
    )
    [(largest, total)] = partition_sizes.agg(F.max("bytes"), F.sum("bytes")).collect()
    if largest <= MAX_CACHED_BYTES_PER_TASK:
        return postings
    cores = postings.sparkSession.sparkContext.defaultParallelism
    return materialize(postings).repartition(
        cores * math.ceil(total / MAX_CACHED_BYTES_PER_TASK / cores), "vacancy_id"
    )


def _hash_bucket(skill: Column | str) -> Column:
    return F.pmod(F.xxhash64(skill), F.lit(SKILL_HASH_BUCKETS))
