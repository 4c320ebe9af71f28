"""Skill co-occurrence: pair associations, frequent itemsets and graph analysis."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.text import clean_skills
from hirelens.operators import cooccurrence
from hirelens.operators.joins import prepare_lookup, lookup_join
from hirelens.operators.networks import WeightedGraph, detect_communities, pagerank
from hirelens.reports.skills.lists import SkillSets, posting_skills
from hirelens.sources import Location, materialize, read_vacancies


def compute_pair_associations(vacancies: DataFrame, min_rows: int = 5) -> DataFrame:
    """Compute confidence and lift for skill pairs that co-occur in at least ``min_rows`` rows."""
    baskets = cooccurrence.build_baskets(vacancies, F.sort_array(clean_skills()))
    [(row_cnt,)] = baskets.agg(F.sum("weight")).collect()
    skill_counts = cooccurrence.find_frequent_items(baskets, min_rows)
    pairs = cooccurrence.count_item_pairs(baskets, min_rows).toDF(
        "skill_a", "skill_b", "pair_cnt"
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, skill_counts.toDF(f"skill_{side}", f"{side}_cnt"), [f"skill_{side}"]
        )

    pair_cnt = F.col("pair_cnt")
    return pairs.withColumns(
        {
            "confidence_ab": pair_cnt / F.col("a_cnt"),
            "confidence_ba": pair_cnt / F.col("b_cnt"),
            "lift": (pair_cnt / F.col("a_cnt")) * (F.lit(row_cnt) / F.col("b_cnt")),
        }
    )


def skill_pairs(spark: SparkSession, source: Location) -> DataFrame:
    """Report which skills co-occur, and how much more often than expected by chance."""
    return compute_pair_associations(read_vacancies(spark, source))


def find_frequent_skill_sets(
    vacancies: DataFrame,
    min_postings: int = 10,
    min_support: Fraction = Fraction(1, 500),
) -> DataFrame:
    """Find sets of two or more skills that meet ``min_postings`` and ``min_support`` among postings with skills."""
    skills = materialize(posting_skills(vacancies))
    [(posting_cnt,)] = skills.agg(F.count_distinct("vacancy_id")).collect()
    threshold = max(min_postings, math.ceil(posting_cnt * min_support))

    # At most (skills per posting) / min_support skills are frequent, which bounds the basket size.
    frequent_skills = materialize(
        skills.groupBy("skill")
        .count()
        .where(F.col("count") >= threshold)
        .select("skill")
    )
    baskets = (
        lookup_join(skills, frequent_skills, ["skill"], "semi")
        .groupBy("vacancy_id")
        .agg(F.sort_array(F.collect_list("skill")).alias("items"))
        .groupBy("items")
        .agg(F.count("*").alias("weight"))
    )
    return cooccurrence.find_frequent_itemsets(baskets, threshold).select(
        F.col("itemset").alias("skill_set"),
        F.size("itemset").alias("set_size"),
        F.col("weight").alias("posting_cnt"),
        (F.col("weight") / posting_cnt).alias("support"),
    )


def frequent_skill_sets(spark: SparkSession, source: Location) -> DataFrame:
    """Report skill combinations of any size that frequently appear in the same posting."""
    return find_frequent_skill_sets(read_vacancies(spark, source))


def compute_skill_centrality(vacancies: DataFrame) -> DataFrame:
    """Compute the degree, total edge weight and PageRank of each skill with at least one edge."""
    graph = WeightedGraph.of(SkillSets.of(vacancies).links())
    scored_nodes = graph.nodes.join(pagerank(graph), "node")
    return scored_nodes.selectExpr(
        "name AS skill", "degree AS link_cnt", "strength AS total_weight", "score"
    )


def skill_centrality(spark: SparkSession, source: Location) -> DataFrame:
    """Score each skill's centrality to find those that connect many kinds of work."""
    return compute_skill_centrality(read_vacancies(spark, source))


def detect_skill_communities(vacancies: DataFrame) -> DataFrame:
    """Return each connected skill's total edge weight and community, labelled by its alphabetically first member."""
    graph = WeightedGraph.of(SkillSets.of(vacancies).links())
    members = materialize(graph.nodes.join(detect_communities(graph), "node"))
    communities = members.groupBy("component").agg(
        F.min("name").alias("community"), F.count("*").alias("community_size")
    )
    labelled_members = lookup_join(members, prepare_lookup(communities), ["component"])
    return labelled_members.selectExpr(
        "name AS skill", "strength AS total_weight", "community", "community_size"
    )


def skill_communities(spark: SparkSession, source: Location) -> DataFrame:
    """Cluster skills into communities based on their co-occurrence in postings."""
    return detect_skill_communities(read_vacancies(spark, source))
