"""Detect job openings that were reposted under new ids."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.functions.text import clean_skills, fingerprint, normalized_title
from hirelens.operators.components import connected_components, with_component_sizes
from hirelens.operators.joins import lookup_join
from hirelens.sources import Location, materialize, read_vacancies


def build_signatures(vacancies: DataFrame, min_skills: int = 3) -> DataFrame:
    """Return up to two ``(vacancy_id, dt, signature)`` rows per row with a city and at least ``min_skills`` skills.

    A signature is a fingerprint of the city and skill set, plus either the title or a complete salary range and
    its currency.
    """
    salary_cols = ["salary_currency", "salary_from", "salary_to"]
    has_complete_salary = F.expr(
        " AND ".join(f"{column} IS NOT NULL" for column in salary_cols)
    )
    title_signature = fingerprint("skills", "city_id", "title")
    salary_signature = fingerprint("skills", "city_id", *salary_cols)
    return (
        vacancies.dropna(subset=["vacancy_id", "city_id", "dt"])
        .where(F.size("skills") >= min_skills)
        .withColumns(
            {"skills": F.sort_array(clean_skills()), "title": normalized_title()}
        )
        .withColumn(
            "by_title",
            F.explode(F.when(F.size("skills") >= min_skills, F.lit([True, False]))),
        )
        .where(
            F.when(F.col("by_title"), F.col("title").isNotNull()).otherwise(
                has_complete_salary
            )
        )
        .select(
            "vacancy_id",
            "dt",
            F.when(F.col("by_title"), title_signature)
            .otherwise(salary_signature)
            .alias("signature"),
        )
    )


def find_repost_edges(vacancies: DataFrame, max_days_apart: int = 30) -> DataFrame:
    """Return edges ``(a, b)`` that connect all posting ids sharing a signature within ``max_days_apart`` days.

    Not every pair is emitted. For each signature and day, postings link to the minimum id, which links to the
    minimum id of the signature's previous day. This gives the same components with at most one edge per row.
    """
    signatures = materialize(build_signatures(vacancies))
    key_cols = ["signature", "dt"]
    signature_window = Window.partitionBy("signature").orderBy("dt")
    is_within_max_gap = (
        F.datediff("dt", F.lag("dt").over(signature_window)) <= max_days_apart
    )
    daily_groups = materialize(
        signatures.groupBy(*key_cols)
        .agg(
            F.min("vacancy_id").alias("a"),
            (F.min("vacancy_id") < F.max("vacancy_id")).alias("has_several"),
        )
        .withColumn("b", F.when(is_within_max_gap, F.lag("a").over(signature_window)))
        .where(F.col("has_several") | (F.col("a") != F.col("b")))
    )
    same_day_edges = lookup_join(
        signatures, daily_groups.where("has_several").select(*key_cols, "a"), key_cols
    )
    return daily_groups.select("a", "b").union(same_day_edges.select("a", "vacancy_id"))


def cluster_reposts(vacancies: DataFrame) -> DataFrame:
    """Cluster linked postings into connected components, returning each with its component's minimum id and size."""
    components = with_component_sizes(
        connected_components(find_repost_edges(vacancies))
    )
    return components.toDF("vacancy_id", "chain_id", "chain_size")


def repost_chains(spark: SparkSession, source: Location) -> DataFrame:
    """Find the openings that were published under several ids, so that their demand is not counted twice."""
    return cluster_reposts(read_vacancies(spark, source))
