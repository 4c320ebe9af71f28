"""Intermediate results of each step of the mart pipelines, for tracing a metric back to its postings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.pay import in_home_currency, midpoint
from hirelens.functions.text import normalized_title
from hirelens.operators.matching import match_professions, title_contains
from hirelens.periods import RUN_DATE
from hirelens.plans.selection import by_publication_day, in_weeks_before
from hirelens.plans.skills import has_skills
from hirelens.sources import Location, read_postings, read_vacancies


def source_postings(spark: SparkSession, source: Location) -> DataFrame:
    """Read all posting rows and validate their schema."""
    return read_vacancies(spark, source)


def title_normalize(spark: SparkSession, source: Location) -> DataFrame:
    """Return each title with the normalized form used for phrase matching."""
    return source_postings(spark, source).select(
        "vacancy_id", "profession", normalized_title().alias("lower_name")
    )


def title_contains_filter(
    spark: SparkSession,
    source: Location,
    name: str | None = "аналитик",
    en_name: str | None = "analyst",
) -> DataFrame:
    """Filter to titles containing either phrase, to preview matches before adding a profession."""
    return title_normalize(spark, source).where(
        title_contains(F.lit(name)) | title_contains(F.lit(en_name))
    )


def salary_midpoint(spark: SparkSession, source: Location) -> DataFrame:
    """Return each salary range with the midpoint used to compute means."""
    return source_postings(spark, source).select(
        "vacancy_id",
        "salary_currency",
        "salary_from",
        "salary_to",
        midpoint().alias("salary"),
    )


def currency_filter(spark: SparkSession, source: Location) -> DataFrame:
    """Filter to home currency salaries, the only ones included in the means by experience."""
    return salary_midpoint(spark, source).where(in_home_currency())


def trailing_week_filter(
    spark: SparkSession, source: Location, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the postings covered by the weekly run on ``run_date``, with their collection date."""
    weekly_postings = source_postings(spark, source).where(
        in_weeks_before(run_date, run_date)
    )
    return weekly_postings.select("vacancy_id", "city_id", "profession", "dt")


def dated_postings_filter(spark: SparkSession, source: Location) -> DataFrame:
    """Return the postings covered by the backfill, with their publication date."""
    return by_publication_day(source_postings(spark, source)).select(
        "vacancy_id", "city_id", "profession", "dt"
    )


def nonempty_skills_filter(spark: SparkSession, source: Location) -> DataFrame:
    """Return the postings that list at least one skill, with the number of mentions in each."""
    postings_with_skills = source_postings(spark, source).where(has_skills())
    return postings_with_skills.select(
        "vacancy_id",
        "city_id",
        "dt",
        F.array_size("skills").cast("bigint").alias("skills_n"),
    )


def postings_projection(spark: SparkSession, source: Location) -> DataFrame:
    """Return every posting-profession match, projected to the fields that the marts aggregate."""
    return match_professions(*read_postings(spark, source)).select(
        "vacancy_id",
        "city_id",
        "profession_id",
        "experience",
        "schedule",
        F.array_size("skills").cast("bigint").alias("skills_n"),
        midpoint().alias("salary"),
    )
