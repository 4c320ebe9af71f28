"""The marts' metrics split into separate breakdowns, weekly or by publication day.

These views keep what the marts leave out: groups without a city or without a posting in the home currency, and
skills outside the top N. Joining the metric breakdowns reproduces the metrics mart through an independent query.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.pay import in_home_currency, midpoint
from hirelens.operators.matching import match_professions
from hirelens.periods import RUN_DATE
from hirelens.plans.metrics import METRICS_KEY
from hirelens.plans.selection import read_history, read_week
from hirelens.plans.skills import rank_mentions, count_skill_mentions
from hirelens.sources import Location, materialize
from hirelens.sources.schemas import METRICS
from hirelens.vocabulary import EXPERIENCE_LEVELS, SCHEDULES


def aggregate_breakdowns(postings: DataFrame, professions: DataFrame) -> DataFrame:
    """Pre-aggregate the breakdowns' counts and sums by mart key, experience, schedule and home currency flag."""
    return (
        match_professions(postings, professions)
        .groupBy(
            *METRICS_KEY,
            "experience",
            "schedule",
            in_home_currency().alias("home_currency"),
        )
        .agg(
            F.count("*").alias("row_cnt"),
            F.count("vacancy_id").alias("cnt"),
            F.sum(midpoint()).alias("salary_sum"),
            F.count(midpoint()).alias("salary_rows"),
        )
    )


def compute_overall_metrics(cell_rows: DataFrame) -> DataFrame:
    """Compute the posting count and mean salary across all currencies."""
    return cell_rows.groupBy(*METRICS_KEY).agg(
        F.sum("cnt").alias("cnt"), _mean_salary().alias("avg_salary")
    )


def experience_counts(cell_rows: DataFrame) -> DataFrame:
    """Pivot row counts by experience level."""
    return _pivot_breakdown(
        cell_rows, "experience", EXPERIENCE_LEVELS, F.sum("row_cnt"), "cnt"
    )


def experience_salaries(cell_rows: DataFrame) -> DataFrame:
    """Pivot mean home currency salary by experience level, omitting groups with no home currency postings."""
    return _pivot_breakdown(
        cell_rows.where("home_currency"),
        "experience",
        EXPERIENCE_LEVELS,
        _mean_salary(),
        "avg_salary",
    )


def schedule_counts(cell_rows: DataFrame) -> DataFrame:
    """Pivot row counts by work schedule."""
    return _pivot_breakdown(
        cell_rows, "schedule", SCHEDULES, F.sum("row_cnt"), "schedule_cnt"
    )


def join_breakdowns(cell_rows: DataFrame) -> DataFrame:
    """Inner join all breakdowns on the mart key and return the columns in mart order."""
    cell_rows = materialize(cell_rows)
    joined = compute_overall_metrics(cell_rows)
    for breakdown_fn in (experience_counts, experience_salaries, schedule_counts):
        joined = joined.join(breakdown_fn(cell_rows), list(METRICS_KEY))
    return joined.select(*METRICS.names)


def _mean_salary() -> Column:
    return F.round(F.try_divide(F.sum("salary_sum"), F.sum("salary_rows")), 2)


def _pivot_breakdown(
    cell_rows: DataFrame,
    pivot_col: str,
    prefixes: Mapping[str, str],
    agg_expr: Column,
    suffix: str,
) -> DataFrame:
    pivoted = (
        cell_rows.groupBy(*METRICS_KEY).pivot(pivot_col, list(prefixes)).agg(agg_expr)
    )
    return pivoted.withColumnsRenamed(
        {code: f"{prefix}_{suffix}" for code, prefix in prefixes.items()}
    )


def posting_count_avg_salary(
    spark: SparkSession, source: Location, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the posting count and mean salary for the week before ``run_date``."""
    return compute_overall_metrics(
        aggregate_breakdowns(*read_week(spark, source, run_date))
    )


def posting_count_avg_salary_by_date(
    spark: SparkSession, source: Location
) -> DataFrame:
    """Compute the posting count and mean salary per publication day."""
    return compute_overall_metrics(aggregate_breakdowns(*read_history(spark, source)))


def pivot_experience_count(
    spark: SparkSession, source: Location, run_date: date = RUN_DATE
) -> DataFrame:
    """Count rows per experience level for the week before ``run_date``."""
    return experience_counts(aggregate_breakdowns(*read_week(spark, source, run_date)))


def pivot_experience_count_by_date(spark: SparkSession, source: Location) -> DataFrame:
    """Count rows per experience level and publication day."""
    return experience_counts(aggregate_breakdowns(*read_history(spark, source)))


def pivot_experience_avg_salary(
    spark: SparkSession, source: Location, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the mean salary per experience level for the week before ``run_date``."""
    return experience_salaries(
        aggregate_breakdowns(*read_week(spark, source, run_date))
    )


def pivot_experience_avg_salary_by_date(
    spark: SparkSession, source: Location
) -> DataFrame:
    """Compute the mean salary per experience level and publication day."""
    return experience_salaries(aggregate_breakdowns(*read_history(spark, source)))


def pivot_schedule_count(
    spark: SparkSession, source: Location, run_date: date = RUN_DATE
) -> DataFrame:
    """Count rows per work schedule for the week before ``run_date``."""
    return schedule_counts(aggregate_breakdowns(*read_week(spark, source, run_date)))


def pivot_schedule_count_by_date(spark: SparkSession, source: Location) -> DataFrame:
    """Count rows per work schedule and publication day."""
    return schedule_counts(aggregate_breakdowns(*read_history(spark, source)))


def join_metric_parts(
    spark: SparkSession, source: Location, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the weekly metrics by joining their breakdowns."""
    return join_breakdowns(aggregate_breakdowns(*read_week(spark, source, run_date)))


def join_metric_parts_by_date(spark: SparkSession, source: Location) -> DataFrame:
    """Build the metrics per publication day by joining their breakdowns."""
    return join_breakdowns(aggregate_breakdowns(*read_history(spark, source)))


def skill_counts(
    spark: SparkSession, source: Location, run_date: date = RUN_DATE
) -> DataFrame:
    """Count mentions of every skill for the week before ``run_date``."""
    return count_skill_mentions(*read_week(spark, source, run_date))


def skill_counts_by_date(spark: SparkSession, source: Location) -> DataFrame:
    """Count mentions of every skill per publication day."""
    return count_skill_mentions(*read_history(spark, source))


def top_skills_weekly(
    spark: SparkSession, source: Location, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the weekly skills mart rows with their rank, which the mart does not store."""
    return rank_mentions(skill_counts(spark, source, run_date))


def top_skills_backfill(spark: SparkSession, source: Location) -> DataFrame:
    """Return the backfill skills mart rows with their rank, which the mart does not store."""
    return rank_mentions(skill_counts_by_date(spark, source))
