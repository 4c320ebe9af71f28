"""Select the postings for a run and assign their reporting date.

The mart plans group by ``dt`` regardless of how it was assigned. Weekly runs, catch-up runs and the historical
backfill differ only in which function from this module they apply first.
"""

import calendar
from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.dates import reporting_monday
from hirelens.periods import DAY, WEEK
from hirelens.sources import Location, read_postings, read_table, read_vacancies


def in_weeks_before(first_run: date, last_run: date) -> Column:
    """Check if a posting was collected in the seven days before any date from ``first_run`` to ``last_run``."""
    return (F.col("dt") >= first_run - WEEK) & (F.col("dt") < last_run)


def for_run_date(vacancies: DataFrame, run_date: date) -> DataFrame:
    """Filter to postings collected in the seven days before ``run_date`` and set ``dt`` to ``run_date``."""
    return vacancies.where(in_weeks_before(run_date, run_date)).withColumn(
        "dt", F.lit(run_date)
    )


def by_reporting_week(vacancies: DataFrame) -> DataFrame:
    """Filter to postings with a collection date and set ``dt`` to the Monday of the run that covers them."""
    return vacancies.where(F.col("dt").isNotNull()).withColumn("dt", reporting_monday())


def by_publication_day(vacancies: DataFrame) -> DataFrame:
    """Filter to postings with a publication date and set ``dt`` to that date."""
    return vacancies.where(F.col("dt_t").isNotNull()).withColumn("dt", F.col("dt_t"))


def read_run(spark: SparkSession, source: Location, run_date: date) -> DataFrame:
    """Read the postings for the weekly run on ``run_date``."""
    return for_run_date(
        read_vacancies(spark, source, (run_date - WEEK, run_date - DAY)), run_date
    )


def read_week(
    spark: SparkSession, source: Location, run_date: date
) -> tuple[DataFrame, DataFrame]:
    """Read the postings and professions for the weekly run on ``run_date``."""
    return read_run(spark, source, run_date), read_table(spark, source, "professions")


def get_weekly_run_dates(first_run: date, last_run: date) -> list[date]:
    """Return the weekly run dates from ``first_run`` to ``last_run``, inclusive."""
    if first_run > last_run or {first_run.weekday(), last_run.weekday()} != {
        calendar.MONDAY
    }:
        raise ValueError(f"{first_run} to {last_run} is not a range of Mondays")
    return [
        first_run + week_offset * WEEK
        for week_offset in range((last_run - first_run) // WEEK + 1)
    ]


def expand_by_run_date(professions: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Explode each row of ``professions`` into one row per run date, stored in ``dt``."""
    return professions.withColumn(
        "dt", F.explode(F.lit(list(run_dates)).cast("array<date>"))
    )


def read_runs(spark: SparkSession, source: Location, runs: DataFrame) -> DataFrame:
    """Read the postings for the weekly runs on the Mondays in ``runs.dt``, skipping days they do not cover."""
    run_dates = {day for (day,) in runs.select("dt").distinct().collect()}
    if not run_dates:
        return read_vacancies(spark, source).limit(0)
    range_starts, range_ends = (
        sorted(day for day in run_dates if day + step not in run_dates)
        for step in (-WEEK, WEEK)
    )
    vacancies = read_vacancies(
        spark, source, (range_starts[0] - WEEK, range_ends[-1] - DAY)
    )
    return by_reporting_week(
        vacancies.where(reduce(or_, map(in_weeks_before, range_starts, range_ends)))
    )


def read_weeks(
    spark: SparkSession, source: Location, first_run: date, last_run: date
) -> tuple[DataFrame, DataFrame]:
    """Read the postings and professions for the weekly runs on all Mondays from ``first_run`` to ``last_run``."""
    run_dates = get_weekly_run_dates(first_run, last_run)
    vacancies, professions = read_postings(
        spark, source, (run_dates[0] - WEEK, run_dates[-1] - DAY)
    )
    return by_reporting_week(vacancies), professions


def read_history(spark: SparkSession, source: Location) -> tuple[DataFrame, DataFrame]:
    """Read the postings and professions for the backfill."""
    vacancies, professions = read_postings(spark, source)
    return by_publication_day(vacancies), professions
