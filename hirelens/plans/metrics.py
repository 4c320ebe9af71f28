"""The metrics mart: posting counts and mean salary per city, profession and date.

A single aggregation computes every metric, so the postings are read once and only partial sums are shuffled.
Aggregation and finalization are separate steps because totals can be merged incrementally, while means cannot.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.counts import sums
from hirelens.functions.pay import in_home_currency, midpoint
from hirelens.operators.matching import match_professions_for_runs
from hirelens.vocabulary import EXPERIENCE_LEVELS, SCHEDULES

METRICS_KEY = ("city_id", "profession_id", "dt")


def metrics_mart(
    postings: DataFrame, professions: DataFrame, runs: DataFrame | None = None
) -> DataFrame:
    """Build mart rows from ``postings`` dated by :mod:`hirelens.plans.selection`, optionally limited to ``runs``."""
    return finalize_metrics(compute_metric_totals(postings, professions, runs))


def compute_metric_totals(
    postings: DataFrame, professions: DataFrame, runs: DataFrame | None = None
) -> DataFrame:
    """Aggregate counts and sums per mart key, excluding postings without a city."""
    matches = match_professions_for_runs(postings, professions, runs).dropna(
        subset=["city_id", "profession_id"]
    )
    salary = midpoint()
    is_home_currency = in_home_currency()
    totals = {
        "cnt": F.count("vacancy_id"),
        "home_currency_rows": F.count_if(is_home_currency),
        "salary_sum": F.sum(salary),
        "salary_rows": F.count(salary),
    }
    for code, level in EXPERIENCE_LEVELS.items():
        matches_level = F.col("experience") == code
        level_salary = F.when(matches_level & is_home_currency, salary)
        totals[f"{level}_cnt"] = F.count_if(matches_level)
        totals[f"{level}_salary_sum"] = F.sum(level_salary)
        totals[f"{level}_salary_rows"] = F.count(level_salary)
    for code, schedule in SCHEDULES.items():
        totals[f"{schedule}_schedule_cnt"] = F.count_if(F.col("schedule") == code)
    return matches.groupBy(*METRICS_KEY).agg(
        *(total.alias(name) for name, total in totals.items())
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Sum rows from :func:`compute_metric_totals` by mart key."""
    metric_cols = [name for name in totals.columns if name not in METRICS_KEY]
    return totals.groupBy(*METRICS_KEY).agg(*sums(*metric_cols))


def finalize_metrics(totals: DataFrame) -> DataFrame:
    """Convert totals into mart rows.

    A group is reported only if one of its postings is in the home currency. Breakdown counts of zero become null.
    ``avg_salary`` mixes all currencies unconverted, whereas the means by experience use only the home currency.
    """

    def null_if_zero(name: str) -> Column:
        return F.nullifzero(name).alias(name)

    def mean_salary(prefix: str) -> Column:
        return F.round(
            F.try_divide(f"{prefix}salary_sum", f"{prefix}salary_rows"), 2
        ).alias(f"{prefix}avg_salary")

    return totals.where(F.col("home_currency_rows") > 0).select(
        *METRICS_KEY,
        "cnt",
        *(null_if_zero(f"{level}_cnt") for level in EXPERIENCE_LEVELS.values()),
        mean_salary(""),
        *(mean_salary(f"{level}_") for level in EXPERIENCE_LEVELS.values()),
        *(null_if_zero(f"{schedule}_schedule_cnt") for schedule in SCHEDULES.values()),
    )
