"""Lazy DataFrame plans for the metrics and skills marts. Mart writes are handled by :mod:`hirelens.jobs`."""

from hirelens.plans.metrics import metrics_mart
from hirelens.plans.selection import (
    by_publication_day,
    by_reporting_week,
    for_run_date,
    read_history,
    read_week,
)
from hirelens.plans.skills import skills_mart, skills_of_runs

MART_PLANS = {"metrics": metrics_mart, "skills": skills_mart}
MANY_RUN_PLANS = {"metrics": metrics_mart, "skills": skills_of_runs}

__all__ = [
    "MANY_RUN_PLANS",
    "MART_PLANS",
    "by_publication_day",
    "by_reporting_week",
    "for_run_date",
    "metrics_mart",
    "read_history",
    "read_week",
    "skills_mart",
]
