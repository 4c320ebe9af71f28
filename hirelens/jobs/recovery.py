"""Recovery jobs that resume interrupted weekly runs, reprocess a week or backfill missed weeks.

Each job marks its weeks as complete in the same commit as their rows, so a later scheduled run of them is a no-op.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.jobs.tally import with_mart_counts
from hirelens.jobs.weekly import week_ids
from hirelens.operators.matching import RUN_KEY
from hirelens.periods import FIRST_FULL_RUN, RUN_DATE
from hirelens.plans import (
    MANY_RUN_PLANS,
    MART_PLANS,
    metrics_mart,
    read_week,
    skills_mart,
)
from hirelens.plans.metrics import METRICS_KEY
from hirelens.plans.selection import expand_by_run_date, get_weekly_run_dates, read_runs
from hirelens.sources import Location, materialize, open_mart, read_table, working_copy


def weekly_run_resume(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Resume a weekly run by appending to each mart the professions that have no rows for ``run_date``.

    Reports, per profession, whether each mart was already loaded and its final counts for that date.
    """
    target = target or working_copy(spark, source, *MART_PLANS)
    postings, professions = read_week(spark, source, run_date)
    is_run_date = F.col("dt") == run_date

    report = professions.select("profession_id")
    for mart, plan in MART_PLANS.items():
        table = open_mart(spark, target, mart)
        stored_counts = materialize(
            with_mart_counts(
                professions, table.read().where(is_run_date), "stored_rows"
            )
        )
        is_done = F.col("stored_rows") > 0
        missing_rows = plan(postings, stored_counts.where(~is_done).drop("stored_rows"))
        table.append(missing_rows, completes=week_ids(run_date, professions))
        report = report.join(
            stored_counts.select("profession_id", is_done.alias(f"{mart}_done")),
            "profession_id",
        )
        report = with_mart_counts(
            report, table.read().where(is_run_date), f"{mart}_rows", f"{mart}_cnt"
        )
    return report


def weekly_metrics_upsert(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Recompute a week's metrics, upsert them by key and return the updated mart."""
    mart = open_mart(spark, target or working_copy(spark, source, "metrics"), "metrics")
    postings, professions = read_week(spark, source, run_date)
    mart.merge(
        metrics_mart(postings, professions),
        METRICS_KEY,
        completes=week_ids(run_date, professions),
    )
    return mart.read()


def weekly_skills_replace(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Overwrite a week's skills and return the mart. An upsert would keep skills that dropped out of the top N."""
    mart = open_mart(spark, target or working_copy(spark, source, "skills"), "skills")
    postings, professions = read_week(spark, source, run_date)
    mart.replace_day(
        skills_mart(postings, professions), run_date, week_ids(run_date, professions)
    )
    return mart.read()


def missed_weeks_metrics(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    first_run: date = FIRST_FULL_RUN,
    last_run: date = RUN_DATE,
) -> DataFrame:
    """Backfill missing metrics for every profession and Monday in a date range, in a single pass."""
    return _backfill_missing_runs(
        spark, source, target, "metrics", get_weekly_run_dates(first_run, last_run)
    )


def missed_weeks_skills(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    first_run: date = FIRST_FULL_RUN,
    last_run: date = RUN_DATE,
) -> DataFrame:
    """Backfill missing top skills for every profession and Monday in a date range, in a single pass."""
    return _backfill_missing_runs(
        spark, source, target, "skills", get_weekly_run_dates(first_run, last_run)
    )


def _backfill_missing_runs(
    spark: SparkSession,
    source: Location,
    target: Location | None,
    mart: str,
    run_dates: list[date],
) -> DataFrame:
    """Find the runs missing from the mart, then read and match postings for those runs only and append the result.

    A profession without postings never produces a row, so a week also counts as complete if it was already loaded
    for the same profession list.
    """
    table = open_mart(spark, target or working_copy(spark, source, mart), mart)
    professions = read_table(spark, source, "professions")
    load_ids = {day: week_ids(day, professions) for day in run_dates}
    pending_dates = [
        day
        for day, (_, list_load_id) in load_ids.items()
        if not table.has_load(list_load_id)
    ]
    stored = table.read().where(F.col("dt").isin(pending_dates))
    if not pending_dates:
        return stored
    runs = expand_by_run_date(professions.select("profession_id"), pending_dates)
    missing_runs = materialize(
        runs.join(stored.select(*RUN_KEY).distinct(), list(RUN_KEY), "anti")
    )
    rows = MANY_RUN_PLANS[mart](
        read_runs(spark, source, missing_runs), professions, missing_runs
    )
    return table.append(
        rows, completes=[load_id for day in pending_dates for load_id in load_ids[day]]
    )
