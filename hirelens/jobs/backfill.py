"""Backfill jobs that aggregate the full posting history by publication date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.jobs.tally import with_mart_counts
from hirelens.plans import MART_PLANS, metrics_mart, read_history
from hirelens.sources import (
    Location,
    materialize,
    open_mart,
    scratch_folder,
    working_copy,
)

BACKFILL_ID = "backfill"


def append_history(
    spark: SparkSession, source: Location, target: Location, mart: str, run_id: str
) -> DataFrame:
    """Append the full history to one mart and return the rows. The append is idempotent per ``run_id``."""
    rows = MART_PLANS[mart](*read_history(spark, source))
    return open_mart(spark, target, mart).append(rows, load_id=run_id)


def backfill_metrics(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    run_id: str = BACKFILL_ID,
) -> DataFrame:
    """Append posting counts and mean salary per city, profession and publication date to the metrics mart."""
    return append_history(
        spark, source, target or scratch_folder(spark, "marts"), "metrics", run_id
    )


def backfill_skills(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    run_id: str = BACKFILL_ID,
) -> DataFrame:
    """Append each profession's 50 most mentioned combinations of city, day and skill to the skills mart."""
    return append_history(
        spark, source, target or scratch_folder(spark, "marts"), "skills", run_id
    )


def backfill_run(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    run_id: str = BACKFILL_ID,
) -> DataFrame:
    """Append the full history to both marts and report row counts (before, added and after) per profession.

    Each mart records ``run_id`` in the same commit as its rows, so a retry with the same ID writes only the mart that
    is still missing and returns the same report as an uninterrupted run.
    """
    target = target or working_copy(spark, source, *MART_PLANS)
    postings, professions = read_history(spark, source)

    def backfill_mart(mart: str) -> DataFrame:
        table = open_mart(spark, target, mart)
        already_loaded = table.has_load(run_id)
        report = professions.select(F.lit(mart).alias("mart"), "profession_id")
        report = materialize(with_mart_counts(report, table.read(), "rows_before"))
        added = table.append(MART_PLANS[mart](postings, professions), run_id)
        report = with_mart_counts(report, added, "rows_added", "cnt_added")
        if already_loaded:
            report = report.withColumn(
                "rows_before", F.col("rows_before") - F.col("rows_added")
            )
        return with_mart_counts(report, table.read(), "rows_after")

    return backfill_mart("metrics").unionByName(backfill_mart("skills"))


def new_profession_backfill(
    spark: SparkSession, source: Location, target: Location | None = None
) -> DataFrame:
    """Backfill the daily history of professions missing from the metrics mart and return the appended rows."""
    mart = open_mart(spark, target or working_copy(spark, source, "metrics"), "metrics")
    postings, professions = read_history(spark, source)
    new_professions = professions.join(
        mart.read().select("profession_id").distinct(), "profession_id", "anti"
    )
    return mart.append(metrics_mart(postings, materialize(new_professions)))
