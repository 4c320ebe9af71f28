"""Reports on matched postings that are excluded from the marts, by reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.counts import sum_if
from hirelens.functions.dates import utc_day
from hirelens.functions.pay import in_home_currency, midpoint
from hirelens.operators.matching import match_professions
from hirelens.plans import by_reporting_week
from hirelens.sources import Location, read_postings, read_table


def count_backfill_exclusions(
    vacancies: DataFrame, professions: DataFrame
) -> DataFrame:
    """Count each profession's matched rows by the first reason that excludes them from the daily metrics.

    Among reported rows, also count those with no salary (omitted from the means) and those with a salary that is
    not in the home currency (included in the overall mean without conversion).
    """
    is_home_currency = F.coalesce(in_home_currency(), F.lit(False))
    group_stats = (
        match_professions(vacancies, professions)
        .groupBy("profession_id", "city_id", "dt_t")
        .agg(
            F.count("*").alias("row_cnt"),
            F.bool_or(is_home_currency).alias("has_home_currency"),
            F.count_if(midpoint().isNull()).alias("no_salary"),
            F.count_if(midpoint().isNotNull() & ~is_home_currency).alias(
                "foreign_salary"
            ),
        )
    )
    status = (
        F.when(F.col("dt_t").isNull(), "no_date")
        .when(F.col("city_id").isNull(), "no_city")
        .when(~F.col("has_home_currency"), "no_rur")
        .otherwise("reported")
    )
    statuses = ("no_date", "no_city", "no_rur", "reported")
    status_counts = group_stats.groupBy("profession_id").agg(
        F.sum("row_cnt").alias("matched_rows"),
        *(sum_if(status == name, "row_cnt").alias(f"{name}_rows") for name in statuses),
        *(
            sum_if(status == "reported", name).alias(f"{name}_rows")
            for name in ("no_salary", "foreign_salary")
        ),
    )
    return (
        professions.select("profession_id")
        .join(status_counts, "profession_id", "left")
        .fillna(0)
    )


def metrics_coverage_loss(spark: SparkSession, source: Location) -> DataFrame:
    """Count the matched postings that the metrics backfill drops or excludes from its means."""
    return count_backfill_exclusions(*read_postings(spark, source))


def count_late_arrivals(vacancies: DataFrame, professions: DataFrame) -> DataFrame:
    """Count the rows loaded after the run date, per weekly run and profession."""
    days_late = F.datediff(utc_day("loaded_at"), "dt")
    return (
        match_professions(by_reporting_week(vacancies), professions)
        .groupBy(F.col("dt").alias("run_date"), "profession_id")
        .agg(
            F.count("*").alias("row_cnt"),
            F.count_if(days_late > 0).alias("late_cnt"),
            (F.count_if(days_late > 0) / F.count("*")).alias("late_share"),
            F.max(F.when(days_late > 0, days_late)).alias("max_days_late"),
        )
    )


def weekly_late_rows(spark: SparkSession, source: Location) -> DataFrame:
    """Count the late-arriving postings that each weekly run missed, to decide which weeks to reprocess."""
    return count_late_arrivals(
        read_table(spark, source, "vacancies"), read_table(spark, source, "professions")
    )
