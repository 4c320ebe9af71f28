"""Demand in distinct postings. The marts count a posting each time it is collected; these reports count it once."""

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.functions.counts import sum_if, sums
from hirelens.functions.dates import month_start, week_start
from hirelens.functions.pay import pay_totals, pooled_mean_pay
from hirelens.operators.matching import match_professions
from hirelens.periods import FIRST_FULL_RUN, RUN_DATE, WEEK
from hirelens.plans import by_reporting_week, metrics_mart
from hirelens.plans.selection import in_weeks_before
from hirelens.sources import (
    FolderTable,
    Location,
    read_postings,
    read_table,
    scratch_folder,
)

# A sketch has 2**13 buckets, which takes about 4 KB and gives a standard error of about 1.1%.
HLL_LG_CONFIG_K = 13

# Maps each cube dimension to the flag column that marks it as rolled up.
CUBE_DIMENSIONS = {
    "month_start": "all_months",
    "city_id": "all_cities",
    "experience": "all_experience",
}


def count_weekly_distinct_postings(
    vacancies: DataFrame, professions: DataFrame
) -> DataFrame:
    """Count rows, distinct postings and first-seen postings per week, city and profession."""
    valid_postings = vacancies.dropna(subset=["vacancy_id", "dt"]).withColumn(
        "week_start", week_start()
    )
    first_seen_weeks = valid_postings.groupBy("vacancy_id").agg(
        F.min("week_start").alias("week_start"), F.lit(True).alias("is_new")
    )
    group_cols = ["week_start", "city_id", "profession_id"]
    return (
        match_professions(valid_postings, professions)
        .groupBy(*group_cols, "vacancy_id")
        .agg(F.count("*").alias("row_cnt"))
        .join(first_seen_weeks, ["vacancy_id", "week_start"], "left")
        .groupBy(*group_cols)
        .agg(
            F.sum("row_cnt").alias("cnt"),
            F.count("*").alias("posting_cnt"),
            F.count("is_new").alias("new_posting_cnt"),
        )
    )


def weekly_distinct_postings(spark: SparkSession, source: Location) -> DataFrame:
    """Report weekly distinct and new posting counts alongside the marts' raw count."""
    return count_weekly_distinct_postings(*read_postings(spark, source))


def get_latest_postings_per_week(vacancies: DataFrame) -> DataFrame:
    """Return the most recently loaded row per posting and reporting week, breaking ties by the other columns."""
    record = F.struct(
        "loaded_at",
        "city_id",
        "profession",
        "salary_currency",
        "salary_from",
        "salary_to",
        "experience",
        "schedule",
    )
    weekly_groups = by_reporting_week(vacancies.dropna(subset="vacancy_id")).groupBy(
        "vacancy_id", "dt"
    )
    return weekly_groups.agg(F.max(record).alias("last")).select(
        "vacancy_id", "dt", "last.*"
    )


def deduplicated_weekly_metrics(spark: SparkSession, source: Location) -> DataFrame:
    """Compute weekly metrics on deduplicated postings, so that frequently collected ones do not bias the means."""
    postings = get_latest_postings_per_week(read_table(spark, source, "vacancies"))
    return metrics_mart(postings, read_table(spark, source, "professions"))


def compute_rolling_weekly_metrics(
    vacancies: DataFrame, professions: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Compute rolling row counts, distinct posting counts and mean salary per city and profession.

    Each date in the range gets a window of the preceding seven days. An occurrence of a posting is its first in a
    window if and only if the previous one falls outside it. Tracking that gap makes distinct counts additive, so
    only daily aggregates, rather than individual postings, are exploded into their seven windows.
    """
    group_cols = ["city_id", "profession_id"]
    postings_in_range = vacancies.where(
        in_weeks_before(first_run, last_run) & F.col("city_id").isNotNull()
    )
    previous_date = F.lag("dt").over(
        Window.partitionBy(*group_cols, "vacancy_id").orderBy("dt")
    )
    daily_totals = (
        match_professions(postings_in_range, professions)
        .groupBy(*group_cols, "vacancy_id", "dt")
        .agg(F.count("vacancy_id").alias("cnt"), *pay_totals())
        .withColumn("gap", F.least(F.datediff("dt", previous_date), F.lit(WEEK.days)))
        .groupBy(*group_cols, "dt", "gap")
        .agg(
            F.count("vacancy_id").alias("postings"), *sums("cnt", "pay_sum", "pay_cnt")
        )
    )
    is_first_in_window = F.datediff("run_date", "dt") + F.col("gap") > WEEK.days
    return (
        daily_totals.withColumn(
            "run_date",
            F.explode(F.sequence(F.date_add("dt", 1), F.date_add("dt", WEEK.days))),
        )
        .where(F.col("run_date").between(first_run, last_run))
        .groupBy("run_date", *group_cols)
        .agg(
            F.sum("cnt").alias("cnt"),
            sum_if(is_first_in_window, "postings").alias("posting_cnt"),
            pooled_mean_pay().alias("avg_pay"),
        )
    )


def trailing_week_daily(
    spark: SparkSession,
    source: Location,
    first_run: date = FIRST_FULL_RUN,
    last_run: date = RUN_DATE,
) -> DataFrame:
    """Report trailing seven-day metrics for every day, not only Mondays."""
    return compute_rolling_weekly_metrics(
        *read_postings(spark, source), first_run, last_run
    )


def build_demand_cube(vacancies: DataFrame, professions: DataFrame) -> DataFrame:
    """Cube row counts, exact distinct posting counts and mean salary per profession by month, city and experience.

    Most postings fall in a single cell of the cube and add one to each of its subtotals. These are pre-aggregated
    without their ids before the expansion into eight grouping sets; only multi-cell postings need a distinct count.
    """
    cell_cols = ["profession_id", *CUBE_DIMENSIONS]
    spans_cells = (
        F.count("*").over(Window.partitionBy("profession_id", "vacancy_id")) > 1
    )
    cell_totals = (
        match_professions(
            vacancies.withColumn("month_start", month_start()), professions
        )
        .groupBy(*cell_cols, "vacancy_id")
        .agg(F.count("*").alias("row_cnt"), *pay_totals())
        .withColumn("spanning_id", F.when(spans_cells, F.col("vacancy_id")))
        .groupBy(*cell_cols, "spanning_id")
        .agg(
            (F.count("vacancy_id") - F.count("spanning_id")).alias("confined_cnt"),
            *sums("row_cnt", "pay_sum", "pay_cnt"),
        )
    )
    grouping_sets = [
        ["profession_id", *dims]
        for size in range(len(cell_cols))
        for dims in combinations(CUBE_DIMENSIONS, size)
    ]
    return cell_totals.groupingSets(grouping_sets, *cell_cols).agg(
        *(
            (F.grouping(dimension) == 1).alias(flag)
            for dimension, flag in CUBE_DIMENSIONS.items()
        ),
        F.sum("row_cnt").alias("row_cnt"),
        (F.sum("confined_cnt") + F.count_distinct("spanning_id")).alias("posting_cnt"),
        pooled_mean_pay().alias("avg_pay"),
    )


def market_cube(spark: SparkSession, source: Location) -> DataFrame:
    """Build a dashboard table of demand and salary per profession, with all month, city and experience subtotals."""
    return build_demand_cube(*read_postings(spark, source))


def build_daily_sketches(vacancies: DataFrame, professions: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the posting ids for each profession and day."""
    return (
        match_professions(vacancies.dropna(subset=["vacancy_id", "dt"]), professions)
        .groupBy("profession_id", "dt")
        .agg(F.hll_sketch_agg("vacancy_id", HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_distinct_postings(sketches: DataFrame) -> DataFrame:
    """Estimate weekly, monthly and all-time distinct postings per profession from daily sketches."""
    period_starts = {
        "week": week_start(),
        "month": month_start(),
        "all": F.lit(None).cast("date"),
    }
    periods = (
        F.struct(F.lit(name).alias("period"), start.alias("period_start"))
        for name, start in period_starts.items()
    )
    return (
        sketches.select("profession_id", "sketch", F.inline(F.array(*periods)))
        .groupBy("profession_id", "period", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("posting_estimate"))
    )


def approx_distinct_postings(
    spark: SparkSession, source: Location, target: str | None = None
) -> DataFrame:
    """Store a sketch per profession and day of ``source``, then estimate distinct counts from all stored sketches."""
    sketches = build_daily_sketches(*read_postings(spark, source))
    table = FolderTable(
        spark, target or scratch_folder(spark, "sketches"), sketches.schema
    )
    table.merge(sketches, ["dt"])
    return estimate_distinct_postings(table.read())
