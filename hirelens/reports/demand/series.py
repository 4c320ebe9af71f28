"""Time series reports on demand per profession.

Postings are aggregated to one row per profession and date before any window function is applied, so the window
input size depends only on the date range and the number of professions.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.functions.dates import explode_date_range, week_start
from hirelens.operators.matching import match_professions
from hirelens.periods import (
    DAY,
    FIRST_COLLECTED_DAY,
    LAST_COLLECTED_DAY,
    RUN_DATE,
    WEEK,
)
from hirelens.sources import Location, read_postings


def fill_missing_dates(
    metrics: DataFrame,
    professions: DataFrame,
    first: date,
    last: date,
    step: timedelta = DAY,
) -> DataFrame:
    """Return ``metrics`` for every ``profession_id`` and ``dt`` in the date range, filling gaps with zeros."""
    date_spine = professions.select(
        "profession_id", explode_date_range(first, last, step).alias("dt")
    )
    return date_spine.join(metrics, ["profession_id", "dt"], "left").fillna(0)


def count_daily_rows(
    vacancies: DataFrame, professions: DataFrame, first: date, last: date
) -> DataFrame:
    """Return ``row_cnt`` for every profession and day from ``first`` to ``last``."""
    matches = match_professions(
        vacancies.where(F.col("dt").between(first, last)), professions
    )
    counts = matches.groupBy("profession_id", "dt").agg(F.count("*").alias("row_cnt"))
    return fill_missing_dates(counts, professions, first, last)


def rank_weekly_demand(
    vacancies: DataFrame, professions: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """Rank professions by distinct postings per week, with week-over-week growth and rank change."""
    in_range = vacancies.where(
        (F.col("dt") >= first_week) & (F.col("dt") < last_week + WEEK)
    )
    counts = (
        match_professions(in_range, professions)
        .groupBy("profession_id", week_start().alias("dt"))
        .agg(F.count_distinct("vacancy_id").alias("posting_cnt"))
    )
    week_window = Window.partitionBy("profession_id").orderBy("dt")
    previous_cnt = F.lag("posting_cnt").over(week_window)
    return (
        fill_missing_dates(counts, professions, first_week, last_week, WEEK)
        .withColumn(
            "demand_rank",
            F.rank().over(Window.partitionBy("dt").orderBy(F.desc("posting_cnt"))),
        )
        .select(
            "profession_id",
            F.col("dt").alias("week_start"),
            "posting_cnt",
            previous_cnt.alias("previous_cnt"),
            (F.try_divide("posting_cnt", previous_cnt) - 1).alias("growth"),
            "demand_rank",
            (F.lag("demand_rank").over(week_window) - F.col("demand_rank")).alias(
                "rank_gain"
            ),
        )
    )


def weekly_demand_change(
    spark: SparkSession,
    source: Location,
    first_week: date = FIRST_COLLECTED_DAY,
    last_week: date = RUN_DATE - WEEK,
) -> DataFrame:
    """Report each profession's demand rank and week-over-week change. Weeks are identified by their Monday."""
    return rank_weekly_demand(*read_postings(spark, source), first_week, last_week)


def compute_listing_spans(
    vacancies: DataFrame, professions: DataFrame, first: date, last: date
) -> DataFrame:
    """Return the first and last seen dates (``first_dt``, ``last_dt``) in the range per profession and posting."""
    in_range = vacancies.where(
        F.col("vacancy_id").isNotNull() & F.col("dt").between(first, last)
    )
    return (
        match_professions(in_range, professions)
        .groupBy("profession_id", "vacancy_id")
        .agg(F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
    )


def count_open_postings(
    vacancies: DataFrame, professions: DataFrame, first: date, last: date
) -> DataFrame:
    """Count open, opened and closed postings per profession and day, with the mean age of open postings.

    A posting is open from its first to its last seen date in the range. To avoid exploding postings to one row per
    day, the open count is a running sum of openings minus closings. Mean age uses the same sum over opening dates.
    """
    spans = compute_listing_spans(vacancies, professions, first, last)
    is_opening = F.col("end") == 0
    opening_day = F.unix_date("first_dt")
    daily_events = (
        spans.select(
            "*", F.posexplode(F.array("first_dt", "last_dt")).alias("end", "dt")
        )
        .groupBy("profession_id", "dt")
        .agg(
            F.count_if(is_opening).alias("opened_cnt"),
            F.count_if(~is_opening).alias("closed_cnt"),
            F.sum(F.when(is_opening, opening_day)).alias("opened_days"),
            F.sum(F.when(~is_opening, opening_day)).alias("closed_days"),
        )
    )
    running_window = Window.partitionBy("profession_id").orderBy("dt")
    open_cnt, opening_day_sum = (
        F.sum(F.col(f"opened_{metric}") - F.col(f"closed_{metric}")).over(
            running_window
        )
        + F.col(f"closed_{metric}")
        for metric in ("cnt", "days")
    )
    mean_age = F.try_divide(open_cnt * F.unix_date("dt") - opening_day_sum, open_cnt)
    return fill_missing_dates(daily_events, professions, first, last).select(
        "profession_id",
        "dt",
        open_cnt.alias("open_cnt"),
        "opened_cnt",
        "closed_cnt",
        mean_age.alias("avg_age_days"),
    )


def open_postings_daily(
    spark: SparkSession,
    source: Location,
    first: date = FIRST_COLLECTED_DAY,
    last: date = LAST_COLLECTED_DAY,
) -> DataFrame:
    """Report open postings per profession and day, with opened and closed counts and mean age."""
    return count_open_postings(*read_postings(spark, source), first, last)


def compute_survival_curves(
    vacancies: DataFrame,
    professions: DataFrame,
    first: date,
    last: date,
    max_inactive_days: int = 14,
) -> DataFrame:
    """Compute the Kaplan-Meier probability that a posting stays listed beyond ``listed_days``, per profession.

    A posting is closed once it has not been seen for more than ``max_inactive_days``. Other postings are
    right-censored: they count towards ``at_risk`` up to their observed duration, but never as closures.
    """
    listed_days = (F.datediff("last_dt", "first_dt") + 1).alias("listed_days")
    has_closed = F.datediff(F.lit(last), "last_dt") > max_inactive_days
    profession_window = Window.partitionBy("profession_id")
    return (
        compute_listing_spans(vacancies, professions, first, last)
        .groupBy("profession_id", listed_days)
        .agg(F.count("*").alias("at_risk"), F.count_if(has_closed).alias("closed_cnt"))
        .withColumn(
            "at_risk",
            F.sum("at_risk").over(profession_window.orderBy(F.desc("listed_days"))),
        )
        .withColumn("staying", 1 - F.col("closed_cnt") / F.col("at_risk"))
        .withColumn(
            "survival",
            F.product("staying").over(profession_window.orderBy("listed_days")),
        )
        .drop("staying")
    )


def listing_survival(
    spark: SparkSession,
    source: Location,
    first: date = FIRST_COLLECTED_DAY,
    last: date = LAST_COLLECTED_DAY,
) -> DataFrame:
    """Report how long each profession's postings stay listed, as a proxy for how hard they are to fill."""
    return compute_survival_curves(*read_postings(spark, source), first, last)


def detect_daily_anomalies(
    vacancies: DataFrame,
    professions: DataFrame,
    first: date,
    last: date,
    lookback_weeks: int = 4,
    min_rows: int = 10,
) -> DataFrame:
    """Return days whose row count is more than twice or less than half the baseline.

    The baseline is the mean for the same weekday over the previous ``lookback_weeks``. The larger of the count and
    the baseline must reach ``min_rows`` to avoid flagging noise in low-volume professions.
    """
    baseline_window = (
        Window.partitionBy("profession_id", F.weekday("dt"))
        .orderBy("dt")
        .rowsBetween(-lookback_weeks, -1)
    )
    row_cnt = F.col("row_cnt")
    baseline = F.col("baseline")
    anomaly_kind = F.when(
        (row_cnt >= min_rows) & (row_cnt > 2 * baseline), "spike"
    ).when((baseline >= min_rows) & (baseline > 2 * row_cnt), "drop")
    return (
        count_daily_rows(vacancies, professions, first - lookback_weeks * WEEK, last)
        .withColumn("baseline", F.avg(row_cnt).over(baseline_window))
        .withColumn("kind", anomaly_kind)
        .where((F.col("dt") >= first) & F.col("kind").isNotNull())
    )


def demand_spikes(
    spark: SparkSession,
    source: Location,
    first: date = FIRST_COLLECTED_DAY + 4 * WEEK,
    last: date = RUN_DATE - DAY,
) -> DataFrame:
    """Flag spikes and drops in a profession's daily postings, such as hiring surges or collector outages."""
    return detect_daily_anomalies(*read_postings(spark, source), first, last)
