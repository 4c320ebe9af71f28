"""Forecast daily demand per profession."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.periods import DAY, FIRST_COLLECTED_DAY, RUN_DATE, WEEK
from hirelens.reports.demand.series import count_daily_rows
from hirelens.sources import Location, read_postings

HALF_LIFE_DAYS = 21
BASELINE_DAYS = 28


def forecast_demand(
    vacancies: DataFrame, professions: DataFrame, first: date, cutoff: date, days: int
) -> DataFrame:
    """Fit on dates from ``first`` to ``cutoff`` (exclusive) and forecast ``days`` days starting at ``cutoff``.

    The forecast is the market-wide weekday seasonality times the profession's linear trend, fitted by weighted least
    squares with more weight on recent days. Days when the market level is below half or above twice its rolling median
    are treated as collector outages or spikes and excluded from the fit. ``baseline`` is the unweighted mean of the
    last four weeks.
    """
    day = F.datediff("dt", F.lit(cutoff))
    by_profession = Window.partitionBy("profession_id")
    observed_cnt = F.when(day < 0, F.col("row_cnt"))
    market_level = F.try_divide("market_rows", "weekday_rows")
    median_level = F.percentile(market_level, 0.5).over(
        by_profession.orderBy("dt").rowsBetween(-WEEK.days, WEEK.days)
    )
    is_inlier = market_level.between(median_level / 2, median_level * 2)
    series = (
        count_daily_rows(vacancies, professions, first, cutoff + (days - 1) * DAY)
        .withColumn("market_rows", F.sum(observed_cnt).over(Window.partitionBy("dt")))
        .repartition("profession_id")
        .withColumn(
            "weekday_rows",
            F.median("market_rows").over(
                Window.partitionBy("profession_id", F.weekday("dt"))
            ),
        )
        .withColumn(
            "weight",
            F.when(is_inlier, F.col("weekday_rows") * F.pow(2.0, day / HALF_LIFE_DAYS)),
        )
    )

    def wmean(value: Column) -> Column:
        return F.try_divide(
            F.sum(F.col("weight") * value).over(by_profession),
            F.sum("weight").over(by_profession),
        )

    level = F.try_divide(observed_cnt, "weekday_rows")
    day_variance = wmean(day * day) - wmean(day) ** 2
    slope = F.when(
        day_variance > 1,
        (wmean(day * level) - wmean(day) * wmean(level)) / day_variance,
    ).otherwise(0)
    trend = wmean(level) + slope * (day - wmean(day))
    return series.select(
        "profession_id",
        "dt",
        F.col("row_cnt").alias("actual_cnt"),
        F.avg(F.when(day >= -BASELINE_DAYS, observed_cnt))
        .over(by_profession)
        .alias("baseline"),
        F.greatest(trend * F.col("weekday_rows"), F.lit(0.0)).alias("forecast"),
    ).where(F.col("dt") >= cutoff)


def demand_forecast(
    spark: SparkSession,
    source: Location,
    first: date = FIRST_COLLECTED_DAY,
    cutoff: date = RUN_DATE - 2 * WEEK,
    days: int = 14,
) -> DataFrame:
    """Forecast daily postings per profession (two weeks by default), alongside the actual counts so far."""
    return forecast_demand(*read_postings(spark, source), first, cutoff, days)
