"""Mean pay reports that correct for biases in the marts' means: mixed currencies, one-sided ranges and job mix."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.functions.counts import sum_if
from hirelens.functions.dates import week_start
from hirelens.functions.pay import (
    in_home_currency,
    midpoint,
    pay_totals,
    pooled_mean_pay,
)
from hirelens.operators.joins import prepare_lookup, lookup_join
from hirelens.operators.matching import match_professions
from hirelens.reports.pay.observations import PEER_GROUP_KEY, get_pay_observations
from hirelens.sources import Location, materialize, read_postings, read_table
from hirelens.vocabulary import SCHEDULES


def with_exchange_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate``: the latest positive rate for a row's ``salary_currency`` on or before its ``dt``, or null.

    The home currency has rate 1. Rates are deduplicated per currency and day, keeping the latest published. They are
    forward-filled between quotes and later dates are clamped to the last quote, making the as-of lookup an equi-join.
    """
    quotes = (
        rates.where(F.col("rur_per_unit") > 0)
        .groupBy(F.col("currency").alias("salary_currency"), "rate_date")
        .agg(
            F.max(F.struct("published_at", "rur_per_unit"))["rur_per_unit"].alias(
                "rate"
            )
        )
    )
    next_quote_date = F.lead("rate_date").over(
        Window.partitionBy("salary_currency").orderBy("rate_date")
    )
    valid_days = F.explode(F.sequence("rate_date", "valid_until")).alias("rate_date")
    validity_periods = quotes.withColumn(
        "valid_until", F.coalesce(F.date_sub(next_quote_date, 1), "rate_date")
    )
    daily_rates = materialize(
        validity_periods.select("salary_currency", valid_days, "rate")
    )
    last_quote_dates = prepare_lookup(
        daily_rates.groupBy("salary_currency").agg(
            F.max("rate_date").alias("last_quote")
        )
    )
    keyed_df = lookup_join(df, last_quote_dates, ["salary_currency"], "left")
    keyed_df = keyed_df.withColumn("rate_date", F.least("dt", "last_quote"))
    rate = F.when(in_home_currency(), 1.0).otherwise(F.col("rate"))
    return lookup_join(
        keyed_df, daily_rates, ["salary_currency", "rate_date"], "left"
    ).select(*df.columns, rate.alias("rate"))


def compute_converted_weekly_pay(
    vacancies: DataFrame, professions: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute the mean home-currency salary midpoint per week, city and profession, and count unconverted rows."""
    daily_totals = (
        match_professions(
            vacancies.dropna(subset=["dt", "salary_from", "salary_to"]), professions
        )
        .groupBy("dt", "city_id", "profession_id", "salary_currency")
        .agg(F.count("*").alias("row_cnt"), F.sum(midpoint()).alias("salary_sum"))
    )
    converted_cnt = sum_if(F.col("rate").isNotNull(), "row_cnt")
    return (
        with_exchange_rate(daily_totals, rates)
        .groupBy(week_start().alias("week_start"), "city_id", "profession_id")
        .agg(
            converted_cnt.alias("converted_cnt"),
            sum_if(F.col("rate").isNull(), "row_cnt").alias("unconverted_cnt"),
            F.try_divide(
                F.sum(F.col("salary_sum") * F.col("rate")), converted_cnt
            ).alias("avg_salary_rur"),
        )
    )


def weekly_salary_in_rur(spark: SparkSession, source: Location) -> DataFrame:
    """Report weekly mean pay in RUR, converted at each day's exchange rate."""
    return compute_converted_weekly_pay(
        *read_postings(spark, source), read_table(spark, source, "currency_rates")
    )


def estimate_pay_with_imputed_bounds(
    vacancies: DataFrame, professions: DataFrame
) -> DataFrame:
    """Estimate mean pay per profession and experience level, imputing missing salary bounds from the peer group.

    ``range_ratio`` is the ratio of summed upper to lower bounds among peers with both. Imputation is linear in the
    stated bound, so the estimate is computed from sums in a single pass. A bound of zero or less counts as missing.
    """
    low = F.col("salary_from")
    high = F.col("salary_to")
    bounds_kind = (
        F.when((low > 0) & (high > 0), "two_sided")
        .when(low > 0, "from_only")
        .when(high > 0, "to_only")
    )
    postings = vacancies.where(
        in_home_currency() & ((low > 0) | (high > 0))
    ).withColumn("bounds", bounds_kind)

    def count_rows(kind: str) -> Column:
        return F.count_if(F.col("bounds") == kind)

    def sum_bound(bound_col: str, kind: str) -> Column:
        return sum_if(F.col("bounds") == kind, bound_col)

    ratio = F.try_divide(
        sum_bound("salary_to", "two_sided"), sum_bound("salary_from", "two_sided")
    )
    two_sided_sum = sum_bound("salary_from", "two_sided") + sum_bound(
        "salary_to", "two_sided"
    )
    imputed_sum = sum_bound("salary_from", "from_only") * (1 + ratio) + sum_bound(
        "salary_to", "to_only"
    ) * (1 + 1 / ratio)
    return (
        match_professions(postings, professions)
        .groupBy(*PEER_GROUP_KEY)
        .agg(
            *(
                count_rows(kind).alias(f"{kind}_cnt")
                for kind in ("two_sided", "from_only", "to_only")
            ),
            ratio.alias("range_ratio"),
            F.try_divide(two_sided_sum, 2 * count_rows("two_sided")).alias(
                "avg_two_sided"
            ),
            ((two_sided_sum + imputed_sum) / (2 * F.count("*"))).alias("avg_estimated"),
        )
    )


def one_sided_salary_estimate(spark: SparkSession, source: Location) -> DataFrame:
    """Estimate mean pay including postings with only one salary bound, which the marts exclude."""
    return estimate_pay_with_imputed_bounds(*read_postings(spark, source))


def compare_pay_to_peers(
    observations: DataFrame, group_cols: Sequence[str], peer_cols: Sequence[str]
) -> DataFrame:
    """Compare each group's mean pay with ``expected_pay``, the mean if every observation paid its peer group's mean.

    Observations are pre-aggregated by ``group_cols`` and ``peer_cols``, so the window only processes aggregates.
    """
    totals = observations.groupBy(*dict.fromkeys([*group_cols, *peer_cols])).agg(
        *pay_totals()
    )
    peer_window = Window.partitionBy(*peer_cols)
    peer_mean = F.sum("pay_sum").over(peer_window) / F.sum("pay_cnt").over(peer_window)
    return (
        totals.withColumn("expected_sum", F.col("pay_cnt") * peer_mean)
        .groupBy(*group_cols)
        .agg(
            F.sum("pay_cnt").alias("observation_cnt"),
            pooled_mean_pay().alias("avg_pay"),
            (F.sum("expected_sum") / F.sum("pay_cnt")).alias("expected_pay"),
        )
        .withColumn("pay_index", F.col("avg_pay") / F.col("expected_pay"))
    )


def compute_mix_adjusted_city_pay(
    vacancies: DataFrame, professions: DataFrame, areas: DataFrame
) -> DataFrame:
    """Compare each city's mean pay with the pay expected from market-wide peer group means."""
    city_pay = compare_pay_to_peers(
        get_pay_observations(vacancies, professions), ["city_id"], PEER_GROUP_KEY
    ).dropna(subset="city_id")
    city_names = areas.select(
        F.col("area_id").alias("city_id"), F.col("name").alias("city_name")
    )
    return city_pay.join(city_names, "city_id", "left").select(
        *city_names.columns, *city_pay.columns[1:]
    )


def city_pay_index(spark: SparkSession, source: Location) -> DataFrame:
    """Compare pay between cities, adjusted for each city's mix of professions and experience."""
    return compute_mix_adjusted_city_pay(
        *read_postings(spark, source), read_table(spark, source, "areas")
    )


def compute_mix_adjusted_schedule_pay(
    vacancies: DataFrame, professions: DataFrame
) -> DataFrame:
    """Compare mean pay across known schedules within each profession, controlling for city and experience."""
    observations = get_pay_observations(
        vacancies.where(F.col("schedule").isin(*SCHEDULES)), professions
    )
    return compare_pay_to_peers(
        observations, ["profession_id", "schedule"], [*PEER_GROUP_KEY, "city_id"]
    )


def schedule_pay_index(spark: SparkSession, source: Location) -> DataFrame:
    """Report whether remote, shift and other schedules pay more or less than comparable postings."""
    return compute_mix_adjusted_schedule_pay(*read_postings(spark, source))
