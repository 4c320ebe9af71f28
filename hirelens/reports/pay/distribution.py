"""Pay distribution reports. Unlike the marts' means, these statistics are robust to a few mistyped amounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.functions.dates import month_start
from hirelens.operators.joins import lookup_join
from hirelens.operators.ranking import exact_percentiles
from hirelens.plans import by_publication_day
from hirelens.reports.pay.observations import PEER_GROUP_KEY, get_pay_observations
from hirelens.sources import Location, materialize, read_postings

PERCENTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
MEDIAN = {"median_pay": 0.5}


def compute_pay_percentiles(vacancies: DataFrame, professions: DataFrame) -> DataFrame:
    """Compute exact, interpolated pay percentiles per profession and experience level."""
    percentiles = exact_percentiles(
        get_pay_observations(vacancies, professions), PEER_GROUP_KEY, "pay", PERCENTILES
    )
    return percentiles.withColumnRenamed("group_size", "pay_cnt")


def salary_percentiles(spark: SparkSession, source: Location) -> DataFrame:
    """Report pay percentiles, from the 10th to the 90th, per profession and experience level."""
    return compute_pay_percentiles(*read_postings(spark, source))


def estimate_pay_quartiles(
    vacancies: DataFrame, professions: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate pay quartiles per city and profession with a mergeable sketch (max rank error ``n / accuracy``)."""
    quartiles = F.percentile_approx("pay", list(QUARTILES.values()), accuracy)
    return (
        get_pay_observations(vacancies, professions)
        .groupBy("city_id", "profession_id")
        .agg(
            F.count("*").alias("pay_cnt"),
            F.min("pay").alias("min_pay"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
            F.max("pay").alias("max_pay"),
        )
    )


def approx_salary_quantiles(spark: SparkSession, source: Location) -> DataFrame:
    """Report approximate pay quartiles per city and profession in a single pass over the full history."""
    return estimate_pay_quartiles(*read_postings(spark, source))


def build_pay_histogram(
    vacancies: DataFrame,
    professions: DataFrame,
    band_width: int = 10_000,
    last_band_start: int = 500_000,
) -> DataFrame:
    """Count postings per profession and pay band, including empty bands. The last band has no upper bound."""
    band_start = (
        F.floor(F.least("pay", F.lit(last_band_start)) / band_width) * band_width
    )
    counts = (
        get_pay_observations(vacancies, professions)
        .groupBy("profession_id", band_start.alias("band_from"))
        .agg(F.count("*").alias("pay_cnt"))
        .groupBy("profession_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("band_from", "pay_cnt"))).alias(
                "by_band"
            ),
            F.sum("pay_cnt").alias("total"),
        )
    )
    running_window = Window.partitionBy("profession_id").orderBy("band_from")
    return (
        counts.withColumn(
            "band_from",
            F.explode(
                F.sequence(
                    F.lit(0).cast("bigint"), F.lit(last_band_start), F.lit(band_width)
                )
            ),
        )
        .withColumn("pay_cnt", F.zeroifnull(F.try_element_at("by_band", "band_from")))
        .select(
            "profession_id",
            "band_from",
            "pay_cnt",
            (F.col("pay_cnt") / F.col("total")).alias("share"),
            (F.sum("pay_cnt").over(running_window) / F.col("total")).alias(
                "cumulative_share"
            ),
        )
    )


def salary_histogram(spark: SparkSession, source: Location) -> DataFrame:
    """Report each profession's pay distribution in fixed-width bands for charting."""
    return build_pay_histogram(*read_postings(spark, source))


def find_pay_outliers(
    vacancies: DataFrame, professions: DataFrame, factor: float = 5, min_peers: int = 20
) -> DataFrame:
    """Return postings whose pay is above ``median * factor`` or below ``median / factor`` for their peer group.

    Peer groups with fewer than ``min_peers`` observations are skipped.
    """
    observations = get_pay_observations(vacancies, professions).select(
        "vacancy_id", "dt", *PEER_GROUP_KEY, "pay"
    )
    medians = exact_percentiles(observations, PEER_GROUP_KEY, "pay", MEDIAN).where(
        F.col("group_size") >= min_peers
    )
    pay, median = F.col("pay"), F.col("median_pay")
    return (
        lookup_join(
            observations, materialize(medians.drop("group_size")), PEER_GROUP_KEY
        )
        .withColumn(
            "side",
            F.when(pay > factor * median, "high").when(factor * pay < median, "low"),
        )
        .where(F.col("side").isNotNull())
    )


def salary_outliers(spark: SparkSession, source: Location) -> DataFrame:
    """Report pay outliers within each peer group, such as amounts entered in thousands or with extra zeros."""
    return find_pay_outliers(*read_postings(spark, source))


def compute_median_pay_trend(vacancies: DataFrame, professions: DataFrame) -> DataFrame:
    """Compare median pay per profession and publication month with the previous calendar month and the first month."""
    observations = get_pay_observations(
        by_publication_day(vacancies), professions
    ).withColumn("month_start", month_start())
    medians = exact_percentiles(
        observations, ["profession_id", "month_start"], "pay", MEDIAN
    )
    median = F.col("median_pay")
    month_window = Window.partitionBy("profession_id").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    return medians.withColumnRenamed("group_size", "pay_cnt").withColumns(
        {
            "monthly_change": F.when(
                is_consecutive_month, median / F.lag(median).over(month_window) - 1
            ),
            "pay_index": median / F.first(median).over(month_window),
        }
    )


def salary_trend(spark: SparkSession, source: Location) -> DataFrame:
    """Track every profession's median pay from month to month."""
    return compute_median_pay_trend(*read_postings(spark, source))
