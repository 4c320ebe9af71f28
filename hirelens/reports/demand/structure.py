"""Demand breakdowns by schedule, city and parent area."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.functions.counts import fraction_sort_key
from hirelens.functions.dates import month_start
from hirelens.functions.pay import pay_totals, pooled_mean_pay
from hirelens.operators.components import find_ancestors
from hirelens.operators.matching import match_professions
from hirelens.operators.ranking import top_k
from hirelens.sources import Location, read_postings, read_table
from hirelens.vocabulary import EXPERIENCE_LEVELS, SCHEDULES


def compute_schedule_shares(vacancies: DataFrame, professions: DataFrame) -> DataFrame:
    """Compute the share of each work schedule per month, profession and known experience level."""
    valid_vacancies = vacancies.where(
        F.col("dt").isNotNull() & F.col("experience").isin(*EXPERIENCE_LEVELS)
    )
    row_cnt = F.count("*")
    counts = {
        name: F.count_if(F.col("schedule") == code) for code, name in SCHEDULES.items()
    }
    counts["other"] = row_cnt - sum(counts.values())
    return (
        match_professions(valid_vacancies, professions)
        .groupBy(month_start().alias("month_start"), "profession_id", "experience")
        .agg(
            row_cnt.alias("row_cnt"),
            *(
                (count / row_cnt).alias(f"{name}_share")
                for name, count in counts.items()
            ),
        )
    )


def schedule_mix_by_experience(spark: SparkSession, source: Location) -> DataFrame:
    """Report monthly schedule shares by experience level, cross-tabulating the metrics mart's two breakdowns."""
    return compute_schedule_shares(*read_postings(spark, source))


def compute_location_quotients(
    vacancies: DataFrame, professions: DataFrame, top_n: int = 5, min_rows: int = 3
) -> DataFrame:
    """Return each city's top professions by location quotient: local row share divided by share across all cities."""
    vacancies_with_city = vacancies.where(F.col("city_id").isNotNull())
    is_market = F.col("profession_id").isNull()
    city_window = Window.partitionBy("city_id")
    counts = (
        match_professions(vacancies_with_city, professions, with_market=True)
        .groupBy("city_id", "profession_id")
        .agg(F.count("*").alias("row_cnt"))
        .withColumn(
            "rows_anywhere", F.sum("row_cnt").over(Window.partitionBy("profession_id"))
        )
        .withColumn("city_share", F.col("row_cnt") / F.col("rows_anywhere"))
        .withColumn(
            "location_quotient",
            F.col("city_share")
            / F.max(F.when(is_market, F.col("city_share"))).over(city_window),
        )
        .where(~is_market & (F.col("row_cnt") >= min_rows))
    )
    ranked = top_k(
        counts,
        ["city_id"],
        [fraction_sort_key("row_cnt", "rows_anywhere").desc(), "profession_id"],
        top_n,
    )
    return ranked.select(
        "city_id", "profession_id", "rank", "row_cnt", "location_quotient"
    )


def city_specialisation(spark: SparkSession, source: Location) -> DataFrame:
    """Report the five most over-represented professions in each city."""
    return compute_location_quotients(*read_postings(spark, source))


def roll_up_by_area(
    vacancies: DataFrame, professions: DataFrame, areas: DataFrame
) -> DataFrame:
    """Compute row count and mean pay per area and profession, including descendant cities at any depth.

    Postings are pre-aggregated by city, so only the aggregates fan out to each level of the hierarchy.
    """
    city_totals = (
        match_professions(vacancies, professions)
        .groupBy(F.col("city_id").alias("node"), "profession_id")
        .agg(F.count("*").alias("row_cnt"), *pay_totals())
    )
    ancestors = find_ancestors(
        areas.select(F.col("area_id").alias("node"), F.col("parent_id").alias("parent"))
    )
    return (
        city_totals.join(ancestors, "node")
        .groupBy(F.col("ancestor").alias("area_id"), "profession_id")
        .agg(F.sum("row_cnt").alias("row_cnt"), pooled_mean_pay().alias("avg_pay"))
        .join(areas, "area_id")
        .select("area_id", "profession_id", "name", "kind", "row_cnt", "avg_pay")
    )


def area_rollup(spark: SparkSession, source: Location) -> DataFrame:
    """Roll up city metrics to every district, region and country."""
    return roll_up_by_area(
        *read_postings(spark, source), read_table(spark, source, "areas")
    )
