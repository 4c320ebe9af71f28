"""Skill frequency reports."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.functions.dates import month_start, week_start
from hirelens.functions.text import clean_skills
from hirelens.operators.joins import with_group_totals
from hirelens.operators.matching import match_professions
from hirelens.operators.ranges import partition_by_key_ranges
from hirelens.operators.ranking import top_k
from hirelens.periods import FIRST_COLLECTED_DAY, RUN_DATE, WEEK
from hirelens.plans.skills import TOP_SKILLS, has_skills
from hirelens.reports.skills.lists import (
    explode_skills_with_total,
    explode_matched_skills,
    explode_skills,
)
from hirelens.sources import Location, read_postings, read_vacancies
from hirelens.vocabulary import EXPERIENCE_LEVELS, SENIOR_LEVELS

# Each scan task builds one sketch per month. Pre-merge them in this many buckets so no single task merges them all.
MERGE_BUCKETS = 256


def compute_skill_shares(vacancies: DataFrame, professions: DataFrame) -> DataFrame:
    """Compute each skill's row count and share of rows with at least one skill, per month and profession."""
    cleaned = vacancies.where(F.col("dt").isNotNull()).withColumn(
        "skills", clean_skills()
    )
    counts = (
        match_professions(cleaned, professions)
        .withColumn("skill", explode_skills_with_total())
        .groupBy(month_start().alias("month_start"), "profession_id", "skill")
        .agg(F.count("*").alias("row_cnt"))
    )
    counts_with_totals = with_group_totals(
        counts, ["month_start", "profession_id"], "skill", all_rows="row_cnt"
    )
    return counts_with_totals.withColumn(
        "share", F.col("row_cnt") / F.col("all_rows")
    ).drop("all_rows")


def monthly_skill_shares(spark: SparkSession, source: Location) -> DataFrame:
    """Report the monthly share of a profession's postings that list each skill, without the mart's top-N limit."""
    return compute_skill_shares(*read_postings(spark, source))


def rank_skills_by_city(
    vacancies: DataFrame, professions: DataFrame, top_n: int = TOP_SKILLS
) -> DataFrame:
    """Return the top skills by distinct posting count for each city and profession.

    Few mentions are duplicates, so map-side deduplication would hold nearly all of them in memory. Instead, rows are
    partitioned by posting before their skills are exploded, and only counts are shuffled after that.
    """
    group_cols = ["city_id", "profession_id"]

    def get_distinct_mentions(df: DataFrame) -> DataFrame:
        return (
            explode_matched_skills(df, professions)
            .select(*group_cols, "skill", "vacancy_id")
            .distinct()
        )

    vacancies_with_skills = vacancies.where(F.col("vacancy_id").isNotNull()).where(
        has_skills()
    )
    regular_rows, hot_key_rows = partition_by_key_ranges(
        vacancies_with_skills, ["city_id", "vacancy_id"], F.size("skills")
    )
    mentions = get_distinct_mentions(regular_rows)
    if hot_key_rows is not None:
        mentions = mentions.union(get_distinct_mentions(hot_key_rows))
    counts = mentions.groupBy(*group_cols, "skill").agg(
        F.count("*").alias("posting_cnt")
    )
    return top_k(counts, group_cols, [F.desc("posting_cnt"), "skill"], top_n).select(
        *group_cols, "skill", "rank", "posting_cnt"
    )


def top_skills_per_city(spark: SparkSession, source: Location) -> DataFrame:
    """Report the top 50 skills per city and profession, so that large cities do not dominate the ranking."""
    return rank_skills_by_city(*read_postings(spark, source))


def compute_skill_seniority(
    vacancies: DataFrame, professions: DataFrame, min_rows: int = 5
) -> DataFrame:
    """Compute row counts by known experience level and the senior share, per profession and skill."""
    experience = F.col("experience")
    return (
        explode_matched_skills(
            vacancies.where(experience.isin(*EXPERIENCE_LEVELS)), professions
        )
        .groupBy("profession_id", "skill")
        .agg(
            F.count("*").alias("row_cnt"),
            *(
                F.sum(F.when(experience == code, 1)).alias(f"{level}_cnt")
                for code, level in EXPERIENCE_LEVELS.items()
            ),
            (F.count_if(experience.isin(*SENIOR_LEVELS)) / F.count("*")).alias(
                "senior_share"
            ),
        )
        .where(F.col("row_cnt") >= min_rows)
        .drop("row_cnt")
    )


def skills_by_experience(spark: SparkSession, source: Location) -> DataFrame:
    """Report each profession's skill demand by experience level."""
    return compute_skill_seniority(*read_postings(spark, source))


def compute_skill_rank_changes(
    vacancies: DataFrame,
    professions: DataFrame,
    first_week: date,
    last_week: date,
    top_n: int = TOP_SKILLS,
) -> DataFrame:
    """Return current and previous week counts and ranks for skills in a profession's ``top_n`` in either week.

    Each ranked row is exploded to its own week and the next, where it supplies the previous-week values. Counts for
    both adjacent weeks are added before ranking to avoid joining back to the long tail of unranked skills.
    """
    in_range = vacancies.where(
        (F.col("dt") >= first_week - WEEK) & (F.col("dt") < last_week + WEEK)
    )
    week_window = Window.partitionBy("profession_id", "skill").orderBy("week")

    def get_count_at_offset(week_offset: int) -> Column:
        is_adjacent = F.lead("week", week_offset).over(week_window) == F.date_add(
            "week", week_offset * WEEK.days
        )
        return F.when(
            is_adjacent, F.lead("cnt", week_offset).over(week_window)
        ).otherwise(0)

    counts = (
        explode_matched_skills(in_range.withColumn("week", week_start()), professions)
        .groupBy("week", "profession_id", "skill")
        .agg(F.count("*").alias("cnt"))
        .withColumns(
            {"cnt_before": get_count_at_offset(-1), "cnt_after": get_count_at_offset(1)}
        )
    )
    is_same_week = F.col("week_start") == F.col("week")
    move = (
        F.when(F.col("previous_rank").isNull(), "entered")
        .when(F.col("rank").isNull(), "left")
        .otherwise("stayed")
    )
    return (
        top_k(counts, ["week", "profession_id"], [F.desc("cnt"), "skill"], top_n)
        .withColumn(
            "week_start", F.explode(F.array("week", F.date_add("week", WEEK.days)))
        )
        .where(F.col("week_start").between(first_week, last_week))
        .groupBy("week_start", "profession_id", "skill")
        .agg(
            F.max(
                F.when(is_same_week, F.col("cnt")).otherwise(F.col("cnt_after"))
            ).alias("row_cnt"),
            F.max(
                F.when(is_same_week, F.col("cnt_before")).otherwise(F.col("cnt"))
            ).alias("previous_cnt"),
            F.max(F.when(is_same_week, F.col("rank"))).alias("rank"),
            F.max(F.when(~is_same_week, F.col("rank"))).alias("previous_rank"),
        )
        .withColumn("move", move)
    )


def skill_rank_moves(
    spark: SparkSession,
    source: Location,
    first_week: date = FIRST_COLLECTED_DAY + WEEK,
    last_week: date = RUN_DATE - WEEK,
) -> DataFrame:
    """Report skills entering, leaving or staying in each profession's top 50. Weeks are identified by their Monday."""
    return compute_skill_rank_changes(
        *read_postings(spark, source), first_week, last_week
    )


def detect_share_shifts(
    vacancies: DataFrame,
    professions: DataFrame,
    run_date: date,
    period_weeks: int = 8,
    min_rows: int = 10,
    min_z: float = 3,
) -> DataFrame:
    """Return skills whose share of a profession's rows changed between the last ``period_weeks`` and the prior period.

    ``z_score`` is the two-proportion z-test statistic, positive for an increase. Rows without skills are excluded.
    """
    recent_start = run_date - period_weeks * WEEK
    in_range = vacancies.where(
        (F.col("dt") >= recent_start - period_weeks * WEEK) & (F.col("dt") < run_date)
    )
    is_recent = F.col("dt") >= recent_start
    earlier_cnt, recent_cnt, earlier_total, recent_total = map(
        F.col, ("earlier_cnt", "recent_cnt", "earlier_all", "recent_all")
    )
    counts = (
        match_professions(in_range.withColumn("skills", clean_skills()), professions)
        .withColumn("skill", explode_skills_with_total())
        .groupBy("profession_id", "skill")
        .agg(
            F.count_if(~is_recent).alias("earlier_cnt"),
            F.count_if(is_recent).alias("recent_cnt"),
        )
        .where(earlier_cnt + recent_cnt >= min_rows)
    )
    pooled_share = (earlier_cnt + recent_cnt) / (earlier_total + recent_total)
    variance = (
        pooled_share
        * (1 - pooled_share)
        * (F.try_divide(F.lit(1), earlier_total) + F.try_divide(F.lit(1), recent_total))
    )
    return (
        with_group_totals(
            counts,
            ["profession_id"],
            "skill",
            earlier_all="earlier_cnt",
            recent_all="recent_cnt",
        )
        .withColumn("earlier_share", F.try_divide(earlier_cnt, earlier_total))
        .withColumn("recent_share", F.try_divide(recent_cnt, recent_total))
        .withColumn(
            "z_score",
            F.try_divide(
                F.col("recent_share") - F.col("earlier_share"), F.sqrt(variance)
            ),
        )
        .where(F.abs("z_score") >= min_z)
        .drop("earlier_all", "recent_all")
    )


def trending_skills(
    spark: SparkSession, source: Location, run_date: date = RUN_DATE
) -> DataFrame:
    """Report skills with a statistically significant rise or fall in demand within a profession."""
    return detect_share_shifts(*read_postings(spark, source), run_date)


def estimate_frequent_skills(
    vacancies: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Estimate each month's most frequent skills using a fixed-size sketch.

    Every skill with at least ``min_share`` of all mentions is reported, and none below ``min_share - max_error``.
    A frequent-items sketch of size ``m`` has an error of at most ``3.5 / m`` of the total. It is sized for half of
    ``max_error``, and the threshold is set midway between the two bounds.
    """
    sketch_size = math.ceil(3.5 / (max_error / 2))
    max_items = math.ceil(1 / (min_share - max_error))
    top_skills = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {sketch_size}), {max_items})"
    )
    return (
        explode_skills(vacancies.where(F.col("dt").isNotNull()))
        .select(
            month_start().alias("month_start"),
            "skill",
            (F.spark_partition_id() % MERGE_BUCKETS).alias("lane"),
        )
        .groupBy("month_start", "lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(skill, {sketch_size})").alias("sketch"),
            F.count("*").alias("mentions"),
        )
        .groupBy("month_start")
        .agg(top_skills.alias("leaders"), F.sum("mentions").alias("total_mentions"))
        .select(
            "month_start",
            F.inline("leaders").alias("skill", "mention_estimate"),
            "total_mentions",
        )
        .where(
            F.col("mention_estimate")
            >= (min_share - max_error / 2) * F.col("total_mentions")
        )
    )


def approx_frequent_skills(spark: SparkSession, source: Location) -> DataFrame:
    """Find each month's most mentioned skills without keeping a count for every free-text spelling."""
    return estimate_frequent_skills(read_vacancies(spark, source))
