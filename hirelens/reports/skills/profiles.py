"""Skill profiles by profession: distinctive skills, pay premiums and profession similarity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.functions.counts import fraction_sort_key
from hirelens.functions.text import clean_skills
from hirelens.operators.cooccurrence import compute_profession_dot_products
from hirelens.operators.joins import with_group_totals
from hirelens.operators.matching import match_professions
from hirelens.operators.ranking import top_k
from hirelens.reports.pay.observations import PEER_GROUP_KEY, get_pay_observations
from hirelens.reports.skills.lists import (
    explode_skills_with_total,
    explode_matched_skills,
)
from hirelens.sources import Location, read_postings


def compute_skill_lift(
    vacancies: DataFrame,
    professions: DataFrame,
    top_n: int = 20,
    min_rows: int = 3,
    min_share: float = 0.01,
) -> DataFrame:
    """Return each profession's top skills by ``lift``: share within the profession divided by market-wide share.

    Rows without skills are ignored. ``min_rows`` and ``min_share`` exclude rare skills, whose lift is mostly noise.
    """
    counts = (
        match_professions(
            vacancies.withColumn("skills", clean_skills()),
            professions,
            with_market=True,
        )
        .withColumn("skill", explode_skills_with_total())
        .groupBy("profession_id", "skill")
        .agg(F.count("*").alias("row_cnt"))
    )
    is_market = F.col("profession_id").isNull()
    skill_window = Window.partitionBy("skill")
    market_columns = {
        f"market_{name}": F.max(F.when(is_market, F.col(name))).over(skill_window)
        for name in ("row_cnt", "share")
    }
    candidates = (
        with_group_totals(counts, ["profession_id"], "skill", all_rows="row_cnt")
        .where(F.col("row_cnt") >= min_rows)
        .withColumn("share", F.col("row_cnt") / F.col("all_rows"))
        .withColumns(market_columns)
        .where(~is_market & (F.col("share") >= min_share))
    )
    lift_order = [
        fraction_sort_key("row_cnt", "market_row_cnt").desc(),
        F.desc("row_cnt"),
        "skill",
    ]
    lift = (F.col("share") / F.col("market_share")).alias("lift")
    ranked = top_k(candidates, ["profession_id"], lift_order, top_n)
    return ranked.select("profession_id", "skill", "rank", "row_cnt", "share", lift)


def distinctive_skills(spark: SparkSession, source: Location) -> DataFrame:
    """Report the skills that are most overrepresented in each profession relative to the whole market."""
    return compute_skill_lift(*read_postings(spark, source))


def compute_skill_pay_premium(
    vacancies: DataFrame, professions: DataFrame, min_rows: int = 5
) -> DataFrame:
    """Compare mean pay with and without each skill per peer group, requiring ``min_rows`` rows on both sides."""
    skill_totals = (
        get_pay_observations(
            vacancies.withColumn("skills", clean_skills()), professions
        )
        .withColumn(
            "skill", F.explode(F.array_append(F.coalesce("skills", F.array()), None))
        )
        .groupBy(*PEER_GROUP_KEY, "skill")
        .agg(F.count("*").alias("with_cnt"), F.sum("pay").alias("with_sum"))
    )
    avg_pay_with = F.col("with_sum") / F.col("with_cnt")
    avg_pay_without = (F.col("peer_sum") - F.col("with_sum")) / F.col("without_cnt")
    return (
        with_group_totals(
            skill_totals.where(F.col("with_cnt") >= min_rows),
            PEER_GROUP_KEY,
            "skill",
            peer_cnt="with_cnt",
            peer_sum="with_sum",
        )
        .withColumn("without_cnt", F.col("peer_cnt") - F.col("with_cnt"))
        .where(F.col("without_cnt") >= min_rows)
        .select(
            *PEER_GROUP_KEY,
            "skill",
            "with_cnt",
            "without_cnt",
            avg_pay_with.alias("avg_pay_with"),
            avg_pay_without.alias("avg_pay_without"),
            F.try_divide(avg_pay_with, avg_pay_without).alias("pay_ratio"),
        )
    )


def skill_pay_premium(spark: SparkSession, source: Location) -> DataFrame:
    """Report each skill's pay premium among postings with the same profession and experience level."""
    return compute_skill_pay_premium(*read_postings(spark, source))


def compute_profession_similarity(
    vacancies: DataFrame, professions: DataFrame
) -> DataFrame:
    """Compute cosine similarity over the full skill count vectors of each pair of professions that share a skill."""
    counts_by_skill = (
        explode_matched_skills(vacancies, professions)
        .groupBy("skill", "profession_id")
        .agg(F.count("*").cast("double").alias("value"))
        .groupBy("skill")
        .agg(
            F.sort_array(F.collect_list(F.struct("profession_id", "value"))).alias(
                "entries"
            )
        )
        .withColumn("weight", F.lit(1))
    )
    cosine = F.least(
        F.col("product") / F.sqrt(F.col("square_a") * F.col("square_b")), F.lit(1.0)
    )
    return compute_profession_dot_products(counts_by_skill).select(
        "profession_a",
        "profession_b",
        F.col("shared").alias("shared_skills"),
        cosine.alias("cosine"),
    )


def profession_similarity(spark: SparkSession, source: Location) -> DataFrame:
    """Report the similarity of professions by required skills, to suggest career moves."""
    return compute_profession_similarity(*read_postings(spark, source))
