"""The skills mart: the most mentioned combinations of city, date and skill in each profession."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.operators.matching import match_professions_for_runs
from hirelens.operators.ranking import top_k

SKILLS_KEY = ("city_id", "profession_id", "dt", "name")

# Maximum number of rows per profession in each run.
TOP_SKILLS = 50


def skills_mart(postings: DataFrame, professions: DataFrame) -> DataFrame:
    """Build the mart rows for one run from ``postings`` dated by :mod:`hirelens.plans.selection`."""
    return select_top_skills(count_skill_mentions(postings, professions))


def skills_of_runs(
    postings: DataFrame, professions: DataFrame, runs: DataFrame
) -> DataFrame:
    """Build the mart rows for multiple weekly ``runs``, given as ``(profession_id, dt)`` pairs, in one pass."""
    return select_top_skills(
        count_skill_mentions(postings, professions, runs), per_date=True
    )


def has_skills() -> Column:
    """Check if a posting's skills array is non-empty."""
    return F.size("skills") > 0


def count_skill_mentions(
    postings: DataFrame,
    professions: DataFrame,
    runs: DataFrame | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Count mentions of each skill per city, profession and date, adding the ``earlier`` counts if given.

    Skills are not normalized or deduplicated. Null cities and null skills form their own groups.
    """
    mentions = match_professions_for_runs(
        postings.where(has_skills()), professions, runs
    ).withColumn("name", F.explode("skills"))
    if earlier is None:
        return mentions.groupBy(*SKILLS_KEY).agg(F.count("*").alias("cnt"))
    counts = mentions.select(*SKILLS_KEY, F.lit(1).alias("cnt")).unionByName(earlier)
    return counts.groupBy(*SKILLS_KEY).agg(F.sum("cnt").alias("cnt"))


def rank_mentions(mentions: DataFrame, per_date: bool = False) -> DataFrame:
    """Return each profession's top mention counts across all cities, with their ``rank``.

    A single run ranks all its dates together; use ``per_date`` when each date is a separate run. Ties are broken
    by city, date and skill so that reruns are deterministic.
    """
    partition_cols = ["profession_id", "dt"] if per_date else ["profession_id"]
    return top_k(
        mentions, partition_cols, [F.desc("cnt"), "city_id", "dt", "name"], TOP_SKILLS
    )


def select_top_skills(mentions: DataFrame, per_date: bool = False) -> DataFrame:
    """Return the rows from :func:`rank_mentions` without ``rank``, matching the mart schema."""
    return rank_mentions(mentions, per_date).drop("rank")
