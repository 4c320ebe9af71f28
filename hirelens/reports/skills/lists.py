"""Row-level and posting-level skill datasets used as input to skill reports and models.

Row-level skills come from :func:`hirelens.functions.text.clean_skills`. A posting's skills are the union over its rows.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import clean_skill, clean_skills, explode_computed_array
from hirelens.operators import cooccurrence
from hirelens.operators.joins import lookup_join, split_hot_keys
from hirelens.operators.matching import match_professions
from hirelens.sources import materialize

# Minimum number of postings in which two skills must co-occur to form an edge.
MIN_EDGE_POSTINGS = 5


def explode_skills(vacancies: DataFrame) -> DataFrame:
    """Explode each posting row to one row per cleaned ``skill``."""
    return vacancies.withColumn("skills", clean_skills()).withColumn(
        "skill", explode_computed_array("skills")
    )


def explode_matched_skills(vacancies: DataFrame, professions: DataFrame) -> DataFrame:
    """Explode each posting row to one row per matched profession and cleaned ``skill``."""
    cleaned = vacancies.withColumn("skills", clean_skills())
    return match_professions(cleaned, professions).withColumn(
        "skill", explode_computed_array("skills")
    )


def explode_skills_with_total() -> Column:
    """Explode non-empty ``skills`` arrays, adding a null skill that counts the row towards the group total."""
    return F.explode(F.when(F.size("skills") > 0, F.array_append("skills", None)))


def posting_skills(vacancies: DataFrame) -> DataFrame:
    """Return distinct ``vacancy_id`` and cleaned ``skill`` pairs."""
    mentions = vacancies.dropna(subset="vacancy_id").select(
        "vacancy_id", F.explode("skills").alias("skill")
    )
    return (
        mentions.where(F.trim("skill") != "")
        .withColumn("skill", clean_skill("skill"))
        .distinct()
    )


@dataclass(frozen=True)
class SkillSets:
    """Skill sets per posting, with ``vacancy_id`` and ``first_dt``, the posting's earliest collection date.

    ``lists`` has one row per posting, with its sorted ``skills``. Postings with too many mentions to aggregate in one
    task are in ``oversized`` instead, with one row per ``skill``; it is None if there are no such postings.
    """

    lists: DataFrame
    oversized: DataFrame | None

    @classmethod
    def of(cls, vacancies: DataFrame) -> Self:
        """Aggregate each posting's skills across all its rows."""
        rows = vacancies.dropna(subset="vacancy_id").select(
            "vacancy_id", "dt", "skills"
        )
        mention_cnt = F.sum(F.array_size("skills"))
        first_dt = F.min("dt").alias("first_dt")
        regular_rows, hot_key_rows = split_hot_keys(
            rows, "vacancy_id", mention_cnt, cooccurrence.MAX_BASKET_ITEMS
        )
        all_skills = F.flatten(
            F.collect_list(F.when(F.size("skills") > 0, F.col("skills")))
        )
        lists = regular_rows.groupBy("vacancy_id").agg(
            first_dt, F.sort_array(clean_skills(all_skills)).alias("skills")
        )
        if hot_key_rows is None:
            return cls(lists, None)
        first_dates = materialize(hot_key_rows.groupBy("vacancy_id").agg(first_dt))
        return cls(
            lists,
            materialize(
                lookup_join(posting_skills(hot_key_rows), first_dates, ["vacancy_id"])
            ),
        )

    def materialized(self) -> Self:
        """Return a copy with ``lists`` materialized for reuse."""
        return type(self)(materialize(self.lists), self.oversized)

    def where(self, condition: Column) -> Self:
        """Filter postings by a ``condition`` on ``vacancy_id`` and ``first_dt``."""
        oversized = None if self.oversized is None else self.oversized.where(condition)
        return type(self)(self.lists.where(condition), oversized)

    def rows(self) -> DataFrame:
        """Return one row per ``vacancy_id`` and ``skill``."""
        exploded = self.lists.select(
            "vacancy_id", explode_computed_array("skills").alias("skill")
        )
        return (
            exploded
            if self.oversized is None
            else exploded.union(self.oversized.select(*exploded.columns))
        )

    def links(self, min_postings: int = MIN_EDGE_POSTINGS) -> DataFrame:
        """Return skill pairs (``a``, ``b``) whose co-occurrence count, ``weight``, is at least ``min_postings``."""
        oversized = self.oversized
        if oversized is not None:
            oversized = oversized.selectExpr(
                "vacancy_id AS basket", "skill AS item", "1L AS weight"
            )
        return cooccurrence.count_item_pairs(
            cooccurrence.build_baskets(self.lists, F.col("skills")),
            min_postings,
            oversized,
        )
