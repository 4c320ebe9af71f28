"""Suggest skills that a posting probably needs but does not list."""

from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.models.training import create_run_folder, report_metrics, fraction_where
from hirelens.operators.joins import (
    prepare_lookup,
    fits_broadcast,
    lookup_join,
    repartition_across_cores,
)
from hirelens.operators.ranking import collect_in_rank_order, top_k, with_row_numbers
from hirelens.operators.votes import VETO, select_top_candidates
from hirelens.periods import HOLDOUT_START
from hirelens.reports.skills.lists import SkillSets
from hirelens.sources import Location, materialize, read_vacancies

SUGGESTIONS = 5

# A rule A -> B is kept if at least this fraction of the postings with skill A also have skill B.
MIN_CONFIDENCE = 0.05

# Scores are integer multiples of this unit, so sums are order-independent and ties break deterministically.
SCORE_UNIT = 1e-7


@dataclass(frozen=True)
class SkillRules:
    """Association rules between skills.

    ``ranking`` maps each ``skill`` to its zero-based popularity rank, ``position``. Each row of ``rules`` holds the
    ranks of an antecedent (``position``) and a consequent (``candidate``), and a ``score``.
    """

    ranking: DataFrame
    rules: DataFrame

    @classmethod
    def learn(cls, sets: SkillSets) -> Self:
        """Mine rules in both directions for each pair of co-occurring skills, scored by confidence."""
        counts = materialize(
            sets.rows().groupBy("skill").agg(F.count("*").alias("postings"))
        )
        ranking = with_row_numbers(counts, [F.desc("postings"), "skill"])
        pairs = sets.links().selectExpr(
            "stack(2, a, b, b, a) AS (skill, other)", "weight"
        )
        confidence = F.col("weight") / F.col("postings")
        rules = lookup_join(pairs, ranking, ["skill"]).where(
            confidence >= MIN_CONFIDENCE
        )
        rules = lookup_join(
            rules,
            ranking.selectExpr("skill AS other", "position AS candidate"),
            ["other"],
        )
        rules = rules.select(
            "position", "candidate", F.floor(confidence / SCORE_UNIT).alias("score")
        )
        return cls(ranking.drop("postings"), materialize(rules))

    def by_popularity_alone(self) -> Self:
        """Return the popularity baseline: the same ranking with no rules."""
        return replace(self, rules=self.rules.limit(0))

    def suggest(self, posting_skills: DataFrame, oversized: bool = True) -> DataFrame:
        """Return ranked ``suggestions`` of missing skills per posting, given rows of ``vacancy_id`` and ``skill``.

        A candidate's score is the sum of its matching rules' scores. Any remaining slots fall back to popular skills:
        a posting with ``n`` skills lacks at least five of the top ``n + 5``. If postings may be ``oversized``, a slower
        path is used that never collects a whole posting in one task.
        """
        sizes = posting_skills.groupBy("vacancy_id").count()
        ranking = self._ranking_in_reach(sizes)
        known_skills = lookup_join(posting_skills, ranking, ["skill"])
        popular = sizes.select(
            "vacancy_id",
            F.sequence(F.lit(0), F.col("count") + SUGGESTIONS - 1).alias("candidates"),
        )
        best = (
            self._best_by_rows(known_skills, popular)
            if oversized
            else self._best_by_lists(known_skills, popular)
        )
        suggested_skills = lookup_join(best, ranking, ["position"])
        return suggested_skills.groupBy("vacancy_id").agg(
            collect_in_rank_order("skill").alias("suggestions")
        )

    def _ranking_in_reach(self, sizes: DataFrame) -> DataFrame:
        """Return the ranking, pruned if it is too large to broadcast.

        Pruning drops the long tail of skills that appear in no rule and are too rare to be used as a fallback.
        """
        if fits_broadcast(self.ranking):
            return self.ranking
        used = self.rules.select(F.greatest("position", "candidate")).union(
            sizes.select(F.col("count") + SUGGESTIONS)
        )
        [(max_position,)] = used.toDF("position").agg(F.max("position")).collect()
        return materialize(self.ranking.where(F.col("position") <= F.lit(max_position)))

    def _best_by_lists(self, known_skills: DataFrame, popular: DataFrame) -> DataFrame:
        rules = F.sort_array(F.collect_list(F.struct("candidate", "score"))).alias(
            "rules"
        )
        grouped = self.rules.groupBy("position").agg(rules)
        grouped = materialize(
            grouped.selectExpr(
                "position", "rules.candidate AS candidates", "rules.score AS scores"
            )
        )
        votes = lookup_join(known_skills, grouped, ["position"], "left").select(
            "vacancy_id",
            F.concat(F.coalesce("candidates", F.array()), F.array("position")).alias(
                "candidates"
            ),
            F.concat(F.coalesce("scores", F.array()), F.array(F.lit(VETO))).alias(
                "scores"
            ),
        )
        fallbacks = popular.withColumn(
            "scores", F.array_repeat(F.lit(0), F.size("candidates"))
        )
        return select_top_candidates(
            votes.union(fallbacks), "vacancy_id", SUGGESTIONS
        ).withColumnRenamed("candidate", "position")

    def _best_by_rows(self, known_skills: DataFrame, popular: DataFrame) -> DataFrame:
        votes = lookup_join(known_skills, self.rules, ["position"]).select(
            "vacancy_id", "candidate", "score"
        )
        fallbacks = popular.select("vacancy_id", F.explode("candidates"), F.lit(0))
        exclusions = known_skills.select("vacancy_id", "position", F.lit(None))
        scores = (
            votes.union(fallbacks)
            .union(exclusions)
            .groupBy("vacancy_id", F.col("candidate").alias("position"))
            .agg(
                F.sum("score").alias("total"),
                F.bool_and(F.col("score").isNotNull()).alias("is_lacking"),
            )
            .where("is_lacking")
        )
        return top_k(scores, ["vacancy_id"], [F.desc("total"), "position"], SUGGESTIONS)


def mask_middle_skill(sets: SkillSets, min_skills: int = 3) -> list[DataFrame]:
    """Return the skills of postings with at least ``min_skills``, flagging each posting's middle skill as ``hidden``.

    The first DataFrame holds regular postings and is partitioned by id, so their many candidates can be scored
    without a shuffle. Rows of oversized postings are returned separately and stay spread across partitions.
    """

    def apply_mask(indexed_skills: DataFrame) -> DataFrame:
        is_hidden = (F.col("position") == F.floor(F.col("size") / 2)).alias("hidden")
        return materialize(
            indexed_skills.where(F.col("size") >= min_skills).select(
                "vacancy_id", "skill", is_hidden
            )
        )

    exploded = sets.lists.selectExpr(
        "vacancy_id", "size(skills) AS size", "posexplode(skills) AS (position, skill)"
    )
    parts = [repartition_across_cores(apply_mask(exploded), "vacancy_id")]
    if sets.oversized is not None:
        numbered = with_row_numbers(sets.oversized, ["vacancy_id", "skill"])
        spans = numbered.groupBy("vacancy_id").agg(
            F.count("*").alias("size"), F.min("position").alias("start")
        )
        numbered = lookup_join(numbered, prepare_lookup(spans), ["vacancy_id"])
        parts.append(
            apply_mask(
                numbered.withColumn("position", F.col("position") - F.col("start"))
            )
        )
    return parts


def predict_masked_skills(
    model: SkillRules, skills: DataFrame, oversized: bool = True
) -> DataFrame:
    """Return each posting's ``hidden_skill``, the ``suggestions`` based on its other skills, and a ``hit`` flag."""
    hidden = skills.where("hidden").select(
        "vacancy_id", F.col("skill").alias("hidden_skill")
    )
    return (
        hidden.join(
            model.suggest(skills.where(~F.col("hidden")), oversized),
            "vacancy_id",
            "left",
        )
        .withColumn("suggestions", F.coalesce("suggestions", F.array()))
        .withColumn("hit", F.array_contains("suggestions", F.col("hidden_skill")))
    )


def skill_suggestions(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Train on postings first seen before ``holdout_start``, then mask one skill per holdout posting and suggest five.

    Reports the hit rate for the masked skill against a baseline that suggests the five most popular missing skills.
    """
    sets = SkillSets.of(read_vacancies(spark, source)).materialized()
    model = SkillRules.learn(sets.where(F.col("first_dt") < holdout_start))
    regular, *oversized = mask_middle_skill(
        sets.where(F.col("first_dt") >= holdout_start)
    )

    def predict(rules: SkillRules) -> DataFrame:
        oversized_predictions = (
            predict_masked_skills(rules, part) for part in oversized
        )
        return reduce(
            DataFrame.union,
            oversized_predictions,
            predict_masked_skills(rules, regular, oversized=False),
        )

    scored = materialize(predict(model))
    baseline = predict(model.by_popularity_alone()).select(
        F.col("hit").alias("baseline_hit")
    )
    report_metrics(
        scored.unionByName(baseline, allowMissingColumns=True),
        create_run_folder(spark, target),
        postings=F.count("hit"),
        hit_rate=fraction_where(F.col("hit")),
        baseline_hit_rate=fraction_where(F.col("baseline_hit")),
    )
    return scored
