"""Tests that array-based and row-based score aggregation produce the same skill suggestions."""

import random
from collections import Counter
from unittest import mock

import pytest

from hirelens.models.suggestions import SkillRules, skill_suggestions
from hirelens.periods import DAY, HOLDOUT_START
from hirelens.session import setting
from hirelens.sources import materialize
from tests.samples import posting


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("oversized", [False, True])
def test_suggestions_rank_by_total_score_across_arrow_batches(spark, oversized):
    rng = random.Random(1)
    rules = [
        (skill, candidate, rng.randint(1, 3))
        for skill in range(30)
        for candidate in rng.sample(range(40), skill % 7)
    ]
    postings = {
        vacancy_id: rng.sample(range(70), rng.randint(1, 12))
        for vacancy_id in range(-20, 60)
    } | {60: [69]}
    ranking_df = spark.createDataFrame(
        [(str(rank), rank) for rank in range(60)], "skill string, position long"
    )
    model = SkillRules(
        materialize(ranking_df),
        materialize(
            spark.createDataFrame(rules, "position long, candidate long, score long")
        ),
    )
    vacancy_skills = [
        (vacancy_id, str(skill))
        for vacancy_id, skills in postings.items()
        for skill in skills
    ]
    vacancy_skills = materialize(
        spark.createDataFrame(vacancy_skills, "vacancy_id long, skill string")
    )

    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "5"):
        actual = dict(model.suggest(vacancy_skills, oversized).collect())

    def get_expected_suggestions(skills: list[int]) -> list[str]:
        totals = sum(
            (
                Counter({candidate: score})
                for skill, candidate, score in rules
                if skill in skills
            ),
            Counter(),
        )
        ranked_candidates = sorted(
            set(range(60)) - set(skills), key=lambda rank: (-totals[rank], rank)
        )
        return [str(rank) for rank in ranked_candidates[:5]]

    assert actual == {
        vacancy_id: get_expected_suggestions(skills)
        for vacancy_id, skills in postings.items()
    }


def test_normal_sized_postings_skip_row_based_top_k(spark, source_of):
    train_postings = [
        posting(10 + i, skills=["a", "b"], dt=HOLDOUT_START - DAY) for i in range(5)
    ]
    source = source_of(vacancies=[*train_postings, posting(1, skills=["a", "b", "c"])])

    with mock.patch(
        "hirelens.models.suggestions.top_k",
        side_effect=AssertionError("a row for every candidate"),
    ):
        assert skill_suggestions(spark, source).collect() == [(1, "b", ["b"], True)]
