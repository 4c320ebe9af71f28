"""Tests that the models beat their baselines on holdout data, avoid data leakage and handle edge cases."""

import json
import math
import statistics
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from hirelens.crosscheck import get_crosscheck_sql
from hirelens.models import embeddings
from hirelens.models.embeddings import skill_embeddings
from hirelens.models.forecast import demand_forecast, forecast_demand
from hirelens.models.labels import experience_classifier, profession_classifier
from hirelens.models.pay import salary_model
from hirelens.models.segments import posting_segments
from hirelens.models.suggestions import skill_suggestions
from hirelens.models.training import with_tokens
from hirelens.operators import cooccurrence
from hirelens.periods import DAY, HOLDOUT_START, RUN_DATE, WEEK
from hirelens.vocabulary import EXPERIENCE_LEVELS
from tests.compare import to_multiset, run_sql
from tests.samples import PROFESSIONS, make_table_df, posting

TRAINING_DATE = HOLDOUT_START - DAY

NULL_FEATURES = {
    "title": None,
    "skills": None,
    "city_id": None,
    "experience": None,
    "schedule": None,
}


@pytest.fixture(scope="module")
def market(data_dir) -> str:
    return str(data_dir / "sf0.01")


def read_latest_evaluation(target: str) -> dict:
    return json.loads(max(Path(target).glob("run-*/evaluation.json")).read_text())


def held_out(source: str, columns: str) -> Counter:
    return to_multiset(
        run_sql(
            source,
            f"SELECT {columns} FROM vacancies WHERE dt >= DATE '{HOLDOUT_START}'",
        )
    )


def skill_sets(source: str) -> dict[int, list[str]]:
    skills_by_id = defaultdict(list)
    for vacancy_id, skill in sorted(
        to_multiset(run_sql(source, get_crosscheck_sql("posting_skills")))
    ):
        skills_by_id[vacancy_id].append(skill)
    return skills_by_id


def test_tokenization_is_case_insensitive(spark):
    rows = [
        posting(title=text, skills=[text, None])
        for text in ("Повар, Straße", "ПОВАР, STRASSE", "повар")
    ]
    first, second, third = (
        with_tokens(make_table_df(spark, "vacancies", rows)).select("tokens").collect()
    )
    assert first == second != third


def test_salary_model_halves_median_baseline_error(spark, market, target):
    scored_df = salary_model(spark, market, target)
    error = statistics.median(
        abs(math.log(row.predicted_pay / row.pay))
        for row in scored_df.collect()
        if row.pay
    )
    assert to_multiset(scored_df.select("vacancy_id", "dt")) == held_out(
        market, "vacancy_id, dt"
    )
    assert read_latest_evaluation(target)["error"] == pytest.approx(error, rel=0.01)
    assert error <= read_latest_evaluation(target)["baseline_error"] / 2


def test_salary_model_ignores_outliers_and_holdout_salaries(spark, source_of):
    def make_salary_posting(title: str, salary: float, **columns) -> dict:
        return posting(title=title, salary_from=salary, salary_to=salary, **columns)

    train_rows = [
        make_salary_posting(title, salary + n, dt=TRAINING_DATE)
        for n in range(20)
        for title, salary in (("cook", 4e4), ("pilot", 2e5))
    ]
    holdout_rows = [
        make_salary_posting("Cook", 9e9, vacancy_id=1),
        make_salary_posting("PILOT", 1, vacancy_id=2),
        posting(3, **NULL_FEATURES),
    ]

    scored_df = salary_model(
        spark,
        source_of(
            vacancies=[
                *train_rows,
                make_salary_posting("cook", 40, dt=TRAINING_DATE),
                *holdout_rows,
            ]
        ),
    )

    predictions = {row.vacancy_id: row.predicted_pay for row in scored_df.collect()}
    assert (predictions[1], predictions[2]) == pytest.approx((4e4, 2e5), rel=0.05)
    assert predictions[1] < predictions[3] < predictions[2]


def test_profession_classifier_meets_accuracy_threshold(spark, market, target):
    scored_df = profession_classifier(spark, market, target)
    rows = scored_df.collect()
    accuracy = statistics.mean(
        row.profession_id == row.predicted_profession_id
        for row in rows
        if row.profession_id
    )
    assert to_multiset(
        scored_df.select("vacancy_id", "dt", "profession_id")
    ) == held_out(market, "vacancy_id, dt, profession_id")
    assert all(0 <= row.confidence <= 1 for row in rows)
    assert (
        read_latest_evaluation(target)["accuracy"] == pytest.approx(accuracy)
        and accuracy >= 0.8
    )


def test_profession_classifier_predicts_only_training_labels(spark, source_of):
    train_rows = [
        posting(0, title, profession_id=label, dt=TRAINING_DATE)
        for title, label in (("повар", 2**40), ("pilot", -3))
    ]
    holdout_rows = [
        posting(1, "ПОВАР", profession_id=9),
        posting(2, "Pilot"),
        posting(3, **NULL_FEATURES),
    ]
    scored_df = profession_classifier(
        spark, source_of(vacancies=train_rows + holdout_rows)
    )
    predictions = {
        row.vacancy_id: row.predicted_profession_id for row in scored_df.collect()
    }
    assert (predictions[1], predictions[2]) == (2**40, -3) and predictions[3] in (
        2**40,
        -3,
    )


def test_experience_classifier_beats_majority_class_baseline(spark, market, target):
    rows = experience_classifier(spark, market, target).collect()
    labelled_rows = [row for row in rows if row.experience in EXPERIENCE_LEVELS]
    accuracy = statistics.mean(
        row.experience == row.predicted_experience for row in labelled_rows
    )

    assert Counter(row[:3] for row in rows) == held_out(
        market, "vacancy_id, dt, experience"
    )
    for row in rows:
        has_label = row.experience in EXPERIENCE_LEVELS
        assert row.predicted_experience in EXPERIENCE_LEVELS
        assert row.filled_experience == (
            row.experience if has_label else row.predicted_experience
        )
    assert read_latest_evaluation(target)["accuracy"] == pytest.approx(accuracy)
    assert accuracy >= read_latest_evaluation(target)["baseline_accuracy"] + 0.1


@pytest.mark.parametrize(
    "model", [salary_model, profession_classifier, experience_classifier]
)
def test_empty_training_set_raises(spark, source_of, model):
    with pytest.raises(ValueError, match="no labelled rows"):
        model(spark, source_of(vacancies=[posting()]))


def test_forecast_beats_four_week_mean_baseline(spark, data_dir):
    rows = demand_forecast(spark, str(data_dir / "sf0.1")).collect()
    error, baseline_error = (
        sum(abs(row[column] - row.actual_cnt) for row in rows)
        for column in ("forecast", "baseline")
    )
    assert all(0 <= row.forecast < math.inf for row in rows)
    assert error <= 0.7 * baseline_error


def test_forecast_captures_weekly_seasonality_and_ignores_outages_and_future_data(
    spark,
):
    start_date = RUN_DATE - 6 * WEEK
    weekday_counts = [9, 8, 8, 8, 6, 2, 1]
    counts = {start_date + n * DAY: weekday_counts[n % 7] for n in range(42)} | {
        RUN_DATE - 5 * DAY: 0,
        RUN_DATE: 500,
    }
    vacancies_df = make_table_df(
        spark,
        "vacancies",
        [posting(dt=day) for day, count in counts.items() for _ in range(count)],
    )

    rows = sorted(
        forecast_demand(
            vacancies_df,
            make_table_df(spark, "professions", PROFESSIONS),
            start_date,
            RUN_DATE,
            7,
        ).collect()
    )

    assert [row.forecast for row in rows] == pytest.approx(weekday_counts + [0] * 7)
    assert rows[0].actual_cnt == 500


def test_segment_cohesion_beats_single_cluster_baseline(spark, market):
    rows = posting_segments(spark, market).collect()
    skills_by_id = skill_sets(market)

    def compute_cohesion(get_segment) -> float:
        vector_sums = defaultdict(Counter)
        for row in rows:
            vector_sums[get_segment(row)].update(
                dict.fromkeys(skills_by_id[row.vacancy_id], row.skill_cnt**-0.5)
            )
        return sum(
            math.hypot(*vector.values()) for vector in vector_sums.values()
        ) / len(rows)

    assert sorted(row[:2] for row in rows) == [
        (vacancy_id, len(skills)) for vacancy_id, skills in skills_by_id.items()
    ]
    assert {row.segment: row.segment_size for row in rows} == Counter(
        row.segment for row in rows
    )
    assert compute_cohesion(lambda row: row.segment) >= 1.7 * compute_cohesion(
        lambda row: 0
    )


def test_identical_skill_sets_share_segment_despite_duplicate_rows(
    spark, source_of, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "MAX_BASKET_ITEMS", 4)
    rows = [
        posting(1, skills=["a", "b"]),
        *[posting(2, skills=["B", "a "])] * 9,
        posting(3, skills=["c"]),
    ]
    assignments = posting_segments(
        spark, source_of(vacancies=[*rows, posting(4, skills=[" "])])
    ).collect()
    segment_by_id = {row.vacancy_id: row.segment for row in assignments}
    assert (
        segment_by_id.keys() == {1, 2, 3}
        and segment_by_id[1] == segment_by_id[2] != segment_by_id[3]
    )


def test_suggestion_hit_rate_beats_popularity_baseline(spark, market, target):
    rows = skill_suggestions(spark, market, target).collect()
    skills_by_id = skill_sets(market)
    first_seen = dict(
        list(
            to_multiset(
                run_sql(
                    market, "SELECT vacancy_id, min(dt) FROM vacancies GROUP BY ALL"
                )
            )
        )
    )
    is_holdout = {
        vacancy_id: first_seen[vacancy_id] >= HOLDOUT_START
        for vacancy_id in skills_by_id
        if first_seen[vacancy_id]
    }
    train_counts = Counter(
        skill
        for vacancy_id, in_holdout in is_holdout.items()
        if not in_holdout
        for skill in skills_by_id[vacancy_id]
    )
    popular_skills = sorted(
        train_counts, key=lambda skill: (-train_counts[skill], skill)
    )

    assert sorted(row.vacancy_id for row in rows) == [
        v
        for v, in_holdout in is_holdout.items()
        if in_holdout and len(skills_by_id[v]) >= 3
    ]
    baseline_hits = 0
    for row in rows:
        visible_skills = skills_by_id[row.vacancy_id]
        assert row.hidden_skill == visible_skills.pop(len(visible_skills) // 2)
        assert (
            len(set(row.suggestions) & train_counts.keys() - set(visible_skills))
            == len(row.suggestions)
            == 5
        )
        assert row.hit == (row.hidden_skill in row.suggestions)
        baseline_hits += (
            row.hidden_skill
            in [skill for skill in popular_skills if skill not in visible_skills][:5]
        )
    assert read_latest_evaluation(target)["baseline_hit_rate"] == pytest.approx(
        baseline_hits / len(rows)
    )
    assert sum(row.hit for row in rows) >= 1.4 * baseline_hits


def test_returns_fewer_suggestions_only_when_candidates_are_exhausted(
    spark, source_of, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "MAX_BASKET_ITEMS", 4)
    train_rows = [
        posting(10 + n, skills=["a", "b"] if n < 5 else ["z"], dt=TRAINING_DATE)
        for n in range(12)
    ]
    holdout_rows = [
        *[posting(1, skills=["a", "b", "c"])] * 2,
        posting(2, skills=["a", "b", "m", "z"]),
        posting(3),
    ]
    assert sorted(
        skill_suggestions(
            spark, source_of(vacancies=train_rows + holdout_rows)
        ).collect()
    ) == [
        (1, "b", ["b", "z"], True),
        (2, "m", [], False),
    ]


def test_skills_with_same_cooccurrence_context_are_substitutes(spark, source_of):
    contexts = {
        ("postgresql", "mysql"): ["python", "linux", "git"],
        ("react", "vue"): ["css", "html", "git"],
        ("excel", "sheets"): ["audit", "tax", "payroll"],
    }
    skill_lists = [
        [skill, *context] for pair, context in contexts.items() for skill in pair
    ] * 6 + [None, [""], ["alone"]]
    source = source_of(
        vacancies=[posting(i, skills=skills) for i, skills in enumerate(skill_lists)]
    )

    rows_by_skill = {
        row.skill: row for row in skill_embeddings(spark, source).collect()
    }

    assert "alone" not in rows_by_skill
    assert all(
        math.hypot(*row.vector) == pytest.approx(1) for row in rows_by_skill.values()
    )
    for skill_a, skill_b in contexts:
        assert (
            rows_by_skill[skill_a].substitutes[0],
            rows_by_skill[skill_b].substitutes[0],
        ) == (skill_b, skill_a)


def test_every_skill_gets_substitutes_in_large_vocabulary_with_tied_frequencies(
    spark, source_of
):
    skill_lists = [
        [f"{prefix} {n}", f"with {n}", f"and {n}"]
        for n in range(1300)
        for prefix in ("this", "that")
    ]
    source = source_of(
        vacancies=[posting(i, skills=skills) for i, skills in enumerate(skill_lists)]
    )
    substitutes_by_skill = {
        row.skill: row.substitutes for row in skill_embeddings(spark, source).collect()
    }
    assert len(substitutes_by_skill) == 5200 and {
        len(substitutes) for substitutes in substitutes_by_skill.values()
    } == {5}
    assert all(substitutes_by_skill[f"this {n}"][0] == f"that {n}" for n in range(1300))


def test_blockwise_neighbor_search_meets_recall_threshold(spark, market, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_SKILLS", 256)
    rows = skill_embeddings(spark, market).collect()
    assert {row.skill for row in rows} == {
        skill
        for skills in skill_sets(market).values()
        if skills[1:]
        for skill in skills
    }
    vectors = np.array([row.vector for row in rows])
    fifth_best = np.sort(vectors @ vectors.T)[:, -6]
    assert (
        np.mean(
            np.array([row.similarities for row in rows]) >= fifth_best[:, None] - 1e-9
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    ("skill_cnt", "equal_cnt", "block_skills"),
    [(2000, 0, 16), (900, 300, 3), (4, 0, 1), (1, 0, 1), (0, 0, 1)],
    ids=[
        "125 blocks",
        "300 blocks and a crowd",
        "fewer than five others",
        "one skill",
        "no skill",
    ],
)
def test_substitutes_are_exact_nearest_neighbors(
    spark, monkeypatch, skill_cnt, equal_cnt, block_skills
):
    monkeypatch.setattr(embeddings, "BLOCK_SKILLS", block_skills)
    monkeypatch.setattr(embeddings, "ROWS_PER_PRODUCT", 50)
    vectors = np.random.default_rng(1).standard_normal((skill_cnt, 32))
    vectors[:equal_cnt] = 1
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    skills = [(str(i), vector) for i, vector in enumerate(vectors.tolist())]

    rows = embeddings.with_substitutes(
        spark.createDataFrame(skills, "skill string, vector array<double>")
    ).collect()

    assert sorted(int(row.skill) for row in rows) == list(range(skill_cnt))
    for row in rows:
        cosines = vectors @ vectors[int(row.skill)]
        top_cosines = np.sort(np.delete(cosines, int(row.skill)))[::-1][:5].tolist()
        assert len(set(row.substitutes) - {row.skill}) == len(top_cosines)
        assert row.similarities == pytest.approx(top_cosines, abs=1e-12)
        assert [
            cosines[int(substitute)] for substitute in row.substitutes
        ] == pytest.approx(top_cosines, abs=1e-12)


def test_salary_model_fits_wide_salary_range_and_can_be_retrained(
    spark, source_of, target
):
    salaries = {"intern": 100.0, "director": 100_000.0}
    days = [TRAINING_DATE] * 20 + [RUN_DATE]
    rows = [
        posting(title=title, salary_from=salary, salary_to=salary, dt=day)
        for title, salary in salaries.items()
        for day in days
    ]
    for _ in range(2):
        scored_rows = salary_model(spark, source_of(vacancies=rows), target).collect()
        assert [row.predicted_pay for row in scored_rows] == pytest.approx(
            [row.pay for row in scored_rows], rel=0.05
        )
    assert len(list(Path(target).glob("run-*/model"))) == 2
