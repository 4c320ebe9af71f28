"""Tests for the metrics and skills marts, using inputs small enough to verify by hand."""

from collections import Counter
from datetime import date

import pytest

from hirelens.periods import DAY, RUN_DATE, WEEK
from hirelens.plans import (
    by_publication_day,
    by_reporting_week,
    for_run_date,
    metrics_mart,
    read_history,
    skills_mart,
)
from hirelens.plans.breakdowns import join_breakdowns, aggregate_breakdowns
from hirelens.sources.schemas import METRICS, SKILLS
from tests.compare import assert_same_rows, to_multiset
from tests.samples import PROFESSIONS, make_table_df, posting, make_profession


@pytest.fixture
def weekly(spark):
    def build_mart(plan, rows, professions=PROFESSIONS):
        return plan(
            for_run_date(make_table_df(spark, "vacancies", rows), RUN_DATE),
            make_table_df(spark, "professions", professions),
        )

    return build_mart


def get_non_null_metrics(metrics_df) -> dict:
    """Return the non-null metrics of a single-row DataFrame."""
    [row] = metrics_df.drop("city_id", "profession_id", "dt").collect()
    return {name: value for name, value in row.asDict().items() if value is not None}


def test_marts_match_declared_schemas(weekly):
    assert (
        weekly(metrics_mart, [posting()]).schema.simpleString()
        == METRICS.simpleString()
    )
    assert (
        weekly(skills_mart, [posting()]).schema.simpleString() == SKILLS.simpleString()
    )


def test_only_overall_avg_salary_mixes_currencies(weekly):
    usd_salary = {"salary_currency": "USD", "salary_from": 10.0, "salary_to": 20.0}
    rows = [
        posting(1),
        posting(1, experience="between1And3", schedule="remote", **usd_salary),
    ]
    assert get_non_null_metrics(weekly(metrics_mart, rows)) == {
        "cnt": 2,
        "no_experience_cnt": 1,
        "between_1_and_3_cnt": 1,
        "avg_salary": 82.5,
        "no_experience_avg_salary": 150.0,
        "remote_schedule_cnt": 1,
        "full_day_schedule_cnt": 1,
    }


def test_null_vacancy_id_is_counted_only_in_breakdowns(weekly):
    rows = [
        posting(None, salary_to=None, experience="moreThan6", schedule="flyInFlyOut")
    ]
    assert get_non_null_metrics(weekly(metrics_mart, rows)) == {
        "cnt": 0,
        "more_than_6_cnt": 1,
        "fly_in_fly_out_schedule_cnt": 1,
    }


def test_unknown_codes_keep_group_and_avg_excludes_one_sided_salary(weekly):
    rows = [
        posting(experience="other", schedule="fullday"),
        posting(experience=None, schedule=None, salary_from=None),
    ]
    assert get_non_null_metrics(weekly(metrics_mart, rows)) == {
        "cnt": 2,
        "avg_salary": 150.0,
    }


def test_averages_use_decimal_half_up_rounding(weekly):
    rows = [
        posting(city_id=city, salary_from=salary, salary_to=salary)
        for city, salary in enumerate([1.005, 0.125, -0.125])
    ]
    assert to_multiset(weekly(metrics_mart, rows).select("avg_salary")) == {
        (1.01,): 1,
        (0.13,): 1,
        (-0.13,): 1,
    }


def test_groups_with_null_keys_or_no_local_currency_appear_only_in_skills_mart(weekly):
    rows = [
        posting(city_id=2, salary_currency="rur"),
        posting(city_id=None),
        posting(title="cook"),
        posting(),
    ]
    professions = [*PROFESSIONS, make_profession(None, "cook")]
    key_cols = ["city_id", "profession_id"]
    assert set(
        to_multiset(weekly(metrics_mart, rows, professions).select(key_cols))
    ) == {(1, 1)}
    assert set(
        to_multiset(weekly(skills_mart, rows, professions).select(key_cols))
    ) == {(1, 1), (2, 1), (None, 1), (1, None)}


def test_skills_are_counted_without_normalization_or_deduplication(weekly):
    rows = [
        posting(skills=skills)
        for skills in (["sql", "sql", "SQL"], ["sql", None, "sql "], [], None)
    ]
    assert set(to_multiset(weekly(skills_mart, rows).select("name", "cnt"))) == {
        ("sql", 3),
        ("SQL", 1),
        ("sql ", 1),
        (None, 1),
    }


def test_top_50_ranks_across_cities_and_breaks_ties_by_city_then_name(weekly):
    names = [f"skill {i:02}" for i in range(30)]
    rows = [posting(city_id=city, skills=names) for city in (None, 1, 2)]
    rows += [posting(city_id=3, skills=["z", "z"]), posting(title="java", city_id=4)]
    assert set(
        to_multiset(
            weekly(skills_mart, rows).select("profession_id", "city_id", "name")
        )
    ) == {
        (1, 3, "z"),
        *((1, None, name) for name in names),
        *((1, 1, name) for name in names[:19]),
        (2, 4, "sql"),
    }


def test_backfill_top_50_ranks_across_days(spark):
    days = [date(2024, 1, 1) + offset * DAY for offset in range(60)]
    postings_df = by_publication_day(
        make_table_df(spark, "vacancies", [posting(dt_t=day) for day in [*days, None]])
    )
    top_skills_df = skills_mart(
        postings_df, make_table_df(spark, "professions", PROFESSIONS)
    )
    assert to_multiset(top_skills_df.select("dt")) == Counter(zip(days[:50]))


def test_reporting_week_covers_seven_days_before_run_date(spark):
    rows = [
        posting(days_ago, dt=RUN_DATE - days_ago * DAY) for days_ago in (0, 1, 7, 8)
    ] + [posting(9, dt=None)]
    vacancies_df = make_table_df(spark, "vacancies", rows)
    assert set(
        to_multiset(for_run_date(vacancies_df, RUN_DATE).select("vacancy_id", "dt"))
    ) == {(1, RUN_DATE), (7, RUN_DATE)}
    run_dates = dict(
        by_reporting_week(vacancies_df).select("vacancy_id", "dt").collect()
    )
    assert run_dates == {
        0: RUN_DATE + WEEK,
        1: RUN_DATE,
        7: RUN_DATE,
        8: RUN_DATE - WEEK,
    }


def test_single_aggregation_matches_joined_pivots(spark, odd_source):
    history = read_history(spark, odd_source)
    assert_same_rows(
        metrics_mart(*history), join_breakdowns(aggregate_breakdowns(*history))
    )


@pytest.mark.parametrize("plan", [metrics_mart, skills_mart])
def test_results_are_independent_of_partitioning(spark, odd_source, plan):
    postings_df, professions_df = read_history(spark, odd_source)
    assert_same_rows(
        plan(postings_df.repartition(7), professions_df.repartition(3)),
        plan(postings_df, professions_df),
    )
