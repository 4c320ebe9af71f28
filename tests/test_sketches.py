"""Test that approximate reports stay within their error bounds on groups far larger than their sketches."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from hirelens.crosscheck import render_sql_template
from hirelens.periods import RUN_DATE
from hirelens.reports.demand.distinct import (
    approx_distinct_postings,
    build_daily_sketches,
    estimate_distinct_postings,
)
from hirelens.reports.pay.distribution import (
    approx_salary_quantiles,
    estimate_pay_quartiles,
)
from hirelens.reports.skills.frequency import (
    approx_frequent_skills,
    estimate_frequent_skills,
)
from tests.compare import to_multiset, run_sql
from tests.samples import PROFESSIONS, make_table_df, posting


@pytest.fixture
def many(spark):
    """Return a factory that replicates a posting, numbers the copies in ``n`` and applies SQL column overrides."""

    def make_postings_df(count: int, **column_exprs: str):
        copies_df = make_table_df(spark, "vacancies", [posting()]).withColumn(
            "n", F.expr(f"explode(sequence(1L, {count}))")
        )
        return copies_df.repartition(4).withColumns(
            {name: F.expr(sql) for name, sql in column_exprs.items()}
        )

    return make_postings_df


def assert_quartiles(row, sorted_salaries: list[float]) -> None:
    assert (row.pay_cnt, row.min_pay, row.max_pay) == (
        len(sorted_salaries),
        sorted_salaries[0],
        sorted_salaries[-1],
    )
    for quantile, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
        min_rank = bisect_left(sorted_salaries, value) + 1
        max_rank = bisect_right(sorted_salaries, value)
        tolerance = 0.01 * len(sorted_salaries) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= quantile * len(sorted_salaries)
            <= max_rank + tolerance
        )


def test_posting_seen_on_multiple_days_counts_once_per_period(spark, many):
    vacancies_df = many(
        140_000, vacancy_id="n % 50000", dt="DATE '2024-05-27' + int((n - 1) / 10000)"
    )
    sketches_df = build_daily_sketches(
        vacancies_df, make_table_df(spark, "professions", PROFESSIONS)
    )
    estimates = {
        (row.period, row.period_start): row.posting_estimate
        for row in estimate_distinct_postings(sketches_df).collect()
    }

    period_keys = [
        ("week", date(2024, 5, 27)),
        ("week", RUN_DATE),
        ("month", date(2024, 5, 1)),
        ("month", date(2024, 6, 1)),
    ]
    assert estimates == pytest.approx(
        dict.fromkeys([*period_keys, ("all", None)], 50_000), rel=0.05
    )


def test_distinct_estimates_on_edge_case_data(spark, odd_source):
    sql = """
        SELECT profession_id, period, period_start::DATE, count(DISTINCT vacancy_id)
        FROM (SELECT *, unnest(['week', 'month', 'all']) AS period,
                     unnest([date_trunc('week', dt), date_trunc('month', dt), NULL]) AS period_start
              FROM ({{matched_postings}}) WHERE vacancy_id IS NOT NULL AND dt IS NOT NULL)
        GROUP BY ALL
    """
    exact_counts = {
        row[:3]: row[3]
        for row in to_multiset(run_sql(odd_source, render_sql_template(sql)))
    }
    estimates = {
        row[:3]: row[3]
        for row in to_multiset(approx_distinct_postings(spark, odd_source))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_stored_sketches_cover_days_no_longer_in_source(spark, source_of, target):
    approx_distinct_postings(
        spark, source_of(vacancies=[posting(1), posting(2)]), target
    )
    later_source = source_of(
        vacancies=[posting(2, dt=RUN_DATE), posting(3, dt=RUN_DATE)]
    )
    assert approx_distinct_postings(spark, later_source, target).where(
        "period = 'all'"
    ).collect() == [(1, "all", None, 3)]


def test_quartile_estimates_on_large_group(spark, many):
    vacancies_df = many(60_000, salary_from="double(n * n)", salary_to="double(n * n)")
    [row] = estimate_pay_quartiles(
        vacancies_df, make_table_df(spark, "professions", PROFESSIONS)
    ).collect()
    assert_quartiles(row, [float(n * n) for n in range(1, 60_001)])


def test_quartile_estimates_on_edge_case_data(spark, odd_source):
    sql = "SELECT city_id, profession_id, list(pay ORDER BY pay) FROM ({{matched_postings}}) WHERE pay > 0 GROUP BY ALL"
    salaries_by_group = {
        (city, profession): values
        for city, profession, values in to_multiset(
            run_sql(odd_source, render_sql_template(sql))
        )
    }
    for row in approx_salary_quantiles(spark, odd_source).collect():
        assert_quartiles(row, salaries_by_group.pop((row.city_id, row.profession_id)))
    assert not salaries_by_group


def test_finds_frequent_skills_in_long_tailed_data(many):
    skill_expr = "CASE WHEN n % 3 = 0 THEN 'Hot ' WHEN n % 600 IN (1, 2, 4) THEN 'just' WHEN n % 300 = 5 THEN 'rare' END"
    rows = estimate_frequent_skills(
        many(120_000, skills=f"array(coalesce({skill_expr}, string(n)), '', NULL)")
    ).collect()
    assert {row.skill: row.mention_estimate for row in rows} == pytest.approx(
        {"hot": 40_000, "just": 600}, abs=120
    )
    assert {row.total_mentions for row in rows} == {120_000}


def test_skill_counts_are_exact_at_low_cardinality(spark, odd_source):
    sql = """
        SELECT month, skill, count(*) AS mentions, sum(mentions) OVER (PARTITION BY month)::BIGINT AS total
        FROM (SELECT date_trunc('month', dt)::DATE AS month, unnest(clean_skills) AS skill FROM ({{prepared_postings}}))
        WHERE month IS NOT NULL
        GROUP BY month, skill
        QUALIFY mentions >= 0.0045 * total
    """
    assert to_multiset(approx_frequent_skills(spark, odd_source)) == to_multiset(
        run_sql(odd_source, render_sql_template(sql))
    )
