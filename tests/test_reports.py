"""Test each report's edge cases on small inputs with hand-calculated expected results."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, timedelta

import pytest

from hirelens.catalog import JOBS
from hirelens.periods import (
    DAY,
    FIRST_COLLECTED_DAY,
    LAST_COLLECTED_DAY,
    RUN_DATE,
    WEEK,
)
from tests.samples import (
    NOON,
    PROFESSIONS,
    make_mart_row,
    midnight,
    posting,
    make_profession,
    write_tables,
)

# The default posting is an entry-level data engineer role (profession 1) in city 1, paying 150 and dated FRIDAY.
MONDAY = RUN_DATE - WEEK
FRIDAY = RUN_DATE - 3 * DAY
MAY = date(2024, 5, 1)
FIFTY_ONE_SKILLS = [f"s{number:02}" for number in range(51)]


@dataclass
class ReportCase:
    """A report's input and its ``expected`` rows after filtering by ``condition`` and selecting ``columns``."""

    vacancies: list[dict]
    expected: list[tuple]
    condition: str = "true"
    columns: tuple[str, ...] = ("*",)
    tables: dict[str, list[dict]] = field(default_factory=dict)


def paying(
    pay: float, vacancy_id: int | None = 1, title: str = "data engineer", **columns
) -> dict:
    return posting(
        vacancy_id, title, salary_from=float(pay), salary_to=float(pay), **columns
    )


def make_postings_with_titles(*titles: str) -> list[dict]:
    return [posting(title=title) for title in titles]


def make_postings_with_skills(*skill_lists: list[str], **columns) -> list[dict]:
    return [posting(skills=skills, **columns) for skills in skill_lists]


def make_usd_rate(
    days_after_friday: int, rate: float, publish_offset_days: int
) -> dict:
    rate_date = FRIDAY + days_after_friday * DAY
    published_at = NOON + publish_offset_days * DAY
    return {
        "currency": "USD",
        "rate_date": rate_date,
        "rur_per_unit": rate,
        "published_at": published_at,
    }


COVERAGE_CASES = {
    "weekly_late_rows": ReportCase(
        [
            posting(loaded_at=midnight(RUN_DATE) + timedelta(hours=hours))
            for hours in (-30, 23.99, 24, 130)
        ],
        [(RUN_DATE, 1, 4, 2, 0.5, 5)],
    ),
    "profession_phrase_audit": ReportCase(
        make_postings_with_titles(
            "Java developer", "JavaScript", "data engineer", "go"
        ),
        [
            (1, "name", "java", "shared", 2, 1, 2),
            (1, "en_name", "Data-Engineer", "unmatchable", 0, 0, 1),
            (2, "name", " ", "blank", None, None, None),
            (2, "en_name", None, "missing", None, None, None),
            (3, "name", "go ", "padded", 0, 0, 1),
            (3, "en_name", "java", "shared", 2, 1, 2),
        ],
        tables={
            "professions": [
                make_profession(1, "java", "Data-Engineer"),
                make_profession(2, " "),
                make_profession(3, "go ", "java"),
            ]
        },
    ),
    "unmatched_titles": ReportCase(
        [
            *make_postings_with_titles("Night-Cook", "java", None),
            posting(1, "night cook", city_id=None, dt=RUN_DATE),
            posting(None, "", dt=None),
        ],
        [("night cook", 2, 1, 1, FRIDAY, RUN_DATE), ("", 1, 0, 1, None, None)],
        tables={"professions": [*PROFESSIONS, make_profession(3, "")]},
    ),
    "new_phrase_candidates": ReportCase(
        make_postings_with_titles("senior cook/cook", "senior java") * 2,
        [(1, "cook", 2, 0), (2, "cook cook", 2, 0), (3, "senior cook", 2, 0)],
    ),
    "profession_overlap": ReportCase(
        make_postings_with_titles("java джава data engineer", "data engineer") * 2
        + make_postings_with_titles("java"),
        [(1, 2, 2, 4, 3, 0.4)],
    ),
    "primary_profession_counts": ReportCase(
        make_postings_with_titles("java data engineer", "java data"),
        [(MONDAY, 1, 1, 1), (MONDAY, 2, 2, 1), (MONDAY, 3, 2, 0)],
        tables={"professions": [*PROFESSIONS, make_profession(3, "data")]},
    ),
    "collector_match_agreement": ReportCase(
        [
            *make_postings_with_titles("data engineer", "cook"),
            posting(profession_id=None),
            posting(profession_id=2),
        ],
        [(1, 2, 2, 1, 1, 0.5, 0.5), (2, 1, 0, 0, 0, None, 0.0)],
    ),
    "metrics_coverage_loss": ReportCase(
        [
            *(posting(city_id=None, dt_t=day) for day in (None, FRIDAY)),
            *(posting(city_id=city, salary_currency="USD") for city in (1, 2)),
            posting(salary_to=None),
        ],
        [(1, 5, 1, 1, 1, 2, 1, 1), (2, 0, 0, 0, 0, 0, 0, 0)],
    ),
    "metrics_mart_reconciliation": ReportCase(
        [posting(city_id=city) for city in (1, 2, 2, 3, 3, 3, 3)],
        [(1, RUN_DATE, 1, 1, 1, 1, 3)],
        tables={
            "metrics_mart": [
                make_mart_row(city_id=city, cnt=cnt)
                for city, cnt in ((1, 1), (2, 1), (4, 2))
            ]
        },
    ),
    "collection_gaps": ReportCase(
        [
            posting(
                dt=FIRST_COLLECTED_DAY
                + (0 if 60 <= n < 70 or 90 <= n < 99 else n) * DAY
            )
            for n in range(160)
        ],
        [(1, date(2024, 3, 1), date(2024, 3, 10), 10, 10.0)],
    ),
}

PAY_CASES = {
    "weekly_salary_in_rur": ReportCase(
        [posting(salary_currency=currency) for currency in ("USD", "RUR", "usd")],
        [(MONDAY, 1, 1, 2, 1, (150 * 60 + 150) / 2)],
        tables={
            "currency_rates": [
                make_usd_rate(*rate)
                for rate in (
                    (-1, 70, 9),
                    (0, 80, 0),
                    (0, 60, 1),
                    (0, 50, 1),
                    (0, 0, 2),
                    (1, 99, 9),
                )
            ]
        },
    ),
    "one_sided_salary_estimate": ReportCase(
        [
            posting(salary_from=low, salary_to=high)
            for low, high in ((1, 2), (1, 4), (1, 0), (None, 6), (-1, None))
        ],
        [(1, "noExperience", 2, 1, 1, 3.0, 2.0, 2.5)],
    ),
    "salary_histogram": ReportCase(
        list(map(paying, (9_999, 10_000, 10_000, 9e6))),
        [
            (1, 0, 1, 0.25, 0.25),
            (1, 10_000, 2, 0.5, 0.75),
            (1, 20_000, 0, 0.0, 0.75),
            (1, 500_000, 1, 0.25, 1.0),
        ],
        "pay_cnt > 0 OR band_from = 20000",
    ),
    "salary_outliers": ReportCase(
        [
            *map(paying, [100] * 16 + [500, 501, 20, 19]),
            *(paying(pay, title="java") for pay in [100] * 18 + [9_999]),
        ],
        [(1, 501.0, 100.0, "high"), (1, 19.0, 100.0, "low")],
        columns=("profession_id", "pay", "median_pay", "side"),
    ),
    "city_pay_index": ReportCase(
        [
            paying(300),
            paying(100, title="java"),
            paying(100, city_id=2),
            paying(200, city_id=None),
        ],
        [(1, "Town", 2, 200.0, 150.0, 4 / 3), (2, None, 1, 100.0, 200.0, 0.5)],
        tables={"areas": [{"area_id": 1, "name": "Town", "kind": "city"}]},
    ),
    "salary_trend": ReportCase(
        [
            paying(pay, dt_t=date(2024, month, 9))
            for month, pay in ((1, 100), (1, 200), (2, 300), (4, 75))
        ],
        [(1, 2, 150.0, None, 1.0), (2, 1, 300.0, 1.0, 2.0), (4, 1, 75.0, None, 0.5)],
        columns=(
            "month(month_start)",
            "pay_cnt",
            "median_pay",
            "monthly_change",
            "pay_index",
        ),
    ),
    "schedule_pay_index": ReportCase(
        [
            paying(300, schedule="remote"),
            paying(100),
            paying(500, city_id=2),
            paying(9_999, schedule="Remote"),
        ],
        [(1, "remote", 1, 300.0, 200.0, 1.5), (1, "fullDay", 2, 300.0, 350.0, 6 / 7)],
    ),
}

DEMAND_CASES = {
    "weekly_distinct_postings": ReportCase(
        [*map(posting, (1, 1, 2, None)), posting(2, "cook", dt=MONDAY - DAY)],
        [(MONDAY, 1, 1, 3, 2, 1)],
    ),
    "deduplicated_weekly_metrics": ReportCase(
        [posting(1), posting(None), paying(300, city_id=2, dt=MONDAY, loaded_at=NOON)],
        [(2, RUN_DATE, 1, 300.0)],
        columns=("city_id", "dt", "cnt", "avg_salary"),
    ),
    "market_cube": ReportCase(
        [posting(1), paying(50, city_id=None), posting(None, salary_currency="USD")],
        [(1, False, 2, 1, 150.0), (None, False, 1, 1, 50.0), (None, True, 3, 1, 100.0)],
        "all_months AND all_experience",
        ("city_id", "all_cities", "row_cnt", "posting_cnt", "avg_pay"),
    ),
    "weekly_demand_change": ReportCase(
        [
            *map(posting, (1, 1, 2, 3)),
            posting(dt=MONDAY - DAY),
            *(posting(n, "java", dt=MONDAY - DAY) for n in (4, 5)),
        ],
        [(1, MONDAY, 3, 1, 2.0, 1, 1), (2, MONDAY, 0, 2, -1.0, 2, -1)],
        f"week_start = '{MONDAY}'",
    ),
    "trailing_week_daily": ReportCase(
        [paying(300, dt=date(2024, 5, 26)), *[posting(dt=date(2024, 6, 1))] * 2],
        [(1, 1, 1, 300.0), (2, 3, 1, 200.0), (3, 2, 1, 150.0)],
        "month(run_date) = 6",
        ("day(run_date)", "cnt", "posting_cnt", "avg_pay"),
    ),
    "schedule_mix_by_experience": ReportCase(
        [
            *(
                posting(schedule=name)
                for name in ("remote", "remote", "Remote", "shift")
            ),
            posting(experience=None),
        ],
        [(MAY, 1, "noExperience", 4, 0.0, 0.5, 0.0, 0.25, 0.0, 0.25)],
    ),
    "city_specialisation": ReportCase(
        make_postings_with_titles("data engineer", "java") * 3
        + [posting(city_id=2)] * 2
        + [posting(1, "cook", city_id=2)] * 4,
        [(1, 2, 1, 3, 2.0), (1, 1, 2, 3, 1.2)],
    ),
    "open_postings_daily": ReportCase(
        [
            posting(vacancy_id, dt=date(2024, 6, day))
            for vacancy_id, day in ((1, 5), (1, 7), (2, 6), (2, 9))
        ],
        [(5, 1, 1, 0, 0.0), (6, 2, 1, 1, 0.5), (7, 1, 0, 1, 2.0), (8, 0, 0, 0, None)],
        "profession_id = 1 AND dt >= '2024-06-05'",
        ("day(dt)", "open_cnt", "opened_cnt", "closed_cnt", "avg_age_days"),
    ),
    "listing_survival": ReportCase(
        [
            *(
                posting(vacancy_id, dt=FIRST_COLLECTED_DAY + n * DAY)
                for vacancy_id, n in ((1, 0), (2, 0), (2, 2))
            ),
            *(
                posting(vacancy_id, dt=LAST_COLLECTED_DAY - n * DAY)
                for vacancy_id, n in ((3, 14), (3, 15), (4, 0), (4, 4))
            ),
        ],
        [
            (1, 1, 4, 1, 0.75),
            (1, 2, 3, 0, 0.75),
            (1, 3, 2, 1, 0.375),
            (1, 5, 1, 0, 0.375),
        ],
    ),
    "demand_spikes": ReportCase(
        [posting(dt=date(2024, 5, 19))] * 40
        + [posting(dt=date(2024, 5, 26))] * 5
        + [posting()] * 9,
        [
            (1, date(2024, 5, 19), 40, 0.0, "spike"),
            (1, date(2024, 6, 2), 0, 11.25, "drop"),
        ],
    ),
    "repost_chains": ReportCase(
        [
            posting(vacancy_id, title, dt=MAY + days * DAY, skills=["a", "b", "c"])
            for vacancy_id, title, days in (
                (1, "cook", 0),
                (2, "cook", 30),
                (3, "cook", 61),
                (4, "chef", 61),
            )
        ],
        [(1, 1, 2), (2, 1, 2), (3, 3, 2), (4, 3, 2)],
    ),
}

SKILLS_CASES = {
    "monthly_skill_shares": ReportCase(
        make_postings_with_skills(["SQL", " sql", "git"], ["sql"], [" "]),
        [(MAY, 1, "sql", 2, 1.0), (MAY, 1, "git", 1, 0.5)],
    ),
    "top_skills_per_city": ReportCase(
        [*make_postings_with_skills(FIFTY_ONE_SKILLS) * 3, posting(2, skills=["S50"])],
        [(1, 1, "s50", 1, 2), (1, 1, "s00", 2, 1), (1, 1, "s48", 50, 1)],
        "rank <= 2 OR rank >= 50",
    ),
    "distinctive_skills": ReportCase(
        make_postings_with_skills(["sql", "spark"]) * 3
        + make_postings_with_skills(["sql", "rare"])
        + make_postings_with_skills(["sql"], title="cook") * 4,
        [(1, "spark", 1, 3, 0.75, 2.0), (1, "sql", 2, 4, 1.0, 1.0)],
    ),
    "skills_by_experience": ReportCase(
        [
            *make_postings_with_skills(["sql", "git"]) * 3,
            *make_postings_with_skills(["sql", "git"], ["sql"], experience="moreThan6"),
        ]
        + make_postings_with_skills(["git"], experience=None),
        [(1, "sql", 3, None, None, 2, 0.4)],
    ),
    "skill_pay_premium": ReportCase(
        [paying(300, skills=["sql", "git"])] * 4
        + [paying(300)]
        + [paying(100, skills=None)] * 5,
        [(1, "noExperience", "sql", 5, 5, 300.0, 100.0, 3.0)],
    ),
    "skill_rank_moves": ReportCase(
        make_postings_with_skills(FIFTY_ONE_SKILLS, dt=MONDAY - DAY)
        + make_postings_with_skills(FIFTY_ONE_SKILLS, ["s50"]),
        [
            (MONDAY, 1, "s50", 2, 1, 1, None, "entered"),
            (MONDAY, 1, "s49", 1, 1, None, 50, "left"),
        ],
        f"week_start = '{MONDAY}' AND move != 'stayed'",
    ),
    "profession_similarity": ReportCase(
        make_postings_with_skills(["a"]) * 3
        + make_postings_with_skills(["b"]) * 4
        + make_postings_with_skills(["a"], title="java"),
        [(1, 2, 1, 0.6)],
    ),
    "canonical_weekly_skills": ReportCase(
        make_postings_with_skills(["Python"]) * 3
        + make_postings_with_skills(["pythn"], ["pythonn", " PYTHON"]),
        [(1, 1, RUN_DATE, "python", 5), (1, 1, RUN_DATE, "pythn", 1)],
    ),
    "trending_skills": ReportCase(
        (
            make_postings_with_skills(["old", "both"], dt=date(2024, 4, 7))
            + make_postings_with_skills(["new", "both"], dt=date(2024, 4, 8))
        )
        * 10,
        [(1, "new", 0, 10, 0.0, 1.0, 20**0.5), (1, "old", 10, 0, 1.0, 0.0, -(20**0.5))],
    ),
}

CASES = COVERAGE_CASES | PAY_CASES | DEMAND_CASES | SKILLS_CASES


@pytest.fixture(scope="module")
def reported(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Yield a result future per selected case. Cases run concurrently because one small job leaves most cores idle."""
    cases_dir = tmp_path_factory.mktemp("cases")

    def run_report(name: str) -> list[tuple]:
        case = CASES[name]
        source = write_tables(
            cases_dir / name,
            **{"professions": PROFESSIONS, "vacancies": case.vacancies, **case.tables},
        )
        return list(
            map(
                tuple,
                JOBS[name](spark, source)
                .where(case.condition)
                .selectExpr(*case.columns)
                .collect(),
            )
        )

    selected_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if "reported" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(run_report, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(reported, name):
    assert sorted(reported[name].result(), key=repr) == list(
        map(pytest.approx, sorted(CASES[name].expected, key=repr))
    )
